"""Queries that run the operators with production settings on a directory of corpus tables.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.decontamination import flag_contamination
from tickwatch.llm.exact_dedup import find_exact_duplicates
from tickwatch.llm.html_extraction import extract_articles
from tickwatch.llm.language_id import identify_languages, fit_language_profiles
from tickwatch.llm.language_model import score_texts
from tickwatch.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tickwatch.llm.packing import SequenceLimits, pack_examples
from tickwatch.llm.quality import MIN_SCORE, score_quality
from tickwatch.llm.token_counts import count_tokens
from tickwatch.llm.tokenization import read_tokenizer_json
from tickwatch.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from tickwatch.sources.snapshot import Snapshot

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=64, loss_tokens=2048)

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate selecting one fold by the CRC32 of `doc_id`. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def load_trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ids of documents labelled high quality, excluding the 20% evaluation holdout."""
    labels_df = Snapshot(spark, sf_dir).table("labels")
    return labels_df.filter((F.col("quality") == 1) & ~in_fold(0, 5)).select("doc_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report its location."""
    snapshot = Snapshot(spark, sf_dir)
    return flag_contamination(snapshot.table("documents"), snapshot.table("benchmark"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return find_exact_duplicates(Snapshot(spark, sf_dir).table("documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality with a model trained on trusted examples and the unlabelled corpus."""
    docs_df = Snapshot(spark, sf_dir).table("documents")
    return score_quality(docs_df, load_trusted_documents(spark, sf_dir)).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def sequence_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    docs_df = Snapshot(spark, sf_dir).table("documents")
    tokenizer_json = read_tokenizer_json(PACKING_TOKENIZER)
    return pack_examples(
        docs_df, tokenizer_json, END_OF_DOCUMENT_ID, SEQUENCE_LIMITS
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with word-bigram Jaccard similarity of 80% or more."""
    docs_df = Snapshot(spark, sf_dir).table("documents")
    return find_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=2, min_percent=80)
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(Snapshot(spark, sf_dir).table("pages"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on two thirds of the corpus."""
    docs_df = Snapshot(spark, sf_dir).table("documents")
    held_out = in_fold(1, 3)
    predictions_df = identify_languages(
        docs_df, fit_language_profiles(docs_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's likelihood under a bigram model trained on 6/7 of the corpus."""
    return score_texts(
        Snapshot(spark, sf_dir).table("documents"), training=~in_fold(2, 7), order=2
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the sequence token limit."""
    docs_df = Snapshot(spark, sf_dir).table("documents")
    counts_df = count_tokens(docs_df, read_tokenizer_json(COUNTING_TOKENIZER))
    return counts_df.withColumn(
        "over_limit", F.col("n_tokens") > SEQUENCE_LIMITS.tokens
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    rules_df = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    return classify_urls(Snapshot(spark, sf_dir).table("pages"), rules_df)
