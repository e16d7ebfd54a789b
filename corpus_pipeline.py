"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in
the shared directory and read back, so losing an executor never recomputes an earlier stage.

Every stage processes texts of any length without truncation, treats null text as empty, and returns
an empty table for empty input. All but the last only filter rows and preserve any extra columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from tickwatch.llm.decontamination import drop_contaminated
from tickwatch.llm.exact_dedup import drop_exact_duplicates
from tickwatch.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from tickwatch.llm.packing import pack_examples
from tickwatch.llm.quality import drop_low_quality
from tickwatch.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LIMITS,
    load_trusted_documents,
)
from tickwatch.llm.tokenization import read_tokenizer_json
from tickwatch.session import build_session, materialize_scratch_table
from tickwatch.sources.snapshot import Snapshot

_log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Documents scoring exactly at the threshold are kept. Rows with the same id (including null)
    are all dropped if any of them is rejected.
    """
    return drop_low_quality(docs, load_trusted_documents(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace.

    Keeps the longest text, breaking ties by smallest id. Empty texts count as duplicates of each
    other, as do repeated rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates with at least 80 percent Jaccard similarity on five-word shingles.

    Keeps all rows with the smallest id in each connected component. Rows with no words or a null
    id are also kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage.

    Empty texts are kept. Rows with the same id (including null) are all dropped if any of them
    is contaminated.
    """
    return drop_contaminated(docs, Snapshot(spark, sf_dir).table("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences.

    An empty text yields a single end-of-document token. Every row is packed, including duplicates
    and rows with a null id.
    """
    tokenizer = read_tokenizer_json(PACKING_TOKENIZER)
    return pack_examples(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_LIMITS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = Snapshot(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize_scratch_table(stage(spark, docs, sf_dir))
        _log.info("%s left %d rows", name, docs.count())
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
