"""Count the tokens in a corpus without materializing token ids per document.

A tokenizer that discards whitespace splits each whitespace-delimited word (pre-token) the same way
regardless of context. Subwords are therefore counted once per distinct pre-token, and a document's
token count is the sum of frequency times subword count over its pre-tokens.

The join is split by frequency to avoid skew. A bounded set of the most frequent pre-tokens, which
would be hot keys and make up most of the rows, is joined map-side. Only the rest are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.arrays import segment_offsets, segment_ids
from tickwatch.llm.documents import select_ids_and_texts, map_texts
from tickwatch.llm.texts import WordIndex, split_batches_by_size, split_words
from tickwatch.llm.tokenization import PROBE_TEXT, encode_pre_tokens, load
from tickwatch.session import materialize_scratch_table

_BATCH_BYTES = 8 << 20
_MAX_FREQUENT_BYTES = 32
_SUBTOTAL_SCHEMA = """
    doc_id long, n_bytes long, subtotal long, rare array<struct<pre_token: string, frequency: long>>
"""


def _count_batch_pre_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        words = split_words(batch["text"])
        yield pa.record_batch(
            {"pre_token": words.vocabulary, "n": np.bincount(words.codes)}
        )


def _add_subword_counts(
    tokenizer_json: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load(tokenizer_json)
    for batch in batches:
        yield batch.append_column(
            "pieces", pa.array(encode_pre_tokens(tokenizer, batch["pre_token"])[1])
        )


def count_subwords(docs_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return each distinct `pre_token` with its `occurrences` and subword count (`pieces`)."""
    tokenizer = load(tokenizer_json)
    expected_ids = tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
    if (
        encode_pre_tokens(tokenizer, pa.array(PROBE_TEXT.split()))[0].tolist()
        != expected_ids
    ):
        raise ValueError("this tokenizer does not drop the white space between words")
    return (
        map_texts(
            select_ids_and_texts(docs_df),
            _count_batch_pre_tokens,
            "pre_token string, n long",
        )
        .groupBy("pre_token")
        .agg(F.sum("n").alias("occurrences"))
        .mapInArrow(
            partial(_add_subword_counts, tokenizer_json),
            "pre_token string, occurrences long, pieces long",
        )
    )


def _collect_frequent_pre_tokens(
    vocabulary_df: DataFrame, limit: int
) -> tuple[WordIndex, np.ndarray]:
    """Collect up to `limit` short pre-tokens and their subword counts.

    Pre-tokens are selected in whole log2 frequency buckets, most frequent first.
    """
    short_df = vocabulary_df.filter(F.octet_length("pre_token") <= _MAX_FREQUENT_BYTES)
    bucket_col = F.floor(F.log2("occurrences"))
    bucket_sizes = sorted(short_df.groupBy(bucket_col).count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in bucket_sizes])
    top_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, running_totals)
        if total <= limit
    ]
    frequent_table = (
        short_df.filter(bucket_col.isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )
    return (
        WordIndex(frequent_table["pre_token"].combine_chunks()),
        frequent_table["pieces"].to_numpy(),
    )


def _count_frequent_tokens(
    frequent_index: WordIndex,
    subword_counts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token subtotal for frequent pre-tokens and frequencies of rare ones."""
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        keys, frequencies = np.unique(
            segment_ids(words.counts) << 32 | words.codes, return_counts=True
        )
        row_ids, codes = keys >> 32, keys & 0xFFFFFFFF
        indices = frequent_index.find(words.vocabulary)[codes]
        is_rare = indices < 0
        token_counts = frequencies[~is_rare] * subword_counts[indices[~is_rare]]
        rare_entries = pa.StructArray.from_arrays(
            [words.vocabulary.take(codes[is_rare]), frequencies[is_rare]],
            ["pre_token", "frequency"],
        )
        rare_offsets = segment_offsets(
            np.bincount(row_ids[is_rare], minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "subtotal": np.bincount(
                    row_ids[~is_rare], token_counts, len(batch)
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_entries),
            }
        )


def count_tokens(
    docs_df: DataFrame, tokenizer_json: str, max_frequent: int = 1_000_000
) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` for each row, without adding special tokens.

    `tokenizer_json` is the content of a `tokenizers` file; the tokenizer must discard whitespace.
    `max_frequent` caps the number of pre-tokens sent to each task and does not affect the result.

    Null or empty text has zero tokens. Each row is counted independently, including duplicates and
    rows with a null id. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    vocabulary_df = materialize_scratch_table(count_subwords(docs_df, tokenizer_json))
    join_frequent = partial(
        _count_frequent_tokens,
        *_collect_frequent_pre_tokens(vocabulary_df, max_frequent),
    )
    subtotals_df = map_texts(
        select_ids_and_texts(docs_df), join_frequent, _SUBTOTAL_SCHEMA
    )
    subtotals_df = materialize_scratch_table(
        subtotals_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts_df = (
        subtotals_df.select("row", F.inline("rare"))
        .join(vocabulary_df, "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rest"))
    )
    total = F.col("subtotal") + F.coalesce("rest", F.lit(0))
    return subtotals_df.join(rare_counts_df, "row", "left").select(
        "doc_id", "n_bytes", total.alias("n_tokens")
    )
