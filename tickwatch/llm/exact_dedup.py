"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each partition starts with one sorted run of its documents' distinct digests. Partition ids are
treated as base-k numbers. In round r, the k partitions that differ only in digit r exchange runs,
and each receives the entries whose digest matches its own id in that digit. It then merges those k
runs, keeping one canonical document per digest. Each digest bucket is thus reduced over a binomial
tree (k-nomial for k > 2) with its own root, so no task ever holds all digests, and a task sees at
most k entries for a text regardless of how many duplicates it has.

Digests are shuffled instead of texts. To guard against collisions, entries at every level merge
only if the SHA-256 digest, a second independent hash and the text length all match.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.documents import (
    select_ids_and_texts,
    semi_join_ids,
    sanitize_text,
    anti_join_ids,
)
from tickwatch.operators.joins import lookup_join
from tickwatch.session import SHUFFLE_PARTITIONS, materialize_scratch_table

_DEDUP_KEY = ("text_sha256", "second_hash", "n_bytes")


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    for char in " \t\n\v\f\r":
        text = F.replace(text, F.lit(char))
    return text


def _compute_digests(
    docs: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    normalised = select_ids_and_texts(docs).select(
        "doc_id",
        F.length("text").alias("n_chars"),
        normalise(F.col("text")).alias("normal"),
    )
    return normalised.select(
        "doc_id",
        "n_chars",
        F.sha2("normal", 256).alias("text_sha256"),
        F.xxhash64("normal").alias("second_hash"),
        F.octet_length("normal").alias("n_bytes"),
        F.spark_partition_id().alias("partition"),
    )


def compute_merge_tree_shape(num_partitions: int, fan_in: int) -> tuple[int, int]:
    """Return the fewest rounds, then the smallest base up to `fan_in`, covering all partitions."""
    if fan_in < 2:
        raise ValueError("a merge needs a fan-in of at least 2")
    rounds = next(count for count in range(1, 64) if fan_in**count >= num_partitions)
    return rounds, min(fan_in, math.ceil(num_partitions ** (1 / rounds)))


def _merge_digests(entries: DataFrame) -> DataFrame:
    """Merge entries into one sorted run per `holder` partition, with one entry per dedup key."""
    return (
        entries.sortWithinPartitions("holder", *_DEDUP_KEY)
        .groupBy("holder", *_DEDUP_KEY)
        .agg(F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
    )


def merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """Run the tree merge and return `keep_id` and `group_size` for each dedup key."""
    rounds, base = compute_merge_tree_shape(
        int(digests.sparkSession.conf.get(SHUFFLE_PARTITIONS)), fan_in
    )
    num_partitions = base**rounds
    sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id")
    runs = digests.select(
        *_DEDUP_KEY,
        (F.col("partition") % num_partitions).alias("holder"),
        sort_key.alias("keeper"),
        F.lit(1).alias("group_size"),
    )
    # The initial runs use a partial aggregation, so duplicates are combined before any shuffle.
    runs = _merge_digests(runs)
    root_partition = (
        F.conv(F.substring("text_sha256", 1, 7), 16, 10).cast("int") % num_partitions
    )
    for stride in (base**digit for digit in range(rounds)):
        digit_delta = (
            F.floor(root_partition / stride) % base
            - F.floor(F.col("holder") / stride) % base
        )
        reassigned = runs.withColumn(
            "holder", (F.col("holder") + digit_delta * stride).cast("int")
        )
        runs = _merge_digests(reassigned.repartitionById(num_partitions, "holder"))
    return runs.select(
        *_DEDUP_KEY, F.col("keeper.doc_id").alias("keep_id"), "group_size"
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    fan_in: int = 8,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after `normalise`. Each group keeps the text with the
    most code points before normalisation, breaking ties by smallest id, nulls last. Null and empty
    texts form one group. Repeated rows each count towards `group_size`, and all are marked `kept`
    if their id is the group's `keep_id`. Texts are never truncated, other columns are ignored, and
    empty input produces an empty result.
    """
    digests = materialize_scratch_table(_compute_digests(docs, normalise))
    return digests.join(merge_runs(digests, fan_in), list(_DEDUP_KEY)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Keep exactly one row per distinct normalised text, even if rows or ids are duplicated."""
    dedup_results = materialize_scratch_table(find_exact_duplicates(docs, normalise))
    id_stats = dedup_results.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max("kept").alias("kept")
    )
    unique_id_docs = anti_join_ids(docs, id_stats.filter("rows > 1 OR NOT kept"))

    # A duplicated id does not identify a single row, so select those rows by digest.
    duplicate_id_docs = semi_join_ids(
        docs, id_stats.filter("rows > 1 AND kept")
    ).select(
        F.struct("*").alias("row"),
        "doc_id",
        F.sha2(normalise(sanitize_text()), 256).alias("text_sha256"),
    )
    deduplicated = (
        lookup_join(
            duplicate_id_docs,
            dedup_results.filter("kept"),
            ["doc_id", "text_sha256"],
            "left_semi",
        )
        .groupBy("text_sha256")
        .agg(F.max_by("row", F.struct(F.length("row.text"), "row.text")).alias("row"))
    )
    return unique_id_docs.union(deduplicated.select("row.*"))
