"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    collect_sorted_tuples,
)
from tickwatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
    compute_merge_tree_shape,
)
from tickwatch.session import SHUFFLE_PARTITIONS, temporary_conf


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        keep_id, _ = min(
            members, key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0)
        )
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        yield from (
            (i, keep_id, len(members), i == keep_id, digest) for i, _ in members
        )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 2), (7, 2), (10, 3), (4, 8)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, partitions, fan_in
):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices("ab🚀 \n", k=rng.randrange(6))))
        for i in range(200, 600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (700, VERY_LONG_TEXT),
        (701, f"{VERY_LONG_TEXT}\n"),
        (702, VERY_LONG_TEXT[:-1]),
    ]
    with temporary_conf(spark, {SHUFFLE_PARTITIONS: str(partitions)}):
        actual = collect_sorted_tuples(
            find_exact_duplicates(documents(spark, rows), fan_in=fan_in)
        )
    assert actual == collect_sorted_tuples(brute_force_exact_duplicates(rows))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (None, "a\tb"), (3, "a b"), (2, "ab\n"), (0, "a\u00a0b")]
    assert collect_sorted_tuples(drop_exact_duplicates(documents(spark, rows))) == [
        (0, "a\u00a0b"),
        (2, "ab\n"),
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_or_ids(spark):
    rows = [
        (0, "a"),
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (2, "c"),
        (2, "c "),
        (None, "a"),
        (None, "d"),
    ]
    deduped_df = drop_exact_duplicates(
        documents(spark, [*rows, (5, None), (5, None), (6, "")])
    )
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        [(0, "a"), (1, "b"), (2, "c "), (None, "d"), (5, None)]
    )


def test_hash_collisions_are_not_merged(spark):
    digests_df = spark.range(6).select(
        F.col("id").alias("doc_id"),
        F.lit(1).alias("n_chars"),
        F.lit("0" * 64).alias("text_sha256"),
        (F.col("id") % 2).alias("second_hash"),
        F.lit(1).alias("n_bytes"),
        F.col("id").cast("int").alias("partition"),
    )
    assert collect_sorted_tuples(
        merge_runs(digests_df, 2).select("keep_id", "group_size")
    ) == [(0, 3), (1, 3)]


def test_plan_has_one_exchange_per_round_and_no_python_udfs(spark, capsys):
    with temporary_conf(spark, {SHUFFLE_PARTITIONS: "8"}):
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS), fan_in=2).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange shufflepartitionidpassthrough") == 3
    assert (
        plan.count("Exchange hashpartitioning(holder") == 1
    ), "only the first runs are hashed"
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    ("partitions", "shape"),
    [
        (1, (1, 1)),
        (8, (1, 8)),
        (9, (2, 3)),
        (200, (3, 6)),
        (20_000, (5, 8)),
    ],
)
def test_merge_tree_minimizes_depth_and_fan_in(partitions, shape):
    assert compute_merge_tree_shape(partitions, 8) == shape
