"""Test the q-gram filter and banded alignment against a full edit-distance computation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tickwatch.llm.decontamination import (
    OverlapConfig,
    build_benchmark_passages,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)

# A synthetic benchmark question.
QUESTION = "Which of the seven invented rivers flows through the valley of Quillmere in the spring?"


def normalize_text(text):
    return " ".join("".join(c.lower()[0] if c.isalnum() else " " for c in text).split())


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text_chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def corrupt_text(text, num_edits, rng):
    """Apply random character substitutions, insertions and deletions to the text."""
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(chars))
        chars[position : position + 1] = rng.choice([["z"], ["z", chars[position]], []])
    return "".join(chars)


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(passage_chars=40, edit_percent=15, q=4, passages_per_block=15),
    ],
)
def test_find_leaks_matches_brute_force(spark, overlap):
    rng = random.Random(0)
    items = [
        (i, generate_text(1000 + i, num_words))
        for i, num_words in enumerate([5, 9, 16, 30, 45])
    ]
    rows = [
        (
            i,
            generate_text(i, i % 7)
            + corrupt_text(items[i % 5][1], rng.randrange(22), rng)
            + generate_text(-i, i % 3),
        )
        for i in range(150)
    ]
    benchmark_df = table(spark, BENCHMARK_ITEM_SCHEMA, items)
    expected = [
        (doc_id, item_id, passage, int(edits))
        for item_id, passage in build_benchmark_passages(
            benchmark_df, overlap
        ).collect()
        for doc_id, text in rows
        if (edits := min_substring_edit_distance(passage, normalize_text(text)))
        <= overlap.max_edits(len(passage))
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark_df, overlap)
    assert collect_sorted_tuples(
        leaks_df.select("doc_id", "item_id", "passage", "edits")
    ) == collect_sorted_tuples(expected)
    assert 20 < len({doc_id for doc_id, *_ in expected}) < len(rows)


def test_spans_cover_match_in_original_text_of_any_length(spark):
    reformatted = QUESTION.upper().replace(" ", " \n* ")
    rows = [
        (1, f"🚀 Ünï...   {reformatted} More."),
        (2, f"{VERY_LONG_TEXT} {QUESTION}"),
        (3, "clean"),
    ]
    leaks_df = find_leaks(
        documents(spark, rows), table(spark, BENCHMARK_ITEM_SCHEMA, [(7, QUESTION)])
    )
    span_bounds = leaks_df.groupBy("doc_id").agg(F.min("start"), F.max("end")).collect()
    spans = {
        doc_id: dict(rows)[doc_id][start:end] for doc_id, start, end in span_bounds
    }
    assert spans == {1: reformatted[:-1], 2: QUESTION[:-1]}


def test_passage_split_across_documents_does_not_match(spark):
    docs_df = documents(spark, [(1, QUESTION[:45]), (2, QUESTION[45:])]).coalesce(1)
    assert find_leaks(
        docs_df.sortWithinPartitions("doc_id"),
        table(spark, BENCHMARK_ITEM_SCHEMA, [(7, QUESTION)]),
    ).isEmpty()


def test_repetitive_text_returns_only_first_match(spark):
    leaks_df = find_leaks(
        documents(spark, [(1, "ha " * 40_000)]),
        table(spark, BENCHMARK_ITEM_SCHEMA, [(7, "ha " * 30)]),
    )
    assert collect_sorted_tuples(leaks_df.select("start", "end", "edits")) == [
        (0, OverlapConfig.passage_chars, 0)
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    items = [
        (9, QUESTION),
        (8, QUESTION),
        (8, QUESTION),
        (1, None),
        (2, ""),
        (3, "same same"),
    ]
    benchmark_df = table(
        spark, BENCHMARK_ITEM_SCHEMA, [*items, (None, generate_text(2, 12))]
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *[(500, QUESTION)] * 2])
    report_df = flag_contamination(docs_df, benchmark_df)
    assert report_df.count() == len(EDGE_CASE_ROWS) + 2
    flagged_df = report_df.filter("contaminated").select("doc_id", "n_items", "item_id")
    assert collect_sorted_tuples(flagged_df) == [(101, 1, None)] * 2 + [(500, 2, 8)] * 2
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] != 101]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(clean_rows)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_rejects_config_without_qgram_lemma_guarantee():
    with pytest.raises(ValueError, match="need not share"):
        OverlapConfig(edit_percent=20, q=8)
