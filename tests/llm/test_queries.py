"""Tests for the built-in corpus queries and pipeline on sample, empty and extra-column tables."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    replace_random_words,
    table,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, collect_rows, run_sql, get_sample_dir
from tickwatch.llm import queries, reference_sql
from tickwatch.operators.joins import broadcast_if_small
from tickwatch.session import materialize_scratch_table, temporary_conf
from tickwatch.sources.snapshot import Snapshot

TABLES = ("documents", "labels", "benchmark", "pages")

EXPECTED_SCHEMAS = {
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,n_items:bigint",
    queries.exact_duplicate_groups: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean",
    queries.document_quality: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.sequence_layout: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint",
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.page_articles: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.document_likelihoods: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint",
    queries.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:bool",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    corpus_pipeline.run: "sequence_id:bigint,offset:bigint,doc_id:bigint",
}

# Column names that the operators also use, plus names that require quoting.
CONFLICTING_COLUMNS = [
    *"score kept row rows count component bucket passage host path rule training prompt".split(),
    *(
        "text_sha256",
        "held_out",
        "features",
        "positive",
        "_lookup_doc_id",
        "a.b",
        "c d",
    ),
]


def copy_sample(output_dir, transform):
    output_dir.mkdir()
    for name in TABLES:
        sample_table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(transform(sample_table), output_dir / f"{name}.parquet")
    return str(output_dir)


def cluttered(rows):
    for name in CONFLICTING_COLUMNS:
        rows = rows.append_column(name, pa.array(["clutter"] * len(rows)))
    return rows


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, copy_sample(tmp_path / "empty", lambda rows: rows[:0]))
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert collect_rows(result_df) == []


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_extra_columns_do_not_affect_results(spark, tmp_path, query):
    expected = collect_rows(query(spark, get_sample_dir("sf0.001")))
    assert expected
    assert_same_rows(
        query(spark, copy_sample(tmp_path / "cluttered", cluttered)), expected
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, reference_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_groups, reference_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_duplicate_groups_match_reference_sql(spark, query, statement):
    sample_dir = get_sample_dir("sf0.01")
    assert_same_rows(
        query(spark, sample_dir), run_sql(statement, sample_dir).to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "fold"),
    [
        (queries.document_quality, "labels", "predicted = quality", (0, 5)),
        (queries.document_languages, "documents", "lang_pred = lang", (1, 3)),
    ],
    ids=["quality", "language"],
)
def test_held_out_accuracy_meets_threshold(spark, query, truth, is_right, fold):
    sample_dir, (held_out_fold, num_folds) = get_sample_dir("sf0.01"), fold
    labeled_df = query(spark, sample_dir).join(
        Snapshot(spark, sample_dir).table(truth), "doc_id"
    )
    rows = labeled_df.selectExpr("doc_id", "held_out", is_right).collect()
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % num_folds == held_out_fold)
        for doc_id, held_out, _ in rows
    )
    correct_flags = [is_correct for _, held_out, is_correct in rows if held_out]
    assert sum(correct_flags) >= 0.97 * len(correct_flags)


def test_each_stage_removes_targeted_documents_and_preserves_schema(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 150 + i)) for i in range(1000, 1200)]
    # Each row has one deliberate defect that the corresponding stage should catch.
    bad_row_by_stage = {
        "quality_classifier": (1, "BUY!!! NOW!!! " * 80),
        "exact_dedup": (2000, clean_rows[0][1]),
        "minhash_near_dedup": (2001, replace_random_words(clean_rows[1][1], 2, 0)),
        "benchmark_decontamination": (
            2002,
            f"{generate_text(7, 100)} {generate_text(8, 30)} {generate_text(9, 100)}",
        ),
    }
    spam_rows = [
        (i, f"{word.upper()}!!! " * 90)
        for i, word in enumerate(generate_text(3, 30).split(), start=2)
    ]
    table(spark, BENCHMARK_ITEM_SCHEMA, [(1, generate_text(8, 30))]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    labels_df = spark.range(1000, 1150).selectExpr("id AS doc_id", "1 AS quality")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = documents(
        spark, [*clean_rows, *spam_rows, *bad_row_by_stage.values()]
    ).selectExpr("*", "'x' AS kept")

    remaining_bad_rows = dict(bad_row_by_stage)
    expected_schema = docs_df.schema.simpleString()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_scratch_table(stage(spark, docs_df, str(tmp_path)))
        del remaining_bad_rows[name]
        assert docs_df.schema.simpleString() == expected_schema
        assert collect_sorted_tuples(docs_df.drop("kept")) == collect_sorted_tuples(
            [*clean_rows, *remaining_bad_rows.values()]
        )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert {piece.doc_id for piece in pieces_df.collect()} == dict(clean_rows).keys()


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.page_articles, queries.url_verdicts],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_with_broadcast_joins_disabled(spark, monkeypatch, query):
    expected = collect_rows(query(spark, get_sample_dir("sf0.01")))
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, get_sample_dir("sf0.01")), expected)


def test_every_stage_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (200, VERY_LONG_TEXT)]
    for _, stage in corpus_pipeline.STAGES:
        result = stage(
            spark, documents(spark, rows), get_sample_dir("sf0.001")
        ).collect()
        assert set() < {row.doc_id for row in result} <= dict(rows).keys()
