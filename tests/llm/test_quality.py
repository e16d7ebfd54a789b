"""Test the accuracy of positive-unlabelled learning on unlabelled documents."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    collect_sorted_tuples,
)
from tickwatch.llm import positive_unlabelled
from tickwatch.llm.quality import MIN_SCORE, drop_low_quality, score_quality
from tickwatch.llm.text_features import FEATURES, extract_text_features

# Synthetic corruptions that produce low-quality text.
JUNK_TRANSFORMS = (
    lambda text: " ".join(text.split()[:2] * 60),
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: text.replace(" ", " >> "),
    lambda text: " ".join(
        f"#{len(word) * 7919 + position}" for position, word in enumerate(text.split())
    ),
)


@pytest.mark.parametrize("good_tenths", [4, 9])
def test_drops_low_quality_documents_without_negative_labels(spark, good_tenths):
    good_ids = {i for i in range(1500) if i % 10 < good_tenths}
    texts = {i: generate_text(i, 20 + i % 300) for i in range(1500)}
    rows = [
        (i, text if i in good_ids else JUNK_TRANSFORMS[i // 10 % 4](text))
        for i, text in texts.items()
    ]
    trusted_df = documents(spark, [(i, None) for i in good_ids if i < 700])
    kept_ids = {
        row.doc_id
        for row in drop_low_quality(documents(spark, rows), trusted_df).collect()
    }
    assert len(kept_ids ^ good_ids) <= 7


def test_edge_case_row_scores_depend_only_on_text(spark):
    rows = [*EDGE_CASE_ROWS, *((200 + i, generate_text(i, 80)) for i in range(60))]
    rows += [
        (300, VERY_LONG_TEXT),
        (301, generate_text(0, 80)),
        (302, generate_text(0, 80) + " buy now" * 9000),
    ]
    trusted_df = documents(
        spark, [(i, None) for i in [*range(200, 240), 200, None, 9999]]
    )
    scores = collect_sorted_tuples(score_quality(documents(spark, rows), trusted_df))
    assert collect_sorted_tuples((i,) for i, _ in scores) == collect_sorted_tuples(
        (i,) for i, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert (
        scores_by_id[-3] == scores_by_id[-2]
        and scores_by_id[200] == scores_by_id[301] > MIN_SCORE > scores_by_id[302]
    )


def test_keeps_all_rows_without_trusted_documents(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert {
        row.score for row in score_quality(docs_df, docs_df.limit(0)).collect()
    } == {0.5}
    assert collect_sorted_tuples(
        drop_low_quality(docs_df, docs_df.limit(0))
    ) == collect_sorted_tuples(EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def two_clouds():
    """Generate two Gaussian clusters with 30 percent positives, a third of which are labelled."""
    rng = np.random.default_rng(0)
    is_positive = np.arange(20_000) < 6000
    return (
        rng.normal(size=(20_000, 2)) + 4 * is_positive[:, None],
        np.arange(20_000) < 2000,
    )


def make_examples_df(spark, features, is_labelled):
    return spark.createDataFrame(
        pa.table({"features": features.tolist(), "positive": is_labelled})
    )


def test_estimated_prior_is_slightly_below_true_prior(spark, two_clouds):
    assert (
        0.26
        < positive_unlabelled.fit(make_examples_df(spark, *two_clouds), 2, 1e-3).prior
        < 0.3
    )


@pytest.mark.parametrize("prior", [0.25, 0.4], ids=["unclamped", "clamped"])
def test_weights_minimize_non_negative_risk(spark, two_clouds, prior):
    features, is_labelled = two_clouds

    def compute_risk(weights):
        margin = weights[0] + features @ weights[1:]
        positive_loss = np.logaddexp(0, -margin)
        negative_loss = np.logaddexp(0, margin)
        negative_risk = max(
            0, negative_loss.mean() - prior * negative_loss[is_labelled].mean()
        )
        return (
            prior * positive_loss[is_labelled].mean()
            + negative_risk
            + 1e-3 * sum(weights[1:] ** 2) / 2
        )

    weights = positive_unlabelled.fit(
        make_examples_df(spark, *two_clouds), 2, 1e-3, prior
    ).weights
    perturbations = np.random.default_rng(1).normal(scale=0.05, size=(200, 3))
    assert (
        compute_risk(weights)
        <= min(compute_risk(weights + delta) for delta in perturbations) + 1e-5
    )


def test_text_features_match_hand_computed_values():
    empty_text_values, values = extract_text_features(pa.array(["", "Go go go go $1"]))
    features = dict(zip(FEATURES, values, strict=True))
    expected = {
        "upper": 1 / 14,
        "symbol": 1 / 14,
        "words_without_letters": 0.2,
        "repeated_words": 0.4,
    }
    expected |= {
        "repeated_pairs": 0.2,
        "repeated_triples": 0,
        "log_word_length": np.log(3),
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not empty_text_values.any()
