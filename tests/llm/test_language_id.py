"""Test language identification accuracy on held-out texts in synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tickwatch.llm.language_id import (
    UNDETERMINED,
    bundle_trigrams,
    identify_languages,
    fit_language_profiles,
)
from tickwatch.schemas import STRING, build_schema

LABELLED_DOCUMENT_SCHEMA = build_schema(DOCUMENT_SCHEMA, lang=STRING)

# The first two languages use the same letters and differ only in letter order.
LANGUAGE_SYLLABLES = {
    "forward": "tak min sor lep".split(),
    "backward": "kat nim ros pel".split(),
    "greek": "κα λο μη ρι".split(),
    "hindi": "कि मा रो ने".split(),
    "han": "山川 日月 木林 水火".split(),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 80, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for i in range(10)
    ]
    invalid_rows = [
        (1, "no language given", None),
        (2, None, "mute"),
        (None, "123", "mute"),
    ]
    return fit_language_profiles(
        table(spark, LABELLED_DOCUMENT_SCHEMA, [*rows, *invalid_rows])
    )


def test_identifies_language_of_short_unseen_texts(spark, profiles):
    assert profiles.languages == tuple(sorted(LANGUAGE_SYLLABLES))
    expected = list(enumerate(list(LANGUAGE_SYLLABLES) * 60))
    docs_df = documents(
        spark,
        [
            (i, generate_text(1000 + i, 6, LANGUAGE_SYLLABLES[lang]).upper())
            for i, lang in expected
        ],
    )
    assert collect_sorted_tuples(
        identify_languages(docs_df, profiles).select("doc_id", "lang_pred")
    ) == collect_sorted_tuples(expected)


def test_long_text_is_classified_without_truncation(spark, profiles):
    text = f"{generate_text(0, 100_000, LANGUAGE_SYLLABLES['greek'])} {generate_text(0, 300_000, LANGUAGE_SYLLABLES['forward'])}"
    assert (
        identify_languages(documents(spark, [(1, text)]), profiles).first().lang_pred
        == "forward"
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = [*EDGE_CASE_ROWS, (200, "\u0301"), (201, "🚀 ½")]
    predictions = identify_languages(documents(spark, rows), profiles).collect()
    expected = [(i, not any(map(str.isalpha, text or ""))) for i, text in rows]
    assert collect_sorted_tuples(
        (row.doc_id, row.lang_pred == UNDETERMINED) for row in predictions
    ) == collect_sorted_tuples(expected)
    assert all(0 <= row.score <= (row.lang_pred != UNDETERMINED) for row in predictions)


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    same_text_df = table(
        spark,
        LABELLED_DOCUMENT_SCHEMA,
        [(1, "same words", "b"), (2, "same words", "a")],
    )
    assert collect_sorted_tuples(
        identify_languages(same_text_df, fit_language_profiles(same_text_df))
    ) == [(1, "a", 1), (2, "a", 1)]
    untrained_predictions_df = identify_languages(
        same_text_df, fit_language_profiles(same_text_df.limit(0))
    )
    assert collect_sorted_tuples(untrained_predictions_df) == [
        (1, UNDETERMINED, 0),
        (2, UNDETERMINED, 0),
    ]


def test_trigram_vectors_are_bipolar_additive_and_nearly_orthogonal():
    texts = ["a", "b", "A, b a!", "ab", "ba"]
    a, b, combined, ab, ba = bundle_trigrams(
        pa.array(texts), np.arange(len(texts)), 4096
    )
    assert set(a) == {-1, 1}
    assert np.array_equal(combined, 2 * a + b)
    assert np.array_equal(
        bundle_trigrams(pa.array(["b", "a"]), np.zeros(2, int), 4096), [a + b]
    )
    assert abs(a @ b) < 0.06 * (a @ a) and abs(ab @ ba) < 0.06 * (ab @ ab)
