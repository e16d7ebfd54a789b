"""Test deleted interpolation against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    collect_sorted_tuples,
    tokenize_words,
)
from tests.support import assert_same_rows
from tickwatch.llm.documents import select_ids_and_texts
from tickwatch.llm.language_model import fit_mixture, fit_mixture_weights, score_texts
from tickwatch.llm.ngram_counts import CountedBlock, count_ngrams
from tickwatch.session import materialize_scratch_table

START, END = 0, 1


def generate_markov_text(seed):
    """Generate synthetic text in which most words depend on the previous word."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(rng.randrange(60)):
        state = (
            (3 * state + rng.randrange(2)) % 50
            if rng.random() < 0.8
            else rng.randrange(900)
        )
        words.append(f"{rng.choice('wW')}{state}")
    return " ".join(words)


ROWS = [*EDGE_CASE_ROWS, *((200 + i, generate_markov_text(i)) for i in range(250))]


def is_training(doc_id):
    return doc_id is not None and doc_id % 5 != 0


def training():
    return F.col("doc_id") % 5 != 0


def ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [START] * (order - 1) + tokenize_words(text) + [END]
    ends = range(order, len(tokens) + 1)
    return [[tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends]


def count_ngrams_and_contexts(texts, order):
    grams = [
        gram
        for text in texts
        for token_ngrams in ngrams(text, order)
        for gram in token_ngrams
    ]
    return Counter(grams), Counter(gram[:-1] for gram in grams)


def bucket_and_estimates(token_ngrams, counts, contexts, vocab_size):
    max_seen_order = sum(contexts[gram[:-1]] > 0 for gram in token_ngrams)
    log2_count_bin = (
        contexts[token_ngrams[max_seen_order - 1][:-1]].bit_length()
        if max_seen_order > 1
        else 0
    )
    estimates = [counts[gram] / max(contexts[gram[:-1]], 1) for gram in token_ngrams]
    return 64 * max_seen_order + log2_count_bin, [1 / (vocab_size + 1), *estimates]


def fit_weights(spark, order):
    texts_df = select_ids_and_texts(
        documents(spark, ROWS), F.coalesce(training(), F.lit(False)).alias("training")
    )
    return fit_mixture(
        materialize_scratch_table(count_ngrams(texts_df, order)), order
    ).weights


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (2, 1 << 20), (2, 9000), (3, 9000)]
)
def test_scores_match_interpolation_of_exact_counts(spark, order, block_bytes):
    counts, contexts = count_ngrams_and_contexts(
        [text for i, text in ROWS if is_training(i)], order
    )
    total_tokens = contexts[()]
    vocab_size = sum(len(gram) == 1 for gram in counts)
    weights, expected = fit_weights(spark, order), []
    for doc_id, text in ROWS:
        ngrams_per_token = ngrams(text, order)
        token_estimates = (
            bucket_and_estimates(token_ngrams, counts, contexts, vocab_size)
            for token_ngrams in ngrams_per_token
        )
        unigram_counts = [counts[token_ngrams[0]] for token_ngrams in ngrams_per_token]
        expected.append(
            {
                "doc_id": doc_id,
                "held_out": not is_training(doc_id),
                "n_tokens": len(ngrams_per_token),
                "n_known": sum(count > 0 for count in unigram_counts),
                "train_tokens": total_tokens,
                "base_score": sum(
                    math.log10((c + 1) / (total_tokens + vocab_size + 1))
                    for c in unigram_counts
                ),
                "score": sum(
                    math.log10(weights[bucket] @ probs)
                    for bucket, probs in token_estimates
                ),
            }
        )
    assert_same_rows(
        score_texts(documents(spark, ROWS), training(), order, block_bytes), expected
    )


def test_counts_are_preserved_across_multiple_shard_levels(spark):
    rows = [(i, generate_markov_text(i)) for i in range(200)]
    counts, _ = count_ngrams_and_contexts(
        [text for i, text in rows if is_training(i)], 2
    )
    texts_df = select_ids_and_texts(
        documents(spark, rows), training().alias("training")
    )
    blocks_table = count_ngrams(texts_df, 2, block_bytes=3000, fan_in=3).toArrow()
    assert len(blocks_table) > 3**2
    for block in CountedBlock.read(blocks_table.to_batches()):
        ngrams_per_token = [
            token_ngrams
            for i in block.doc_ids.to_pylist()
            for token_ngrams in ngrams(generate_markov_text(i), 2)
        ]
        assert np.transpose(block.counts).tolist() == [
            [counts[g] for g in token_ngrams] for token_ngrams in ngrams_per_token
        ]


def test_weights_match_likelihood_of_exact_leave_one_document_out_fit(spark):
    texts = [text for i, text in ROWS if is_training(i)]
    counts, contexts = count_ngrams_and_contexts(texts, 2)
    vocab_size = sum(len(gram) == 1 for gram in counts)
    held_out_estimates = []
    for text in texts:
        doc_counts, doc_contexts = count_ngrams_and_contexts([text], 2)
        leave_one_out_counts = counts - doc_counts, contexts - doc_contexts
        held_out_estimates += [
            bucket_and_estimates(token_ngrams, *leave_one_out_counts, vocab_size)
            for token_ngrams in ngrams(text, 2)
        ]
    buckets, estimates = map(np.array, zip(*held_out_estimates))
    exact_weights = fit_mixture_weights(buckets, estimates, np.ones(len(buckets)))
    learned_weights = fit_weights(spark, 2)
    expected, actual = (
        np.log10((w[buckets] * estimates).sum(axis=1)).mean()
        for w in (exact_weights, learned_weights)
    )
    assert actual == pytest.approx(expected, abs=1e-3)

    vocabulary = [gram[0] for gram in counts if len(gram) == 1] + ["never-seen"]
    for previous in ("w0", START, "never-seen"):
        ngrams_per_token = ([(word,), (previous, word)] for word in vocabulary)
        token_estimates = (
            bucket_and_estimates(token_ngrams, counts, contexts, vocab_size)
            for token_ngrams in ngrams_per_token
        )
        assert sum(
            learned_weights[bucket] @ probs for bucket, probs in token_estimates
        ) == pytest.approx(1)


def test_expectation_maximization_recovers_known_mixture():
    components = np.array([[1 / 3, 0.8, 0.1], [1 / 3, 0.1, 0.9], [1 / 3, 0.1, 0.0]])
    token_counts = 1e9 * components @ [0.2, 0.3, 0.5]
    weights = fit_mixture_weights(np.full(3, 130), components, token_counts)
    assert weights[130] == pytest.approx([0.2, 0.3, 0.5], abs=1e-3)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark):
    rows = [(i, generate_markov_text(i)) for i in range(600)]
    held_out_df = score_texts(documents(spark, rows), training()).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert 0.8 * base_score < score < 0


def test_long_text_is_scored_without_truncation(spark):
    docs_df = documents(
        spark, [(1, VERY_LONG_TEXT), (5, f"{VERY_LONG_TEXT} never-seen")]
    )
    scores_df = score_texts(docs_df, training(), block_bytes=1 << 20).select(
        "n_tokens", "n_known"
    )
    assert collect_sorted_tuples(scores_df) == [(400_001, 400_001), (400_002, 400_001)]


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_texts(documents(spark, EDGE_CASE_ROWS), F.lit(False))
    assert collect_sorted_tuples(
        scores_df.select("n_known", "base_score", "score")
    ) == [(0, 0, 0)] * len(EDGE_CASE_ROWS)
