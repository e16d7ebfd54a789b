"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate
of each order. Mixture weights are bucketed by the longest context seen in training and the log2 bin
(octave) of that context's frequency.

The weights are fitted by expectation-maximization (EM) on leave-one-out counts. Each training
document is subtracted from the counts and predicted from the rest, so every training token is used.
Tokens are aggregated into histogram cells by bucket and quantized estimates. The number of cells is
bounded regardless of corpus size, so EM iterations need no further passes over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.arrays import segment_offsets
from tickwatch.llm.documents import select_ids_and_texts
from tickwatch.llm.ngram_counts import (
    BLOCK_BYTES,
    CountedBlock,
    lag_within_documents,
    count_ngrams,
)
from tickwatch.session import materialize_scratch_table

MAX_ORDER = 3

_OCTAVES = 64
# Estimates are quantized to this many levels, 0.5 apart on a log2 scale. The last represents zero.
_LEVELS = 128
_LEVELS_PER_OCTAVE = 2
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 1000


class CorpusTotals(NamedTuple):
    """Document, token and distinct token (type) counts for the training set."""

    documents: int
    tokens: int
    types: int


def _compute_block_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in CountedBlock.read(batches):
        counts = block.counts[0][np.repeat(block.training, block.lengths)]
        # Each of a token's c occurrences contributes 1/c, so the sum is the distinct token count.
        totals = CorpusTotals(
            [int(block.training.sum())], [len(counts)], [(1 / counts).sum()]
        )
        yield pa.record_batch(totals._asdict())


def _compute_corpus_totals(blocks: DataFrame) -> CorpusTotals:
    subtotals = blocks.mapInArrow(
        _compute_block_totals, "documents long, tokens long, types double"
    )
    return CorpusTotals(
        *(round(total or 0) for total in subtotals.groupBy().sum().first())
    )


def _compute_ngram_estimates(
    counts: list[np.ndarray], lengths: np.ndarray, token_totals: np.ndarray, n_docs: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and per-order probability estimates (0 for unseen contexts)."""
    bucket = np.where(token_totals > 0, _OCTAVES, 0)
    estimates = [counts[0] / np.maximum(token_totals, 1)]
    for n in range(2, len(counts) + 1):
        context_counts = lag_within_documents(counts[n - 2], lengths, n_docs)
        bucket = np.where(
            context_counts > 0, n * _OCTAVES + np.frexp(context_counts)[1], bucket
        )
        estimates.append(counts[n - 1] / np.maximum(context_counts, 1))
    return bucket, estimates


def _compute_held_out_cells(
    totals: CorpusTotals, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in CountedBlock.read(batches):
        other_doc_counts = [
            count - own for count, own in zip(block.counts, block.own_counts)
        ]
        token_totals = np.repeat(totals.tokens - block.lengths, block.lengths)
        cell, estimates = _compute_ngram_estimates(
            other_doc_counts, block.lengths, token_totals, totals.documents - 1
        )
        for estimate in estimates:
            neg_log_prob = -np.log2(
                estimate, out=np.full(len(cell), -np.inf), where=estimate > 0
            )
            level = np.rint(neg_log_prob * _LEVELS_PER_OCTAVE).clip(0, _LEVELS - 1)
            cell = cell * _LEVELS + level.astype(np.int64)
        cell, count = np.unique(
            cell[np.repeat(block.training, block.lengths)], return_counts=True
        )
        yield pa.record_batch({"cell": cell, "tokens": count})


def fit_mixture_weights(
    bucket: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights per bucket and component with EM, weighting rows by `token_counts`.

    Each bucket is smoothed with one pseudo-count of the pooled weights for its order, so empty
    buckets fall back to those. Orders with an unseen context get zero weight, so probabilities
    sum to 1.
    """
    n_components = estimates.shape[1]
    order_mask = np.tril(np.ones((n_components, n_components)))[:, None]
    expected = np.zeros((n_components, _OCTAVES, n_components))
    weights = np.zeros((n_components * _OCTAVES, n_components))
    for _ in range(_MAX_ITERATIONS):
        pooled = expected.sum(axis=1, keepdims=True) + order_mask
        smoothed = (expected + pooled / pooled.sum(axis=2, keepdims=True)).reshape(
            weights.shape
        )
        prev_weights, weights = weights, smoothed / smoothed.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
        responsibilities = weights[bucket] * estimates
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        sums = [np.bincount(bucket, resp, len(weights)) for resp in responsibilities.T]
        expected = np.stack(sums, axis=1).reshape(expected.shape)
    return weights


@dataclass(frozen=True)
class Mixture:
    """Fixed-size model parameters. Column 0 of `weights` is for the uniform distribution."""

    totals: CorpusTotals
    weights: np.ndarray


def fit_mixture(blocks: DataFrame, order: int) -> Mixture:
    """Fit the mixture weights on the materialized output of `count_ngrams`."""
    totals = _compute_corpus_totals(blocks)
    histogram = (
        blocks.mapInArrow(
            partial(_compute_held_out_cells, totals), "cell long, tokens long"
        )
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    shape = ((order + 1) * _OCTAVES, *[_LEVELS] * order)
    bucket, *levels = np.unravel_index(histogram["cell"].to_numpy(), shape)
    level_probs = np.append(2.0 ** (-np.arange(_LEVELS - 1) / _LEVELS_PER_OCTAVE), 0)
    uniform = np.full(len(bucket), 1 / (totals.types + 1))
    estimates = np.stack([uniform, *(level_probs[level] for level in levels)], axis=1)
    return Mixture(
        totals, fit_mixture_weights(bucket, estimates, histogram["tokens"].to_numpy())
    )


def _score_batches(
    mixture: Mixture, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_docs, train_tokens, vocab_size = mixture.totals
    for block in CountedBlock.read(batches):
        unigram_counts = block.counts[0]
        token_totals = np.broadcast_to(train_tokens, len(unigram_counts))
        bucket, estimates = _compute_ngram_estimates(
            block.counts, block.lengths, token_totals, n_docs
        )
        components = zip(mixture.weights.T, [1 / (vocab_size + 1), *estimates])
        probability = sum(
            weights.take(bucket) * estimate for weights, estimate in components
        )
        sum_by_doc = partial(
            np.add.reduceat, indices=segment_offsets(block.lengths)[:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.training,
                "n_tokens": block.lengths,
                "n_known": sum_by_doc(unigram_counts > 0, dtype=np.int64),
                "train_tokens": np.full(len(block.lengths), train_tokens),
                "base_score": sum_by_doc(
                    np.log10((unigram_counts + 1) / (train_tokens + vocab_size + 1))
                ),
                "score": sum_by_doc(np.log10(probability)),
            }
        )


def score_texts(
    docs: DataFrame, training: Column, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where `training` is true and return the log10 probability of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; a null or
    empty text has only the end token. N-grams are not pruned. Out-of-vocabulary words share one
    extra vocabulary entry, so every score is 0 if there is no training text. Duplicate rows are
    counted each time. IDs are passed through, so they may be null or duplicated. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.

    Output columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (a unigram baseline with add-one smoothing) and `score`.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    texts = select_ids_and_texts(
        docs, F.coalesce(training, F.lit(False)).alias("training")
    )
    blocks = materialize_scratch_table(count_ngrams(texts, order, block_bytes))
    schema = """
        doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double
    """
    return blocks.mapInArrow(
        partial(_score_batches, fit_mixture(blocks, order)), schema
    )
