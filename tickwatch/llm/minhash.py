"""Shingle sets, MinHash signatures, LSH band keys and parity bitmaps for batches of texts."""

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwatch.llm.arrays import (
    mix64,
    segment_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from tickwatch.llm.texts import hashes_of, split_words

PARITY_WORDS = 32


class ShingleSets(NamedTuple):
    """Each text's distinct 64-bit shingle hashes, sorted ascending and concatenated."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per text."""
        return [
            self.hashes[start:end]
            for start, end in pairwise(segment_offsets(self.sizes))
        ]


def compute_shingle_sets(texts: pa.StringArray, shingle_words: int) -> ShingleSets:
    """Hash each text's distinct shingles of `shingle_words` words, with A-Z lowercased.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hashes_of(words.vocabulary).take(words.codes)
    offsets = segment_offsets(words.counts)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_ids = segment_ids(shingle_counts)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    words_left = offsets[1:].take(text_ids) - starts
    hashes = np.zeros(len(starts), np.uint64)
    for pos in range(shingle_words):
        hashes = mix64(
            hashes + word_hashes.take(starts + pos, mode="clip") * (pos < words_left)
        )
    for start, end in pairwise(segment_offsets(shingle_counts)):
        hashes[start:end].sort()
    is_first = run_start_mask(text_ids, hashes)
    return ShingleSets(
        hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
    )


def compute_signatures(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures with optimal densification (Shrivastava, 2017).

    The hash range is split into bins, each storing its minimum hash. An empty bin copies the first
    non-empty bin in its own random probe sequence, which is the same for all sets. The probability
    that two sets match in a bin then equals their Jaccard similarity.
    """
    text_ids = segment_ids(sets.sizes)
    bin_ids = ((sets.hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)
    is_bin_min = run_start_mask(text_ids, bin_ids)
    signatures = np.zeros((len(sets.sizes), n_bins), np.uint64)
    filled = np.zeros(signatures.shape, bool)
    signatures[text_ids[is_bin_min], bin_ids[is_bin_min]] = sets.hashes[is_bin_min]
    filled[text_ids[is_bin_min], bin_ids[is_bin_min]] = True

    rows, empty_bins = np.nonzero(~filled & (sets.sizes > 0)[:, None])
    for attempt in count():
        if not len(rows):
            return signatures
        probed_bins = (
            mix64(np.arange(n_bins) + attempt * n_bins) % np.uint64(n_bins)
        ).astype(np.int64)[empty_bins]
        hit = filled[rows, probed_bins]
        signatures[rows[hit], empty_bins[hit]] = signatures[rows[hit], probed_bins[hit]]
        rows, empty_bins = rows[~hit], empty_bins[~hit]


def compute_band_keys(sets: ShingleSets, bands: int, band_size: int) -> np.ndarray:
    """Return an LSH bucket key per set and band, hashed from the band index and its bin values."""
    banded = compute_signatures(sets, bands * band_size).reshape(-1, band_size, bands)
    keys = np.arange(bands, dtype=np.uint64)
    for pos in range(band_size):
        keys = mix64(keys + banded[:, pos])
    return keys.view(np.int64)


def compute_parity_bitmaps(sets: ShingleSets) -> np.ndarray:
    """Return a bitmap per set, in which each shingle toggles one bit.

    Shared shingles toggle the same bits, so the Hamming distance between two bitmaps is at most the
    size of the sets' symmetric difference. Filtering on it therefore produces no false negatives
    (Sandes et al., 2020).
    """
    n_bits = 64 * PARITY_WORDS
    bit_indices = segment_ids(sets.sizes) * n_bits + (
        sets.hashes % np.uint64(n_bits)
    ).astype(np.int64)
    parity = np.bincount(bit_indices, minlength=len(sets.sizes) * n_bits) % 2 == 1
    return np.packbits(parity).view(np.int64).reshape(-1, PARITY_WORDS)
