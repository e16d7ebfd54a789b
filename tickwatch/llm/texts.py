"""Utilities for representing text batches as flat arrays of bytes, characters or words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickwatch.llm.arrays import segment_offsets, run_start_mask

BATCH_BYTES = 2 << 20

# The word separator emitted by `fold`.
SEPARATOR_CODE = 0

# Overhead added to each row's size, so that batches of tiny texts also have a bounded row count.
_ROW_BYTES = 256


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries, to at most `max_bytes` of `text` plus one row."""
    for batch in filter(len, batches):
        offsets = segment_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        chunk_ids = offsets[:-1] * (offsets[-1] // max_bytes + 1) // offsets[-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def get_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and each text's offset."""
    _, offsets, data = texts.cast(pa.string()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_characters(
    texts: pa.StringArray, encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map characters through `encode_char` and return the flat codes and each text's offset."""
    code_points = np.frombuffer(
        str(get_utf8_buffer(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), np.uint32)
    lookup_table[counts > 0] = [
        encode_char(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup_table.take(code_points), segment_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class NormalizedTexts(NamedTuple):
    """Concatenated normalized texts. `sources` maps each symbol to its original character index."""

    symbols: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    source_offsets: np.ndarray


def fold(texts: pa.StringArray, is_word_char: Callable[[str], bool]) -> NormalizedTexts:
    """Lowercase word characters and collapse each non-word run into one `SEPARATOR_CODE`."""
    symbols, offsets = encode_characters(
        texts,
        lambda char: ord(char.lower()[0]) if is_word_char(char) else SEPARATOR_CODE,
    )
    keep_mask = symbols != SEPARATOR_CODE
    keep_mask[1:] |= symbols[:-1] != SEPARATOR_CODE
    sources = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        symbols.take(sources), np.searchsorted(sources, offsets), sources, offsets
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: flat `codes` into `vocabulary`, and word `counts` per text."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts on runs of ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    counts = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hashes_of(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across batches and processes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


class WordIndex:
    """An append-only index of `words` that uses a fraction of the memory of a dict."""

    def __init__(self, words: pa.StringArray = pa.array([], pa.string())) -> None:
        self.words = words[:0]
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)
        self.extend(words)

    def extend(self, words: pa.StringArray) -> np.ndarray:
        """Append words and return their indices."""
        hashes = hashes_of(words)
        indices = np.arange(len(words)) + len(self.words)
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(self._places, insertion_points, indices[order])
        self.words = pa.concat_arrays([self.words, words])
        return indices

    def find(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's index, or -1. Hash collisions can cause misses, never false hits."""
        if not len(self.words):
            return np.full(len(words), -1)
        indices = self._places.take(
            np.searchsorted(self._hashes, hashes_of(words)), mode="clip"
        )
        return np.where(pc.equal(self.words.take(indices), words), indices, -1)
