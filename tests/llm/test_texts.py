"""Tests that compare the array helpers with pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwatch.llm import texts as text_arrays
from tickwatch.llm.arrays import compress, decompress, segment_offsets
from tickwatch.llm.texts import (
    SEPARATOR_CODE,
    WordIndex,
    split_batches_by_size,
    fold,
    split_words,
)

TEXTS = st.lists(
    st.text(" \t\n\x0b\x1c\xa0aAbÉİ.東🚀", max_size=12), min_size=1, max_size=6
)
deterministic_settings = settings(derandomize=True, deadline=None, database=None)


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_compression_round_trip(numbers):
    assert decompress(compress(np.array(numbers, np.uint64))).tolist() == numbers


@deterministic_settings
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        flat_words[start:end] for start, end in pairwise(segment_offsets(words.counts))
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@deterministic_settings
@given(TEXTS)
def test_fold_preserves_words_and_source_positions(texts):
    folded = fold(pa.array(["skipped", *texts])[1:], str.isalnum)
    for text, (start, end) in zip(texts, pairwise(folded.offsets)):
        words = "".join(
            char.lower()[0] if char.isalnum() else " " for char in text
        ).split()
        assert "".join(map(chr, folded.symbols[start:end])).strip(
            chr(SEPARATOR_CODE)
        ) == chr(SEPARATOR_CODE).join(words)
    source_chars = ["".join(texts)[position] for position in folded.sources]
    assert [char.isalnum() for char in source_chars] == (
        folded.symbols != SEPARATOR_CODE
    ).tolist()


@deterministic_settings
@given(st.lists(st.integers(0, 5000), max_size=40))
def test_batches_are_size_bounded_and_preserve_all_rows(lengths):
    texts = ["x" * length for length in lengths]
    input_batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        batch["text"].to_pylist()
        for batch in split_batches_by_size([input_batch], 4000)
    ]
    assert sum(chunks, []) == texts
    assert all(chunk and sum(map(len, chunk[:-1])) <= 4000 for chunk in chunks)


def test_word_index_finds_words_and_handles_hash_collisions(monkeypatch):
    index = WordIndex(pa.array(["a", "b"]))
    assert index.extend(pa.array(["東"])).tolist() == [2]
    assert index.find(pa.array(["東", "c", "a"])).tolist() == [2, -1, 0]
    monkeypatch.setattr(
        text_arrays, "hashes_of", lambda words: np.zeros(len(words), np.uint64)
    )
    assert WordIndex(pa.array(["a"])).find(pa.array(["b", "a"])).tolist() == [-1, 0]
