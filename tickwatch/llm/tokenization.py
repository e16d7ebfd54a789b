"""Encode text with `tokenizers` once per distinct pre-token instead of once per occurrence."""

import os
from array import array
from itertools import batched, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickwatch.llm.arrays import segment_offsets, concat_ranges
from tickwatch.llm.texts import WordIndex, get_utf8_buffer

# Used to verify that encoding pre-tokens separately matches encoding the full text.
PROBE_TEXT = "It's  a probe,\n\n\twith 1234 Zeichen... café 東京 \n"

# ASCII whitespace bytes, and the UTF-8 lead bytes of all other whitespace characters.
_ASCII_WHITESPACE_BYTES = list(b" \t\n\v\f\r")
_OTHER_WHITESPACE_LEAD_BYTES = [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]

_PRE_TOKENS_PER_CALL = 48
_MAX_REMEMBERED_BYTES = 12 << 20


def read_tokenizer_json(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON, which is shipped with the job so executors do not need the file.

    `directory` defaults to the `TOKENIZER_DIR` environment variable.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def load(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pre_tokens(
    tokenizer: Tokenizer, pre_tokens: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all pre-tokens and the token count of each."""
    ids = [np.empty(0, np.uint32)]
    counts = [np.empty(0, np.int64)]
    for batch in batched(
        pre_tokens.to_numpy(zero_copy_only=False), _PRE_TOKENS_PER_CALL
    ):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return np.concatenate(ids), np.concatenate(counts)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token, or None if the tokenizer may not preserve all bytes."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    byte_lengths = [
        len(tokenizer.id_to_token(token_id) or "")
        for token_id in range(tokenizer.get_vocab_size())
    ]
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())
    return np.array(byte_lengths)


class CachingEncoder:
    """An encoder that caches the token ids of recent words and matches full-text tokenization.

    Text is split before the last character of each whitespace run, as the tokenizer would split it,
    unless the next byte could start more whitespace or a special token. It is also split between an
    ASCII letter and a period or comma, which greatly reduces the number of distinct words.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = load(tokenizer_json)
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        ambiguous_bytes = [
            *_ASCII_WHITESPACE_BYTES,
            *_OTHER_WHITESPACE_LEAD_BYTES,
            *(t.content.encode()[0] for t in special_tokens),
        ]
        self._is_space = np.isin(np.arange(256), _ASCII_WHITESPACE_BYTES)
        self._starts_word = ~np.isin(np.arange(256), ambiguous_bytes)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()
        expected_ids = self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                "this tokenizer's ids for a word depend on the words around it"
            )

    def _forget(self) -> None:
        self._known = WordIndex()
        self._ids, self._counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _encode_new(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode_pre_tokens`, but twice as fast when byte offsets can map tokens to words."""
        if self._token_bytes is None:
            return encode_pre_tokens(self._tokenizer, words)
        data, offsets = get_utf8_buffer(words)
        starts = offsets[:-1]
        can_concat = (
            self._is_space[data[starts]]
            & self._starts_word[data.take(starts + 1, mode="clip")]
        )
        can_concat &= np.diff(offsets) > 1
        can_concat[::_PRE_TOKENS_PER_CALL] = False
        ids = array("I")
        for start, end in pairwise([*starts[~can_concat], len(data)]):
            batch = [str(data[start:end], "utf-8")]
            ids.extend(
                self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[
                    0
                ].ids
            )
        ids = np.array(ids, np.uint32)
        return ids, np.diff(
            np.searchsorted(segment_offsets(self._token_bytes[ids]), offsets)
        )

    def _look_up(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any misses."""
        if self._known.words.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        cache_indices = self._known.find(encoded.dictionary)
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = self._known.extend(new_words)
        ids, counts = self._encode_new(new_words)
        self._ids, self._counts = np.append(self._ids, ids), np.append(
            self._counts, counts
        )
        return cache_indices[encoded.indices.to_numpy()]

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        data, offsets = get_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_candidates = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary[space_candidates] = (
            self._is_space[data[space_candidates]]
            & self._starts_word[data[space_candidates + 1]]
        )
        punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punct_positions] = np.isin(
            data[punct_positions - 1], list(ascii_letters.encode())
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        cache_indices = self._look_up(words)
        starts = segment_offsets(self._counts)
        return [
            self._ids.take(
                concat_ranges(starts.take(indices), self._counts.take(indices))
            )
            for indices in np.split(
                cache_indices, np.searchsorted(boundaries, offsets[1:])
            )[:-1]
        ]
