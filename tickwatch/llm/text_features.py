"""Surface text features that are comparable across text lengths and space-delimited languages."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwatch.llm.arrays import mix64, segment_ids, concat_ranges
from tickwatch.llm.texts import EncodedWords, encode_characters, split_words

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "stop",
    "mark",
    "symbol",
)
FEATURES = (
    *CHARACTER_CLASSES,
    "log_word_length",
    "short_words",
    "words_without_letters",
    "words_with_symbols",
    "word_concentration",
    "repeated_words",
    "repeated_pairs",
    "repeated_triples",
)

# Long texts naturally repeat words, so count unigram and bigram repeats per segment of this size.
_SEGMENT_WORDS = 200

# Prose punctuation: clause separators, and less common marks such as quotes and dashes.
_SEPARATOR_PUNCTUATION = ".,;:。、，"
_OTHER_PUNCTUATION = "!?'\"()-–—‘’“”«»¿¡"


def _classify_character(char: str) -> int:
    if unicodedata.category(char)[0] in "LM":
        char_class = "upper" if char.isupper() else "lower"
    elif char.isspace():
        char_class = "line_break" if char == "\n" else "space"
    elif char.isnumeric():
        char_class = "digit"
    else:
        char_class = (
            "stop"
            if char in _SEPARATOR_PUNCTUATION
            else "mark" if char in _OTHER_PUNCTUATION else "symbol"
        )
    return CHARACTER_CLASSES.index(char_class)


def _compute_character_ratios(texts: pa.StringArray) -> np.ndarray:
    class_ids, offsets = encode_characters(texts, _classify_character)
    lengths = np.diff(offsets)
    n_classes = len(CHARACTER_CLASSES)
    flat_indices = np.repeat(np.arange(len(texts)) * n_classes, lengths) + class_ids
    counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _compute_word_features(words: EncodedWords) -> list[np.ndarray]:
    text_ids = segment_ids(words.counts)
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False).take(words.codes)
        return np.bincount(text_ids, values, n_texts) / n_words

    word_lengths = pc.utf8_length(words.vocabulary)
    trimmed_words = pc.utf8_trim(words.vocabulary, _SEPARATOR_PUNCTUATION)
    features = [
        np.log1p(mean_per_text(word_lengths)),
        mean_per_text(pc.less_equal(word_lengths, 3)),
        mean_per_text(pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))),
        mean_per_text(pc.invert(pc.utf8_is_alnum(trimmed_words))),
    ]
    word_segments = (
        concat_ranges(np.zeros_like(words.counts), words.counts) // _SEGMENT_WORDS
    )
    hashes = np.zeros(len(text_ids), np.uint64)
    for offset in range(3):
        hashes = mix64(
            hashes[: len(text_ids[offset:])] + words.codes[offset:].astype(np.uint64)
        )
        scoped_hashes = (
            hashes
            if offset == 2
            else mix64(hashes + word_segments[offset:].astype(np.uint64))
        )
        # Pack the text index into the top 16 bits of the key and the n-gram hash into the lower 48.
        keys = text_ids[offset:].astype(np.uint64) << 48 | scoped_hashes >> 16
        keys, counts = np.unique(
            keys[text_ids[offset:] == text_ids[: len(keys)]], return_counts=True
        )
        key_text_ids = (keys >> 48).astype(np.int64)
        if offset == 0:
            equal_pairs = np.bincount(key_text_ids, counts * (counts - 1), n_texts)
            features.append(
                np.sqrt(equal_pairs / n_words / np.minimum(n_words, _SEGMENT_WORDS))
            )
        features.append(np.bincount(key_text_ids, counts - 1, n_texts) / n_words)
    return features


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Compute one row of `FEATURES` per full text in a bounded batch. Empty texts yield zeros."""
    columns = [
        _compute_character_ratios(texts),
        *_compute_word_features(split_words(texts)),
    ]
    return np.column_stack(columns).astype(np.float32)
