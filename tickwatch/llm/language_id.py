"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by rotating its letter
vectors by position and multiplying them (binding). A text vector is the sum of its trigram vectors
(bundling), and a language prototype is the sum over all its training texts. The predicted language
is the one whose prototype has the highest cosine similarity to the text.

Letter vectors are derived from code points, so any script works without a lookup table. Each task
pre-aggregates its own texts, so only a few vectors per task are shuffled.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.arrays import to_list_array, mix64, run_start_mask
from tickwatch.llm.documents import select_ids_and_texts, map_texts, sanitize_text
from tickwatch.llm.texts import SEPARATOR_CODE, split_batches_by_size, fold

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Encode texts in small batches to reuse trigram vectors across texts while keeping the
# text-by-trigram matrix small for any script.
_TEXTS_PER_BUNDLE = 64
_TRIGRAMS_PER_STEP = 256


def _is_word_char(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM"


def _letter_bits(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each letter's vector packed into 64-bit words, where a set bit represents -1."""
    n_words = dimensions // 64
    return mix64(letters[:, None] * n_words + np.arange(n_words))


def bundle_trigrams(
    texts: pa.StringArray, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of the texts in each group, indexed by zero-based group ID.

    One trigram is centred on each letter, and words are padded with a separator on both sides.
    """
    folded = fold(texts, _is_word_char)
    n_groups = int(group_ids.max()) + 1
    symbols = np.insert(folded.symbols, folded.offsets, SEPARATOR_CODE)
    is_present = np.bincount(symbols) > 0
    alphabet = np.flatnonzero(is_present)
    codes = (np.cumsum(is_present) - 1).take(symbols)

    keys = (codes[:-2] * len(alphabet) + codes[1:-1]) * len(alphabet) + codes[2:]
    keys = keys * n_groups + np.repeat(group_ids, np.diff(folded.offsets) + 1)[1:]
    keys, counts = np.unique(keys[symbols[1:-1] != SEPARATOR_CODE], return_counts=True)
    trigram, group_idx = np.divmod(keys, n_groups)
    is_new_trigram = run_start_mask(trigram)
    column_idx = np.cumsum(is_new_trigram) - 1
    letter_indices = np.unravel_index(trigram[is_new_trigram], (len(alphabet),) * 3)

    bits = _letter_bits(alphabet, dimensions)
    first, second, third = (np.roll(bits, shift, axis=1) for shift in (2, 1, 0))
    negative_counts = np.zeros((n_groups, dimensions), np.float32)
    for start in range(0, int(is_new_trigram.sum()), _TRIGRAMS_PER_STEP):
        a, b, c = (
            indices[start : start + _TRIGRAMS_PER_STEP] for indices in letter_indices
        )
        trigram_bits = np.unpackbits(
            (first[a] ^ second[b] ^ third[c]).view(np.uint8), axis=1
        )
        entries = slice(
            *np.searchsorted(column_idx, [start, start + _TRIGRAMS_PER_STEP])
        )
        weights = np.zeros((n_groups, len(trigram_bits)), np.float32)
        weights[group_idx[entries], column_idx[entries] - start] = counts[entries]
        negative_counts += weights @ trigram_bits.astype(np.float32)
    return np.bincount(group_idx, counts, n_groups)[:, None] - 2.0 * negative_counts


def _bundle_languages(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums_by_lang = defaultdict(float)
    for batch in split_batches_by_size(batches):
        langs = batch["lang"].dictionary_encode()
        vectors = bundle_trigrams(batch["text"], langs.indices.to_numpy(), dimensions)
        for lang, vector in zip(langs.dictionary.to_pylist(), vectors):
            sums_by_lang[lang] += vector
    if sums_by_lang:
        vectors = np.stack(list(sums_by_lang.values())).astype(np.int64)
        yield pa.record_batch(
            {"lang": list(sums_by_lang), "vector": to_list_array(vectors)}
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, with one L2-normalized prototype row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its cosine similarity to that prototype."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        vectors = bundle_trigrams(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        scores = (_l2_normalize(vectors) @ self.prototypes.T).round(12)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        preds = np.take(self.languages, scores.argmax(axis=1))
        return (
            np.where(has_letter, preds, UNDETERMINED),
            scores.max(axis=1).clip(0, 1) * has_letter,
        )


def fit_language_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype per `lang` from the full `text` of its rows.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time.
    To bound the model size, raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text()
    ).dropna()
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the column lang has over {MAX_LANGUAGES} values")
    sums = (
        map_texts(
            labelled,
            partial(_bundle_languages, dimensions),
            "lang string, vector array<long>",
        )
        .select("lang", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    vectors = sums["value"].to_numpy().astype(float).reshape(-1, dimensions)
    nonzero_rows = np.flatnonzero(vectors.any(axis=1))
    languages = sums["lang"].take(nonzero_rows * dimensions).to_pylist()
    return LanguageProfiles(tuple(languages), _l2_normalize(vectors[nonzero_rows]))


def _predict_languages(
    profiles: LanguageProfiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        starts = range(0, len(batch), _TEXTS_PER_BUNDLE)
        predictions = [
            profiles.nearest(batch["text"].slice(start, _TEXTS_PER_BUNDLE))
            for start in starts
        ]
        languages, scores = map(np.concatenate, zip(*predictions))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
        )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (cosine similarity, 0 to 1) for each row.

    Null texts and texts without letters get `und` and a score of 0, as do all texts if `profiles`
    has no languages. Ties are broken alphabetically. IDs are passed through, so they may be null or
    duplicated. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    schema = "doc_id long, lang_pred string, score double"
    return map_texts(
        select_ids_and_texts(docs), partial(_predict_languages, profiles), schema
    )
