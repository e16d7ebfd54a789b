"""Small test corpora. All words, documents and pages are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df
from tickwatch.schemas import STRING, LONG, build_schema

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=STRING)
PAGE_SCHEMA = build_schema(page_id=LONG, url=STRING, html=STRING)
BENCHMARK_ITEM_SCHEMA = build_schema(item_id=LONG, text=STRING)

SYLLABLES = "ba ce di fo gu han jel kim lor mus ne pa qui ro sa te vo wi".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words. Texts with the same seed share a prefix."""
    rng, words = random.Random(seed), []
    for position in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        words.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def replace_random_words(text: str, num_changes: int, seed: int) -> str:
    """Return the text with `num_changes` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "A",
    "É",
    "é",
    "e\u0301",
    "12 345 ...",
    "  two\n\n\nlines \n",
    "no\u00a0break \u2003 space\x85 \x1c end",
    "It's <|endoftext|> \n<|startoftext|>x <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ǅ ß \u0301x",
    "東京は晴れ 🚀🚀 \x00 zero",
    "x" * 5000,
    "same " * 3000,
]

# Exceeds the batch size that tasks use to split their input.
VERY_LONG_TEXT = generate_text(99, 400_000)

# Edge-case texts, followed by a duplicate row, a duplicate id and two rows with null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    *[(100, generate_text(1, 40))] * 2,
    (101, generate_text(2, 30)),
    (101, generate_text(3, 30)),
    (None, generate_text(4, 20)),
    (None, None),
]


def table(spark: SparkSession, schema, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def collect_sorted_tuples(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples for order-insensitive comparison."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=repr)


def tokenize_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
