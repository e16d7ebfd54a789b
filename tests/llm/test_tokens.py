"""Tests that check sequence packing and token counts against the tokenizer run on whole texts."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    collect_sorted_tuples,
)
from tickwatch.llm import tokenization
from tickwatch.llm.packing import SequenceLimits, Piece, fill_sequences, pack_examples
from tickwatch.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tickwatch.llm.token_counts import count_tokens
from tickwatch.llm.tokenization import CachingEncoder, load, read_tokenizer_json

FRAGMENTS = [*" \n\t\r\xa0\u2003\x85\x1f\u3000a1.,<é'東", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def byte_level():
    return read_tokenizer_json(PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, COUNTING_TOKENIZER])
def encoders(request):
    tokenizer_json = read_tokenizer_json(request.param)
    return CachingEncoder(tokenizer_json), load(tokenizer_json)


def encode_whole_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


def unpack_token_ids(pieces):
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id]) and 4 * piece.length == len(
            piece.ids
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    return ids_by_doc


@settings(max_examples=1000, derandomize=True, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_caching_encoder_matches_whole_text_encoding(encoders, texts):
    caching_encoder, tokenizer = encoders
    actual = caching_encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        encode_whole_text(tokenizer, text) for text in texts
    ]


def test_token_ids_are_correct_after_word_cache_overflow(encoders, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_BYTES", 2000)
    caching_encoder, tokenizer = encoders
    for text in (generate_text(seed, 100) for seed in range(10)):
        assert caching_encoder.encode(pa.array([text]))[
            0
        ].tolist() == encode_whole_text(tokenizer, text)


def test_packs_each_token_exactly_once_with_low_padding(spark, byte_level):
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        *(generate_text(i, 7 * i % 900) for i in range(400)),
    ]
    pieces = pack_examples(
        documents(spark, enumerate(texts)), byte_level, 1, pool_size=300
    ).collect()
    tokenizer = load(byte_level)
    assert unpack_token_ids(pieces) == {
        i: [*encode_whole_text(tokenizer, text), 1] for i, text in enumerate(texts)
    }
    token_capacity = 2048 * len(validate_sequences(pieces, SequenceLimits()))
    assert sum(piece.length for piece in pieces) > 0.99 * token_capacity


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, byte_level):
    # Synthetic examples covering long prompts, long responses and very short exchanges.
    sizes = [(40, 2), (2, 22), (1, 1), (1, 1), (1, 1), (150, 90)]
    rows = [
        (i, generate_text(i, sizes[i % 6][1]), generate_text(-i, sizes[i % 6][0]))
        for i in range(120)
    ]
    examples_df = spark.createDataFrame(
        [*rows, (999, None, None)], "doc_id long, text string, ask string"
    )
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=96)
    tokenizer = load(byte_level)
    pieces = pack_examples(examples_df, byte_level, 7, limits, prompt="ask").collect()
    sequences = validate_sequences(pieces, limits)
    ids_by_doc = unpack_token_ids(pieces)
    assert ids_by_doc[999] == [7] and max(map(len, sequences)) == limits.segments
    for doc_id, response, prompt in rows:
        response_ids = [*encode_whole_text(tokenizer, response), 7]
        assert ids_by_doc[doc_id] == encode_whole_text(tokenizer, prompt) + response_ids
        assert sum(
            piece.loss_tokens for piece in pieces if piece.doc_id == doc_id
        ) == len(response_ids)


def test_dot_product_heuristic_pairs_complementary_pieces():
    demands = [(50, 5), (50, 5), (45, 40), (45, 40)]
    pieces = [
        Piece(i, 0, length, loss_tokens, length, b"")
        for i, (length, loss_tokens) in enumerate(demands)
    ]
    # Longest-first packing would group the first two pieces and need three sequences.
    sequences = fill_sequences(
        pieces, SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


def test_packing_is_order_independent_with_duplicate_and_null_ids(spark, byte_level):
    docs_df = documents(spark, EDGE_CASE_ROWS).coalesce(1)
    first_df, second_df = (
        pack_examples(
            docs_df.orderBy(F.xxhash64("text", F.lit(seed))).limit(99), byte_level, 1
        )
        for seed in (1, 2)
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
    assert collect_sorted_tuples(
        first_df.filter("start = 0").select("doc_id")
    ) == collect_sorted_tuples(docs_df.select("doc_id"))


@pytest.mark.parametrize("max_frequent", [0, 300, 1_000_000])
def test_token_counts_are_independent_of_join_split(spark, max_frequent):
    rows = [
        *EDGE_CASE_ROWS,
        (200, VERY_LONG_TEXT),
        *((300 + i, generate_text(i, i)) for i in range(100)),
    ]
    tokenizer_json = read_tokenizer_json(COUNTING_TOKENIZER)
    tokenizer = load(tokenizer_json)
    expected = [
        (doc_id, len((text or "").encode()), len(encode_whole_text(tokenizer, text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        count_tokens(documents(spark, rows), tokenizer_json, max_frequent)
    ) == collect_sorted_tuples(expected)


def test_count_tokens_rejects_whitespace_preserving_tokenizer(spark, byte_level):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(documents(spark, []), byte_level)
