"""Annotate each token in a corpus with the training counts of the n-grams ending at that token.

The n-gram table grows with the corpus, so it cannot be broadcast or collected, and one row per
token would shuffle many times the input size. Instead, the corpus is split into bounded blocks:

1. Each block sends a request with its distinct n-grams and their local training counts, sharded by
   64-bit hash. An n-gram is shuffled once per block, regardless of its frequency.
2. Each shard sums the counts and responds to each block with the totals in request order.
3. Each block is cogrouped with its responses, and the totals are mapped back to its tokens.

Rows store compressed arrays, one per (block, shard) pair. To keep the number of pairs from growing
quadratically, a shard serves at most a few hundred blocks. Beyond that, blocks are grouped, and
each group merges its requests and forwards them recursively to finer-grained shards.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.arrays import (
    compress,
    delta_compress,
    decompress,
    decompress_rising,
    factorise,
    mix64,
    segment_offsets,
    segment_ids,
    run_start_mask,
)
from tickwatch.llm.documents import map_texts
from tickwatch.llm.texts import split_batches_by_size, hashes_of, split_words
from tickwatch.session import (
    SHUFFLE_PARTITIONS,
    materialize_scratch_table,
    temporary_conf,
)

BLOCK_BYTES = 12 << 20
FAN_IN = 256
_TOKENS_PER_ROW = 1 << 18
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Hash of the end-of-text token.
_END_TOKEN = 0

_DOCUMENTS_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>"
_REQUEST_SCHEMA = "n long, shard long, asker long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "n long, shard long, asker long, totals binary"


class CountedBlock(NamedTuple):
    """A block of documents with their per-token n-gram counts in flat arrays.

    For the n-gram ending at each token, `counts` holds its frequency in all training texts and
    `own_counts` its frequency in the token's document. Both have one array per order, from 1 up.
    """

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    counts: list[np.ndarray]
    own_counts: list[np.ndarray]

    def to_row(self) -> pa.RecordBatch:
        """Serialize to one row, dictionary-encoding `counts` because it has low cardinality."""
        dictionaries, indices = zip(*map(factorise, self.counts))
        doc_columns = {
            name: _to_single_list_array(getattr(self, name))
            for name in ("doc_ids", "training", "lengths")
        }
        arrays = {
            "levels": dictionaries,
            "places": indices,
            "own_counts": self.own_counts,
        }
        return pa.record_batch(
            doc_columns | {k: [list(map(compress, v))] for k, v in arrays.items()}
        )

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["CountedBlock"]:
        """Deserialize the output of `count_ngrams`, yielding one block per row."""
        for row in _iter_rows(batches):
            dictionaries, indices, own_counts = (
                [decompress(data).view(np.int64) for data in row[name].as_py()]
                for name in ("levels", "places", "own_counts")
            )
            training, lengths = (
                np.array(row[name].values) for name in ("training", "lengths")
            )
            counts = list(map(np.take, dictionaries, indices))
            yield cls(row["doc_ids"].values, training, lengths, counts, own_counts)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag `values` by one token, using `fill_value` for the first token of each document."""
    shifted = np.roll(values, 1)
    shifted[segment_offsets(lengths)[:-1]] = fill_value
    return shifted


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, block_bytes):
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes = hashes_of(words.vocabulary)
        # Give frequent words small codes and sort hashes within each log2 frequency bin, so that
        # both compress well.
        by_frequency = np.lexsort([hashes, -np.frexp(np.bincount(words.codes))[1]])
        yield pa.record_batch(
            {
                "doc_ids": _to_single_list_array(batch["doc_id"]),
                "training": _to_single_list_array(batch["training"]),
                "lengths": _to_single_list_array(words.counts + 1),
                "vocabulary": [delta_compress(hashes[by_frequency])],
                "codes": [compress(np.argsort(by_frequency).take(words.codes))],
            }
        )


def _hash_ngrams(
    block: pa.StructScalar, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the block's sorted distinct n-gram hashes, and each token's index into them."""
    lengths = np.array(block["lengths"].values)
    vocabulary = np.append(
        decompress_rising(block["vocabulary"].as_py()), np.uint64(_END_TOKEN)
    )
    codes = decompress(block["codes"].as_py()).astype(np.int32)
    codes = np.insert(codes, np.cumsum(lengths - 1), len(vocabulary) - 1)
    hashes, indices = factorise(vocabulary)
    indices = indices[codes]
    yield 1, hashes, indices
    for n in range(2, order + 1):
        hashes, indices = factorise(
            mix64(
                lag_within_documents(mix64(hashes)[indices], lengths, n)
                + vocabulary[codes]
            )
        )
        yield n, hashes, indices


def _shard_count_requests(
    n: int, requester_id: int, hashes: np.ndarray, counts: np.ndarray, shards: int
) -> pa.Table:
    """Range-partition sorted hashes and their counts into one request row per non-empty shard."""
    shard_ids = (hashes >> 32) * np.uint64(shards) >> 32
    return pa.Table.from_pylist(
        [
            {
                "n": n,
                "shard": int(shard_ids[start]),
                "asker": requester_id,
                "hashes": delta_compress(hashes[start:end]),
                "counts": compress(counts[start:end]),
            }
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids)]
            )
        ]
    )


def _emit_count_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        training_mask = np.repeat(
            np.array(block["training"].values), block["lengths"].values
        )
        for n, hashes, indices in _hash_ngrams(block, order):
            counts = np.bincount(indices[training_mask], minlength=len(hashes))
            yield from _shard_count_requests(
                n, block["block"].as_py(), hashes, counts, shards
            ).to_batches()


class _MergedCounts:
    """The distinct n-grams from multiple requests, with their summed counts."""

    def __init__(self, requests: pa.Table) -> None:
        requested_hashes = map(decompress_rising, requests["hashes"].to_pylist())
        self.hashes, self._places = factorise(np.concatenate(list(requested_hashes)))
        counts = [
            decompress(data).astype(float) for data in requests["counts"].to_pylist()
        ]
        self.counts = np.bincount(self._places, np.concatenate(counts))
        self._offsets = segment_offsets(list(map(len, counts)))
        self._askers = requests.select(["n", "shard", "asker"])

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request, containing the totals for its n-grams."""
        request_totals = (
            totals[self._places[start:end]] for start, end in pairwise(self._offsets)
        )
        return self._askers.append_column(
            "totals", pa.array(map(compress, request_totals))
        )


def _concat_responses_by_shard(responses: pa.Table) -> np.ndarray:
    return np.concatenate(
        [*map(decompress, responses.sort_by("shard")["totals"].to_pylist())]
    )


def _resolve_count_requests(
    requests: DataFrame, n_requesters: int, shards: int, fan_in: int
) -> DataFrame:
    """Return the counts of each request's n-grams, summed across all requesters."""
    n_groups = math.ceil(n_requesters / fan_in)
    split_factor = min(n_groups, fan_in)

    def build_responses(shard_requests: pa.Table) -> pa.Table:
        merged = _MergedCounts(shard_requests)
        return merged.answers(merged.counts)

    def forward_requests(shard_requests: pa.Table) -> pa.Table:
        merged = _MergedCounts(shard_requests)
        n = shard_requests["n"][0].as_py()
        group = shard_requests["group"][0].as_py()
        return _shard_count_requests(
            n, group, merged.hashes, merged.counts, shards * split_factor
        )

    def route_responses(
        shard_requests: pa.Table, shard_responses: pa.Table
    ) -> pa.Table:
        return _MergedCounts(shard_requests).answers(
            _concat_responses_by_shard(shard_responses)
        )

    if n_groups <= 1:
        return requests.groupBy("n", "shard").applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        )
    group = F.pmod(F.xxhash64("asker"), n_groups)
    grouped_requests = materialize_scratch_table(
        requests.withColumn("group", group)
    ).groupBy("n", "shard", "group")
    responses = _resolve_count_requests(
        grouped_requests.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        n_groups,
        shards * split_factor,
        fan_in,
    )
    keyed_responses = materialize_scratch_table(responses).withColumn(
        "coarse", F.expr(f"shard DIV {split_factor}")
    )
    return grouped_requests.cogroup(
        keyed_responses.groupBy("n", "coarse", "asker")
    ).applyInArrow(route_responses, _RESPONSE_SCHEMA)


def _count_within_documents(
    ngram_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    _, doc_ngram_ids = factorise(segment_ids(lengths) << 32 | ngram_indices)
    return np.bincount(doc_ngram_ids)[doc_ngram_ids]


def _attach_counts(order: int, blocks: pa.Table, responses: pa.Table) -> pa.Table:
    (block,) = _iter_rows(blocks.to_batches())
    training, lengths = (
        np.array(block[name].values) for name in ("training", "lengths")
    )
    ngram_indices = [indices for _, _, indices in _hash_ngrams(block, order)]
    totals = [
        _concat_responses_by_shard(responses.filter(pc.field("n") == n))
        for n in range(1, order + 1)
    ]

    offsets, rows = segment_offsets(lengths), []
    chunk_starts = np.flatnonzero(run_start_mask(offsets[:-1] // _TOKENS_PER_ROW))
    for start, end in pairwise([*chunk_starts, len(lengths)]):
        doc_slice, chunk_indices = slice(start, end), [
            idx[offsets[start] : offsets[end]] for idx in ngram_indices
        ]
        counted_block = CountedBlock(
            block["doc_ids"].values[doc_slice],
            training[doc_slice],
            lengths[doc_slice],
            counts=list(map(np.take, totals, chunk_indices)),
            own_counts=[
                _count_within_documents(idx, lengths[doc_slice])
                for idx in chunk_indices
            ],
        )
        rows.append(counted_block.to_row())
    return pa.Table.from_batches(rows)


def count_ngrams(
    texts: DataFrame, order: int, block_bytes: int = BLOCK_BYTES, fan_in: int = FAN_IN
) -> DataFrame:
    """Count n-grams in (`doc_id`, `text`, `training`) rows and return serialized `CountedBlock`s.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended.
    `block_bytes` and `fan_in` bound per-task memory and do not affect the counts.
    """
    schema = f"{_DOCUMENTS_SCHEMA}, vocabulary binary, codes binary"
    blocks = map_texts(texts, partial(_encode_blocks, block_bytes), schema)
    blocks = materialize_scratch_table(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    n_blocks = blocks.count()
    shards = min(
        max(n_blocks, int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))), fan_in
    )
    requests = blocks.mapInArrow(
        partial(_emit_count_requests, order, shards), _REQUEST_SCHEMA
    )
    # Requests make up most of the data. Materialize the responses so that Spark can clean up the
    # requests' shuffle files.
    with temporary_conf(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        responses = materialize_scratch_table(
            _resolve_count_requests(requests, n_blocks, shards, fan_in)
        )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(
            lambda block, block_responses: _attach_counts(
                order, block, block_responses
            ),
            f"{_DOCUMENTS_SCHEMA}, levels array<binary>, places array<binary>, own_counts array<binary>",
        )
    )
