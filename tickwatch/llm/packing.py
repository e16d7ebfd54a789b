"""Packing examples into training sequences, as vector bin packing.

A sequence is limited in tokens, in segments and in tokens that bear loss. The dot-product heuristic
of Panigrahy et al. (2011) fills one sequence at a time: of the pieces that still fit, it takes the
one whose demand points most in the direction of the room that is left.

Each task tokenizes its own examples and packs them in pools of bounded size, so nothing is shuffled
and only one sequence per pool is left short for want of pieces.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import accumulate, batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickwatch.llm.documents import select_ids_and_texts, map_texts, sanitize_text
from tickwatch.llm.texts import split_batches_by_size
from tickwatch.llm.tokenization import CachingEncoder

_PIECES_PER_BATCH = 256
_SEQUENCE_BITS = 33


@dataclass(frozen=True)
class SequenceLimits:
    """The most that one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A stretch of one example's ids, of which the last `loss_tokens` bear loss."""

    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


_INTEGER_COLUMNS = ("sequence_id", "offset", *Piece._fields[:-1])
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


def split_example(
    doc_id: int | None, ids: np.ndarray, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[Piece]:
    """An example as the fewest pieces that each fit an empty sequence."""
    start = 0
    while start < len(ids):
        without_loss = max(prompt_tokens - start, 0)
        part = ids[
            start : start + min(limits.tokens, without_loss + limits.loss_tokens)
        ]
        loss_tokens = max(len(part) - without_loss, 0)
        yield Piece(
            doc_id,
            start,
            len(part),
            loss_tokens,
            len(ids),
            part.astype("<u4").tobytes(),
        )
        start += len(part)


def fill_sequences(
    pieces: Sequence[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Place every piece by the dot-product heuristic. Of equal pieces the earlier goes first.

    Demand and room are taken as shares of the limits, and a dimension weighs as much as the pieces
    demand of it on average, so that the scarcest one decides.
    """
    capacity = np.array(astuple(limits), float)[:, None]
    demand = np.array(
        [(piece.length, 1, piece.loss_tokens) for piece in pieces], float
    ).T.copy()
    weighted = demand * demand.mean(axis=1, keepdims=True) / capacity**3
    waiting = np.ones(len(pieces), bool)
    while waiting.any():
        room = capacity.copy()
        fits = waiting
        sequence = []
        while fits.any():
            best = np.argmax((room[:, 0] @ weighted) * fits)
            sequence.append(pieces[best])
            waiting[best] = False
            room[:, 0] -= demand[:, best]
            fits = waiting & (demand <= room).all(axis=0)
        yield sequence


def _tokenize_into_pieces(
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Piece]:
    encoder = CachingEncoder(tokenizer)
    for batch in split_batches_by_size(batches):
        encoded = encoder.encode(pa.concat_arrays([batch["prompt"], batch["text"]]))
        for doc_id, prompt, text in zip(
            batch["doc_id"].to_pylist(), encoded, encoded[len(batch) :]
        ):
            yield from split_example(
                doc_id, np.concatenate([prompt, text, [end_id]]), len(prompt), limits
            )


def _assign_to_sequences(
    pieces: Iterator[Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[tuple]:
    sequences = chain.from_iterable(
        fill_sequences(p, limits) for p in batched(pieces, pool_size)
    )
    first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for sequence_id, sequence in enumerate(sequences, first_id):
        offsets = accumulate((piece.length for piece in sequence), initial=0)
        yield from (
            (sequence_id, offset, *piece) for offset, piece in zip(offsets, sequence)
        )


def _pack_partition(
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    pool_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    placed = _assign_to_sequences(
        _tokenize_into_pieces(tokenizer, end_id, limits, batches), limits, pool_size
    )
    for rows in batched(placed, _PIECES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), _SCHEMA)
    # The worker lives on to serve other jobs, and would keep the pages that the tokenizer took.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    pool_size: int = 4096,
) -> DataFrame:
    """One row per piece: where it lies in its example and in its sequence, and its ids.

    An example is the ids of the column `prompt`, if one is named, then those of `text`, then
    `end_id`. All but the prompt's bear loss. `tokenizer` is the JSON of a `tokenizers` file. An
    example is cut only if it exceeds a limit by itself.

    The columns are `sequence_id`, `offset`, `doc_id`, `start`, `length`, `loss_tokens` (the last so
    many of the piece), `doc_tokens` and `ids` (little-endian unsigned 32-bit numbers). Rows come in
    the order of their sequences. A null or empty text gives `end_id` alone. Every row is packed,
    even if it is repeated or has no id, and ties go to the smaller id. No text is too long, other
    columns are ignored, and an empty table gives no rows.
    """
    prompts = F.lit("") if prompt is None else sanitize_text(prompt)
    rows = select_ids_and_texts(examples, prompts.alias("prompt"))
    # A fixed order makes a task that is run again give the same sequences.
    ordered = rows.sortWithinPartitions("doc_id", "text", "prompt")
    pack = partial(_pack_partition, tokenizer, end_id, limits, pool_size)
    return map_texts(ordered, pack, from_arrow_schema(_SCHEMA))
