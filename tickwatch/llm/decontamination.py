"""Detect benchmark contamination in documents, using the q-gram lemma as a lossless filter.

If a passage of m characters occurs with at most k edits, then at least m - q + 1 - kq of its
q-grams occur unchanged, all within a band of k + 1 diagonals (document position minus passage
position). Shared q-grams are counted per band, and only bands that reach this threshold are
aligned. This follows Rasmussen, Stoye and Myers (2006).

The benchmark is the query set. Its passages are indexed in blocks of bounded size, and each block
is matched against the corpus map-side, so documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.arrays import (
    segment_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from tickwatch.llm.documents import (
    select_ids_and_texts,
    map_texts,
    sanitize_text,
    anti_join_ids,
)
from tickwatch.llm.texts import (
    SEPARATOR_CODE,
    split_batches_by_size,
    encode_characters,
    fold,
)
from tickwatch.operators.joins import lookup_join
from tickwatch.session import materialize_scratch_table

_MATCH_SCHEMA = "doc_id long, passage string, start long, end long, edits int"
_SCAN_BYTES = 1 << 18
_HITS_PER_STEP = 1 << 21
_BANDS_PER_STEP = 1 << 14
_DIAGONAL_BITS = 33


@dataclass(frozen=True)
class OverlapConfig:
    """Leak detection settings. Lengths are in characters, after normalising case and punctuation.

    Items are split into sliding windows of `passage_chars` with a stride of `step_chars`, so any
    span of `passage_chars + step_chars` contains a full passage. A shorter item is a single
    passage. Items under `min_chars` could match by chance and are ignored. A match may have edits
    in up to `edit_percent` percent of the passage's characters.
    """

    passage_chars: int = 80
    step_chars: int = 25
    min_chars: int = 20
    edit_percent: int = 8
    q: int = 8
    passages_per_block: int = 20_000

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or self.min_shared(lengths).min() < 1:
            raise ValueError("with these settings a match need not share any q-gram")

    def max_edits(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return length * self.edit_percent // 100

    def min_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the lemma's lower bound on shared q-grams; each edit changes at most q of them."""
        return length - self.q + 1 - self.q * self.max_edits(length)


def _split_into_passages(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    window_size = overlap.passage_chars
    for batch in split_batches_by_size(batches):
        normalised = fold(batch["text"], str.isalnum)
        batch_text = str(normalised.symbols, "utf-32-le").replace(
            chr(SEPARATOR_CODE), " "
        )
        passages = []
        for item in (
            batch_text[start:end].strip() for start, end in pairwise(normalised.offsets)
        ):
            last_start = max(0, len(item) - window_size)
            starts = (
                [
                    *range(0, last_start, overlap.step_chars),
                    last_start,
                ]
                if len(item) >= overlap.min_chars
                else []
            )
            passages.append([item[start : start + window_size] for start in starts])
        passages = pa.array(passages, pa.list_(pa.string()))
        yield pa.record_batch({"item_id": batch["item_id"], "passages": passages})


def build_benchmark_passages(
    benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the distinct pairs of `item_id` and normalised `passage` to search for."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitize_text()
    )
    item_passages = items.mapInArrow(
        partial(_split_into_passages, overlap), "item_id long, passages array<string>"
    )
    return item_passages.select(
        "item_id", F.explode("passages").alias("passage")
    ).distinct()


class PassageIndex:
    """Hash index of q-gram positions in a block of passages.

    Hash collisions count as hits, so the filter can have false positives but no false negatives.
    """

    def __init__(self, passages: list[str], overlap: OverlapConfig) -> None:
        self.overlap = overlap
        self.passages = pa.array(passages, pa.string())
        symbols, offsets = encode_characters(
            self.passages, lambda char: SEPARATOR_CODE if char == " " else ord(char)
        )
        self.symbols = symbols
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.max_edits = overlap.max_edits(self.lengths)
        self.min_shared = overlap.min_shared(self.lengths)
        self.slot_bits = (8 * len(symbols)).bit_length()

        qgram_counts = self.lengths - overlap.q + 1
        passage_ids = segment_ids(qgram_counts)
        positions = concat_ranges(self.starts, qgram_counts)
        slots = self._slots(symbols)[positions]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = segment_offsets(self.slot_sizes).astype(np.int32)
        # Entry + text position is a packed hit: passage id (high bits), shifted diagonal (low bits).
        shift = overlap.passage_chars - (positions - self.starts[passage_ids])
        self.entries = ((passage_ids << _DIAGONAL_BITS) + shift)[np.argsort(slots)]

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(symbols) - self.overlap.q + 1), np.uint32)
        for offset in range(self.overlap.q):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self.slot_bits)

    def dense_bands(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of passage ids and lowest diagonals for bands meeting the q-gram threshold.

        A band starts at the diagonal of every hit, so neighbouring bands overlap. The text is
        scanned in chunks that also overlap, by the length of a match.
        """
        slots = self._slots(symbols)
        sizes = self.slot_sizes.take(slots)
        positions = np.flatnonzero(sizes > 0)
        sizes = sizes[positions]
        starts = self.slot_starts.take(slots[positions])
        chunk_starts = np.flatnonzero(
            run_start_mask(np.cumsum(sizes) // _HITS_PER_STEP)
        )
        for chunk_start, chunk_end in pairwise([*chunk_starts, len(positions)]):
            chunk = slice(chunk_start, chunk_end + 2 * self.overlap.passage_chars)
            hits = self.entries.take(concat_ranges(starts[chunk], sizes[chunk]))
            hits += np.repeat(positions[chunk], sizes[chunk])
            hits.sort()
            bands = self._meeting_bound(hits)
            for band_chunk in np.split(
                bands, range(_BANDS_PER_STEP, len(bands), _BANDS_PER_STEP)
            ):
                passage_ids, diagonals = np.divmod(band_chunk, 1 << _DIAGONAL_BITS)
                yield passage_ids, diagonals - self.overlap.passage_chars

    def _meeting_bound(self, hits: np.ndarray) -> np.ndarray:
        """Return the distinct sorted hits that start a band meeting the q-gram threshold."""
        min_hits = self.min_shared.min()
        window_ends = hits[min_hits - 1 :]
        band_starts = np.flatnonzero(
            window_ends - hits[: len(window_ends)] <= self.max_edits.max()
        )
        band_starts = band_starts[run_start_mask(hits[band_starts])]
        passage_ids = hits[band_starts] >> _DIAGONAL_BITS
        band_ends = np.searchsorted(
            hits, hits[band_starts] + self.max_edits[passage_ids], "right"
        )
        return hits[
            band_starts[band_ends - band_starts >= self.min_shared[passage_ids]]
        ]

    def align(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edit distance, start and end of each passage's best match near its diagonal.

        Runs a banded semi-global alignment within `bounds`, vectorised over all candidates. Each
        DP cell stores `edits * band_width + origin`, where `origin` is its path's starting cell.
        """
        band_radius = self.max_edits.max()
        band_width = 2 * band_radius + 1
        cells = np.arange(band_width)
        start_positions = diagonals[:, None] - band_radius + cells
        low, high = bounds[:, :1], bounds[:, 1:]
        costs = np.tile(cells, (len(passage_ids), 1))
        final_costs = costs.copy()
        for row in range(self.lengths[passage_ids].max(initial=0)):
            expected = self.symbols.take(self.starts[passage_ids] + row, mode="clip")
            positions = start_positions + row
            is_match = (
                (symbols.take(positions, mode="clip") == expected[:, None])
                & (positions >= low)
                & (positions < high)
            )
            deletion_costs = costs[:, 1:] + band_width
            costs = costs + band_width * ~is_match
            np.minimum(costs[:, :-1], deletion_costs, out=costs[:, :-1])
            costs = (
                np.minimum.accumulate(costs - cells * band_width, axis=1)
                + cells * band_width
            )
            is_last_row = self.lengths[passage_ids] == row + 1
            final_costs[is_last_row] = costs[is_last_row]
        edits, origin = np.divmod(final_costs.min(axis=1), band_width)
        start = start_positions[:, 0] + origin
        end = (
            start_positions[:, 0]
            + final_costs.argmin(axis=1)
            + self.lengths[passage_ids]
        )
        return edits, np.maximum(start, low[:, 0]), np.minimum(end, high[:, 0])


def _scan_for_passages(
    index: PassageIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _SCAN_BYTES):
        text = fold(batch["text"], str.isalnum)
        for passage_ids, diagonals in index.dense_bands(text.symbols):
            # A match always covers the passage's midpoint, so use it to look up the document.
            midpoints = diagonals + index.lengths[passage_ids] // 2
            row_indices = np.searchsorted(text.offsets[1:-1], midpoints, "right")
            bounds = text.offsets[row_indices[:, None] + [0, 1]]
            edits, start, end = index.align(
                text.symbols, bounds, passage_ids, diagonals
            )
            is_match = edits <= index.max_edits[passage_ids]
            row_indices = row_indices[is_match]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "passage": index.passages.take(passage_ids[is_match]),
                    "start": text.sources[start[is_match]]
                    - text.source_offsets[row_indices],
                    "end": text.sources[end[is_match] - 1]
                    + 1
                    - text.source_offsets[row_indices],
                    "edits": edits[is_match].astype(np.int32),
                }
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the best match for each benchmark passage in each document that contains it.

    `benchmark` has `item_id` and `text`. The result has `doc_id`, `item_id`, the normalised
    `passage`, the span `[start, end)` in code points of the original text, and the edit distance
    `edits`. Ties go to the earliest match. Null and empty texts on either side never match, and
    duplicate rows do not affect the result. Texts are never truncated, other columns are ignored,
    and the result is empty if either input is empty.
    """
    passages = materialize_scratch_table(build_benchmark_passages(benchmark, overlap))
    texts = select_ids_and_texts(docs)
    block_matches = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)]
    distinct_passages = passages.select("passage").distinct().toLocalIterator()
    for block in batched(distinct_passages, overlap.passages_per_block):
        index = PassageIndex([row.passage for row in block], overlap)
        best_matches = (
            map_texts(texts, partial(_scan_for_passages, index), _MATCH_SCHEMA)
            .groupBy("doc_id", "passage")
            .agg(F.min(F.struct("edits", "start", "end")).alias("closest"))
        )
        block_matches.append(
            materialize_scratch_table(
                best_matches.select("doc_id", "passage", "closest.*")
            )
        )
    matches = reduce(DataFrame.unionByName, block_matches).join(passages, "passage")
    return matches.select("doc_id", "item_id", "passage", "start", "end", "edits")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leaked item count `n_items` and best match.

    The match, if any, is given by `item_id`, `start`, `end` and `edits`. Ties go to the smallest
    item id, then the earliest span. Rows with the same id, including null, get the same result.
    """
    leaks = find_leaks(docs, benchmark, overlap)
    best_match = F.min(F.struct("edits", "item_id", "start", "end")).alias("closest")
    per_item = leaks.groupBy("doc_id", "item_id").agg(best_match)
    per_doc = per_item.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min("closest").alias("leak")
    )
    return lookup_join(
        select_ids_and_texts(docs).select("doc_id"), per_doc, ["doc_id"]
    ).select(
        "doc_id",
        F.isnotnull("n").alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        *(f"leak.{name}" for name in ("item_id", "start", "end", "edits")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, along with all rows sharing their id."""
    return anti_join_ids(docs, find_leaks(docs, benchmark, overlap))
