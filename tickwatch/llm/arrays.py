"""Vectorised helpers for the arrays that tasks work on."""

import numpy as np
import pyarrow as pa

_SIZE_BYTES = 4


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit words: the finaliser of SplitMix64."""
    values = np.add(
        values, np.uint64(0x9E3779B97F4A7C15), dtype=np.uint64, casting="unsafe"
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of segments laid end to end, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after the other."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first element and wherever any column differs from the element before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and each value's place in them, in half of NumPy's memory."""
    order = np.argsort(values)
    values = values.take(order)
    is_new = run_start_mask(values)
    places = np.empty(len(values), np.int32)
    places[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return values[is_new], places


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def compress(values: np.ndarray) -> bytes:
    """Non-negative whole numbers as bytes; the smaller they are, the fewer bytes they take."""
    planes = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    used = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    header = len(values).to_bytes(_SIZE_BYTES) + bytes([used])
    return header + pa.compress(planes[:used].tobytes(), "zstd", asbytes=True)


def decompress(data: bytes) -> np.ndarray:
    """The unsigned 64-bit numbers that `compress` was given."""
    count = int.from_bytes(data[:_SIZE_BYTES])
    used = data[_SIZE_BYTES]
    planes = pa.decompress(data[_SIZE_BYTES + 1 :], count * used, "zstd")
    values = np.zeros((count, 8), np.uint8)
    for place, plane in enumerate(np.frombuffer(planes, np.uint8).reshape(used, count)):
        values[:, place] = plane
    return values.view("<u8").ravel()


def delta_compress(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers as the steps between them, which is shorter if they mostly rise."""
    return compress(np.diff(values, prepend=np.uint64(0)))


def decompress_rising(data: bytes) -> np.ndarray:
    """The numbers that `compress_rising` was given."""
    return np.cumsum(decompress(data))
