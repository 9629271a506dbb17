"""Executor-side array helpers for ragged arrays, hashing and sorted hash indexes."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a collision-free bit mixer for unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[nonempty_segments] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty_segments], dtype=dtype
    )
    return sums


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment of a ragged array, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(segment_sum(is_first, offsets))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one value per segment of a ragged array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


class SortedHashIndex:
    """A lookup index over sorted, uniformly distributed 64-bit hashes, bucketed by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = max(16, len(hashes).bit_length() + 1)
        self._shift = np.uint64(64 - prefix_bits)
        buckets = (hashes >> self._shift).view(np.int64)
        bucket_deltas = np.diff(buckets, prepend=-1, append=2**prefix_bits - 1)
        self._directory = np.repeat(
            np.arange(len(bucket_deltas), dtype=np.int32), bucket_deltas
        )
        # Append the maximum uint64 as a sentinel so that probing never goes out of bounds.
        self._hashes = np.append(hashes, ~np.uint64(0))

    def find(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or the number of indexed hashes if it is not found."""
        positions = self._directory[
            (query_hashes >> self._shift).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < query_hashes[pending]]
        return np.where(
            self._hashes[positions] == query_hashes, positions, len(self._hashes) - 1
        )
