"""Vectorized array helpers for processing many small groups at once on executors.

A ragged array is stored as concatenated segments plus offsets: the start of each segment, then the end of the last.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of groups of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align batches sorted by integer `keys` to group boundaries, yielding each batch with its group offsets.

    One group at a time is buffered in memory, so the keys must bound the group size.
    """
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_values = [batch[key].fill_null(0).to_numpy() for key in keys]
        null_masks = [
            batch[key].is_null().to_numpy(zero_copy_only=False) for key in keys
        ]
        offsets = find_group_offsets(*key_values, *null_masks)[:-1]
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
        pending_group = batch.slice(offsets[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the index pairs in `left` and `right`. Each set is labeled by its smallest index."""
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while ((compressed_labels := labels[labels]) != labels).any():
            labels = compressed_labels
    return labels
