"""Tests for the shared array utilities against plain Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siltworks.functions.arrays import rebatch_by_group
from siltworks.llm.arrays import (
    SortedHashIndex,
    segment_unique,
    lengths_to_offsets,
    segment_sum,
)
from siltworks.llm.batches import iter_text_chunks
from siltworks.llm.texts import split_words

WORDS = st.sampled_from(
    [
        "a",
        "b",
        "a\x00",
        "é",
        "a" * 8,
        "a" * 9,
        "a" * 16,
        "a" * 40 + "b",
        "a" * 41,
        " ",
        "\n",
        " ",
    ]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(WORDS, max_size=30).map("".join), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes, offsets = split_words([text.encode() for text in texts]).shingles(width)
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, min(len(words), 1)))
        ]
        for words in (text.encode().split() for text in texts)
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    all_shingles = sum(expected, [])
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=6))
def test_segment_sum_and_segment_unique(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    assert segment_sum(values, offsets).tolist() == [
        sum(segment) for segment in segments
    ]
    distinct, distinct_offsets = segment_unique(values, offsets)
    assert [
        distinct[start:end].tolist() for start, end in pairwise(distinct_offsets)
    ] == [sorted(set(segment)) for segment in segments]


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_sorted_hash_index_finds_only_indexed_hashes(indexed, probes):
    indexed = sorted(indexed)
    positions = SortedHashIndex(np.array(indexed, np.uint64)).find(
        np.array(indexed + probes, np.uint64)
    )
    assert positions.tolist() == [
        indexed.index(value) if value in indexed else len(indexed)
        for value in indexed + probes
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-1, 3), max_size=20), st.integers(1, 6))
def test_rebatching_does_not_split_groups(keys, chunk_bytes):
    keys = [None if key < 0 else key for key in sorted(keys)]
    batch = pa.record_batch(
        {
            "key": pa.array(keys, pa.int64()),
            "text": pa.array(["x"] * len(keys), pa.string()),
        }
    )
    rebatched = rebatch_by_group(iter_text_chunks([batch], chunk_bytes), ["key"])
    groups = [
        rows["key"][start:end].to_pylist()
        for rows, offsets in rebatched
        for start, end in pairwise(offsets)
    ]
    assert groups == [[key] * keys.count(key) for key in dict.fromkeys(keys)]
