"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from siltworks.functions.arrays import offsets_to_segment_ids
from siltworks.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
# Lookup tables for `bytes.translate` that map word bytes to 1 and separators to 0.
NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

UINT64_BYTES = 8
LOW_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(UINT64_BYTES + 1)], np.uint64
)
# Words longer than this are rare, so they are hashed individually.
LONG_WORD_BYTES = 40


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element `i` is the little-endian uint64 starting at byte `i`."""
    return np.ndarray(len(data) - UINT64_BYTES + 1, "<u8", data, strides=(1,))


class WordSpans(NamedTuple):
    """Word spans over `data`, a buffer of concatenated, newline-terminated texts.

    Text `i` starts at byte `text_starts[i]` and contains the words from `offsets[i]` up to `offsets[i + 1]`.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        prefixes = (
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, UINT64_BYTES)]
        )
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > UINT64_BYTES)
        for offset in range(UINT64_BYTES, LONG_WORD_BYTES, UINT64_BYTES):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, UINT64_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > UINT64_BYTES]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.spelt(pending)), np.uint64
        )
        return hashes

    def spelt(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at `indices`."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles and each text's offsets into them.

        A text with fewer than `width` words yields one shingle of all its words. A text with no words yields none.
        """
        n_words = np.diff(self.offsets)
        padding = width - 1
        # Zero-pad between texts so that shingles never cross a text boundary.
        padded = np.zeros(len(self.starts) + padding * (len(n_words) + 1), np.uint64)
        padded[
            np.arange(len(self.starts)) + padding * offsets_to_segment_ids(self.offsets)
        ] = self.hashes()
        combined = padded[: len(padded) - padding].copy()
        for position in range(1, width):
            combined *= GOLDEN_GAMMA
            combined += padded[position : position + len(combined)]
        n_shingles = np.maximum(n_words - padding, np.minimum(n_words, 1))
        padded_starts = self.offsets[:-1] + padding * np.arange(len(n_words))
        return mix64(
            combined[concat_ranges(padded_starts, n_shingles)]
        ), lengths_to_offsets(n_shingles)


def split_words(texts: list[bytes], word_byte_table: bytes = NOT_SPACE) -> WordSpans:
    """Split texts into words, defined as runs of bytes that `word_byte_table` maps to 1."""
    data = b"\n".join([*texts, b" " * UINT64_BYTES])
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return WordSpans(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )
