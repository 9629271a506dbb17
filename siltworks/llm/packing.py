"""Pack documents, in order, into fixed-length token sequences."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from siltworks.llm.batches import Columns, map_batches, iter_text_chunks
from siltworks.llm.shards import build_sort_key, shard_and_sort
from siltworks.llm.texts import to_utf8_bytes
from siltworks.llm.tokens import Encoder

SEQUENCE_BITS = 32
BYTES_PER_ID = 4
# Splits are optimised over chunks of about this many tokens, regardless of shard size.
CHUNK_TOKENS = 2**22
# Interval, in tokens, between candidate splits within a sentence.
FORCED_CUT_TOKENS = 64

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, EOS and padding token ids, and split penalties measured in padding tokens."""

    length: int = 4096
    end_id: int = 2
    pad_id: int = 0
    between_sentences_penalty: int = 16
    within_sentence_penalty: int = 256


class _Document(NamedTuple):
    shard: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return one row per packed sequence with `sequence_id`, `n_tokens`, `ids` and its document `pieces`.

    Each document is tokenized and terminated with EOS. Documents are ordered by `doc_id`, and sequence ids increase
    in that order, with gaps. Splits minimise total padding plus penalties; a split between documents has no
    penalty. Shards of about `shard_bytes` of text are packed independently and are deterministic across runs.

    `ids` are little-endian uint32 values, padded to the full length unless `n_tokens` is a power of two. A piece
    has `doc_id`, its `start` within the document's `doc_tokens`, its `length` and its `offset` in the sequence.

    A null or empty text yields only EOS. Every row is packed, including duplicates, and null ids sort first.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").withColumn(
        "key", build_sort_key("doc_id", "text")
    )
    sizes = texts.select(
        "key", (F.zeroifnull(F.octet_length("text")) + 1).alias("size")
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        for chunk in iter_text_chunks(batches):
            # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache warm.
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = Encoder(
                    tokenizer_broadcast.value["definition"]
                )
            encodings = tokenizer_broadcast.value["encoder"].encode(
                to_utf8_bytes(chunk["text"])
            )
            for shard, doc_id, encoding in zip(
                chunk["shard"].to_pylist(), chunk["doc_id"].to_pylist(), encodings
            ):
                yield _Document(shard, doc_id, *encoding)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, documents in groupby(tokenize_batches(batches), attrgetter("shard")):
            next_id = shard << SEQUENCE_BITS
            for chunk in _chunk_documents(documents):
                n_tokens, ids, pieces = _build_sequences(chunk, config)
                yield next_id + np.arange(len(n_tokens)), n_tokens, ids, pieces
                next_id += len(n_tokens)

    return map_batches(
        shard_and_sort(texts, sizes, shard_bytes, "doc_id"),
        SEQUENCES_SCHEMA,
        pack_batches,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its fields, its `sequence_id` and its slice of the sequence's `ids`."""
    byte_offset, n_bytes = (
        (F.col(name) * BYTES_PER_ID).cast("int") for name in ("offset", "length")
    )
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, n_bytes))


def _chunk_documents(documents: Iterator[_Document]) -> Iterator[list[_Document]]:
    chunk, n_tokens = [], 0
    for document in documents:
        if n_tokens >= CHUNK_TOKENS:
            yield chunk
            chunk, n_tokens = [], 0
        chunk.append(document)
        n_tokens += max(len(document.ids), FORCED_CUT_TOKENS)
    yield chunk


def _build_sequences(
    documents: list[_Document], config: PackingConfig
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    eos = np.array([config.end_id], "<u4")
    token_ids = np.concatenate(
        [part for document in documents for part in (document.ids, eos)], dtype="<u4"
    )
    doc_starts = lengths_to_offsets([len(document.ids) + 1 for document in documents])
    splits = find_optimal_splits(
        *_find_candidate_splits(documents, doc_starts, config), config.length
    )

    n_tokens = np.diff(splits)
    padded_starts = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, config.length)
    )
    padded = np.full(padded_starts[-1], config.pad_id, "<u4")
    for padded_start, start, count in zip(
        padded_starts.tolist(), splits.tolist(), n_tokens.tolist()
    ):
        padded[padded_start : padded_start + count] = token_ids[start : start + count]

    piece_bounds = np.union1d(splits, doc_starts)
    doc_indices, sequence_indices = (
        np.searchsorted(starts, piece_bounds[:-1], "right") - 1
        for starts in (doc_starts, splits)
    )
    fields = {
        "doc_id": pa.array(
            [document.doc_id for document in documents], pa.int64()
        ).take(doc_indices),
        "start": piece_bounds[:-1] - doc_starts[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(doc_starts)[doc_indices],
        "offset": piece_bounds[:-1] - splits[sequence_indices],
    }
    pieces = pa.ListArray.from_arrays(
        np.searchsorted(piece_bounds, splits), pa.record_batch(fields).to_struct_array()
    )
    return n_tokens, to_binary_array(padded, padded_starts), pieces


def _find_candidate_splits(
    documents: list[_Document], doc_starts: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the sorted candidate split positions, at most one sequence length apart, and their penalties."""
    # Keep the EOS token with the document's last sentence.
    sentence_splits = (
        doc.sentence_ends[doc.sentence_ends < len(doc.ids)] + start
        for doc, start in zip(documents, doc_starts)
    )
    boundaries = np.concatenate([doc_starts, *sentence_splits])
    sorted_boundaries = np.sort(boundaries)
    step = min(FORCED_CUT_TOKENS, config.length)
    n_forced = np.maximum(np.diff(sorted_boundaries) - 1, 0) // step
    forced_splits = np.repeat(sorted_boundaries[:-1], n_forced) + step * concat_ranges(
        np.ones_like(n_forced), n_forced
    )
    penalties = np.repeat(
        [0, config.between_sentences_penalty, config.within_sentence_penalty],
        [len(doc_starts), len(boundaries) - len(doc_starts), len(forced_splits)],
    )
    positions, first_indices = np.unique(
        np.concatenate([boundaries, forced_splits]), return_index=True
    )
    return positions.tolist(), penalties[first_indices].tolist()


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_length: int
) -> np.ndarray:
    """Select splits at most `max_length` apart, including both endpoints, that minimise padding plus penalties.

    A window from position i to j costs `max_length - (positions[j] - positions[i]) + penalties[j]`, so the best
    predecessor of j is the i in range that minimises `cost[i] + positions[i]`. A monotonic queue tracks that
    minimum, giving linear time overall. Ties go to the later split, which fills earlier sequences first.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > max_length:
            queue.popleft()
        min_value, _, predecessors[index] = queue[0]
        value = min_value + max_length + penalties[index]
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return np.array([positions[index] for index in reversed(path)])
