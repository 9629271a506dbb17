"""Cluster exact and near-duplicate documents.

1. Documents with identical shingle sets are deduplicated into one node, regardless of their number.
2. Nodes that share a MinHash band are candidate pairs. Odd sketches filter out the dissimilar pairs, and
   the remaining connected components are the candidate clusters.
3. Only texts in candidate clusters are read again, and every edge is verified on the full shingle sets.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.arrays import offsets_to_segment_ids
from siltworks.llm.arrays import (
    to_binary_array,
    segment_unique,
    lengths_to_offsets,
    concat_ranges,
    segment_sum,
)
from siltworks.llm.batches import Columns, map_texts
from siltworks.llm.linking import PairPredicate, build_spanning_edges
from siltworks.llm.minhash import SKETCH_WORDS, MinHash, build_odd_sketches
from siltworks.llm.texts import split_words, to_utf8_bytes
from siltworks.operators.graphs import connected_components
from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.rows import union_by_name
from siltworks.session import checkpointed

# Blocks of long texts are sized by shingle count, but always have capacity for at least MIN_BLOCK_ROWS texts.
BLOCK_SHINGLES = 2**19
MIN_BLOCK_ROWS = 16


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the cluster) and `kept` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its distinct shingles as
    64-bit hashes; a text shorter than `shingle_words` has one shingle. Texts match if their Jaccard similarity is
    at least `threshold`. There are no false positives, and the miss rate at the threshold is one in a million.

    Null or blank texts never match. Rows with a null id never match and are kept. Rows with the same id are one
    document: each is returned, and all of their matches count. A task compares `block_rows` nodes at a time.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    minhash = MinHash(threshold)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signature_schema = (
        "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
    )
    signatures = checkpointed(
        map_texts(
            texts,
            ["doc_id"],
            signature_schema,
            partial(_compute_signatures, minhash, shingle_words),
        )
    )
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    signature_aggs = [
        F.any_value(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    nodes = checkpointed(
        signatures.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n"), *signature_aggs)
    )

    buckets = nodes.select(
        F.explode("bands").alias("group"), "node", F.lit(1 / block_rows).alias("share")
    )
    candidate_edges = build_spanning_edges(
        buckets,
        nodes.select("node", "sketch"),
        partial(_make_sketch_predicate, minhash),
    )
    members = _get_cluster_members(
        connected_components(candidate_edges), nodes, block_rows
    )
    candidate_texts = texts.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(members.select("node")), "node", "semi"
    )
    verified_edges = build_spanning_edges(
        members,
        candidate_texts.distinct(),
        partial(_make_jaccard_predicate, threshold, shingle_words),
    )

    clusters = (
        nodes.join(connected_components(verified_edges), "node", "left")
        .filter((F.col("n") > 1) | F.col("component").isNotNull())
        .select("digest", F.coalesce("component", "node").alias("least"))
    )
    component_id = F.coalesce(F.when(is_matchable, F.col("least")), "doc_id")
    return signatures.join(broadcast_if_small(clusters), "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _build_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return segment_unique(
        *split_words([text.lower() for text in to_utf8_bytes(batch["text"])]).shingles(
            shingle_words
        )
    )


def _compute_signatures(
    minhash: MinHash, shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    shingles, offsets = _build_shingle_sets(batch, shingle_words)
    signatures = minhash.samples(shingles, offsets)
    row_offsets = np.arange(len(offsets))
    return (
        np.diff(offsets),
        [
            xxhash.xxh128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        pa.ListArray.from_arrays(
            row_offsets * minhash.n_bands, minhash.band_keys(signatures).ravel()
        ),
        to_binary_array(build_odd_sketches(signatures), row_offsets * SKETCH_WORDS),
    )


def _get_cluster_members(
    components: DataFrame, nodes: DataFrame, block_rows: int
) -> DataFrame:
    non_roots = components.withColumnRenamed("component", "group")
    roots = non_roots.select("group", F.col("group").alias("node")).distinct()
    shingle_share = F.least(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / MIN_BLOCK_ROWS)
    )
    block_shares = nodes.select(
        "node", F.greatest(shingle_share, F.lit(1 / block_rows)).alias("share")
    )
    return checkpointed(union_by_name(non_roots, roots).join(block_shares, "node"))


def _make_sketch_predicate(
    minhash: MinHash, tiles: pa.RecordBatch, _tile_offsets: np.ndarray
) -> PairPredicate:
    sketches = np.frombuffer(b"".join(tiles["sketch"].to_pylist()), np.uint64).reshape(
        -1, SKETCH_WORDS
    )
    return lambda left, right: minhash.may_be_similar(sketches[left], sketches[right])


def _make_jaccard_predicate(
    threshold: float,
    shingle_words: int,
    tiles: pa.RecordBatch,
    tile_offsets: np.ndarray,
) -> PairPredicate:
    shingles, offsets = _build_shingle_sets(tiles, shingle_words)
    sizes = np.diff(offsets)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    bitsets = [
        _build_membership_bitsets(shingles, offsets[start : end + 1])
        for start, end in pairwise(tile_offsets)
    ]
    widths = np.repeat([bitset.shape[1] for bitset in bitsets], np.diff(tile_offsets))
    words = np.concatenate([bitset.ravel() for bitset in bitsets])
    starts = lengths_to_offsets(widths)

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = widths[left]
        intersection = (
            words[concat_ranges(starts[left], width)]
            & words[concat_ranges(starts[right], width)]
        )
        n_shared = segment_sum(
            np.bitwise_count(intersection), lengths_to_offsets(width)
        )
        return (n_shared > 0) & (
            n_shared * min_jaccard.denominator
            >= (sizes[left] + sizes[right] - n_shared) * min_jaccard.numerator
        )

    return meets_threshold


def _build_membership_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitset per shingle set, with a bit for each shingle that occurs in more than one of the sets."""
    _, shingle_ids, counts = np.unique(
        shingles[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    id_to_bit = lengths_to_offsets(counts > 1)
    bits = id_to_bit[shingle_ids[is_shared]]
    width = id_to_bit[-1] // 64 + 1
    words = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        words,
        offsets_to_segment_ids(offsets)[is_shared] * width + bits // 64,
        np.uint64(1) << (bits % 64).view(np.uint64),
    )
    return words.reshape(-1, width)
