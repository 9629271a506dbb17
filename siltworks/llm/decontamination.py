"""Detect documents that quote benchmark items, using only native Spark expressions.

For each document that shares a shingle with an item, windows of roughly the item length slide over it one word
at a time. A window is a candidate if its SimHash is within a Hamming radius of an item's window. Each candidate
is then verified by comparing the surrounding passage with the full item.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import integer_divide
from siltworks.functions.structs import let
from siltworks.llm.simhash import (
    N_BLOCKS,
    block_flip_masks,
    block_keys,
    with_fingerprint,
)
from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.rows import prevent_broadcast, union_by_name
from siltworks.session import checkpointed

WORD_PATTERN = r"[a-zA-Z\p{L}\p{M}\p{N}]+"
# Maps each window size to the minimum item length that uses it, both in words.
# Giving an item several windows gives an edited quote several chances to match within the radius.
WINDOW_STEPS = {1: 1, 3: 3, 5: 5, 7: 8, 11: 13, 15: 18, 23: 28, 31: 38, 47: 58}


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    **search_options,
) -> DataFrame:
    """Return the `keep` columns plus `contaminated`, `similarity` and `item_id` for each row of `docs`.

    `item_id` is the quoted item with the highest similarity, with ties broken by lowest id. Uncontaminated rows
    have a null `item_id` and similarity 0. The result depends only on `text`, so duplicates are flagged alike.
    Null and empty texts are never flagged. `search_options` are passed to `find_quoted_items`.
    """
    matches_by_text = find_quoted_items(docs, benchmark, **search_options).groupBy(
        F.col("text_key").alias("_text_key")
    )
    best_matches = matches_by_text.agg(
        F.max("similarity").alias("_similarity"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
            "_item_id"
        ),
    )
    return (
        docs.select(*keep, _text_key().alias("_text_key"))
        .join(broadcast_if_small(best_matches), "_text_key", "left")
        .select(
            *keep,
            F.col("_similarity").isNotNull().alias("contaminated"),
            F.coalesce("_similarity", F.lit(0.0)).alias("similarity"),
            F.col("_item_id").alias("item_id"),
        )
    )


def find_quoted_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    index_rows: int = 2**20,
) -> DataFrame:
    """Return one row per distinct text and quoted item: `text_key` (the text's MD5), `item_id` and `similarity`.

    Words are case-insensitive runs of letters and digits. Similarity is the weighted fraction of the item's
    shingles contained in the passage. A shingle that occurs in k items has weight 1/k, which down-weights shared
    template text. Items with identical words are deduplicated, keeping the lowest id. An item with no words
    never matches, and one shorter than a shingle must be quoted in full.

    Verbatim quotes are always found, as are edited quotes with a window within Hamming distance `radius`,
    at any word offset. About `index_rows` rows of the benchmark index are broadcast at a time.
    A larger index is split into shards, each requiring one pass over the documents.
    """
    texts = docs.select(_text_key().alias("text_key"), "text")
    items = checkpointed(_deduplicate_items(benchmark))
    overlapping_texts = _filter_by_shingle_overlap(
        texts, items, shingle_words, index_rows
    )
    candidates = _find_candidates(overlapping_texts, items, radius, index_rows)

    # Insertions and deletions shift the rest of a quote, so pad the passage on both sides.
    padding = integer_divide(F.col("n_words"), 8) + 3
    passage_start = F.greatest(F.col("at") - padding, F.lit(0))
    passage = F.slice(
        "words",
        (passage_start + 1).cast("int"),
        (F.col("n_words") + 2 * padding).cast("int"),
    )
    shingles = let(passage, lambda words: _shingle_hashes(words, shingle_words))
    return (
        overlapping_texts.select("text_key", _word_hashes().alias("words"))
        .join(prevent_broadcast(candidates), "text_key")
        .select("text_key", "item", "at", F.explode(shingles).alias("shingle"))
        .join(
            broadcast_if_small(_compute_shingle_weights(items, shingle_words)),
            ["item", "shingle"],
        )
        .groupBy("text_key", "item", "item_id", "at")
        .agg(F.round(F.sum("share"), 9).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .groupBy("text_key", "item", "item_id")
        .agg(F.max("similarity").alias("similarity"))
        .drop("item")
    )


def _text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def _word_hashes() -> Column:
    # Uppercasing, unlike lowercasing, normalizes words with a sharp s or a final sigma to a single form.
    return F.transform(
        F.regexp_extract_all(F.upper("text"), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    width = F.least(F.lit(shingle_words), F.col("n_words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    n_words = F.size("words")
    window_size = F.greatest(
        *(
            F.when(n_words >= min_words, size)
            for size, min_words in WINDOW_STEPS.items()
        )
    )
    return (
        benchmark.groupBy(_word_hashes().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(n_words > 0)
        .withColumns(
            {"item": F.xxhash64("words"), "n_words": n_words, "size": window_size}
        )
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per item and shingle, with the weight normalized per item as `share`."""
    shingles = items.select(
        "item",
        "item_id",
        F.explode(_shingle_hashes(F.col("words"), shingle_words)).alias("shingle"),
    )
    weighted = shingles.join(
        broadcast_if_small(
            shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
        ),
        "shingle",
    )
    totals = weighted.groupBy("item").agg(F.sum("weight").alias("total")).hint("merge")
    normalized_weight = F.col("weight") / F.col("total")
    return weighted.join(totals, "item").select(
        "item", "item_id", "shingle", normalized_weight.alias("share")
    )


def _filter_by_shingle_overlap(
    texts: DataFrame, items: DataFrame, shingle_words: int, index_rows: int
) -> DataFrame:
    """Return the distinct texts that share a shingle with any item. All other texts have similarity 0."""
    item_shingles = items.select(
        F.least(F.lit(shingle_words), "n_words").alias("width"),
        F.explode(_shingle_hashes(F.col("words"), shingle_words)).alias("shingle"),
    )
    counts_by_width = dict(item_shingles.groupBy("width").count().collect()) or {1: 0}
    n_shards = max(1, math.ceil(sum(counts_by_width.values()) / index_rows))
    text_shingles = _explode_windows(texts, sorted(counts_by_width)).select(
        "text_key",
        F.xxhash64(F.slice("words", F.col("start") + 1, F.col("size"))).alias(
            "shingle"
        ),
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = item_shingles.filter(F.pmod("shingle", F.lit(n_shards)) == shard_id)
        return checkpointed(
            text_shingles.join(F.broadcast(shard), "shingle", "semi")
            .select("text_key")
            .distinct()
        )

    matched_keys = broadcast_if_small(
        union_by_name(*map(search_shard, range(n_shards)))
    )
    return checkpointed(
        texts.join(matched_keys, "text_key", "semi").dropDuplicates(["text_key"])
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, radius: int, index_rows: int
) -> DataFrame:
    """Match windows within the Hamming radius, returning each item's implied word offset in the text as `at`."""
    starts = F.explode(F.sequence(F.lit(0), F.col("n_words") - F.col("size")))
    counts_by_size = dict(
        items.groupBy("size").agg(F.sum(F.col("n_words") - F.col("size") + 1)).collect()
    ) or {1: 0}
    item_windows = with_fingerprint(
        items.withColumn("start", starts), max(counts_by_size)
    )
    flip_masks = block_flip_masks(radius)
    index = (
        item_windows.withColumn("key", F.explode(block_keys("fingerprint", "size")))
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .select(
            F.col("key").bitwiseXOR(F.col("flip")).alias("key"),
            F.col("fingerprint").alias("wanted"),
            F.col("start").alias("offset"),
            "item",
            "n_words",
        )
    )
    text_windows = with_fingerprint(
        _explode_windows(texts, sorted(counts_by_size)), max(counts_by_size)
    ).drop("words")
    probes = text_windows.withColumn(
        "key", F.explode(block_keys("fingerprint", "size"))
    )
    n_shards = max(
        1,
        math.ceil(
            sum(counts_by_size.values()) * N_BLOCKS * len(flip_masks) / index_rows
        ),
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = index.filter(
            F.pmod(F.xxhash64("item", "offset"), F.lit(n_shards)) == shard_id
        )
        return checkpointed(
            probes.join(F.broadcast(shard), "key")
            .filter(
                F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= radius
            )
            .select(
                "text_key",
                "item",
                "n_words",
                (F.col("start") - F.col("offset")).alias("at"),
            )
            .distinct()
        )

    return union_by_name(*map(search_shard, range(n_shards))).distinct()


def _explode_windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Explode each text into one row per sliding window (`size`, `start`), each with the full `words` array."""
    return (
        texts.select("text_key", _word_hashes().alias("words"))
        .withColumn("size", F.explode(F.lit(sizes)))
        .filter(F.size("words") >= F.col("size"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size")))
        )
    )
