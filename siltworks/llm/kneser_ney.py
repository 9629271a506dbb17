"""Per-language byte 5-gram models with interpolated, modified Kneser-Ney smoothing.

Byte-level models need no word vocabulary or tokenizer, and byte n-grams repeat often enough that the model
stays far smaller than the corpus without pruning. See Chen and Goodman, "An Empirical Study of Smoothing
Techniques for Language Modeling" (1998).

Each n-gram is packed into a 64-bit integer: five bytes in little-endian order, ending with the predicted byte,
and a language hash in the top 24 bits. Lower-order n-grams have their low bytes set to 0xFF, and contexts have
the predicted byte set to 0xFF. Neither 0xFF nor the start and end markers occur in valid UTF-8.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.llm.arrays import SortedHashIndex, mix64, lengths_to_offsets, segment_sum
from siltworks.llm.batches import CHUNK_BYTES, Columns, map_batches, iter_text_chunks
from siltworks.llm.texts import (
    UINT64_BYTES,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    to_utf8_bytes,
)
from siltworks.operators.lookup import max_broadcast_bytes, broadcast_if_small
from siltworks.operators.rows import prevent_broadcast, union_by_name
from siltworks.session import checkpointed

NGRAM_ORDER = 5
START, END = b"\xfe", b"\xfd"
CONTEXT_MARK = 0xFF << 8 * (NGRAM_ORDER - 1)
UNIFORM_PROBABILITY = 1 / 256
# An out-of-vocabulary byte costs two raw bytes: an escape followed by the byte itself.
UNKNOWN_PROBABILITY = UNIFORM_PROBABILITY**2
# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
ENTRY_BYTES = 12
# The broadcast limit assumes a join hash table several times the size of its rows. Packed arrays use less memory.
PACKED_ALLOWANCE = 2
BLOCK_BYTES = 32 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `entries` maps `gram` to `weight`: an n-gram's log-probability or a context's log backoff weight."""

    entries: DataFrame

    def for_own_texts(self) -> "LanguageModel":
        """Return the leave-one-out model, for scoring the training texts.

        Each n-gram's probability excludes the occurrence being scored. Otherwise noise would get a low
        perplexity, because each of its unique n-grams is the only observed continuation of its context.
        """
        return LanguageModel(
            self.entries.withColumn("weight", F.coalesce("weight_left_out", "weight"))
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the n-grams in `text` per `lang` and smooth the counts. A null `lang` is treated as a separate language."""
    partial_counts = map_batches(
        docs.select("lang", "text"), "gram bigint, n bigint", _count_ngrams
    )
    adjusted_counts = checkpointed(
        _compute_adjusted_counts(
            checkpointed(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))
        )
    )

    # A context has at most 256 continuations, and an n-gram at most 256 extensions, so there is no key skew.
    context = F.col("gram").bitwiseOR(CONTEXT_MARK)
    context_window = Window.partitionBy(context)
    n = F.col("n")
    total = F.sum("n").over(context_window)
    discount_mass = F.sum(_discount(n)).over(context_window)
    discount_mass_left_out = discount_mass - _discount(n) + _discount(n - 1)
    interpolation_terms = checkpointed(
        adjusted_counts.join(
            broadcast_if_small(_estimate_discounts(adjusted_counts)),
            ["language", "order"],
        ).select(
            "gram",
            "order",
            "n",
            ((n - _discount(n)) / total).alias("own"),
            (discount_mass / total).alias("backoff"),
            F.zeroifnull(F.try_divide(n - 1 - _discount(n - 1), total - 1)).alias(
                "own_left_out"
            ),
            F.coalesce(
                F.try_divide(discount_mass_left_out, total - 1), F.lit(1.0)
            ).alias("backoff_left_out"),
            (F.col("gram") == F.min("gram").over(context_window)).alias("is_first"),
        )
    )

    probability = F.col("own") + F.col("backoff") * F.col("lower")
    # Leaving one out reduces the lower-order continuation count only if the higher-order n-gram is a singleton.
    lower_order_probability = F.when(n == 1, F.col("lower_left_out")).otherwise(
        F.col("lower")
    )
    probability_left_out = (
        F.col("own_left_out") + F.col("backoff_left_out") * lower_order_probability
    )
    entries_by_order = []
    for order in range(1, NGRAM_ORDER + 1):
        ngrams = interpolation_terms.filter(F.col("order") == order).withColumn(
            "shorter", _truncate_ngrams(F.col("gram"), order - 1)
        )
        if entries_by_order:
            ngrams = ngrams.join(
                prevent_broadcast(
                    entries_by_order[-1].toDF("shorter", "lower", "lower_left_out")
                ),
                "shorter",
            )
        else:
            ngrams = ngrams.withColumns(
                {
                    "lower": F.lit(UNIFORM_PROBABILITY),
                    "lower_left_out": F.lit(UNIFORM_PROBABILITY),
                }
            )
        entries_by_order.append(
            ngrams.select(
                "gram",
                probability.alias("weight"),
                probability_left_out.alias("weight_left_out"),
            )
        )
    contexts = interpolation_terms.filter("is_first").select(
        context.alias("gram"), F.col("backoff").alias("weight")
    )
    log_weights = {
        name: F.log(name).cast("float") for name in ("weight", "weight_left_out")
    }
    return LanguageModel(
        checkpointed(
            union_by_name(*entries_by_order, contexts)
            .withColumns(log_weights)
            .hint("rebalance")
        )
    )


def _discount(count: Column) -> Column:
    return F.array(F.lit(0.0), "d1", "d2", "d3")[F.least(count, F.lit(3))]


def _truncate_ngrams(ngrams: Column, order: int) -> Column:
    return ngrams.bitwiseOR(int(LOW_BYTE_MASKS[NGRAM_ORDER - order]))


def _compute_adjusted_counts(counts: DataFrame) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    ngram = F.col("gram")
    extensions = [
        F.struct(
            F.lit(order).alias("order"),
            _truncate_ngrams(ngram, order).alias("gram"),
            _truncate_ngrams(ngram, order + 1),
        )
        for order in range(1, NGRAM_ORDER)
    ]
    continuation_counts = (
        counts.select(F.inline(F.array(*extensions)))
        .distinct()
        .groupBy("order", "gram")
        .agg(F.count("*").alias("n"))
    )
    adjusted_counts = union_by_name(
        counts.withColumn("order", F.lit(NGRAM_ORDER)), continuation_counts
    )
    return adjusted_counts.withColumn("language", F.shiftright("gram", 8 * NGRAM_ORDER))


def _estimate_discounts(adjusted_counts: DataFrame) -> DataFrame:
    counts_of_counts = {count: F.count_if(F.col("n") == count) for count in range(1, 5)}
    ratio = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    discounts = []
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = count - (count + 1) * ratio * F.try_divide(
            counts_of_counts[count + 1], counts_of_counts[count]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < count), estimate)
            .otherwise(fallback)
            .alias(f"d{count}")
        )
    return adjusted_counts.groupBy("language", "order").agg(*discounts)


def _extract_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams ending at each byte and end marker, along with per-text offsets."""
    texts = [
        text.translate(None, b"\xfd\xfe\xff") for text in to_utf8_bytes(batch["text"])
    ]
    data = b"".join(
        [
            *(START * (NGRAM_ORDER - 1) + text + END for text in texts),
            START * UINT64_BYTES,
        ]
    )
    windows = sliding_uint64_view(data)
    is_predicted = np.frombuffer(data, np.uint8, len(windows), NGRAM_ORDER - 1) != ord(
        START
    )
    lengths = [len(text) + 1 for text in texts]
    language_bits = np.fromiter(
        map(xxhash.xxh64_intdigest, to_utf8_bytes(batch["lang"])), np.uint64
    ) << np.uint64(8 * NGRAM_ORDER)
    return (windows & LOW_BYTE_MASKS[NGRAM_ORDER])[is_predicted] | np.repeat(
        language_bits, lengths
    ), lengths_to_offsets(lengths)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches, 3 * CHUNK_BYTES):
        yield np.unique(_extract_ngrams(chunk)[0].view(np.int64), return_counts=True)


class _NgramTable:
    """In-memory lookup table for a full or partial model, stored as parallel arrays of sorted hashes and weights."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, unknown: bytes):
        self._hashes = SortedHashIndex(hashes)
        self._is_unknown = np.isin(np.arange(256), list(unknown))
        self._weights = np.append(weights, np.float32("nan"))

    def perplexities(self, batch: pa.RecordBatch) -> np.ndarray:
        ngrams, offsets = _extract_ngrams(batch)
        log_probs = self._log_probabilities(ngrams, NGRAM_ORDER)
        predicted_bytes = ngrams.view(np.uint8)[NGRAM_ORDER - 1 :: UINT64_BYTES]
        log_probs[self._is_unknown[predicted_bytes]] = math.log(UNKNOWN_PROBABILITY)
        return np.exp(-segment_sum(log_probs, offsets, float) / np.diff(offsets))

    def _log_probabilities(self, ngrams: np.ndarray, order: int) -> np.ndarray | float:
        if order == 0 or not len(ngrams):
            return math.log(UNIFORM_PROBABILITY)
        log_probs = self._weights[self._hashes.find(mix64(ngrams))]
        unseen = np.flatnonzero(np.isnan(log_probs))
        backoff = np.nan_to_num(
            self._weights[
                self._hashes.find(mix64(ngrams[unseen] | np.uint64(CONTEXT_MARK)))
            ]
        )
        log_probs[unseen] = backoff + self._log_probabilities(
            ngrams[unseen] | LOW_BYTE_MASKS[NGRAM_ORDER - order + 1], order - 1
        )
        return log_probs


def _to_sorted_arrays(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(entries["gram"].to_numpy().view(np.uint64))
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], entries["weight"].to_numpy()[sort_indices]


def score_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    extra_columns: tuple[str, Callable[[pa.RecordBatch], Columns]] | None = None,
    block_bytes: int = BLOCK_BYTES,
    unknown: bytes = b"",
) -> DataFrame:
    """Return the `keep` columns plus the per-byte `perplexity` of each row's `text` under the model for its `lang`.

    The end marker is also scored, so null and empty texts have a perplexity. Languages missing from the model
    score 256. `extra_columns` is a (DDL schema, function) pair for additional columns computed in the same pass.
    Bytes in `unknown` are treated as out-of-vocabulary and get a fixed low probability regardless of frequency.

    The model is broadcast if it is small enough. Otherwise the texts are partitioned into blocks of about
    `block_bytes`, and each block is joined with the entries it needs. Both strategies give the same result.
    """
    texts = docs.select(*dict.fromkeys([*keep, "lang", "text"]))
    extra_fields, compute_extra = (
        (StructType.fromDDL(extra_columns[0]), extra_columns[1])
        if extra_columns
        else ([], lambda chunk: [])
    )
    schema = StructType([*(texts.schema[name] for name in keep), *extra_fields]).add(
        "perplexity", "double"
    )

    def score_batch(table: _NgramTable, batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_text_chunks([batch], CHUNK_BYTES // 4):
            yield *(chunk[name] for name in keep), *compute_extra(
                chunk
            ), table.perplexities(chunk)

    if model.entries.count() * ENTRY_BYTES <= PACKED_ALLOWANCE * max_broadcast_bytes(
        docs.sparkSession
    ):
        broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
            _to_sorted_arrays(model.entries.toArrow())
        )

        def score_with_broadcast_model(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            table = None
            for batch in batches:
                table = table or _NgramTable(*broadcast_arrays.value, unknown)
                yield from score_batch(table, batch)

        return map_batches(texts, schema, score_with_broadcast_model)

    def score_with_partitioned_model(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        entries, table = [], None
        for batch in batches:
            n_entries = len(batch) - batch["_entry"].null_count
            if table is None:
                entries.append(
                    pa.RecordBatch.from_struct_array(
                        batch["_entry"].slice(0, n_entries)
                    )
                )
            if n_entries < len(batch):
                table = table or _NgramTable(
                    *_to_sorted_arrays(pa.Table.from_batches(entries)), unknown
                )
                yield from score_batch(table, batch.slice(n_entries))

    return map_batches(
        _copartition_texts_and_entries(texts, model, block_bytes),
        schema,
        score_with_partitioned_model,
    )


def _copartition_texts_and_entries(
    texts: DataFrame, model: LanguageModel, block_bytes: int
) -> DataFrame:
    """Create one partition per block, with the `_entry` rows its texts may look up sorted before the texts."""
    n_blocks = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    texts_with_block = texts.withColumn(
        "_block", F.pmod(F.xxhash64(*texts.columns), F.lit(n_blocks)).cast("int")
    )
    blocks = texts_with_block.repartitionById(n_blocks, "_block")
    entries = prevent_broadcast(
        map_batches(blocks, "_block int, gram bigint", _iter_lookup_keys)
    ).join(model.entries, "gram")
    combined = union_by_name(
        texts_with_block,
        entries.select("_block", F.struct("gram", "weight").alias("_entry")),
    )
    return combined.repartitionById(n_blocks, "_block").sortWithinPartitions(
        F.col("_entry").isNull()
    )


def _iter_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    ngrams, block_id = np.zeros(0, np.uint64), 0
    for chunk in iter_text_chunks(batches, 3 * CHUNK_BYTES):
        ngrams = np.union1d(ngrams, _extract_ngrams(chunk)[0])
        block_id = chunk["_block"][0].as_py()
    for mask in LOW_BYTE_MASKS[:NGRAM_ORDER]:
        lookup_keys = np.union1d(ngrams | mask, ngrams | mask | np.uint64(CONTEXT_MARK))
        yield np.full(len(lookup_keys), block_id, np.int32), lookup_keys.view(np.int64)
