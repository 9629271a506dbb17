"""Filter documents using heuristic quality rules and per-language perplexity bounds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.llm.arrays import segment_unique
from siltworks.llm.batches import Columns
from siltworks.llm.kneser_ney import LanguageModel, fit_language_model, score_perplexity
from siltworks.llm.texts import WHITE_SPACE, WordSpans, split_words, to_utf8_bytes
from siltworks.operators.lookup import broadcast_if_small
from siltworks.session import checkpointed

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
REPEAT_WORDS = 5
# Quartiles are estimated from a histogram with this many bins per unit of log-perplexity.
BINS_PER_UNIT = 1000

STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def assess_quality(
    docs: DataFrame,
    model: LanguageModel | None = None,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    iqr_multiplier: float = 3.0,
    min_margin_factor: float = 1.25,
    oov_bytes: bytes = SYMBOLS,
) -> DataFrame:
    """Return `doc_id`, `lang`, five text statistics, `perplexity`, its bounds, `base_failed` and `kept` for each row.

    Words are split on ASCII whitespace. `word_chars` counts their code points and `n_symbols` the characters
    `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` the words
    covered by any repeated 5-gram. `base_failed` is true if the text is too short or too repetitive.

    Other texts are kept if their perplexity is between `least_perplexity` and `most_perplexity`: lower indicates
    boilerplate, higher indicates noise. Each language's bounds extend `iqr_multiplier` interquartile ranges of
    log-perplexity beyond the quartiles of those texts, and by at least a factor of `min_margin_factor`. By default
    the model is fitted on `docs`. It would learn symbol spam and menus as readily as prose, so `oov_bytes` are
    treated as out of vocabulary.

    Null text is treated as empty and fails. Null languages form their own group. Duplicate rows are each counted.
    """
    is_short = F.col("n_words") < min_words
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    model = model or fit_language_model(docs).for_own_texts()
    scores = score_perplexity(
        docs,
        model,
        ["doc_id", "lang"],
        (STATISTICS_SCHEMA, _compute_statistics),
        unknown=oov_bytes,
    )
    scored = checkpointed(
        scores.withColumns(
            {
                "base_failed": is_short | is_repetitive,
                "language": F.coalesce("lang", F.lit("")),
            }
        )
    )
    bounds = _compute_perplexity_bounds(
        scored.filter(~F.col("base_failed")), iqr_multiplier, min_margin_factor
    )
    is_within_bounds = F.col("perplexity").between(
        F.col("least_perplexity"), F.col("most_perplexity")
    )
    with_bounds = scored.join(broadcast_if_small(bounds), "language", "left").drop(
        "language"
    )
    return with_bounds.withColumn("kept", ~F.col("base_failed") & is_within_bounds)


def _compute_perplexity_bounds(
    scored: DataFrame, iqr_multiplier: float, min_margin_factor: float
) -> DataFrame:
    log_perplexity_bin = F.round(F.log("perplexity") * BINS_PER_UNIT) / BINS_PER_UNIT
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("level")) / F.sum("count").over(
        language_window
    )
    histogram = (
        scored.groupBy("language", log_perplexity_bin.alias("level"))
        .count()
        .withColumn("share", cdf)
    )
    q1, q3 = (
        F.min(F.when(F.col("share") >= quantile, F.col("level")))
        for quantile in (0.25, 0.75)
    )
    margin = F.greatest(iqr_multiplier * (q3 - q1), F.log(F.lit(min_margin_factor)))
    return histogram.groupBy("language").agg(
        F.exp(q1 - margin).alias("least_perplexity"),
        F.exp(q3 + margin).alias("most_perplexity"),
    )


def _compute_statistics(batch: pa.RecordBatch) -> Columns:
    texts = to_utf8_bytes(batch["text"])
    words = split_words(texts)
    return (
        np.diff(words.offsets),
        [len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    shingles, offsets = words.shingles(REPEAT_WORDS)
    n_repeated = np.zeros(len(offsets) - 1, np.int64)
    for text_index in np.flatnonzero(
        np.diff(segment_unique(shingles, offsets)[1]) < np.diff(offsets)
    ):
        unique_shingles = np.unique_all(
            shingles[offsets[text_index] : offsets[text_index + 1]]
        )
        repeat_starts = np.flatnonzero(
            unique_shingles.counts[unique_shingles.inverse_indices] > 1
        )
        n_repeated[text_index] = (
            REPEAT_WORDS + np.minimum(np.diff(repeat_starts), REPEAT_WORDS).sum()
        )
    return n_repeated
