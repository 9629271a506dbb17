"""Language identification by cross-parsing: a text parses into the fewest phrases against a sample of its language.

See Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences" (1993).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.arrays import lengths_to_offsets, segment_sum
from siltworks.llm.batches import BATCH_BYTES, Columns, map_batches, map_texts
from siltworks.llm.suffix_automaton import PADDING_BYTE, build_automaton, count_phrases
from siltworks.llm.texts import WHITE_SPACE, to_utf8_bytes
from siltworks.operators.lookup import broadcast_if_small

UNDETERMINED = "und"
PASSAGE_CHARS = 256
# Parsing is vectorized over lanes of this many bytes. Each lane starts a new phrase, equally for all languages.
LANE_BYTES = 256
RAW_BITS_PER_BYTE = 8

WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
# Digits, punctuation and control characters do not help identify a language.
IGNORED_BYTES = bytes(
    byte for byte in range(128) if not chr(byte).isalpha() and byte not in WHITE_SPACE
)


@dataclass(frozen=True)
class LanguageSamples:
    """The sample length and suffix automaton edges for each language, in alphabetical order of language."""

    languages: list[str]
    lengths: list[int]
    automata: list[np.ndarray]


def fit_languages(
    labelled_docs: DataFrame, max_passages: int = 256, max_languages: int = 256
) -> LanguageSamples:
    """Build a suffix automaton per `lang` from a sample of `text`, skipping rows with no label or no letters.

    Each sample has up to `max_passages` passages of 256 characters, hash-sampled from up to that many distinct
    texts, so an automaton takes about 1.5 MB. To bound the model size, a ValueError is raised if there are
    more than `max_languages` labels.
    """
    texts = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_texts = texts.withColumn("draw", F.xxhash64("text"))
    sampled_keys = broadcast_if_small(
        _sample_by_hash(hashed_texts, max_passages, "draw")
    )
    n_languages = sampled_keys.select("lang").distinct().count()
    if n_languages > max_languages:
        raise ValueError(f"There are more than {max_languages} language labels.")

    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    candidate_passages = hashed_texts.join(sampled_keys, ["lang", "draw"]).select(
        "lang", F.explode(passages).alias("text")
    )
    samples = (
        _sample_by_hash(
            candidate_passages.withColumn("draw", F.xxhash64("text")),
            max_passages,
            "text",
        )
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
        .repartition(max(n_languages, 1))
    )
    automaton_rows = sorted(
        map_batches(
            samples, "lang string, length bigint, edges binary", _build_automata
        ).collect()
    )
    automata = [
        np.frombuffer(row["edges"], np.int32).reshape(-1, 3) for row in automaton_rows
    ]
    return LanguageSamples(
        [row["lang"] for row in automaton_rows],
        [row["length"] for row in automaton_rows],
        automata,
    )


def _sample_by_hash(df: DataFrame, n_buckets: int, column: str) -> DataFrame:
    """Bucket each language's rows by the `draw` hash and return `column` from each bucket's lowest-hash row."""
    buckets = df.groupBy("lang", F.pmod("draw", F.lit(n_buckets)))
    return buckets.agg(F.min_by(column, "draw").alias(column)).select("lang", column)


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        samples = _normalize_texts(batch["text"])
        yield batch["lang"], list(map(len, samples)), [
            build_automaton(sample).tobytes() for sample in samples
        ]


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, strip ASCII digits and punctuation, and surround its words with single spaces."""
    normalized = []
    for text in to_utf8_bytes(pc.utf8_lower(texts)):
        text = b" " + text.translate(WHITESPACE_TO_SPACE, IGNORED_BYTES) + b" "
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        normalized.append(text)
    return normalized


def identify_languages(
    docs: DataFrame, samples: LanguageSamples, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Classify each full text, returning the `keep` columns plus `lang_pred`, `score`, `bits_per_byte` and `accepted`.

    Each phrase costs the bits needed for a pointer into the sample, which normalizes for sample length. The
    language with the lowest `bits_per_byte` is predicted, with ties broken alphabetically. `score` is the fraction
    of bits saved relative to the next best language or raw bytes, whichever is cheaper. `accepted` is false
    if no language compresses the text.

    Null texts and texts without letters get `und` and score 0, and are not accepted. If `samples` is empty,
    this applies to every row.
    """
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(samples.automata)
    labels = np.array([*samples.languages, UNDETERMINED], object)
    pointer_bits = np.log2(np.add(samples.lengths, 2**RAW_BITS_PER_BYTE))

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        has_letter = (
            pc.match_substring_regex(batch["text"], r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = has_letter & (len(pointer_bits) > 0)
        costs = (
            _phrases_per_byte(_normalize_texts(batch["text"]), broadcast_automata.value)
            * pointer_bits
        )
        costs = np.pad(costs, [(0, 0), (0, 2)], constant_values=np.inf)
        best_cost, second_best_cost = np.sort(costs)[:, :2].T
        score = np.clip(
            1 - best_cost / np.minimum(second_best_cost, RAW_BITS_PER_BYTE), 0, 1
        )
        return (
            labels[np.where(is_classifiable, costs.argmin(axis=1), -1)],
            np.where(is_classifiable, score, 0.0),
            pa.array(best_cost, mask=~is_classifiable),
            is_classifiable & (best_cost < RAW_BITS_PER_BYTE),
        )

    prediction_schema = (
        "lang_pred string, score double, bits_per_byte double, accepted boolean"
    )
    return map_texts(
        docs.select(*dict.fromkeys([*keep, "text"])),
        keep,
        prediction_schema,
        predict_batch,
        BATCH_BYTES,
    )


def _phrases_per_byte(texts: list[bytes], automata: list[np.ndarray]) -> np.ndarray:
    """Return the phrase count per byte as a matrix of shape (n_texts, n_automata)."""
    lengths = np.array([len(text) for text in texts])
    padded = b"".join(
        text + bytes([PADDING_BYTE]) * (-len(text) % LANE_BYTES) for text in texts
    )
    lanes = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T
    )
    offsets = lengths_to_offsets(-(-lengths // LANE_BYTES))
    counts = [segment_sum(count_phrases(edges, lanes), offsets) for edges in automata]
    return np.reshape(counts, (len(automata), len(texts))).T / lengths[:, None]
