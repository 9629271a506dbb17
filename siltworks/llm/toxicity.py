"""Toxicity severity scoring using ordinal regression on word and stem features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.arrays import offsets_to_segment_ids
from siltworks.llm.arrays import (
    SortedHashIndex,
    segment_unique,
    mix64,
    lengths_to_offsets,
    segment_sum,
)
from siltworks.llm.batches import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    map_texts,
    iter_text_chunks,
)
from siltworks.llm.near_duplicates import cluster_near_duplicates
from siltworks.llm.ordinal import fit_ordinal, sigmoid
from siltworks.llm.texts import (
    ALPHANUMERIC,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    split_words,
    to_utf8_bytes,
)
from siltworks.session import checkpointed

# Word prefixes of these byte lengths are also features, so the model generalizes to unseen word forms.
STEM_BYTES = (4, 5, 6, 7)


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes with their weights, the grades in ascending order, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    levels: int = 1,
    most_examples: int = 30_000,
    penalty: float = 0.05,
) -> SeverityModel:
    """Fit a severity model on documents joined to `labels` by `doc_id`. A `grade` of 0 is non-toxic; higher is worse.

    Training uses at most `most_examples` distinct texts, sampled by hash. Near-duplicates count once per grade;
    otherwise every ordinary word in a heavily duplicated toxic text would look toxic. Spark counts the features
    and selects all those significantly associated with a grade above 0.

    Binary labels carry no severity. In that case, `levels` splits the highest grade into that many levels,
    based on the number of selected features in each example.

    Null ids and grades are ignored, and an id or text with several grades takes the highest. If texts share an
    id, the one with the most features is used. With fewer than two distinct grades, the model predicts a constant.
    """
    examples = _drop_near_duplicates(
        _sample_distinct_examples(docs, labels, most_examples)
    )
    features = _select_features(examples)

    def vectorize_batch(batch: pa.RecordBatch) -> Columns:
        indices, offsets = _lookup_feature_indices(batch, features)
        return [pa.ListArray.from_arrays(offsets, indices.astype(np.int32))]

    training_data = (
        map_texts(examples, ["doc_id", "grade"], "features array<int>", vectorize_batch)
        .groupBy("doc_id", "grade")
        .agg(
            F.max(F.struct(F.size("features"), "features"))["features"].alias(
                "features"
            )
        )
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = training_data["features"].combine_chunks()
    counts = vectors.value_lengths().to_numpy()
    grades, ranks = np.unique(
        _split_highest_grade(training_data["grade"].to_numpy(), counts, levels),
        return_inverse=True,
    )
    if len(grades) < 2:
        return SeverityModel(
            features[:0], np.zeros(0), np.append(grades, 0)[:1], np.zeros(0)
        )
    weights, thresholds = fit_ordinal(
        vectors.flatten().to_numpy(),
        lengths_to_offsets(counts),
        ranks,
        len(features),
        penalty,
    )
    return SeverityModel(features, weights, grades, thresholds)


def score_severity(
    docs: DataFrame, model: SeverityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row, returning its `keep` columns plus `toxic`, `severity`, `grade` and `p_toxic`.

    `severity` is the expected grade and `grade` is the median. `p_toxic` is the probability of a grade above
    0, and `toxic` is true when it exceeds 0.5. Null or empty text is scored as having no features.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        indices, offsets = _lookup_feature_indices(batch, model.features)
        p_exceeds = sigmoid(
            segment_sum(model.weights[indices], offsets, float)[:, None]
            - model.thresholds
        )
        p_grade = -np.diff(p_exceeds, prepend=1, append=0)
        p_toxic = np.clip(p_grade @ (model.grades > 0), 0, 1)
        return (
            p_toxic > 0.5,
            p_grade @ model.grades,
            model.grades[(p_exceeds > 0.5).sum(axis=1)],
            p_toxic,
        )

    score_schema = "toxic boolean, severity double, grade bigint, p_toxic double"
    return map_texts(
        docs.select(*dict.fromkeys([*keep, "text"])), keep, score_schema, score_batch
    )


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, most_examples: int
) -> DataFrame:
    """Sample distinct labelled texts, each with the lowest `doc_id` and highest `grade` among its duplicates."""
    grades = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("grade").cast("bigint")).alias("grade"))
    )
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sampled_keys = (
        texts.join(grades, "doc_id")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade"))
        .orderBy("text_key")
        .limit(most_examples)
    )
    sampled_texts = texts.join(
        F.broadcast(checkpointed(sampled_keys)), ["doc_id", "text_key"]
    )
    return checkpointed(sampled_texts.dropDuplicates(["text_key"]))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate cluster and grade, since a small edit can change the grade."""
    clusters = cluster_near_duplicates(
        examples.select(F.col("text_key").alias("doc_id"), "text")
    )
    representatives = (
        clusters.select(F.col("doc_id").alias("text_key"), "component_id")
        .join(examples.select("text_key", "grade"), "text_key")
        .groupBy("component_id", "grade")
        .agg(F.min("text_key").alias("text_key"))
    )
    return examples.join(
        F.broadcast(checkpointed(representatives.select("text_key"))),
        "text_key",
        "semi",
    )


def _extract_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes, including duplicates, and each text's offsets into them."""
    lowercased = [
        text.decode(errors="replace").lower().encode()
        for text in to_utf8_bytes(batch["text"])
    ]
    words = split_words(lowercased, ALPHANUMERIC)
    prefixes = sliding_uint64_view(words.data)[words.starts]
    hashes = np.stack(
        [
            words.hashes(),
            *(mix64(prefixes & LOW_BYTE_MASKS[size]) for size in STEM_BYTES),
        ],
        axis=1,
    )
    is_long_enough = (words.ends - words.starts)[:, None] >= (0, *STEM_BYTES)
    offsets = lengths_to_offsets(
        segment_sum(is_long_enough.ravel(), words.offsets * hashes.shape[1])
    )
    return hashes[is_long_enough], offsets


def _lookup_feature_indices(
    batch: pa.RecordBatch, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = _extract_features(batch)
    indices = SortedHashIndex(features).find(hashes)
    is_known = indices < len(features)
    return segment_unique(
        indices[is_known], lengths_to_offsets(segment_sum(is_known, offsets))
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        hashes, offsets = segment_unique(*_extract_features(chunk))
        toxic_hashes = hashes[
            (chunk["grade"].to_numpy() > 0)[offsets_to_segment_ids(offsets)]
        ]
        distinct, counts = np.unique(hashes, return_counts=True)
        yield distinct.view(np.int64), counts, np.bincount(
            np.searchsorted(distinct, toxic_hashes), minlength=len(distinct)
        )


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select features overrepresented in toxic examples, by a likelihood-ratio test corrected for multiple testing."""
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    counts = checkpointed(
        map_batches(
            examples, "feature bigint, n bigint, n_toxic bigint", _count_features
        )
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter(F.col("n") > 1)
    )
    doc_freq = F.col("n")
    toxic_doc_freq = F.col("n_toxic")
    gain = (
        _log_likelihood(toxic_doc_freq, doc_freq)
        + _log_likelihood(n_toxic - toxic_doc_freq, n_examples - doc_freq)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_examples))
    )
    selected = counts.filter(
        (toxic_doc_freq * n_examples > doc_freq * n_toxic)
        & (gain > np.log1p(counts.count()).item())
    )
    return np.sort(
        selected.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    return sum(
        F.zeroifnull(count * F.log(F.try_divide(count, trials)))
        for count in (successes, trials - successes)
    )


def _split_highest_grade(
    grades: np.ndarray, n_features: np.ndarray, levels: int
) -> np.ndarray:
    is_highest = grades == grades.max(initial=1)
    if not is_highest.any():
        return grades
    bin_edges = np.unique(
        np.quantile(n_features[is_highest], np.arange(1, levels) / levels)
    )
    return grades + is_highest * np.searchsorted(bin_edges, n_features)
