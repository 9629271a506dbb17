"""Detect and mask PII using weak supervision. Text is processed only with native Spark expressions.

Patterns extract candidate spans, on which regex, gazetteer and context labelers vote. Labeler accuracies are
estimated from the votes across the whole corpus, and the resulting soft labels train the span classifier.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.structs import let, named_struct
from siltworks.llm.pii_labelers import (
    PII_KINDS,
    PRIOR_ACCURACY,
    PiiKind,
    extract_features,
    apply_labelers,
)
from siltworks.llm.spans import map_matches, replace_spans, with_running_max_end
from siltworks.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    soft_labels,
    vote_weights,
)


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and the log-odds weight of each PII kind, vote and feature."""

    accuracies: dict[str, float]
    kind_weights: list[float]
    weights: dict[str, float]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidate spans. If there are none, the labelers keep their prior accuracy.

    Spark counts the candidates by kind, votes and features, so only a few thousand rows are collected for any corpus.
    """
    candidates = docs.select(F.inline(_extract_candidates()))
    evidence_names = candidates.schema["evidence"].dataType.names
    grouped_rows = sorted(candidates.groupBy("kind", "evidence").count().collect())
    evidence = np.array([row["evidence"] for row in grouped_rows], float).reshape(
        -1, len(evidence_names)
    )
    counts = np.array([row["count"] for row in grouped_rows], float)

    labelers = evidence_names[: len(PRIOR_ACCURACY)]
    votes = evidence[:, : len(labelers)]
    accuracies = estimate_accuracies(
        votes, counts, np.array([PRIOR_ACCURACY[name] for name in labelers])
    )
    features = np.hstack(
        [evidence, np.eye(len(PII_KINDS))[[row["kind"] for row in grouped_rows]]]
    )
    initial_weights = np.pad(
        vote_weights(accuracies), (0, features.shape[1] - len(labelers))
    )
    weights = fit_logistic(
        features, soft_labels(votes, accuracies), counts, initial_weights
    ).tolist()
    return SpanClassifier(
        dict(zip(labelers, accuracies.tolist())),
        weights[len(evidence_names) :],
        dict(zip(evidence_names, weights)),
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    keep: Sequence[str] = ("doc_id",),
    min_probability: float = 0.6,
) -> DataFrame:
    """Return each row's `keep` columns and its PII `spans`: structs of `kind`, `start`, `end` and `probability`.

    Offsets are in code points, end exclusive. Spans are sorted by start and then in `PII_KINDS` order. An email
    address, IP address, card or international phone number that passes its rule is always included. Candidates of
    other kinds must reach `min_probability`, and are dropped if contained in an earlier span.

    A null or empty text has no spans, and duplicate rows get identical spans.
    """

    def score_candidate(candidate: Column) -> Column:
        evidence_score = sum(
            candidate["evidence"][name] * weight
            for name, weight in classifier.weights.items()
        )
        log_odds = F.lit(classifier.kind_weights)[candidate["kind"]] + evidence_score
        return candidate.withField(
            "probability", 1 / (1 + F.exp(-log_odds))
        ).dropFields("evidence")

    def is_accepted(span: Column) -> Column:
        return F.coalesce(span["by_rule"], span["probability"] >= min_probability)

    def drop_nested_spans(spans: Column) -> Column:
        return with_running_max_end(
            spans,
            lambda max_ends: F.filter(
                spans, lambda span, i: span["by_rule"] | (span["end"] > max_ends[i])
            ),
        )

    def format_span(span: Column) -> Column:
        kind_name = F.lit([kind.name for kind in PII_KINDS])[span["kind"]]
        return named_struct(
            kind=kind_name,
            start=span["start"],
            end=span["end"],
            probability=span["probability"],
        )

    accepted = F.sort_array(
        F.filter(F.transform(_extract_candidates(), score_candidate), is_accepted)
    )
    return docs.select(
        *keep, F.transform(let(accepted, drop_nested_spans), format_span).alias("spans")
    )


def masked(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, such as `[EMAIL]`. Text without spans, including null, is unchanged."""
    return replace_spans(
        text,
        spans,
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )


@cache
def _extract_candidates() -> Column:
    """Build the expression that extracts candidate spans from `text`. Cached because the expression is large."""
    text, candidate_arrays = F.col("text"), []
    for prefilter, kinds in groupby(PII_KINDS, lambda kind: kind.trace):
        matches = [
            map_matches(text, kind.candidates, partial(_build_candidate, kind))
            for kind in kinds
        ]
        candidate_arrays.append(
            F.when(text.rlike(prefilter), _concat_non_null_arrays(matches))
        )
    return _concat_non_null_arrays(candidate_arrays)


def _concat_non_null_arrays(arrays: Sequence[Column]) -> Column:
    return F.flatten(F.filter(F.array(*arrays), lambda items: items.isNotNull()))


def _build_candidate(
    kind: PiiKind, value: Column, end: Column, before: Column, after: Column
) -> Column:
    features = {
        name: feature.cast("int")
        for name, feature in extract_features(value, before).items()
    }
    return named_struct(
        start=end - F.length(value),
        kind=PII_KINDS.index(kind),
        end=end,
        by_rule=kind.rule(value) if kind.rule else F.lit(None).cast("boolean"),
        evidence=named_struct(**apply_labelers(kind, value, before, after), **features),
    )
