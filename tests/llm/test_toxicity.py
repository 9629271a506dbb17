"""Tests for ordinal regression and toxicity severity scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltworks.llm.arrays import lengths_to_offsets
from siltworks.llm.corpus import documents, table
from siltworks.llm.ordinal import fit_ordinal
from siltworks.llm.queries import SEVERITY_LEVELS, toxicity_report
from siltworks.llm.toxicity import fit_severity, score_severity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    make_documents_df,
    generate_text,
    read_corpus_table,
)

GRADES_SCHEMA = "doc_id bigint, grade bigint"
# Synthetic placeholders for insults, in order of increasing severity.
MARKERS = ["", "grumbo", "snarvel", "vexxor"]


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(5)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((40_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        np.nonzero(features)[1],
        lengths_to_offsets(features.sum(axis=1)),
        grades,
        4,
        penalty=0.01,
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.07)


def test_learns_four_grades_and_generalizes_to_unseen_word_forms(spark, random):
    texts = [
        f"{generate_text(random, 20)} {MARKERS[doc_id % 4]}{random.choice('aeiou')}"
        for doc_id in range(400)
    ]
    grades = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (0, None),
        (None, 3),
        (3, 0),
        (999, 2),
    ]
    model = fit_severity(
        make_documents_df(spark, texts, "grade", "features"),
        spark.createDataFrame(grades, GRADES_SCHEMA),
    )
    assert np.all(np.diff(model.thresholds) > 0) and len(model.thresholds) == 3

    unseen_texts = [
        f"{generate_text(random, 3000)} {marker.upper()}ISH!" for marker in MARKERS
    ]
    scored = collect_sorted_by_id(
        score_severity(
            make_documents_df(spark, unseen_texts + EDGE_CASE_TEXTS, "severity"), model
        )
    )
    assert [row.grade for row in scored] == [0, 1, 2, 3] + [0] * len(EDGE_CASE_TEXTS)
    assert [row.severity for row in scored] == pytest.approx(
        [row.grade for row in scored], abs=0.2
    )
    assert all(row.toxic == (row.grade > 0) == (row.p_toxic > 0.5) for row in scored)


@pytest.mark.parametrize("n_edits", [0, 2])
def test_heavily_duplicated_long_toxic_text_counts_once(spark, random, n_edits):
    texts = [
        f"{generate_text(random, 20)} {MARKERS[doc_id % 2]}" for doc_id in range(400)
    ]
    # The text and the edits to its duplicates are synthetic test data.
    long_text = f"{generate_text(random, 2500, 'bb')} {MARKERS[2]}"
    duplicates = [replace_random_words(random, long_text, n_edits) for _ in range(200)]
    grades = list(enumerate([0, 1] * 200 + [1] * len(duplicates)))
    model = fit_severity(
        make_documents_df(spark, texts + duplicates),
        spark.createDataFrame(grades, GRADES_SCHEMA),
    )

    unseen_texts = [
        f"{generate_text(random, 20)} {MARKERS[1]}",
        generate_text(random, 20),
        generate_text(random, 2500, "bb"),
    ]
    assert [
        row.toxic
        for row in collect_sorted_by_id(
            score_severity(make_documents_df(spark, unseen_texts), model)
        )
    ] == [True, False, False]
    assert len(model.features) < 10


def test_learns_every_predictive_word_in_large_vocabulary(spark, random):
    # Synthetic placeholders for insults.
    insults = ["".join(random.choices("bcdfgjlpqvwxyz", k=8)) for _ in range(1000)]
    texts = [
        f"{generate_text(random, 20)} {' '.join(insults[doc_id % 100 :: 100])}"
        for doc_id in range(2500)
    ]
    texts += [generate_text(random, 20) for _ in range(2500)]
    grades = list(enumerate([1] * 2500 + [0] * 2500))
    model = fit_severity(
        make_documents_df(spark, texts), spark.createDataFrame(grades, GRADES_SCHEMA)
    )
    baseline, *scored = collect_sorted_by_id(
        score_severity(make_documents_df(spark, ["", *insults]), model)
    )
    assert all(row.p_toxic > baseline.p_toxic for row in scored)
    assert len(model.features) > 4 * len(insults)


def test_duplicates_do_not_count_toward_sample_limit(spark, random):
    texts = [
        f"{generate_text(random, 20)} {MARKERS[doc_id % 2]}" for doc_id in range(60)
    ] + [generate_text(random, 20)] * 3000
    grades_df = spark.createDataFrame(
        list(enumerate([0, 1] * 30 + [0] * 3000)), GRADES_SCHEMA
    )
    model = fit_severity(make_documents_df(spark, texts), grades_df, most_examples=61)
    assert [
        row.toxic
        for row in collect_sorted_by_id(
            score_severity(make_documents_df(spark, MARKERS[:2]), model)
        )
    ] == [False, True]


@pytest.mark.parametrize(
    ("grades", "expected"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 2), (0, 2)], 2)]
)
def test_prediction_is_constant_with_fewer_than_two_distinct_grades(
    spark, grades, expected
):
    docs_df = make_documents_df(spark, [None, "some words"])
    model = fit_severity(
        docs_df.union(docs_df), spark.createDataFrame(grades, GRADES_SCHEMA), levels=3
    )
    assert [
        row[1:4] for row in collect_sorted_by_id(score_severity(docs_df, model))
    ] == [(expected > 0, expected, expected)] * 2
    assert score_severity(make_documents_df(spark, []), model).collect() == []


def test_holdout_recall_and_false_positive_rate(spark, sample_archives):
    corpus_dir = sample_archives / "sf0.1"
    docs_df = documents(spark, corpus_dir)
    is_holdout = F.col("doc_id") % 5 == 0
    grades_df = (
        table(spark, corpus_dir, "labels")
        .select("doc_id", F.col("toxic").alias("grade"))
        .dropna()
    )
    model = fit_severity(docs_df, grades_df.filter(~is_holdout), levels=SEVERITY_LEVELS)
    holdout_df = docs_df.join(
        grades_df.filter(is_holdout).toDF("doc_id", "truth"), "doc_id"
    )
    rows = score_severity(holdout_df, model, ["truth"]).collect()
    assert np.mean([row.toxic for row in rows if row.truth]) > 0.85
    assert np.mean([row.toxic for row in rows if not row.truth]) < 0.01


def test_report_grades_every_document(spark, corpus):
    rows = collect_sorted_by_id(toxicity_report(spark, corpus))
    assert [row.doc_id for row in rows] == sorted(
        row["doc_id"] for row in read_corpus_table(corpus, "documents")
    )
    assert (
        all(0 <= row.severity <= SEVERITY_LEVELS for row in rows)
        and len({row.grade for row in rows}) > 2
    )
