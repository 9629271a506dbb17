"""Tests for odd sketches, and for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from siltworks.llm.arrays import mix64
from siltworks.llm.minhash import MinHash, build_odd_sketches
from siltworks.llm.near_duplicates import cluster_near_duplicates
from siltworks.llm.queries import near_duplicate_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    replace_random_words,
    make_documents_df,
    generate_text,
)


def brute_force_near_duplicates(texts, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, min(len(words), 1)))
            }
        )
    cluster_labels = list(range(len(texts)))
    for a, b in combinations(cluster_labels, 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_shared
            and cluster_labels[a] != cluster_labels[b]
            and 100 * n_shared
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
        ):
            low, high = sorted([cluster_labels[a], cluster_labels[b]])
            cluster_labels = [
                low if label == high else label for label in cluster_labels
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(cluster_labels)
    ]


@pytest.mark.parametrize("shared", [1000, 950, 920, 750])
def test_odd_sketches_estimate_high_similarity_and_lsh_bands_find_candidates(shared):
    minhash = MinHash(0.85)
    similarity = shared / (2000 - shared)
    range_starts = (
        np.arange(200)[:, None, None] * 2000 + np.array([0, 1000 - shared])[:, None]
    )
    samples = minhash.samples(
        mix64((range_starts + np.arange(1000)).ravel().astype(np.uint64)),
        np.arange(401) * 1000,
    )
    sketches = build_odd_sketches(samples)
    bands = minhash.band_keys(samples)
    estimates = minhash.estimate(sketches[0::2], sketches[1::2])
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= 1.35 * np.sqrt(
        similarity * (1 - similarity) / minhash.n_samples
    )
    is_candidate = minhash.may_be_similar(sketches[0::2], sketches[1::2]) & (
        bands[0::2] == bands[1::2]
    ).any(axis=1)
    assert (
        is_candidate.mean() == 1 if similarity >= 0.85 else is_candidate.mean() < 0.02
    )


@pytest.mark.parametrize(("percent", "block_rows"), [(85, 8), (80, 1024)])
def test_clusters_match_brute_force_comparison(spark, random, percent, block_rows):
    base_text = generate_text(random, 150)
    shared_prefix = generate_text(random, 80)
    words = generate_text(random, 900).split()
    texts = [
        *(
            replace_random_words(random, base_text, random.randint(1, 4))
            for _ in range(250)
        ),
        *[generate_text(random, 40)] * 120,
        *(" ".join(words[start : start + 104]) for start in range(0, 500, 8)),
        *(
            f"{shared_prefix} {generate_text(random, random.randint(3, 40))}"
            for _ in range(80)
        ),
        *(
            " ".join(words[700 : 704 + size])
            for size in (100, percent, percent * percent // 100 - 1)
        ),
        *EDGE_CASE_TEXTS * 2,
        *("É b", "é b", "a  B\tc", "A b c"),
    ]
    random.shuffle(texts)
    docs_df = make_documents_df(spark, texts, "node", "digest", "kept")
    assert collect_sorted_by_id(
        cluster_near_duplicates(docs_df, percent / 100, block_rows=block_rows)
    ) == brute_force_near_duplicates(texts, percent)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(3, "a b"), (3, "a b"), (None, "a b"), (8, "A B"), (-2, None)]
    actual = collect_sorted_by_id(
        cluster_near_duplicates(
            spark.createDataFrame(rows, "doc_id bigint, text string")
        )
    )
    assert actual == [
        (None, 1, None, True),
        (-2, 0, -2, True),
        (3, 1, 3, True),
        (3, 1, 3, True),
        (8, 1, 3, False),
    ]
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_sql_with_broadcast_disabled(as_if_large, corpus):
    assert_matches_sql(as_if_large, near_duplicate_report, corpus, "documents")
