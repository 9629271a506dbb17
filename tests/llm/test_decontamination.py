"""Tests for SimHash windows, the Hamming index and benchmark contamination detection."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltworks.llm.decontamination import WINDOW_STEPS, flag_contamination
from siltworks.llm.simhash import block_flip_masks, block_keys, with_fingerprint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    make_documents_df,
    generate_text,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items, "words").withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize("widest", [1, 5, 23, 47])
def test_fingerprint_is_bitwise_majority(spark, random, widest):
    word_hashes = [random.getrandbits(64) - 2**63 for _ in range(60)]
    windows = [
        (word_hashes, size, start)
        for size in WINDOW_STEPS
        if size <= widest
        for start in (0, 7, 60 - size)
    ]
    fingerprints_df = with_fingerprint(
        spark.createDataFrame(windows, "words array<bigint>, size int, start int"),
        widest,
    )
    for row in fingerprints_df.collect():
        bit_counts = [
            sum(
                word_hash >> bit & 1
                for word_hash in word_hashes[row.start : row.start + row.size]
            )
            for bit in range(64)
        ]
        assert row.fingerprint % 2**64 == sum(
            (2 * count > row.size) << bit for bit, count in enumerate(bit_counts)
        )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_index_matches_all_fingerprints_within_hamming_radius(spark, random, radius):
    def make_pair(flipped_bits):
        bits = random.getrandbits(64)
        return (
            np.array([bits, bits ^ sum(1 << bit for bit in flipped_bits)], np.uint64)
            .view(np.int64)
            .tolist()
        )

    evenly_spread_bits = [16 * (i % 4) + i // 4 for i in range(radius)]
    pairs = [
        make_pair(evenly_spread_bits),
        *(make_pair(random.sample(range(64), radius)) for _ in range(500)),
    ]
    pairs_df = spark.createDataFrame(pairs, "a bigint, b bigint").withColumn(
        "size", F.lit(15)
    )
    for left, right in pairs_df.select(
        block_keys("a", "size"), block_keys("b", "size")
    ).collect():
        assert {key ^ mask for key in left for mask in block_flip_masks(radius)} & set(
            right
        )


def test_detects_quotes_of_every_length_at_every_offset(spark, random):
    items = [
        generate_text(random, n_words, "bb") for n_words in (*range(4, 62), 300)
    ] + ["solitary", "two words"]
    quotes = [
        (item_id, offset) for item_id in range(len(items)) for offset in range(13)
    ]
    texts = [
        f"{generate_text(random, offset)} {items[item_id]} {generate_text(random, offset % 3)}"
        for item_id, offset in quotes
    ]
    clean_texts = [
        generate_text(random, 300, "bb") for _ in range(50)
    ] + EDGE_CASE_TEXTS
    docs_df = make_documents_df(
        spark, texts + clean_texts, "similarity", "words", "text_key", "item_id"
    )
    actual = collect_sorted_by_id(
        flag_contamination(
            docs_df, make_benchmark_df(spark, [*items, items[0], None, "?!"])
        )
    )
    assert [row[1:] for row in actual] == [
        (True, 1.0, item_id) for item_id, _ in quotes
    ] + [(False, 0.0, None)] * len(clean_texts)


def test_handles_edits_case_and_templates_with_sharded_index(spark, random):
    template = generate_text(random, 40, "bb")
    items = [
        generate_text(random, 54, "bb"),
        *(f"{template} {generate_text(random, 8, 'cc')}" for _ in range(10)),
    ]
    words = items[0].split()
    texts = [
        items[0].upper().replace(" ", "!! "),
        " ".join([*words[:50], "changed", *words[51:]]),
        " ".join([*words[:5], "inserted", *words[5:]]),
        " ".join(words[:38]),
        " ".join(random.sample(words, len(words))),
        " ".join([*words[:38], generate_text(random, 200), *words[34:]]),
        template,
        items[4],
        *(
            f"{generate_text(random, 20)} {replace_random_words(random, items[0], 1)}"
            for _ in range(40)
        ),
    ]
    actual = collect_sorted_by_id(
        flag_contamination(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, items),
            index_rows=8000,
        )
    )
    assert [row.similarity for row in actual[:8]] == [
        1.0,
        0.92,
        0.92,
        0.0,
        0.0,
        0.0,
        0.0,
        1.0,
    ]
    assert actual[7].item_id == 4
    assert sum(row.contaminated for row in actual[8:]) >= 38


def test_detects_edited_quotes_at_every_offset(spark, random):
    items = [
        generate_text(random, n_words, "bb") for n_words in (29, 30, 38, 39, 58) * 20
    ]
    # The quotes and their edits are synthetic test data.
    quotes = [replace_random_words(random, item, 1) for item in items]
    texts = [
        f"{generate_text(random, offset)} {quote}"
        for quote in quotes
        for offset in range(12)
    ]
    actual = collect_sorted_by_id(
        flag_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert len(actual) == len(texts)
    assert [row.doc_id for row in actual if row.item_id != row.doc_id // 12] == []


def test_detects_short_items_with_sharded_shingle_index(spark, random):
    items = [generate_text(random, n_words, "bb") for n_words in range(1, 7)]
    docs_df = make_documents_df(
        spark, [f"{generate_text(random, 3)} {item}" for item in items]
    )
    actual = collect_sorted_by_id(
        flag_contamination(
            docs_df, make_benchmark_df(spark, items), radius=0, index_rows=6
        )
    )
    assert [row.item_id for row in actual] == list(range(len(items)))


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark, random):
    item = generate_text(random, 6)
    docs_df = spark.createDataFrame(
        [(1, item), (1, item), (1, "other"), (None, item)], "doc_id bigint, text string"
    )
    flagged = (
        flag_contamination(docs_df, make_benchmark_df(spark, [item]))
        .select("doc_id", "contaminated")
        .collect()
    )
    assert sorted(map(tuple, flagged), key=str) == [
        (1, False),
        (1, True),
        (1, True),
        (None, True),
    ]
    assert not any(
        row.contaminated
        for row in flag_contamination(docs_df, make_benchmark_df(spark, [])).collect()
    )
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [item])
        ).collect()
        == []
    )
