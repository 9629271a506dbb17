"""Tests for the pipeline stages from raw documents to packed sequences. The email address is fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from siltworks.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from siltworks.llm.queries import get_default_tokenizer_path
from siltworks.sinks.output import Output
from tests.llm.support import collect_sorted_by_id, replace_random_words, generate_text

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def item(spark, random, tmp_path):
    text = generate_text(random, 9, "bb")
    spark.createDataFrame([(1, text)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return text


def test_each_stage_processes_previous_stage_output(
    spark, random, item, tmp_path, out_dir
):
    texts = {doc_id: generate_text(random, 200) for doc_id in range(30)}
    texts |= {
        30: None,
        31: "123 456",
        32: texts[0],
        33: replace_random_words(random, texts[1], 2),
    }
    texts |= {
        34: f"{generate_text(random, 99)} {item}",
        35: f"kaki tato a.b@mail.example {generate_text(random, 99)}",
    }
    rows = [
        (doc_id, text, None if doc_id == 2 else "aa", "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    segments = sorted(corpus_pipeline.run(spark, str(tmp_path), out_dir).collect())

    output, remaining_ids = Output(spark, out_dir), set(texts)
    for name, dropped_ids in zip(STAGES, [{30, 31}, {32, 33}, {34}, set()]):
        remaining_ids -= dropped_ids
        assert [
            row.doc_id for row in collect_sorted_by_id(output.read(name))
        ] == sorted(remaining_ids)
    texts[35] = texts[35].replace("a.b@mail.example", "[EMAIL]")
    expected = [
        (doc_id, texts[doc_id], "aa", "web", len(texts[doc_id]))
        for doc_id in sorted(remaining_ids)
    ]
    assert collect_sorted_by_id(output.read("pii").drop("edition")) == expected

    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    token_ids = np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist()
    encodings = tokenizer.encode_batch(
        [row[1] for row in expected], add_special_tokens=False
    )
    assert token_ids == [
        token for encoding in encodings for token in (*encoding.ids, 2)
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 1, 4]),
        ("near_dedup", [None, None, 1, 2, 3, 4]),
        ("decontamination", [None, None, 1, 1, 2, 3, 4]),
        ("pii", [None, None, 1, 1, 2, 3, 4]),
        ("packing", [None, None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, random, item, tmp_path, name, kept
):
    text = generate_text(random, 50)
    rows = [(1, text, "aa", None, None)] * 2 + [
        (None, text, None, None, 0),
        (None,) * 5,
        (2, "", "aa", "", 0),
    ]
    rows += [
        (3, None, "aa", "web", 9),
        (4, generate_text(random, 60_000), "aa", "web", 1),
    ]
    colliding_columns = dict.fromkeys(
        ["kept", "spans", "accepted", "contaminated", "key", "n"], F.lit("useless")
    )
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"]).withColumns(
        colliding_columns
    )
    result_df = STAGES[name](spark, docs_df, str(tmp_path))
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert [
        row.doc_id
        for row in collect_sorted_by_id(result_df)
        if name != "packing" or row.start == 0
    ] == kept
    assert STAGES[name](spark, docs_df.limit(0), str(tmp_path)).collect() == []
