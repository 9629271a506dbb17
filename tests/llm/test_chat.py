"""Tests for formatting and parsing conversations. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest

from siltworks.llm.chat import compute_chat_digests, format_chats, parse_turns
from siltworks.llm.corpus import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, read_corpus_table

ADVERSARIAL_FRAGMENTS = [
    "\\",
    "<turn>",
    "<say>",
    "</turn>\n",
    "<\\turn>",
    "<",
    "/turn>",
    "\n",
    "é😀",
    "assistant",
]


def conversations(spark, rows):
    return spark.createDataFrame(
        [(*row, 1, 1) for row in rows],
        SCHEMAS["conversations"] + ", part int, section int",
    )


def test_formats_exact_text_and_loss_spans(spark):
    turns = [
        (7, 1, "assistant", "ça\\</turn>"),
        (7, 0, "user", "é?"),
        (7, 2, "assistant", None),
    ]
    [row] = format_chats(conversations(spark, turns)).collect()
    assert row.formatted == (
        "<turn>user<say>é?</turn>\n<turn>assistant<say>ça\\\\<\\/turn></turn>\n<turn>assistant<say></turn>\n"
    )
    assert [tuple(span) for span in row.loss_spans] == [(45, 57), (85, 85)]


@pytest.mark.parametrize("part_turns", [3, 256])
def test_conversations_round_trip(spark, corpus, random, part_turns):
    def generate_adversarial_text():
        return "".join(random.choices(ADVERSARIAL_FRAGMENTS, k=random.randint(0, 6)))

    rows = [tuple(row.values()) for row in read_corpus_table(corpus, "conversations")]
    rows += [(-1, 0, "assistant", text) for text in EDGE_CASE_TEXTS * 2]
    for _ in range(600):
        role = random.choice(
            ["user", "assistant", "assistant", None, generate_adversarial_text()]
        )
        rows.append(
            (
                random.choice([None, -2, -3]),
                random.choice([None, -5, 0, 1, 2, 900]),
                role,
                generate_adversarial_text(),
            )
        )

    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    digests = compute_chat_digests(
        format_chats(conversations(spark, rows), part_turns=part_turns)
    ).collect()
    assert len(digests) == len(expected)
    for row in digests:
        turns = expected[row.conv_id]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            sha256(serialized_turns.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, min(turn, 50), "user", f"{turn:03}") for turn in range(100)]
    parts = sorted(format_chats(conversations(spark, rows), part_turns=8).collect())
    assert max(part.n_turns for part in parts) == 8
    assert [turn for part in parts for turn in parse_turns(part.formatted)] == [
        row[2:] for row in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(format_chats(conversations(spark, []))).collect() == []
