"""Format conversations as training text and compute the spans used for loss masking.

Each turn is rendered as `<turn>role<say>text</turn>` followed by a newline. Roles and texts are escaped by
doubling backslashes and inserting one after the `<` of each marker, so content is never parsed as a marker
and formatting is reversible.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.arrays import rebatch_by_group
from siltworks.functions.numbers import integer_divide
from siltworks.llm.arrays import lengths_to_offsets, concat_ranges
from siltworks.llm.batches import Columns, map_batches, iter_text_chunks

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"
TURN_PATTERN = re.compile(f"{OPEN}(.*?){SAY}(.*?){CLOSE}\n", re.DOTALL)
ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
# The segments of a turn are the opening marker, the role, the middle marker, the text and the closing marker.
SEGMENTS, TEXT_SEGMENT = 5, 3
LAST_SECTION = 2**63 - 1
DIGESTS_PER_BATCH = 4096

FORMATTED_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, n_turns bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_chats(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), part_turns: int = 256
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, usually into one row per conversation.

    `formatted` holds the rendered text, and `loss_spans` the code point ranges (end exclusive) of the messages
    from `loss_roles`. To spread a long conversation across tasks, it is split into rows of at most `part_turns`
    turns. Concatenate them in `section`, `part` order to reassemble it.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null role or
    text is treated as empty, and rows with a null `conv_id` form a single conversation.
    """
    partition_cols = ["conv_id", "section"]
    order_cols = ["turn", "role", "text"]
    row_index = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        - 1
    )
    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("bigint"),
            F.coalesce(
                integer_divide(F.col("turn").cast("bigint"), part_turns),
                F.lit(LAST_SECTION),
            ).alias("section"),
            "turn",
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        )
        .withColumn("part", integer_divide(row_index, part_turns))
        .sortWithinPartitions(*partition_cols, *order_cols)
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(
            iter_text_chunks(batches), [*partition_cols, "part"]
        ):
            part_keys = batch.select([*partition_cols, "part"]).take(offsets[:-1])
            yield *part_keys.columns, np.diff(offsets), *_assemble_segments(
                batch, offsets, loss_roles
            )

    return map_batches(sorted_turns, FORMATTED_SCHEMA, format_batches)


def _escape(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(texts.cast(pa.large_string()), "\\", "\\\\")
    for marker in OPEN, SAY, CLOSE:
        texts = pc.replace_substring(texts, marker, f"{marker[0]}\\{marker[1:]}")
    return texts


def _assemble_segments(
    batch: pa.RecordBatch, offsets: np.ndarray, loss_roles: Sequence[str]
) -> tuple[pa.Array, pa.Array]:
    """Build each part's formatted text and loss spans, scattering the segment columns into one byte buffer."""
    opening, middle, closing = (
        pa.repeat(marker, len(batch)) for marker in (OPEN, SAY, f"{CLOSE}\n")
    )
    segments = [
        opening,
        _escape(batch["role"]),
        middle,
        _escape(batch["text"]),
        closing,
    ]
    n_bytes = np.stack(
        [pc.binary_length(column).to_numpy() for column in segments], axis=1
    )
    byte_starts = lengths_to_offsets(n_bytes.ravel())

    buffer = pa.allocate_buffer(byte_starts[-1])
    target = np.frombuffer(buffer, np.uint8)
    for segment_index, column in enumerate(segments):
        positions = concat_ranges(
            byte_starts[segment_index:-1:SEGMENTS], n_bytes[:, segment_index]
        )
        target[positions] = np.frombuffer(
            column.buffers()[2] or b"", np.uint8, len(positions)
        )
    part_starts = pa.array(byte_starts[offsets * SEGMENTS], pa.int32())
    formatted = pa.StringArray.from_buffers(
        len(offsets) - 1, part_starts.buffers()[1], buffer
    )

    char_starts = lengths_to_offsets(
        np.stack(
            [pc.utf8_length(column).to_numpy() for column in segments], axis=1
        ).ravel()
    )
    has_loss = pc.is_in(
        batch["role"], pa.array(loss_roles, batch["role"].type)
    ).to_numpy(zero_copy_only=False)
    part_char_starts = np.repeat(
        char_starts[offsets[:-1] * SEGMENTS], np.diff(offsets)
    )[has_loss]
    loss_indices = np.flatnonzero(has_loss) * SEGMENTS + TEXT_SEGMENT
    bounds = [
        char_starts[loss_indices] - part_char_starts,
        char_starts[loss_indices + 1] - part_char_starts,
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return formatted, pa.ListArray.from_arrays(
        lengths_to_offsets(has_loss)[offsets], spans
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied to a role or text during formatting."""
    return ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in TURN_PATTERN.findall(formatted)
    ]


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for reconciliation against the source data.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over each turn's newline-terminated role and
    text), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans), and `formatted_chars`.
    Hashing is sequential, so a conversation's parts are streamed through a single task, one at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digest_rows = []
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            digest_rows.append((conv_id, *_digest_conversation(conv_parts)))
            if len(digest_rows) == DIGESTS_PER_BATCH:
                yield list(zip(*digest_rows))
                digest_rows = []
        if digest_rows:
            yield list(zip(*digest_rows))

    return map_batches(
        chats.repartition("conv_id").sortWithinPartitions("conv_id", "section", "part"),
        DIGESTS_SCHEMA,
        digest_batches,
    )


def _digest_conversation(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    n_turns = loss_chars = formatted_chars = 0
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns = parse_turns(part["formatted"])
        loss_text = "".join(
            unescape(part["formatted"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["formatted"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
