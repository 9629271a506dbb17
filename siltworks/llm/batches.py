"""Helpers for applying vectorized functions to a DataFrame in chunks that fit in worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.functions.arrays import find_group_offsets
from siltworks.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 2**20
# The JVM and the Python worker each hold several off-heap copies of a batch. Spark's default is 64 MiB.
BATCH_BYTES = 8 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    df: DataFrame,
    schema: StructType | str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply `func` with `mapInArrow`, giving the plain columns it yields the names and types in `schema`.

    Sets the session's Arrow batch size to `BATCH_BYTES` unless it is already configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    added_schema: str,
    func: Callable[[pa.RecordBatch], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `passthrough_cols` followed by the `added_schema` columns, which `func` computes for each chunk of rows."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield *(chunk[name] for name in passthrough_cols), *func(chunk)

    return map_batches(
        df,
        StructType(
            [
                *(df.schema[name] for name in passthrough_cols),
                *StructType.fromDDL(added_schema),
            ]
        ),
        append_columns,
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks with about `chunk_bytes` in the `text` column."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(find_group_offsets(byte_offsets // chunk_bytes)):
            yield batch.slice(start, end - start)
