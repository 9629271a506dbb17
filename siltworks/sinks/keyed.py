"""A keyed table for streaming upserts, with one current row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from siltworks.operators.rows import last_per_key
from siltworks.sinks.output import Output

EDITIONS_BEFORE_COMPACTION = 16


class KeyedTable:
    """A merge-on-read table in which each upsert appends only its own rows as a new version.

    Reads keep the last row per key, ordered by `newest_by`, which defaults to write order.
    Upserts are therefore idempotent when a stream replays a batch after a failure.
    `schema` is only required to read a table that may not have been written to yet.
    """

    def __init__(
        self,
        output: Output,
        schema: StructType | None,
        keys: Sequence[str],
        newest_by: Sequence[str] = ("edition",),
    ):
        self._output = output
        self._schema = schema
        self._keys = keys
        self._newest_by = newest_by

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, which must have at most one row per key."""
        with self._output.append() as version:
            version.table("rows", updates_df)
        # Waiting for as many new versions as the last compaction covered keeps the total rewrite cost linear.
        versions = self._output.editions()
        if len(versions) >= max(EDITIONS_BEFORE_COMPACTION, versions[0]):
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a single version that replaces all others."""
        current_df = self.read()
        with self._output.replace() as version:
            version.table("rows", current_df)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self._output.read("rows", self._schema)
        current_df = (
            last_per_key(df, self._keys, self._newest_by)
            if len(self._output.editions()) > 1
            else df
        )
        return current_df.select(*df.drop("edition").columns)
