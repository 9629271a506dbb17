"""Run a streaming query with a `foreachBatch` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siltworks.sinks.output import Output


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    `files_per_batch` limits the size of each micro-batch. With a `poll_interval`, such as
    `"30 seconds"`, the stream runs until stopped; without one it processes the available data and exits.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output: Output,
    trigger_config: TriggerConfig,
) -> None:
    """Pass each micro-batch of new or updated rows to `process_batch`, which must be idempotent.

    Offsets and state are checkpointed in the output directory, alongside the stream's tables.
    """
    trigger = (
        {"processingTime": trigger_config.poll_interval}
        if trigger_config.poll_interval
        else {"availableNow": True}
    )
    query = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.folder}/_stream")
        .foreachBatch(lambda batch, _: process_batch(batch))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
