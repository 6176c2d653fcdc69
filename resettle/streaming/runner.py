"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from resettle.runtime import short_lived_scratch
from resettle.store import Step, TableStore


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. If unset, all available files are read.
        every: Processing-time trigger interval, such as ``"30 seconds"``. If unset, the job processes the
            files available at startup and then stops.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, Step], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch in its own step, blocking until the query terminates.

    On restart, Spark replays any batch not yet committed to its checkpoint. The journal records whether
    that batch's writes were committed, so they are neither lost nor duplicated.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.finished(f"{name}/{batch_id}"):
            # Spark saves a batch's aggregation state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(store.spark), store.step(f"{name}/{batch_id}") as step:
            write_batch(batch, step)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of the block. Lost partitions are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()
