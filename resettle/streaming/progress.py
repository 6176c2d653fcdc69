"""Streaming jobs that monitor record creation in the target during a load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resettle.functions.conversions import hour_start
from resettle.sources.tables import SourceLike, open_source
from resettle.store import Step, TableStore
from resettle.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from resettle.targets.models import EXPORT_TABLE


def stream_crosswalk(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the ``live_crosswalk`` table and return it.

    For each model and legacy ID, it holds the lowest new ID, that record's creation time, and a record
    count that immediately exposes a stage running twice. Each batch writes only its own entries, which
    are merged with earlier entries for the same key on read, and permanently during compaction. Batch cost
    is therefore proportional to batch size, and executors keep no per-key state.
    """
    store = TableStore(spark, output_dir)
    created = (
        open_source(spark, source)
        .stream(EXPORT_TABLE, pace.files_per_batch)
        .filter("old_id IS NOT NULL")
    )
    keys = ["model", "old_id"]
    entries = created.selectExpr(
        *keys, "id AS new_id", "create_date AS loaded_at", "1L AS n_copies"
    )

    def merge_entries(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("new_id").alias("new_id"),
            F.min_by("loaded_at", "new_id").alias("loaded_at"),
            F.sum("n_copies").alias("n_copies"),
        )

    def write_batch(batch: DataFrame, step: Step) -> None:
        step.append_to_log("live_crosswalk", merge_entries(batch), merge_entries)

    run_stream(entries, store, "stream_crosswalk", write_batch, pace)
    return merge_entries(store.read("live_crosswalk", if_absent=entries.schema))


def stream_load_progress(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``hourly_counts``, the number of migrated and manually entered records per model and hour.

    Returns the table with a running total per model. The total is computed on read, since one late row would
    change it for every later hour. Each window partition has one row per hour, regardless of load size.
    """
    store = TableStore(spark, output_dir)
    created = (
        open_source(spark, source)
        .stream(EXPORT_TABLE, pace.files_per_batch)
        .filter("create_date IS NOT NULL")
    )
    counts = created.groupBy(
        "model", hour_start(F.col("create_date")).alias("hour_start")
    ).agg(
        F.expr("count(old_id) AS n_migrated"),
        F.expr("count_if(old_id IS NULL) AS n_native"),
    )

    def write_batch(complete_counts: DataFrame, step: Step) -> None:
        step.replace("hourly_counts", complete_counts.repartition("model"))

    run_stream(
        counts, store, "stream_load_progress", write_batch, pace, output_mode="complete"
    )
    hourly_counts = store.read("hourly_counts", if_absent=counts.schema)
    cumulative_window = Window.partitionBy("model").orderBy("hour_start")
    return hourly_counts.withColumn(
        "migrated_so_far", F.sum("n_migrated").over(cumulative_window)
    )
