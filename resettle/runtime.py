"""Spark session utilities: shared scratch space, size estimates and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from resettle.errors import MigrationError
from resettle.folders import Folder

_RUN_ID = uuid.uuid4().hex
_SCRATCH_SUBFOLDER = ContextVar("scratch_subfolder", default="")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise MigrationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="resettle-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's directory on shared storage, which is deleted when Spark exits."""
    return f"{_get_run_dir(spark)}/{_SCRATCH_SUBFOLDER.get()}{label}-{uuid.uuid4().hex[:12]}"


def run_scoped_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a :func:`scratch_path` that is not cleaned up by an enclosing :func:`short_lived_scratch` block."""
    return Context().run(scratch_path, spark, label)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    with Folder(spark, _get_run_dir(spark)).temporary_subfolder() as name:
        token = _SCRATCH_SUBFOLDER.set(f"{name}/")
        try:
            yield
        finally:
            _SCRATCH_SUBFOLDER.reset(token)


def _get_run_dir(spark: SparkSession) -> str:
    path = f"{get_checkpoint_dir(spark)}/resettle-{_RUN_ID}"
    Folder(spark, path).create_until_exit()
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    The result survives executor loss, has no lineage, supports column pruning and has accurate size
    statistics for join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_counts(
    rows: DataFrame, label: str, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and count the matches for each named SQL condition in the same pass."""
    observation = Observation()
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return materialize(rows.observe(observation, *counts), label), observation.get


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that its plan needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether Spark's size estimate for ``rows`` is at most ``fraction`` of the broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= broadcast_bytes(rows.sparkSession) * fraction


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large table."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition rows evenly before work whose cost Spark cannot estimate from their size."""
    spark = rows.sparkSession
    return rows.repartition(
        spark.sparkContext.defaultParallelism
        if fits_broadcast(rows)
        else task_count(spark)
    )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], object]]
) -> list[Future]:
    """Run independent jobs in a thread pool to use cores that would otherwise be idle.

    Blocks until all jobs have finished, even if some fail, and returns their futures.
    """
    with ThreadPoolExecutor(8) as pool:
        return [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]
