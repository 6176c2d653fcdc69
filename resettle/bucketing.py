"""Read and write bucketed Parquet directories, which need no shuffle when joined on the bucket key.

Spark stores bucketing metadata in its catalog. A directory is registered as an external table only
while it is being written or opened, so no metastore is required and no catalog entries are left behind.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, path: str, key: str, n_buckets: int, options: Mapping[str, object]
) -> None:
    """Write ``df`` to a new directory with one file per bucket, sorted by ``key``."""
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.options(**options, path=path).saveAsTable(table_name, "parquet")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by :func:`write_bucketed`."""
    bucket_spec = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets} BUCKETS"
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"resettle_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
