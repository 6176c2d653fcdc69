"""Helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from resettle.sources.schemas import TABLE_SCHEMAS

# Disable broadcast joins and partition coalescing so Spark plans queries as it would for large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "binary": pa.binary(),
}


def arrow_table(name, rows):
    unknown_columns = {column for row in rows for column in row} - TABLE_SCHEMAS[
        name
    ].keys()
    assert not unknown_columns, f"{name} has no column {unknown_columns}"
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        ),
    )


def write_tables(output_dir, rows_by_table):
    assert rows_by_table.keys() <= TABLE_SCHEMAS.keys()
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(source_dir, sql):
    """Run a DuckDB query on the legacy tables in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=nulls_first)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def to_multiset(table):
    """Return an Arrow table's rows as a multiset, with floats rounded to 11 significant digits."""

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(map(to_hashable, value.values()))
        if isinstance(value, list):
            return tuple(map(to_hashable, value))
        return f"{value + 0.0:.11g}" if isinstance(value, float) else value

    return Counter(map(to_hashable, table.to_pylist()))


def assert_matches_sql(df, source_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the SQL result, ignoring row order."""
    expected = run_sql(source_dir, sql)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual_rows = to_multiset(df.toArrow())
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def make_rows(columns, *values, **shared_values):
    """Build row dicts from space-separated column names, one tuple per row, and values shared by all rows."""
    return [
        dict(zip(columns.split(), row, strict=True)) | shared_values for row in values
    ]


def largest_partition_fraction(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def physical_plan(df, mode="formatted"):
    """Return the ``explain`` output as a string. Capturing stdout would interleave plans from different threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def unpack_files(source_dir, root):
    """Extract the sample filestore table into individual files under ``root``."""
    for row in pq.read_table(Path(source_dir, "filestore.parquet")).to_pylist():
        path = Path(root, row["store_fname"])
        assert path.resolve().is_relative_to(root)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    return str(root)
