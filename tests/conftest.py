import os
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from resettle.operators import numbering
from tests.support import LARGE_DATA_CONF, session_settings, write_tables

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Duser.timezone=UTC")
        .config("spark.sql.warehouse.dir", str(spark_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Tests rerun the same small plans, so cache the generated code to keep compilation from dominating runtime.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes rows to a directory of legacy tables. Omitted tables and columns are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("legacy"), rows_by_table
    )


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def sort_sizes(monkeypatch):
    """Return a list that records the row count of each global sort."""
    row_counts = []
    original_sort = numbering._sorted_ranges

    def sort_spy(df, order_by):
        row_counts.append(df.count())
        return original_sort(df, order_by)

    monkeypatch.setattr(numbering, "_sorted_ranges", sort_spy)
    return row_counts
