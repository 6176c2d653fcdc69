"""Compare each job that has a SQL equivalent against that SQL on sample, edge-case and empty tables.

The edge-case ("odd") tables use a different session time zone and are planned as if they were large.
Each of those physical plans is checked for operators that would not scale.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from resettle.catalog import jobs, sql_for
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    physical_plan,
    session_settings,
    write_tables,
)

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if sql_for(job)}

REQUIRED_ROWS = {
    "res_company": [{"id": 1}],
    "res_partner": [{"id": 1}],
    "target_records": [{"model": "res.partner", "id": 1}],
}


def forbid_plans_that_do_not_scale(spark, monkeypatch):
    """Make ``write`` and ``toArrow`` fail on plans with a Cartesian product, broadcast, Python UDF or single-partition sort."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    to_arrow = df_class.toArrow

    def check_plan(df):
        plan = physical_plan(df, "simple")
        assert not re.search(
            r"Cartesian|Broadcast|EvalPython|Sort .*\n.*Exchange SinglePartition", plan
        ), plan
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: get_writer(check_plan(df)))
    )
    monkeypatch.setattr(df_class, "toArrow", lambda df: to_arrow(check_plan(df)))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Return a comparison future for each selected job. Jobs run concurrently because each is too small to saturate Spark."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    selected_jobs = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    is_edge_case = request.param == "odd"
    if request.param == "sample":
        source_dir = str(data_dir / "sf0.01")
    else:
        source_dir = write_tables(
            tmp_path_factory.mktemp(request.param),
            generate_edge_case_tables(seed=1) if is_edge_case else REQUIRED_ROWS,
        )
    settings = (
        {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/New_York"}
        if is_edge_case
        else {}
    )

    def compare(job):
        assert_matches_sql(job(spark, source_dir), source_dir, sql_for(job))

    with session_settings(
        spark, settings
    ), pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        if is_edge_case:
            forbid_plans_that_do_not_scale(spark, monkeypatch)
        return {
            name: pool.submit(compare, JOBS_WITH_SQL[name]) for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_plan_check_detects_unpartitioned_window(spark, monkeypatch):
    forbid_plans_that_do_not_scale(spark, monkeypatch)
    with pytest.raises(AssertionError, match="SinglePartition"):
        spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)").toArrow()
