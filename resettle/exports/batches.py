"""Batch delivery of a single dataset to an external application."""

from pyspark.sql import DataFrame, SparkSession

from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.store import TableStore
from resettle.targets.clients import DRY_RUN_DELIVERY
from resettle.targets.delivery import deliver
from resettle.targets.models import EMPLOYEE
from resettle.targets.sender import DeliveryConfig


def deliver_batches(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    delivery: DeliveryConfig = DRY_RUN_DELIVERY,
) -> DataFrame:
    """Send each in-scope employee's legacy id and name, and return the remote id or error for each.

    Receipts are persisted per chunk, so evaluating the result does not resend records, and a failed run
    resumes when restarted with the same ``output_dir``. The default ``delivery`` is a dry run that
    makes no network requests.
    """
    employees_df = read_in_scope(open_source(spark, source), "hr_employee", settings)
    records_df = employees_df.selectExpr(
        "id AS old_id", "name", f"concat('{EMPLOYEE}/', id) AS key"
    )
    with TableStore(spark, output_dir).step("deliver_batches") as step:
        receipts_df = deliver(
            step, records_df, EMPLOYEE, "create", ["old_id", "name"], delivery
        )
    return receipts_df.selectExpr(
        "old_id", "error IS NULL AS delivered", "remote_id", "error"
    )
