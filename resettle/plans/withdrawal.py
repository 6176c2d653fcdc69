"""Remove employees and their dependent records from a loaded target."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.errors import MigrationError
from resettle.operators.joins import lookup_join
from resettle.operators.keys import cut_links
from resettle.plans.migration import Migration
from resettle.runtime import materialize, run_concurrently
from resettle.sources.tables import SourceLike
from resettle.store import Step
from resettle.targets import models
from resettle.targets.tables import Target

_ARCHIVE_PREFIX = "withdrawn"
_COUNT_COLUMNS = (
    "n_contacts",
    "n_references",
    "n_documents",
    "n_contracts",
    "n_contract_files",
    "n_links_cleared",
)


def withdraw_employees(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    where: str = "",
) -> DataFrame:
    """Delete the target employees matching the SQL condition ``where``, leaving no dangling references.

    The delete cascades to their contacts, referees, photos, documents, contracts and contract files.
    Foreign keys to them from other employees and departments are set to null. Deleted records are archived
    in full under ``withdrawn/``, and their ids are never reused. All changes are committed in one step,
    which writes only the deleted records and cleared foreign keys, regardless of the target's size.

    Returns each withdrawn employee's ``old_id`` and ``id``, with counts of deleted records and cleared foreign keys.
    """
    if not where:
        raise MigrationError(
            "say which employees to withdraw with a condition as 'where'"
        )
    target = Migration.under_way(spark, source, target_dir).target
    target.adopt(models.DEPARTMENT, models.EMPLOYEE, models.CONTRACT)
    withdrawn = materialize(
        target.read(models.EMPLOYEE).filter(where).select("old_id", "id"), "withdrawn"
    )

    with target.step("withdraw_employees") as step:
        withdrawal = _Withdrawal(target, step, withdrawn.select("id"))
        tasks = [
            partial(withdrawal.owned, models.EMERGENCY_CONTACT, "n_contacts"),
            partial(withdrawal.owned, models.REFEREE, "n_references"),
            partial(withdrawal.owned, models.DOCUMENT, "n_documents"),
            withdrawal.contracts,
            withdrawal.employees,
            withdrawal.departments,
        ]
        changes = reduce(
            DataFrame.union,
            (future.result() for future in run_concurrently(spark, tasks)),
        ).toDF("id", "kind")
    counts = changes.groupBy("id").agg(
        *(F.count_if(F.col("kind") == name).alias(name) for name in _COUNT_COLUMNS)
    )
    return (
        withdrawn.join(counts, "id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
        .select("old_id", "id", *_COUNT_COLUMNS)
    )


class _Withdrawal:
    """Independent withdrawal tasks. Each returns an (employee id, count column name) row per counted change."""

    def __init__(self, target: Target, step: Step, employee_ids: DataFrame):
        self._target = target
        self._step = step
        self._ids = employee_ids

    def owned(self, model: str, count_column: str) -> DataFrame:
        foreign_key, _ = models.OWNER_FOREIGN_KEYS[model]
        return self._remove(model, self._ids.toDF(foreign_key)).select(
            foreign_key, F.lit(count_column)
        )

    def contracts(self) -> DataFrame:
        removed = self._remove(models.CONTRACT, self._ids.toDF("employee_id"))
        owners = removed.selectExpr("id AS res_id", "employee_id")
        files = lookup_join(
            self._remove(models.ATTACHMENT, owners.select("res_id")).select("res_id"),
            owners,
            "res_id",
        )
        file_changes = files.selectExpr("employee_id", "'n_contract_files'")
        return removed.selectExpr("employee_id", "'n_contracts'").union(file_changes)

    def employees(self) -> DataFrame:
        self._remove(models.PHOTOS_TABLE, self._ids)
        self._remove(models.EMPLOYEE, self._ids)
        remaining = self._target.read(models.EMPLOYEE).join(
            self._ids, "id", "left_anti"
        )
        return self._unlink(models.EMPLOYEE, remaining, "parent_id", "coach_id")

    def departments(self) -> DataFrame:
        return self._unlink(
            models.DEPARTMENT, self._target.read(models.DEPARTMENT), "manager_id"
        )

    def _remove(self, table: str, keys: DataFrame) -> DataFrame:
        return self._target.remove(self._step, table, keys, _ARCHIVE_PREFIX)

    def _unlink(self, model: str, records: DataFrame, *foreign_keys: str) -> DataFrame:
        patch = materialize(
            cut_links(records, dict.fromkeys(foreign_keys, self._ids)), "cut-links"
        )
        self._step.patch(model, patch.drop("cut"))
        return patch.select(F.explode("cut"), F.lit("n_links_cleared"))
