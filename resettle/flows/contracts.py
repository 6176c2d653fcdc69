"""Migration flow for employment contracts."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.errors import UnfitAmountError
from resettle.flows.reasons import EMPLOYEE_UNMAPPED
from resettle.functions.conversions import date_to_text, round_to_int
from resettle.operators.keys import ForeignKey, MissingKeyPolicy, remap_foreign_keys
from resettle.operators.shaping import set_constants
from resettle.settings import Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import Source
from resettle.targets.changes import Create
from resettle.targets.models import AMOUNT_FIELDS, CONTRACT, DEPARTMENT, EMPLOYEE, JOB
from resettle.targets.tables import Target

CONTRACT_DATES = (
    "date_start",
    "date_end",
    "trial_date_end",
    "date_generated_from",
    "date_generated_to",
)

AMOUNT_CLEARED = "amount_cleared"


def contracts(source: Source, target: Target, settings: Settings) -> Create:
    """Migrate the company's contracts for loaded employees."""
    legacy_df = read_in_scope(source, "hr_contract", settings)
    if settings.unfit_amounts == "fail":
        n_invalid, example_id = (
            legacy_df.filter(has_invalid_amount(legacy_df))
            .selectExpr("count(*)", "min(id)")
            .first()
        )
        if n_invalid:
            raise UnfitAmountError(
                f"contract {example_id} has an amount that fits no 32-bit integer ({n_invalid} in all)"
            )
    df = map_contract_fields(legacy_df, settings)
    details_df = df.drop(
        "source_key", "warning", "employee_id", "department_id", "job_id"
    )
    return Create(
        CONTRACT,
        remap_contract_links(df, target.crosswalk),
        ["old_id"],
        details=details_df,
    )


def map_contract_fields(legacy_df: DataFrame, settings: Settings) -> DataFrame:
    """Map legacy contracts to the target schema, casting dates to strings and amounts to integers.

    Foreign keys keep their legacy ids. Amounts that cannot be cast are set to null and flagged with a warning.
    """
    converted_cols = {
        "source_key": F.col("id"),
        "warning": F.when(has_invalid_amount(legacy_df), AMOUNT_CLEARED),
        **{name: date_to_text(F.col(name)) for name in CONTRACT_DATES},
        **rounded_amounts(legacy_df),
    }
    df = legacy_df.withColumns(converted_cols).withColumnRenamed("id", "old_id")
    return set_constants(
        df,
        company_id=settings.target_company_id,
        contract_approver=settings.approver_id,
    )


def remap_contract_links(
    df: DataFrame, get_crosswalk: Callable[[str], DataFrame]
) -> DataFrame:
    """Remap contract foreign keys. An unmapped employee rejects the row; an unmapped department or job is set to null."""
    return remap_foreign_keys(
        df,
        ForeignKey(
            "employee_id",
            get_crosswalk(EMPLOYEE),
            MissingKeyPolicy.REJECT,
            EMPLOYEE_UNMAPPED,
        ),
        ForeignKey("department_id", get_crosswalk(DEPARTMENT)),
        ForeignKey("job_id", get_crosswalk(JOB)),
    )


def rounded_amounts(legacy_df: DataFrame) -> dict[str, Column]:
    """Return an expression per amount field that rounds it to an integer, or gives null if it cannot be cast."""
    return {
        name: round_to_int(F.col(name), legacy_df.schema[name].dataType)
        for name in AMOUNT_FIELDS
    }


def has_invalid_amount(legacy_df: DataFrame) -> Column:
    """Check whether any amount is NaN, infinite or out of range for the target."""
    return reduce(
        or_,
        (
            F.isnotnull(name) & F.isnull(rounded)
            for name, rounded in rounded_amounts(legacy_df).items()
        ),
    )
