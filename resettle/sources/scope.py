"""Filters that select the legacy rows to migrate, shared by flows and audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.functions.predicates import (
    is_non_seed,
    belongs_to_tenant,
    belongs_to_tenant_or_shared,
    is_tenant_created_or_shared,
)
from resettle.settings import Settings
from resettle.sources.tables import Source


def in_scope(table: str, settings: Settings) -> Column:
    """Return a predicate that is true for the rows of ``table`` to migrate, and false or null otherwise.

    Archived status is ignored. Emergency contacts and employee references have no company column, so they
    inherit their employee's scope.
    """
    match table:
        case "hr_job":
            return belongs_to_tenant_or_shared(settings.company_id)
        case "hr_department":
            return is_tenant_created_or_shared(
                settings.company_id, settings.built_in_departments
            )
        case "hr_employee":
            return belongs_to_tenant(settings.company_id) & is_non_seed(
                settings.built_in_employees
            )
        case "hr_contract":
            return belongs_to_tenant(settings.company_id)
        case "emergency_contacts" | "employee_references":
            return F.isnotnull("name")
    raise ValueError(f"{table} has no scope of its own")


def read_in_scope(source: Source, table: str, settings: Settings) -> DataFrame:
    """Read a legacy table, filtered to the rows to migrate."""
    return source.table(table).filter(in_scope(table, settings))
