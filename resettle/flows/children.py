"""Migration flows for employee child records with no primary key: emergency contacts and referees.

Records are joined to the employee crosswalk as flat rows, so no task has to collect all rows for an employee.
"""

from pyspark.sql import DataFrame

from resettle.flows.reasons import EMPLOYEE_UNMAPPED
from resettle.operators.keys import ForeignKey, MissingKeyPolicy, remap_foreign_keys
from resettle.operators.shaping import map_fields
from resettle.settings import Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import Source
from resettle.targets.changes import Create
from resettle.targets.models import EMERGENCY_CONTACT, EMPLOYEE, REFEREE
from resettle.targets.tables import Target

CONTACT_FIELDS = ("name", "relationship", "number")
REFEREE_FIELDS = (
    "name",
    "job_title",
    "organization",
    "contact_number",
    "email",
    "checked",
)


def emergency_contacts(source: Source, target: Target, settings: Settings) -> Create:
    """Migrate the named emergency contacts of loaded employees, without deduplicating."""
    legacy_df = read_in_scope(source, "emergency_contacts", settings)
    df = map_fields(
        legacy_df, CONTACT_FIELDS, source_key="contacts", contact_id="contacts"
    )
    return Create(
        EMERGENCY_CONTACT,
        _remap_employee_id(df, "contact_id", target),
        ["source_key", *CONTACT_FIELDS],
    )


def referees(source: Source, target: Target, settings: Settings) -> Create:
    """Migrate the named referees of loaded employees, without deduplicating."""
    legacy_df = read_in_scope(source, "employee_references", settings)
    df = map_fields(
        legacy_df, REFEREE_FIELDS, source_key="empl_id", employee_id="empl_id"
    )
    return Create(
        REFEREE,
        _remap_employee_id(df, "employee_id", target),
        ["source_key", *REFEREE_FIELDS],
    )


def _remap_employee_id(df: DataFrame, column: str, target: Target) -> DataFrame:
    return remap_foreign_keys(
        df,
        ForeignKey(
            column,
            target.crosswalk(EMPLOYEE),
            MissingKeyPolicy.REJECT,
            EMPLOYEE_UNMAPPED,
        ),
    )
