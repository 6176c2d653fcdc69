"""Per-migration configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from resettle.operators.rules import Rules


@dataclass(frozen=True)
class Settings:
    """Migration scope, fixed target ids and error handling policies.

    Attributes:
        company_id: The legacy company to migrate.
        partner_id: The legacy partner that holds that company's address.
        target_company_id: The company that receives the data.
        target_partner_id: The partner that receives the address.
        built_in_departments: The highest seed department id. Seed records exist in both systems and are not copied.
        built_in_employees: The highest seed employee id.
        calendar_id: The working-time calendar assigned to every employee.
        approver_id: The target user recorded as the approver of every contract.
        keep_unmapped_ids: Whether an employee keeps a legacy department or job id that has no target mapping.
            This is correct for seed departments, but any other id may reference an unrelated record.
        unfit_amounts: Whether a contract amount that cannot be cast to an integer fails the stage before
            it writes, or is stored as null with a warning.
        rules: Reject rules per stage name, each mapping a reject reason to its condition. Conditions
            use the target's field names.
        on_error: Whether a rejected partner, job, department, employee or contract stops the migration
            or is quarantined. Rejected rows of any other type are always quarantined.
    """

    company_id: int = 1
    partner_id: int = 1
    target_company_id: int = 1
    target_partner_id: int = 1
    built_in_departments: int = 2
    built_in_employees: int = 1
    calendar_id: int = 1
    approver_id: int = 2
    keep_unmapped_ids: bool = True
    unfit_amounts: Literal["fail", "clear"] = "fail"
    rules: Mapping[str, Rules] = field(default_factory=dict)
    on_error: Literal["stop", "quarantine"] = "stop"

    def __post_init__(self) -> None:
        if self.unfit_amounts not in ("fail", "clear"):
            raise ValueError(
                f"unfit_amounts must be 'fail' or 'clear', not {self.unfit_amounts!r}"
            )
        if self.on_error not in ("stop", "quarantine"):
            raise ValueError(
                f"on_error must be 'stop' or 'quarantine', not {self.on_error!r}"
            )


DEFAULT_SETTINGS = Settings()

# For jobs meant to complete a load, where a single invalid amount should not block progress.
LENIENT_SETTINGS = Settings(unfit_amounts="clear")

# For a live application, whose validation rules are not known in advance and will reject some records.
QUARANTINE_SETTINGS = Settings(on_error="quarantine")
