"""Audit every row of a change: compute counts for the journal and write reject and warning tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.operators.rules import NOT_TRIED, accepted, build_reject_log
from resettle.operators.shaping import conform_to_schema
from resettle.store import Step

ALREADY_LOADED = "already_loaded"

# Optional audit columns that a change's rows may have in addition to ``reason``.
AUDIT_COLUMNS = {"source_key": "bigint", "warning": "string", "n_unmapped": "int"}


@dataclass
class ChangeCounts:
    """Row counts for a change, by outcome.

    Attributes:
        written: Rows that were created or updated.
        already_loaded: Rows created by an earlier attempt.
        unmapped_links: Foreign keys in written or already loaded rows that could not be mapped to a new id.
        left_out: All other rows, by reason.
        warnings: Written rows that have a warning, by warning.
    """

    written: int = 0
    already_loaded: int = 0
    unmapped_links: int = 0
    left_out: dict[str, int] = field(default_factory=dict)
    warnings: dict[str, int] = field(default_factory=dict)

    def measures(self) -> dict[str, int]:
        """Return ``written`` and all other nonzero counts, keyed by metric name."""
        optional_counts = {
            ALREADY_LOADED: self.already_loaded,
            "unmapped_links": self.unmapped_links,
        }
        nonzero_counts = {name: n for name, n in optional_counts.items() if n}
        return {
            "written": self.written,
            **nonzero_counts,
            **self.left_out,
            **self.warnings,
        }


def record_ledger(step: Step, ledger_df: DataFrame) -> ChangeCounts:
    """Count a ledger's rows by outcome and store its rejects and warnings under the step's name."""
    ledger_df = conform_to_schema(ledger_df, {"reason": "string", **AUDIT_COLUMNS})
    counts = ChangeCounts()
    outcomes_df = ledger_df.groupBy("reason", "warning").agg(
        F.count("*"), F.expr("coalesce(sum(n_unmapped), 0)")
    )
    for reason, warning, n_rows, n_unmapped in outcomes_df.collect():
        if reason not in (None, ALREADY_LOADED):
            counts.left_out[reason] = counts.left_out.get(reason, 0) + n_rows
            continue
        counts.unmapped_links += n_unmapped
        if reason == ALREADY_LOADED:
            counts.already_loaded += n_rows
        else:
            counts.written += n_rows
            if warning:
                counts.warnings[warning] = n_rows

    step.retire(f"rejects/{step.name}")
    if reasons := [reason for reason in counts.left_out if reason != NOT_TRIED]:
        step.append(
            f"rejects/{step.name}",
            build_reject_log(
                ledger_df.filter(F.col("reason").isin(reasons)), step.name
            ),
        )
    if counts.warnings:
        warnings_df = accepted(ledger_df).filter("warning IS NOT NULL")
        step.append(
            f"warnings/{step.name}", warnings_df.select("source_key", "warning")
        )
    return counts
