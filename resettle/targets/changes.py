"""Change requests that flows submit to a target, and their results.

In addition to the model's fields, each row of a change has ``source_key``, the legacy key used for
reporting, and may have:

* ``reason``: the rejection reason, or null if the row should be written;
* ``warning``: an issue to report that does not prevent the row from being written;
* ``n_unmapped``: the number of its foreign keys that could not be mapped to a new ID.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from resettle.operators.joins import prefilter


@dataclass(frozen=True)
class Create:
    """A request to insert new records.

    Attributes:
        order_by: Sort order for ID assignment.
        fatal: Rejection reasons that stop the load at their first occurrence.
        whole: Whether the change is all-or-nothing, so a fatal rejection also blocks the preceding rows.
        details: The fields of ``rows`` that need no lookup, keyed by ``old_id``. They are joined after ID
            assignment so that only narrow rows go through the lookups and the sort.
        add_payload: Adds file content. Called last, after all shuffles.
        partly_loaded: Whether the target may already contain most of the records. If so, rows are filtered
            to the missing records before sorting or joining the details.
    """

    model: str
    rows: DataFrame
    order_by: Sequence[str]
    fatal: Collection[str] = ()
    whole: bool = False
    details: DataFrame | None = None
    add_payload: Callable[[DataFrame], DataFrame] | None = None
    partly_loaded: bool = False

    def narrow_rows(self) -> DataFrame:
        """Return ``rows`` without the detail columns."""
        detail_cols = [] if self.details is None else self.details.columns
        return self.rows.drop(*(name for name in detail_cols if name != "old_id"))

    def with_details(self, narrow_df: DataFrame) -> DataFrame:
        """Join the detail columns to a subset of :meth:`narrow_rows`."""
        if self.details is None:
            return narrow_df
        details = (
            prefilter(self.details, narrow_df, "old_id")
            if self.partly_loaded
            else self.details
        )
        return details.join(narrow_df, "old_id")

    def completed(self, narrow_df: DataFrame) -> DataFrame:
        """Add the detail columns and file content to a subset of :meth:`narrow_rows`."""
        rows = self.with_details(narrow_df)
        return self.add_payload(rows) if self.add_payload else rows


@dataclass(frozen=True)
class Update:
    """A request to update ``fields`` on the records whose ``id`` is in ``rows``.

    Attributes:
        add_payload: Adds file content and may set rejection reasons.
        unmatched: Rejected rows with no matching record in the target.
        fatal: Rejection reasons that leave the change incomplete.
        whole: Whether the change is all-or-nothing, so a fatal rejection also blocks all other rows.
    """

    model: str
    rows: DataFrame
    fields: Sequence[str]
    add_payload: Callable[[DataFrame], DataFrame] | None = None
    unmatched: DataFrame | None = None
    fatal: Collection[str] = ()
    whole: bool = False


@dataclass(frozen=True)
class ChangeResult:
    """The result of applying a change.

    Attributes:
        records: The created records, the attempted photos or, after an update, the full table with ``last_patch``.
        ledger: Every row of the change with its final ``reason``, excluding detail columns and file content.
    """

    records: DataFrame
    ledger: DataFrame
