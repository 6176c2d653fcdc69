"""Exceptions that abort a job. Non-fatal failures are recorded as rejects and the job continues."""


class MigrationError(Exception):
    """Base class for all errors explicitly raised by this package."""


class SchemaError(MigrationError):
    """A declared column is missing from a source table or has an incompatible type."""


class MissingRecordError(MigrationError):
    """A record required by the migration is missing."""


class UnfitAmountError(MigrationError):
    """An amount cannot be stored in the target's 32-bit integer field."""


class LoadStoppedError(MigrationError):
    """A stage stopped at a rejected row. The preceding rows are already persisted.

    Attributes:
        flow: Name of the failed stage.
        error: The application's error message, or the name of the failed validation rule.
        source_key: The row's legacy id, or None if the entire stage was rejected.
    """

    def __init__(self, flow: str, error: str, source_key: int | None, target_dir: str):
        failure_scope = "as a whole" if source_key is None else f"at row {source_key}"
        super().__init__(
            f"{flow} was refused {failure_scope} ({error}); see rejects/{flow} in {target_dir}"
        )
        self.flow = flow
        self.error = error
        self.source_key = source_key
