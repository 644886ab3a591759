"""Exceptions that fail a job to prevent it from publishing incorrect data."""


class WarehouseError(Exception):
    """Base class for this package's exceptions."""


class SourceError(WarehouseError):
    """A raw table is missing or does not match its declared schema."""


class MissingTableError(WarehouseError):
    """A required table or partition is missing or only partially written."""


class ControlTotalError(WarehouseError):
    """Output control totals do not reconcile with the input."""


class SchemaChangeError(WarehouseError):
    """An incoming column type is incompatible with the table's existing data."""


class RunFailedError(WarehouseError):
    """One or more jobs in a run failed, and their downstream jobs were skipped."""

    def __init__(self, failed: dict[str, BaseException], blocked: list[str]):
        super().__init__(
            f"failed: {', '.join(failed)}; not started: {', '.join(blocked) or 'none'}"
        )
        self.failed = failed
        self.blocked = blocked
