"""Errors that callers are expected to handle."""


class EvenkeelError(Exception):
    """Base class for all errors explicitly raised by this package."""


class InvalidParameter(EvenkeelError, ValueError):
    """An argument has an invalid value. Raised before anything is written."""


class TableNotConfigured(EvenkeelError):
    """The configuration for a requested table is missing or inactive."""


class IncompatibleTable(EvenkeelError):
    """The two sides of a table are incompatible and cannot be reconciled."""


class WriteRejected(EvenkeelError):
    """Rows to be written violate a constraint on the target."""


class RunFailed(EvenkeelError):
    """A run finished with at least one failed table."""


class ConcurrentWrite(EvenkeelError):
    """Another writer modified the target first. Nothing was committed, so the job can be retried."""


class StaleStatistics(EvenkeelError):
    """A side's row counts are too old to use in a gap report."""


class NotFound(EvenkeelError, LookupError):
    """The requested table, run or report does not exist."""
