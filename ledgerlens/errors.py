"""Exceptions raised when a job rejects its input, as opposed to Spark execution failures."""


class LedgerError(Exception):
    """Base class for ledgerlens errors."""


class MissingInputError(LedgerError, FileNotFoundError):
    """A required table, file or model does not exist."""


class SchemaError(LedgerError, ValueError):
    """A table's schema is invalid or incompatible."""


class MalformedInputError(LedgerError, ValueError):
    """A CSV line cannot be parsed and no quarantine is available."""


class ReconciliationError(LedgerError):
    """The output does not reconcile with the input, so it was not published."""


class SingleClassError(LedgerError, ValueError):
    """A classifier cannot be trained because the training data does not contain both classes."""


class OutOfOrderError(LedgerError):
    """A row arrived out of order in a feed that must be applied sequentially."""


class ConcurrentUpdateError(LedgerError):
    """A concurrent job modified the same table first."""


class HeldBackWarning(UserWarning):
    """A job completed but skipped part of its work because of problems with its input."""
