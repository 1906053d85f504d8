"""Custom exceptions raised by the library."""


class StarmartError(Exception):
    """Base class for all Starmart exceptions."""


class LoadRejected(StarmartError):
    """Raised when a load is rejected. None of its data is published."""


class ConstraintViolation(StarmartError):
    """Raised when a key constraint or reconciliation check fails."""


class TableNotFound(StarmartError):
    """Raised when a table does not exist in the warehouse."""


class TableExists(StarmartError):
    """Raised when a table already exists in the warehouse."""


class ConcurrentChange(StarmartError):
    """Raised when another job publishes to the warehouse while this job is writing."""
