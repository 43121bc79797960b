"""Exceptions caused by input data rather than cluster failures."""


class DataError(Exception):
    """The input cannot be loaded. Retrying with the same input will fail again."""


class EmptyDelivery(DataError):
    """A load found no order rows."""

    def __init__(self, message: str = "no order rows were delivered"):
        super().__init__(message)


class IncompleteDelivery(DataError):
    """A delivery is missing a file. The files that were present have been loaded."""


class ConstraintViolation(DataError):
    """Rows violate a unique key, not-null or foreign key constraint."""


class BatchRefused(DataError):
    """A strict load rejected the batch because of a constraint violation."""


class Stopped(Exception):
    """A job was stopped on request between steps. Rerun it to resume."""


class UnusableTable(ValueError):
    """An existing table's storage layout makes it unsafe to write to."""


class MissingModel(LookupError):
    """The model requested for scoring has not been fitted in this warehouse."""
