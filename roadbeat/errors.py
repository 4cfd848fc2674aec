"""Exceptions raised when a job's data fails validation."""


class DataError(Exception):
    """Base class for job failures caused by the input data."""


class InvalidResponseError(DataError):
    """Raised in strict mode when a response with status 200 has no valid JSON body."""


class TooFewRowsError(DataError):
    """Raised when a model's training or test set is empty."""


class CompactionError(DataError):
    """Raised when a compacted table's rows do not match its source."""
