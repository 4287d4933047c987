"""Custom exceptions that callers can catch separately from Spark errors."""


class DataQualityError(ValueError):
    """Raised in strict mode for rows that a job would otherwise drop or only report."""
