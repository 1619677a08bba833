"""Exceptions for run failures caused by data problems rather than bugs."""


class StageError(ValueError):
    """A stage aborted, leaving its existing output unchanged."""


class FetchError(StageError):
    """At least one page could not be fetched."""


class EmptyInputError(StageError):
    """A stage's input is empty."""


class InvalidRowsError(StageError):
    """A table contains rows that are missing a required field."""

    def __init__(self, invalid_rows: int, table: str):
        super().__init__(f"{invalid_rows} rows of {table} lack a required field")
        self.invalid_rows = invalid_rows


class OutOfOrderError(StageError):
    """A snapshot is older than one that has already been merged."""


class StaleLayerError(StageError):
    """A stage's input was not written by the current run."""
