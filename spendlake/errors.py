"""Exceptions that callers are expected to handle."""

from collections.abc import Iterable


class ValidationError(ValueError):
    """The input failed a dataset-level validation rule."""


class MissingColumns(ValidationError):
    """The input is missing required columns, so none of its rows can be trusted."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"Missing required columns: {self.columns}")


class BrokenExport(ValidationError):
    """An export is empty or has an unterminated quoted field, e.g. after a truncated upload."""

    def __init__(self, export_id: object, status: str):
        super().__init__(f"Refused {export_id}: {status.replace('_', ' ')}")


class ForeignTable(ValueError):
    """A job tried to modify an event table whose column types do not match the expected schema."""

    def __init__(self, path: str, columns: Iterable[str]):
        super().__init__(
            f"The table at {path} has other types for {sorted(columns)}: run adopt first"
        )


class NoValidEvents(ValueError):
    """An ingest would have published an empty event table."""

    def __init__(self):
        super().__init__("No valid events to write")


class DatasetNotReady(FileNotFoundError):
    """The queried path contains no event files yet."""

    def __init__(self, path: str):
        super().__init__(f"No event data at {path}: run ingest first")
