"""Exceptions that callers are expected to handle."""

from collections.abc import Sequence


class UnusableListingsError(ValueError):
    """The listings cannot be used for training."""


class MissingColumnsError(UnusableListingsError):
    """A listings source is missing required columns."""

    def __init__(self, missing_columns: Sequence[str], source: str):
        super().__init__(
            f"Required columns are absent from {source}: {', '.join(missing_columns)}"
        )
        self.missing = tuple(missing_columns)


class MalformedFileError(UnusableListingsError):
    """A CSV file has invalid UTF-8, an unclosed quote, or a record with too many fields."""


class TooFewRowsError(UnusableListingsError):
    """Too few listings remain after cleaning."""

    def __init__(self, row_count: int, min_rows: int):
        super().__init__(
            f"Only {row_count} listings survive cleaning; at least {min_rows} are needed"
        )
        self.found = row_count


class NoPublishedVersionError(LookupError):
    """The requested directory has no published version."""

    def __init__(self, artifact_name: str, folder: str):
        super().__init__(f"No {artifact_name} has been published in {folder}")


class ConcurrentUpdateError(RuntimeError):
    """Another writer modified the table while an update was being prepared."""
