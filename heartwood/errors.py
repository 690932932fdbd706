"""Exceptions that jobs raise for invalid input."""


class HeartwoodError(Exception):
    """Base class for all errors caused by the caller's input."""


class MissingColumnsError(HeartwoodError, ValueError):
    """A table is missing required columns."""


class MissingArtifactError(HeartwoodError, FileNotFoundError):
    """An input table, a saved model or one of its components was not found."""


class UntrainableError(HeartwoodError, ValueError):
    """No classifier can be trained on the table with the given settings."""


class NoFeaturesError(UntrainableError):
    """Encoding produced no features because every non-target column is a constant string."""


class InvalidRecordsError(HeartwoodError, ValueError):
    """A record failed validation in a strict job."""


class LengthMismatchError(InvalidRecordsError):
    """Features and labels without ids can't be aligned because their record counts differ."""

    def __init__(self, n_features: int, n_labels: int):
        super().__init__(
            f"There are {n_features} feature records but {n_labels} label records."
        )
        self.n_features = n_features
        self.n_labels = n_labels
