"""Exceptions for invalid job input, as opposed to cluster failures."""

from collections.abc import Sequence


class InputError(ValueError):
    """The input cannot be processed, and retrying the job will not help."""


class MissingColumnsError(InputError):
    """A table or file is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


class EmptySplitError(InputError):
    """A chronological split produced an empty training or test set."""


class TooManyRowsError(InputError):
    """A result that must be small, such as a model's feature list, exceeds its row limit."""
