"""Exceptions that callers are expected to handle."""


class SkyledgerError(Exception):
    """Base class for all Skyledger exceptions."""


class MissingInputError(SkyledgerError, FileNotFoundError):
    """A required table, file or folder does not exist."""


class InvalidInputError(SkyledgerError, ValueError):
    """An input exists but is invalid."""


class QualityGateError(SkyledgerError):
    """The data failed a quality or training gate."""
