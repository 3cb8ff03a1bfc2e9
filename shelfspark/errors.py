"""Exceptions that abort a job because of invalid data or settings."""


class ShelfsparkError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SettingError(ShelfsparkError, ValueError):
    """A job was given an invalid setting."""


class CatalogError(ShelfsparkError):
    """The term catalog, its categories or the active rules are invalid."""


class LoadError(ShelfsparkError):
    """The input was rejected, and none of it was written."""


class MergeError(ShelfsparkError):
    """A merge is ambiguous, so the table was left unchanged."""


class UnfinishedChangeError(ShelfsparkError):
    """A table has a partially applied change, so a read would miss rows."""
