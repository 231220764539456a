"""Exceptions for failures that callers can handle."""


class SponsorscopeError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(SponsorscopeError):
    """Raised when a job has no input or an upstream job has not finished."""


class InvalidInputError(SponsorscopeError):
    """Raised when a rule table, reissue or setting is invalid."""
