"""Exceptions that callers can handle."""


class InputError(ValueError):
    """Raised when an input is missing, incomplete or unreadable."""
