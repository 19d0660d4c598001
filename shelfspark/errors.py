"""Exceptions with actionable, user-facing messages."""


class InputError(Exception):
    """Raised when a job's input is missing or incomplete, or an option is invalid."""
