"""Exceptions raised for missing or invalid job input."""


class InputError(Exception):
    """A job cannot run on the input it was given."""


class MissingInputError(InputError):
    """An input does not exist, or the upstream job that writes it has not finished."""


class InvalidInputError(InputError):
    """An input exists but violates a constraint that the job relies on."""


def summarize_error(error: Exception) -> str:
    """Return the exception type and message without the JVM stack trace."""
    message = str(error).split("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"
