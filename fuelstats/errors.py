"""Exceptions caused by invalid input, as opposed to internal job failures."""


class InputError(ValueError):
    """An input is missing or lacks required columns, or an argument is invalid."""


class UnsuitableDataError(InputError):
    """The data is well formed but does not support the requested analysis."""
