"""Exceptions that callers are expected to handle."""


class BoletimError(Exception):
    """Base class for the library's exceptions."""


class SettingError(BoletimError):
    """A setting or declared mapping is missing or invalid."""


class MissingInputError(BoletimError):
    """No input was found at the specified location."""


class ConstraintError(BoletimError):
    """A write was rejected because its rows violate a constraint."""


class WriteConflictError(BoletimError):
    """Another writer modified or owns the write target."""
