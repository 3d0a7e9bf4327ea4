"""User-facing exceptions with actionable error messages."""


class TextScreenError(Exception):
    """Base class for exceptions raised by this package."""


class InputError(TextScreenError):
    """Raised when an input table or a required column is missing."""


class ModelNotFoundError(TextScreenError, FileNotFoundError):
    """Raised when no complete model exists at the given path."""


class ConfigurationError(TextScreenError):
    """Raised when a setting is missing or an output path is unusable."""
