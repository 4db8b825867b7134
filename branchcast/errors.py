"""Custom exceptions raised by the library."""


class ForecastError(Exception):
    """Base class that lets callers catch all expected failures."""


class SettingsError(ForecastError, ValueError):
    """A setting is out of range or conflicts with another."""


class SchemaError(ForecastError):
    """A required column is missing or has an incompatible type."""


class NoTrainingRowsError(ForecastError):
    """The orders and the lookup table produce no training rows."""


class ModelError(ForecastError):
    """A saved model is missing, incomplete or incompatible with the request."""


class WriteError(ForecastError):
    """A write was aborted before any of its rows were committed."""
