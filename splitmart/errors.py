"""User-facing exceptions raised by jobs."""


class SplitmartError(ValueError):
    """Base class for errors caused by invalid input or settings."""


class SettingsError(SplitmartError):
    """A setting is unknown, missing or out of range."""


class MissingColumnsError(SplitmartError):
    """A table is missing required columns."""


class MissingDataError(SplitmartError):
    """A job has no input data to process."""


class LoadError(SplitmartError):
    """A table cannot be published, or was only partially loaded."""


class NoExposureError(MissingDataError):
    """No exposure events were found, for example because the event name is misspelt."""
