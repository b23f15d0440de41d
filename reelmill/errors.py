"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Base class for all errors the library raises intentionally."""


class MissingInputError(JobError):
    """A required input path does not exist."""


class InvalidInputError(JobError):
    """An input exists but cannot be used."""


class StreamFailedError(JobError):
    """One query of a streaming job failed, and the others were stopped."""
