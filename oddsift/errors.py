"""Exceptions for job failures that an operator can act on."""


class JobError(Exception):
    """A job failed to produce its output."""


class MissingInputError(JobError):
    """A source table or the output of an upstream stage is missing."""


class DataQualityError(JobError):
    """Validation found errors, so nothing was published."""
