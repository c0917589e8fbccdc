"""Exceptions that jobs raise for data problems."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# A failed Spark action surfaces as either of these.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class MissingColumnError(ValueError):
    """A requested column is missing from the table."""


class DataCheckError(RuntimeError):
    """The data violates a constraint that the job depends on."""


class StageError(DataCheckError):
    """A stage of the wide build, or one of its checks, has failed."""


class PublicationConflictError(RuntimeError):
    """A concurrent writer published the dataset first."""
