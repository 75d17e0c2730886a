"""Summarize Spark errors for per-item reporting, so one failure does not abort the batch."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from logging import LogRecord

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger

SPARK_ERRORS = (PySparkException, Py4JJavaError)

_ERROR_CONDITION_PATTERN = re.compile(r"\[[A-Z][A-Z_.0-9]{5,}\] .*")
_CAUSE_PATTERN = re.compile(r"^Caused by: (?:[\w$]+\.)*(.*)", re.MULTILINE)
# Query errors are too varied to enumerate, so match cluster and storage failures instead.
_INFRA_FAILURE_PATTERN = re.compile(
    r"ExecutorLostFailure|FetchFailed|FAILED_READ_FILE|java\.(io|net)\.\w+Exception"
    r"|Job \d+ cancelled|stopped SparkContext"
)


def get_root_cause(error: Exception) -> str:
    """Return the error's root cause as a single line."""
    message = str(error).strip()
    causes = (
        _ERROR_CONDITION_PATTERN.findall(message)
        or _CAUSE_PATTERN.findall(message)
        or [message.partition("\n")[0]]
    )
    return causes[-1].partition(" SQLSTATE")[0].rstrip(".")


def is_caused_by_query(error: Exception) -> bool:
    """Return whether the error was caused by the SQL or its data rather than infrastructure."""
    return not _INFRA_FAILURE_PATTERN.search(str(error))


@contextmanager
def unlogged_query_errors() -> Iterator[None]:
    """Suppress PySpark's stack trace logging for SQL errors on the current thread."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    thread_id = threading.get_ident()

    def is_from_other_thread(record: LogRecord) -> bool:
        return record.thread != thread_id

    logger.addFilter(is_from_other_thread)
    try:
        yield
    finally:
        logger.removeFilter(is_from_other_thread)
