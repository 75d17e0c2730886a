"""Materialize intermediate results as Parquet tables in a directory shared by all executors.

A Parquet table survives executor loss, gives the optimizer accurate size statistics, and
supports column pruning. A checkpoint only survives executor loss.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tenantlens.session import scratch_folder
from tenantlens.sinks.folders import hadoop_location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, keeping the files so job results can use them."""
    return _write_and_reload(df, scratch_folder(df.sparkSession))


class Scratch:
    """A temporary directory for intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = scratch_folder(spark)
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove("")

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and return a DataFrame backed by the written files."""
        self._tables.append(_write_and_reload(df, f"{self.folder}/{len(self._tables)}"))
        return self._tables[-1]

    def release(self, df: DataFrame) -> None:
        """Delete the files of a DataFrame returned by `write`. It must not be read again."""
        self._remove(str(self._tables.index(df)))

    def _remove(self, name: str) -> None:
        fs, path = hadoop_location(self._spark, f"{self.folder}/{name}")
        fs.delete(path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Shuffle files are not needed after a write, but Spark keeps them until garbage collection.
    With concurrent writes, only the one that enabled the setting disables it.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
