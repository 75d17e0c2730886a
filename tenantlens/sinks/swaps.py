"""Staged, non-destructive file replacement for directory-based tables.

New files are staged next to the table, under `_<table>.swaps/<id>/new`. Once staging is complete,
the files to replace are recorded in a manifest. The new files are then moved into the table and the
old ones are archived in `<id>/old`. An interrupted swap is resumed by the next write. Readers never
miss rows, but may see duplicates if they list the directory while files are being moved.
"""

import posixpath
import re
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, substring_index, when

from tenantlens.errors import SPARK_ERRORS
from tenantlens.sinks.folders import Folder, escape_glob
from tenantlens.sinks.inventory import inventory, move_files, percent_decode

# Staged files partitioned by this column are moved to the table subdirectory given by its value.
DESTINATION = "tenantlens_destination"


class FileSwap:
    """A file replacement in the directory `table`. Stage files under `new`, then call `commit`."""

    def __init__(self, spark: SparkSession, table: str, name: str | None = None):
        self._spark = spark
        self._table = table
        self.folder = f"{_swaps_folder(table)}/{name or uuid.uuid4().hex}"
        self.new = f"{self.folder}/new"
        self._own = Folder(spark, self.folder)

    def new_part(self, subfolder: str, part_name: str) -> str:
        """Return the staging path for one of several concurrent writes to a table subdirectory."""
        escaped = re.sub(r"\W", lambda match: quote(match[0], safe=""), f"{subfolder}/")
        return f"{self.new}/{DESTINATION}={escaped}/{part_name}"

    def commit(self, replaced_df: DataFrame | None) -> None:
        """Commit the staged files, replacing those listed in `replaced_df` or appending if None."""
        if replaced_df is not None:
            replaced_df.select("path", "folder").write.parquet(
                f"{self.folder}/replaced"
            )
        self._own.make_child("ready")
        try:
            self._move(is_resumed=False)
        except SPARK_ERRORS as error:
            raise OSError(
                f"A swap in {self._table} stopped; run the job again."
            ) from error

    def is_stopped(self) -> bool:
        """Return whether the swap was committed but may still have files to move."""
        return self._own.contains("ready") and not self.is_done()

    def is_done(self) -> bool:
        """Return whether all files have been moved."""
        return self._own.contains("done")

    def finish(self) -> None:
        """Resume an interrupted swap by moving its remaining files."""
        self._move(is_resumed=True)

    def _move(self, is_resumed: bool) -> None:
        has_destination = col("folder").startswith(f"{DESTINATION}=")
        first_segment = substring_index("folder", "/", 1)
        destination = percent_decode(substr(first_segment, lit(len(DESTINATION) + 2)))
        folder = when(has_destination, destination).otherwise(col("folder"))
        move_files(
            inventory(self._spark, self.new), concat(lit(f"{self._table}/"), folder)
        )
        if self._own.contains("replaced"):
            manifest = escape_glob(f"{self.folder}/replaced")
            replaced_df = self._spark.read.schema("path string, folder string").parquet(
                manifest
            )
            if is_resumed:
                replaced_df = replaced_df.join(
                    inventory(self._spark, self._table), "path", "left_semi"
                )
            move_files(replaced_df, concat(lit(f"{self.folder}/old/"), "folder"))
        self._own.make_child("done")


def list_swaps(spark: SparkSession, table: str) -> list[FileSwap]:
    """List all retained swaps for a table, whether or not they completed."""
    return [
        FileSwap(spark, table, name)
        for name in Folder(spark, _swaps_folder(table)).subfolders()
    ]


def _swaps_folder(table: str) -> str:
    parent, name = posixpath.split(table)
    return f"{parent}/_{name}.swaps"
