"""Tables that any engine can read: plain file directories and catalog tables backed by them.

Writes preserve a table's path, columns, types and partitioning. They are staged through `swaps`, so
a write that is rejected or fails in staging leaves the table unchanged. Replaced files are kept.
"""

import json
import logging
import posixpath
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import and_, eq, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    get,
    lit,
    nvl,
    regexp_extract_all,
    transform,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampType

from tenantlens.functions.expressions import nested_literal, quoted
from tenantlens.session import run_concurrently
from tenantlens.sinks import footers
from tenantlens.sinks.arrow_files import ArrowFiles
from tenantlens.sinks.folders import Folder, escape_glob
from tenantlens.sinks.inventory import inventory, have_same_input_files, percent_decode
from tenantlens.sinks.swaps import FileSwap, list_swaps
from tenantlens.sources.files import with_text_columns
from tenantlens.sources.schemas import SchemaError, require_schema

# Writes a DataFrame to a new directory, partitioned by the given columns.
WriteFn = Callable[[DataFrame, Sequence[str], str], None]

# The name of the single implicit partition of an unpartitioned table.
WHOLE_TABLE = "all"
# The partition name that Spark and Hive use for null or empty values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Metadata paths where other systems track a table's files, mapped to the implied format, if any.
# Moving a file would corrupt such a table.
_TABLE_FORMAT_MARKERS = {
    "_delta_log": "delta",
    ".hoodie": "hudi",
    "metadata": "iceberg",
    "_spark_metadata": None,
    "_metadata": None,
}
# The leading magic bytes of each binary file format.
_FORMATS_BY_MAGIC = {footers.MAGIC: "parquet", b"ORC": "orc", b"Obj\x01": "avro"}
_TEXT_FORMATS = {
    "csv": "csv",
    "tsv": "csv",
    "json": "json",
    "jsonl": "json",
    "txt": "text",
}

_log = logging.getLogger(__name__)


class DirectoryTable:
    """A path-based table, optionally partitioned. Concurrent writers are not supported."""

    table_type = "Folder"
    _inspected: tuple[str, StructType] | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder).full_path()

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._files.first_file() is not None

    def table_format(self) -> str:
        """Detect the format, checking magic bytes because files may have no extension."""
        if marker_format := next(
            filter(None, map(_TABLE_FORMAT_MARKERS.get, self._foreign_logs())), None
        ):
            return marker_format
        sample_file = self._files.first_file()
        header = self._files.read_bytes(sample_file, 0, 256)
        extensions = posixpath.basename(sample_file).lower().split(".")[1:]
        candidates = [
            fmt for magic, fmt in _FORMATS_BY_MAGIC.items() if header.startswith(magic)
        ]
        candidates += filter(None, map(_TEXT_FORMATS.get, extensions))
        if candidates:
            return candidates[0]
        return (
            "unknown"
            if b"\0" in header
            else "json" if header.startswith(b"{") else "csv"
        )

    def obstacle(self) -> str | None:
        """Return the reason the table's files cannot be swapped safely, or None if they can."""
        if markers := self._foreign_logs():
            return f"its files are listed in {markers[0]}"
        if (detected_format := self.table_format()) != "parquet":
            return f"its format is {detected_format}"
        return None

    def require_writable(self) -> None:
        """Raise `ValueError` if `obstacle` reports that the files cannot be swapped."""
        if reason := self.obstacle():
            raise ValueError(f"Cannot write to {self.folder}: {reason}.")

    def partition_columns(self) -> list[str]:
        """Return the partition columns, inferred from the directory names."""
        segments = posixpath.dirname(self._files.first_file() or "").split("/")
        return [
            unquote(segment.partition("=")[0]) for segment in segments if "=" in segment
        ]

    def read(self) -> DataFrame:
        """Read the table, keeping partition values as their stored strings."""
        schema = with_text_columns(self._file_schema(), self.partition_columns())
        return self.spark.read.schema(schema).parquet(escape_glob(self.folder))

    def inventory(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """List the files in `partitions` (all by default), with their partition `values`."""
        raw_values = regexp_extract_all("folder", lit("=([^/]*)"))
        files_df = inventory(self.spark, self.folder)
        files_df = files_df.withColumn(
            "values", transform(raw_values, lambda x: percent_decode(x))
        )
        if partitions is None:
            return files_df
        values = [
            get("values", level) for level in range(len(self.partition_columns()))
        ]
        return files_df.where(self.is_among(values, partitions))

    def partition_values(self) -> list[Column]:
        """Return a value expression per partition column, for rows from `with_stored_spelling`."""
        values = [col(quoted(name)).cast("string") for name in self.partition_columns()]
        return [
            when(value != "", value).otherwise(HIVE_DEFAULT_PARTITION)
            for value in values
        ]

    def is_among(self, values: Sequence[Column], partitions: Sequence[str]) -> Column:
        """Build a predicate that checks whether partition `values` match any of `partitions`.

        Each entry is a value of the first partition column, such as `1995`, or a partition path,
        such as `year=1995/month=01`. It also matches all nested partitions.
        """
        columns = self.partition_columns()
        leaves_by_prefix = defaultdict(list)
        if not columns:
            if unknown := set(partitions) - {WHOLE_TABLE}:
                raise ValueError(
                    f"{self.folder} has no partitions, so none named {min(unknown)}."
                )
            return lit(bool(partitions))
        for name in partitions:
            segments = [segment.partition("=") for segment in name.split("/")]
            spec_columns = [
                unquote(column) for column, separator, _ in segments if separator
            ]
            if not set(spec_columns) & set(columns):
                leaves_by_prefix[()].append(name)
            elif spec_columns == columns[: len(segments)] and len(spec_columns) == len(
                segments
            ):
                *prefix, leaf = (unquote(value) for _, _, value in segments)
                leaves_by_prefix[tuple(prefix)].append(leaf)
            else:
                raise ValueError(
                    f"{name!r} names no partition: the levels are {columns}."
                )
        predicates = [
            reduce(and_, map(eq, values, prefix), values[len(prefix)].isin(leaves))
            for prefix, leaves in leaves_by_prefix.items()
        ]
        return reduce(or_, predicates, lit(False))

    def conformed(self, df: DataFrame) -> DataFrame:
        """Align `df` with the table schema for `put`. Raise `SchemaError` on a mismatch."""
        df = self._in_stored_order(df)
        sample_file = self._example()
        stored_types = (
            footers.parse_layout(
                footers.read_footer_bytes(self.spark, sample_file)
            ).types
            if sample_file
            else {}
        )
        if duration_cols := [
            path for path, dtype in stored_types.items() if "duration[" in dtype
        ]:
            raise SchemaError(
                f"{duration_cols[0]} holds durations, whose unit Spark does not read"
            )
        _select_writer(df, self.partition_columns(), sample_file)
        return self.with_stored_spelling(df)

    def with_stored_spelling(self, df: DataFrame) -> DataFrame:
        """`rows` with their partition columns as the text that names their folders."""
        levels = enumerate(self.partition_columns())
        return df.withColumns(
            {name: self._spelled(df, name, level) for level, name in levels}
        )

    def create(
        self, df: DataFrame, partition_by: Sequence[str], sample_file: str | None = None
    ) -> None:
        """Create the table, replacing any existing one only after all new files are written.

        Column types match the Parquet file `sample_file`. Spark's types are used if it is omitted,
        or, with a warning, if no writer can preserve its types.
        """
        if exists := self.exists():
            self.require_writable()
        try:
            write_fn = _select_writer(df, partition_by, sample_file)
        except SchemaError as error:
            _log.warning("The new table %s gets Spark's types: %s.", self.folder, error)
            write_fn = _select_writer(df, partition_by, None)
        self._swap(df, partition_by, write_fn, self.inventory() if exists else None)

    def append(self, df: DataFrame) -> None:
        """Add rows that have the table's columns, partition columns included."""
        self.require_writable()
        self.put(self.conformed(df), None)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table, including all partitions."""
        self.require_writable()
        self.put(self.conformed(df), self.inventory())

    def put(self, df: DataFrame, replaced_df: DataFrame | None) -> None:
        """Write a `conformed` DataFrame, replacing any `inventory` files in `replaced_df`."""
        partition_by = self.partition_columns()
        self._swap(
            df,
            partition_by,
            _select_writer(df, partition_by, self._example()),
            replaced_df,
        )

    def finish_swaps(self) -> None:
        """Resume swaps that were interrupted after their new files were staged."""
        for swap in filter(FileSwap.is_stopped, list_swaps(self.spark, self.folder)):
            swap.finish()
            self.refresh()

    def superseded_folders(self) -> list[str]:
        """List the directories holding files replaced by completed swaps."""
        return [
            swap.folder
            for swap in list_swaps(self.spark, self.folder)
            if swap.is_done()
        ]

    def refresh(self) -> None:
        """Refresh the table's metadata so that readers see its current files."""
        self.forget_files()

    def forget_files(self) -> None:
        """Invalidate the session's cached data and file metadata for the table."""
        self.spark.catalog.refreshByPath(self.folder)

    @cached_property
    def _files(self) -> Folder:
        return Folder(self.spark, self.folder)

    def _foreign_logs(self) -> list[str]:
        return list(filter(self._files.contains, _TABLE_FORMAT_MARKERS))

    def _example(self) -> str | None:
        return (name := self._files.first_file()) and f"{self.folder}/{name}"

    def _file_schema(self) -> StructType:
        """Return one file's schema, cached while that file exists because inference runs a job."""
        if not (self._inspected and self._files.contains(self._inspected[0])):
            sample_file = self._files.first_file()
            sample_df = self.spark.read.parquet(
                escape_glob(f"{self.folder}/{sample_file}")
            )
            self._inspected = sample_file, sample_df.schema
        return self._inspected[1]

    def _in_stored_order(self, df: DataFrame) -> DataFrame:
        target_df = self.read()
        partition_by = self.partition_columns()
        if missing := [name for name in partition_by if name not in df.columns]:
            raise SchemaError(f"The source lacks the partition columns {missing}.")
        source_schema, target_schema = (
            frame.drop(*partition_by).schema for frame in (df, target_df)
        )
        require_schema("source", source_schema, target_schema)
        require_schema(self.folder, target_schema, source_schema)
        return df.select(*map(quoted, target_df.columns))

    def _spelled(self, df: DataFrame, name: str, level: int) -> Column:
        """Format a partition column to match existing directory names, such as 1 as `01`."""
        dtype = df.schema[name].dataType
        string_value = col(quoted(name)).cast("string")
        if isinstance(dtype, StringType):
            return string_value
        stored = get("values", level)
        canonical = stored.try_cast(dtype).cast("string")
        mapping_df = (
            self.inventory()
            .where(stored != canonical)
            .groupBy(canonical)
            .agg(F.min(stored))
        )
        canonical_to_stored = nested_literal(
            dict(mapping_df.collect()), "map<string, string>"
        )
        return coalesce(try_element_at(canonical_to_stored, string_value), string_value)

    def _swap(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        write_fn: WriteFn,
        replaced_df: DataFrame | None,
    ) -> None:
        swap = FileSwap(self.spark, self.folder)
        write_fn(repartition_for_write(df, partition_by), partition_by, swap.new)
        if not Folder(self.spark, swap.new).first_file():
            files_df = self.inventory()
            if (
                files_df
                if replaced_df is None
                else files_df.join(replaced_df, "path", "left_anti")
            ).isEmpty():
                # Write a zero-row file so that readers can still infer the schema and partitioning.
                default_partition = "".join(
                    f"{name}={HIVE_DEFAULT_PARTITION}/" for name in partition_by
                )
                same_partitioning = self.partition_columns() == list(partition_by)
                folder = posixpath.dirname(
                    same_partitioning and self._files.first_file() or default_partition
                )
                write_fn(df.drop(*partition_by).limit(0), (), f"{swap.new}/{folder}")
        swap.commit(replaced_df)
        self.refresh()


class CatalogTable(DirectoryTable):
    """A table whose schema and partitions are tracked by the session catalog."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self.name = f"{quoted(database)}.{quoted(name)}"

    @cached_property
    def folder(self) -> str:
        """The table's root directory."""
        return Folder(self.spark, self._details["location"]).full_path()

    @property
    def table_type(self) -> str:
        """The table type: 'Managed' or 'External'."""
        return self._details["type"].capitalize()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def table_format(self) -> str:
        if "parquet" in self._details.get("serde_library", "").lower():
            return "parquet"
        return self._details.get("provider", "unknown").lower()

    def obstacle(self) -> str | None:
        if reason := super().obstacle():
            return reason
        if "num_buckets" in self._details:
            return "its files are buckets"
        self.spark.catalog.refreshTable(self.name)
        return (
            None
            if self._is_its_folder()
            else "its partitions are not those in its folder"
        )

    def partition_columns(self) -> list[str]:
        return self._details.get("partition_columns", [])

    def registered_partitions(self) -> DataFrame:
        """Return a partitioned table's registered partition names in a `partition` column."""
        return self.spark.sql(f"SHOW PARTITIONS {self.name}")

    def lists_partitions(self) -> bool:
        """Return whether partitions are tracked in the catalog rather than discovered by path."""
        is_tracked = self._details.get("partition_provider") == "Catalog"
        return bool(self.partition_columns()) and is_tracked

    def relocated_partitions(self) -> dict[str, str]:
        """Return the custom locations of partitions stored outside their default paths, by name."""
        if not self.lists_partitions() or self._is_its_folder():
            return {}

        def get_location(partition: str) -> str:
            segments = (
                map(unquote, segment.split("=")) for segment in partition.split("/")
            )
            spec = ", ".join(
                f"{quoted(column)} = {_to_sql_literal(value)}"
                for column, value in segments
            )
            location = self._described(f"PARTITION ({spec})")["location"]
            return Folder(self.spark, location).full_path()

        names = [row.partition for row in self.registered_partitions().collect()]
        locations = zip(
            names, run_concurrently(self.spark, get_location, names), strict=True
        )
        return {
            name: path for name, path in locations if path != f"{self.folder}/{name}"
        }

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create(
        self, df: DataFrame, partition_by: Sequence[str], sample_file: str | None = None
    ) -> None:
        """Create the table with Spark's types, since the catalog defines its schema."""
        writer = footers.writer_like(repartition_for_write(df, partition_by), [])
        writer.saveAsTable(self.name, "parquet", partitionBy=list(partition_by) or None)

    def append(self, df: DataFrame) -> None:
        if self.obstacle():
            # `insertInto` handles bucketing, other formats and custom partition locations.
            df = repartition_for_write(
                self._in_stored_order(df), self.partition_columns()
            )
            df.write.insertInto(self.name)
        else:
            self.put(self.conformed(df), None)

    def finish_swaps(self) -> None:
        if self.exists():
            super().finish_swaps()

    def refresh(self) -> None:
        if self.partition_columns():
            self.spark.catalog.recoverPartitions(self.name)
        super().refresh()

    def forget_files(self) -> None:
        self.spark.catalog.refreshTable(self.name)
        super().forget_files()

    @cached_property
    def _details(self) -> dict:
        return self._described("")

    def _described(self, partition_clause: str) -> dict:
        (details_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {partition_clause} AS JSON"
        ).first()
        return json.loads(details_json)

    def _is_its_folder(self) -> bool:
        return have_same_input_files(self.read(), self.inventory())

    def _in_stored_order(self, df: DataFrame) -> DataFrame:
        target_schema = self.read().schema
        partition_casts = {
            name: col(quoted(name)).cast(target_schema[name].dataType)
            for name in self.partition_columns()
            if not isinstance(target_schema[name].dataType, StringType)
        }
        return super()._in_stored_order(df).withColumns(partition_casts)


def list_catalog_tables(spark: SparkSession, database: str) -> dict[str, CatalogTable]:
    """Return a database's tables by name, excluding views because they have no files."""
    return {
        table.name: CatalogTable(spark, database, table.name)
        for table in spark.catalog.listTables(quoted(database))
        if table.tableType in ("MANAGED", "EXTERNAL")
    }


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file and large ones are split across tasks."""
    columns = [col(quoted(name)) for name in partition_by]
    return df.hint("rebalance", *columns) if columns else df


def _select_writer(
    df: DataFrame, partition_by: Sequence[str], sample_file: str | None
) -> WriteFn:
    """Return a write function that preserves the column types of `sample_file`.

    Prefer Spark's writer and fall back to Arrow's. Raise `SchemaError` if neither preserves them.
    """
    spark, schema, layouts = df.sparkSession, df.drop(*partition_by).schema, []
    if sample_file:
        layout = footers.parse_layout(
            tail := footers.read_footer_bytes(spark, sample_file)
        )
        types = {
            path: dtype
            for path, dtype in layout.types.items()
            if path not in partition_by
        }
        layouts = [layout._replace(types=types)]
        if not footers.spark_preserves_types(spark, schema, layouts):
            # A catalog may declare wider types than the file has. Downcasting would lose precision.
            file_schema = (
                spark.read.parquet(escape_glob(sample_file)).drop(*partition_by).schema
            )
            require_schema("source", schema, file_schema)
            return ArrowFiles.like([tail]).taking(schema).write

    def write_with_spark(
        df: DataFrame, partition_by: Sequence[str], folder: str
    ) -> None:
        if footers.infer_timestamp_output_type(layouts) == footers.MILLISECONDS:
            df = _require_millisecond_precision(df)
        footers.writer_like(df, layouts).partitionBy(*partition_by).parquet(folder)

    return write_with_spark


def _require_millisecond_precision(df: DataFrame) -> DataFrame:
    """Add assertions that fail the write instead of truncating timestamps to milliseconds."""
    for name in (
        field.name for field in df.schema if field.dataType == TimestampType()
    ):
        is_whole_millis = nvl(unix_micros(quoted(name)) % 1000, lit(0)) == 0
        df = df.where(
            assert_true(is_whole_millis, f"{name} holds whole milliseconds.").isNull()
        )
    return df


def _to_sql_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return "NULL" if value == HIVE_DEFAULT_PARTITION else f"'{escaped}'"
