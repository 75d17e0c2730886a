"""Readers for CSV and Parquet files to be loaded into tables."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tenantlens.sinks.inventory import list_file_urls

# Supported extensions, mapped to the service's format names.
FILE_FORMATS = {".csv": "Csv", ".parquet": "Parquet"}

_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    # With the default, NUL, the parser would drop NUL characters inside quoted values.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    # With a non-empty sentinel, an unquoted empty field is null and a quoted one is an empty string.
    "nullValue": "\x00no value\x00",
}


def read_files(
    spark: SparkSession,
    source: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a file, folder or glob, inferring the format from its extension.

    CSV files need a header that matches `schema`; without a schema all columns are strings. A
    malformed record fails the read, as does a quoted empty string (`""`) in a non-string
    column. Disable `multi_line` when no value contains a line break, so that Spark can split
    large files across tasks.

    Without a schema, the partition columns of a Parquet source are read as strings, so that
    `month=01` is not inferred as the integer 1.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    if source_extension(source) == ".csv":
        return reader.options(**_CSV_OPTIONS, multiLine=multi_line).csv(source)
    df = reader.parquet(source)
    # Only a partitioned source justifies the extra file listing and footer read.
    if schema or list_file_urls(df).where(col("url").contains("=")).isEmpty():
        return df
    file_schema = spark.read.parquet(source, recursiveFileLookup=True).schema
    partition_cols = [name for name in df.columns if name not in file_schema.names]
    return (
        spark.read.schema(with_text_columns(file_schema, partition_cols)).parquet(
            source
        )
        if partition_cols
        else df
    )


def first_source_file(spark: SparkSession, source: str) -> str | None:
    """Return the source's first file in path order, which determines its inferred schema."""
    files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    return (
        files_df.coalesce(spark.sparkContext.defaultParallelism)
        .agg(F.min("path"))
        .first()[0]
    )


def source_extension(source: str) -> str:
    """Return the source's extension, raising `ValueError` if it is not in `FILE_FORMATS`."""
    extension = posixpath.splitext(source.rstrip("/"))[1]
    if extension not in FILE_FORMATS:
        raise ValueError(
            f"Cannot load {source!r}: its extension must be .csv or .parquet."
        )
    return extension


def with_text_columns(schema: StructType, names: Sequence[str]) -> StructType:
    """Return `schema` with `names` appended as string columns, replacing any of the same name."""
    other_fields = [field for field in schema if field.name not in names]
    return StructType(
        [*other_fields, *(StructField(name, StringType()) for name in names)]
    )
