"""Load files into lakehouse tables and validate load requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from tenantlens.functions.expressions import decode_codes, first_matching_label, quoted
from tenantlens.functions.json_text import json_object, serialize_json
from tenantlens.functions.text import file_extension
from tenantlens.plans.outbox import if_accepted
from tenantlens.sinks.ordinary import CatalogTable, DirectoryTable
from tenantlens.sinks.tables import KeyedTable, PartitionedTable, Table
from tenantlens.sources.files import (
    FILE_FORMATS,
    first_source_file,
    read_files,
    source_extension,
)
from tenantlens.sources.schemas import SchemaError, require_schema

OVERWRITE = "Overwrite"
APPEND = "Append"


def load_files(
    table: Table | DirectoryTable,
    source: str,
    mode: str | None = None,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    partition_by: Sequence[str] | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Load `source` into a table, overwriting by default, and return the table's contents.

    Both modes create a missing table with the source schema, partitioned by `partition_by`.
    Directory and catalog tables keep their schema and partitioning on later loads, and CSV files
    are read with the table's column types. Only an Overwrite with `replace_schema` recreates a
    directory table. A rejected load or failed write leaves the table unchanged.
    """
    if mode not in (None, OVERWRITE, APPEND):
        raise ValueError(f"The mode must be {OVERWRITE!r} or {APPEND!r}, not {mode!r}.")
    is_csv = source_extension(source) == ".csv"
    if isinstance(table, KeyedTable | PartitionedTable):
        raise ValueError(f"{table.folder} is kept by another job and takes no loads.")
    if replace_schema and (mode == APPEND or isinstance(table, CatalogTable)):
        raise ValueError("Only an Overwrite of a folder can replace the schema.")
    source_df = read_files(table.spark, source, schema, multi_line)
    if isinstance(table, Table):
        _require_partitioning(table, partition_by, [])
        _load_commit(table, source_df, mode)
        return table.read()

    table.finish_swaps()
    if replace_schema or not table.exists():
        if missing_columns := [
            name for name in partition_by or () if name not in source_df.columns
        ]:
            raise SchemaError(
                f"The source lacks the partition columns {missing_columns}."
            )
        reference_file = (
            None if is_csv or schema else first_source_file(table.spark, source)
        )
        table.create(source_df, partition_by or (), reference_file)
        return table.read()

    _require_partitioning(table, partition_by, table.partition_columns())
    if is_csv and not schema:
        table_fields = {field.name: field for field in table.read().schema}
        read_schema = StructType(
            [table_fields.get(field.name, field) for field in source_df.schema]
        )
        source_df = read_files(table.spark, source, read_schema, multi_line)
    if mode == APPEND:
        table.append(source_df)
    else:
        table.overwrite(source_df)
    return table.read()


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate load requests, adding `effective_mode`, `extension` and `status` columns."""
    status = first_matching_label(
        {
            "invalid_mode": ~col("effective_mode").isin(OVERWRITE, APPEND),
            "invalid_extension": ~col("extension").isin(*FILE_FORMATS),
            "missing_target": "lakehouse_id IS NULL OR table_name IS NULL",
        },
        "ok",
    )
    return requests_df.withColumns(
        {
            "effective_mode": coalesce("load_mode", lit(OVERWRITE)),
            "extension": file_extension("source_path"),
        }
    ).withColumn("status", status)


def build_load_instructions(requests_df: DataFrame) -> DataFrame:
    """Return each load request with its status and, if accepted, its API request body."""
    body = json_object(
        relativePath=col("source_path"),
        pathType="File",
        mode=col("effective_mode"),
        formatOptions=json_object(
            format=col("file_format"),
            header="true",
            delimiter=expr("IF(extension = '.csv', ',', NULL)"),
        ),
    )
    return (
        validate_requests(requests_df)
        .withColumn("file_format", if_accepted(decode_codes("extension", FILE_FORMATS)))
        .select(
            "request_id",
            "effective_mode",
            "extension",
            "status",
            "file_format",
            if_accepted(serialize_json(body, keep_nulls=False)).alias("request_body"),
        )
    )


def _require_partitioning(
    table: Table | DirectoryTable, requested: Sequence[str] | None, existing: list[str]
) -> None:
    if requested is not None and list(requested) != existing:
        raise ValueError(
            f"{table.folder} is partitioned by {existing}, not by {list(requested)}."
        )


def _load_commit(table: Table, source_df: DataFrame, mode: str | None) -> None:
    if mode == APPEND and table.exists():
        table_schema = table.read().schema
        require_schema("source", source_df.schema, table_schema)
        require_schema(table.folder, table_schema, source_df.schema)
        table.append(source_df.select(*map(quoted, table_schema.names)))
    else:
        table.overwrite(source_df)
