"""Replay user-submitted CSV loads from the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, get, isnull, posexplode, struct
from pyspark.sql.types import StructType

from tenantlens.functions.csv_text import csv_fields, split_csv_records, strict_cast
from tenantlens.functions.expressions import first_matching_label
from tenantlens.lakehouse.loading import OVERWRITE, validate_requests
from tenantlens.operators.joins import lookup
from tenantlens.plans.outbox import ACCEPTED_CONDITION
from tenantlens.session import checkpoint
from tenantlens.sinks.store import TableStore
from tenantlens.sources.requests import REQUEST_ORDER

LEDGER_SCHEMA = (
    "entry_id bigint, booked_on date, site string, amount decimal(18,2), note string"
)
LOADED_TABLE = "loaded_records"
QUARANTINE_TABLE = "quarantined_records"

_TARGET_KEY = ["lakehouse_id", "table_name"]


def replay_loads(
    requests_df: DataFrame, schema: StructType, store: TableStore
) -> DataFrame:
    """Write the final state of every target table and quarantine invalid records.

    Rather than running loads sequentially, this keeps each target's latest Overwrite and any
    subsequent Appends. The result depends only on the log, so reruns are idempotent. All targets
    share one output table to avoid creating a directory per target. The output is sorted by
    target to enable file skipping when reading a single target.
    """
    records_df = checkpoint(parse_records(_flag_effective_loads(requests_df), schema))
    loaded_df = records_df.where("survives AND problem IS NULL").select(
        *_TARGET_KEY, "request_id", "row.*"
    )
    quarantined_df = records_df.where("problem IS NOT NULL").drop("survives", "row")
    tables = {
        LOADED_TABLE: loaded_df.orderBy(*_TARGET_KEY, "request_id"),
        QUARANTINE_TABLE: quarantined_df,
    }
    return store.publish_all(tables)[LOADED_TABLE]


def parse_records(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Explode `file_text` into one row per CSV record, skipping the header.

    Valid records have their typed values in the `row` struct. Invalid records have an error code
    in `problem` and their raw text in `record`.
    """
    raw_values = {
        field.name: get("fields", index) for index, field in enumerate(schema)
    }
    typed_row = struct(
        *[
            strict_cast(raw_values[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )
    cast_failures = {
        f"bad_{name}": (value != "") & isnull(col("row")[name])
        for name, value in raw_values.items()
    }
    error_code = first_matching_label(
        {"field_count": array_size("fields") != len(schema), **cast_failures}
    )
    passthrough_columns = [name for name in files_df.columns if name != "file_text"]
    return (
        files_df.select(
            *passthrough_columns,
            posexplode(split_csv_records("file_text")).alias("record_no", "record"),
        )
        .where("record_no > 0")
        .withColumn("fields", csv_fields("record"))
        .withColumn("row", typed_row)
        .withColumn("problem", error_code)
        .withColumn("record", expr("IF(problem IS NULL, NULL, record)"))
        .drop("fields")
    )


def _flag_effective_loads(requests_df: DataFrame) -> DataFrame:
    """Return valid CSV loads, with `survives` marking those not superseded by a later Overwrite."""
    loads_df = (
        validate_requests(requests_df)
        .where(f"{ACCEPTED_CONDITION} AND extension = '.csv' AND file_text IS NOT NULL")
        .withColumn("turn", struct(*REQUEST_ORDER))
    )
    latest_overwrites_df = (
        loads_df.where(col("effective_mode") == OVERWRITE)
        .groupBy(*_TARGET_KEY)
        .agg(F.max("turn").alias("emptied_at"))
    )
    return lookup(loads_df, latest_overwrites_df, _TARGET_KEY).selectExpr(
        *_TARGET_KEY,
        "request_id",
        "emptied_at IS NULL OR turn >= emptied_at AS survives",
        "file_text",
    )
