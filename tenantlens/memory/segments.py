"""Column segments: the storage units of a model's data and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tenantlens.functions.expressions import first_matching_label, or_zero
from tenantlens.functions.text import final_id, first_parenthesized

# Storage name prefix of each auxiliary structure. All other segments hold data.
STRUCTURE_PREFIXES = {
    "column_hierarchy": "H$",
    "relationship": "R$",
    "user_hierarchy": "U$",
}
DATA_KIND = "data"

_SEGMENT_KEY = ("model_id", "table_id", "column_id", "segment_number")


def structure_kind() -> Column:
    """Classify a segment as `DATA_KIND` or a key of `STRUCTURE_PREFIXES`."""
    return first_matching_label(
        {kind: is_kind(kind) for kind in STRUCTURE_PREFIXES}, DATA_KIND
    )


def is_kind(kind: str) -> Column:
    """Build a predicate for segments of `kind` that can be pushed down to the Parquet scan."""
    if kind != DATA_KIND:
        return expr(f"startswith(table_id, '{STRUCTURE_PREFIXES[kind]}')")
    exclusions = [
        f"NOT startswith(table_id, '{prefix}')"
        for prefix in STRUCTURE_PREFIXES.values()
    ]
    return expr(" AND ".join(exclusions))


def distinct_segments(segments: DataFrame, *columns: str) -> DataFrame:
    """Select the segment key and `columns`, dropping the duplicate rows the collector emits."""
    return segments.select(*_SEGMENT_KEY, *columns).distinct()


def segment_owners(segments: DataFrame) -> DataFrame:
    """Return each storage structure with its kind, owner id and size."""
    owner_name = when(is_kind(DATA_KIND), col("column_id")).otherwise(col("table_id"))
    return (
        distinct_segments(segments, "used_size")
        .groupBy("model_id", "table_id", "column_id")
        .agg(
            structure_kind().alias("structure_kind"),
            final_id(owner_name).alias("owner_id"),
            first_parenthesized("table_id").alias("first_paren"),
            count("*").alias("segment_count"),
            or_zero(F.sum("used_size")).alias("used_size"),
        )
    )


def stored_sizes(segments: DataFrame) -> DataFrame:
    """Sum segment sizes in bytes per model: (model_id, stored_size)."""
    return (
        distinct_segments(segments, "used_size")
        .groupBy("model_id")
        .agg(or_zero(F.sum("used_size")).alias("stored_size"))
    )


def largest_columns(segments: DataFrame) -> DataFrame:
    """Return the maximum per-column segment and row counts: (model_id, max_segments, max_rows)."""
    return (
        distinct_segments(segments.where(is_kind(DATA_KIND)), "records_count")
        .groupBy("model_id", "table_id", "column_id")
        .agg(
            count("*").alias("segments"),
            or_zero(F.sum("records_count")).alias("records"),
        )
        .groupBy("model_id")
        .agg(
            F.max("segments").alias("max_segments"), F.max("records").alias("max_rows")
        )
    )
