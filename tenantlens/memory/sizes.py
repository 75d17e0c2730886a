"""Column, table and model sizes, and column temperatures.

Segments are aggregated per column before any join, and joins are keyed by column, so a model
that holds much of the tenant's data does not cause partition skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, expr, when

from tenantlens.functions.expressions import find_first, or_zero
from tenantlens.functions.text import final_id
from tenantlens.memory.segments import (
    DATA_KIND,
    STRUCTURE_PREFIXES,
    distinct_segments,
    is_kind,
    structure_kind,
)
from tenantlens.operators.joins import lookup
from tenantlens.operators.ordering import with_row_number
from tenantlens.session import checkpoint
from tenantlens.sources.catalog import join_columns_to_tables

# The raw tables that `column_sizes` takes, in parameter order.
SIZE_INPUTS = ("model_tables", "model_columns", "storage_columns", "column_segments")


def column_dictionaries(storage_columns: DataFrame) -> DataFrame:
    """Filter to data columns, excluding indexes and row numbers. Does not deduplicate."""
    return storage_columns.where("column_type = 'BASIC_DATA' AND NOT isrownumber")


def column_sizes(
    tables: DataFrame,
    columns: DataFrame,
    storage_columns: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """Return data, dictionary and hierarchy bytes, residency and temperature per named column."""
    named_columns = join_columns_to_tables(
        columns.where("explicit_name IS NOT NULL AND column_kind != 'RowNumber'"),
        tables,
    ).selectExpr("model_id", "column_id", "table_name", "explicit_name AS column_name")
    dictionaries = column_dictionaries(storage_columns).selectExpr(
        "model_id",
        "dimension_name AS table_name",
        "attribute_name AS column_name",
        "dictionary_size",
        "dictionary_isresident AS is_resident",
        "dictionary_temperature AS temperature",
        "dictionary_last_accessed AS last_accessed",
    )
    return (
        named_columns.join(
            dictionaries.distinct(), ["model_id", "table_name", "column_name"], "left"
        )
        .join(_segment_sizes(segments), ["column_id", "model_id"], "left")
        .withColumn(
            "own", find_first("data", lambda entry: entry["table"] == col("table_name"))
        )
        .select("*", "own.data_size", "own.first_segment_size")
        .selectExpr(
            *named_columns.columns,
            "data_size",
            "first_segment_size",
            "dictionary_size",
            "nvl(hierarchy_size, 0) AS hierarchy_size",
            "nvl(data_size, 0) + nvl(dictionary_size, 0) + nvl(hierarchy_size, 0) AS total_size",
            "is_resident",
            "temperature",
            "last_accessed",
        )
    )


def resident_sizes(tables: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute each model's resident memory from the output of `column_sizes`.

    `resident_size` counts only the first data segment of each resident column, so it is a
    lower bound. `resident_size_all_segments` counts them all.
    """
    resident_columns = sizes.where("is_resident").selectExpr(
        "model_id",
        "total_size",
        "total_size - nvl(data_size, 0) + nvl(first_segment_size, 0) AS first_segment_total",
    )
    return (
        resident_columns.unionByName(
            tables.select("model_id"), allowMissingColumns=True
        )
        .groupBy("model_id")
        .agg(
            count("total_size").alias("resident_columns"),
            or_zero(F.sum("first_segment_total")).alias("resident_size"),
            or_zero(F.sum("total_size")).alias("resident_size_all_segments"),
        )
    )


def hottest_columns(storage_columns: DataFrame) -> DataFrame:
    """Rank all stored columns within each model by temperature, most heavily used first."""
    order_by = [
        desc_nulls_last("dictionary_temperature"),
        "dimension_name",
        "attribute_name",
    ]
    columns = column_dictionaries(storage_columns).drop(
        "column_type", "isrownumber", "column_encoding"
    )
    return with_row_number(
        columns.distinct(), ["model_id"], order_by, "heat_rank"
    ).selectExpr(
        "model_id",
        "heat_rank",
        "measure_group_name AS table_name",
        "attribute_name AS column_name",
        "datatype AS data_type",
        "dictionary_size",
        "dictionary_isresident AS is_resident",
        "dictionary_temperature AS temperature",
        "dictionary_last_accessed AS last_accessed",
    )


def table_breakdown(segments: DataFrame, storage_columns: DataFrame) -> DataFrame:
    """Return each table's bytes by structure kind and its share of the model's total size."""
    segment_sizes = distinct_segments(segments, "dimension_name", "used_size").select(
        "model_id", "dimension_name", structure_kind().alias("kind"), "used_size"
    )
    # Index rows add no bytes here, but are kept so that their table appears in the output.
    dictionary_expr = "IF(column_type = 'BASIC_DATA', (attribute_name, dictionary_size), NULL) AS counted"
    dictionary_sizes = (
        storage_columns.selectExpr("model_id", "dimension_name", dictionary_expr)
        .distinct()
        .selectExpr(
            "model_id", "dimension_name", "'dictionary'", "counted.dictionary_size"
        )
    )
    kinds = (DATA_KIND, "dictionary", *STRUCTURE_PREFIXES)
    sums_by_kind = [
        expr(f"nvl(sum(used_size) FILTER (WHERE kind = '{kind}'), 0) AS {kind}_size")
        for kind in kinds
    ]
    per_table = checkpoint(
        segment_sizes.union(dictionary_sizes)
        .groupBy("model_id", col("dimension_name").alias("table_name"))
        .agg(*sums_by_kind, or_zero(F.sum("used_size")).alias("total_size"))
    )
    per_model = per_table.groupBy("model_id").agg(
        F.sum("total_size").alias("model_size")
    )
    return lookup(per_table, per_model, ["model_id"]).selectExpr(
        *per_table.columns, "try_divide(total_size, model_size) AS model_share"
    )


def _segment_sizes(segments: DataFrame) -> DataFrame:
    """Aggregate segments per column id into `hierarchy_size` and a `data` array.

    `data` has one entry per table name, with the bytes of all data segments and of the first
    one. If several segments tie for first, the smallest is used.
    """
    is_data = is_kind(DATA_KIND)
    owner_id = final_id(when(is_data, col("column_id")).otherwise(col("table_id")))
    filtered_segments = segments.where(is_data | is_kind("column_hierarchy"))
    column_segments = distinct_segments(
        filtered_segments, "dimension_name", "used_size"
    ).select(
        owner_id.alias("column_id"),
        "model_id",
        is_data.alias("is_data"),
        col("dimension_name").alias("table"),
        "segment_number",
        or_zero("used_size").alias("size"),
    )
    return (
        column_segments.groupBy("column_id", "model_id", "is_data", "table")
        .agg(
            F.sum("size").alias("data_size"),
            expr("min(struct(segment_number, size)).size AS first_segment_size"),
        )
        .groupBy("column_id", "model_id")
        .agg(
            expr("sum(IF(is_data, 0, data_size)) AS hierarchy_size"),
            expr(
                "collect_list(IF(is_data, (table, data_size, first_segment_size), NULL)) data"
            ),
        )
    )
