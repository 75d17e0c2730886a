"""Direct Lake connections, source tables and DirectQuery fallback reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, when

from tenantlens.functions.expressions import decode_codes, find_first, or_false
from tenantlens.functions.text import quoted_strings
from tenantlens.sources.catalog import listing

LAKE_MODE = "DirectLake"
CONNECTION_EXPRESSION = "DatabaseQuery"

# Descriptions of the fallback codes reported by the engine.
FALLBACK_REASONS = {
    0: "No reason for fallback",
    1: "This table is not framed",
    2: "This object is a view in the lakehouse",
    3: "The table does not exist in the lakehouse",
    4: "Transient error",
    5: "Using OLS will result in fallback to DQ",
    6: "Using RLS will result in fallback to DQ",
}


def lake_connections(catalogs: DataFrame) -> DataFrame:
    """Return whether each model uses Direct Lake and, if so, its SQL endpoint."""
    connection = find_first(
        "expression_list",
        lambda entry: entry["expression_name"] == CONNECTION_EXPRESSION,
    )
    is_direct_lake = or_false(array_contains("partition_list.storage_mode", LAKE_MODE))
    return catalogs.select(
        "model_id",
        is_direct_lake.alias("is_direct_lake"),
        when(is_direct_lake, quoted_strings(connection["expression_text"])).alias(
            "quoted"
        ),
    ).selectExpr(
        "model_id",
        "is_direct_lake",
        "get(quoted, 0) AS sql_endpoint",
        "get(quoted, 1) AS sql_endpoint_id",
    )


def lake_tables(catalogs: DataFrame) -> DataFrame:
    """Return the model table and lakehouse source table of each Direct Lake partition."""
    return (
        listing(catalogs, "partition")
        .where(col("storage_mode") == LAKE_MODE)
        .selectExpr("model_id", "table_name", "source_query AS source_table")
    )


def fallback_reasons(catalogs: DataFrame) -> DataFrame:
    """Return each table's fallback code and its description, which is null for unknown codes."""
    detail = decode_codes("fallback_reason", FALLBACK_REASONS)
    return listing(catalogs, "fallback").withColumn("reason_detail", detail)
