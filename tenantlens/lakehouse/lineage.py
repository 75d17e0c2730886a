"""Lineage from Direct Lake model tables to their source lakehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lower

from tenantlens.functions.expressions import first_matching_label
from tenantlens.lakehouse.listing import parse_endpoints, parse_table_listings
from tenantlens.models.lake import lake_connections, lake_tables
from tenantlens.operators.joins import flag_exists, lookup

# Reasons a model table's source cannot be resolved, in evaluation order.
_UNRESOLVED_CONDITIONS = {
    "no_endpoint": "endpoint_key IS NULL",
    "no_lakehouse": "lakehouse_id IS NULL",
    "no_listing": "NOT has_listing",
    "missing_table": "matches IS NULL",
}


def table_lineage(catalogs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Resolve each Direct Lake partition to its lakehouse and table location.

    `status` gives the reason if resolution fails. Endpoint IDs and table names are matched
    case-insensitively.
    """
    endpoint_key = lower("sql_endpoint_id").alias("endpoint_key")
    listings_df = parse_table_listings(responses_df)
    lakehouses_df = (
        parse_endpoints(responses_df)
        .groupBy(endpoint_key)
        .agg(F.min("lakehouse_id").alias("lakehouse_id"))
    )
    models_df = lookup(
        lake_connections(catalogs_df).select("model_id", endpoint_key),
        flag_exists(lakehouses_df, listings_df, ["lakehouse_id"], "has_listing"),
        ["endpoint_key"],
    )
    source_tables_df = (
        listings_df.select("lakehouse_id", inline("tables"))
        .groupBy("lakehouse_id", lower("name").alias("table_key"))
        .agg(count("*").alias("matches"), F.min("location").alias("table_location"))
    )
    partitions_df = lake_tables(catalogs_df).withColumn(
        "table_key", lower("source_table")
    )
    with_lakehouse_df = lookup(partitions_df, models_df, ["model_id"])
    return lookup(
        with_lakehouse_df, source_tables_df, ["lakehouse_id", "table_key"]
    ).select(
        "model_id",
        "table_name",
        "source_table",
        "lakehouse_id",
        first_matching_label(_UNRESOLVED_CONDITIONS, "ok").alias("status"),
        "table_location",
    )
