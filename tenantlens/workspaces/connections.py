"""Parse storage accounts and gateways from the latest service responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, posexplode, posexplode_outer

from tenantlens.functions.expressions import size_or_zero, or_false
from tenantlens.functions.json_text import flag
from tenantlens.sources.catalog import listing
from tenantlens.sources.responses import parse_latest_bodies

_ACCOUNTS_SCHEMA = (
    "struct<value: array<struct<id: string, name: string, isEnabled: variant>>>"
)
_DATASOURCES_SCHEMA = "struct<value: array<struct<id: string, credentialType: string>>>"


def storage_accounts(responses: DataFrame) -> DataFrame:
    """Return the dataflow storage accounts visible to each workspace."""
    return (
        parse_latest_bodies(responses, "storage_accounts", _ACCOUNTS_SCHEMA)
        .selectExpr("resource_id AS workspace_id", "inline(body.value)")
        .withColumnsRenamed(
            {"id": "account_id", "name": "account_name", "isEnabled": "enabled"}
        )
        .withColumn("enabled", or_false(flag("enabled")))
    )


def gateway_datasources(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return each gateway's data sources as (gateway_id, position, datasource_id, credential_type).

    With `keep_empty`, a gateway without data sources gets one row with the other columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return (
        parse_latest_bodies(responses, "gateway_datasources", _DATASOURCES_SCHEMA)
        .select("resource_id", explode("body.value").alias("position", "entry"))
        .selectExpr(
            "resource_id AS gateway_id",
            "position",
            "entry.id AS datasource_id",
            "entry.credentialType AS credential_type",
        )
    )


def summarize_gateways(responses: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Count data sources and models for each gateway found in the responses or model catalogs.

    `datasource_count` is null for a gateway without a parseable response.
    """
    datasource_counts = parse_latest_bodies(
        responses, "gateway_datasources", _DATASOURCES_SCHEMA
    ).select(
        col("resource_id").alias("gateway_id"),
        size_or_zero("body.value").alias("datasources"),
    )
    model_gateways = (
        listing(catalogs, "datasource").select("gateway_id", "model_id").dropna()
    )
    return (
        datasource_counts.unionByName(model_gateways, allowMissingColumns=True)
        .groupBy("gateway_id")
        .agg(
            F.max("datasources").alias("datasource_count"),
            count_distinct("model_id").alias("model_count"),
        )
    )
