"""Readers for the service's API response log."""

from pyspark.sql import DataFrame

from tenantlens.functions.json_text import with_parsed_json
from tenantlens.operators.latest import latest_per_key
from tenantlens.operators.rowsets import filter_by_values

RESPONSE_ORDER = ("fetched_at", "response_id")


def filter_successful_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's HTTP 200 responses."""
    return filter_by_values(responses, endpoint=endpoint, http_status=200).select(
        "resource_id", *RESPONSE_ORDER, "response_body"
    )


def parse_latest_bodies(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Parse each resource's latest successful response with `schema`: (resource_id, body).

    If that response cannot be parsed, the resource is omitted, as an older one may be stale.
    """
    successful_df = filter_successful_responses(responses, endpoint).where(
        "resource_id IS NOT NULL"
    )
    latest_df = latest_per_key(successful_df, ["resource_id"], RESPONSE_ORDER)
    parsed_df = with_parsed_json(latest_df, "body", "response_body", schema)
    return parsed_df.where("body IS NOT NULL").select("resource_id", "body")
