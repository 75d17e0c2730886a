"""Parse the limits of each capacity SKU from the published guardrails page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    desc,
    get,
    lit,
    nullif,
    raise_error,
    replace,
    when,
)

from tenantlens.functions.html_text import first_table
from tenantlens.operators.joins import lookup
from tenantlens.sources.responses import RESPONSE_ORDER, filter_successful_responses

SKU_HEADER = "SKUs"
_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"


def parse_sku_limits(responses: DataFrame, sku_header: str = SKU_HEADER) -> DataFrame:
    """Parse the latest page into one row per SKU and limit. `C64/D1` is split into two SKUs.

    SKUs are read from the `sku_header` column. The query fails if the table has no such column.
    """
    missing_column_error = raise_error(
        f"The table of limits has no column {sku_header!r}."
    )
    sku_position = coalesce(
        nullif(array_position("header", sku_header), lit(0)), missing_column_error
    )
    latest_page = (
        filter_successful_responses(responses, "guardrails")
        .orderBy(*map(desc, RESPONSE_ORDER))
        .limit(1)
    )
    table_rows = (
        latest_page.select(first_table("response_body").alias("grid"))
        .withColumn("header", get("grid", 0))
        .selectExpr("header", "explode(slice(grid, 2, array_size(grid))) AS cells")
        .withColumn("sku_place", sku_position.cast("int") - 1)
    )
    cleaned_text = replace("limit_text", lit(","))
    return (
        table_rows.selectExpr("*", "explode(split(get(cells, sku_place), '/')) AS sku")
        .selectExpr("*", "posexplode(header) AS (place, limit_name)")
        .where("place != sku_place")
        .selectExpr("sku", "limit_name", "nullif(get(cells, place), '') AS limit_text")
        .withColumn(
            "limit_value",
            when(cleaned_text.rlike(_DECIMAL_PATTERN), cleaned_text.try_cast("double")),
        )
    )


def get_workspace_limits(placements_df: DataFrame, limits: DataFrame) -> DataFrame:
    """Join each workspace in `placements_df` to its SKU's limits from `parse_sku_limits`."""
    return lookup(placements_df, limits, ["sku"], "inner").select(
        "workspace_id", "workspace_name", *limits.columns
    )
