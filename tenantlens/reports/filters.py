"""Extract report-, page- and visual-level filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from tenantlens.functions.expressions import or_false
from tenantlens.functions.json_text import flag
from tenantlens.reports import shapes
from tenantlens.reports.documents import Reports
from tenantlens.reports.fields import filter_field_sql
from tenantlens.reports.visuals import title


def report_filters(reports: Reports) -> DataFrame:
    """List report-level filters."""
    return _explode_filters(reports.whole(filters=shapes.FILTERS_SCHEMA), "report_id")


def page_filters(reports: Reports) -> DataFrame:
    """List page-level filters."""
    return _explode_filters(
        reports.pages(filters=shapes.FILTERS_SCHEMA),
        "report_id",
        "page_id",
        "page_name",
    )


def visual_filters(reports: Reports) -> DataFrame:
    """List visual-level filters with each visual's title."""
    visuals = reports.visuals(
        shapes.VISUAL_APPEARANCE_SCHEMA, filters=shapes.FILTERS_SCHEMA
    )
    parent_columns = ("report_id", "page_id", "page_name", "visual_id", "visual_title")
    return _explode_filters(
        visuals.withColumn("visual_title", title()), *parent_columns
    )


def _explode_filters(df: DataFrame, *parent_columns: str) -> DataFrame:
    """Return one row per filter with its target field, which is null for non-field expressions."""
    return (
        df.select(*parent_columns, inline("filters"))
        .withColumn("field", expr(filter_field_sql("expression")))
        .select(
            *parent_columns,
            col("name").alias("filter_name"),
            col("type").alias("filter_type"),
            "field.object_name",
            "field.object_type",
            col("field.origin.Entity").alias("table_name"),
            or_false(flag("isHiddenInViewMode")).alias("hidden"),
            or_false(flag("isLockedInViewMode")).alias("locked"),
        )
    )
