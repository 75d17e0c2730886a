"""Extract visual metadata and custom visual usage from reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
)

from tenantlens.functions.expressions import (
    size_or_zero,
    first_matching_label,
    or_false,
)
from tenantlens.functions.json_text import flag, integer, number
from tenantlens.functions.text import unquote
from tenantlens.reports import shapes
from tenantlens.reports.documents import Reports

# Maps each slicer style to its mode literal. Any other mode is reported as "N/A".
SLICER_MODES = {"List": "'Basic'", "Dropdown": "'Dropdown'"}


def visuals(reports: Reports) -> DataFrame:
    """Return one row per visual with its type, title, position, visibility and alt text."""
    raw_type = col("visual.singleVisual.visualType")
    visual_type = coalesce(raw_type, lit("Group"))
    is_hidden = coalesce(
        flag("visual.singleVisualGroup.isHidden"),
        expr("visual.singleVisual.display.mode <=> 'hidden'"),
    )
    is_custom = or_false(array_contains("installed", visual_type))
    object_count = size_or_zero("visual.singleVisual.prototypeQuery.Select")
    slicer_mode = when(raw_type == "slicer", _visual_setting("objects.data", "mode"))
    slicer_conditions = {
        style: slicer_mode == mode for style, mode in SLICER_MODES.items()
    }
    return reports.visuals(shapes.VISUAL_APPEARANCE_SCHEMA).select(
        "report_id",
        "page_id",
        "page_name",
        "visual_id",
        title().alias("title"),
        visual_type.alias("visual_type"),
        is_hidden.alias("hidden"),
        isnull(raw_type).alias("is_group"),
        number("container.x").alias("x"),
        number("container.y").alias("y"),
        integer("container.z").alias("z"),
        number("container.width").alias("width"),
        number("container.height").alias("height"),
        integer(expr("get(visual.layouts, 0).position.tabOrder")).alias("tab_order"),
        is_custom.alias("custom_visual"),
        object_count.alias("object_count"),
        (object_count > 0).alias("data_visual"),
        expr(
            "get(visual.singleVisual.showAllRoles, 0) <=> 'Values' AS show_items_with_no_data"
        ),
        unquote(_visual_setting("vcObjects.general", "altText")).alias("alt_text"),
        first_matching_label(slicer_conditions, "N/A").alias("slicer_type"),
    )


def title() -> Column:
    """Extract the unquoted title from the `visual` column."""
    return unquote(_visual_setting("vcObjects.title", "text"))


def custom_visuals(reports: Reports) -> DataFrame:
    """List the custom visuals installed in each report and whether the report uses them."""
    return _count_custom_visual_usage(reports, col("installed")).selectExpr(
        "report_id", "custom_visual_name", "uses > 0 AS used_in_report"
    )


def custom_visual_adoption(reports: Reports) -> DataFrame:
    """Aggregate installation and usage counts per custom visual."""
    usage_df = _count_custom_visual_usage(reports, array_distinct("installed"))
    return (
        usage_df.where("custom_visual_name IS NOT NULL")
        .groupBy("custom_visual_name")
        .agg(
            count("*").alias("report_count"),
            count_distinct("workspace_id").alias("workspace_count"),
            F.sum("uses").alias("visual_count"),
            expr("count_if(uses = 0) AS unused_report_count"),
        )
    )


def _count_custom_visual_usage(reports: Reports, visual_names: Column) -> DataFrame:
    """Count the visuals of each type, returning one row per report and `visual_names` entry."""
    usage_sql = "transform(names, name -> (name, array_size(filter(types, used -> used = name))))"
    return (
        reports.installs()
        .withColumn("names", visual_names)
        .selectExpr(
            "report_id",
            "workspace_id",
            f"inline({usage_sql}) AS (custom_visual_name, uses)",
        )
    )


def _visual_setting(object_path: str, property_name: str) -> Column:
    return expr(
        f"get(visual.singleVisual.{object_path}, 0).properties.{property_name}.expr.Literal.Value"
    )
