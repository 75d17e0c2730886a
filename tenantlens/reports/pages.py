"""Extract report pages and the interactions between their visuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, inline, isnotnull, lit

from tenantlens.functions.expressions import (
    decode_codes,
    size_or_zero,
    first_matching_label,
)
from tenantlens.functions.json_text import integer, number
from tenantlens.functions.text import unquote
from tenantlens.reports import shapes
from tenantlens.reports.documents import Reports

# The standard page formats, by size in pixels. Any other page is "Custom".
PAGE_TYPES = {
    "Tooltip": "width = 320 AND height = 240 AND display_option = 3",
    "Letter": "width = 816 AND height = 1056",
    "4:3": "width = 960 AND height = 720",
    "16:9": "width = 1280 AND height = 720",
}
# How a selection in the source visual affects the target visual, by type code.
INTERACTION_TYPES = {0: "blank", 1: "Filter", 2: "Highlight", 3: "None"}


def pages(reports: Reports) -> DataFrame:
    """List pages with their format, visibility, background, wallpaper, alignment and counts."""
    pages_with_size = reports.pages(
        shapes.PAGE_CONFIG_SCHEMA, filters="array<struct<>>"
    ).withColumns(
        {
            "width": number("page.width"),
            "height": number("page.height"),
            "display_option": number("page.displayOption"),
        }
    )
    alignment = expr(
        "get(config.objects.displayArea, 0).properties.verticalAlignment.expr.Literal.Value"
    )
    return pages_with_size.select(
        "report_id",
        "page_id",
        "page_name",
        number("config.visibility").eqNullSafe(1).alias("hidden"),
        expr("try_cast(width AS int) AS page_width"),
        expr("try_cast(height AS int) AS page_height"),
        expr("try_cast(display_option AS int) AS display_option"),
        first_matching_label(PAGE_TYPES, "Custom").alias("page_type"),
        *_fill("config.objects.background", "background"),
        *_fill("config.objects.outspace", "wallpaper"),
        coalesce(unquote(alignment), lit("Top")).alias("vertical_alignment"),
        size_or_zero("page.visualContainers").alias("visual_count"),
        size_or_zero("filters").alias("page_filter_count"),
    )


def interactions(reports: Reports) -> DataFrame:
    """List how the visuals on each page cross-filter or highlight one another."""
    return (
        reports.pages(shapes.PAGE_CONFIG_SCHEMA)
        .select("report_id", "page_id", "page_name", inline("config.relationships"))
        .withColumnsRenamed(
            {"source": "source_visual_id", "target": "target_visual_id"}
        )
        .withColumn("type_id", integer("type"))
        .withColumn("interaction_type", decode_codes("type_id", INTERACTION_TYPES))
        .drop("type")
    )


def _fill(area_path: str, alias: str) -> tuple[Column, Column]:
    """Return an area's fill value and type. Precedence is custom color, theme color, then image."""
    properties = f"get({area_path}, 0).properties"
    color = f"{properties}.color.solid.color.expr"
    fills = {
        "Custom Color": expr(f"{color}.Literal.Value"),
        "Standard Color": number(expr(f"{color}.ThemeDataColor.ColorId"), "string"),
        "Image": expr(
            f"{properties}.image.image.url.expr.ResourcePackageItem.ItemName"
        ),
    }
    fill_type = first_matching_label(
        {label: isnotnull(fill) for label, fill in fills.items()}
    )
    return coalesce(*fills.values()).alias(alias), fill_type.alias(f"{alias}_type")
