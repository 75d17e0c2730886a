"""Report-level listings: counts, packaged resources, bookmarks and parse errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, map_from_arrays, when

from tenantlens.functions.expressions import size_or_zero, flat_map
from tenantlens.functions.json_text import number
from tenantlens.reports import shapes
from tenantlens.reports.documents import Reports

# Resource package type codes.
PACKAGE_TYPES = {"image": 1, "theme": 2}


def summary(reports: Reports, items: DataFrame) -> DataFrame:
    """Return each parseable report's name and its page, resource and filter counts."""
    counts = reports.whole(filters="array<struct<>>").select(
        "report_id",
        size_or_zero("report.sections").alias("page_count"),
        size_or_zero("report.publicCustomVisuals").alias("custom_visual_count"),
        size_or_zero(_package_items("theme")).alias("theme_count"),
        size_or_zero(_package_items("image")).alias("image_count"),
        size_or_zero("filters").alias("report_filter_count"),
    )
    names = items.selectExpr("item_id AS report_id", "display_name AS report_name")
    return names.join(counts, "report_id", "right")


def list_resources(reports: Reports) -> DataFrame:
    """List the theme files and images packaged with each report."""
    files_by_kind = map_from_arrays(
        lit(list(PACKAGE_TYPES)), array(*map(_package_items, PACKAGE_TYPES))
    )
    resources = reports.whole().select(
        "report_id", explode(files_by_kind).alias("resource_kind", "files")
    )
    return resources.selectExpr(
        "report_id", "resource_kind", "inline(files) AS (resource_name, resource_path)"
    )


def bookmarks(reports: Reports) -> DataFrame:
    """List the visuals that each bookmark captures and whether it hides them.

    `page_id` is the page the bookmark opens; `section_id` is the page the visual is on.
    """
    bookmarks_sql = """transform(saved, bookmark -> struct(
        bookmark.name AS bookmark_id,
        bookmark.displayName AS bookmark_name,
        bookmark.explorationState.activeSection AS page_id,
        get(filter(pages, page -> page.name = bookmark.explorationState.activeSection), 0)
            .displayName AS page_name,
        bookmark.explorationState.sections AS sections))"""
    return (
        reports.whole(shapes.REPORT_CONFIG_SCHEMA)
        .selectExpr(
            "report_id", "report.sections AS pages", "config.bookmarks AS saved"
        )
        .selectExpr("report_id", f"inline({bookmarks_sql})")
        .selectExpr("* EXCEPT (sections)", "explode(sections) AS (section_id, section)")
        .selectExpr(
            "* EXCEPT (section)",
            "explode(section.visualContainers) AS (visual_id, state)",
        )
        .selectExpr(
            "* EXCEPT (state)",
            "state.singleVisual.display.mode <=> 'hidden' AS visual_hidden",
        )
    )


def parse_errors(reports: Reports) -> DataFrame:
    """Return the location of each definition or embedded JSON string that fails to parse."""
    scopes = array(
        expr("IF(readable, NULL, 'definition')"),
        expr("IF(bad_config, level || '_config', NULL)"),
        expr("IF(bad_filters, level || '_filters', NULL)"),
    )
    return (
        reports.damage()
        .select(
            "report_id",
            explode(scopes).alias("scope"),
            "page_pos",
            "visual_pos",
            "page_id",
        )
        .where("scope IS NOT NULL")
    )


def _package_items(kind: str) -> Column:
    """Return the items from all resource packages of the given kind."""
    return flat_map(
        "report.resourcePackages.resourcePackage",
        lambda package: when(
            number(package["type"]) == PACKAGE_TYPES[kind], package["items"]
        ),
    )
