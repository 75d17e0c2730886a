"""Report definition jobs. Unless stated otherwise, they read each report's latest definition."""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.plans.rebind import resolve_rebinds
from tenantlens.reports import (
    bindings,
    changes,
    contents,
    export,
    fields,
    filters,
    pages,
    visuals,
)
from tenantlens.reports.documents import Reports, parse_latest_reports
from tenantlens.sinks.store import TableStore
from tenantlens.sources.definitions import REPORT_FILE, get_item_backups
from tenantlens.sources.items import REPORT, ItemSelection
from tenantlens.sources.requests import DirectRequests, get_job_requests
from tenantlens.sources.tenant import Tenant


def export_report_objects(
    spark: SparkSession,
    data_dir: str,
    *,
    report: str | None = None,
    workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all reports, or those with the given name, to the inventory tables.

    Unparseable definitions and embedded JSON are recorded in the `parse_errors` table. Return the
    number of rows written per report and table.
    """
    tenant = Tenant(spark, data_dir)
    selection = ItemSelection(tenant, REPORT, report, workspace)
    return export.export_inventory(
        parse_latest_reports(selection.rows("item_definitions", "item_id")),
        tenant["workspace_items"],
        TableStore(spark, output_dir),
        only=selection.ids("report_id"),
    )


def get_report_json(
    spark: SparkSession,
    data_dir: str,
    *,
    report: str | None = None,
    workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Back up reports as decoded JSON in `report_backups`, flagging missing and unreadable ones."""
    selection = ItemSelection(Tenant(spark, data_dir), REPORT, report, workspace)
    definitions = selection.rows("item_definitions", "item_id")
    backups = get_item_backups(
        selection.items, definitions, REPORT_FILE
    ).withColumnsRenamed(
        {"item_id": "report_id", "display_name": "report_name", "text": "report_json"}
    )
    return TableStore(spark, output_dir).publish(
        "report_backups", backups, selection.ids("report_id")
    )


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's pages, custom visuals, themes, images and filters.

    Return one row per parseable report. Counts include duplicates; unparseable lists count as 0.
    """
    return contents.summary(
        _load_reports(spark, data_dir), Tenant(spark, data_dir)["workspace_items"]
    )


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages with their format, visibility, background and counts.

    `visual_count` includes unparseable containers, so it can exceed the page's row count in
    `report_visuals`.
    """
    return pages.pages(_load_reports(spark, data_dir))


def report_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the interactions between visuals on each page.

    Return one row per interaction in the page config. Unknown type codes have no label.
    """
    return pages.interactions(_load_reports(spark, data_dir))


def report_visuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List visuals with their type, title, position and accessibility settings.

    A container without a visual type is a 'Group'. Containers with an unparseable config are
    excluded and appear in `report_parse_errors`.
    """
    return visuals.visuals(_load_reports(spark, data_dir))


def report_custom_visuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's custom visuals, so that unused ones can be removed."""
    return visuals.custom_visuals(_load_reports(spark, data_dir))


def custom_visual_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare where each custom visual is installed with where it is used.

    Usage is counted only in reports that have the visual installed.
    """
    return visuals.custom_visual_adoption(_load_reports(spark, data_dir))


def report_visual_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model fields that each visual shows, and in which role.

    A field assigned to multiple roles gets one row per role. A field with no exact match in any
    role, such as an aggregated column, gets a single row with a null location.
    """
    return fields.visual_objects(_load_reports(spark, data_dir))


def report_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List report-level filters and their target fields."""
    return filters.report_filters(_load_reports(spark, data_dir))


def report_page_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List page-level filters and their target fields."""
    return filters.page_filters(_load_reports(spark, data_dir))


def report_visual_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List visual-level filters and their target fields."""
    return filters.visual_filters(_load_reports(spark, data_dir))


def report_bookmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visuals that each bookmark shows or hides."""
    return contents.bookmarks(_load_reports(spark, data_dir))


def report_themes_and_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the theme and image files packaged with each report."""
    return contents.list_resources(_load_reports(spark, data_dir))


def report_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the definitions, configs and filter lists that fail to parse.

    `scope` is 'definition' for a whole file, otherwise the level and field, such as 'page_config'.
    Positions are zero-based.
    """
    return contents.parse_errors(_load_reports(spark, data_dir))


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visuals added, removed, edited or moved across all fetches of each report.

    Visuals are keyed by page and name. A visual is 'edited' if its config or filters changed, and
    'moved' if only its position or size changed.
    """
    return changes.visual_changes(Tenant(spark, data_dir)["item_definitions"])


def merge_report_bindings(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge rebind requests into `report_registry`, keeping the latest for each report."""
    tenant = Tenant(spark, data_dir)
    items = tenant["workspace_items"]
    rebinds = resolve_rebinds(
        get_job_requests(tenant, "rebind_report", requests), items
    )
    return bindings.merge_bindings(rebinds, items, TableStore(spark, output_dir))


def _load_reports(spark: SparkSession, data_dir: str) -> Reports:
    return Reports(parse_latest_reports(Tenant(spark, data_dir)["item_definitions"]))
