"""Export the full report inventory in a single run."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tenantlens.operators.rowsets import row_counts
from tenantlens.reports import contents, fields, filters, pages, visuals
from tenantlens.reports.documents import Reports, StagedReports
from tenantlens.scratch import Scratch
from tenantlens.session import run_concurrently
from tenantlens.sinks.store import TableStore


def inventory_listings(items: DataFrame) -> dict[str, Callable[[Reports], DataFrame]]:
    """Return builder functions for the twelve inventory tables and the quarantine table.

    Expensive tables come first so that cheap ones can use idle capacity at the end of a run.
    """
    return {
        "visual_objects": fields.visual_objects,
        "visuals": visuals.visuals,
        "parse_errors": contents.parse_errors,
        "visual_filters": filters.visual_filters,
        "custom_visuals": visuals.custom_visuals,
        "pages": pages.pages,
        "page_filters": filters.page_filters,
        "interactions": pages.interactions,
        "summary": lambda reports: contents.summary(reports, items),
        "filters": filters.report_filters,
        "bookmarks": contents.bookmarks,
        "themes": lambda reports: contents.list_resources(reports).where(
            "resource_kind = 'theme'"
        ),
        "images": lambda reports: contents.list_resources(reports).where(
            "resource_kind = 'image'"
        ),
    }


def export_inventory(
    reports: DataFrame,
    items: DataFrame,
    store: TableStore,
    only: DataFrame | None = None,
) -> DataFrame:
    """Write all inventory tables and return their stored row counts per report.

    JSON is parsed once into a staging table, from which each listing reads the columns it needs.
    Each output table is fully overwritten, so an interrupted export can be completed by rerunning
    it. If `only` is given, only rows for those report IDs are written and all others are preserved.
    """
    listings = inventory_listings(items)
    with Scratch(store.spark) as scratch:
        staged = StagedReports(reports, scratch)
        published = run_concurrently(
            store.spark,
            lambda name: store.publish(name, listings[name](staged), only),
            listings,
        )
    # Every report is in `summary` or in `parse_errors`, so none is missing from the counts.
    counts = row_counts(dict(zip(listings, published, strict=True)), "report_id")
    return counts.unpivot("report_id", list(listings), "output_name", "row_count")
