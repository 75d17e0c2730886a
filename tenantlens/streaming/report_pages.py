"""Maintain the page inventory of all reports from a stream of definitions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, transform

from tenantlens.functions.expressions import size_or_zero
from tenantlens.operators.latest import latest_per_key
from tenantlens.reports.documents import parse_reports
from tenantlens.sinks.store import TableStore
from tenantlens.sinks.tables import KeyedTable, Table
from tenantlens.sources.definitions import REPORT_FILE, get_file_fetches
from tenantlens.streaming.arrivals import FileStreamSource

PAGE_TABLE = "live_report_pages"
QUARANTINE = "unreadable_fetches"

_FETCH_SCHEMA = "report_id string, fetched_at timestamp"
_PAGES_SCHEMA = (
    "pages array<struct<page_id string, page_name string, visual_count int>>"
)


def track_pages(source: FileStreamSource, store: TableStore) -> None:
    """Upsert a report's pages from each newer readable fetch, and quarantine unreadable ones."""
    fetches = get_file_fetches(
        source.read(store.spark, "item_definitions"), REPORT_FILE
    )
    pages = transform(
        "report.sections",
        lambda page: struct(
            page["name"].alias("page_id"),
            page["displayName"].alias("page_name"),
            size_or_zero(page["visualContainers"]).alias("visual_count"),
        ),
    )
    # Extract page lists in the scan stage so that payloads are never shuffled.
    versions = parse_reports(fetches).select(
        "report_id",
        "fetched_at",
        pages.alias("pages"),
        expr("report IS NOT NULL AS readable"),
    )
    writer = versions.writeStream.foreachBatch(
        lambda batch_df, _: _upsert_versions(batch_df, store)
    )
    source.run(writer, store, PAGE_TABLE)


def current_pages(store: TableStore) -> DataFrame:
    """Return the pages of each report's latest readable fetch."""
    return (
        _page_table(store)
        .read()
        .selectExpr("report_id", "fetched_at", "posexplode(pages) AS (page_pos, page)")
        .select("report_id", "page_pos", "fetched_at", "page.*")
    )


def _page_table(store: TableStore) -> KeyedTable:
    """Return the page table. With one row per report, even an empty version replaces all pages."""
    deduplicate = partial(latest_per_key, keys=["report_id"], order=["fetched_at"])
    return KeyedTable(
        store.spark,
        store.path(PAGE_TABLE),
        deduplicate,
        f"{_FETCH_SCHEMA}, {_PAGES_SCHEMA}",
    )


def _upsert_versions(versions: DataFrame, store: TableStore) -> None:
    quarantine = Table(store.spark, store.path(QUARANTINE), _FETCH_SCHEMA)
    versions.persist()
    try:
        _page_table(store).upsert(versions.where("readable").drop("readable"))
        unreadable_df = versions.where("NOT readable").select("report_id", "fetched_at")
        quarantine.append(quarantine.unseen(unreadable_df))
        quarantine.consolidate()
    finally:
        versions.unpersist()
