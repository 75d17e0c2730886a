"""Streaming jobs that process a raw table as its files arrive.

Each reads the table's folder under `data_dir`, or `arrivals_dir`, in micro-batches of at most
`files_per_batch` files. It stops after processing all available files, unless `every_seconds`
is set. Given the same `output_dir`, the next run resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.plans.cache import RESIDENT_COLUMNS_TABLE, resident_columns
from tenantlens.sinks.store import TableStore
from tenantlens.sources.items import MODEL, ItemSelection
from tenantlens.sources.tenant import Tenant
from tenantlens.streaming import refresh_status, report_pages, rewarming, warm_ups
from tenantlens.streaming.arrivals import FileStreamSource


def refresh_status_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest status of every refresh in `live_refresh_status`."""
    folder = arrivals_dir or Tenant(spark, data_dir).path("refresh_polls")
    store = TableStore(spark, output_dir)
    refresh_status.track_status(
        FileStreamSource(folder, files_per_batch, every_seconds), store
    )
    return refresh_status.current_status(store)


def report_export_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the pages of each report's latest readable definition in `live_report_pages`."""
    folder = arrivals_dir or Tenant(spark, data_dir).path("item_definitions")
    store = TableStore(spark, output_dir)
    report_pages.track_pages(
        FileStreamSource(folder, files_per_batch, every_seconds), store
    )
    return report_pages.current_pages(store)


def warm_after_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    use_saved: bool = False,
    arrivals_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Add a model's warm-up queries to `refresh_warm_up_outbox` after each completed refresh.

    The queries cover the currently resident columns or, with `use_saved`, those that
    `warm_resident_columns` saved in the same `output_dir`.
    """
    tenant = Tenant(spark, data_dir)
    store = TableStore(spark, output_dir)
    if use_saved:
        resident_df = store.table(RESIDENT_COLUMNS_TABLE).read()
    else:
        resident_df = resident_columns(tenant["storage_columns"])
    folder = arrivals_dir or tenant.path("refresh_polls")
    warm_ups.issue_warm_ups(
        FileStreamSource(folder, files_per_batch, every_seconds), resident_df, store
    )
    return warm_ups.issued_warm_ups(store)


def refresh_and_rewarm(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
    start_over: bool = False,
    arrivals_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save each model's resident columns, request its refresh, and warm them when it completes.

    API calls are written to `rewarm_refresh_outbox` and `rewarm_query_outbox`. Later runs reuse
    the saved columns, unless `start_over` begins a new cycle for the selected models. The result
    lists each saved column with its `outcome`: 'rewarmed', 'failed' or 'waiting'.
    """
    tenant = Tenant(spark, data_dir)
    store = TableStore(spark, output_dir)
    models = ItemSelection(tenant, MODEL, model, workspace)
    rewarming.save_columns_and_request_refreshes(models, store, start_over)
    folder = arrivals_dir or tenant.path("refresh_polls")
    rewarming.warm_up_after_refresh(
        FileStreamSource(folder, files_per_batch, every_seconds), store
    )
    return models.narrow(rewarming.outcomes(store), "model_id")
