"""Jobs that run refreshes and report on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.lakehouse.storage import discover_tables
from tenantlens.memory.segments import stored_sizes
from tenantlens.plans.cache import RESIDENT_COLUMNS_TABLE
from tenantlens.refresh import durations, in_place, status
from tenantlens.refresh.kinds import DEFAULT_REFRESH_TYPE
from tenantlens.refresh.partitions import StoredModel
from tenantlens.semantic import warming
from tenantlens.semantic.model import open_model, open_stored_model
from tenantlens.sinks.ordinary import DirectoryTable
from tenantlens.sinks.store import TableStore
from tenantlens.sources.files import read_files
from tenantlens.sources.items import MODEL, ItemSelection
from tenantlens.sources.tenant import Tenant


def refresh_status(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Aggregate status polls into one row per refresh with its latest status and duration.

    Failed polls are counted but do not affect the status. The duration ends at the first poll
    that reports the refresh as completed, failed or cancelled.
    """
    return status.status_of(
        ItemSelection(Tenant(spark, data_dir), MODEL, model, workspace)
    )


def refresh_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refresh outcomes per model to identify failing models.

    A refresh is open until its latest status is Completed, Failed or Cancelled.
    """
    return status.summarize_reliability(Tenant(spark, data_dir)["refresh_polls"])


def refresh_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of refresh duration per day and refresh type."""
    return durations.duration_percentiles(Tenant(spark, data_dir)["refresh_polls"])


def refresh_duration_model(
    spark: SparkSession, data_dir: str, *, train_before: str = "2025-03-22"
) -> DataFrame:
    """Predict refresh durations from model size and refresh type, and return them with actuals.

    The regression is trained only on refreshes started before the UTC date `train_before`.
    """
    tenant = Tenant(spark, data_dir)
    return durations.duration_forecast(
        tenant["refresh_polls"],
        stored_sizes(tenant["column_segments"]),
        date.fromisoformat(train_before),
    )


def refresh_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: dict[str, list[str] | None] | None = None,
    refresh_type: str = DEFAULT_REFRESH_TYPE,
    model_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh a model's stored tables from their sources, and summarize their partitions.

    `scope` maps table names to lists of partitions, or to null for a whole table. If omitted,
    the whole model is refreshed.
    """
    model = open_model(spark, data_dir, model_file)
    sources = {
        name: model.partitioned(name) for name in scope or model.definition.tables
    }
    stored_model = StoredModel(TableStore(spark, output_dir), sources)
    stored_model.refresh(scope, refresh_type)
    return stored_model.summary(scope, model.definition.control_totals)


def refresh_in_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: list[dict],
    tables: list[str] | None = None,
    model_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a sequence of refreshes on a stored model, and summarize its partitions after each.

    Each step is a JSON object with optional `scope` and `refresh_type`, as in `refresh_tables`.
    `tables` lists the tables to include in the stored model and defaults to all of them.
    """
    model = open_model(spark, data_dir, model_file)
    sources = {
        name: model.partitioned(name) for name in tables or model.definition.tables
    }
    stored_model = StoredModel(TableStore(spark, output_dir), sources)
    return stored_model.refresh_in_steps(steps, model.definition.control_totals)


def refresh_lakehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    lakehouse_dir: str,
    database: str | None = None,
    scope: dict[str, list[str] | None] | None = None,
    refresh_type: str = DEFAULT_REFRESH_TYPE,
    derived_columns: dict[str, dict[str, str]] | None = None,
) -> DataFrame:
    """Refresh Parquet directories and catalog tables in place, and count rows per partition.

    Each table's source is `<table>.parquet` in `data_dir`. `scope` maps table names to
    lists of partitions, such as "1995" or "year=1995/month=01", or to null for a whole table.
    If omitted, all tables are refreshed. `derived_columns` provides per-table SQL expressions for
    columns missing from the source, usually partition columns. Nothing is written unless the whole
    request is valid.
    """

    def read_source(name: str) -> DataFrame:
        derived_exprs = (derived_columns or {}).get(name, {})
        df = read_files(spark, f"{data_dir}/{name}.parquet")
        return df.withColumns(
            {column: F.expr(expr) for column, expr in derived_exprs.items()}
        )

    tables = discover_tables(TableStore(spark, lakehouse_dir), database)
    scope = scope or dict.fromkeys(tables)
    run_refresh = in_place.prepare_refresh(tables, read_source, scope, refresh_type)
    run_refresh()
    return in_place.count_partition_rows(tables, scope)


def refresh_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    refresh_type: str = "full",
    rewarm: bool = True,
    model_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh a model's copies of the tables in `data_dir`, and restore its column cache.

    Snapshots the resident columns, evicts them, refreshes the tables in `model_dir`, and only then
    warms and returns the saved columns. If `rewarm` is false, warming is left to the
    `warm_saved_columns` job. If no columns are resident, the previous snapshot in `output_dir` is
    preserved, so an interrupted run is safe to retry.
    """
    model = open_stored_model(spark, model_dir, None, model_file)
    store = TableStore(spark, output_dir)
    tables = {
        n: DirectoryTable(spark, f"{model_dir}/{n}.parquet")
        for n in model.definition.tables
    }
    run_refresh = in_place.prepare_refresh(
        tables,
        lambda name: read_files(spark, f"{data_dir}/{name}.parquet"),
        dict.fromkeys(tables),
        refresh_type,
    )
    if (
        warming.resident_columns(model)
        or not store.table(RESIDENT_COLUMNS_TABLE).exists()
    ):
        warming.save_resident_columns(model, store, model.key)
    warming.release(model)
    run_refresh()
    if rewarm:
        return warming.restore_saved_columns(model, store, model.key)
    return warming.read_saved_columns(store, model.key)
