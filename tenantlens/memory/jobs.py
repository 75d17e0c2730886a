"""Jobs that measure the storage and memory usage of semantic models."""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.memory import capacity, segments, sizes, system_views
from tenantlens.models.lake import lake_connections
from tenantlens.operators.rowsets import run_sql
from tenantlens.sources.items import MODEL, ItemSelection
from tenantlens.sources.tenant import Tenant
from tenantlens.workspaces.capacity import placements
from tenantlens.workspaces.guardrails import (
    SKU_HEADER,
    parse_sku_limits,
    get_workspace_limits,
)


def column_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None
) -> DataFrame:
    """Report each column's data, dictionary and hierarchy bytes, and whether it is in memory."""
    return sizes.column_sizes(*_size_inputs(Tenant(spark, data_dir), model, workspace))


def resident_model_size(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None
) -> DataFrame:
    """Compute the current resident memory of each model, optionally filtered by name.

    Sizes are in bytes. `resident_size` counts one data segment per resident column, and
    `resident_size_all_segments` counts all of them.
    """
    return _load_resident_sizes(
        Tenant(spark, data_dir).check(*sizes.SIZE_INPUTS), model, workspace
    )


def hottest_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None
) -> DataFrame:
    """Rank each model's columns by usage, to show which ones are worth keeping in memory.

    Every stored column is listed. Null temperatures sort last, and ties are broken by name.
    """
    models = ItemSelection(Tenant(spark, data_dir), MODEL, model, workspace)
    return sizes.hottest_columns(models["storage_columns"])


def table_storage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each table's size by structure kind and report its share of the model's size."""
    tenant = Tenant(spark, data_dir)
    return sizes.table_breakdown(tenant["column_segments"], tenant["storage_columns"])


def segment_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse storage names into the structure kind and the object that owns the structure."""
    return segments.segment_owners(Tenant(spark, data_dir)["column_segments"])


def capacity_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model memory per capacity and identify the largest model on each."""
    tenant = Tenant(spark, data_dir)
    capacities = tenant["capacities"]
    workspace_placements = placements(tenant["workspaces"], capacities)
    return capacity.capacity_memory(
        capacities,
        workspace_placements,
        tenant["workspace_items"],
        _load_resident_sizes(tenant),
    )


def guardrail_breaches(
    spark: SparkSession, data_dir: str, *, sku_header: str = SKU_HEADER
) -> DataFrame:
    """Check Direct Lake models against the row, row group and memory limits of their capacity.

    `observed` is in the same unit as the limit. A non-numeric limit is never exceeded.
    """
    tenant = Tenant(spark, data_dir)
    workspace_placements = placements(tenant["workspaces"], tenant["capacities"])
    return capacity.guardrail_breaches(
        lake_connections(tenant["model_catalogs"])
        .where("is_direct_lake")
        .select("model_id"),
        tenant["workspace_items"],
        get_workspace_limits(
            workspace_placements,
            parse_sku_limits(tenant["service_responses"], sku_header),
        ),
        segments.largest_columns(tenant["column_segments"]),
        _load_resident_sizes(tenant),
    )


def query_system_views(
    spark: SparkSession, data_dir: str, *, query: str = "SELECT * FROM {sessions}"
) -> DataFrame:
    """Run Spark SQL over the system views of all models.

    Reference views in braces: {sessions}, {table}, {column}, {storage_columns}, {column_segments}
    or any catalog listing, such as {fallback}. The default query lists the open sessions.
    """
    return run_sql(spark, query, system_views.system_views(Tenant(spark, data_dir)))


def _size_inputs(
    tenant: Tenant, model: str | None, workspace: str | None
) -> list[DataFrame]:
    models = ItemSelection(tenant, MODEL, model, workspace)
    return [models[table] for table in sizes.SIZE_INPUTS]


def _load_resident_sizes(
    tenant: Tenant, model: str | None = None, workspace: str | None = None
) -> DataFrame:
    tables, *other_inputs = _size_inputs(tenant, model, workspace)
    return sizes.resident_sizes(tables, sizes.column_sizes(tables, *other_inputs))
