"""Jobs that list and administer workspaces."""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators.joins import lookup
from tenantlens.operators.rowsets import filter_by_values
from tenantlens.sinks.store import TableStore
from tenantlens.sources.items import filter_workspaces
from tenantlens.sources.requests import DirectRequests, get_job_requests
from tenantlens.sources.tenant import Tenant
from tenantlens.workspaces import (
    administration,
    capacity,
    connections,
    guardrails,
    inventory,
)


def list_workspaces(
    spark: SparkSession, data_dir: str, *, workspaces: list[str] | None = None
) -> DataFrame:
    """List workspaces sorted by name. Pass `workspaces` to resolve names to IDs or IDs to names."""
    selected_workspaces = filter_workspaces(
        Tenant(spark, data_dir)["workspaces"], *(workspaces or ())
    )
    return selected_workspaces.orderBy("workspace_name", "workspace_id")


def list_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List capacities with their workspace counts, to identify idle and heavily used ones."""
    tenant = Tenant(spark, data_dir)
    return capacity.count_workspaces_per_capacity(
        tenant["capacities"], _load_placements(tenant, None)
    )


def list_items(
    spark: SparkSession,
    data_dir: str,
    *,
    workspaces: list[str] | None = None,
    item_types: list[str] | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """List reports, models, dashboards, apps and other items with their workspace's name."""
    tenant = Tenant(spark, data_dir)
    return inventory.item_listing(
        filter_by_values(
            tenant["workspace_items"], item_type=item_types, display_name=names
        ),
        filter_workspaces(tenant["workspaces"], *(workspaces or ())),
        keep_unplaced=not workspaces,
    )


def workspace_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    workspaces: list[str] | None = None,
    item_types: list[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `item_listing`, and count each workspace's items and ambiguous names by type.

    A run filtered by workspace or item type preserves the stored rows outside the filter.
    """
    items = list_items(spark, data_dir, workspaces=workspaces, item_types=item_types)
    selected_workspaces = filter_workspaces(
        Tenant(spark, data_dir)["workspaces"], *(workspaces or ())
    )
    store = TableStore(spark, output_dir)
    ids_to_replace = None
    if (workspaces or item_types) and store.table("item_listing").exists():
        existing_items = filter_by_values(
            store.table("item_listing").read(), item_type=item_types
        )
        if workspaces:
            existing_items = lookup(
                existing_items, selected_workspaces, ["workspace_id"], "left_semi"
            )
        ids_to_replace = existing_items.select("item_id").union(items.select("item_id"))
    return inventory.count_items(
        store.publish("item_listing", items, ids_to_replace), selected_workspaces
    )


def workspace_capacity(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """List the capacity SKU, region and state for all workspaces, or for the given one.

    Workspaces without a known capacity are excluded.
    """
    return capacity.list_workspace_capacities(
        _load_placements(Tenant(spark, data_dir), workspace)
    )


def sku_guardrails(
    spark: SparkSession,
    data_dir: str,
    *,
    sku: str | None = None,
    sku_header: str = guardrails.SKU_HEADER,
) -> DataFrame:
    """Parse the published guardrails page into one row per capacity SKU and limit.

    `sku_header` is the header of the page's SKU column. `limit_value` is null for empty cells and
    non-numeric values such as 'Unlimited'.
    """
    responses = Tenant(spark, data_dir)["service_responses"]
    return filter_by_values(guardrails.parse_sku_limits(responses, sku_header), sku=sku)


def workspace_guardrails(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    sku_header: str = guardrails.SKU_HEADER,
) -> DataFrame:
    """List the capacity SKU limits for all workspaces, or for the given one."""
    placements_df = _load_placements(Tenant(spark, data_dir), workspace)
    limits = sku_guardrails(spark, data_dir, sku_header=sku_header)
    return guardrails.get_workspace_limits(placements_df, limits)


def dataflow_storage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workspace's dataflow storage accounts and whether they are enabled."""
    return connections.storage_accounts(Tenant(spark, data_dir)["service_responses"])


def list_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gateways with their counts of data sources and dependent models."""
    tenant = Tenant(spark, data_dir)
    return connections.summarize_gateways(
        tenant["service_responses"], tenant["model_catalogs"]
    )


def list_gateway_datasources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each gateway's data sources with their credential types."""
    return connections.gateway_datasources(Tenant(spark, data_dir)["service_responses"])


def assign_workspace_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the requested capacity assignments to `workspace_registry`.

    Each workspace's latest request for a known capacity is applied. Capacity IDs are uppercased.
    """
    tenant = Tenant(spark, data_dir)
    return administration.assign_capacities(
        get_job_requests(tenant, "assign_capacity", requests),
        tenant["workspaces"],
        tenant["capacities"],
        TableStore(spark, output_dir),
    )


def add_workspace_users(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the requested role grants to `workspace_members`.

    Each member gets the most recently granted role. `added_at` is the time of their first grant.
    """
    tenant = Tenant(spark, data_dir)
    grants = get_job_requests(tenant, "add_user", requests)
    return administration.add_members(
        grants, tenant["workspaces"], TableStore(spark, output_dir)
    )


def _load_placements(tenant: Tenant, workspace: str | None) -> DataFrame:
    selected_workspaces = filter_workspaces(tenant["workspaces"], workspace)
    return capacity.placements(selected_workspaces, tenant["capacities"])
