"""Maintain the registries of workspace capacity assignments and workspace members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, max_by, struct, upper

from tenantlens.operators.joins import lookup
from tenantlens.sinks.store import TableStore
from tenantlens.sinks.tables import KeyedTable
from tenantlens.sources.requests import REQUEST_ORDER, with_null_request_stamp

WORKSPACE_REGISTRY = "workspace_registry"
MEMBERS_TABLE = "workspace_members"


def assign_capacities(
    requests: DataFrame, workspaces: DataFrame, capacities: DataFrame, store: TableStore
) -> DataFrame:
    """Update the stored registry with each workspace's latest request for a known capacity."""
    capacity_ids_by_name = capacities.groupBy("capacity_name").agg(
        F.min(upper("capacity_id")).alias("capacity_id")
    )
    updates = lookup(requests, capacity_ids_by_name, ["capacity_name"], "inner").drop(
        "capacity_name"
    )
    snapshot = workspaces.selectExpr(
        "workspace_id",
        "upper(capacity_id) AS previous_capacity_id",
        "upper(capacity_id) AS capacity_id",
    )
    return store.merge_registry(
        WORKSPACE_REGISTRY,
        with_null_request_stamp(snapshot),
        updates,
        ["workspace_id"],
        REQUEST_ORDER,
    ).drop("requested_at")


def add_members(
    requests: DataFrame, workspaces: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert role grants into the members table. Email addresses are case-insensitive."""
    valid_requests = requests.dropna(subset=["user_email", "role_name"])
    grants = lookup(
        valid_requests, workspaces, ["workspace_id"], "left_semi"
    ).withColumns({"user_email": lower("user_email"), "added_at": col("requested_at")})
    _members(store).upsert(grants)
    return current_members(store)


def current_members(store: TableStore) -> DataFrame:
    """Return each workspace's members with their role and the request that granted it."""
    return _members(store).read().drop("requested_at")


def _members(store: TableStore) -> KeyedTable:
    schema = """workspace_id string, user_email string, role_name string, requested_at timestamp,
        request_id bigint, added_at timestamp"""
    return KeyedTable(store.spark, store.path(MEMBERS_TABLE), _merge_grants, schema)


def _merge_grants(grants: DataFrame) -> DataFrame:
    """Return one row per workspace member, with the latest role and the earliest `added_at`."""
    latest_grant = max_by(struct("role_name", *REQUEST_ORDER), struct(*REQUEST_ORDER))
    return (
        grants.groupBy("workspace_id", "user_email")
        .agg(latest_grant.alias("last"), F.min("added_at").alias("added_at"))
        .select("workspace_id", "user_email", "last.*", "added_at")
    )
