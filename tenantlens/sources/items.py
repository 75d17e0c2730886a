"""Filter workspace items by name and resolve names to ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tenantlens.operators.joins import lookup
from tenantlens.operators.rowsets import filter_by_values
from tenantlens.sources.tenant import Tenant

REPORT = "Report"
MODEL = "SemanticModel"
LAKEHOUSE = "Lakehouse"


def filter_workspaces(workspaces: DataFrame, *names_or_ids: str | None) -> DataFrame:
    """Return the workspaces matching the given names or ids, or all if none are given."""
    identifiers = [value for value in names_or_ids if value is not None]
    if not identifiers:
        return workspaces
    return workspaces.where(
        col("workspace_name").isin(identifiers) | col("workspace_id").isin(identifiers)
    )


def resolve_workspace_id(tenant: Tenant, name_or_id: str) -> str:
    """Resolve a workspace name or id to its id. Raise ValueError unless exactly one matches."""
    matches = filter_workspaces(tenant["workspaces"], name_or_id).take(2)
    if len(matches) != 1:
        raise ValueError(f"{name_or_id!r} does not identify exactly one workspace.")
    return matches[0].workspace_id


class ItemSelection:
    """The items of one type that a job processes, optionally filtered by name and/or workspace.

    Raises ValueError if the name or workspace filter matches no items. `among`, a single-column
    DataFrame of item ids, filters the items further and may leave the selection empty.
    """

    def __init__(
        self,
        tenant: Tenant,
        item_type: str,
        name: str | None = None,
        workspace: str | None = None,
        among: DataFrame | None = None,
    ):
        self.tenant = tenant
        has_name_or_workspace = name is not None or workspace is not None
        self._is_everything = not has_name_or_workspace and among is None
        self.items = filter_by_values(
            tenant["workspace_items"], item_type=item_type, display_name=name
        )
        if workspace is not None:
            workspaces = filter_workspaces(tenant["workspaces"], workspace)
            self.items = lookup(self.items, workspaces, ["workspace_id"], "left_semi")
        if has_name_or_workspace and self.items.isEmpty():
            raise ValueError(
                f"No {item_type} item matches name={name!r}, workspace={workspace!r}."
            )
        if among is not None:
            self.items = self.items.join(among.toDF("item_id"), "item_id", "left_semi")

    def __getitem__(self, table: str) -> DataFrame:
        """Return a raw table filtered to the selected models on its `model_id` column."""
        return self.rows(table, "model_id")

    def ids(self, column: str) -> DataFrame | None:
        """Return the selected item ids aliased as `column`, or None if no filter is set."""
        return (
            None
            if self._is_everything
            else self.items.select(col("item_id").alias(column))
        )

    def rows(self, table: str, id_column: str) -> DataFrame:
        """Return a raw table filtered to the selected items."""
        return self.narrow(self.tenant[table], id_column)

    def narrow(self, df: DataFrame, id_column: str) -> DataFrame:
        """Filter `df` to the selected items.

        If no filter is set, all rows are kept, even for items missing from `workspace_items`.
        """
        ids = self.ids(id_column)
        if ids is None:
            return df
        return lookup(df, ids, [id_column], "left_semi").select(*df.columns)


def with_workspace_id(
    df: DataFrame, workspaces: DataFrame, identifier_column: str, name: str
) -> DataFrame:
    """Add column `name` with the workspace id resolved from `identifier_column`.

    An id match takes precedence over a name match. Duplicate names resolve to the lowest id.
    """
    workspace_lookup = (
        workspaces.selectExpr(
            "workspace_id", "posexplode(array(workspace_id, workspace_name))"
        )
        .groupBy(col("col").alias(identifier_column))
        .agg(F.min(struct("pos", "workspace_id"))["workspace_id"].alias(name))
    )
    return lookup(df, workspace_lookup, [identifier_column])


def build_name_index(items: DataFrame, item_type: str) -> DataFrame:
    """Return the lowest `item_id` and the `match_count` per workspace and display name."""
    return (
        filter_by_values(items, item_type=item_type)
        .groupBy("workspace_id", "display_name")
        .agg(F.min("item_id").alias("item_id"), count("*").alias("match_count"))
    )


def with_model_id(
    requests: DataFrame, items: DataFrame, workspace_id_column: str = "workspace_id"
) -> DataFrame:
    """Add `model_id` by looking up `model_name` in each row's workspace; null if unmatched."""
    return _resolve_item_id(
        requests,
        build_name_index(items, MODEL),
        [workspace_id_column, "model_name"],
        "model_id",
    )


def with_report_id(
    requests: DataFrame, items: DataFrame, workspace_id_column: str = "workspace_id"
) -> DataFrame:
    """Add `report_id` by looking up `report_name` in each row's workspace; null if unmatched."""
    return _resolve_item_id(
        requests,
        build_name_index(items, REPORT),
        [workspace_id_column, "report_name"],
        "report_id",
    )


def _resolve_item_id(
    requests: DataFrame, index: DataFrame, keys: list[str], id_column: str
) -> DataFrame:
    return lookup(requests, index.drop("match_count").toDF(*keys, id_column), keys)
