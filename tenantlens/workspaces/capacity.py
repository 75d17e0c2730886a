"""Map workspaces to the capacities they run on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by, struct, upper

from tenantlens.operators.joins import lookup
from tenantlens.operators.ordering import with_row_number


def placements(workspaces: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return workspace_id, workspace_name and the capacity columns for workspaces with a capacity.

    The join is case-insensitive because the two listings use different casing for IDs. If several
    capacity IDs differ only by case, the lowest is used.
    """
    join_key = upper("capacity_id").alias("capacity_key")
    capacities_by_key = capacities.groupBy(join_key).agg(
        min_by(struct(*capacities.columns), "capacity_id").alias("capacity")
    )
    keyed_workspaces = workspaces.select("workspace_id", "workspace_name", join_key)
    return lookup(
        keyed_workspaces, capacities_by_key, ["capacity_key"], "inner"
    ).select("workspace_id", "workspace_name", "capacity.*")


def list_workspace_capacities(placements_df: DataFrame) -> DataFrame:
    """List each placement with its capacity's SKU, region and state, ranked by workspace name."""
    workspace_capacities = placements_df.selectExpr(
        "workspace_id",
        "workspace_name",
        "upper(capacity_id) AS capacity_id",
        "sku",
        "region_name",
        "capacity_state",
    )
    return with_row_number(
        workspace_capacities, [], ["workspace_name", "workspace_id"], "name_rank"
    )


def count_workspaces_per_capacity(
    capacities: DataFrame, placements_df: DataFrame
) -> DataFrame:
    """Return every capacity with its workspace count, given the output of `placements`."""
    counts = placements_df.groupBy("capacity_id").agg(
        count("*").alias("workspace_count")
    )
    return capacities.join(counts, "capacity_id", "left").fillna(0, "workspace_count")
