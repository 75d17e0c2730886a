"""List and count workspace items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tenantlens.operators.joins import lookup

_COUNT_COLUMNS = ["item_count", "name_count", "ambiguous_name_count"]


def item_listing(
    items: DataFrame, workspaces: DataFrame, keep_unplaced: bool = True
) -> DataFrame:
    """Add `workspace_name` to items. With `keep_unplaced`, unmatched items are kept with a null."""
    workspace_names = workspaces.select("workspace_id", "workspace_name")
    joined = lookup(
        items, workspace_names, ["workspace_id"], "left" if keep_unplaced else "inner"
    )
    return joined.select(*items.columns, "workspace_name")


def count_items(items: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Count items, distinct names and duplicated names per workspace and item type.

    A workspace without items gets one row with zero counts.
    """
    counts = (
        items.groupBy("workspace_id", "item_type", "display_name")
        .agg(count("*").alias("holders"))
        .groupBy("workspace_id", "item_type")
        .agg(
            F.sum("holders").alias("item_count"),
            count("*").alias("name_count"),
            expr("count_if(holders > 1) AS ambiguous_name_count"),
        )
    )
    return (
        counts.join(workspaces, "workspace_id", "full")
        .select("workspace_id", "item_type", "workspace_name", *_COUNT_COLUMNS)
        .fillna(0, _COUNT_COLUMNS)
    )
