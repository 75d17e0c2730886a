"""Deduplicate to the latest row per key, and merge the latest changes into a registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from tenantlens.operators.joins import lookup


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by the `order` columns.

    Partial aggregation means each task shuffles only one row per key, regardless of how many
    duplicates there are.
    """
    values = struct(*[name for name in rows.columns if name not in keys])
    latest = max_by(values, struct(*order)).alias("chosen")
    return rows.groupBy(*keys).agg(latest).select(*keys, "chosen.*")


def apply_latest_changes(
    registry: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Update each registry row with the latest change for its key, without inserts or deletes.

    The registry stores the `order` columns of the last applied change (initially null) and
    accepts only newer changes, so replayed changes and stale late arrivals have no effect.
    """
    value_cols = [name for name in changes.columns if name not in keys]
    latest = latest_per_key(changes, keys, order).select(
        *keys, struct(*value_cols).alias("change")
    )
    is_newer = struct(*[f"change.{name}" for name in order]) > struct(*order)
    updates = {
        name: when(is_newer, col(f"change.{name}")).otherwise(col(name))
        for name in value_cols
    }
    return lookup(registry, latest, keys).withColumns(updates).select(*registry.columns)
