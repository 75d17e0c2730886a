"""Ranking and lag operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    unix_seconds,
)

from tenantlens.functions.expressions import ColumnOrName
from tenantlens.session import checkpoint


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order`, which must have no ties.

    If `group_cols` is empty, rows are numbered globally. Range partitioning spreads a large group
    across partitions. Each row's number is its position within its partition plus the group's row
    count in earlier partitions, so the only window runs over one row per group and partition.
    """
    sorted_df = checkpoint(
        df.orderBy(*group_cols, *order).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_sizes = sorted_df.groupBy(*group_cols, "_slice").agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    join_key = struct(*group_cols, "_slice").alias("_key")
    offsets = partition_sizes.select(
        join_key, (running_count - col("last_place")).alias("_shift")
    )
    return (
        sorted_df.select("*", join_key)
        .join(offsets, "_key")
        .select(*df.columns, expr("_place + _shift").alias(output_col))
    )


def top_n_with_rank(
    df: DataFrame, n: int, order: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Return the top `n` rows by `order`, ranked from 1. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order)))


def pair_consecutive_times(
    events: DataFrame, key: str, time_col: str, prev_col: str
) -> DataFrame:
    """Pair each of a key's distinct timestamps with the previous one as (key, time_col, prev_col).

    A key's first timestamp produces no row. The lag is computed within each minute and then
    across minutes, so a hot key's window holds one row per minute instead of one per event.
    """
    by_minute = events.select(
        key, time_col, floor(unix_seconds(time_col) / 60).alias("minute")
    )
    within_minute = by_minute.select(
        key,
        time_col,
        lag(time_col)
        .over(Window.partitionBy(key, "minute").orderBy(time_col))
        .alias(prev_col),
    )
    minute_bounds = by_minute.groupBy(key, "minute").agg(
        F.min(time_col).alias(time_col), F.max(time_col).alias("last")
    )
    across_minutes = minute_bounds.select(
        key,
        time_col,
        lag("last").over(Window.partitionBy(key).orderBy("minute")).alias(prev_col),
    )
    return within_minute.unionByName(across_minutes).where(isnotnull(prev_col))
