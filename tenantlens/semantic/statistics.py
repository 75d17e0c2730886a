"""Exact and approximate column cardinality statistics."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, desc, expr, get, lit, struct

from tenantlens.functions.expressions import quoted
from tenantlens.operators.ordering import top_n_with_rank
from tenantlens.operators.rowsets import union_all

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6%.
SKETCH_PRECISION = 15


def exact_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact count of distinct non-null values, ranked in descending order.

    A table's columns of the same type are scanned together, unpivoted to (column index, value) and
    deduplicated with those of other tables. This gives much narrower shuffle keys than a query
    with one distinct count per column.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    stack_args = defaultdict(list)
    dfs_by_type = defaultdict(list)
    for index, (table, field) in enumerate(columns):
        stack_args[table, field.dataType].append(f"{index}, {quoted(field.name)}")
    for (table, data_type), args in stack_args.items():
        stack_expr = f"stack({len(args)}, {', '.join(args)}) AS (number, value)"
        dfs_by_type[data_type].append(tables[table].selectExpr(stack_expr))
    distinct_dfs = [
        union_all(dfs).distinct().selectExpr("number", "value IS NOT NULL AS is_value")
        for dfs in dfs_by_type.values()
    ]
    # Include every column index so that columns with no values still appear in the result.
    spark = distinct_dfs[0].sparkSession
    indexes_df = spark.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS number"
    )
    counts_df = (
        union_all([indexes_df, *distinct_dfs])
        .groupBy("number")
        .agg(
            get(lit([table for table, _ in columns]), "number").alias("table_name"),
            get(lit([field.name for _, field in columns]), "number").alias(
                "column_name"
            ),
            count_if("is_value").alias("cardinality"),
        )
    )
    order_by = [desc("cardinality"), "table_name", "column_name"]
    return top_n_with_rank(
        counts_df.drop("number"), len(columns), order_by, "cardinality_rank"
    )


def estimated_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact row and null counts and its approximate distinct count.

    Each table is scanned once; only fixed-size sketches are shuffled.
    """
    profiles_df = union_all(
        df.select(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            array(*map(_profile_column, df.columns)).alias("columns"),
        )
        for table, df in tables.items()
    )
    return profiles_df.selectExpr(
        "table_name", "row_count", "inline(columns)"
    ).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "least(estimate, filled) AS cardinality",
    )


def _profile_column(column: str) -> Column:
    quoted_name = quoted(column)
    sketch_expr = f"hll_sketch_agg(nvl2({quoted_name}, xxhash64({quoted_name}), NULL), {SKETCH_PRECISION})"
    return struct(
        lit(column).alias("column_name"),
        expr(f"count({quoted_name}) AS filled"),
        expr(f"hll_sketch_estimate({sketch_expr}) AS estimate"),
    )
