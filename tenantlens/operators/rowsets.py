"""DataFrame helpers for filtering, projection, previews, unions and row counts."""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, inline, lit

from tenantlens.functions.expressions import ColumnOrName, as_column, quoted

# Matches SQL string literals, quoted identifiers and comments, where brackets and braces are literal.
SQL_QUOTED_OR_COMMENT_PATTERN = r"""\b[rR]'[^']*' | \b[rR]"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*`
    | --[^\n]* | /\*.*?\*/"""
_TABLE_PLACEHOLDER_PATTERN = re.compile(
    r"""\{(?P<table>[^{}'"]+)\} | """ + SQL_QUOTED_OR_COMMENT_PATTERN,
    re.VERBOSE | re.DOTALL,
)


def filter_by_values(rows: DataFrame, **filters: Any) -> DataFrame:
    """Filter rows by a value or list of values per column. `None` disables that column's filter."""
    for name, value in filters.items():
        if value is not None:
            values = list(value) if isinstance(value, list | tuple | set) else [value]
            rows = rows.where(col(quoted(name)).isin(values))
    return rows


def select_columns(rows: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Project to `columns`, which maps each output name to a column or SQL expression."""
    return rows.select(
        *[as_column(value).alias(name) for name, value in columns.items()]
    )


def preview(
    rows: DataFrame, limit: int, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first `limit` rows sorted by `order`, which defaults to all columns left to right.

    Sorting makes the preview independent of the table's physical layout.
    """
    if limit < 0:
        raise ValueError(f"The row limit must not be negative, got {limit}.")
    return rows.orderBy(*(order or map(quoted, rows.columns))).limit(limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable rows without requiring Python workers."""
    parsed = from_json(
        lit(json.dumps(rows)), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def row_counts(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per key found in any of `tables`, with one count column per table."""
    tagged_df = union_all(
        df.select(key, lit(index).alias("place"))
        for index, df in enumerate(tables.values())
    )
    return tagged_df.groupBy(key).agg(
        *[
            expr(f"count_if(place = {index})").alias(name)
            for index, name in enumerate(tables)
        ]
    )


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run a Spark SQL query with `{name}` table placeholders, loading only the referenced tables.

    Braces inside string literals, quoted identifiers and comments are not placeholders.
    """
    table_names = sorted(
        {match["table"] for match in _TABLE_PLACEHOLDER_PATTERN.finditer(query)}
        - {None}
    )
    if unknown_tables := [name for name in table_names if name not in tables]:
        raise ValueError(
            f"Unknown tables {unknown_tables}; choose from {sorted(tables)}."
        )
    if not table_names:
        return spark.sql(query)

    def to_template(match: re.Match) -> str:
        if match["table"]:
            return f"{{table{table_names.index(match['table'])}}}"
        return match[0].replace("{", "{{").replace("}", "}}")

    table_dfs = {
        f"table{index}": tables[name]() for index, name in enumerate(table_names)
    }
    return spark.sql(_TABLE_PLACEHOLDER_PATTERN.sub(to_template, query), **table_dfs)
