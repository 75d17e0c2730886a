"""Referential integrity checks for a model's relationships.

Every key on the many side must occur exactly once on the one side. An *orphan* key is missing from
the one side, so summaries put its rows in a blank group. A *duplicate* key occurs there more than
once, so summaries would count its rows multiple times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType

from tenantlens.functions.expressions import quoted
from tenantlens.operators.rowsets import create_literal_df, union_all
from tenantlens.scratch import Scratch, materialize
from tenantlens.semantic.definition import ModelColumn
from tenantlens.semantic.model import SemanticModel
from tenantlens.sinks.store import TableStore

VIOLATIONS_TABLE = "relationship_violations"

_RELATIONSHIP_COLUMNS = ("from_table", "from_column", "to_table", "to_column")


def check_relationships(model: SemanticModel, store: TableStore) -> DataFrame:
    """Count each relationship's rows, orphans and duplicates, and write the violating keys.

    Both sides are counted per key in one aggregation instead of a join, so skewed or duplicate keys
    are pre-aggregated before the shuffle and cause no fan-out. Both outputs share a single scan.
    """
    key_pairs = list(
        dict.fromkeys((rel.many, rel.one) for rel in model.definition.relationships)
    )
    model.tables(column.table for pair in key_pairs for column in pair)
    endpoints = [
        dict(zip(_RELATIONSHIP_COLUMNS, (*many, *one), strict=True))
        for many, one in key_pairs
    ]
    ddl_fields = [
        *(f"{name} string" for name in (*_RELATIONSHIP_COLUMNS, "problem", "key")),
        "many long",
        "one long",
    ]
    relationships_df = create_literal_df(model.spark, endpoints, ", ".join(ddl_fields))
    check_dfs = [
        _find_key_violations(model, *pair).withColumns(
            {name: lit(value) for name, value in labels.items()}
        )
        for pair, labels in zip(key_pairs, endpoints, strict=True)
    ]
    with Scratch(model.spark) as scratch:
        results_df = scratch.write(union_all([relationships_df, *check_dfs]))
        row_count_sql = "IF(problem = 'orphan', many, one) AS row_count"
        violations_df = results_df.where("key IS NOT NULL")
        store.publish(
            VIOLATIONS_TABLE,
            violations_df.selectExpr(
                *_RELATIONSHIP_COLUMNS,
                "problem",
                "key",
                row_count_sql,
                "many AS citing_rows",
            ),
        )
        totals_df = results_df.groupBy(*_RELATIONSHIP_COLUMNS).agg(
            expr("nvl(sum(many), 0) AS row_count"),
            expr("sum(IF(problem = 'null', many, 0)) AS null_rows"),
            expr("sum(IF(problem = 'orphan', many, 0)) AS orphan_rows"),
            expr("count_if(problem = 'orphan') AS orphan_keys"),
            expr("count_if(problem = 'duplicate') AS duplicate_keys"),
        )
        return materialize(
            totals_df.withColumn("is_valid", expr("orphan_keys + duplicate_keys = 0"))
        )


def _find_key_violations(
    model: SemanticModel, many: ModelColumn, one: ModelColumn
) -> DataFrame:
    """Count rows on both sides per violating key, with one total each for valid and null keys."""
    key_dfs = [_keys(model, column) for column in (many, one)]
    key_types = {df.schema["key"].dataType for df in key_dfs}
    if len(key_types) > 1 and not all(
        isinstance(dtype, NumericType) for dtype in key_types
    ):
        # Spark would implicitly cast strings to numbers or dates and fail on a malformed key.
        key_dfs = [df.selectExpr("string(key) AS key") for df in key_dfs]
    key_status_sql = """CASE WHEN key IS NULL THEN 'null' WHEN one = 0 THEN 'orphan'
        WHEN one > 1 THEN 'duplicate' END"""
    return (
        key_dfs[0]
        .selectExpr("key", "1 AS many", "0 AS one")
        .union(key_dfs[1].selectExpr("key", "0", "1"))
        .groupBy("key")
        .agg(F.sum("many").alias("many"), F.sum("one").alias("one"))
        .groupBy(
            expr(key_status_sql).alias("problem"),
            expr("IF(one != 1, string(key), NULL) AS key"),
        )
        .agg(F.sum("many").alias("many"), F.sum("one").alias("one"))
    )


def _keys(model: SemanticModel, column: ModelColumn) -> DataFrame:
    model.require(column)
    return model.covering(column.table, [column.name]).selectExpr(
        f"{quoted(column.name)} AS key"
    )
