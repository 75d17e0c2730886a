"""Plans for warming and clearing model column caches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tenantlens.functions.expressions import flat_map, let, or_zero
from tenantlens.functions.text import qualified_name, escape_xml
from tenantlens.memory.sizes import column_dictionaries
from tenantlens.operators.joins import fan_out, lookup
from tenantlens.sources.items import MODEL, build_name_index, with_model_id

# Templates for the warm-up query, the clear-cache command and user-facing messages.
WARM_UP_QUERY = "EVALUATE TOPN(1,SUMMARIZECOLUMNS(%s))"
CLEAR_COMMAND = (
    '<ClearCache xmlns="http://schemas.microsoft.com/analysisservices/2003/engine">'
    "<Object><DatabaseID>%s</DatabaseID></Object></ClearCache>"
)
CLEARED_MESSAGE = "Cache cleared for dataset '%s'."
NOT_FOUND_MESSAGE = "Dataset '%s' does not exist in this workspace."

RESIDENT_COLUMNS_TABLE = "resident_columns"

_PERSPECTIVE_KEY = ["model_id", "perspective_name"]


def resident_columns(storage_columns: DataFrame) -> DataFrame:
    """Return the columns each model currently has in memory. A refresh will evict them."""
    return (
        column_dictionaries(storage_columns)
        .where("dictionary_isresident")
        .select(
            "model_id",
            col("dimension_name").alias("table_name"),
            col("attribute_name").alias("column_name"),
            qualified_name("dimension_name", "attribute_name").alias("dax_object_name"),
            col("dictionary_isresident").alias("is_resident"),
            col("dictionary_temperature").alias("temperature"),
        )
        .distinct()
    )


def perspective_columns(
    requests: DataFrame, items: DataFrame, catalogs: DataFrame
) -> DataFrame:
    """Return the perspective columns to warm per request, plus join keys if `add_keys` is set.

    Each perspective's columns are computed once, regardless of how many requests reference it.
    """
    is_valid_column = "e.object_type = 'Column' AND e.table_name IS NOT NULL AND e.object_name IS NOT NULL"
    entries = let(
        expr(f"filter(perspective_list, e -> {is_valid_column})"),
        _with_relationship_keys,
    )
    columns_df = (
        catalogs.select("model_id", inline(entries))
        .dropna()
        .groupBy(*_PERSPECTIVE_KEY, "table_name", "column_name")
        .agg(bool_or("listed").alias("listed"))
    )
    resolved_df = with_model_id(requests, items).select(
        "request_id", *_PERSPECTIVE_KEY, "add_keys"
    )
    return (
        fan_out(resolved_df, columns_df, _PERSPECTIVE_KEY)
        .where("listed OR add_keys")
        .select("request_id", "model_id", "table_name", "column_name")
        .withColumn("dax_object_name", qualified_name("table_name", "column_name"))
    )


def build_warm_up_queries(columns_df: DataFrame, *group_cols: str) -> DataFrame:
    """Build one query per `group_cols` key and table, listing its columns in ascending order.

    Tables are queried separately because a cross-table query would multiply their rows. The
    collected names form the query text, so no group is larger than a single output value.
    """
    sorted_columns = sort_array(collect_list(struct("column_name", "dax_object_name")))
    query = format_string(
        WARM_UP_QUERY, array_join(sorted_columns["dax_object_name"], ",")
    )
    return columns_df.groupBy(*group_cols, "table_name").agg(
        count("*").alias("column_count"), query.alias("query_text")
    )


def build_clear_cache_plan(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return each clear-cache request, with a command only if its name matches exactly one model."""
    models = build_name_index(items, MODEL).withColumnRenamed(
        "display_name", "model_name"
    )
    is_unique = col("match_count") == 1
    name = coalesce("model_name", lit(""))
    message = when(is_unique, format_string(CLEARED_MESSAGE, name)).otherwise(
        format_string(NOT_FOUND_MESSAGE, name)
    )
    return lookup(requests, models, ["workspace_id", "model_name"]).select(
        "request_id",
        or_zero("match_count").alias("match_count"),
        when(is_unique, col("item_id")).alias("model_id"),
        message.alias("message"),
        when(is_unique, format_string(CLEAR_COMMAND, escape_xml("item_id"))).alias(
            "command"
        ),
    )


def _with_relationship_keys(entries: Column) -> Column:
    """Return a model's perspective columns plus both keys of each relationship within a perspective.

    All inputs are in the model's catalog row, so no join is needed.
    """

    def build_entry(
        perspective: Column, table: Column, name: Column, listed: bool
    ) -> Column:
        return struct(
            perspective.alias("perspective_name"),
            table.alias("table_name"),
            name.alias("column_name"),
            lit(listed).alias("listed"),
        )

    def get_join_keys(perspective: Column) -> Column:
        def get_key_pair(rel: Column, tables: Column) -> Column:
            return when(
                array_contains(tables, rel.from_table)
                & array_contains(tables, rel.to_table),
                array(
                    build_entry(
                        perspective, rel.from_table, rel.from_column, listed=False
                    ),
                    build_entry(perspective, rel.to_table, rel.to_column, listed=False),
                ),
            )

        perspective_entries = F.filter(
            entries, lambda entry: entry.perspective_name == perspective
        )
        return let(
            array_distinct(perspective_entries.table_name),
            lambda tables: flat_map(
                "relationship_list", lambda rel: get_key_pair(rel, tables)
            ),
        )

    listed_columns = transform(
        entries,
        lambda e: build_entry(
            e.perspective_name, e.table_name, e.object_name, listed=True
        ),
    )
    return concat(
        listed_columns,
        flat_map(array_distinct(entries.perspective_name), get_join_keys),
    )
