"""Warm and evict a model's column cache, and save or restore the set of cached columns."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from tenantlens.functions.expressions import or_zero, quoted
from tenantlens.functions.text import qualified_name
from tenantlens.operators.rowsets import create_literal_df, union_all
from tenantlens.plans.cache import RESIDENT_COLUMNS_TABLE
from tenantlens.semantic.definition import ModelColumn
from tenantlens.semantic.model import SemanticModel
from tenantlens.semantic.statistics import exact_cardinalities
from tenantlens.sinks.store import TableStore

# Column names by table.
ColumnSet = Mapping[str, Collection[str]]

_SAVED_COLUMNS_SCHEMA = """model_id string, table_name string, column_name string, dax_object_name string,
    is_resident boolean, temperature double"""


def group_columns_by_table(columns: Iterable[ModelColumn]) -> dict[str, set[str]]:
    """Group column names by table."""
    columns_by_table = defaultdict(set)
    for column in columns:
        columns_by_table[column.table].add(column.name)
    return dict(columns_by_table)


def perspective_tables(
    model: SemanticModel, perspective: str, add_keys: bool
) -> dict[str, DataFrame]:
    """Return each table in a perspective, projected to that perspective's columns."""
    return {
        table: model.memory.entry_for(model.table(table), columns)
        for table, columns in model.perspective_columns(perspective, add_keys).items()
    }


def warm_cache(model: SemanticModel, columns: ColumnSet) -> None:
    """Cache columns one table at a time to limit cluster load.

    Later summaries read a table from the cache if it covers all the columns they need. Blocks lost
    with an executor are recomputed from the source files.
    """
    for table in sorted(columns):
        model.memory.hold(table, model.table(table), columns[table])


def release(
    model: SemanticModel, columns: ColumnSet | None = None
) -> dict[str, list[str]]:
    """Evict the given columns (all by default) and return those that were cached."""
    evicted = {}
    for table, cached_columns in resident_columns(model).items():
        retained = (
            set()
            if columns is None
            else set(cached_columns) - set(columns.get(table, ()))
        )
        if len(retained) < len(cached_columns):
            evicted[table] = sorted(set(cached_columns) - retained)
            model.memory.release(table)
            warm_cache(model, {table: retained} if retained else {})
    return evicted


def resident_columns(model: SemanticModel) -> dict[str, list[str]]:
    """Return the currently cached column names by table."""
    return {table: df.columns for table, df in _get_cached_tables(model).items()}


def listing(model: SemanticModel, columns: ColumnSet) -> DataFrame:
    """Convert a column set to a DataFrame of (table_name, column_name)."""
    rows = [
        {"table_name": table, "column_name": name}
        for table in columns
        for name in columns[table]
    ]
    return create_literal_df(model.spark, rows, "table_name string, column_name string")


def save_resident_columns(
    model: SemanticModel, store: TableStore, model_id: str
) -> DataFrame:
    """Save the set of currently cached columns, overwriting the model's previously saved set."""
    metadata_columns = {
        "model_id": lit(model_id),
        "dax_object_name": qualified_name("table_name", "column_name"),
        "is_resident": lit(True),
    }
    columns_df = listing(model, resident_columns(model)).withColumns(metadata_columns)
    key_df = create_literal_df(model.spark, [{"model_id": model_id}], "model_id string")
    store.publish(
        RESIDENT_COLUMNS_TABLE,
        union_all(
            [create_literal_df(model.spark, [], _SAVED_COLUMNS_SCHEMA), columns_df]
        ),
        key_df,
    )
    return read_saved_columns(store, model_id)


def read_saved_columns(store: TableStore, model_id: str) -> DataFrame:
    """Read a model's last saved column set as a DataFrame of (table_name, column_name)."""
    saved_df = (
        store.table(RESIDENT_COLUMNS_TABLE).read().where(col("model_id") == model_id)
    )
    return saved_df.select("table_name", "column_name").dropna().distinct()


def restore_saved_columns(
    model: SemanticModel, store: TableStore, model_id: str
) -> DataFrame:
    """Cache the saved columns. `status` is 'warmed', or 'missing' if no longer in the model."""
    saved_columns = group_columns_by_table(
        ModelColumn(*row) for row in read_saved_columns(store, model_id).collect()
    )
    tables = model.tables(
        table for table in saved_columns if table in model.definition.tables
    )
    existing = {
        table: names
        for table, df in tables.items()
        if (names := saved_columns[table] & {*df.columns})
    }
    warm_cache(model, existing)
    missing = {
        table: names - existing.get(table, set())
        for table, names in saved_columns.items()
    }
    columns_by_status = {"warmed": existing, "missing": missing}
    return union_all(
        listing(model, columns).withColumn("status", lit(status))
        for status, columns in columns_by_status.items()
    )


def memory_report(model: SemanticModel) -> DataFrame:
    """Report `is_resident` for every column, plus row count and cardinality for cached columns."""
    cached_tables = _get_cached_tables(model)
    columns_df = listing(
        model, {table: df.columns for table, df in model.tables().items()}
    )
    stats_dfs = [
        create_literal_df(model.spark, [], "row_count bigint, cardinality bigint"),
        columns_df,
    ]
    if cached_tables:
        stats_dfs.append(exact_cardinalities(cached_tables))
    for table, df in cached_tables.items():
        row_count_df = df.select(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )
        stats_dfs.append(
            row_count_df.withColumn("column_name", explode(lit(df.columns)))
        )
    return (
        union_all(stats_dfs)
        .groupBy(*columns_df.columns)
        .agg(
            expr("count(row_count) > 0 AS is_resident"),
            F.max("row_count").alias("row_count"),
            F.max("cardinality").alias("cardinality"),
        )
    )


def describe_tables(model: SemanticModel, columns: ColumnSet) -> DataFrame:
    """Return each table's selected column names, row count and count of distinct combinations."""
    return union_all(
        model.covering(table, names)
        .groupBy(*map(quoted, names))
        .agg(count("*").alias("_copies"))
        .select(
            lit(table).alias("table_name"),
            lit(",".join(names)).alias("column_names"),
            or_zero(F.sum("_copies")).alias("row_count"),
            count("*").alias("combination_count"),
        )
        for table, names in columns.items()
    )


def _get_cached_tables(model: SemanticModel) -> dict[str, DataFrame]:
    cache_entries = {
        table: model.memory.held(table) for table in model.definition.tables
    }
    return {table: df for table, df in cache_entries.items() if df is not None}
