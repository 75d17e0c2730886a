"""Jobs that query a semantic model's data.

`data_dir` contains the model's tables and `model_file` defines the model. All option defaults
target the bundled sales model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators.rowsets import create_literal_df, preview, run_sql
from tenantlens.scratch import materialize
from tenantlens.semantic import integrity, statistics, summaries, warming
from tenantlens.semantic.definition import ModelColumn, Relationship
from tenantlens.semantic.formulas import StoredMeasure
from tenantlens.semantic.model import open_model, open_stored_model
from tenantlens.semantic.registry import ModelRegistry, evaluate_measures_with_status
from tenantlens.sinks.store import TableStore

_ORDERS_BY_SEGMENT_SQL = """
SELECT c_mktsegment, o_orderstatus, count(*) AS order_count, max(o_totalprice) AS largest_order
FROM {orders} LEFT JOIN {customer} ON o_custkey = c_custkey
GROUP BY ALL
"""


def summarize_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    group_by: Sequence[str] = (
        "region[r_name]",
        "customer[c_mktsegment]",
        "part[p_type]",
    ),
    measures: Sequence[str] = ("Revenue", "Quantity", "Avg Discount"),
    relationships: Sequence[str] = (),
    model_file: str | None = None,
) -> DataFrame:
    """Evaluate measures grouped by columns of related tables, joined via model relationships.

    `relationships` lists inactive relationships to activate for this query.
    """
    model = open_model(spark, data_dir, model_file, relationships)
    return summaries.summarize(model, group_by, measures)


def evaluate_measure(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str,
    group_by: Sequence[str] = (),
    relationships: Sequence[str] = (),
    model_file: str | None = None,
) -> DataFrame:
    """Evaluate a single measure per group. See `summarize_columns` for multiple measures."""
    model = open_model(spark, data_dir, model_file, relationships)
    return summaries.summarize(model, group_by, [measure])


def orders_by_supplier_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders by priority and supplier nation (not customer nation)."""
    return evaluate_measure(
        spark,
        data_dir,
        measure="Order Count",
        group_by=("'nation'[n_name]", "orders[o_orderpriority]"),
        relationships=("supplier nation",),
    )


def summarize_grand_total(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = (
        "Revenue",
        "Avg Discount",
        "Order Count",
        "Revenue per Order",
    ),
    model_file: str | None = None,
) -> DataFrame:
    """Evaluate measures over the full dataset, returning exactly one row."""
    return summaries.summarize(open_model(spark, data_dir, model_file), [], measures)


def summarize_multi_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item revenue, order totals and customer counts by nation and segment."""
    return summarize_columns(
        spark,
        data_dir,
        group_by=("nation[n_name]", "customer[c_mktsegment]"),
        measures=("Revenue", "Order Total", "Customer Count"),
    )


def evaluate_stored_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    group_by: Sequence[str] = ("region[r_name]",),
    model_file: str | None = None,
) -> DataFrame:
    """Evaluate every measure in the model to validate it after an edit."""
    model = open_model(spark, data_dir, model_file)
    return summaries.summarize(model, group_by, list(model.definition.measures))


def distinct_combinations(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("lineitem[l_returnflag]", "lineitem[l_linestatus]"),
    model_file: str | None = None,
) -> DataFrame:
    """Return the distinct value combinations for the given columns of one table."""
    return summaries.distinct_values(open_model(spark, data_dir, model_file), columns)


def topn_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "customer[c_custkey]",
    describe: Sequence[str] = ("c_name",),
    measures: Sequence[str] = ("Part Count", "Revenue"),
    count: int = 100,
    model_file: str | None = None,
) -> DataFrame:
    """Return a table's top N rows by a measure (default: customers by distinct parts ordered)."""
    model = open_model(spark, data_dir, model_file)
    return summaries.top_rows(model, key, describe, measures, count)


def query_model(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = _ORDERS_BY_SEGMENT_SQL,
    model_file: str | None = None,
) -> DataFrame:
    """Run Spark SQL over the model's tables, referenced by placeholders such as {orders}."""
    model = open_model(spark, data_dir, model_file)
    table_loaders = {
        name: partial(model.table, name) for name in model.definition.tables
    }
    return run_sql(spark, query, table_loaders)


def preview_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "customer",
    limit: int = 100,
    model_file: str | None = None,
) -> DataFrame:
    """Return a table's first rows, sorted by its columns for a deterministic result."""
    return preview(open_model(spark, data_dir, model_file).table(table), limit)


def column_statistics(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Compute each column's exact cardinality. High-cardinality columns use the most memory."""
    return statistics.exact_cardinalities(
        open_model(spark, data_dir, model_file).tables()
    )


def column_statistics_approx(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Estimate each column's cardinality in a single scan without shuffling the data.

    Estimates are typically within 1%. Row and null counts are exact.
    """
    return statistics.estimated_cardinalities(
        open_model(spark, data_dir, model_file).tables()
    )


def warm_data_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    perspective: str = "Shipping",
    add_keys: bool = True,
    model_file: str | None = None,
) -> DataFrame:
    """Cache a perspective's columns until `clear_data_tables` runs or the session ends."""
    model = open_model(spark, data_dir, model_file)
    columns = model.perspective_columns(perspective, add_keys)
    warming.warm_cache(model, columns)
    return warming.describe_tables(model, columns)


def clear_data_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    perspective: str = "Shipping",
    add_keys: bool = True,
    model_file: str | None = None,
) -> DataFrame:
    """Evict the columns `warm_data_tables` cached for the same options, and list their tables."""
    model = open_model(spark, data_dir, model_file)
    columns = model.perspective_columns(perspective, add_keys)
    warming.release(model, columns)
    return create_literal_df(
        spark, [{"table_name": name} for name in columns], "table_name string"
    )


def warm_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str],
    model: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Cache the given columns in cluster memory, and list all of the model's cached columns.

    In this and the other cache jobs, `model` selects a subdirectory if `data_dir` has one per
    model. The cache lasts for the lifetime of the Spark application.
    """
    stored_model = open_stored_model(spark, data_dir, model, model_file)
    warming.warm_cache(
        stored_model,
        warming.group_columns_by_table([stored_model.column(ref) for ref in columns]),
    )
    return warming.listing(stored_model, warming.resident_columns(stored_model))


def model_memory(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Report which of a model's columns are currently cached, with their row and value counts."""
    return materialize(
        warming.memory_report(open_stored_model(spark, data_dir, model, model_file))
    )


def save_model_memory(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    model: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Save the list of a model's cached columns so `warm_saved_columns` can restore them."""
    stored_model = open_stored_model(spark, data_dir, model, model_file)
    return warming.save_resident_columns(
        stored_model, TableStore(spark, output_dir), stored_model.key
    )


def warm_saved_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    model: str | None = None,
    model_id: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Cache the columns that `save_model_memory` recorded in `output_dir`.

    If `model_id` is given, cache the columns that `warm_resident_columns` saved for that service
    model instead. Saved columns that no longer exist have `status` 'missing'.
    """
    stored_model = open_stored_model(spark, data_dir, model, model_file)
    return warming.restore_saved_columns(
        stored_model, TableStore(spark, output_dir), model_id or stored_model.key
    )


def clear_model_memory(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Clear one model's cache and list the evicted columns. Other models are unaffected."""
    stored_model = open_stored_model(spark, data_dir, model, model_file)
    return warming.listing(stored_model, warming.release(stored_model))


def create_measure(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    name: str,
    expression: str,
    output_dir: str,
    model_id: str = "sales",
    model_file: str | None = None,
) -> DataFrame:
    """Add a measure to `measure_registry` if its name is unused and its table exists.

    `expression` is any Spark SQL aggregate, such as `percentile(l_quantity, 0.9)`. It may reference
    other measures as `[Name]`, and columns of related tables as `part[p_size]`.
    """
    tables = open_model(spark, data_dir, model_file).definition.tables
    registry = ModelRegistry(TableStore(spark, output_dir), model_id)
    return registry.create(StoredMeasure(name, table, expression), tables)


def update_measure(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str,
    expression: str,
    output_dir: str,
    model_id: str = "sales",
) -> DataFrame:
    """Update a measure's expression in `measure_registry`. Dependents pick up the change."""
    return ModelRegistry(TableStore(spark, output_dir), model_id).update(
        name, expression
    )


def evaluate_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    model_id: str = "sales",
    measures: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
    relationships: Sequence[str] = (),
    model_file: str | None = None,
) -> DataFrame:
    """Evaluate a model's measures (all by default) from `measure_registry` in `output_dir`.

    A valid measure returns one row per group with `status` 'ok'. An invalid measure returns a
    single 'invalid' row with the error in `problem`, and does not block the other measures.
    """
    model = open_model(spark, data_dir, model_file, relationships)
    stored_measures = ModelRegistry(TableStore(spark, output_dir), model_id).measures()
    return evaluate_measures_with_status(model, stored_measures, group_by, measures)


def check_relationships(
    spark: SparkSession,
    data_dir: str,
    *,
    also: Mapping[str, str] | None = None,
    model_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Check all of a model's relationships for orphan and duplicate keys.

    Run this after a load or refresh. `also` maps many-side columns to one-side columns to check
    relationships that the model does not declare. Each violating key is written to
    `relationship_violations` with its row counts. Null keys are counted but allowed.
    """
    model = open_model(spark, data_dir, model_file)
    extra_relationships = [
        Relationship(many, ModelColumn.parse(many), ModelColumn.parse(one))
        for many, one in (also or {}).items()
    ]
    relationships = [*model.definition.relationships, *extra_relationships]
    model = model.redefined(replace(model.definition, relationships=relationships))
    return integrity.check_relationships(model, TableStore(spark, output_dir))


def check_sales_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sales model's relationships, plus a candidate one from orders to line items."""
    return check_relationships(
        spark, data_dir, also={"orders[o_orderkey]": "lineitem[l_orderkey]"}
    )
