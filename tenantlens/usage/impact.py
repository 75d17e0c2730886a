"""Impact analysis for lakehouse tables: downstream models, measures and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    contains,
    count_if,
    lit,
    lower,
    replace,
    struct,
    transform,
)

from tenantlens.models.dependencies import with_dependency_graph
from tenantlens.models.lake import LAKE_MODE
from tenantlens.operators.graph import distances_from
from tenantlens.operators.joins import fan_out, lookup
from tenantlens.operators.rowsets import union_all
from tenantlens.scratch import materialize

_SOURCE_KEY = ["lakehouse_id", "table_key"]
_TABLE_KEY = ["model_id", "table_name"]
_DEPENDENT_KINDS = ("model", "measure", "report")


def compute_table_impact(
    lakehouse_tables: DataFrame,
    lineage: DataFrame,
    catalogs: DataFrame,
    bound_uses: DataFrame,
) -> DataFrame:
    """Count the models, measures and reports that depend on each table in `lakehouse_tables`.

    `lineage` maps lakehouse tables to model tables, and `bound_uses` holds the fields reports use.
    """
    table_mappings = materialize(
        lineage.where("status = 'ok'")
        .select("lakehouse_id", lower("source_table").alias("table_key"), *_TABLE_KEY)
        .distinct()
    )
    model_ids = table_mappings.select("model_id").distinct()
    measures = _find_affected_measures(
        catalogs.join(model_ids, "model_id", "left_semi")
    )
    field_uses = materialize(lookup(bound_uses, model_ids, ["model_id"], "left_semi"))
    measure_uses = field_uses.where("object_type = 'Measure'").selectExpr(
        "model_id", "object_name AS measure_name", "report_id"
    )
    indirect_uses = fan_out(measure_uses, measures, ["model_id", "measure_name"])
    reports = union_all([field_uses.where("object_type != 'Measure'"), indirect_uses])
    dependents = materialize(
        measures.selectExpr(*_TABLE_KEY, "'measure' AS kind", "measure_name AS name")
        .union(reports.selectExpr(*_TABLE_KEY, "'report'", "report_id"))
        .distinct()
    )
    counts = (
        union_all(
            [
                fan_out(dependents, table_mappings, _TABLE_KEY),
                table_mappings.withColumn("kind", lit("model")),
            ]
        )
        .select(*_SOURCE_KEY, "model_id", "kind", "name")
        .distinct()
        .groupBy(*_SOURCE_KEY)
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in _DEPENDENT_KINDS))
    )
    tables = lakehouse_tables.select("lakehouse_id", "table_name").dropna().distinct()
    keyed_tables = tables.withColumn("table_key", lower("table_name"))
    return lookup(keyed_tables, counts, _SOURCE_KEY).selectExpr(
        "lakehouse_id",
        "table_name",
        *(f"nvl({kind}, 0) AS {kind}_count" for kind in _DEPENDENT_KINDS),
    )


def _find_affected_measures(catalogs: DataFrame) -> DataFrame:
    """Return the measures that depend on each lake-backed table, directly or transitively.

    Traverses the reversed dependency graph once per table, from the measures that reference it.
    """

    def build_search(table: Column) -> Column:
        reference_prefix = concat(
            lit("'"), replace(table, lit("'"), lit("''")), lit("'[")
        )
        direct_dependents = F.filter(
            "measure_list",
            lambda measure: contains(measure.measure_expression, reference_prefix),
        )
        return struct(
            table.alias("origin"), direct_dependents["measure_name"].alias("starts")
        )

    lake_partitions = F.filter(
        "partition_list", lambda partition: partition.storage_mode == LAKE_MODE
    )
    searches = transform(array_distinct(lake_partitions["table_name"]), build_search)
    graphs = with_dependency_graph(catalogs, backwards=True).withColumn(
        "searches", searches
    )
    return materialize(
        distances_from(graphs).drop("distance").toDF(*_TABLE_KEY, "measure_name")
    )
