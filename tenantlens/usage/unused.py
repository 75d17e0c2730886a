"""Detect unused columns and measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from tenantlens.functions.expressions import first_matching_label
from tenantlens.functions.text import escaped_bracketed_names
from tenantlens.models.catalog import security_rules
from tenantlens.models.dependencies import measure_names, with_dependency_graph
from tenantlens.operators.graph import distances_from
from tenantlens.operators.joins import lookup
from tenantlens.operators.rowsets import union_all
from tenantlens.sources.catalog import listing

_COLUMN_KEY = ["model_id", "table_name", "column_name"]


def find_unused_columns(
    sizes: DataFrame, bound_uses: DataFrame, catalogs: DataFrame
) -> DataFrame:
    """Return the columns in `sizes` that no report, relationship, hierarchy or formula references.

    Formulas may use unqualified column names, so a bracketed name marks every column with that
    name in the model as used. This errs on the side of keeping a column.
    """
    relationships = listing(catalogs, "relationship")
    reference_dfs = [
        bound_uses.where("object_type = 'Column'").select(
            "model_id", "table_name", "object_name"
        ),
        relationships.select("model_id", "from_table", "from_column"),
        relationships.select("model_id", "to_table", "to_column"),
        listing(catalogs, "hierarchy").select("model_id", "table_name", "level_name"),
    ]
    qualified_refs = union_all(df.toDF(*_COLUMN_KEY) for df in reference_dfs).distinct()
    formulas = listing(catalogs, "measure").selectExpr(
        "model_id", "measure_expression AS formula"
    )
    formula_refs = (
        formulas.union(security_rules(catalogs).select("model_id", "filter_expression"))
        .select(
            "model_id", explode(escaped_bracketed_names("formula")).alias("column_name")
        )
        .distinct()
    )
    candidates = sizes.join(qualified_refs, _COLUMN_KEY, "left_anti")
    return lookup(
        candidates, formula_refs, ["model_id", "column_name"], "left_anti"
    ).select(
        "model_id",
        "column_id",
        "table_name",
        "column_name",
        "total_size",
        "is_resident",
    )


def classify_measure_usage(bound_uses: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Classify each measure's report usage as direct, indirect (via other measures) or unused."""
    measure_key = ["model_id", "measure_name"]
    measure_uses = (
        bound_uses.where("object_type = 'Measure'")
        .select("model_id", "object_name")
        .toDF(*measure_key)
    )
    # Collect only the names defined in the model's own catalog row, without duplicates.
    start_nodes = measure_names(catalogs).join(
        measure_uses.distinct(), measure_key, "left_semi"
    )
    search_expr = expr(
        "array(struct(0 AS origin, collect_list(measure_name))) AS searches"
    )
    searches = start_nodes.groupBy("model_id").agg(search_expr)
    distances = distances_from(
        with_dependency_graph(catalogs).join(searches, "model_id")
    ).drop("origin")
    usage_kind = first_matching_label(
        {"direct": "distance = 0", "indirect": "distance > 0"}, "unused"
    )
    return (
        measure_names(catalogs)
        .join(distances.toDF(*measure_key, "distance"), measure_key, "left")
        .select(*measure_key, usage_kind.alias("usage_kind"), "distance")
    )
