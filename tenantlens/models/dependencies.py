"""Dependencies between measures and relationship paths between tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    struct,
    transform,
)

from tenantlens.functions.expressions import flat_map
from tenantlens.functions.text import bracketed_names
from tenantlens.operators.graph import shortest_paths


def measure_names(catalogs: DataFrame) -> DataFrame:
    """Return the distinct measures of each model: (model_id, measure_name)."""
    names = array_distinct(array_compact("measure_list.measure_name"))
    return catalogs.select("model_id", explode(names).alias("measure_name"))


def with_dependency_graph(catalogs: DataFrame, backwards: bool = False) -> DataFrame:
    """Add each model's dependency graph, with edges from a measure to its bracketed references."""

    def build_edges(measure: Column) -> Column:
        def build_edge(reference: Column) -> Column:
            source, target = (measure.measure_name, reference)[
                :: -1 if backwards else 1
            ]
            return struct(source.alias("source"), target.alias("target"))

        return transform(bracketed_names(measure.measure_expression), build_edge)

    return catalogs.withColumns(
        {
            "graph": col("model_id"),
            "nodes": col("measure_list.measure_name"),
            "edges": flat_map("measure_list", build_edges),
        }
    )


def measure_dependencies(catalogs: DataFrame) -> DataFrame:
    """Return each measure's direct and transitive dependencies with their minimum depth."""
    return shortest_paths(with_dependency_graph(catalogs)).selectExpr(
        "graph AS model_id",
        "source AS measure_name",
        "target AS depends_on",
        "hops AS depth",
    )


def relationship_paths(catalogs: DataFrame) -> DataFrame:
    """Find tables reachable from each table via active relationships and count shortest paths."""
    # Deduplicate as JSON: Spark hashes strings, but compares structs pairwise.
    active_expr = "filter(relationship_list, link -> link.is_active)"
    distinct_expr = f"array_distinct(transform({active_expr}, link -> to_json(link)))"
    edge_expr = "from_json(link, 'from_table string, to_table string')"
    graphs = catalogs.selectExpr(
        "model_id AS graph",
        "array_union(relationship_list.from_table, relationship_list.to_table) AS nodes",
        f"transform({distinct_expr}, link -> {edge_expr}::struct<source string, target string>) AS edges",
    )
    return (
        shortest_paths(graphs)
        .where("source != target")
        .toDF("model_id", "from_table", "to_table", "hops", "route_count")
    )
