"""Parallel breadth-first search (BFS) over many directed graphs.

Like a model's catalog, each graph is a single row: (graph, nodes, edges). `edges` holds
(source, target) structs; edges with an endpoint missing from `nodes` are ignored. The input row is
small, but the search output can be quadratic in its size. The searches of a large graph are
therefore distributed across tasks, each of which streams its results. This shuffles the edges
once and never shuffles the results, regardless of path length.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

# Target number of worst-case traversal steps per task, used to size each graph's task count.
STEPS_PER_TASK = 2_000_000

_MAX_PATH_COUNT = 2**63 - 1
_ROW_BATCH_SIZE = 50_000


def shortest_paths(graphs: DataFrame) -> DataFrame:
    """Compute shortest paths for all reachable pairs as (graph, source, target, hops, routes).

    `hops` is the shortest path length. `routes` is the number of shortest paths, counting parallel
    edges separately, or null on bigint overflow. A node is paired with itself if it is part of a
    cycle.
    """
    searches = expr(
        "transform(array_distinct(nodes), node -> struct(node AS origin, array(node)))"
    )
    paths = _run_graph_searches(
        graphs.withColumn("searches", searches), counts_starts=False
    )
    return paths.toDF("graph", "source", "target", "hops", "routes")


def distances_from(graphs: DataFrame) -> DataFrame:
    """Compute each reachable node's distance from the nearest start node.

    `graphs` must also have a `searches` column: structs of an `origin` label and a list of start
    nodes. Returns (graph, origin, node, distance).
    """
    return (
        _run_graph_searches(graphs, counts_starts=True)
        .drop("routes")
        .withColumnRenamed("hops", "distance")
    )


def _run_graph_searches(graphs: DataFrame, counts_starts: bool) -> DataFrame:
    num_partitions = int(graphs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = graphs.selectExpr(
        "graph",
        "searches[0].origin AS origin",
        "nodes[0] AS node",
        "0 AS hops",
        "0L AS routes",
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            graph, nodes, sources, targets, searches = (value.as_py() for value in row)
            valid_nodes = set(nodes) - {None}
            adjacency = defaultdict(Counter)
            for source, target in zip(sources or (), targets or (), strict=True):
                if target in valid_nodes:
                    adjacency[source][target] += 1
            for origin, starts in (search.values() for search in searches):
                for result in _breadth_first_search(
                    adjacency, valid_nodes.intersection(starts), counts_starts
                ):
                    yield graph, origin, *result

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_results(batches)
        while chunk := list(islice(rows, _ROW_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    estimated_tasks = f"ceil(1D * size(searches) * (size(nodes) + nvl(size(edges), 0)) / {STEPS_PER_TASK})"
    return (
        graphs.where("size(searches) > 0 AND size(nodes) > 0")
        .withColumn(
            "tasks",
            expr(f"int(least({estimated_tasks}, size(searches), {num_partitions}))"),
        )
        .withColumn("task", expr("explode(sequence(0, tasks - 1))"))
        .withColumn(
            "searches", expr("filter(searches, (_, place) -> place % tasks = task)")
        )
        .repartitionById(
            num_partitions, expr(f"pmod(hash(graph), {num_partitions}) + task")
        )
        .select("graph", "nodes", "edges.source", "edges.target", "searches")
        .mapInArrow(search_partition, schema)
    )


def _breadth_first_search(
    adjacency: Mapping[Hashable, Counter], starts: set, counts_starts: bool
) -> Iterator[tuple[Hashable, int, int | None]]:
    """Yield each reachable node with its distance and number of shortest paths."""
    frontier = dict.fromkeys(starts, 1)
    visited = set(starts) if counts_starts else set()
    hops = 0
    yield from ((node, 0, 1) for node in visited)
    while frontier:
        next_frontier, hops = {}, hops + 1
        for node, path_count in frontier.items():
            for target, edge_count in adjacency[node].items():
                if target not in visited:
                    total = next_frontier.get(target, 0) + path_count * edge_count
                    next_frontier[target] = min(total, _MAX_PATH_COUNT + 1)
        visited.update(next_frontier)
        for node, path_count in next_frontier.items():
            yield node, hops, path_count if path_count <= _MAX_PATH_COUNT else None
        frontier = next_frontier
