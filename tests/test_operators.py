"""Tests for the reusable operators, checked against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, lit, spark_partition_id, struct

from tenantlens.operators.graph import STEPS_PER_TASK, distances_from, shortest_paths
from tenantlens.operators.joins import fan_out, flag_exists, lookup
from tenantlens.operators.latest import apply_latest_changes
from tenantlens.operators.ordering import with_row_number, pair_consecutive_times
from tenantlens.operators.rowsets import (
    filter_by_values,
    preview,
    run_sql,
    select_columns,
)
from tests.comparing import assert_rows
from tests.tenants import timestamp_at

EDGE_SCHEMA = "graph int, source int, target int"


def largest_task_share(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def reference_bfs(edges, graph_id, start_nodes):
    """Map each node reachable in one or more hops to its distance and shortest path count."""
    visited, frontier, hops = {}, Counter(set(start_nodes)), 0
    while frontier:
        hops, next_frontier = hops + 1, Counter()
        for edge_graph_id, source, target in edges:
            if (
                edge_graph_id == graph_id
                and source in frontier
                and target not in visited
            ):
                next_frontier[target] += frontier[source]
        visited |= {
            node: (hops, path_count) for node, path_count in next_frontier.items()
        }
        frontier = next_frontier
    return visited


@pytest.fixture
def edges():
    """Return edges of random graphs (cycles, self-loops, parallel edges) and a 70-node ring."""
    rng = random.Random(0)
    random_edges = [
        (g, rng.randrange(14), rng.randrange(14))
        for g in range(8)
        for _ in range(g * 5)
    ]
    return random_edges + [(9, n, (n + 1) % 70) for n in range(70)]


def edges_to_graphs(edges_df):
    """Aggregate `EDGE_SCHEMA` rows into one row per graph, always including nodes 0 and 3."""
    return edges_df.groupBy("graph").agg(
        expr("concat(collect_set(source), collect_set(target), array(0, 3)) AS nodes"),
        expr("collect_list(struct(source, target)) AS edges"),
    )


def with_start_nodes(graphs_df, *start_nodes):
    search = struct(lit(0).alias("origin"), lit([*start_nodes]))
    return graphs_df.withColumn("searches", array(search))


@pytest.mark.parametrize("steps_per_task", [2, STEPS_PER_TASK])
def test_shortest_paths_match_breadth_first_search(
    spark, edges, monkeypatch, steps_per_task
):
    monkeypatch.setattr("tenantlens.operators.graph.STEPS_PER_TASK", steps_per_task)
    expected = [
        (graph_id, source, target, *path_stats)
        for graph_id, source in {edge[:2] for edge in edges}
        for target, path_stats in reference_bfs(edges, graph_id, [source]).items()
    ]
    assert_rows(
        shortest_paths(edges_to_graphs(spark.createDataFrame(edges, EDGE_SCHEMA))),
        expected,
    )


def test_path_count_is_null_only_on_bigint_overflow(spark):
    chain = [(0, n, n + 1) for n in range(9)] * 256
    paths_df = shortest_paths(
        edges_to_graphs(spark.createDataFrame(chain, EDGE_SCHEMA))
    ).drop("graph")
    in_range_rows = [(n, n + 7, 7, 2**56) for n in range(3)]
    overflow_rows = [(0, 8, 8, None), (1, 9, 8, None), (0, 9, 9, None)]
    assert_rows(paths_df.where("hops > 6"), in_range_rows + overflow_rows)


def test_large_graph_searches_are_distributed_across_tasks(spark):
    chain_df = spark.range(3000).selectExpr(
        "0 AS graph", "id AS source", "id + 1 AS target"
    )
    paths_df = shortest_paths(edges_to_graphs(chain_df.where("source % 300 > 0")))
    assert largest_task_share(paths_df) < 0.14


def test_distances_match_breadth_first_search(spark, edges):
    start_stats = {0: (0, 1), 3: (0, 1)}
    expected = [
        (graph_id, node, hops)
        for graph_id in range(10)
        for node, (hops, _) in (
            reference_bfs(edges, graph_id, start_stats) | start_stats
        ).items()
    ]
    graphs_df = edges_to_graphs(
        spark.createDataFrame([*edges, (0, None, 0), (8, 0, None)], EDGE_SCHEMA)
    )
    assert_rows(
        distances_from(with_start_nodes(graphs_df, 0, 0, 3, 99)).drop("origin"),
        expected,
    )


def test_distances_avoid_quadratic_blowup_on_high_degree_nodes(spark):
    spokes_df = spark.range(1, 100_001).selectExpr("0 AS graph", "int(id) AS node")
    edges_df = spokes_df.selectExpr(
        "graph", "stack(2, node, 0, 0, -node) AS (source, target)"
    )
    counts_df = (
        distances_from(with_start_nodes(edges_to_graphs(edges_df), 1))
        .groupBy("distance")
        .count()
    )
    assert_rows(counts_df, [(0, 1), (1, 1), (2, 100_000)])


@pytest.mark.parametrize("groups", [["key"], []])
def test_row_numbers_are_consecutive_across_partitions(spark, with_settings, groups):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [(rng.choice(["hot"] * 6 + ["a", "z", None]), value) for value in range(500)]
    expected = [
        (key, value, sum(v >= value and (k == key or not groups) for k, v in rows))
        for key, value in rows
    ]
    df = spark.createDataFrame(rows, "key string, value int")
    assert_rows(with_row_number(df, groups, [desc("value")], "n"), expected)


def test_consecutive_times_are_paired_across_minute_boundaries(spark):
    seconds = {"a": [-1, 0, 0.000001, 59.9, 60, 61, 4000], "b": [30], "c": [5, 100]}
    events = [
        (key, timestamp_at(second))
        for key, times in seconds.items()
        for second in times
    ]
    expected = [
        (key, timestamp_at(later), timestamp_at(earlier))
        for key, times in seconds.items()
        for earlier, later in itertools.pairwise(times)
    ]
    df = spark.createDataFrame(events, "key string, time timestamp")
    assert_rows(pair_consecutive_times(df, "key", "time", "before"), expected)


def test_lookup_uses_skew_join_between_aggregations(spark, with_settings):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id), 1) AS key", "xxhash64(id) AS value"
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("largest"))
    counts_df = (
        lookup(df, max_df, ["key"])
        .groupBy("key")
        .agg(expr("count_if(value < largest) n"))
    )
    result_df = counts_df.where("n > 0")
    assert [tuple(row) for row in result_df.collect()] == [(0, 29_999)]
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("many", "entries"), [(3000, 1000), (3, 300_000), (300_000, 3)]
)
def test_fan_out_distributes_hot_key_output_across_tasks(spark, many, entries):
    left_df = spark.range(-9, many).selectExpr("nullif(least(id, 0), -4) AS key", "id")
    right_df = spark.range(-6, entries).selectExpr(
        "nullif(least(id, 0), -4) AS key", "id AS entry"
    )
    joined_df = fan_out(left_df, right_df, ["key"])
    checksums = ("count(*)", "sum(hash(id, entry))")
    assert_rows(
        joined_df.selectExpr(*checksums),
        left_df.join(right_df, "key").selectExpr(*checksums),
    )
    assert largest_task_share(joined_df) < 0.3


def test_flag_exists_does_not_duplicate_rows_or_match_null_keys(spark):
    left_df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    right_df = spark.createDataFrame([(1,), (1,), (None,)], "key bigint")
    assert_rows(
        flag_exists(left_df, right_df, ["key"], "found"),
        [(1, True), (2, False), (None, False)],
    )


def test_apply_latest_changes_ignores_stale_updates(spark):
    schema = "key int, value string, turn int"
    target_df = spark.createDataFrame(
        [(1, "old", None), (2, "kept", 5), (3, "idle", None)], schema
    )
    changes_df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 2), (2, "late", 4), (9, "x", 1)], schema
    )
    merged_df = apply_latest_changes(target_df, changes_df, ["key"], ["turn"])
    assert_rows(merged_df, [(1, "b", 2), (2, "kept", 5), (3, "idle", None)])


def test_rowset_helpers(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], ["n.1", "name"])
    assert_rows(filter_by_values(df, name=["a", "b"], **{"n.1": 2}), [(2, "b")])
    assert filter_by_values(df, name=None).count() == 3
    assert_rows(preview(df, 2), [(1, "a"), (2, "b")])
    assert select_columns(df, {"Big Name": "upper(name)"}).first().asDict() == {
        "Big Name": "C"
    }
    assert run_sql(spark, "SELECT count(*) FROM {t}", {"t": lambda: df}).first()[0] == 3
    with pytest.raises(ValueError, match="Unknown tables"):
        run_sql(spark, "SELECT * FROM {other}", {"t": lambda: df})
    with pytest.raises(ValueError, match="negative"):
        preview(df, -1)


@pytest.mark.parametrize("source", ["{t}", "VALUES (1)"])
def test_run_sql_ignores_braces_in_strings_and_comments(spark, source):
    query = rf"""SELECT '12' RLIKE '[0-9]{{2}}', "{{t}}", 'it\'s {{', r'\', '}}' AS `{{u}}` -- {{v}}
        FROM /* {{w}} */ {source}"""
    result_df = run_sql(spark, query, {"t": lambda: spark.range(1)})
    assert tuple(result_df.first()) == (True, "{t}", "it's {", "\\", "}")
