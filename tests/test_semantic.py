"""Tests for measures, join paths and cache warming, using a test-defined semantic model."""

import json
from dataclasses import replace

import pytest

from tenantlens.semantic import jobs, warming
from tenantlens.semantic.definition import (
    DerivedMeasure,
    Measure,
    ModelColumn,
    ModelDefinition,
    ModelError,
    Relationship,
)
from tenantlens.semantic.model import SemanticModel, open_model
from tenantlens.semantic.statistics import estimated_cardinalities, exact_cardinalities
from tenantlens.semantic.summaries import summarize, top_rows
from tenantlens.statements import build_statement
from tests.comparing import assert_rows, query_duckdb, to_sorted_rows


def link(name, from_col, to_col, active=True):
    return Relationship(
        name, ModelColumn.parse(from_col), ModelColumn.parse(to_col), active
    )


TRIPS_MODEL = ModelDefinition(
    tables=["trip", "city", "land"],
    relationships=[
        link("origin", "trip[from id]", "city[id]"),
        link("destination", "trip[to.id]", "city[id]", active=False),
        link("land", "city[land]", "land[id]"),
    ],
    measures={
        "Km": Measure("trip", "sum", "km"),
        "Mean Km": Measure("trip", "avg", "km"),
        "Median Km": Measure("trip", "median", "km"),
        "Lengths": Measure("trip", "count_distinct", "km"),
        "Origins": Measure("trip", "count_distinct", "`from id`"),
        "People": Measure("city", "sum", "people"),
        "Km / Head": DerivedMeasure("try_divide([Km], [People])"),
        "Metres per Head": DerivedMeasure("1000 * [Km / Head]"),
        "Loop": DerivedMeasure("[Loop] + 1"),
    },
    perspectives={"Places": ["city[name]", "land[name]"]},
)


@pytest.fixture
def model(spark):
    tables = {
        "trip": (
            [
                (1, 2, 10.0),
                (1, 2, 10.0),
                (1, 3, 40.0),
                (2, 1, None),
                (9, 1, 5.0),
                (None, 1, 1.0),
            ],
            "`from id` bigint, `to.id` bigint, km double",
        ),
        "city": (
            [(1, "Aa", "x", 2), (2, "Bb", "x", 4), (3, "Cc", "y", 1)],
            "id int, name string, land string, people int",
        ),
        "land": ([("x", "Xland"), ("y", "Yland")], "id string, name string"),
    }
    return SemanticModel(
        spark, TRIPS_MODEL, lambda name: spark.createDataFrame(*tables[name])
    )


def test_parses_quoted_and_unquoted_column_references():
    assert ModelColumn.parse("'t'[c]") == ModelColumn.parse("t[c]") == ("t", "c")
    assert ModelColumn.parse("'O'Neil [x]'[a [b]]") == ("O'Neil [x]", "a [b]")


def test_measures_from_different_tables_do_not_fan_out(model):
    result_df = summarize(model, ["land[name]"], ["Km", "People", "Metres per Head"])
    assert result_df.columns == ["name", "km", "people", "metres_per_head"]
    assert_rows(
        result_df,
        [("Xland", 60.0, 6, 1e4), ("Yland", None, 1, None), (None, 6.0, None, None)],
    )


def test_one_and_two_stage_aggregations_match_and_drop_empty_groups(model):
    group_cols = ["land[name]", "city[name]"]
    two_stage_df = summarize(model, group_cols, {"Mean": "Mean Km"})
    assert two_stage_df.columns == ["land_name", "city_name", "Mean"]
    assert_rows(two_stage_df, [("Xland", "Aa", 20.0), (None, None, 3.0)])
    one_stage_df = summarize(model, group_cols, ["Mean Km", "Median Km"])
    assert_rows(one_stage_df, [("Xland", "Aa", 20.0, 10.0), (None, None, 3.0, 3.0)])


@pytest.mark.parametrize(
    ("key_type", "repeated_id"), [("bigint", "1"), ("string", "01")]
)
def test_distinct_key_count_per_group_handles_duplicates_and_nulls(
    spark, key_type, repeated_id
):
    trips = [
        (1, 1.0),
        (1, 1.0),
        (1, None),
        (2, 1.0),
        (3, 1.0),
        (9, 1.0),
        (None, 1.0),
        (None, 2.0),
    ]
    cities = [
        ("1", "Aa"),
        (repeated_id, "Aa"),
        ("1", "Bb"),
        ("2", "Aa"),
        ("3", None),
        (None, "Cc"),
    ]
    tables = {
        "trip": spark.createDataFrame(trips, "`from id` bigint, km double"),
        "city": spark.createDataFrame(cities, "id string, name string").selectExpr(
            f"{key_type}(id) AS id", "name", "map('size', 1) AS tags"
        ),
    }

    def count_origins(group_by, *extra_measures, **table_overrides):
        model = SemanticModel(spark, TRIPS_MODEL, (tables | table_overrides).get)
        return summarize(model, group_by, ["Origins", *extra_measures])

    group_cols = ["city[name]", "trip[km]"]
    matched_rows = [("Aa", 1.0, 2), ("Aa", None, 1), ("Bb", 1.0, 1), ("Bb", None, 1)]
    assert_rows(
        count_origins(group_cols), [*matched_rows, (None, 1.0, 2), (None, 2.0, 0)]
    )
    assert_rows(
        count_origins(["city[name]"], "Km"),
        [("Aa", 2, 5.0), ("Bb", 1, 2.0), (None, 2, 5.0)],
    )
    assert count_origins(["city[tags]"]).where("tags IS NOT NULL").first().origins == 3
    assert_rows(
        count_origins(["city[name]"], city=tables["city"].limit(0)), [(None, 4)]
    )
    assert count_origins(group_cols, trip=tables["trip"].limit(0)).isEmpty()


def test_inactive_relationship_can_be_activated(model):
    model.definition = TRIPS_MODEL.activating(["destination"])
    assert_rows(
        summarize(model, ["city[name]"], ["Km"]),
        [("Aa", 6.0), ("Bb", 20.0), ("Cc", 40.0)],
    )


def test_top_rows_excludes_unmatched_facts(model):
    result_df = top_rows(model, "city[id]", ["name"], ["Lengths", "Km"], 5)
    assert_rows(result_df, [(1, 1, "Aa", 2, 60.0), (2, 2, "Bb", 0, None)])


@pytest.mark.parametrize(
    ("group_by", "measures", "message"),
    [
        (["city[name]"], ["km"], "Unknown measure"),
        (["city[Name]"], ["Km"], "no column"),
        (["town[name]"], ["Km"], "Unknown table"),
        (["name"], ["Km"], "not of the form"),
        (["trip[km]"], ["People"], "No route"),
        ([], ["Loop"], "in terms of itself"),
        (["city[name]", "land[name]"], [], "exactly one table"),
    ],
)
def test_rejects_invalid_queries(model, group_by, measures, message):
    with pytest.raises(ModelError, match=message):
        summarize(model, group_by, measures)


def test_rejects_ambiguous_join_paths(model):
    all_active = [
        replace(relationship, active=True) for relationship in TRIPS_MODEL.relationships
    ]
    model.definition = replace(TRIPS_MODEL, relationships=all_active)
    with pytest.raises(ModelError, match="More than one route"):
        summarize(model, ["land[name]"], ["Km"])


@pytest.mark.parametrize("measure", ["Revenue", "Order Total"])
def test_evaluate_measure_uses_active_relationships(spark, scrambled, measure):
    by_nation = {"group_by": ["nation[n_name]"]}
    assert_rows(
        jobs.evaluate_measure(spark, scrambled, measure=measure, **by_nation),
        jobs.summarize_columns(spark, scrambled, measures=[measure], **by_nation),
    )


def test_model_file_overrides_bundled_model(spark, tenant_of, tmp_path):
    measure = {"table": "orders", "aggregate": "max", "of": "2 * o_totalprice"}
    path = tmp_path / "model.json"
    path.write_text(
        json.dumps({"tables": ["orders"], "measures": {"Twice Top": measure}})
    )
    data_dir = tenant_of(
        orders=[{"o_orderstatus": "F", "o_totalprice": p} for p in (1.0, 4.0)]
    )
    result_df = jobs.evaluate_stored_measures(
        spark, data_dir, group_by=["orders[o_orderstatus]"], model_file=str(path)
    )
    assert result_df.first().asDict() == {"o_orderstatus": "F", "twice_top": 8.0}


def test_query_uses_cached_columns_without_changing_results(model):
    def build_query():
        return summarize(model, ["land[name]"], ["Km"])

    uncached_rows = to_sorted_rows(build_query())
    tables = warming.perspective_tables(model, "Places", add_keys=True)
    assert {name: df.columns for name, df in tables.items()} == {
        "city": ["land", "name"],
        "land": ["id", "name"],
    }
    warming.warm_cache(model, model.perspective_columns("Places", add_keys=True))
    assert (
        "InMemoryTableScan"
        in build_query()._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_rows(build_query()) == uncached_rows
    warming.release(model)
    assert to_sorted_rows(build_query()) == uncached_rows


def test_clear_data_tables_unpersists_tables_cached_by_earlier_job(spark, scrambled):
    tables = warming.perspective_tables(
        open_model(spark, scrambled), "Shipping", add_keys=True
    )
    jobs.warm_data_tables(spark, scrambled)
    assert all(df.storageLevel.useMemory for df in tables.values())
    assert jobs.clear_data_tables(spark, scrambled).count() == 3
    assert not any(df.storageLevel.useMemory for df in tables.values())


def test_later_job_reads_fact_and_dimension_tables_from_cache(spark, scrambled):
    def build_query():
        options = {"group_by": ["customer[c_mktsegment]"], "measures": ["Order Count"]}
        return jobs.summarize_columns(spark, scrambled, **options)

    def count_in_memory_scans():
        return (
            build_query()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("InMemoryTableScan")
        )

    uncached_rows = to_sorted_rows(build_query())
    jobs.warm_data_tables(spark, scrambled)
    assert (count_in_memory_scans(), to_sorted_rows(build_query())) == (
        3,
        uncached_rows,
    )
    jobs.clear_data_tables(spark, scrambled)
    assert count_in_memory_scans() == 0


def test_cardinality_normalizes_zeros_and_nans_but_not_strings(spark):
    values = zip(
        [0.0, -0.0, float("nan"), -float("nan"), None], ["é", "e\u0301", "É", "é ", "é"]
    )
    rows = [(number, text, None) for number, text in values]
    tables = {"t": spark.createDataFrame(rows, "`a.b` double, c string, d date")}
    assert_rows(
        exact_cardinalities(tables),
        [("t", "c", 4, 1), ("t", "a.b", 2, 2), ("t", "d", 0, 3)],
    )
    assert_rows(
        estimated_cardinalities(tables),
        [("t", "c", 5, 0, 4), ("t", "a.b", 5, 1, 2), ("t", "d", 5, 5, 0)],
    )


def test_cardinality_estimates_are_close_to_exact_counts(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    counts = query_duckdb(data_dir, build_statement("column_statistics"))
    exact = {row[:2]: row[2] for row in to_sorted_rows(counts)}
    estimates = jobs.column_statistics_approx(spark, data_dir).collect()
    assert {row[:2]: row.cardinality for row in estimates} == pytest.approx(
        exact, rel=0.03
    )
    assert all(row.cardinality <= row.row_count - row.null_count for row in estimates)
