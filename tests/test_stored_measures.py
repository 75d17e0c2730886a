"""Tests for creating, updating and evaluating registry measures against hand-computed values."""

from pathlib import Path

import pytest

from tenantlens.errors import SPARK_ERRORS
from tenantlens.models import jobs as models
from tenantlens.semantic import jobs
from tenantlens.semantic.definition import (
    Aggregate,
    DerivedMeasure,
    find_measure_references,
)
from tenantlens.semantic.formulas import StoredMeasure, compile_measures
from tenantlens.semantic.model import open_model
from tenantlens.semantic.registry import evaluate_measures_with_status
from tests.comparing import assert_rows
from tests.tenants import item, make_request, write_tenant

BY_STATUS = ["orders[o_orderstatus]"]
SALES = {
    "lineitem": [
        {
            "l_orderkey": order,
            "l_quantity": quantity,
            "l_discount": discount,
            "l_partkey": 1,
        }
        for order, quantity, discount in [
            (1, 1.0, 0.5),
            (1, 1.0, 0.5),
            (1, 4.0, 0.25),
            (2, None, 0.0),
            (9, 3.0, 0.0),
        ]
    ],
    "orders": [
        {"o_orderkey": key, "o_orderstatus": status, "o_totalprice": 12.0}
        for key, status in [(1, "F"), (2, "O"), (3, "P")]
    ],
    "part": [{"p_partkey": 1, "p_type": "ten letter"}],
}


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    return write_tenant(tmp_path_factory.mktemp("sales"), SALES)


def make_lineitem_measures(expressions):
    return [StoredMeasure(name, "lineitem", expr) for name, expr in expressions.items()]


def evaluate(spark, data_dir, measures, group_by=BY_STATUS):
    """Return the values keyed by measure and group, and the error messages keyed by measure."""
    rows = evaluate_measures_with_status(
        open_model(spark, data_dir), measures, group_by
    ).collect()
    values = {row.measure_name: {} for row in rows if row.status == "ok"}
    for row in rows:
        values.get(row.measure_name, {})[
            row[1] if group_by else None
        ] = row.measure_value
    errors = {row.measure_name: row.problem for row in rows if row.status == "invalid"}
    assert len(rows) == len(errors) + sum(map(len, values.values()))
    return values, errors


def test_edits_persist_and_propagate_to_dependent_measures(spark, sales, output_dir):
    def apply_edit(job, name, expression, **options):
        options |= {"name": name, "expression": expression, "output_dir": output_dir}
        return job(spark, sales, **options).first().status

    def get_status_and_value():
        result_df = jobs.evaluate_registry(
            spark, sales, measures=["Twice"], output_dir=output_dir
        )
        return tuple(result_df.select("status", "measure_value").first())

    assert jobs.evaluate_registry(spark, sales, output_dir=output_dir).collect() == []
    assert (
        apply_edit(jobs.create_measure, "Twice", "2 * [Top]", table="lineitem")
        == "created"
    )
    assert get_status_and_value() == ("invalid", None)
    assert (
        apply_edit(jobs.create_measure, "Top", "max(l_quantity)", table="lines")
        == "missing_table"
    )
    assert apply_edit(jobs.update_measure, "Top", "1") == "missing_measure"
    assert (
        apply_edit(jobs.create_measure, "Top", "max(l_quantity)", table="lineitem")
        == "created"
    )
    assert (
        apply_edit(jobs.create_measure, "Top", "count(*)", table="orders") == "exists"
    )
    assert (
        apply_edit(jobs.create_measure, "Top", "0", table="orders", model_id="other")
        == "created"
    )
    assert get_status_and_value() == ("ok", 8.0)
    assert (
        apply_edit(jobs.update_measure, "Top", "percentile(l_quantity, 0.5)")
        == "updated"
    )
    assert get_status_and_value() == ("ok", 4.0)


def test_measures_from_catalogs_and_logged_requests_are_evaluated(
    spark, tenant_of, output_dir
):
    catalog_measure = {
        "table_name": "lineitem",
        "measure_name": "Sum",
        "measure_expression": "0",
    }
    update = {"model_name": "Sales", "measure_name": "Sum"}
    update["measure_expression"] = "SUM('lineitem'[l_quantity])"
    data_dir = tenant_of(
        **SALES,
        model_catalogs=[{"model_id": "m", "measure_list": [catalog_measure]}],
        workspace_items=[item("m", "SemanticModel", "Sales")],
        job_requests=[make_request(1, 0, "update_measure", **update)],
    )
    models.update_measures(spark, data_dir, output_dir=output_dir)
    result_df = jobs.evaluate_registry(
        spark, data_dir, model_id="m", output_dir=output_dir
    )
    assert_rows(result_df, [("Sum", "ok", 9.0, None)])


def test_any_aggregate_can_reference_measures_and_related_columns(spark, sales):
    expected = {
        "Mean": ("avg(l_quantity) -- not [Cited]", [2.0, None, 3.0]),
        "mean": ("max_by(l_discount, l_quantity)", [0.25, None, 0.0]),
        "High": ("percentile(l_quantity, array(0.75))[0]", [2.5, None, 3.0]),
        "a]b": ("count_if('[Mean]' = '[' || 'Mean]')", [3.0, 1.0, 1.0]),
        "Spread": ("max(l_quantity) - [Mean] + [a]]b]", [5.0, None, 1.0]),
        "Above": ("count_if(l_quantity >= [Mean])", [1.0, 0.0, 1.0]),
        "Volume": ("sum(l_quantity * length(part[p_type]))", [60.0, None, 30.0]),
        "Share": ("sum(l_quantity) / [Total]", [0.5, None, None]),
        "One": ("1", [1.0, 1.0, 1.0]),
    }
    measures = make_lineitem_measures(
        {name: expr for name, (expr, _) in expected.items()}
    )
    measures.append(StoredMeasure("Total", "orders", "sum(o_totalprice)"))
    measures.append(StoredMeasure("Both", "part", "nvl([Total], 0) + nvl([Mean], 0)"))
    values, errors = evaluate(spark, sales, measures)
    assert errors == {}
    assert values.pop("Total") == dict.fromkeys("FOP", 12.0)
    assert values.pop("Both") == {"F": 14.0, "O": 12.0, "P": 12.0, None: 3.0}
    assert values == {
        name: dict(zip(["F", "O", None], group_values, strict=True))
        for name, (_, group_values) in expected.items()
    }
    assert evaluate(spark, sales, measures, [])[0]["Above"] == {None: 2.0}

    plan = compile_measures(
        open_model(spark, sales), measures, ["Spread", "Above", "Both"]
    ).measures
    assert (plan["Spread"].cites, plan["Above"].cites) == ((), ("Mean",))
    assert (type(plan["Spread"]), type(plan["Both"])) == (Aggregate, DerivedMeasure)


def test_each_invalid_measure_returns_one_row_without_failing_valid_measures(
    spark, sales
):
    invalid_cases = {
        "Column": ("sum(nothing)", "UNRESOLVED_COLUMN"),
        "Function": ("CALCULATE(sum(l_quantity))", "UNRESOLVED_ROUTINE"),
        "Syntax": ("1) + (2", "PARSE_SYNTAX_ERROR"),
        "Plain": ("l_quantity", "MISSING_GROUP_BY"),
        "Rows": ("explode(collect_list(l_quantity))", "GENERATOR"),
        "Text": ("max(l_returnflag)", "not a number"),
        "Zero": ("sum(l_quantity / l_discount)", "DIVIDE_BY_ZERO"),
        "After Zero": ("[Zero] + [Good]", "DIVIDE_BY_ZERO"),
        "Pattern": ("count_if(string(l_quantity) RLIKE '(')", "Unclosed group"),
        "Dead": ("[Gone] + 1", "cites [Gone]"),
        "Ping": ("[Pong]", "itself"),
        "Pong": ("[Ping] + count(*)", "itself"),
        "After Ping": ("[Ping]", "cites [Ping]"),
        "Empty": (None, "no expression"),
        "Twin": ("1", "more than one way"),
    }
    measures = make_lineitem_measures(
        {"Good": "count(*)"} | {name: expr for name, (expr, _) in invalid_cases.items()}
    )
    measures += [*make_lineitem_measures({"Twin": "2", "Good": "count(*)"})]
    measures += [
        StoredMeasure("Parts", "part", "count(*)"),
        StoredMeasure("Lost", "x", "count(*)"),
    ]
    expected_errors = {name: message for name, (_, message) in invalid_cases.items()}
    expected_errors |= {"Parts": "No route", "Lost": "Unknown table"}
    values, errors = evaluate(spark, sales, measures)
    assert values == {"Good": {"F": 3.0, "O": 1.0, None: 1.0}}
    assert errors.keys() == expected_errors.keys()
    assert [
        (name, message)
        for name, message in errors.items()
        if expected_errors[name] not in message
    ] == []


def test_corrupt_file_raises_instead_of_marking_measure_invalid(spark, tenant_of):
    data_dir = tenant_of(**SALES)
    model = open_model(spark, data_dir)
    (file_uri,) = model.table("lineitem").inputFiles()
    # Simulate a corrupt data file.
    Path(file_uri.removeprefix("file:")).write_bytes(b"lost")
    with pytest.raises(SPARK_ERRORS, match="FAILED_READ_FILE"):
        evaluate_measures_with_status(
            model, make_lineitem_measures({"Sum": "sum(l_quantity)"}), []
        )


def test_repeated_measure_references_do_not_expand_exponentially(spark, sales):
    chain = {f"m{n}": f"[m{n - 1}] + [m{n - 1}]" for n in range(1, 41)}
    measures = make_lineitem_measures({"m0": "count(*)"} | chain)
    result_df = evaluate_measures_with_status(
        open_model(spark, sales), measures, [], ["m40"]
    )
    assert_rows(result_df, [("m40", "ok", 5.0 * 2**40, None)])


def test_reference_parsing_ignores_subscripts_strings_and_comments():
    expression = "a[0] + f(x)[1][2] + `[b]`[3] + '[c]' /* [d] */ + [e] * ([f]) - [e]"
    assert find_measure_references(expression) == ["e", "f"]
