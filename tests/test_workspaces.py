"""Tests for workspace job filters and guardrail limit parsing."""

import pytest
from pyspark.errors import SparkRuntimeException

from tenantlens.workspaces import jobs
from tests.comparing import assert_rows
from tests.tenants import item, make_response, workspace


@pytest.fixture
def data_dir(tenant_of):
    html = """<table><tr><th>SKUs<th>A<th>B<th>C
        <tr><td>C2/ D1<td>1,200.5<td>NaN<tr><td>C20<td>1d<td>-3<td>Unlimited</table>"""
    return tenant_of(
        capacities=[
            {"capacity_id": "ca", "sku": "C2"},
            {"capacity_id": "cb", "sku": "C20"},
        ],
        workspaces=[workspace("w1", "One", "CA"), workspace("w2", "Two", "CB")],
        workspace_items=[item("a", "App", "A"), item("r", "Report", "R", "w2")],
        service_responses=[make_response(1, "guardrails", None, html)],
    )


def test_limit_value_parses_only_plain_decimals(spark, data_dir):
    assert_rows(
        jobs.sku_guardrails(spark, data_dir, sku="C20").drop("sku"),
        [("A", "1d", None), ("B", "-3", -3.0), ("C", "Unlimited", None)],
    )


def test_workspace_filter_returns_matching_sku_and_limits(spark, data_dir):
    assert_rows(
        jobs.workspace_guardrails(spark, data_dir, workspace="One").select(
            "sku", "limit_value"
        ),
        [("C2", 1200.5), ("C2", None), ("C2", None)],
    )
    assert_rows(
        jobs.workspace_capacity(spark, data_dir, workspace="w2").select("sku"),
        [("C20",)],
    )


def test_inventory_filters_by_workspace_and_type(spark, data_dir, store):
    inventory_df = jobs.workspace_inventory(
        spark,
        data_dir,
        workspaces=["One", "w2"],
        item_types=["App"],
        output_dir=store.folder,
    )
    assert_rows(
        inventory_df, [("w1", "App", "One", 1, 1, 0), ("w2", None, "Two", 0, 0, 0)]
    )
    assert_rows(store.table("item_listing").read().select("item_id"), [("a",)])
    assert_rows(
        jobs.list_items(spark, data_dir, workspaces=["Two"]).select("item_id"), [("r",)]
    )


def test_sku_header_is_configurable(spark, tenant_of):
    html = "<table><tr><th>Rows<th>Sizes<tr><td>5<td>C2</table>"
    data_dir = tenant_of(service_responses=[make_response(1, "guardrails", None, html)])
    limits_df = jobs.sku_guardrails(spark, data_dir, sku_header="Sizes")
    assert_rows(limits_df, [("C2", "Rows", "5", 5.0)])
    with pytest.raises(SparkRuntimeException, match="no column 'SKUs'"):
        jobs.sku_guardrails(spark, data_dir).collect()
