"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from tenantlens.memory.jobs import column_sizes
from tenantlens.models.jobs import direct_lake_check, fallback_reasons
from tenantlens.reports import jobs as reports
from tenantlens.reports.documents import StagedReports, parse_latest_reports
from tenantlens.reports.export import inventory_listings
from tenantlens.scratch import Scratch
from tenantlens.semantic.jobs import orders_by_supplier_nation, summarize_columns
from tenantlens.sources.tenant import Tenant
from tenantlens.usage.jobs import field_usage


@pytest.fixture
def plan_of(spark, scrambled, with_settings):
    with_settings({"spark.sql.maxMetadataStringLength": "10000"})
    return (
        lambda job: job(spark, scrambled)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("job", "json_layers"),
    [
        (reports.report_pages, 3),
        (reports.report_visuals, 2),
        (reports.report_visual_objects, 2),
        (reports.report_visual_filters, 3),
        (reports.report_bookmarks, 2),
        (reports.report_custom_visuals, 2),
        (reports.report_parse_errors, 3),
    ],
)
def test_report_listings_shuffle_once_and_parse_each_json_layer_once(
    plan_of, job, json_layers
):
    plan = plan_of(job)
    assert plan.count("Exchange") == 1
    assert plan.count("parseJson") == json_layers
    assert "EqualTo(file_path,report.json)" in plan


def test_field_usage_scans_definitions_once(plan_of):
    assert plan_of(field_usage).count("item_definitions.parquet") == 1


def test_join_key_count_shuffles_only_aggregates_after_join(plan_of, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    after_join, join, _ = plan_of(orders_by_supplier_nation).partition("SortMergeJoin")
    assert join and after_join.count("Exchange") == 1
    assert "distinct" not in after_join


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "Exchange" not in plan_of(fallback_reasons)
    assert "source_query" not in plan_of(direct_lake_check)
    assert "l_shipdate" not in plan_of(summarize_columns)
    sizes_plan = plan_of(column_sizes)
    assert (
        "records_count" not in sizes_plan
        and sizes_plan.count("column_segments.parquet") == 1
    )
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(column_type,BASIC_DATA\)", sizes_plan
    )


def test_exported_listings_skip_json_parsing_and_prune_fields(
    spark, scrambled, plan_of
):
    tenant = Tenant(spark, scrambled)
    with Scratch(spark) as scratch:
        staged = StagedReports(
            parse_latest_reports(tenant["item_definitions"]), scratch
        )
        listings = inventory_listings(tenant["workspace_items"])
        plans = {
            name: plan_of(lambda *_, name=name: listings[name](staged))
            for name in listings
        }
    assert not any("parseJson" in plan for plan in plans.values())
    schemas = {
        name: "".join(re.findall("ReadSchema: .*", plan))
        for name, plan in plans.items()
    }
    assert [name for name in schemas if "queryRef" in schemas[name]] == [
        "visual_objects"
    ]
    assert [name for name in schemas if "tabOrder" in schemas[name]] == ["visuals"]
    assert [name for name in schemas if "explorationState" in schemas[name]] == [
        "bookmarks"
    ]
