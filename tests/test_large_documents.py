"""Tests for very large rows. Jobs that copy a document to each exploded row run out of memory."""

import json

import pytest

from tenantlens.functions.json_text import MAX_STRING_LENGTH
from tenantlens.models import jobs as models
from tenantlens.reports import jobs as reports
from tenantlens.sources.jobs import unreadable_definitions
from tenantlens.usage.jobs import field_usage
from tests.tenants import make_fetch, item, payload, write_tenant

PARTS = 12_000
PADDING = "x" * 200


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    names = [f"{index}{PADDING}" for index in range(PARTS)]

    def make_container(name):
        field = {
            "Column": {"Property": name, "Expression": {"SourceRef": {"Source": "t"}}}
        }
        query = {"From": [{"Name": "t", "Entity": "T"}], "Select": [field]}
        config = {"singleVisual": {"projections": {}, "prototypeQuery": query}}
        return {"config": json.dumps(config), "filters": "[{}]"}

    state = {"sections": {"p": {"visualContainers": dict.fromkeys(names, {})}}}
    report = {
        "config": json.dumps({"bookmarks": [{"explorationState": state}]}),
        "sections": [
            {
                "visualContainers": [
                    *map(make_container, names),
                    *[{"config": ""}] * PARTS,
                ]
            }
        ],
    }
    culture = {"Entities": {"e": {"Terms": [{name: {}} for name in names]}}}
    catalog = {
        "model_id": "m",
        "role_list": [{"member_list": names}],
        "culture_list": [{"linguistic_json": json.dumps(culture)}],
    }
    tables = {
        "item_definitions": [make_fetch("r", 0, payload(report))],
        "workspace_items": [item("r", "Report", "Large", bound_model_id="m")],
        "model_catalogs": [catalog],
    }
    return write_tenant(tmp_path_factory.mktemp("large"), tables)


@pytest.mark.parametrize(
    "job",
    [
        reports.report_visuals,
        reports.report_visual_objects,
        reports.report_visual_filters,
        reports.report_bookmarks,
        reports.report_parse_errors,
        field_usage,
        models.list_synonyms,
        models.role_members,
    ],
)
def test_large_document_yields_one_row_per_element(spark, data_dir, job):
    assert job(spark, data_dir).toArrow().num_rows == PARTS


def test_files_exceeding_parser_limits_are_reported_without_blocking_others(
    spark, tenant_of
):
    def make_nested_json(depth):
        return '{"a":' * depth + '"]}"' + "}" * depth

    # The oversized and malformed documents are synthetic test data.
    chunk = "x" * (MAX_STRING_LENGTH // 2 + 100_000)
    cases = {
        "ok": [
            {"notes": [chunk, chunk]},
            make_nested_json(999),
            {"k" * 50_000: int("9" * 1000)},
        ],
        "too_large": [{"notes": chunk + chunk}, '{"cut": "' + chunk + chunk],
        "too_deep": [make_nested_json(1000)],
        "long_key": [{"k" * 50_001: 1}],
        "long_number": [{"n": int("9" * 1001)}],
        "unreadable": [
            make_nested_json(999)[:-1],
            '{"a": "' + '[\\"' * 2000 + "9" * 2000,
            "[]",
        ],
    }
    files = {
        f"{status} {n}": doc
        for status, docs in cases.items()
        for n, doc in enumerate(docs)
    }
    data_dir = tenant_of(
        workspace_items=[item(name, "Report", name) for name in files],
        item_definitions=[
            make_fetch(name, 0, payload(doc)) for name, doc in files.items()
        ],
    )
    statuses = {name: name.split()[0] for name in files}
    backups_df = reports.get_report_json(spark, data_dir).select("report_id", "status")
    assert dict(backups_df.collect()) == statuses
    assert len(reports.report_summary(spark, data_dir).collect()) == len(cases["ok"])
    reasons = dict(
        unreadable_definitions(spark, data_dir).select("item_id", "reason").collect()
    )
    assert reasons == {
        name: status.replace("unreadable", "not_a_json_object")
        for name, status in statuses.items()
        if status != "ok"
    }
