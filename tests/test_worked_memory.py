"""Tests for memory and usage jobs against rows hand-computed from the job definitions."""

import json

import pytest

from tenantlens.memory import jobs as memory
from tenantlens.reports.jobs import custom_visual_adoption
from tenantlens.scratch import Scratch
from tenantlens.usage import jobs as usage
from tests.comparing import assert_rows
from tests.tenants import (
    make_fetch,
    item,
    timestamp_at,
    payload,
    records,
    make_request,
    make_response,
    make_storage_column,
    workspace,
    write_tenant,
)

GIGABYTE = 2**30
MEASURES = "table_name measure_name measure_expression"
COLUMNS = "model_id column_id table_id explicit_name column_kind"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write the test tenant for the memory jobs.

    Model "m" has populated storage, "tie" has the same size, "zero" is empty and "lost" has no
    workspace item.
    """
    segments = records(
        "dimension_name table_id column_id segment_number used_size records_count",
        *[("T", "T (1)", "A (kg) (10)", 7, 100, 1_500_000)] * 2,
        ("T", "T (1)", "A (kg) (10)", 3, 40, 500_000),
        ("T", "T (old) (1)", "A (10)", 3, 30, None),
        ("T", "T (1)", "B (11)", 0, None, None),
        ("U", "U (2)", "A (10)", 0, 7, 1),
        ("U", "H$T (1)$A (kg) (10)", "POS", 0, 5, 9_000_000),
        ("T", "R$T (1)$link (10)", "X (10)", 0, 3, 1),
        ("T", "U$T$levels (10) ", "X (10)", 0, 2, 1),
    )
    access_stats = {
        "dictionary_temperature": 0.5,
        "dictionary_last_accessed": timestamp_at(1),
    }
    guardrails_html = """<table><tr><th>SKUs<th>Row groups per table<th>Rows per table (millions)
        <th>Max memory (GB)<th>Other<tr><td>C2<td>1<td>2<td>Unlimited<td>0</table>"""
    partitions = [{"storage_mode": "DirectLake"}]
    tables = {
        "column_segments": [row | {"model_id": "m"} for row in segments],
        "model_tables": records(
            "model_id table_id table_name",
            *[(m, 1, "T") for m in ("m", "tie", "zero", "lost")],
        ),
        "model_columns": records(
            COLUMNS,
            ("m", 10, 1, "A", "Data"),
            ("m", 11, 1, "B", "Calculated"),
            ("m", 12, 1, "a", "Data"),
            ("m", 13, 1, "Row", "RowNumber"),
            ("m", 14, 1, None, "Calculated"),
            ("m", 15, 9, "Homeless", "Data"),
            ("tie", 10, 1, "A", "Data"),
        ),
        "storage_columns": [
            *[make_storage_column("m", "T", "A", dictionary_size=20, **access_stats)]
            * 2,
            make_storage_column(
                "m", "T", "A", dictionary_size=999, column_type="HIERARCHY"
            ),
            make_storage_column("m", "T", "B", dictionary_isresident=False),
            make_storage_column("m", "T", "Row", dictionary_size=1, isrownumber=True),
            make_storage_column(
                "m", "S", "Z", measure_group_name="Shown", **access_stats
            ),
            make_storage_column("tie", "T", "A", dictionary_size=195),
            make_storage_column("zero", "T", "A", column_type="HIERARCHY"),
        ],
        "capacities": records("capacity_id sku", ("ca", "C9"), ("CA", "C2")),
        "workspaces": [workspace("w1", "One", "cA"), workspace("w2", "Two", "ca")],
        "workspace_items": [
            item("m", "SemanticModel", "M"),
            item("tie", "SemanticModel", "Tie"),
            item("zero", "SemanticModel", "Zero", "w2"),
        ],
        "model_catalogs": records(
            "model_id partition_list",
            ("m", partitions),
            ("zero", partitions),
            ("lost", partitions),
            ("tie", [{}]),
        ),
        "service_responses": [make_response(1, "guardrails", None, guardrails_html)],
    }
    return write_tenant(tmp_path_factory.mktemp("stored"), tables)


EXPECTED_MEMORY = {
    memory.column_sizes: [
        ("m", 10, "T", "A", 170, 30, 20, 5, 195, True, 0.5, timestamp_at(1)),
        ("m", 11, "T", "B", 0, 0, None, 0, 0, False, None, None),
        ("m", 12, "T", "a", None, None, None, 0, 0, None, None, None),
        ("tie", 10, "T", "A", None, None, 195, 0, 195, True, None, None),
    ],
    memory.hottest_columns: [
        ("m", 1, "Shown", "Z", None, None, True, 0.5, timestamp_at(1)),
        ("m", 2, "T", "A", None, 20, True, 0.5, timestamp_at(1)),
        ("m", 3, "T", "B", None, None, False, None, None),
        ("tie", 1, "T", "A", None, 195, True, None, None),
    ],
    memory.table_storage_breakdown: [
        ("m", "T", 170, 21, 0, 3, 2, 196, 196 / 208),
        ("m", "U", 7, 0, 5, 0, 0, 12, 12 / 208),
        ("m", "S", 0, 0, 0, 0, 0, 0, 0.0),
        ("tie", "T", 0, 195, 0, 0, 0, 195, 1.0),
        ("zero", "T", 0, 0, 0, 0, 0, 0, None),
    ],
    memory.segment_owners: [
        ("m", "T (1)", "A (kg) (10)", "data", 10, "1", 2, 140),
        ("m", "T (old) (1)", "A (10)", "data", 10, "old", 1, 30),
        ("m", "T (1)", "B (11)", "data", 11, "1", 1, 0),
        ("m", "U (2)", "A (10)", "data", 10, "2", 1, 7),
        ("m", "H$T (1)$A (kg) (10)", "POS", "column_hierarchy", 10, "1", 1, 5),
        ("m", "R$T (1)$link (10)", "X (10)", "relationship", 10, "1", 1, 3),
        ("m", "U$T$levels (10) ", "X (10)", "user_hierarchy", None, "10", 1, 2),
    ],
    memory.capacity_memory: [
        ("CA", "C2", 3, 2, 390, "m", 195),
        ("ca", "C9", 0, 0, 0, None, None),
    ],
    memory.guardrail_breaches: [
        ("m", "C2", "Row groups per table", 1.0, 2.0, True),
        ("m", "C2", "Rows per table (millions)", 2.0, 2.0, False),
        ("m", "C2", "Max memory (GB)", None, 195 / GIGABYTE, False),
        ("zero", "C2", "Row groups per table", 1.0, 0.0, False),
        ("zero", "C2", "Rows per table (millions)", 2.0, 0.0, False),
        ("zero", "C2", "Max memory (GB)", None, 0.0, False),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_MEMORY)
def test_memory_job_returns_expected_rows(spark, stored, job):
    assert_rows(job(spark, stored), EXPECTED_MEMORY[job])


def make_report_with_filters(*fields):
    """Build a report payload with a filter for each (object_type, table, name) field."""

    def make_expression(object_type, table, name):
        source_ref = {"SourceRef": {"Entity": table}}
        if object_type != "Hierarchy":
            return {object_type: {"Property": name, "Expression": source_ref}}
        hierarchy, level = name.split(".")
        hierarchy_expr = {
            "Hierarchy": {"Hierarchy": hierarchy, "Expression": source_ref}
        }
        return {"HierarchyLevel": {"Level": level, "Expression": hierarchy_expr}}

    return payload(
        {"filters": json.dumps([{"expression": make_expression(*f)} for f in fields])}
    )


@pytest.fixture(scope="module")
def used(spark, tmp_path_factory):
    """Write the test tenant for the usage jobs.

    Reports "full", "cites", "bare" and "damaged" are bound to model "m"; "astray" is bound to a
    model that does not exist.
    """
    column_names = [
        "shown",
        "many",
        "one",
        "level",
        "in]formula",
        "in rule",
        "Shown",
        "in]half",
    ]
    catalog = {
        "model_id": "m",
        "measure_list": records(
            MEASURES,
            ("T", "Top", "[Middle] + [Base] + [Gone]"),
            ("T", "Middle", "[Base] + [Deep]"),
            ("T", "Base", "SUM('O''Neil'[in]]formula]) + [in]half]"),
            ("T", "Deep", None),
            ("T", "Ping", "[Pong] + [Top]"),
            ("T", "Pong", "[Ping]"),
            ("U", "Pong", "O'Neil[x]"),
            ("T", None, "'O''Neil'[x]"),
        ),
        "relationship_list": records(
            "from_table from_column to_table to_column is_active",
            ("T", "many", "T", "one", False),
        ),
        "hierarchy_list": records(
            "table_name hierarchy_name level_name", ("T", "H", "level")
        ),
        "role_list": [{"rule_list": [{"filter_expression": "Other[in rule] = 1"}]}],
        "partition_list": records(
            "table_name storage_mode source_query",
            ("O'Neil", "DirectLake", "FACTS"),
            ("T", "DirectLake", "dims"),
            ("T", "Import", "idle"),
        ),
        "expression_list": [
            {"expression_name": "DatabaseQuery", "expression_text": '"h", "e"'}
        ],
    }
    full_report = make_report_with_filters(
        *[("Column", "T", "shown")] * 2,
        ("Hierarchy", "T", "H.level"),
        ("Measure", "Elsewhere", "Top"),
        ("Measure", "T", "shown"),
        ("Column", None, "Shown"),
    )
    reports = {
        "full": full_report,
        "astray": full_report,
        "bare": make_report_with_filters(),
        "damaged": None,
    }
    reports["cites"] = make_report_with_filters(("Measure", "U", "Middle"))
    lakehouse_tables = [
        {"name": name} for name in ("facts", "Facts", "facts", "dims", "idle", None)
    ]
    tables = {
        "model_catalogs": [catalog],
        "model_tables": records(
            "model_id table_id table_name", ("m", 1, "T"), ("new", 1, "T")
        ),
        "model_columns": records(
            COLUMNS,
            *[
                ("m", column_id, 1, name, "Data")
                for column_id, name in enumerate(column_names)
            ],
            ("new", 0, 1, "shown", "Data"),
        ),
        "item_definitions": [
            make_fetch(name, 0, content) for name, content in reports.items()
        ],
        "workspace_items": [
            item("new", "SemanticModel", "New"),
            *[
                item(n, "Report", n, bound_model_id="?" if n == "astray" else "m")
                for n in reports
            ],
        ],
        "job_requests": [
            make_request(
                request_id, 0, "rebind_report", report_name=name, model_name="New"
            )
            for request_id, name in enumerate(
                ["full", "full", "bare", "damaged", "unknown"]
            )
        ],
        "service_responses": [
            make_response(
                1,
                "lakehouse",
                "l",
                {"properties": {"sqlEndpointProperties": {"id": "e"}}},
            ),
            make_response(2, "lakehouse_tables", "l", {"data": lakehouse_tables}),
        ],
    }
    return write_tenant(tmp_path_factory.mktemp("used"), tables)


EXPECTED_USAGE = {
    usage.broken_report_fields: [
        ("full", "Measure", "Elsewhere", "Top", "m", "missing_table"),
        ("full", "Measure", "T", "shown", "m", "missing_object"),
        ("cites", "Measure", "U", "Middle", "m", "missing_table"),
    ],
    usage.rebind_impact: [
        (0, "full", "new", 4, 3, False),
        (1, "full", "new", 4, 3, False),
        (2, "bare", "new", 0, 0, True),
        (3, "damaged", "new", None, None, None),
    ],
    usage.unused_columns: [
        ("m", 6, "T", "Shown", 0, None),
        ("m", 7, "T", "in]half", 0, None),
        ("new", 0, "T", "shown", 0, None),
    ],
    usage.unused_measures: [
        ("m", "Top", "direct", 0),
        ("m", "Middle", "direct", 0),
        ("m", "Base", "indirect", 1),
        ("m", "Deep", "indirect", 1),
        ("m", "Ping", "unused", None),
        ("m", "Pong", "unused", None),
    ],
    usage.lakehouse_table_impact: [
        ("l", "facts", 1, 5, 2),
        ("l", "Facts", 1, 5, 2),
        ("l", "dims", 1, 0, 1),
        ("l", "idle", 0, 0, 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_USAGE)
def test_usage_job_returns_expected_rows(spark, used, job):
    assert_rows(job(spark, used), EXPECTED_USAGE[job])


def test_long_dependency_chain_with_hub_nodes_needs_few_iterations(
    spark, tenant_of, monkeypatch
):
    chain = [("T", f"c{n}", f"[c{n + 1}]") for n in range(201)]
    chain.append(("T", "all of them", "".join(f"[c{n}]" for n in range(201))))
    hub = [("T", "hub", "".join(f"[out{n}]" for n in range(50)))]
    hub += [
        row
        for n in range(50)
        for row in (("T", f"in{n}", "[hub]"), ("T", f"out{n}", "1"))
    ]
    models = {"long": (chain + hub, "c0"), "wide": (hub, "in0")}
    data_dir = tenant_of(
        model_catalogs=[
            {"model_id": name, "measure_list": records(MEASURES, *measures)}
            for name, (measures, _) in models.items()
        ],
        workspace_items=[
            item(name, "Report", name, bound_model_id=name) for name in models
        ],
        item_definitions=[
            make_fetch(name, 0, make_report_with_filters(("Measure", "T", root)))
            for name, (_, root) in models.items()
        ],
    )
    writes, original_write = [], Scratch.write
    monkeypatch.setattr(
        Scratch, "write", lambda *args: writes.append(1) or original_write(*args)
    )
    reachable_df = usage.unused_measures(spark, data_dir).drop("usage_kind").dropna()
    expected_wide = [("in0", 0), ("hub", 1), *[(f"out{n}", 2) for n in range(50)]]
    assert_rows(
        reachable_df,
        [("long", f"c{n}", n) for n in range(201)]
        + [("wide", *row) for row in expected_wide],
    )
    assert len(writes) < 25


def test_custom_visual_adoption(spark, tenant_of):
    def make_report(declared_visuals, *visual_types):
        visuals = [
            {"config": json.dumps({"singleVisual": {"visualType": t}})}
            for t in visual_types
        ]
        pages = [{"visualContainers": visuals}]
        return payload({"publicCustomVisuals": declared_visuals, "sections": pages})

    fetches = [
        make_fetch("twice", 1, make_report(["a", "a", None], "a", "a", "A")),
        make_fetch("twice", 0, make_report(["old"], "old")),
        make_fetch("idle", 0, make_report(["a", "A"])) | {"workspace_id": "w2"},
        make_fetch("same place", 0, make_report(["a"], "a")),
        make_fetch("undeclared", 0, make_report([], "a")),
    ]
    assert_rows(
        custom_visual_adoption(spark, tenant_of(item_definitions=fetches)),
        [("a", 3, 2, 3, 1), ("A", 1, 1, 0, 1)],
    )


def test_sessions_view_deduplicates_rows_and_preserves_values(spark, tenant_of):
    # These sessions are synthetic test data.
    sessions = [
        (
            1,
            "m",
            "Someone@Example.org ",
            timestamp_at(1),
            "{sessions}\n'数'",
            timestamp_at(2),
        ),
        (2, None, None, timestamp_at(3), None, None),
        (3, "unknown", "", timestamp_at(3), "", timestamp_at(3)),
    ]
    columns = "session_id model_id user_name started_at last_command last_command_at"
    data_dir = tenant_of(model_sessions=records(columns, *sessions, sessions[0]))
    assert_rows(memory.query_system_views(spark, data_dir), sessions)
