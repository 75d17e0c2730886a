"""Tests for parsing report definitions. The malformed documents are synthetic test data."""

import json
import random

import pytest

from tenantlens.reports import jobs
from tenantlens.reports.documents import Reports, StagedReports, parse_latest_reports
from tenantlens.reports.export import inventory_listings
from tenantlens.scratch import Scratch
from tenantlens.session import run_concurrently
from tenantlens.sources.tenant import Tenant
from tenantlens.usage.jobs import field_usage
from tests.comparing import assert_rows, in_order, to_sorted_rows
from tests.scrambled import RandomTenantGenerator
from tests.tenants import make_fetch, item, timestamp_at, payload, workspace

NUMERIC_KEYS = {
    "x",
    "y",
    "z",
    "width",
    "height",
    "displayOption",
    "tabOrder",
    "visibility",
    "ColorId",
}


def literal(text):
    return {"expr": {"Literal": {"Value": text}}}


def column(source_key, table, name):
    return {"Expression": {"SourceRef": {source_key: table}}, "Property": name}


def visual(name, **extra_fields):
    return {"config": json.dumps({"name": name}), **extra_fields}


def report(*containers):
    return payload({"sections": [{"name": "p", "visualContainers": containers}]})


def make_example_report():
    """Build two pages: one with a slicer, group and malformed container, one with only filters."""
    filters = json.dumps(
        [
            {"name": "f", "type": "TopN", "isLockedInViewMode": True}
            | {"expression": {"Column": column("Entity", "Sales", "Year")}},
            {"expression": {"Other": {}}},
        ]
    )
    duplicate_filters = json.dumps(
        [
            {
                "isHiddenInViewMode": True,
                "expression": {"Measure": column("Entity", "T", "M")},
            }
        ]
        * 2
    )
    hierarchy = {"Expression": {"SourceRef": {"Source": "s"}}, "Hierarchy": "Time"}
    slicer = {
        "visualType": "slicer",
        "showAllRoles": ["Values"],
        "vcObjects": {"title": [{"properties": {"text": literal("'By month'")}}]},
        "objects": {"data": [{"properties": {"mode": literal("'Dropdown'")}}]},
        "projections": {"Rows": [{"queryRef": "Sales.Time.Month", "active": True}]},
        "prototypeQuery": {
            "From": [{"Name": "s", "Entity": "Sales"}],
            "Select": [
                {
                    "HierarchyLevel": {
                        "Expression": {"Hierarchy": hierarchy},
                        "Level": "Month",
                    }
                },
                {
                    "SparklineData": {
                        "Measure": {"Measure": column("Source", "s", "Total")},
                        "Groupings": [{"Column": column("Source", "unknown", "Day")}],
                    }
                },
            ],
        },
    }
    page_config = {
        "visibility": 1,
        "relationships": [
            {"source": "v", "target": "g", "type": code} for code in (9, 2)
        ],
        "objects": {
            "outspace": [
                {"properties": {"color": {"solid": {"color": literal("'#F'")}}}}
            ]
        },
    }
    state = {
        "visualContainers": {
            "v": {"singleVisual": {"display": {"mode": "hidden"}}},
            "g": {},
        }
    }
    bookmark = {
        "name": "b",
        "explorationState": {"activeSection": "p", "sections": {"q": state}},
    }
    page = {
        "name": "p",
        "displayName": "Page",
        "width": 320,
        "height": 240.0,
        "displayOption": 3,
        "config": json.dumps(page_config),
        "filters": "",
        "visualContainers": [
            {
                "x": 1.5,
                "z": 2.9,
                "config": json.dumps({"name": "v", "singleVisual": slicer}),
            }
            | {"filters": duplicate_filters},
            {
                "config": json.dumps(
                    {"name": "g", "singleVisualGroup": {"isHidden": True}}
                )
            },
            {"config": '{"name": "cut', "filters": filters},
        ],
    }
    return {
        "publicCustomVisuals": ["slicer", "unused"],
        "resourcePackages": [
            {"resourcePackage": {"type": 2, "items": [{"name": "Dark"}]}}
        ],
        "config": json.dumps({"bookmarks": [bookmark]}),
        "filters": filters,
        "sections": [page, {"name": "q", "filters": duplicate_filters}],
    }


def inventory(spark, data_dir, staging):
    tenant = Tenant(spark, data_dir)
    parsed_df = parse_latest_reports(tenant["item_definitions"])
    listings = inventory_listings(tenant["workspace_items"])
    with Scratch(spark) as scratch:
        reports = StagedReports(parsed_df, scratch) if staging else Reports(parsed_df)
        rows = run_concurrently(
            spark, lambda listing: to_sorted_rows(listing(reports)), listings.values()
        )
    return dict(zip(listings, rows, strict=True))


@pytest.mark.parametrize("staging", [False, True])
def test_example_report_produces_expected_inventory(spark, tenant_of, staging):
    data_dir = tenant_of(
        item_definitions=[
            make_fetch("r", 1, payload(make_example_report())),
            make_fetch("r", 0, report()),
        ],
        workspace_items=[item("r", "Report", "Example", bound_model_id="m")],
    )
    slicer = ("v", "By month", "slicer", False, False, 1.5, None, 2, None, None, None)
    group = ("g", None, "Group", True, True, None, None, None, None, None, None)
    measure_filter = (None, None, "M", "Measure", "T", True, False)
    expected = {
        "summary": [("Example", 2, 2, 1, 0, 2)],
        "pages": [
            (
                "p",
                "Page",
                True,
                320,
                240,
                3,
                "Tooltip",
                None,
                None,
                "'#F'",
                "Custom Color",
            )
            + ("Top", 3, 0),
            (
                "q",
                None,
                False,
                None,
                None,
                None,
                "Custom",
                None,
                None,
                None,
                None,
                "Top",
                0,
                2,
            ),
        ],
        "visuals": [
            ("p", "Page", *slicer, True, 2, True, True, None, "Dropdown"),
            ("p", "Page", *group, False, 0, False, False, None, "N/A"),
        ],
        "filters": [
            ("f", "TopN", "Year", "Column", "Sales", False, True),
            (None, None, None, None, None, False, False),
        ],
        "page_filters": [("q", None, *measure_filter)] * 2,
        "visual_filters": [("p", "Page", "v", "By month", *measure_filter)] * 2,
        "visual_objects": [
            ("p", "v", "Rows", "Time.Month", "Hierarchy", "Sales", True, False),
            ("p", "v", None, "Total", "Measure", "Sales", False, True),
            ("p", "v", None, "Day", "Column", None, False, True),
        ],
        "bookmarks": [
            ("b", None, "p", "Page", "q", "v", True),
            ("b", None, "p", "Page", "q", "g", False),
        ],
        "interactions": [
            ("p", "Page", "v", "g", 9, None),
            ("p", "Page", "v", "g", 2, "Highlight"),
        ],
        "custom_visuals": [("slicer", True), ("unused", False)],
        "themes": [("theme", "Dark", None)],
        "images": [],
        "parse_errors": [("page_filters", 0, None, "p"), ("visual_config", 0, 2, "p")],
    }
    assert inventory(spark, data_dir, staging) == {
        name: in_order(("r", *row) for row in rows) for name, rows in expected.items()
    }
    usage_df = field_usage(spark, data_dir).where("object_name = 'Year'")
    assert_rows(usage_df, [("m", "Column", "Sales", "Year", 1, 0, 1)])


def to_corrupted_json(value, rng, wrong_types, key=None):
    """Serialize `value` to JSON, replacing randomly selected values with null.

    If `wrong_types` is set, use values of the wrong type instead of null, and also
    duplicate every key, giving its first occurrence a dummy value.
    """
    if value is not None and rng.random() < 0.04:
        invalid = {dict: '"{}"', list: '{"0": 1}', str: "7", bool: '"true"'}.get(
            type(value), '"1"'
        )
        return invalid if wrong_types else "null"
    if isinstance(value, dict):
        members = [
            (
                f'"{name}": {1 if name in NUMERIC_KEYS else "{}"}, '
                if wrong_types
                else ""
            )
            + f'"{name}": {to_corrupted_json(member, rng, wrong_types, name)}'
            for name, member in value.items()
        ]
        return "{" + ", ".join(members) + "}"
    if isinstance(value, list):
        return (
            "["
            + ", ".join(to_corrupted_json(entry, rng, wrong_types) for entry in value)
            + "]"
        )
    if key in ("config", "filters"):
        try:
            return json.dumps(to_corrupted_json(json.loads(value), rng, wrong_types))
        except json.JSONDecodeError:
            pass
    return json.dumps(value)


def test_wrong_types_parse_as_null_and_duplicate_keys_use_last_value(spark, tenant_of):
    documents = [RandomTenantGenerator(seed).report() for seed in range(150)]
    fetches = [
        make_fetch(
            f"{wrong_types}-{n}",
            0,
            payload(to_corrupted_json(document, random.Random(n), wrong_types)),
        )
        for n, document in enumerate(documents)
        for wrong_types in (0, 1)
    ]
    data_dir = tenant_of(item_definitions=fetches)
    rows_by_listing = inventory(spark, data_dir, staging=False)
    assert inventory(spark, data_dir, staging=True) == rows_by_listing
    for name, rows in rows_by_listing.items():
        null_rows, wrong_type_rows = (
            [(r[0][2:], *r[1:]) for r in rows if r[0][0] == prefix] for prefix in "01"
        )
        assert null_rows == wrong_type_rows != [], name


def test_single_report_export_preserves_other_reports(
    spark, tenant_of, store, output_dir
):
    content = payload(make_example_report())
    data_dir = tenant_of(
        item_definitions=[make_fetch(name, 0, content) for name in "abc"]
        + [make_fetch("c", 1, "<error>")],
        workspace_items=[
            item("a", "Report", "Twin"),
            item("b", "Report", "Twin", "w2"),
        ],
        workspaces=[workspace("w1", "First"), workspace("w2", "Second")],
    )
    full_df = jobs.export_report_objects(spark, data_dir, output_dir=output_dir)
    assert_rows(
        full_df.where("report_id = 'c' AND row_count > 0"), [("c", "parse_errors", 1)]
    )
    single_report_df = jobs.export_report_objects(
        spark, data_dir, report="Twin", workspace="Second", output_dir=output_dir
    )
    assert_rows(single_report_df, full_df.where("report_id = 'b'"))
    assert len(store.all_tables()) == 13
    visuals = store.table("visuals")
    assert_rows(visuals.read().select("report_id"), [("a",), ("b",)] * 2)
    assert_rows(
        visuals.read_commits(visuals.commits()[1:]).select("report_id"), [("b",)] * 2
    )
    with pytest.raises(ValueError, match="No Report item"):
        jobs.export_report_objects(
            spark, data_dir, report="twin", output_dir=output_dir
        )


def test_backups_preserve_raw_json(spark, tenant_of, store, output_dir):
    text = ' {"b": 1.50,\r\n "a": "\\u00e9数"}\n'
    data_dir = tenant_of(
        item_definitions=[make_fetch("a", 0, payload(text))],
        workspace_items=[item("a", "Report", "Kept"), item("b", "Report", "Other")],
    )
    jobs.get_report_json(spark, data_dir, report="Kept", output_dir=output_dir)
    assert_rows(
        store.table("report_backups").read(),
        [("a", "w1", "Kept", "ok", timestamp_at(0), text)],
    )


@pytest.mark.parametrize("gap", [1, 3600])
def test_change_detection_skips_unreadable_fetches(spark, tenant_of, gap):
    before = report(
        visual("same", x=0), visual("moved"), visual("edited"), visual("removed")
    )
    after = report(
        visual("same", x=-0.0),
        visual("same", x=99),
        visual("moved", y=0),
        visual("edited", filters="", x=5),
        visual("added"),
    )
    fetches = [
        make_fetch("r", 0, before),
        make_fetch("r", gap, None),
        make_fetch("r", 2 * gap, after),
    ] * 2
    assert_rows(
        jobs.report_changes(spark, tenant_of(item_definitions=fetches)),
        [
            ("r", timestamp_at(2 * gap), "p", change_type, change_type, timestamp_at(0))
            for change_type in ("moved", "edited", "removed", "added")
        ],
    )
