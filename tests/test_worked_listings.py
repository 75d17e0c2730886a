"""Tests for model, lakehouse, refresh and workspace jobs against hand-computed rows.

The malformed inputs are synthetic test data.
"""

import json
from decimal import Decimal

import pytest

from tenantlens.lakehouse import jobs as lakehouse
from tenantlens.models import jobs as models
from tenantlens.refresh import jobs as refresh
from tenantlens.workspaces import jobs as workspaces
from tests.comparing import assert_rows
from tests.tenants import (
    make_fetch,
    item,
    timestamp_at,
    payload,
    make_poll,
    records,
    make_request,
    make_response,
    workspace,
    write_tenant,
)

MODEL_FILE = """{"compatibilityLevel": 1604, "model": {"defaultMode": "import",
    "directLakeBehavior": {}, "relationships": [{}, {}], "tables": [{"name": "T", "columns": [{}],
    "measures": [{"name": "A", "expression": ["1", "+ 2"]}, {"name": "B", "expression": "3"}]},
    {}]}}"""


def catalog(model_id, connection, *partitions, **extra_fields):
    expressions = [("databasequery", '"x" "y"'), ("DatabaseQuery", connection)]
    expressions.append(("DatabaseQuery", '"later" "ignored"'))
    return {
        "model_id": model_id,
        "partition_list": records("table_name storage_mode source_query", *partitions),
        "expression_list": records("expression_name expression_text", *expressions),
        **extra_fields,
    }


def entity(table, name, *terms):
    binding = {"ConceptualEntity": table, "ConceptualProperty": name}
    return {"Definition": {"Binding": binding}, "Terms": terms}


def make_catalogs():
    entities = {
        "a": entity("T", "B", {"Cost": {"Weight": 0.501}}, {"gone": {}}, {"own": {}}),
        "b": entity(
            "T", "A", {"cost": {"Weight": 0.499}}, {"gone": {"State": "Deleted"}}
        ),
        "c": entity("S", "Z", {"COST": {"Weight": 0.4}}),
        "d": entity(None, "A", {"cost": {"Weight": 1}}),
        "e": entity("T", "B", {"own": {}}),
    }
    rules = records(
        "table_name filter_expression", ("T", "x"), ("T", "x"), ("t", "y"), (None, "z")
    )
    main_catalog = catalog(
        "m",
        'f("ho\nst", "E1", "third")',
        *[("T", "DirectLake", "Facts")] * 2,
        ("U", "DirectLake", None),
        ("V", "directlake", "a\r\n\t<b>"),
        measure_list=records(
            "table_name measure_name measure_expression",
            *[("T", "A", "1\n\t<2")] * 2,
            ("T", None, "3"),
        ),
        fallback_list=records(
            "fallback_reason", *[(code,) for code in [*range(8), 4, None]]
        ),
        role_list=[{"role_name": "R", "rule_list": rules}, {"role_name": "Open"}],
        culture_list=[
            {
                "culture_name": "en",
                "linguistic_json": json.dumps({"Language": "en", "Entities": entities}),
            }
        ],
    )
    direct_lake_partition = ("T", "DirectLake", "facts")
    return [
        main_catalog,
        catalog(
            "half",
            '"" "open',
            direct_lake_partition,
            measure_list=[{"measure_name": "B"}],
        ),
        catalog("stray", '"h" "e9"', direct_lake_partition),
        catalog("blind", '"h" "e3"', direct_lake_partition),
        catalog("plain", '"h" "e1"'),
    ]


def responses():
    def make_details(name, host, endpoint):
        properties = {
            "sqlEndpointProperties": {"connectionString": host, "id": endpoint}
        }
        return {"displayName": name, "properties": properties}

    tables = records(
        "name location", ("facts", "z"), ("facts", "z"), ("FACTS", "b"), (None, "a")
    )
    accounts = [{"id": "a", "name": "A", "isEnabled": True}] * 2 + [
        {"isEnabled": "true"}
    ]
    datasources = records("id credentialType", ("d", "OAuth2"), ("d", None))
    return [
        make_response(1, "lakehouse", "l1", make_details("Old", "old", "e0"))
        | {"fetched_at": timestamp_at(2)},
        make_response(2, "lakehouse", "l1", make_details("Lake", "host", "e1")),
        make_response(3, "lakehouse", "l1", make_details("Error", "none", "e0"))
        | {"http_status": 500},
        make_response(4, "lakehouse", "l2", make_details("Twin", None, "E1")),
        make_response(5, "lakehouse", "l3", make_details(None, "other", "e3")),
        make_response(6, "lakehouse_tables", "l1", {"data": tables}),
        make_response(
            7,
            "lakehouse_tables",
            "l2",
            {"data": [{"type": "Managed", "format": "delta"}]},
        ),
        make_response(8, "lakehouse_tables", "l3", {"data": tables}),
        make_response(9, "lakehouse_tables", "l3", '{"data": ['),
        make_response(10, "storage_accounts", "w1", {"value": accounts}),
        make_response(11, "storage_accounts", None, {"value": accounts}),
        make_response(12, "gateway_datasources", "g1", {"value": datasources}),
        make_response(13, "gateway_datasources", "g2", {}),
    ]


def polls():
    def make_refresh_poll(refresh_id, start_seconds, status):
        return make_poll(
            refresh_id,
            start_seconds + 1,
            status,
            started_at=timestamp_at(start_seconds),
        )

    return [
        make_poll("a", 1, "InProgress") | {"received_at": timestamp_at(99)},
        *[make_poll("a", 2.5, "Failed", model_id="later")] * 2,
        make_poll("a", 4, "Completed"),
        make_poll("a", 5, None),
        make_refresh_poll("same start", 0, "Failed"),
        make_refresh_poll("after", 10, "Failed"),
        make_refresh_poll("stopped", 20, "Cancelled"),
        make_refresh_poll("misspelt", 30, "completed"),
        make_refresh_poll("never", 0, "Failed") | {"model_id": "m2"},
        make_refresh_poll("silent", 0, None) | {"model_id": "m2"},
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    load_requests = records(
        "source_path load_mode table_name",
        ("a.b/c.d.csv", None, "t"),
        ("c.parquet", "Append", "t"),
        ("c.txt", "append", None),
        ("c.CSV", "Append", None),
        ("a.b/..csv", "Append", "t"),
        (None, "Append", "t"),
        ("c.csv", "Append", None),
    )
    datasources = [
        {"gateway_id": gateway_id} for gateway_id in ("g1", "g1", "g3", None)
    ]
    tables = {
        "model_catalogs": [
            row | {"datasource_list": datasources} for row in make_catalogs()
        ],
        "model_tables": records(
            "model_id table_id table_name", ("m", 1, "T"), ("half", 1, "t")
        ),
        "workspace_items": [
            *[
                item(model_id, "SemanticModel", "Twin")
                for model_id in ("m", "cut", "unfetched")
            ],
            item("l1", "Lakehouse", "Listed"),
        ],
        "item_definitions": [
            *[
                make_fetch(model_id, 0, payload(MODEL_FILE), "model.bim")
                for model_id in ("m", "m", "cut")
            ],
            make_fetch("cut", 1, payload(MODEL_FILE[:-1]), "model.bim"),
            make_fetch("unfetched", 0, payload({}), "Model.bim"),
        ],
        "workspaces": [workspace("w1", "One", "cA"), workspace("w2", "Two", "unknown")],
        "capacities": records(
            "capacity_id capacity_name", ("ca", "Idle"), ("CA", "Busy")
        ),
        "service_responses": responses(),
        "refresh_polls": polls(),
        "job_requests": [
            make_request(request_id, 0, "load_table", lakehouse_id="l1", **params)
            for request_id, params in [*enumerate(load_requests)] * 2
        ],
    }
    return write_tenant(tmp_path_factory.mktemp("listings"), tables)


def make_load_body(path, mode, **options):
    body = {
        "relativePath": path,
        "pathType": "File",
        "mode": mode,
        "formatOptions": options,
    }
    return json.dumps(body, separators=(",", ":"))


CSV_BODY = make_load_body(
    "a.b/c.d.csv", "Overwrite", format="Csv", header="true", delimiter=","
)
PARQUET_BODY = make_load_body("c.parquet", "Append", format="Parquet", header="true")
OTHER_LAKE_MODELS = ("half", "stray", "blind")
EXPECTED = {
    models.get_model_definition: [
        ("m", "w1", "Twin", "ok", timestamp_at(0), MODEL_FILE),
        ("cut", "w1", "Twin", "unreadable", timestamp_at(1), None),
        ("unfetched", "w1", "Twin", "missing", None, None),
    ],
    models.model_properties: [
        ("m", "w1", "Twin", 1604, "import", None, 2, 2, 1, 2),
        *[(model_id, "w1", "Twin", *[None] * 7) for model_id in ("cut", "unfetched")],
    ],
    models.named_model_properties: [
        ("m", "Model.DefaultMode", "import"),
        ("m", "CompatibilityLevel", "1604"),
    ],
    models.model_file_measures: [("m", "T", "A", "1\n+ 2"), ("m", "T", "B", "3")],
    models.partition_listing: [
        *[("m", "T", None, "DirectLake", "Facts")] * 2,
        ("m", "U", None, "DirectLake", None),
        ("m", "V", None, "directlake", "a\r<br>&emsp;<b>"),
        *[
            (model_id, "T", None, "DirectLake", "facts")
            for model_id in OTHER_LAKE_MODELS
        ],
    ],
    models.measure_listing: [
        *[("m", "Twin", "T", "A", "A : 1\n\t<2", "1<br>&emsp;<2")] * 2,
        ("m", "Twin", "T", None, None, "3"),
        ("half", None, None, "B", None, None),
    ],
    models.row_level_security: [
        *[("m", "R", "T", "x", True)] * 2,
        ("m", "R", "t", "y", False),
        ("m", "R", None, "z", False),
    ],
    models.direct_lake_check: [
        ("m", True, "ho\nst", "E1"),
        ("half", True, "", None),
        ("stray", True, "h", "e9"),
        ("blind", True, "h", "e3"),
        ("plain", False, None, None),
    ],
    models.direct_lake_tables: [
        *[("m", "T", "Facts")] * 2,
        ("m", "U", None),
        *[(model_id, "T", "facts") for model_id in OTHER_LAKE_MODELS],
    ],
    models.fallback_reasons: [
        ("m", None, 0, "No reason for fallback"),
        ("m", None, 1, "This table is not framed"),
        ("m", None, 2, "This object is a view in the lakehouse"),
        ("m", None, 3, "The table does not exist in the lakehouse"),
        *[("m", None, 4, "Transient error")] * 2,
        ("m", None, 5, "Using OLS will result in fallback to DQ"),
        ("m", None, 6, "Using RLS will result in fallback to DQ"),
        ("m", None, 7, None),
        ("m", None, None, None),
    ],
    models.ambiguous_synonyms: [("m", "en", "cost", 3, "T", "A", Decimal("0.50"))],
    lakehouse.sql_endpoints: [("l1", "Lake", "host"), ("l3", None, "other")],
    lakehouse.lakehouse_tables: [
        *[("l1", "One", "Listed", "facts", None, "z", None)] * 2,
        ("l1", "One", "Listed", "FACTS", None, "b", None),
        ("l1", "One", "Listed", None, None, "a", None),
        ("l2", None, None, None, "Managed", None, "delta"),
    ],
    lakehouse.direct_lake_lineage: [
        *[("m", "T", "Facts", "l1", "ok", "b")] * 2,
        ("m", "U", None, "l1", "missing_table", None),
        ("half", "T", "facts", None, "no_endpoint", None),
        ("stray", "T", "facts", None, "no_lakehouse", None),
        ("blind", "T", "facts", "l3", "no_listing", None),
    ],
    lakehouse.load_request_check: [
        (0, "Overwrite", ".csv", "ok", "Csv", CSV_BODY),
        (1, "Append", ".parquet", "ok", "Parquet", PARQUET_BODY),
        (2, "append", ".txt", "invalid_mode", None, None),
        (3, "Append", ".CSV", "invalid_extension", None, None),
        (4, "Append", "", "invalid_extension", None, None),
        (5, "Append", "", "invalid_extension", None, None),
        (6, "Append", ".csv", "missing_target", None, None),
    ],
    refresh.refresh_status: [
        ("a", "m1", "full", timestamp_at(0), "Completed", 4, timestamp_at(2.5), 2.5),
        (
            "same start",
            "m1",
            "full",
            timestamp_at(0),
            "Failed",
            1,
            timestamp_at(1),
            1.0,
        ),
        ("after", "m1", "full", timestamp_at(10), "Failed", 1, timestamp_at(11), 1.0),
        (
            "stopped",
            "m1",
            "full",
            timestamp_at(20),
            "Cancelled",
            1,
            timestamp_at(21),
            1.0,
        ),
        ("misspelt", "m1", "full", timestamp_at(30), "completed", 1, None, None),
        ("never", "m2", "full", timestamp_at(0), "Failed", 1, timestamp_at(1), 1.0),
        ("silent", "m2", "full", timestamp_at(0), None, 1, None, None),
    ],
    refresh.refresh_reliability: [
        ("m1", 5, 1, 2, 1, 1, timestamp_at(0), 1),
        ("m2", 2, 0, 1, 0, 1, None, 1),
    ],
    workspaces.list_workspaces: [
        ("w1", "One", "cA", None),
        ("w2", "Two", "unknown", None),
    ],
    workspaces.list_capacities: [
        ("CA", "Busy", None, None, None, 1),
        ("ca", "Idle", None, None, None, 0),
    ],
    workspaces.dataflow_storage_accounts: [
        *[("w1", "a", "A", True)] * 2,
        ("w1", None, None, False),
    ],
    workspaces.list_gateways: [("g1", 2, 5), ("g2", 0, 0), ("g3", None, 5)],
    workspaces.list_gateway_datasources: [
        ("g1", 0, "d", "OAuth2"),
        ("g1", 1, "d", None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_rows(job(spark, data_dir), EXPECTED[job])
