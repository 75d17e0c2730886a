"""Tests for model listing and synonym behavior not covered by the reference SQL statements."""

import json
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenantlens.memory import jobs as memory
from tenantlens.models import jobs
from tenantlens.refresh.jobs import refresh_status
from tenantlens.sources.schemas import SchemaError
from tenantlens.sources.tenant import Tenant
from tenantlens.statements import build_statement
from tests.comparing import assert_rows, query_duckdb, to_sorted_rows
from tests.tenants import make_fetch, item, payload, records, make_request, workspace


@pytest.fixture
def synonyms_of(spark, tenant_of):
    """Return a function that lists a culture's synonyms from the JSON text of its entities."""

    def list_synonyms(entities):
        culture = {
            "linguistic_json": f'{{"Language": "en-US", "Entities": {{{entities}}}}}'
        }
        data_dir = tenant_of(
            model_catalogs=[{"model_id": "m", "culture_list": [culture]}]
        )
        return jobs.list_synonyms(spark, data_dir)

    return list_synonyms


def test_terms_merge_in_document_order(synonyms_of):
    synonyms_df = synonyms_of(r"""
        "e": {"Terms": [{"overridden": {}}]},
        "text": "{\"Terms\": [{\"not an entity\": {}}]}",
        "e": {"Terms": [
            {"cost": {"Type": "Noun", "State": "A", "State": "B"}, "COST": {"Type": "Verb"}},
            7, null, "{\"not an entry\": {}}",
            {"Cost": {"Weight": 0.625}, "twice": {"Type": "lost"}, "twice": {"Weight": "0.5"}},
            {"ΟΔΟΣ": {"Type": "Noun", "Weight": 1}, "οδος": {"Type": null, "Weight": null}},
            {"bare": 5}]}""")
    assert_rows(
        synonyms_df.select(
            "entity_key", "synonym", "term_type", "term_state", "weight"
        ),
        [
            ("e", "cost", "Verb", "B", Decimal("0.63")),
            ("e", "twice", None, None, Decimal("0.00")),
            ("e", "οδος", None, None, Decimal("0.00")),
            ("e", "bare", None, None, Decimal("0.00")),
        ],
    )


def test_last_modified_parses_only_timestamps_with_time_zone(synonyms_of):
    noon = datetime(2025, 1, 2, 12, tzinfo=UTC)
    expected = {"2025-01-02T14:00:00+02:00": noon, "2025-01-02T12:00Z": noon}
    expected |= dict.fromkeys(["20250102T120000Z", "20250102T1300+0100"], noon)
    expected["2025-01-02T12:00:00,5Z"] = noon.replace(microsecond=500_000)
    expected |= dict.fromkeys(
        ["2025", "2025-01-02T12:00:00", "2025-02-30T12:00:00Z", "now"]
    )
    terms = ", ".join(f'"{text}": {{"LastModified": "{text}"}}' for text in expected)
    synonyms_df = synonyms_of(f'"e": {{"Terms": [{{{terms}}}]}}')
    assert_rows(
        synonyms_df.select("synonym", "last_modified"),
        [(text.lower(), timestamp) for text, timestamp in expected.items()],
    )


def test_catalog_export_stores_every_listing(spark, scrambled, store, output_dir):
    jobs.export_model_catalog(spark, scrambled, output_dir=output_dir)
    assert len(store.all_tables()) == 15
    roles_df = jobs.list_model_objects(spark, scrambled, listing="role")
    assert_rows(store.table("role").read(), roles_df)


def test_listings_filter_by_values_and_lists(spark, tenant_of):
    measures = [
        {"table_name": table, "measure_name": name} for table in "Tt" for name in "ABC"
    ]
    data_dir = tenant_of(model_catalogs=[{"model_id": "m", "measure_list": measures}])
    filters = {"measure_name": ["A", "B"], "table_name": "T"}
    result_df = jobs.list_model_objects(
        spark, data_dir, listing="measure", where=filters
    )
    assert_rows(result_df, [("m", "T", "A", None), ("m", "T", "B", None)])
    with pytest.raises(ValueError, match="Unknown listing"):
        jobs.list_model_objects(spark, data_dir, listing="measures")


def test_table_search_applies_filter_and_projection(spark, scrambled):
    result_df = jobs.find_model_tables(
        spark, scrambled, condition="is_hidden", columns={"Table Name": "table_name"}
    )
    hidden_tables_df = Tenant(spark, scrambled)["model_tables"].where("is_hidden")
    assert_rows(result_df, hidden_tables_df.selectExpr("table_name AS `Table Name`"))


def test_resident_model_size_filters_by_model_name(spark, scrambled):
    model = Tenant(spark, scrambled)["workspace_items"].where("item_id = 'm1'").first()
    filtered_rows = memory.resident_model_size(
        spark, scrambled, model=model.display_name
    ).collect()
    all_rows = memory.resident_model_size(spark, scrambled).collect()
    assert "m1" in [row.model_id for row in filtered_rows]
    assert set(filtered_rows) < set(all_rows)


def test_input_schema_mismatch_raises_schema_error(spark, tenant_of):
    data_dir = tenant_of()
    pq.write_table(pa.table({"model_id": [1]}), f"{data_dir}/model_tables.parquet")
    error_pattern = "model_id is bigint, expected string.*table_id is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        memory.resident_model_size(spark, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.list_synonyms,
        jobs.fallback_reasons,
        jobs.direct_lake_check,
        jobs.direct_lake_tables,
        jobs.partition_listing,
        jobs.measure_listing,
        jobs.role_members,
        jobs.row_level_security,
        jobs.named_model_properties,
        jobs.list_model_objects,
        memory.hottest_columns,
        refresh_status,
    ],
)
def test_model_scoped_listing_matches_filtered_full_listing(spark, scrambled, job):
    models_df = Tenant(spark, scrambled)["workspace_items"].where(
        "item_type = 'SemanticModel'"
    )
    model_keys = {
        row.item_id: (row.display_name, row.workspace_id) for row in models_df.collect()
    }
    all_rows = job(spark, scrambled).collect()
    name, workspace_id = min(
        key
        for row in all_rows
        if (key := model_keys.get(row.model_id)) and key[1] != "gone"
    )
    expected = [
        row for row in all_rows if model_keys.get(row.model_id) == (name, workspace_id)
    ]
    actual = job(spark, scrambled, model=name, workspace=workspace_id).collect()
    assert sorted(actual, key=str) == sorted(expected, key=str) and len(expected) < len(
        all_rows
    )


def test_describing_one_model_preserves_rows_of_other_models(spark, tenant_of, store):
    model_payload = payload(
        {"a": {"on": True, "size": 1.5, "it's": "x", "list": [1], "none": None}}
    )
    data_dir = tenant_of(
        workspaces=[workspace("w1", "One")],
        workspace_items=[item(name, "SemanticModel", name.upper()) for name in "mn"],
        item_definitions=[
            make_fetch(name, 0, model_payload, "model.bim") for name in "mn"
        ],
    )

    def describe(properties, *model_keys):
        options = {
            "listings": ["properties"],
            "properties": properties,
            "output_dir": store.folder,
        }
        models = records("workspace model_name", *model_keys)
        return jobs.describe_named_models(spark, data_dir, models=models, **options)

    first_df = describe(
        "A.On A.Size A.List A.None A A.On.X".split(), ("One", "M"), ("?", "M")
    )
    assert_rows(
        first_df, [("w1", "M", "properties", "m", 2), ("?", "M", None, None, None)]
    )
    assert_rows(describe(["a.It's"], ("w1", "N")), [("w1", "N", "properties", "n", 1)])
    assert_rows(
        store.table("properties").read(),
        [("m", "A.On", "true"), ("m", "A.Size", "1.5"), ("n", "a.It's", "x")],
    )


def test_measures_are_saved_into_model_files(spark, tenant_of, store):
    def make_measure_request(request_id, action, name, table=None):
        arguments = {
            "table_name": table,
            "measure_name": name,
            "measure_expression": f"={request_id}",
        }
        return make_request(
            request_id, -request_id, f"{action}_measure", model_name="m", **arguments
        )

    def make_definition(first_table_fields, second_table_measures):
        tables = [
            None,
            {"name": "T", **first_table_fields},
            {"name": "T", "measures": [7, *second_table_measures]},
        ]
        unknown_values = [1.5, None, "1", {}, [], False, "数\n"]
        return {"model": {"tables": tables, "unknown": unknown_values}, "nothing": None}

    existing = [
        {"name": "Old", "expression": ["a", "b"], "hidden": True},
        {"name": "Filed"},
    ]
    data_dir = tenant_of(
        workspace_items=[
            item(name, "SemanticModel", name) for name in ("m", "idle", "unfetched")
        ],
        item_definitions=[
            make_fetch(n, 0, payload(make_definition({}, existing)), "model.bim")
            for n in ("m", "idle")
        ],
        model_catalogs=[
            {"model_id": "m", "measure_list": [{"measure_name": "Old"}] * 2}
        ],
        model_tables=records(
            "model_id table_id table_name", ("m", 1, "T"), ("m", 2, "Unfiled")
        ),
        job_requests=[
            make_measure_request(1, "update", "Old"),
            make_measure_request(2, "update", "Old"),
            make_measure_request(3, "update", "Filed"),
            make_measure_request(4, "create", "Second", "T"),
            make_measure_request(5, "create", "First", "T"),
            make_measure_request(6, "create", "Filed", "T"),
            make_measure_request(7, "create", "Homeless", "Unfiled"),
            make_measure_request(8, "create", "Old", "T"),
        ],
    )
    saved_df = jobs.save_measures_to_model_files(
        spark, data_dir, output_dir=store.folder
    )
    added = {"measures": records("name expression", ("First", "=5"), ("Second", "=4"))}
    assert [(*row[:4], json.loads(row[4])) for row in to_sorted_rows(saved_df)] == [
        ("idle", 0, 0, 0, make_definition({}, existing)),
        (
            "m",
            1,
            2,
            2,
            make_definition(added, [existing[0] | {"expression": "=1"}, existing[1]]),
        ),
    ]
    assert_rows(
        jobs.save_measures_to_model_files(spark, data_dir, output_dir=store.folder),
        saved_df,
    )


def test_saved_sample_models_match_reference_implementation(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    requests = pq.read_table(f"{data_dir}/job_requests.parquet").to_pylist()
    requests_by_id = {row["request_id"]: row for row in requests}
    files, updates, creations = (
        query_duckdb(data_dir, build_statement(name)).to_pylist()
        for name in ("get_model_definition", "update_measures", "create_measures")
    )
    creations.sort(
        key=lambda row: (
            requests_by_id[row["request_id"]]["requested_at"],
            row["request_id"],
        )
    )
    updates_by_key = {
        (u["model_id"], u["measure_name"]): u for u in updates if u["request_id"]
    }

    def apply_measure_changes(model_id, definition):
        tables = definition["model"].get("tables", [])
        measures = [
            measure for table in tables for measure in table.get("measures", [])
        ]
        counts = Counter()
        for measure in measures:
            if update := updates_by_key.get((model_id, measure["name"])):
                measure["expression"] = update["measure_expression"]
                counts["updated"] += 1
        for row in creations:
            if (row["model_id"], row["status"]) == (model_id, "created"):
                target_table = next(
                    (t for t in tables if t["name"] == row["table_name"]), None
                )
                can_create = target_table and row["measure_name"] not in [
                    m["name"] for m in measures
                ]
                counts["created" if can_create else "skipped"] += 1
                if can_create:
                    new_measure = (
                        row["measure_name"],
                        requests_by_id[row["request_id"]]["measure_expression"],
                    )
                    target_table.setdefault("measures", []).extend(
                        records("name expression", new_measure)
                    )
        return (
            model_id,
            counts["updated"],
            counts["created"],
            counts["skipped"],
            definition,
        )

    valid_files = [file for file in files if file["status"] == "ok"]
    expected = [
        apply_measure_changes(file["model_id"], json.loads(file["model_json"]))
        for file in valid_files
    ]
    saved_rows = to_sorted_rows(jobs.save_measures_to_model_files(spark, data_dir))
    assert [(*row[:4], json.loads(row[4])) for row in saved_rows] == sorted(expected)
