"""Tests for the service calls that planning jobs write to outbox tables."""

import base64
import json

import pytest

from tenantlens.plans import jobs
from tenantlens.workspaces.jobs import workspace_inventory
from tests.comparing import assert_rows, to_sorted_rows
from tests.tenants import item, make_request, workspace


@pytest.mark.parametrize(
    ("job", "outbox", "accepted"),
    [
        (jobs.rebind_reports, "rebind_outbox", "status = 'ok'"),
        (jobs.create_semantic_models, "create_model_outbox", "status = 'ok'"),
        (jobs.create_blank_models, "blank_model_outbox", "status = 'ok'"),
        (jobs.patch_datasource_credentials, "credentials_outbox", "status = 'ok'"),
        (jobs.frame_tables, "frame_outbox", "message IS NULL"),
    ],
)
def test_outbox_contains_only_accepted_calls(
    spark, scrambled, store, job, outbox, accepted
):
    plan_df = job(spark, scrambled, output_dir=store.folder)
    outbox_df = store.table(outbox).read()
    assert 0 < outbox_df.count() < plan_df.count()
    assert_rows(outbox_df, plan_df.where(accepted).select(*outbox_df.columns))


def test_create_payloads_round_trip_names_and_file_contents(spark, tenant_of):
    name = 'a "b" \\ \n数😀'
    text = '{"note": "' + "é" * 200 + '"}\r\n'
    requests = [
        make_request(1, 0, "create_model", model_name=name, file_text=text),
        make_request(2, 0, "create_blank_model", model_name=name),
    ]
    data_dir = tenant_of(job_requests=requests, workspaces=[workspace("w1", "W")])
    body = json.loads(jobs.create_semantic_models(spark, data_dir).first().request_body)
    model_part = body["definition"]["parts"][0]["payload"]
    assert body["displayName"] == name
    assert base64.b64decode(model_part, validate=True).decode() == text
    script = json.loads(jobs.create_blank_models(spark, data_dir).first().script)
    assert script["createOrReplace"]["database"]["name"] == name


def test_rebinds_list_of_reports(spark, tenant_of):
    data_dir = tenant_of(
        workspaces=[workspace("w1", "W")],
        workspace_items=[item("r", "Report", "R"), item("m", "SemanticModel", "M")],
    )
    plan_df = jobs.rebind_reports(
        spark, data_dir, reports=["R", "Gone"], model="M", workspace="W"
    )
    assert [row[1:] for row in sorted(plan_df.collect())] == [
        ("w1", "r", "m", "ok", '{"datasetId":"m"}'),
        ("w1", None, "m", "missing_report", None),
    ]
    with pytest.raises(ValueError, match="together"):
        jobs.rebind_reports(spark, data_dir, reports=["R"])
    with pytest.raises(ValueError, match="exactly one workspace"):
        jobs.rebind_reports(
            spark, data_dir, reports=["R"], model="M", workspace="Other"
        )


def test_rebinds_report_to_model_in_another_workspace(spark, tenant_of, store):
    models = [
        item("near", "SemanticModel", "M"),
        item("far", "SemanticModel", "M", "w2"),
    ]
    data_dir = tenant_of(
        workspaces=[workspace("w1", "W"), workspace("w2", "Shared")],
        workspace_items=[item("r", "Report", "R"), *models],
    )
    options = {"report_workspace": "W", "model": "M", "output_dir": store.folder}
    jobs.rebind_across_workspaces(spark, data_dir, reports="R", **options)
    plan_df = jobs.rebind_across_workspaces(
        spark, data_dir, reports=["R", "R", "Gone"], model_workspace="w2", **options
    )
    assert_rows(
        plan_df.drop("request_id", "request_body"),
        [
            (0, "w1", "w2", "r", "far", "ok", False),
            (1, "w1", "w2", "r", "far", "ok", True),
            (2, "w1", "w2", None, "far", "missing_report", False),
        ],
    )
    outbox_df = store.table("list_rebind_outbox").read()
    assert_rows(outbox_df.select("report_workspace_id", "report_id"), [("w1", "r")] * 3)
    assert_rows(store.table("report_registry").read().select("model_id"), [("far",)])


def test_direct_requests_override_request_log(spark, tenant_of, store):
    data_dir = tenant_of(
        job_requests=[make_request(7, 0, "refresh", model_name="Logged")],
        workspaces=[workspace("w1", "W")],
        workspace_items=[item("m", "SemanticModel", "M")],
    )
    model_request = {"workspace": "W", "model_name": "M"}
    requests = [
        model_request,
        model_request | {"refresh_objects": [{"table_name": "Gone"}]},
    ]
    for _ in range(2):
        plan_df = jobs.refresh_requests(
            spark, data_dir, requests=requests, output_dir=store.folder
        )
        assert [row.status for row in sorted(plan_df.collect())] == [
            "ok",
            "unknown_object",
        ]
    assert (
        jobs.refresh_requests(spark, data_dir, output_dir=store.folder)
        .first()
        .request_id
        == 7
    )
    assert (
        len(
            {call.request_id for call in store.table("refresh_outbox").read().collect()}
        )
        == 2
    )
    with pytest.raises(ValueError, match="may have model_name"):
        jobs.clear_cache(spark, data_dir, requests=[{"workspace": "W", "model": "M"}])


def test_refresh_and_clear_cache_payloads_include_targets(spark, tenant_of, store):
    objects = [{"table_name": "T"}, {"table_name": "T", "partition_name": "p"}]
    partitions = [{"table_name": "T", "partition_name": name} for name in "pq"]
    data_dir = tenant_of(
        job_requests=[
            make_request(
                1,
                0,
                "refresh",
                model_name="M",
                refresh_type="full",
                refresh_objects=objects,
            ),
            make_request(2, 0, "refresh", model_name="M"),
            make_request(3, 0, "refresh", model_name="Gone"),
            make_request(4, 0, "clear_cache", model_name="M"),
            make_request(5, 0, "clear_cache", model_name="Gone"),
        ],
        workspace_items=[item("m<1>", "SemanticModel", "M")],
        model_catalogs=[{"model_id": "m<1>", "partition_list": partitions}],
    )
    jobs.refresh_requests(spark, data_dir, output_dir=store.folder)
    calls = store.table("refresh_outbox").read().collect()
    assert {call.request_id: json.loads(call.request_body) for call in calls} == {
        1: {
            "type": "full",
            "objects": [{"table": "T"}, {"table": "T", "partition": "p"}],
        },
        2: {"type": "automatic"},
    }
    jobs.clear_cache(spark, data_dir, output_dir=store.folder)
    [call] = store.table("clear_cache_outbox").read().collect()
    assert "<DatabaseID>m&lt;1&gt;</DatabaseID>" in call.command


@pytest.mark.parametrize(
    ("job", "outbox", "owner"),
    [
        (jobs.warm_resident_columns, "resident_warm_up_outbox", "model_id"),
        (jobs.warm_perspective_columns, "perspective_warm_up_outbox", "request_id"),
    ],
)
def test_warm_up_queries_group_columns_by_table(
    spark, scrambled, store, job, outbox, owner
):
    columns = {}
    for row in (
        job(spark, scrambled, output_dir=store.folder).orderBy("column_name").collect()
    ):
        columns.setdefault((row[owner], row.table_name), []).append(row.dax_object_name)
    assert_rows(
        store.table(outbox).read().select(owner, "table_name", "query_text"),
        [
            (*key, f"EVALUATE TOPN(1,SUMMARIZECOLUMNS({','.join(columns[key])}))")
            for key in columns
        ],
    )


@pytest.mark.parametrize(
    ("job", "choice"),
    [
        (jobs.warm_resident_columns, {"workspace": "w1"}),
        (jobs.frame_tables, {"workspace": "w1"}),
        (jobs.patch_datasource_credentials, {"workspace": "w1"}),
        (workspace_inventory, {"workspaces": ["w1"], "item_types": ["Report"]}),
    ],
)
def test_filtered_run_preserves_other_stored_rows(spark, scrambled, store, job, choice):
    def read_stored_rows():
        return {
            name: to_sorted_rows(table.read())
            for name, table in store.all_tables().items()
        }

    full_df = job(spark, scrambled, output_dir=store.folder)
    rows_before = read_stored_rows()
    assert (
        0
        < job(spark, scrambled, output_dir=store.folder, **choice).count()
        < full_df.count()
    )
    assert read_stored_rows() == rows_before
