"""Tests that registry updates are idempotent and independent of request arrival order."""

import pytest

from tenantlens.models.jobs import create_measures, update_measures
from tenantlens.reports.jobs import merge_report_bindings
from tenantlens.workspaces.jobs import add_workspace_users, assign_workspace_capacity
from tests.comparing import assert_rows
from tests.scrambled import RandomTenantGenerator
from tests.tenants import item, make_request, workspace


@pytest.mark.parametrize(
    "job",
    [
        merge_report_bindings,
        update_measures,
        assign_workspace_capacity,
        add_workspace_users,
    ],
)
def test_overlapping_batches_match_single_run(spark, tenant_of, output_dir, job):
    tables = RandomTenantGenerator(2).tenant()
    requests = tables["job_requests"]
    for batch in (requests[: len(requests) * 2 // 3], requests[len(requests) // 3 :]):
        merged_df = job(
            spark, tenant_of(**tables | {"job_requests": batch}), output_dir=output_dir
        )
    assert_rows(merged_df, job(spark, tenant_of(**tables)))


def test_measure_creation_is_idempotent_and_allows_updates(
    spark, tenant_of, store, output_dir
):
    def make_measure_request(request_id, second, action, table, name, expression):
        arguments = {
            "table_name": table,
            "measure_name": name,
            "measure_expression": expression,
        }
        return make_request(
            request_id, second, f"{action}_measure", model_name="M", **arguments
        )

    def make_tenant(requests, *measure_names):
        measures = [{"table_name": "T", "measure_name": name} for name in measure_names]
        return tenant_of(
            job_requests=requests,
            workspace_items=[item("m", "SemanticModel", "M")],
            model_tables=[{"model_id": "m", "table_id": 1, "table_name": "T"}],
            model_catalogs=[{"model_id": "m", "measure_list": measures}],
        )

    requests = [
        make_measure_request(1, 1, "create", "Gone", "New", "1"),
        make_measure_request(3, 2, "create", "T", "New", "3"),
        make_measure_request(2, 2, "create", "T", "New", "2"),
        make_measure_request(4, 3, "create", "Gone", "Old", "4"),
    ]
    expected_statuses = [
        (1, "missing_table"),
        (2, "created"),
        (3, "exists"),
        (4, "exists"),
    ]
    for _ in range(2):
        result_df = create_measures(
            spark, make_tenant(requests, "Old", None), output_dir=output_dir
        )
        assert_rows(result_df.select("request_id", "status"), expected_statuses)
    assert store.table("measure_refusals").read().count() == 3

    late_requests = [
        make_measure_request(5, 0, "create", "T", "New", "5"),
        make_measure_request(6, 9, "update", None, "New", "6"),
    ]
    data_dir = make_tenant(late_requests, "Old", None, "New", "Collected later")
    assert (
        create_measures(spark, data_dir, output_dir=output_dir).first().status
        == "exists"
    )
    assert_rows(
        update_measures(spark, data_dir, output_dir=output_dir).drop(
            "model_id", "table_name"
        ),
        [
            ("Old", None, None),
            (None, None, None),
            ("New", "6", 6),
            ("Collected later", None, None),
        ],
    )


def test_bindings_reflect_latest_snapshot(spark, tenant_of, output_dir):
    def run_job(requests, **bindings):
        items = [
            item(name, "Report", name, bound_model_id=model_id)
            for name, model_id in bindings.items()
        ]
        items.append(item("asked", "SemanticModel", "M"))
        data_dir = tenant_of(workspace_items=items, job_requests=requests)
        return merge_report_bindings(spark, data_dir, output_dir=output_dir)

    requests = [
        make_request(1, 0, "rebind_report", report_name="moved", model_name="M")
    ]
    run_job(requests, moved="m1", changed="m1", deleted="m1")
    assert_rows(
        run_job([], moved="m2", changed="m2", added=None),
        [
            ("moved", "m2", "asked", 1, True),
            ("changed", "m2", "m2", None, False),
            ("added", None, None, None, False),
        ],
    )


def test_capacities_reflect_latest_snapshot(spark, tenant_of, output_dir):
    def run_job(requests, **capacity_ids):
        data_dir = tenant_of(
            workspaces=[
                workspace(name, name, capacity)
                for name, capacity in capacity_ids.items()
            ],
            capacities=[{"capacity_id": "asked", "capacity_name": "C"}],
            job_requests=requests,
        )
        return assign_workspace_capacity(spark, data_dir, output_dir=output_dir)

    run_job(
        [make_request(1, 0, "assign_capacity", capacity_name="C")],
        w1="c1",
        changed="c1",
        deleted="c1",
    )
    assert_rows(
        run_job([], w1="c2", changed="c2", added="c3"),
        [
            ("w1", "C2", "ASKED", 1),
            ("changed", "C2", "C2", None),
            ("added", "C3", "C3", None),
        ],
    )


def test_measures_reflect_latest_snapshot(spark, tenant_of, output_dir):
    def make_snapshot(job, name, **expressions):
        measures = [
            {"measure_name": n, "measure_expression": e} for n, e in expressions.items()
        ]
        arguments = {
            "table_name": "T",
            "measure_name": name,
            "measure_expression": "asked",
        }
        return tenant_of(
            job_requests=[make_request(1, 0, job, model_name="M", **arguments)],
            workspace_items=[item("m", "SemanticModel", "M")],
            model_tables=[{"model_id": "m", "table_id": 1, "table_name": "T"}],
            model_catalogs=[{"model_id": "m", "measure_list": measures}],
        )

    old_snapshot = make_snapshot(
        "update_measure", "edited", edited="1", changed="1", deleted="1", reused="1"
    )
    update_measures(spark, old_snapshot, output_dir=output_dir)
    new_snapshot = make_snapshot(
        "create_measure", "reused", edited="1", changed="99", added="2"
    )
    assert (
        create_measures(spark, new_snapshot, output_dir=output_dir).first().status
        == "created"
    )
    registry_df = update_measures(spark, new_snapshot, output_dir=output_dir)
    assert_rows(
        registry_df.select("measure_name", "measure_expression"),
        [("edited", "asked"), ("changed", "99"), ("added", "2"), ("reused", "asked")],
    )
