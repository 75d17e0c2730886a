"""Streams must end with the same tables however their input is cut, ordered or interrupted."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from tenantlens.plans.jobs import warm_resident_columns
from tenantlens.sinks.folders import Folder
from tenantlens.sinks.jobs import read_table
from tenantlens.sinks.tables import Table
from tenantlens.statements import build_statement
from tenantlens.streaming import jobs
from tests.comparing import assert_rows, query_duckdb
from tests.scrambled import RandomTenantGenerator
from tests.tenants import (
    make_fetch,
    item,
    timestamp_at,
    payload,
    make_poll,
    make_storage_column,
    write_rows,
)


@pytest.mark.parametrize(
    ("job", "table", "output"),
    [
        (jobs.refresh_status_stream, "refresh_polls", "live_refresh_status"),
        (jobs.warm_after_refresh_stream, "refresh_polls", "refresh_warm_up_outbox"),
        (jobs.report_export_stream, "item_definitions", "live_report_pages"),
    ],
)
def test_a_stream_resumes_after_a_crash(
    spark, scrambled, tmp_path, store, monkeypatch, job, table, output
):
    rows = RandomTenantGenerator(1).tenant()[table]
    arrivals = tmp_path / "arrivals"

    def run():
        options = {
            "arrivals_dir": str(arrivals),
            "files_per_batch": 1,
            "output_dir": store.folder,
        }
        return job(spark, scrambled, **options)

    writes = itertools.count(1)

    def crashing(write):
        def crash_after_second_write(*given):
            write(*given)
            if next(writes) == 2:
                raise OSError(
                    "stopped after writing, before the batch was acknowledged"
                )

        return crash_after_second_write

    monkeypatch.setattr(Table, "consolidate", crashing(Table.consolidate))
    monkeypatch.setattr(Folder, "rename", crashing(Folder.rename))
    for part in (0, 1):
        write_rows(arrivals / f"{part}.parquet", table, rows[part::3])
    with pytest.raises(StreamingQueryException, match="stopped after writing"):
        run()
    write_rows(arrivals / "2.parquet", table, rows[2::3])
    expected = query_duckdb(scrambled, build_statement(job.__name__))
    assert_rows(run(), expected)
    assert_rows(read_table(spark, store.folder, table=output), expected)


def test_pages_follow_the_last_good_version(spark, tmp_path, store):
    def pages(*names):
        return payload({"sections": [{"name": name} for name in names]})

    # The error text stands for a failed download and is made up for the test.
    failed = make_fetch("kept", 9, "<error>")
    batches = [
        [
            make_fetch("kept", 5, pages("a", "b")),
            make_fetch("emptied", 5, pages("a")),
            failed,
        ],
        [
            make_fetch("kept", 1, pages("late")),
            make_fetch("emptied", 6, pages()),
            failed,
        ],
    ]
    for number, rows in enumerate(batches):
        file = tmp_path / "item_definitions.parquet" / f"{number}.parquet"
        write_rows(file, "item_definitions", rows * 2)
        found = jobs.report_export_stream(spark, str(tmp_path), output_dir=store.folder)
    assert_rows(found.select("report_id", "page_id"), [("kept", "a"), ("kept", "b")])
    assert_rows(store.table("unreadable_fetches").read(), [("kept", timestamp_at(9))])


def expected_warm_up_query(column):
    return f"EVALUATE TOPN(1,SUMMARIZECOLUMNS('T'[{column}]))"


def test_saved_columns_are_warmed_once_without_reading_earlier_warm_ups(
    spark, tenant_of, tmp_path, store, monkeypatch
):
    before_refresh = tenant_of(storage_columns=[make_storage_column("m1", "T", "A")])
    warm_resident_columns(spark, before_refresh, output_dir=store.folder)

    def run():
        options = {"arrivals_dir": str(tmp_path / "polls"), "output_dir": store.folder}
        return jobs.warm_after_refresh_stream(
            spark, tenant_of(), use_saved=True, **options
        )

    def stop(*_):
        raise OSError("stopped between the state and the outbox")

    write_rows(
        tmp_path / "polls" / "1.parquet",
        "refresh_polls",
        [make_poll("a", 1, "Completed")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr("tenantlens.streaming.warm_ups.fan_out", stop)
        run()
    assert run().count() == 1

    polls = [make_poll("a", 2, "Completed"), make_poll("b", 3, "Completed")]
    write_rows(tmp_path / "polls" / "2.parquet", "refresh_polls", polls)
    # Made up for the test: damage that any read of the earlier warm-ups would fail over.
    earlier = {
        file: file.read_bytes() for file in tmp_path.rglob("batch_id=0/*.parquet")
    }
    for file in earlier:
        file.write_bytes(b"unreadable")
    run()
    for file, content in earlier.items():
        file.write_bytes(content)
    issued = run().select("refresh_id", "query_text")
    assert earlier
    assert_rows(
        issued, [("a", expected_warm_up_query("A")), ("b", expected_warm_up_query("A"))]
    )


def test_the_state_store_outlives_restarts_and_drops_no_late_poll(
    spark, tmp_path, store
):
    year = 365 * 86_400
    batches = [
        [make_poll("a", year, "InProgress"), make_poll("b", year, None)],
        [
            make_poll("a", 1, "NotStarted"),
            make_poll("b", 1, "Failed"),
            make_poll("c", 2, "Completed"),
        ],
        [make_poll("a", year + 1, None), make_poll("c", 2, "Completed")],
    ]
    for number, rows in enumerate(batches):
        write_rows(
            tmp_path / "refresh_polls.parquet" / f"{number}.parquet",
            "refresh_polls",
            rows,
        )
        found = jobs.refresh_status_stream(
            spark, str(tmp_path), output_dir=store.folder
        )
    assert_rows(
        found.drop("model_id"),
        [
            ("a", timestamp_at(year + 1), "InProgress", False),
            ("b", timestamp_at(year), "Failed", True),
            ("c", timestamp_at(2), "Completed", True),
        ],
    )
    state = spark.read.load(store.path("live_refresh_status_progress"), "statestore")
    assert_rows(state.select("key.refresh_id"), [("a",), ("b",), ("c",)])


def test_rewarming_goes_on_from_each_models_saved_set(
    spark, tenant_of, tmp_path, store
):
    polls = [
        make_poll("old", 1, "Completed"),
        make_poll("m2's", 1, "Completed", model_id="m2"),
    ]
    polls.append(make_poll("new", 9, "Failed", started_at=timestamp_at(5)))

    def run(model, *columns, **options):
        data_dir = tenant_of(
            storage_columns=[
                make_storage_column(model, "T", column) for column in columns
            ],
            workspace_items=[
                item(name, "SemanticModel", name) for name in ("m1", "m2", "m3")
            ],
            refresh_polls=polls,
        )
        write_rows(tmp_path / "polls" / f"{len(polls)}.parquet", "refresh_polls", polls)
        options |= {"arrivals_dir": str(tmp_path / "polls"), "output_dir": store.folder}
        found = jobs.refresh_and_rewarm(spark, data_dir, model=model, **options)
        return found.select("column_name", "refresh_id", "outcome")

    assert_rows(run("m1", "A"), [("A", "new", "failed")])
    assert_rows(run("m2", "B"), [("B", "m2's", "rewarmed")])
    polls.append(make_poll("new", 8, "Completed", started_at=timestamp_at(5)))
    assert_rows(run("m1"), [("A", "new", "rewarmed")])
    assert_rows(run("m3", "C", start_over=True), [("C", None, "waiting")])
    queries = store.table("rewarm_query_outbox").read().select("model_id", "query_text")
    assert_rows(
        queries,
        [("m1", expected_warm_up_query("A")), ("m2", expected_warm_up_query("B"))],
    )
    calls = store.table("rewarm_refresh_outbox").read().drop("refresh_id")
    assert_rows(calls, [(model, '{"type":"full"}') for model in ("m1", "m2", "m3")])


def test_rewarming_checks_its_outbox_only_for_a_replay(
    spark, tenant_of, tmp_path, store, monkeypatch
):
    models = ["m1", "m2", "m3"]
    polls = [
        make_poll(f"{model}'s", 1, "Completed", model_id=model) for model in models
    ]
    columns = [make_storage_column(model, "T", "A") for model in models]
    data_dir = tenant_of(storage_columns=columns, refresh_polls=polls)
    options = {"arrivals_dir": str(tmp_path / "polls"), "output_dir": store.folder}
    append = Table.append
    unseen = Table.unseen
    checks = []

    def append_and_stop(table, rows):
        append(table, rows)
        if table.folder.endswith("rewarm_query_outbox"):
            raise OSError("stopped before the batch was acknowledged")

    def counted(table, keys):
        checks.append(table.folder)
        return unseen(table, keys)

    write_rows(tmp_path / "polls" / "1.parquet", "refresh_polls", polls[:1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "append", append_and_stop)
        jobs.refresh_and_rewarm(spark, data_dir, **options)
    for count in (2, 3):
        write_rows(
            tmp_path / "polls" / f"{count}.parquet", "refresh_polls", polls[:count] * 2
        )
    monkeypatch.setattr(Table, "unseen", counted)
    jobs.refresh_and_rewarm(spark, data_dir, files_per_batch=1, **options)
    assert_rows(
        store.table("rewarm_query_outbox").read().select("model_id"), zip(models)
    )
    # One check covers the endings noted before the run, and one the replayed batch.
    assert len(checks) == 2
