"""Tests for loading and compacting lakehouse tables. The malformed records are synthetic."""

import csv
import io
import logging
import posixpath
import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tenantlens.lakehouse import jobs
from tenantlens.lakehouse.compaction import compact_table
from tests.comparing import assert_rows
from tests.tenants import item, timestamp_at, make_request, make_response, workspace

HEADER = "entry_id,booked_on,site,amount,note"


def replay_loads_sequentially(requests):
    """Replay loads in order and return all target rows and each quarantined record's request ID."""
    tables, quarantined = {}, []
    loads = {
        row["request_id"]: row for row in requests if row["job_name"] == "load_table"
    }.values()
    for load in sorted(loads, key=lambda row: (row["requested_at"], row["request_id"])):
        target = (load["lakehouse_id"], load["table_name"])
        is_csv = posixpath.splitext(load["source_path"] or "")[1] == ".csv"
        is_valid_mode = load["load_mode"] in (None, "Overwrite", "Append")
        if (
            None in target
            or load["file_text"] is None
            or not is_csv
            or not is_valid_mode
        ):
            continue
        if load["load_mode"] != "Append":
            tables[target] = []
        records = list(
            filter(None, csv.reader(io.StringIO(load["file_text"], newline="")))
        )
        for record in records[1:]:
            try:
                conversions = zip(
                    (int, date.fromisoformat, str, Decimal, str), record, strict=True
                )
                values = [
                    convert(text) if text else None for convert, text in conversions
                ]
                tables.setdefault(target, []).append(
                    (*target, load["request_id"], *values)
                )
            except (ValueError, ArithmeticError):
                quarantined.append((load["request_id"],))
    return [row for rows in tables.values() for row in rows], quarantined


def random_load_requests():
    rng = random.Random(0)
    records = [
        *['1,2025-01-02," a,\r\n""b"" ",-1.50,c\\', ",,,,", '2,,"",0.10, ', ""],
        *["3,2025-02-30,a,1.00,b", "#REF,,,,", "4,,,n/a,", "5,,,", "6,,,,,", " "],
    ]
    return [
        make_request(
            request_id,
            rng.randrange(20),
            "load_table",
            lakehouse_id=rng.choice(["l1", "l2", "l3", None]),
            table_name=rng.choice(["t", "T", "", "a/b", None]),
            source_path=rng.choice(["a.csv"] * 6 + [".csv", "a.parquet", None]),
            load_mode=rng.choice(["Append"] * 5 + ["Overwrite", None, "append"]),
            file_text=rng.choice(["\n", "\r\n"]).join(
                [""] * rng.randrange(2)
                + [HEADER]
                + rng.choices(records, k=rng.randrange(6))
            ),
        )
        for request_id in range(300)
    ] * 2


@pytest.mark.parametrize("source", ["sample", "random"])
def test_replay_matches_sequential_loads(spark, sample_data, tenant_of, store, source):
    data_dir = str(sample_data / "sf0.01")
    if source == "random":
        data_dir = tenant_of(job_requests=random_load_requests())
    requests = pq.read_table(f"{data_dir}/job_requests.parquet").to_pylist()
    loaded, quarantined = replay_loads_sequentially(requests)
    for _ in range(2):
        assert_rows(
            jobs.load_requested_files(spark, data_dir, output_dir=store.folder), loaded
        )
    assert_rows(
        store.table("quarantined_records").read().select("request_id"), quarantined
    )


@pytest.fixture
def load(spark, tmp_path, output_dir):
    """Return a helper that writes text to the named file and loads it into table `t`."""

    def run(file_name, text, **options):
        (tmp_path / file_name).write_bytes(text.encode())
        return jobs.load_table(
            spark,
            str(tmp_path),
            table="t",
            source=file_name,
            output_dir=output_dir,
            **options,
        )

    return run


def test_csv_values_are_loaded_exactly(load):
    values = [
        "",
        " a ",
        'b,"c"\\',
        "d\ne",
        "f\r\ng",
        "h\ri",
        "数😀",
        "#j",
        "null",
        '"\x00',
    ]
    lines = [
        f'{n},"{value.replace(chr(34), chr(34) * 2)}",'
        for n, value in enumerate(values)
    ]
    text = "\n".join(["n,text,at", *lines, "-1,,2025-03-01T02:00:00.000001+02:00"])
    assert_rows(
        load("a.csv", text, schema="n int, text string, at timestamp"),
        [(n, value, None) for n, value in enumerate(values)]
        + [(-1, None, timestamp_at(0.000001))],
    )


def test_append_and_overwrite_modes(load):
    assert_rows(load("a.csv", "x,y\n1,2", mode="Append"), [("1", "2")])
    assert_rows(load("b.csv", "y,x\n2,1", mode="Append"), [("1", "2")] * 2)
    assert_rows(load("c.csv", "x,y\n3,4"), [("3", "4")])
    with pytest.raises(ValueError, match="x is missing"):
        load("d.csv", "z\n3")
    assert_rows(load("d.csv", "z\n3", replace_schema=True), [("3",)])


def test_rejected_and_failed_loads_leave_table_unchanged(load, store):
    load("a.csv", "x\n1", schema="x int")
    with pytest.raises(ValueError, match="mode"):
        load("b.csv", "x\n2", mode="append")
    with pytest.raises(ValueError, match="extension"):
        load("b.CSV", "x\n2")
    with pytest.raises(ValueError, match="y is missing"):
        load("b.csv", "x,y\n2,3", mode="Append")
    for invalid_value in ("three", '""'):
        with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
            load("b.csv", f"x\n2\n{invalid_value}", schema="x int")
    assert_rows(pq.read_table(store.path("t")), [(1,)])


def test_compaction_preserves_rows_and_is_idempotent(spark, store, caplog):
    df = spark.range(60, numPartitions=12).selectExpr("nullif(id % 5, 0) AS n")
    store.publish_all({"b": df, "a": df.limit(0)})
    with caplog.at_level(logging.INFO, "tenantlens"):
        report_df = jobs.optimize_lakehouse(spark, store.folder)
    assert_rows(
        report_df, [("a", 1, 2, 0, 0, 1, 1, None), ("b", 2, 2, 60, 60, 12, 1, None)]
    )
    assert "table b (2 of 2)" in caplog.text
    assert_rows(store.table("b").read(), df)
    commits = store.table("b").commits()
    jobs.optimize_lakehouse(spark, store.folder)
    assert store.table("b").commits() == commits


def test_compaction_skips_large_files(spark, store):
    table = store.table("t")
    table.overwrite(spark.range(50_000, numPartitions=2))
    large_files = set(table.read().inputFiles())
    for _ in range(2):
        table.append(spark.range(3, numPartitions=3))
    compact_table(table, target_bytes=50_000)
    files_after = set(table.read().inputFiles())
    assert (large_files < files_after, len(files_after), table.read().count()) == (
        True,
        3,
        50_006,
    )


def test_lakehouse_details_filters_by_workspace_and_name(spark, tenant_of):
    body = {
        "properties": {"sqlEndpointProperties": {"connectionString": "host", "id": "e"}}
    }
    data_dir = tenant_of(
        service_responses=[
            make_response(n, "lakehouse", f"l{n}", body) for n in (1, 2)
        ],
        workspace_items=[item(f"l{n}", "Lakehouse", "Lake", f"w{n}") for n in (1, 2)],
        workspaces=[workspace("w1", "First"), workspace("w2", "Second")],
    )
    details_df = jobs.lakehouse_details(
        spark, data_dir, lakehouse="Lake", workspace="Second"
    )
    expression = 'let\n\tdatabase = Sql.Database("host", "e")\nin\n\tdatabase'
    assert_rows(
        details_df.select("lakehouse_id", "shared_expression"), [("l2", expression)]
    )
