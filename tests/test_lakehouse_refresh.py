"""Tests for refreshing externally written tables, verified through Arrow and the catalog."""

import itertools

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from tenantlens.errors import SPARK_ERRORS
from tenantlens.refresh.jobs import refresh_lakehouse
from tests.comparing import assert_rows, to_sorted_rows

SCHEMA = pa.schema({"n": pa.int64(), "year": pa.string(), "month": pa.string()})
PARTITIONING = ds.partitioning(SCHEMA.remove(0), flavor="hive")
STALE_ROWS = [
    (0, "1995", "01"),
    (0, "1995", "02"),
    (0, "1996", "01"),
    (0, "a b:c", "01"),
]


def make_arrow_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


@pytest.fixture(params=["folder", "catalog"])
def refresh(request, spark, tmp_path, database):
    """Return a helper that refreshes partitioned `t` or unpartitioned `flat` and reads back `t`."""
    lakehouse_dir = tmp_path / "catalog"
    run_ids = itertools.count()
    pq.write_to_dataset(make_arrow_table(STALE_ROWS), lakehouse_dir / "flat")
    if request.param == "catalog":
        stale_df = spark.createDataFrame(make_arrow_table(STALE_ROWS)).coalesce(1)
        stale_df.write.saveAsTable(f"{database}.t", partitionBy=["year", "month"])
    else:
        pq.write_to_dataset(
            make_arrow_table(STALE_ROWS), lakehouse_dir / "t", ["year", "month"]
        )

    def run(refresh_type, scope, source_rows=(), **options):
        source_dir = tmp_path / f"sources{next(run_ids)}"
        for name in ("t", "flat"):
            (source_dir / f"{name}.parquet").mkdir(parents=True)
            pq.write_table(
                make_arrow_table(source_rows),
                source_dir / f"{name}.parquet" / "0.parquet",
            )
        options |= {"scope": scope, "refresh_type": refresh_type, "database": database}
        run.summary = refresh_lakehouse(
            spark, str(source_dir), lakehouse_dir=str(lakehouse_dir), **options
        )
        actual = pq.read_table(lakehouse_dir / "t", partitioning=PARTITIONING)
        assert actual.schema.equals(SCHEMA)
        if request.param == "catalog":
            assert_rows(spark.table(f"{database}.t"), actual)
        return to_sorted_rows(actual)

    return run


def snapshot_files(tmp_path, pattern):
    return {
        file: file.read_bytes()
        for file in tmp_path.glob(f"catalog/{pattern}/**/*.parquet")
    }


def test_full_refresh_overwrites_only_selected_partitions(refresh, tmp_path):
    other_files = snapshot_files(tmp_path, "t/year=1996") | snapshot_files(
        tmp_path, "flat"
    )
    source_rows = [
        (1, "1995", "01"),
        (1, "1995", "01"),
        (2, "1996", "01"),
        (3, "1997", None),
    ]
    for _ in range(2):
        actual = refresh("full", {"t": ["1995", "1997", "a b:c"]}, source_rows)
        assert actual == [(0, "1996", "01"), *source_rows[:2], source_rows[3]]
    assert (
        snapshot_files(tmp_path, "t/year=1996") | snapshot_files(tmp_path, "flat")
        == other_files
        != {}
    )
    assert_rows(
        refresh.summary.where("partition_name LIKE '%/01'"),
        [("t", "1995/01", True, 2), ("t", "1996/01", False, 1)],
    )


def test_scope_can_mix_nested_partitions_and_whole_tables(refresh, tmp_path):
    source_rows = [(1, "1995", "01"), (1, "1995", "02")]
    actual = refresh(
        "dataOnly", {"t": ["year=1995/month=02"], "flat": None}, source_rows
    )
    assert actual == [STALE_ROWS[0], *STALE_ROWS[2:], source_rows[1]]
    assert_rows(pq.read_table(tmp_path / "catalog" / "flat"), source_rows)


def test_cleared_tables_stay_readable_and_automatic_loads_only_empty_partitions(
    refresh, tmp_path
):
    source_rows = [(1, "1995", "01"), (1, "1996", "01")]
    assert refresh("clearValues", {"t": ["1996"]}) == [*STALE_ROWS[:2], STALE_ROWS[3]]
    assert refresh("automatic", None, source_rows) == [
        *STALE_ROWS[:2],
        STALE_ROWS[3],
        source_rows[1],
    ]
    assert_rows(pq.read_table(tmp_path / "catalog" / "flat"), STALE_ROWS)
    assert refresh("clearValues", None) == []
    assert pq.read_table(tmp_path / "catalog" / "flat").equals(make_arrow_table([]))
    assert refresh("automatic", None, source_rows) == source_rows
    assert_rows(pq.read_table(tmp_path / "catalog" / "flat"), source_rows)


def test_defragment_compacts_only_selected_partitions(refresh, tmp_path):
    for file, content in snapshot_files(tmp_path, "t").items():
        file.with_name("copy.parquet").write_bytes(content)
    assert refresh("defragment", {"t": ["1995"]}) == sorted(STALE_ROWS * 2)
    assert [
        len(snapshot_files(tmp_path, f"t/year={year}")) for year in (1995, 1996)
    ] == [2, 2]


def test_nothing_is_written_unless_the_whole_request_is_valid(refresh, tmp_path):
    files_before = snapshot_files(tmp_path, "*")
    error_cases = {
        "Unknown refresh type": ("Full", {"t": None}, None),
        "Unknown tables": ("full", {"t": None, "T": None}, None),
        "names no partition": ("full", {"flat": None, "t": ["month=01"]}, None),
        "has no partitions": ("full", {"t": None, "flat": ["1995"]}, None),
        "expected bigint": ("full", None, {"flat": {"n": "string(n)"}}),
    }
    for message, (refresh_type, scope, derived_columns) in error_cases.items():
        with pytest.raises(ValueError, match=message):
            refresh(refresh_type, scope, derived_columns=derived_columns)
    assert (
        refresh("calculate", None) == STALE_ROWS
        and snapshot_files(tmp_path, "*") == files_before
    )
    with pytest.raises(SPARK_ERRORS, match="DIVIDE_BY_ZERO"):
        refresh(
            "full", {"t": None}, STALE_ROWS, derived_columns={"t": {"n": "1 DIV n"}}
        )
    assert refresh("calculate", None) == STALE_ROWS


def test_numeric_partitions_preserve_zero_padded_folder_names(
    spark, tmp_path, database
):
    pq.write_to_dataset(
        pa.table({"n": [0, 0], "month": ["01", "02"]}), tmp_path / "t", ["month"]
    )
    table_ddl = "(n bigint, month int) USING parquet PARTITIONED BY (month)"
    spark.sql(f"CREATE TABLE {database}.t {table_ddl} LOCATION '{tmp_path}/t'")
    spark.catalog.recoverPartitions(f"{database}.t")
    pq.write_table(
        pa.table({"n": [1, 2, 3], "month": [1, 2, 3]}), tmp_path / "t.parquet"
    )
    options = {"lakehouse_dir": str(tmp_path), "database": database}
    refresh_lakehouse(
        spark, str(tmp_path), scope={"t": ["02"]}, refresh_type="full", **options
    )
    summary_df = refresh_lakehouse(spark, str(tmp_path), **options)
    assert_rows(summary_df, [("t", name, True, 1) for name in ("01", "02", "3")])
    assert_rows(spark.table(f"{database}.t"), [(0, 1), (2, 2), (3, 3)])
