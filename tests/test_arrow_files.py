"""Tests for loading, refreshing and compacting tables with column types Spark cannot write."""

import random

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from tenantlens.errors import SPARK_ERRORS
from tenantlens.lakehouse.jobs import load_table, optimize_lakehouse
from tenantlens.refresh.jobs import refresh_lakehouse
from tenantlens.sinks.arrow_files import ArrowFiles
from tests.comparing import assert_rows

MONTH_PARTITIONING = ds.partitioning(pa.schema({"month": pa.string()}), flavor="hive")
# Spark can read all of these columns, but would not write any of them back unchanged.
READABLE_TABLE = pa.table(
    {
        "small": pa.array([255, None, 0], pa.uint8()),
        "file": pa.array([2**64 - 1, None, 0], pa.uint64()),
        "line": pa.array(["数😀", None, ""], pa.large_string()),
        "a.b": pa.array([1, None, -1], pa.timestamp("ms")),
        "zoned": pa.array([1, None, -1], pa.timestamp("us", "Europe/Paris")),
        "kind": pa.array(["x", None, "y"]).dictionary_encode(),
        "codes": pa.array([[1, None], None, []], pa.list_(pa.uint16())),
        "month": ["01", "01", "a/b c"],
    }
)


def write_files(folder, *tables, **options):
    folder.mkdir(parents=True, exist_ok=True)
    for index, table in enumerate(tables):
        pq.write_table(table, folder / f"{index:03d}.parquet", **options)


def compact(spark, lakehouse_dir, **options):
    report = optimize_lakehouse(spark, str(lakehouse_dir), **options).collect()
    assert all(row.rows_before == row.rows_after for row in report)
    return {row.table_name: row.left_because or row.files_after for row in report}


def stored_types(folder):
    return {tuple(pq.read_schema(file).types) for file in folder.rglob("*.parquet")}


def test_assembles_files_from_multiple_lines_and_row_groups(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.files.maxRecordsPerFile": "2"})
    schema = pa.schema({"id": pa.uint32(), "digest": pa.large_binary()})
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "id",
        "unhex(md5(string(id))) AS digest",
        "array('01', '', NULL)[id % 3] AS month",
    )
    ArrowFiles(schema, row_group_bytes=1, line_bytes=100).write(
        df, ["month"], str(tmp_path)
    )
    files = list(tmp_path.glob("*/[!.]*"))
    assert [file.suffix for file in files] == [".parquet"] * 4
    assert sum(pq.read_metadata(file).num_row_groups for file in files) > 4
    actual = pq.read_table(tmp_path, partitioning=MONTH_PARTITIONING)
    assert_rows(actual, df.selectExpr("id", "digest", "nullif(month, '') AS month"))


def test_compaction_preserves_pandas_dataframes(spark, tmp_path):
    def make_pdf(start):
        numbers = range(start, start + 100)
        columns = {
            "at": pd.to_datetime(list(numbers), unit="ns"),
            "site": pd.Categorical([f"site {number}" for number in numbers]),
            "grade": pd.Categorical(
                ["high", "low"] * 50, ["low", "middle", "high"], ordered=True
            ),
            "count": pd.array([None, *numbers[1:]], "UInt16"),
        }
        return pd.DataFrame(columns).set_index("at")

    write_files(
        tmp_path / "t",
        *(pa.Table.from_pandas(make_pdf(start)) for start in (0, 100, 200)),
    )
    before = pq.read_table(tmp_path / "t")
    assert compact(spark, tmp_path) == {"t": 1}
    after = pq.read_table(tmp_path / "t")
    assert after.schema.equals(before.schema)
    assert after["site"].to_pylist() == before["site"].to_pylist()
    pd.testing.assert_frame_equal(
        *(table.drop("site").to_pandas() for table in (after, before))
    )


def test_compaction_preserves_row_order_per_partition_and_skips_large_files(
    spark, tmp_path
):
    def make_random_table(start, count):
        rng = random.Random(start)
        numbers = range(start, start + count)
        values = pa.array([rng.getrandbits(64) for _ in numbers], pa.uint64())
        return pa.table(
            {"at": pa.array(numbers, pa.timestamp("ns")), "content": values}
        )

    folders = [tmp_path / "t" / name for name in ("month=01", "month=a%2Fb [c]")]
    for folder in folders:
        small_tables = (make_random_table(start, 300) for start in range(0, 2700, 300))
        write_files(
            folder, *small_tables, make_random_table(2700, 3000), compression="zstd"
        )
    before = [pq.read_table(folder, partitioning=None) for folder in folders]
    assert compact(spark, tmp_path, target_bytes=20_000) == {"t": 6}
    for folder, expected in zip(folders, before, strict=True):
        files = [pq.ParquetFile(file) for file in folder.glob("*.parquet")]
        parts = sorted(
            (file.read() for file in files), key=lambda part: part["at"][0].value
        )
        assert (
            pa.concat_tables(parts).equals(expected)
            and (folder / "009.parquet").exists()
        )
        assert {file.metadata.row_group(0).column(0).compression for file in files} == {
            "ZSTD"
        }
    assert compact(spark, tmp_path, target_bytes=20_000) == {"t": 6}


def test_compaction_handles_missing_columns_and_empty_files(spark, tmp_path):
    required = pa.schema([pa.field("a", pa.uint32(), nullable=False)])
    untyped = pa.table({"b": [None]})
    typed = pa.table({"b": pa.array([2], pa.uint8())})
    write_files(tmp_path / "grown", pa.table([[1]], schema=required), untyped, typed)
    write_files(tmp_path / "empty", typed.slice(1), typed.slice(1))
    assert compact(spark, tmp_path) == {"empty": 1, "grown": 1}
    assert pq.read_table(tmp_path / "empty").equals(typed.slice(1))
    assert stored_types(tmp_path / "grown") == {(pa.uint32(), pa.uint8())}
    assert_rows(pq.read_table(tmp_path / "grown"), [(1, None), (None, None), (None, 2)])


def test_compaction_preserves_parquet_types_or_skips_table(spark, tmp_path):
    projections = {
        "kept": "'00000000-0000-4000-8000-000000000001'::UUID a, '[1]'::JSON b, TIME '01:02' c",
        "spans": "INTERVAL 1 DAY a",
    }
    with duckdb.connect() as connection:
        for name, columns in projections.items():
            (tmp_path / name).mkdir()
            for index in range(2):
                connection.sql(
                    f"COPY (SELECT {columns}) TO '{tmp_path}/{name}/{index}.parquet'"
                )
        legacy = pa.table(
            {"at": pa.array([1], pa.timestamp("us")), "n": pa.array([1], pa.uint8())}
        )
        write_files(
            tmp_path / "old", legacy, legacy, use_deprecated_int96_timestamps=True
        )
        results = compact(spark, tmp_path)
        actual = connection.sql(f"FROM '{tmp_path}/kept/*.parquet'")
        expected = connection.sql(f"SELECT {projections['kept']} FROM range(2)")
        assert (str(actual.types), actual.fetchall()) == (
            str(expected.types),
            expected.fetchall(),
        )
    assert (
        results["kept"] == 1
        and "Interval" in results["spans"]
        and "int96" in results["old"]
    )


def test_new_table_preserves_source_types_across_loads_and_refreshes(spark, tmp_path):
    lakehouse_dir = tmp_path / "lake"
    types = {tuple(READABLE_TABLE.drop("month").schema.types)}
    pq.write_table(READABLE_TABLE, tmp_path / "t.parquet")

    def load(mode):
        options = {
            "mode": mode,
            "partition_by": ["month"],
            "output_dir": str(lakehouse_dir),
        }
        load_table(spark, str(tmp_path), table="t", source="t.parquet", **options)

    def refresh(refresh_type, partitions):
        options = {"refresh_type": refresh_type, "scope": {"t": partitions}}
        refresh_lakehouse(
            spark, str(tmp_path), lakehouse_dir=str(lakehouse_dir), **options
        )

    def assert_matches_source(*row_indices):
        assert list(stored_types(lakehouse_dir / "t")) == list(types)
        expected = READABLE_TABLE.take(pa.array(row_indices, pa.int8()))
        assert_rows(
            pq.read_table(lakehouse_dir / "t", partitioning=MONTH_PARTITIONING),
            expected,
        )

    load("Overwrite")
    load("Append")
    assert_matches_source(0, 0, 1, 1, 2, 2)
    refresh("full", ["01"])
    assert_matches_source(0, 1, 2, 2)
    refresh("clearValues", None)
    assert_matches_source()
    refresh("automatic", None)
    assert_matches_source(0, 1, 2)


def test_rows_incompatible_with_stored_types_leave_table_unchanged(spark, tmp_path):
    schema = pa.schema(
        [pa.field("n", pa.uint8(), nullable=False), ("at", pa.timestamp("ms"))]
    )
    grades = pa.DictionaryArray.from_arrays([0], ["low", "high"], ordered=True)
    tables = {
        "strict": pa.table([[1], [1]], schema=schema),
        "graded": pa.table({"grade": grades}),
    }
    for name, table in tables.items():
        write_files(tmp_path / name, table)
    # The invalid records are synthetic test data.
    error_cases = {
        "not in range": ("strict", "n,at\n256,"),
        "non-nullable": ("strict", "n,at\n,2025-01-01T00:00:00"),
        "would lose data": ("strict", "n,at\n1,2025-01-01T00:00:00.000001"),
        "order of its categories": ("graded", "grade\nhigh"),
    }
    for message, (name, text) in error_cases.items():
        (tmp_path / "new.csv").write_text(text)
        with pytest.raises((ValueError, *SPARK_ERRORS), match=message):
            load_table(
                spark,
                str(tmp_path),
                table=name,
                source="new.csv",
                output_dir=str(tmp_path),
            )
        assert pq.read_table(tmp_path / name).equals(tables[name])


def test_new_table_falls_back_to_spark_types_for_unsupported_source_types(
    spark, tmp_path, caplog
):
    grades = pa.DictionaryArray.from_arrays([1], ["low", "high"], ordered=True)
    pq.write_table(pa.table({"grade": grades}), tmp_path / "new.parquet")
    load_table(
        spark, str(tmp_path), table="t", source="new.parquet", output_dir=str(tmp_path)
    )
    assert pq.read_table(tmp_path / "t").equals(pa.table({"grade": ["high"]}))
    assert "order of its categories" in caplog.text


def test_load_preserves_nanosecond_precision_with_nanos_as_long(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.legacy.parquet.nanosAsLong": "true"})
    pdf = pd.DataFrame(
        {"at": pd.to_datetime([1, None, 1_700_000_000_000_000_001], utc=True)}
    )
    pdf.to_parquet(tmp_path / "new.parquet")
    for _ in range(2):
        options = {
            "source": "new.parquet",
            "mode": "Append",
            "output_dir": str(tmp_path),
        }
        load_table(spark, str(tmp_path), table="t", **options)
    expected = pd.concat([pdf, pdf], ignore_index=True)
    pd.testing.assert_frame_equal(pd.read_parquet(tmp_path / "t"), expected)


def test_load_rejects_unit_mismatch_and_precision_loss(spark, tmp_path, database):
    def load(name, values, **options):
        pq.write_table(pa.table({"v": values}), tmp_path / "new.parquet")
        options |= {
            "source": "new.parquet",
            "mode": "Append",
            "output_dir": str(tmp_path),
        }
        load_table(spark, str(tmp_path), table=name, **options)

    load("spans", pa.array([5], pa.duration("ms")))
    with pytest.raises(ValueError, match="durations"):
        load("spans", pa.array([5], pa.duration("s")))
    assert pq.read_table(tmp_path / "spans")["v"].chunks == [
        pa.array([5], pa.duration("ms"))
    ]

    write_files(tmp_path / "narrow", pa.table({"v": pa.array([0.5], pa.float32())}))
    spark.sql(
        f"CREATE TABLE {database}.wide (v double) USING parquet LOCATION '{tmp_path}/narrow'"
    )
    with pytest.raises(ValueError, match="is double, expected float"):
        load("wide", pa.array([0.1]), database=database)
