"""Tests for compacting each table type and loading into externally created tables."""

import logging
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, to_json

from tenantlens.lakehouse import compaction
from tenantlens.lakehouse.compaction import pack_bins
from tenantlens.lakehouse.jobs import lakehouse_files, load_table, optimize_lakehouse
from tenantlens.sinks.footers import writer_like
from tenantlens.sinks.inventory import move_files
from tenantlens.sinks.jobs import superseded_folders
from tenantlens.sinks.tables import KeyedTable, PartitionedTable
from tests.comparing import assert_rows, to_sorted_rows

TARGET_BYTES = 20_000


def write_files(folder, *value_lists, column="n"):
    folder.mkdir(parents=True, exist_ok=True)
    for index, values in enumerate(value_lists):
        table = pa.table({column: pa.array(values, pa.int64())})
        pq.write_table(table, folder / f"{column}[{index}].parquet")


def file_counts(spark, folder, **options):
    report = optimize_lakehouse(
        spark, str(folder), target_bytes=TARGET_BYTES, **options
    ).collect()
    assert all(row.rows_before == row.rows_after for row in report)
    return {row.table_name: (row.files_before, row.files_after) for row in report}


def test_compaction_is_idempotent_for_all_table_types(spark, store, caplog):
    lake = Path(store.folder)
    small_df = spark.range(8, numPartitions=4)
    store.table("mixed").overwrite(spark.range(30_000, numPartitions=1).union(small_df))
    keyed = KeyedTable(
        spark, store.path("best"), lambda df: df.groupBy("id").agg(expr("max(v) v"))
    )
    for value in (2, 3, 1):
        keyed.upsert(spark.range(1, numPartitions=1).withColumn("v", lit(value)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    source_df = session.range(9).selectExpr(
        "id", "array('a b', 'old', NULL)[id % 3] AS partition_name"
    )
    partitioned = PartitionedTable(session, store.path("parts"))
    partitioned.overwrite(source_df)
    partitioned.replace_partitions(source_df.limit(0), ["old"])
    write_files(lake / "plain", range(30_000), [1], [1], [None])
    write_files(lake / "dated" / "day=01 a%3A", [1], [2], [3])
    write_files(lake / "dated" / "day=02", [4])
    write_files(lake / "logged", [1], [2])
    (lake / "logged" / "_delta_log").mkdir()

    def read_all_tables():
        managed = [store.table("mixed"), keyed, partitioned]
        external = [pq.read_table(lake / name) for name in ("plain", "dated", "logged")]
        return [
            to_sorted_rows(table)
            for table in [*(table.read() for table in managed), *external]
        ]

    before = read_all_tables()
    with caplog.at_level(logging.WARNING, "tenantlens"):
        counts = file_counts(spark, lake)
    assert counts == {
        "best": (3, 1),
        "dated": (4, 2),
        "logged": (2, 2),
        "mixed": (5, pytest.approx(1.5, abs=0.5)),
        "parts": (6, 2),
        "plain": (4, 2),
    }
    assert "Left table logged (3 of 6)" in caplog.text
    assert read_all_tables() == before and (lake / "plain" / "n[0].parquet").exists()
    files = set(lake.rglob("*.parquet"))
    assert file_counts(spark, lake) == {
        name: (after, after) for name, (_, after) in counts.items()
    }
    assert set(lake.rglob("*.parquet")) == files


def test_compaction_merges_file_schemas(spark, tmp_path):
    write_files(tmp_path / "t", [1], column="a")
    write_files(tmp_path / "t", [2], column="b")
    assert file_counts(spark, tmp_path) == {"t": (2, 1)}
    assert_rows(
        pq.read_table(tmp_path / "t").select(["a", "b"]), [(1, None), (None, 2)]
    )


@pytest.mark.parametrize("moves_before_stop", [0, 1, 3])
def test_interrupted_swap_recovers_without_data_loss(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    write_files(tmp_path / "t", [1], [2], [3])
    remaining_moves = iter(range(moves_before_stop))

    def move_or_fail(files_df, target):
        for (path,) in sorted(files_df.select("path").collect()):
            if next(remaining_moves, None) is None:
                raise OSError("stopped")
            move_files(
                spark.createDataFrame([(path, "")], "path string, folder string"),
                target,
            )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("tenantlens.sinks.swaps.move_files", move_or_fail)
        file_counts(spark, tmp_path)
    assert set(to_sorted_rows(pq.read_table(tmp_path / "t"))) == {(1,), (2,), (3,)}
    assert file_counts(spark, tmp_path)["t"][1] == 1
    assert_rows(pq.read_table(tmp_path / "t"), [(1,), (2,), (3,)])
    assert len(list(tmp_path.glob("_t.swaps/*/old/*.parquet"))) == 3


@pytest.mark.parametrize("database", [None, "maintained"])
def test_load_preserves_table_partitioning(spark, tmp_path, database):
    lake = tmp_path / "lake"
    writer = spark.range(4, numPartitions=2).selectExpr("id AS n", "'a' AS day").write
    if database:
        spark.sql(f"CREATE DATABASE {database} LOCATION '{lake}'")
        writer.saveAsTable(f"{database}.t", partitionBy="day")
    else:
        writer.parquet(str(lake / "t"), partitionBy="day")

    def load(mode, **columns):
        pq.write_table(pa.table(columns), tmp_path / "new.parquet")
        options = {"mode": mode, "database": database, "output_dir": str(lake)}
        load_table(spark, str(tmp_path), table="t", source="new.parquet", **options)

    def read():
        return (
            spark.table(f"{database}.t")
            if database
            else spark.read.parquet(str(lake / "t"))
        )

    load("Append", day=["a", "b"], n=[0, 9])
    assert file_counts(spark, lake, database=database) == {"t": (4, 2)}
    layout_df = lakehouse_files(spark, str(lake), database=database)
    layout_df = layout_df.select("table_name", "partition_name", "file_count")
    assert_rows(layout_df, [("t", "day=a", 1), ("t", "day=b", 1)])
    with pytest.raises(ValueError, match="partition columns"):
        load("Overwrite", n=[1])
    with pytest.raises(ValueError, match="expected bigint"):
        load("Overwrite", day=["a"], n=["text"])
    assert_rows(read(), [(0, "a"), (0, "a"), (1, "a"), (2, "a"), (3, "a"), (9, "b")])
    load("Overwrite", day=["c"], n=[5])
    assert_rows(read(), [(5, "c")])


def test_csv_is_read_with_target_table_schema(spark, tmp_path):
    write_files(tmp_path / "t", [1])
    (tmp_path / "more.csv").write_text("n\n2\n")
    folder = str(tmp_path)
    load_table(
        spark, folder, table="t", source="more.csv", mode="Append", output_dir=folder
    )
    assert_rows(pq.read_table(tmp_path / "t"), [(1,), (2,)])


def report_by_table(spark, folder, **options):
    report_df = optimize_lakehouse(
        spark, str(folder), target_bytes=TARGET_BYTES, **options
    )
    return {row.table_name: row for row in report_df.collect()}


def write_copies(
    folder, table, file_names=("a.parquet", "b.parquet", "c.parquet"), **options
):
    folder.mkdir(parents=True)
    for name in file_names:
        pq.write_table(table, folder / name, **options)


def test_compaction_preserves_types_including_those_unsupported_by_spark(
    spark, tmp_path
):
    def make_table(value, dtype):
        return pa.table({"v": pa.array([value, None], dtype)})

    nested_type = pa.list_(
        pa.struct({"a": pa.int8(), "m": pa.map_(pa.string(), pa.float32())})
    )
    required_schema = {
        "n": pa.int16(),
        "d": pa.date32(),
        "x": pa.decimal128(5, 2),
        "l": pa.list_(pa.int8()),
    }
    required_schema = pa.schema(
        [
            pa.field(name, dtype, nullable=False)
            for name, dtype in required_schema.items()
        ]
    )
    tables = {
        "instant_ms": make_table(1, pa.timestamp("ms", "UTC")),
        "instant_us": make_table(1, pa.timestamp("us", "UTC")),
        "local_us": make_table(1, pa.timestamp("us")),
        "nested": make_table([{"a": 1, "m": [("k", 0.5)]}], nested_type),
        "required": pa.table(
            [[1], [2], [Decimal("1.50")], [[3]]], schema=required_schema
        ),
        "odd_names": pa.table(
            {name: [1] for name in ("_metadata", "row", "a.b", "url", "bin")}
        ),
        "local_ms": make_table(1, pa.timestamp("ms")),
        "local_ns": make_table(1, pa.timestamp("ns")),
        "uint32": make_table(1, pa.uint32()),
        "uint64": make_table(2**63, pa.uint64()),
    }
    for name, table in tables.items():
        write_copies(tmp_path / name, table)
    write_copies(
        tmp_path / "hive", make_table(1, pa.int32()), [f"00000{n}_0" for n in range(3)]
    )
    legacy_timestamps = make_table(1000, pa.timestamp("ns"))
    write_copies(
        tmp_path / "int96", legacy_timestamps, use_deprecated_int96_timestamps=True
    )
    before = {folder.name: pq.read_table(folder) for folder in tmp_path.iterdir()}

    report = report_by_table(spark, tmp_path)
    assert report.keys() == before.keys()
    for name, row in report.items():
        assert pq.read_table(tmp_path / name).equals(before[name]), name
        assert (row.files_after, row.left_because) == (1, None)


def test_compaction_merges_variants_with_different_physical_layouts(spark, tmp_path):
    df = spark.range(6, numPartitions=3).selectExpr(
        "to_variant_object(map(string(id), id)) AS v"
    )
    df.write.parquet(str(tmp_path / "t"))
    assert file_counts(spark, tmp_path) == {"t": (3, 1)}
    compacted_df = spark.read.parquet(str(tmp_path / "t"))
    assert_rows(compacted_df.select(to_json("v")), df.select(to_json("v")))


def test_compaction_converts_types_when_enabled(spark, tmp_path):
    write_copies(tmp_path / "t", pa.table({"v": pa.array([1], pa.uint32())}))
    assert report_by_table(spark, tmp_path, convert_types=True)["t"].files_after == 1
    assert pq.read_table(tmp_path / "t").equals(pa.table({"v": [1, 1, 1]}))


def test_compaction_validates_all_input_files_and_skips_only_invalid_tables(
    spark, tmp_path
):
    for name in ("cut", "good", "mixed"):
        write_copies(
            tmp_path / name, pa.table({"v": pa.array([1], pa.timestamp("ms", "UTC"))})
        )
    micros_table = pa.table({"v": pa.array([1], pa.timestamp("us", "UTC"))})
    pq.write_table(micros_table, tmp_path / "mixed" / "b.parquet")
    # Simulate a corrupt Parquet file with no footer.
    (tmp_path / "cut" / "b.parquet").write_bytes(b"PAR1 and no footer")
    files = set(tmp_path.glob("[cm]*/*"))
    report = report_by_table(spark, tmp_path)
    assert [row.files_after for row in report.values()] == [3, 1, 3]
    assert (
        "b.parquet" in report["cut"].left_because
        and "ms" in report["mixed"].left_because
    )
    assert set(tmp_path.glob("[cm]*/*")) == files


def test_pack_bins_balances_sizes_and_groups_adjacent_files(spark):
    sizes_by_folder = {
        "a": [40, 10, 30, 45, 5, 49, 20, 50, 900],
        "b": [10],
        "c": [49, 49, 49],
        "d": [1, 1],
    }
    files = [
        (f"{f}/{n}", f, size)
        for f, sizes in sizes_by_folder.items()
        for n, size in enumerate(sizes)
    ]
    plan_df = pack_bins(
        spark.createDataFrame(files, "path string, folder string, size long"), 100
    )
    bins = {"a": "0001111", "c": "011", "d": "00"}
    expected = [
        (f"{f}/{n}", int(digit))
        for f, ids in bins.items()
        for n, digit in enumerate(ids)
    ]
    assert_rows(plan_df.select("path", "bin"), expected)


def test_compaction_rewrites_partitions_in_one_pass_and_preserves_row_order(
    spark, tmp_path
):
    def compact_and_count_jobs(num_partitions):
        lake = tmp_path / str(num_partitions)
        value_ranges = [range(n, n + 900) for n in range(0, 8100, 900)]
        for day in range(num_partitions):
            write_files(lake / "t" / f"day={day:02d}", *value_ranges)
        spark.sparkContext.setJobGroup(lake.name, "compaction")
        counts = file_counts(spark, lake)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert counts == {"t": (9 * num_partitions, 3 * num_partitions)}
        file_values = [
            pq.read_table(file)["n"].to_pylist()
            for file in lake.glob("t/day=01/*.parquet")
        ]
        assert sum(sorted(file_values), []) == list(range(8100))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(lake.name))

    assert compact_and_count_jobs(20) == compact_and_count_jobs(2) > 0


def test_large_bins_skip_shuffle_and_run_in_separate_tasks(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    for year, blob_size in {1995: 90_000, 1996: 90_000, 1997: 90_000, 1998: 10}.items():
        blobs = pa.table({"blob": [rng.randbytes(blob_size) for _ in range(70)]})
        write_copies(tmp_path / "t" / f"year={year}", blobs)
    before = pq.read_table(tmp_path / "t")
    original_in_bins = compaction._in_bins
    shuffled_folders = set()

    def spy_in_bins(df, *args):
        shuffled_folders.update(
            folder for (folder,) in df.select("folder").distinct().collect()
        )
        return original_in_bins(df, *args)

    monkeypatch.setattr(compaction, "_in_bins", spy_in_bins)
    (row,) = optimize_lakehouse(spark, str(tmp_path)).collect()
    assert (row.files_before, row.files_after) == (12, 4)
    assert pq.read_table(tmp_path / "t").equals(before)
    assert shuffled_folders == {"year=1998"}
    # Spark names a file after the task and the job that wrote it.
    assert len({file.name for file in tmp_path.glob("t/*/*.parquet")}) == 4


def test_large_bins_preserve_partition_paths_types_and_row_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "_TASK_BYTES", 1)
    required_field = pa.field("row", pa.int64(), nullable=False)
    schema = pa.schema(
        [required_field, pa.field("_metadata", pa.timestamp("ms", "UTC"))]
    )
    folders = [tmp_path / "plain", tmp_path / "dated" / "day=01 a+%3A" / "place=[é]"]
    for folder in folders:
        folder.mkdir(parents=True)
        for index, name in enumerate(["a b", "a!b", "b[0]", "c", "d", "e"]):
            values = range(1000 * index, 1010 * index + 250)
            pq.write_table(pa.table([values, values], schema=schema), folder / name)

    def read_files_in_order(folder):
        tables = [pq.ParquetFile(file).read() for file in folder.glob("[!._]*")]
        return pa.concat_tables(
            sorted(tables, key=lambda table: table["row"][0].as_py())
        )

    before = read_files_in_order(folders[0])
    assert file_counts(spark, tmp_path) == {"dated": (6, 2), "plain": (6, 2)}
    assert all(read_files_in_order(folder).equals(before) for folder in folders)


@pytest.mark.parametrize("split_bytes", ["30000", "128m"])
def test_large_bin_preserves_row_order_without_sorting(
    spark, tmp_path, monkeypatch, with_settings, split_bytes
):
    folder = tmp_path / "t"
    rng = random.Random(0)
    plans = []
    folder.mkdir()
    schema = pa.schema({"id": pa.int64(), "a.b": pa.string()})
    row_counts = {
        "a b": 10,
        "a!b": 30,
        "b": 0,
        "c[0]": 900,
        "d%7A": 20,
        "da": 400,
        "é": 30,
    }
    row_counts |= {f"part-{index}": rng.randrange(40) for index in range(40)}
    for name, row_count in row_counts.items():
        ids = [rng.choice([None, 1, 2]) for _ in range(row_count)]
        texts = [
            rng.choice([None, "", rng.randbytes(300).hex()]) for _ in range(row_count)
        ]
        pq.write_table(
            pa.table([ids, texts], schema=schema), folder / name, row_group_size=50
        )
    before = pa.concat_tables(
        pq.ParquetFile(folder / name).read() for name in sorted(row_counts)
    )

    def spy_writer_like(df, layouts):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return writer_like(df, layouts)

    with_settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    monkeypatch.setattr(compaction, "_TASK_BYTES", 1)
    monkeypatch.setattr(compaction, "writer_like", spy_writer_like)
    assert optimize_lakehouse(spark, str(tmp_path)).first().files_after == 1
    assert pq.read_table(folder).equals(before)
    (plan,) = plans
    assert "Sort" not in plan and "Exchange" not in plan and plan.count("Scan") == 1


def test_compacting_empty_files_leaves_table_readable(spark, tmp_path):
    write_files(tmp_path / "t" / "day=1", [], [], [])
    assert file_counts(spark, tmp_path) == {"t": (3, 1)}
    assert pq.read_table(tmp_path / "t").column_names == ["n", "day"]
    (superseded,) = superseded_folders(spark, str(tmp_path)).collect()
    assert (
        len(
            list(
                Path(superseded.folder.removeprefix("file:")).glob(
                    "old/day=1/*.parquet"
                )
            )
        )
        == 3
    )


def test_files_shared_by_multiple_tables_are_compacted_once(spark, tmp_path, database):
    lake = tmp_path / "50%41 lake"
    write_files(lake / "outer" / "inner", [1], [2])
    write_files(lake / "bundle" / "a", [1], [2], column="a")
    write_files(lake / "bundle" / "b", [1], [2], column="b")
    for name in ("first", "second"):
        spark.sql(
            f"CREATE TABLE {database}.{name} USING parquet LOCATION '{lake}/outer/inner'"
        )
        spark.table(f"{database}.{name}").count()
    report = report_by_table(spark, lake, database=database)
    assert {name: row.left_because for name, row in report.items()} == {
        "bundle": "its subfolder a is not a partition",
        "first": None,
        "outer": "its folder holds the table second",
        "second": "it has the same files as the table first",
    }
    assert report["first"].files_after == 1
    assert_rows(spark.table(f"{database}.second"), [(1,), (2,)])
