"""Tests for table loads, verified through Arrow and the catalog. Invalid records are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from tenantlens.errors import SPARK_ERRORS
from tenantlens.lakehouse.jobs import load_table
from tenantlens.lakehouse.loading import load_files
from tenantlens.sinks.ordinary import DirectoryTable
from tests.comparing import assert_rows
from tests.tenants import timestamp_at

MONTH_PARTITIONING = ds.partitioning(pa.schema({"month": pa.string()}), flavor="hive")


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that loads CSV text or an Arrow table into table `t` at `catalog/t`."""

    def load_content(content, mode=None, **options):
        source = "new.csv" if isinstance(content, str) else "new.parquet"
        if isinstance(content, str):
            (tmp_path / source).write_text(content)
        else:
            pq.write_table(content, tmp_path / source)
        options |= {"table": "t", "mode": mode, "output_dir": str(tmp_path / "catalog")}
        return load_table(spark, str(tmp_path), source=source, **options)

    return load_content


@pytest.mark.parametrize("in_catalog", [False, True])
@pytest.mark.parametrize("first_mode", [None, "Append"])
def test_external_readers_see_expected_rows_after_each_load(
    spark, tmp_path, load, database, in_catalog, first_mode
):
    catalog_options = {"database": database} if in_catalog else {}

    def assert_table_rows(*expected):
        stored = pq.read_table(
            tmp_path / "catalog" / "t", partitioning=MONTH_PARTITIONING
        )
        assert stored.schema.types == [pa.decimal128(5, 2), pa.date32(), pa.string()]
        assert_rows(stored, expected)
        if in_catalog:
            assert_rows(spark.table(f"{database}.t"), stored)

    first_row = (Decimal("1.50"), date(2025, 1, 2), "01")
    second_row = (None, None, "a/b c")
    schema = "month string, amount decimal(5,2), day date"
    csv_text = "month,amount,day\n01,1.5,2025-01-02\na/b c,,"
    load(csv_text, first_mode, schema=schema, partition_by=["month"], **catalog_options)
    assert_table_rows(first_row, second_row)
    load("day,month,amount\n2025-01-02,01,1.5\n,,", "Append", **catalog_options)
    assert_table_rows(first_row, first_row, second_row, (None, None, None))
    for _ in range(2):
        load("amount,day,month\n2,,02", **catalog_options)
        assert_table_rows((Decimal(2), None, "02"))
    load("amount,day,month", **catalog_options)
    assert_table_rows()
    load("amount,day,month\n3,,03", "Append", **catalog_options)
    assert_table_rows((Decimal(3), None, "03"))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_load_creates_no_table_or_data_files(
    spark, tmp_path, load, database, in_catalog
):
    catalog_options = {"database": database} if in_catalog else {}
    with pytest.raises(ValueError, match="mode"):
        load("n\n1", "overwrite", **catalog_options)
    with pytest.raises(ValueError, match="partition columns"):
        load("n\n1", partition_by=["month"], **catalog_options)
    with pytest.raises(ValueError, match="extension"):
        load_table(spark, str(tmp_path), table="t", source="new.txt", **catalog_options)
    assert list((tmp_path / "catalog").iterdir()) == []
    with pytest.raises(SPARK_ERRORS, match="MALFORMED_RECORD"):
        load("n\n1\ntwo", schema="n int", **catalog_options)
    assert (
        spark.catalog.listTables(database) == list(tmp_path.glob("catalog/t/*")) == []
    )


def test_load_preserves_partition_directory_names(spark, tmp_path, load):
    source = pa.table({"n": [1, 2], "month": ["01", "10"]})
    lake = tmp_path / "catalog"
    pq.write_to_dataset(source, tmp_path / "split.parquet", ["month"])
    options = {"table": "t", "partition_by": ["month"], "output_dir": str(lake)}
    load_table(spark, str(tmp_path), source="split.parquet", **options)
    load("n,month\n3,01", "Append")
    loaded_df = load(pa.table({"n": [4, 5], "month": [1, 11]}), "Append")
    assert_rows(loaded_df, [(1, "01"), (2, "10"), (3, "01"), (4, "01"), (5, "11")])
    assert sorted(path.name for path in lake.glob("t/*")) == [
        "month=01",
        "month=10",
        "month=11",
    ]
    with pytest.raises(ValueError, match="is partitioned by"):
        load("n,month\n3,01", partition_by=["n"])


def test_append_reads_source_and_target_schemas_once(spark, load):
    sc = spark.sparkContext
    source = pa.table({"n": [1, 1, None], "text": ["a", "a", None]})
    load(source)
    sc.setLocalProperty("spark.jobGroup.id", "append")
    try:
        loaded_df = load(source, "Append")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows(loaded_df, [(1, "a"), (1, "a"), (None, None)] * 2)
    assert_rows(load(source.slice(0, 0), "Append"), loaded_df)
    # At most five jobs: two to read schemas, one to write the rows and two to plan the file moves.
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("append")) <= 5


def test_replace_schema_updates_existing_table_instance(spark, tmp_path):
    table = DirectoryTable(spark, str(tmp_path / "t"))
    source_path = tmp_path / "new.parquet"
    for source in (pa.table({"n": [1, None]}), pa.table({"text": ["a", ""]})):
        pq.write_table(source, source_path)
        loaded_df = load_files(table, str(source_path), replace_schema=True)
        assert loaded_df.columns == source.column_names
        assert_rows(loaded_df, source)


def test_append_uses_target_timestamp_precision(tmp_path, load):
    def make_timestamp_table(unit, *values):
        return pa.table({"at": pa.array(values, pa.timestamp(unit, "UTC"))})

    folder = tmp_path / "catalog" / "t"
    folder.mkdir(parents=True)
    pq.write_table(make_timestamp_table("ms", timestamp_at(1)), folder / "000000_0")
    load(make_timestamp_table("us", timestamp_at(0.002), None), "Append")
    with pytest.raises(SPARK_ERRORS, match="whole milliseconds"):
        load(make_timestamp_table("us", timestamp_at(0.000002)), "Append")
    assert {pq.read_schema(file).types[0].unit for file in folder.glob("[!.]*")} == {
        "ms"
    }
    assert_rows(
        pq.read_table(folder), [(timestamp_at(1),), (timestamp_at(0.002),), (None,)]
    )


def test_append_preserves_parquet_column_types(tmp_path, load):
    uint_table = pa.table({"n": pa.array([1], pa.uint32())})
    folder = tmp_path / "catalog" / "t"
    pq.write_to_dataset(uint_table, folder)
    load(uint_table, "Append")
    load("n\n4294967295", "Append")
    with pytest.raises(SPARK_ERRORS, match="not in range"):
        load("n\n-1", "Append")
    assert [pq.read_schema(file).types for file in folder.glob("*.parquet")] == [
        [pa.uint32()]
    ] * 3
    assert_rows(pq.read_table(folder), [(1,), (1,), (2**32 - 1,)])


def test_bucketed_table_appends_via_catalog_and_rejects_overwrite(
    spark, load, database
):
    table = f"{database}.t"
    spark.range(2).write.bucketBy(2, "id").saveAsTable(table)
    assert_rows(load("id\n5", "Append", database=database), [(0,), (1,), (5,)])
    assert_rows(spark.table(table).where("id = 5"), [(5,)])
    with pytest.raises(ValueError, match="buckets"):
        load("id\n6", database=database)
