"""Tests that lakehouse table and file listings match a direct filesystem scan."""

import pyarrow as pa
import pyarrow.parquet as pq

from tenantlens.lakehouse.jobs import lakehouse_files, optimize_lakehouse
from tenantlens.sinks.store import TableStore
from tests.comparing import assert_rows

TARGET_BYTES = 5_000


def write(file, num_rows=1):
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"id": range(num_rows)}), file)


def line(table_name, partition, table_type, table_format, root, *folders):
    """Build the expected listing row for the non-hidden files directly inside `folders`."""
    files = [
        file for folder in folders for file in folder.glob("[!._]*") if file.is_file()
    ]
    sizes = [file.stat().st_size for file in files]
    small_file_count = sum(size < TARGET_BYTES for size in sizes)
    stats = (len(sizes), sum(sizes), small_file_count, small_file_count > 1)
    return table_name, partition, table_type, table_format, f"file:{root}", *stats


def test_listing_reflects_current_storage_for_all_tables(spark, tmp_path, database):
    lake = tmp_path / "the lake"
    catalog = tmp_path / "catalog"
    external = tmp_path / "out side"
    partition_exprs = ("'1995' AS year", "'0' || id % 2 AS month")
    df = spark.range(4, numPartitions=2).selectExpr("id", *partition_exprs)
    df.write.saveAsTable(f"{database}.managed", partitionBy=["year", "month"])
    df.write.saveAsTable(f"{database}.external", "csv", path=str(external))
    spark.sql(f"CREATE TABLE {database}.staging (id int) USING parquet")
    spark.sql(f"CREATE VIEW {database}.shown AS SELECT 1 AS one")
    spark.sql(
        f"ALTER TABLE {database}.managed ADD PARTITION (year = '1996', month = '01')"
    )
    spark.table(f"{database}.managed").count()
    write(catalog / "managed" / "year=1997" / "month=a%3Ab+" / "late", 5_000)
    for name in (
        "000000_0",
        "more/000001_0",
        "_temporary/0",
        ".hidden/0",
        "_SUCCESS",
        ".0.crc",
    ):
        write(lake / "bare" / name)
    (lake / "notes").mkdir()
    (lake / "notes" / "a.csv").write_text("id\n1\n")
    (lake / "notes" / "b.csv").touch()
    for _ in range(2):
        TableStore(spark, str(lake)).publish("own", df)
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    managed = catalog / "managed"
    bare = lake / "bare"
    notes = lake / "notes"
    versioned = lake / "own"
    partitions = [
        "1995/month=00",
        "1995/month=01",
        "1996/month=01",
        "1997/month=a%3Ab+",
    ]
    assert_rows(
        lakehouse_files(spark, str(lake), database=database, target_bytes=TARGET_BYTES),
        [
            *(
                line("managed", name, "Managed", "parquet", managed, managed / name)
                for name in map("year={}".format, partitions)
            ),
            line("external", "all", "External", "csv", external, external),
            line("staging", "all", "Managed", "parquet", catalog / "staging"),
            line("bare", "all", "Folder", "parquet", bare, bare, bare / "more"),
            line("notes", "all", "Folder", "csv", notes, notes),
            line(
                "own", "all", "Folder", "parquet", versioned, max(versioned.iterdir())
            ),
        ],
    )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_listing_uses_custom_partition_location(spark, tmp_path, database):
    root = tmp_path / "catalog" / "t"
    custom_dir = tmp_path / "elsewhere"
    df = spark.range(4, numPartitions=2).selectExpr(
        "id", "IF(id % 2 = 0, 'a', \"b'c\") AS day"
    )
    df.write.saveAsTable(f"{database}.t", partitionBy="day")
    write(custom_dir / "only")
    spark.sql(
        f"ALTER TABLE {database}.t PARTITION (day = \"b'c\") SET LOCATION '{custom_dir}'"
    )
    options = {"database": database, "target_bytes": TARGET_BYTES}
    assert_rows(
        lakehouse_files(spark, str(root.parent), **options),
        [
            line("t", "day=a", "Managed", "parquet", root, root / "day=a"),
            line("t", "day=b%27c", "Managed", "parquet", root, custom_dir),
        ],
    )
    (report,) = optimize_lakehouse(spark, str(root.parent), **options).collect()
    assert "partitions" in report.left_because


def test_empty_lakehouse_returns_no_rows(spark, tmp_path):
    assert lakehouse_files(spark, str(tmp_path)).collect() == []
