"""Discover the tables in a live lakehouse and collect their current file statistics."""

from collections.abc import Collection, Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, regexp_replace

from tenantlens.operators.rowsets import create_literal_df, union_all
from tenantlens.session import run_concurrently
from tenantlens.sinks.folders import Folder
from tenantlens.sinks.inventory import (
    coalesce_listing,
    list_file_urls,
    scan_files,
    percent_decode,
)
from tenantlens.sinks.ordinary import (
    WHOLE_TABLE,
    CatalogTable,
    DirectoryTable,
    list_catalog_tables,
)
from tenantlens.sinks.store import TableStore
from tenantlens.sinks.tables import Table

AnyTable = Table | DirectoryTable

_TABLES_SCHEMA = """table_name string, table_type string, table_format string, table_location string,
    roots array<struct<root: string, stands_for: string>>"""
_COUNT_COLUMNS = ("file_count", "total_bytes", "small_file_count")


def discover_tables(
    lakehouse: TableStore, database: str | None = None
) -> dict[str, AnyTable]:
    """Return all tables in the lakehouse directory and the catalog database, keyed by name.

    A directory whose name collides with a catalog table stored elsewhere is keyed as `<name>/`.
    """
    spark = lakehouse.spark
    catalog_tables = list_catalog_tables(spark, database) if database else {}
    tables: dict[str, AnyTable] = dict(catalog_tables)
    catalog_locations = set(
        run_concurrently(spark, lambda table: table.folder, catalog_tables.values())
    )
    if database:
        database_uri = spark.catalog.getDatabase(database).locationUri
        catalog_locations.add(Folder(spark, database_uri).full_path())
    for name, table in lakehouse.all_tables().items():
        if table.folder not in catalog_locations:
            tables[f"{name}/" if name in catalog_tables else name] = table
    return dict(sorted(tables.items()))


def find_overlapping_tables(
    tables: Mapping[str, AnyTable], changed_tables: Collection[str]
) -> dict[str, str]:
    """Map each of `changed_tables` that shares files with another table to an overlap reason.

    If several changed tables share a directory, the first is treated as its owner.
    """
    nested_table_by_dir = {}
    owner_by_dir = {}
    reasons = {}
    for name, table in tables.items():
        nested_table_by_dir |= dict.fromkeys(PurePosixPath(table.folder).parents, name)
    for name in changed_tables:
        table_dir = PurePosixPath(tables[name].folder)
        if table_dir in nested_table_by_dir:
            reasons[name] = (
                f"its folder holds the table {nested_table_by_dir[table_dir]}"
            )
        elif owner_by_dir.setdefault(table_dir, name) != name:
            reasons[name] = (
                f"it has the same files as the table {owner_by_dir[table_dir]}"
            )
    return reasons


def get_partition_file_stats(
    spark: SparkSession, tables: Mapping[str, AnyTable], target_bytes: int
) -> DataFrame:
    """Return file counts and sizes per partition, with the table's type, format and location.

    A single scan lists all tables without opening any files. Statistics are aggregated by
    directory before being joined to the table metadata. Tables and registered partitions with
    no files are reported with zero counts.
    """
    table_metadata = run_concurrently(
        spark, lambda name: _described(name, tables[name]), tables
    )
    tables_df = create_literal_df(spark, table_metadata, _TABLES_SCHEMA)
    roots = sorted(
        {entry["root"] for table in table_metadata for entry in table["roots"]}
    )
    folder_stats_df = _assign_folders_to_partitions(
        _aggregate_by_folder(scan_files(spark, roots), target_bytes), tables_df
    )
    registered_partition_dfs = [
        table.registered_partitions()
        .toDF("partition_name")
        .withColumn("table_name", lit(name))
        for name, table in tables.items()
        if isinstance(table, CatalogTable) and table.lists_partitions()
    ]
    partition_stats_df = (
        union_all([folder_stats_df, *registered_partition_dfs])
        .groupBy("table_name", "partition_name")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return tables_df.join(partition_stats_df, "table_name", "left").selectExpr(
        "table_name",
        f"nvl(nullif(partition_name, ''), '{WHOLE_TABLE}') AS partition_name",
        "table_type",
        "table_format",
        "table_location",
        *(f"nvl({name}, 0) AS {name}" for name in _COUNT_COLUMNS),
        "nvl(small_file_count, 0) > 1 AS worth_compacting",
    )


def _described(name: str, table: AnyTable) -> dict:
    """Build a table metadata row. Each root's `stands_for` is its logical path within the table."""
    location = Folder(table.spark, table.folder).full_path()
    if isinstance(table, Table):
        table_type = DirectoryTable.table_type
        table_format = "parquet"
        roots = {folder: f"{location}/{folder}" for folder in table.live_folders()}
    else:
        table_type, table_format, roots = (
            table.table_type,
            table.table_format(),
            {"": location},
        )
        roots |= table.relocated_partitions() if isinstance(table, CatalogTable) else {}
    return {
        "table_name": name,
        "table_type": table_type,
        "table_format": table_format,
        "table_location": location,
        "roots": [
            {"root": root, "stands_for": folder} for folder, root in roots.items()
        ],
    }


def _aggregate_by_folder(scan_df: DataFrame, target_bytes: int) -> DataFrame:
    """Aggregate file counts and sizes by directory.

    The scan returns no rows for empty files, so the counts come from its file listing.
    """
    sizes_df = scan_df.selectExpr(
        "_metadata.file_path AS url",
        "size AS total_bytes",
        f"IF(size < {target_bytes}, 0, -1) AS small_file_count",
    )
    counts_df = list_file_urls(scan_df).selectExpr(
        "url", "1 AS file_count", "1 AS small_file_count"
    )
    return (
        union_all([coalesce_listing(sizes_df), counts_df])
        .groupBy(regexp_replace("url", r"/[^/]*\z", "").alias("folder"))
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("folder", percent_decode("folder"))
    )


def _assign_folders_to_partitions(
    folders_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Map each directory to a partition of every table containing it, by longest root prefix."""
    ancestors_sql = """transform(sequence(2, size(split(folder, '/'))),
        depth -> substring_index(folder, '/', depth))"""
    relative_path_sql = "stands_for || substr(folder, length(root) + 1)"
    partition_sql = f"array_join(filter(split({relative_path_sql}, '/'), step -> contains(step, '=')), '/')"
    roots_df = tables_df.selectExpr("table_name", "inline(roots)")
    assigned_df = (
        folders_df.withColumn("root", explode(expr(ancestors_sql)))
        .join(roots_df, "root")
        .groupBy("table_name", "folder", *_COUNT_COLUMNS)
        .agg(
            expr(f"max_by({partition_sql}, length(root)) AS partition_name"),
            expr("max_by(stands_for, length(root)) AS stands_for"),
        )
    )
    # Exclude stale files left under the table root by relocated partitions.
    relocated_df = roots_df.where("stands_for != ''")
    relocated_df = relocated_df.selectExpr(
        "table_name", "stands_for AS partition_name", "'' AS stands_for"
    )
    return assigned_df.join(relocated_df, relocated_df.columns, "left_anti").drop(
        "folder", "stands_for"
    )
