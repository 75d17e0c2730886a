"""Small-file compaction for lakehouse tables.

A file is small if it is under half the target size. Small files are merged within their folder,
and only if that reduces the file count, so rerunning never adds files.

Spark lists a table's files and bin-packs the small ones. Their Parquet footers determine whether
Spark can preserve the column types; if not, tasks merge the raw file contents with Arrow. Decoded
rows are several times their on-disk size, so large bins are neither shuffled nor sorted: the task
that writes a large bin reads its files sequentially. A single job rewrites the small bins of all
partitions. The new files are swapped in only if their row count matches the original footers.
"""

import logging
import math
import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    substring,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tenantlens.errors import SPARK_ERRORS, get_root_cause
from tenantlens.functions.expressions import quoted
from tenantlens.lakehouse.storage import AnyTable, find_overlapping_tables
from tenantlens.operators.rowsets import create_literal_df
from tenantlens.scratch import Scratch
from tenantlens.session import run_concurrently
from tenantlens.sinks.arrow_files import ArrowFiles
from tenantlens.sinks.folders import Folder, escape_glob
from tenantlens.sinks.footers import (
    Layout,
    parse_footer,
    spark_preserves_types,
    read_footer_bytes,
    writer_like,
)
from tenantlens.sinks.inventory import for_each_group, read_in_file_order, inventory
from tenantlens.sinks.ordinary import DirectoryTable
from tenantlens.sinks.swaps import DESTINATION, FileSwap
from tenantlens.sinks.tables import PartitionedTable, Table
from tenantlens.sources.schemas import SchemaError

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Path hash buckets for file pruning: scans skip files whose bucket contains no planned file.
_PATH_BUCKETS = 1 << 14
# Below this size, reading the whole file is several times faster than opening a Parquet reader.
_TINY_FILE_BYTES = 256 * 1024
# Target on-disk bytes per task. Bins at least this large get their own task; smaller bins share.
_TASK_BYTES = 16 * 1024 * 1024
_REPORT_SCHEMA = """table_name string, table_no int, table_count int, rows_before bigint,
    rows_after bigint, files_before bigint, files_after bigint, left_because string"""

_log = logging.getLogger(__name__)


def compact_lakehouse(
    spark: SparkSession,
    tables: Mapping[str, AnyTable],
    target_bytes: int = TARGET_FILE_BYTES,
    convert_types: bool = False,
) -> DataFrame:
    """Compact every table and report its row and file counts before and after.

    Rerunning after an interruption skips completed work. Tables that cannot be read or rewritten
    as is are left unchanged, with the reason in `left_because`.
    """
    names = list(tables)
    overlaps = find_overlapping_tables(tables, tables)

    def compact(index: int) -> dict:
        name, table = names[index], tables[names[index]]
        stats = {"table_name": name, "table_no": index + 1, "table_count": len(names)}
        is_directory_table = isinstance(table, DirectoryTable)
        if is_directory_table and name not in overlaps:
            table.finish_swaps()
        try:
            stats["files_before"] = stats["files_after"] = _inventory(table).count()
            if (
                skip_reason := overlaps.get(name)
                or is_directory_table
                and table.obstacle()
            ):
                raise SchemaError(skip_reason)
            stats["rows_before"] = stats["rows_after"] = _count_stored_rows(
                table, is_scattered=True
            )
            has_changed = compact_table(table, target_bytes, convert_types)
        except (SchemaError, *SPARK_ERRORS) as error:
            reason = get_root_cause(error)
            _log.warning(
                "Left table %s (%d of %d): %s.", name, index + 1, len(names), reason
            )
            return stats | {"left_because": reason}
        if has_changed:
            stats |= {
                "rows_after": _count_stored_rows(table),
                "files_after": _inventory(table).count(),
            }
        _log.info("Compacted table %s (%d of %d).", name, index + 1, len(names))
        return stats

    report = run_concurrently(spark, compact, range(len(names)))
    for name in overlaps:
        if isinstance(tables[name], DirectoryTable):
            tables[name].forget_files()
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def compact_table(
    table: AnyTable, target_bytes: int = TARGET_FILE_BYTES, convert_types: bool = False
) -> bool:
    """Merge small files into files of about `target_bytes`, and return whether any were merged.

    The original files stay live until the new ones are complete. Raises `SchemaError` if column
    types cannot be preserved. With `convert_types`, any table that Spark can read is rewritten
    using Spark's types.
    """
    if isinstance(table, DirectoryTable):
        return compact_files(table, table.inventory(), target_bytes, convert_types)
    is_small = _is_small(col("size"), target_bytes)
    folder_stats = (
        _inventory(table)
        .groupBy("folder")
        .agg(
            count_if(is_small).alias("small"),
            count_if(~is_small).alias("large"),
            F.sum(when(is_small, col("size")).otherwise(0)).alias("small_bytes"),
        )
    )
    compact = (
        _compact_partitions if isinstance(table, PartitionedTable) else _compact_commits
    )
    return compact(table, folder_stats.collect(), target_bytes)


def pack_bins(files: DataFrame, target_bytes: int) -> DataFrame:
    """Select the files to compact from an inventory and assign each a `bin` within its folder.

    Each folder's small files are ordered by path, and their cumulative size is split into the
    fewest equal ranges of at most `target_bytes`. A file is assigned to the range containing its
    midpoint, which keeps adjacent files together.
    """
    folder_window = Window.partitionBy("folder")
    return (
        files.where(_is_small(col("size"), target_bytes))
        .withColumns(
            {
                "file_count": count("*").over(folder_window),
                "total": F.sum("size").over(folder_window),
                "reach": F.sum("size").over(folder_window.orderBy("path")),
            }
        )
        .withColumn("bins", expr(f"ceil(total / {target_bytes})"))
        .where("bins < file_count")
        .selectExpr(
            *files.columns, "reach", "floor((reach - size / 2) * bins / total) AS bin"
        )
    )


def compact_files(
    table: DirectoryTable,
    files: DataFrame,
    target_bytes: int = TARGET_FILE_BYTES,
    convert_types: bool = False,
) -> bool:
    """Like `compact_table`, for a subset of a directory table's inventory. Skips large files."""
    spark = table.spark
    with Scratch(spark) as scratch:
        bins = pack_bins(files.select("path", "url", "folder", "size"), target_bytes)
        bin_bytes = F.sum("size").over(Window.partitionBy("folder", "bin"))
        plan = scratch.write(bins.withColumn("is_heavy", bin_bytes >= _TASK_BYTES))
        plan_stats = _get_plan_stats(plan)
        if plan_stats.stranger:
            raise SchemaError(f"its subfolder {plan_stats.stranger} is not a partition")
        if not plan_stats.buckets:
            return False
        contents = _join_plan(files.select("url", "size", "content"), plan, plan_stats)
        layout_groups = _collect_file_layouts(contents)
        swap = FileSwap(spark, table.folder)
        if schema := _resolve_spark_schema(spark, layout_groups, convert_types):
            small_bins = plan.where("NOT is_heavy")
            small_bin_stats = (
                _get_plan_stats(small_bins) if plan_stats.has_heavy else plan_stats
            )
            if small_bin_stats.buckets:
                rows = _join_plan(
                    _read_with_file_metadata(table, schema), small_bins, small_bin_stats
                )
                _write_rows(
                    _in_bins(rows, small_bin_stats),
                    layout_groups,
                    table.folder,
                    swap.new,
                )
            if plan_stats.has_heavy:
                _write_large_bins(plan.where("is_heavy"), schema, layout_groups, swap)
        else:
            binary_files = contents.withColumns(
                {"row": struct("content"), "row_index": lit(0)}
            )
            writer = ArrowFiles.like(
                [read_footer_bytes(spark, group.example) for group in layout_groups]
            )
            writer.merge(_in_bins(binary_files, plan_stats), [DESTINATION], swap.new)
        expected_rows = sum(group.rows for group in layout_groups)
        if (written_rows := _count_rows(spark, [swap.new])) != expected_rows:
            raise SchemaError(
                f"its files state {expected_rows} rows, but {written_rows} could be read"
            )
        swap.commit(plan)
    table.refresh()
    return True


def _get_plan_stats(plan: DataFrame) -> Row:
    """Collect the statistics needed to scan a plan's files and assign its bins to tasks."""
    return plan.agg(
        collect_set(_path_bucket(col("url"))).alias("buckets"),
        F.max("size").alias("largest"),
        bool_or("is_heavy").alias("has_heavy"),
        expr(f"greatest(max(bin) + 1, ceil(sum(size) / {_TASK_BYTES})) AS tasks"),
        expr("count_if(reach = size) AS folders"),
        expr("min(folder) FILTER (WHERE folder RLIKE '(^|/)[^=/]+(/|$)') AS stranger"),
    ).first()


def _join_plan(rows: DataFrame, plan: DataFrame, extent: Row) -> DataFrame:
    """Prune `rows` by file size and path bucket, then join them to the plan on `url`."""
    buckets = set(extent.buckets)
    bucket_mask = bytes(bucket in buckets for bucket in range(_PATH_BUCKETS))
    in_planned_bucket = substring(
        lit(bucket_mask), _path_bucket(col("url")) + 1, 1
    ) == lit(b"\1")
    return (
        rows.where((col("size") <= extent.largest) & in_planned_bucket)
        .drop("size")
        .join(plan, "url")
    )


def _collect_file_layouts(files: DataFrame) -> list[Row]:
    """Group files by `layout`, returning each group's total `rows` and an `example` path."""
    layout_groups = (
        files.select("path", parse_footer("content").alias("footer"))
        .groupBy("footer.layout")
        .agg(F.sum("footer.rows").alias("rows"), F.min("path").alias("example"))
        .collect()
    )
    if unreadable_paths := [
        group.example for group in layout_groups if group.layout is None
    ]:
        raise SchemaError(f"{unreadable_paths[0]} is not a readable Parquet file")
    return sorted(layout_groups, key=lambda group: group.example)


def _resolve_spark_schema(
    spark: SparkSession, kinds: Sequence[Row], convert_types: bool
) -> StructType | None:
    """Return the merged schema of all file layouts.

    Returns None if Spark cannot read them, or would change a type and `convert_types` is false.
    """
    sample_paths = [escape_glob(group.example) for group in kinds]
    try:
        schema = spark.read.parquet(
            *sample_paths, mergeSchema=True, recursiveFileLookup=True
        ).schema
    except SPARK_ERRORS:
        return None
    layouts = [Layout.from_json(group.layout) for group in kinds]
    return (
        schema
        if convert_types or spark_preserves_types(spark, schema, layouts)
        else None
    )


def _read_with_file_metadata(table: DirectoryTable, schema: StructType) -> DataFrame:
    """Read each record as a `row` struct, with its file's `url` and `size` and its `row_index`."""
    reader = table.spark.read.schema(schema)
    source_df = reader.parquet(escape_glob(table.folder), recursiveFileLookup=True)
    metadata = source_df.metadataColumn("_metadata")
    rows = source_df.select(
        struct("*"), metadata.file_path, metadata.file_size, metadata.row_index
    )
    return rows.toDF("row", "url", "size", "row_index")


def _write_rows(
    rows: DataFrame, kinds: Sequence[Row], old_root: str, new_root: str
) -> None:
    layouts = [Layout.from_json(group.layout) for group in kinds]
    rows = _restore_non_nullable(rows, layouts)
    if any(group.rows for group in kinds):
        writer = writer_like(rows, layouts).option("maxRecordsPerFile", 0)
        writer.partitionBy(DESTINATION).parquet(new_root)
    else:
        # Write one empty file to preserve the schema in case the table has no other files.
        folder = posixpath.dirname(kinds[0].example).removeprefix(old_root)
        writer_like(rows.drop(DESTINATION).limit(0), layouts).parquet(new_root + folder)


def _write_large_bins(
    plan: DataFrame, schema: StructType, kinds: Sequence[Row], swap: FileSwap
) -> None:
    """Rewrite each bin in its own task, reading only that bin's files and preserving row order."""
    layouts = [Layout.from_json(group.layout) for group in kinds]

    def write_bin(bin_key: str, source_df: DataFrame) -> None:
        folder, _, bin_id = bin_key.rpartition("/")
        rows = read_in_file_order(source_df)
        writer = writer_like(_restore_non_nullable(rows, layouts), layouts).option(
            "maxRecordsPerFile", 0
        )
        writer.parquet(swap.new_part(folder, bin_id))

    for_each_group(plan, concat_ws("/", "folder", "bin"), schema, write_bin)


def _in_bins(rows: DataFrame, extent: Row) -> DataFrame:
    """Repartition so that a folder's bins go to separate tasks, preserving file and row order."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(extent.tasks, min(extent.folders, parallelism))
    task_id = pmod(F.hash("folder") + col("bin"), lit(num_tasks)).cast("int")
    destination = concat("folder", lit("/")).alias(DESTINATION)
    return (
        rows.select(task_id.alias("task"), destination, "reach", "row_index", "row")
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(DESTINATION, "reach", "row_index")
        .select("row.*", DESTINATION)
    )


def _restore_non_nullable(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Mark the columns that are required in every layout as non-nullable.

    Spark reads all columns as nullable. Adding no-op null handling restores the constraint.
    """
    for name in set.intersection(*(set(layout.required) for layout in layouts)):
        field = rows.schema[name]
        column = col(quoted(name))
        if isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        ):
            is_temporal = isinstance(
                field.dataType, DateType | TimestampType | TimestampNTZType
            )
            fallback = lit("2000" if is_temporal else "0").cast(field.dataType)
            column = coalesce(column, fallback).alias(name, metadata=field.metadata)
        else:
            column = explode(array_compact(array(column)))
        rows = rows.withColumn(name, column)
    return rows


def _compact_commits(table: Table, folders: Sequence[Row], target_bytes: int) -> bool:
    """Merge the first commit with a small file and all later commits into a single commit.

    Rows that are no longer visible to readers are purged.
    """
    num_files = math.ceil(sum(folder.small_bytes for folder in folders) / target_bytes)
    if num_files >= sum(folder.small for folder in folders):
        return False
    first_folder = min(folder.folder for folder in folders if folder.small)
    commits = [
        commit
        for commit in table.commits()
        if posixpath.basename(table.path(commit)) >= first_folder
    ]
    num_large_files = sum(
        folder.large for folder in folders if folder.folder >= first_folder
    )
    if table.patches(commits[1:]):
        rows = table.read_commits(commits).coalesce(num_large_files + num_files)
    else:
        source_df = table.spark.read.parquet(
            *map(table.path, commits), mergeSchema=True
        )
        is_small = _is_small(
            source_df.metadataColumn("_metadata").file_size, target_bytes
        )
        rows = source_df.where(is_small).coalesce(num_files)
        if num_large_files:
            rows = source_df.where(~is_small).coalesce(num_large_files).union(rows)
    table.replace(rows, commits[0].since)
    return True


def _compact_partitions(
    table: PartitionedTable, folders: Sequence[Row], target_bytes: int
) -> bool:
    """Rewrite the partitions that have small files to merge, in a single commit."""
    max_files_by_partition = {
        table.partition_of(folder.folder): folder.large + num_files
        for folder in folders
        if (num_files := math.ceil(folder.small_bytes / target_bytes)) < folder.small
    }
    if max_files_by_partition:
        table.rewrite_partitions(max_files_by_partition)
    return bool(max_files_by_partition)


def _is_small(size: Column, target_bytes: int) -> Column:
    return size < math.ceil(target_bytes / 2)


def _path_bucket(url: Column) -> Column:
    return pmod(F.hash(url), lit(_PATH_BUCKETS))


def _inventory(table: AnyTable) -> DataFrame:
    if isinstance(table, Table):
        return inventory(table.spark, table.folder, table.live_folders())
    return table.inventory()


def _count_stored_rows(table: AnyTable, is_scattered: bool = False) -> int:
    spark = table.spark
    if isinstance(table, Table):
        if table.patches(table.commits()):
            return table.read().count()
        return _count_rows(
            spark, [f"{table.folder}/{name}" for name in table.live_folders()]
        )
    if not is_scattered:
        return _count_rows(spark, [table.folder])
    tiny_file_groups = _collect_file_layouts(
        table.inventory().where(col("size") < _TINY_FILE_BYTES)
    )
    return sum(group.rows for group in tiny_file_groups) + _count_rows(
        spark, [table.folder], _TINY_FILE_BYTES
    )


def _count_rows(
    spark: SparkSession, folders: Sequence[str], from_bytes: int = 0
) -> int:
    """Count the rows in Parquet files of at least `from_bytes` bytes.

    With no columns to decode, Spark reads only the footers, so this works for any column type.
    """
    paths = [
        escape_glob(folder) for folder in folders if Folder(spark, folder).exists()
    ]
    rows = spark.read.schema("unused int").parquet(*paths, recursiveFileLookup=True)
    return rows.where(col("_metadata.file_size") >= from_bytes).count()
