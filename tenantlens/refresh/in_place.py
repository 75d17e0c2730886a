"""In-place refresh, in full or by partition, of lakehouse tables created and read externally.

Spark's dynamic partition overwrite leaves a stale partition when its source becomes empty, and it
deletes the files it replaces. Here the request scope, rather than the incoming rows, determines
which files are replaced, and those files are retained alongside the table.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, count, lit

from tenantlens.lakehouse.compaction import compact_files
from tenantlens.lakehouse.storage import AnyTable, find_overlapping_tables
from tenantlens.operators.joins import lookup
from tenantlens.operators.rowsets import union_all
from tenantlens.refresh.partitions import Scope, validate_refresh
from tenantlens.session import run_concurrently
from tenantlens.sinks.ordinary import WHOLE_TABLE, DirectoryTable

_SOURCE_REFRESH_TYPES = ("full", "dataOnly", "automatic")


def prepare_refresh(
    tables: Mapping[str, AnyTable],
    read_source: Callable[[str], DataFrame],
    scope: Scope,
    refresh_type: str,
) -> Callable[[], None]:
    """Validate a refresh against all its tables and sources, and return a callable that runs it.

    `full` and `dataOnly` overwrite each requested partition, even if its source is empty.
    `automatic` loads only empty partitions, `clearValues` truncates, `defragment` compacts small
    files, and `calculate` is a no-op. Files in other partitions are never modified.
    """
    validate_refresh(scope, refresh_type, tables)
    if not scope:
        raise ValueError("There is no table to refresh.")
    if job_managed_tables := [
        name for name in scope if not isinstance(tables[name], DirectoryTable)
    ]:
        raise ValueError(f"The tables {job_managed_tables} are kept by other jobs.")
    for name, reason in find_overlapping_tables(tables, scope).items():
        raise ValueError(f"Cannot refresh {name}: {reason}.")
    spark = tables[min(scope)].spark

    def prepare_table(name: str) -> Callable[[], object]:
        table, partitions = tables[name], scope[name]
        table.finish_swaps()
        files = table.inventory(partitions)
        if refresh_type == "calculate" or partitions is not None and not partitions:
            return lambda: None
        table.require_writable()
        if refresh_type == "defragment":
            return partial(compact_files, table, files)
        rows = (
            read_source(name)
            if refresh_type in _SOURCE_REFRESH_TYPES
            else table.read().limit(0)
        )
        rows = table.conformed(rows).where(_partition_filter(table, partitions))
        if refresh_type == "automatic":
            return partial(_load_missing_partitions, table, rows)
        return partial(table.put, rows, files)

    steps = run_concurrently(spark, prepare_table, scope)
    return partial(run_concurrently, spark, lambda step: step(), steps)


def count_partition_rows(
    tables: Mapping[str, DirectoryTable], scope: Scope
) -> DataFrame:
    """Return `row_count` and a `refreshed` flag for each partition of the tables in `scope`."""

    def count_table_rows(name: str) -> DataFrame:
        table = tables[name]
        partition_values = table.partition_values() or [lit(WHOLE_TABLE)]
        return (
            table.with_stored_spelling(table.read())
            .groupBy(
                lit(name).alias("table_name"),
                concat_ws("/", *partition_values).alias("partition_name"),
                _partition_filter(table, scope[name]).alias("refreshed"),
            )
            .agg(count("*").alias("row_count"))
        )

    return union_all(map(count_table_rows, scope))


def _partition_filter(
    table: DirectoryTable, partitions: Sequence[str] | None
) -> Column:
    if partitions is None:
        return lit(True)
    return table.is_among(table.partition_values(), partitions)


def _load_missing_partitions(table: DirectoryTable, rows: DataFrame) -> None:
    if partition_values := table.partition_values():
        join_key = "tenantlens_partition"
        partition = array(*partition_values)
        loaded_partitions = (
            table.with_stored_spelling(table.read())
            .select(partition.alias(join_key))
            .distinct()
        )
        missing_df = lookup(
            rows.withColumn(join_key, partition),
            loaded_partitions,
            [join_key],
            "left_anti",
        )
        table.put(missing_df.drop(join_key), None)
    elif table.read().isEmpty():
        table.put(rows, table.inventory())
