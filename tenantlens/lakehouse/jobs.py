"""Jobs that list, load and maintain lakehouses."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantlens.lakehouse import compaction, lineage, listing, loading, replay, storage
from tenantlens.sinks.ordinary import CatalogTable, DirectoryTable
from tenantlens.sinks.store import TableStore
from tenantlens.sources.items import LAKEHOUSE, ItemSelection
from tenantlens.sources.requests import DirectRequests, get_job_requests
from tenantlens.sources.tenant import Tenant
from tenantlens.workspaces.inventory import item_listing


def lakehouse_details(
    spark: SparkSession,
    data_dir: str,
    *,
    lakehouse: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List lakehouses with their storage paths, SQL endpoint and connection expression."""
    tenant = Tenant(spark, data_dir)
    return listing.build_lakehouse_details(
        _get_service_responses(tenant, lakehouse, workspace),
        _get_items_with_workspace(tenant),
    )


def sql_endpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    lakehouse: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Return the connection string of each lakehouse that has a SQL endpoint."""
    endpoints_df = listing.parse_endpoints(
        _get_service_responses(Tenant(spark, data_dir), lakehouse, workspace)
    )
    return endpoints_df.where("sql_endpoint IS NOT NULL").select(
        "lakehouse_id", "lakehouse_name", "sql_endpoint"
    )


def lakehouse_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    lakehouse: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List lakehouse tables with their type, location and format."""
    tenant = Tenant(spark, data_dir)
    return listing.tables(
        _get_service_responses(tenant, lakehouse, workspace),
        _get_items_with_workspace(tenant),
    )


def direct_lake_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace Direct Lake model tables to their lakehouse tables to detect missing sources.

    `status` is 'ok' or the reason the source could not be resolved: 'no_endpoint', 'no_lakehouse',
    'no_listing' or 'missing_table'.
    """
    tenant = Tenant(spark, data_dir)
    return lineage.table_lineage(tenant["model_catalogs"], tenant["service_responses"])


def load_request_check(
    spark: SparkSession, data_dir: str, *, requests: DirectRequests | None = None
) -> DataFrame:
    """Validate the mode, file type and target of load requests, and build their API payloads.

    `status` is 'ok', 'invalid_mode', 'invalid_extension' or 'missing_target'.
    """
    return loading.build_load_instructions(
        get_job_requests(Tenant(spark, data_dir), "load_table", requests)
    )


def load_requested_files(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str = replay.LEDGER_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the logged CSV loads into `loaded_records`.

    Records whose field count or values do not match `schema` go to `quarantined_records`.
    Returns the final contents of all target tables.
    """
    requests_df = get_job_requests(
        Tenant(spark, data_dir), "load_table", extra_columns=["file_text"]
    )
    return replay.replay_loads(
        requests_df, StructType.fromDDL(schema), TableStore(spark, output_dir)
    )


def load_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    source: str,
    mode: str | None = None,
    schema: str | None = None,
    partition_by: list[str] | None = None,
    replace_schema: bool = False,
    multi_line: bool = True,
    database: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load CSV or Parquet files into a table that external tools can read.

    `source` is a file, directory or glob under `data_dir`; `mode` is Overwrite or Append. The
    target is a Parquet directory in the lakehouse at `output_dir`, or a catalog table if `database`
    is set. A missing table is created and partitioned by `partition_by`. An existing table keeps
    its schema and partitioning, unless it is a directory table overwritten with `replace_schema`.
    """
    if database:
        target = CatalogTable(spark, database, table)
    else:
        lakehouse = TableStore(spark, output_dir)
        target = lakehouse.find(table) or DirectoryTable(spark, lakehouse.path(table))
    source_path = posixpath.join(data_dir, source)
    return loading.load_files(
        target, source_path, mode, schema, multi_line, partition_by, replace_schema
    )


def optimize_lakehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
    convert_types: bool = False,
) -> DataFrame:
    """Compact the small files of every table in the lakehouse rooted at `data_dir`.

    Covers this library's tables, unpartitioned and partitioned Parquet directories, and the catalog
    tables in `database`. Column types are preserved, including those Spark does not support (such
    as unsigned integers), unless `convert_types` is set to use the closest Spark type. A table is
    skipped, with the reason in `left_because`, if it has an unsupported format, cannot be read, or
    contains inconsistent files.
    """
    tables = storage.discover_tables(TableStore(spark, data_dir), database)
    return compaction.compact_lakehouse(spark, tables, target_bytes, convert_types)


def lakehouse_files(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Report current file statistics per table partition to identify compaction candidates.

    `data_dir` is the lakehouse root and `database` is its catalog database. `table_type` is
    'Managed', 'External' or, for a directory not registered in the catalog, 'Folder'. Files below
    `target_bytes` count as small, and a partition with at least two of them is `worth_compacting`.
    """
    tables = storage.discover_tables(TableStore(spark, data_dir), database)
    return storage.get_partition_file_stats(spark, tables, target_bytes)


def _get_service_responses(
    tenant: Tenant, lakehouse: str | None, workspace: str | None
) -> DataFrame:
    selection = ItemSelection(tenant, LAKEHOUSE, lakehouse, workspace)
    return selection.rows("service_responses", "resource_id")


def _get_items_with_workspace(tenant: Tenant) -> DataFrame:
    return item_listing(tenant["workspace_items"], tenant["workspaces"])
