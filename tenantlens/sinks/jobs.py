"""Jobs that read the output of other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    lit,
    make_dt_interval,
    substring_index,
)

from tenantlens.operators.rowsets import create_literal_df
from tenantlens.session import SCRATCH_NAME_PATTERN
from tenantlens.sinks.folders import Folder
from tenantlens.sinks.inventory import inventory
from tenantlens.sinks.store import TableStore
from tenantlens.streaming.refresh_status import STATUS_TABLE, current_status
from tenantlens.streaming.report_pages import PAGE_TABLE, current_pages
from tenantlens.streaming.rewarming import FINISHED_REFRESHES_TABLE, refresh_endings
from tenantlens.streaming.warm_ups import OUTBOX, issued_warm_ups
from tenantlens.workspaces.administration import MEMBERS_TABLE, current_members

# Tables that need a dedicated reader to merge their rows or assemble their contents.
_READERS = {
    FINISHED_REFRESHES_TABLE: refresh_endings,
    MEMBERS_TABLE: current_members,
    OUTBOX: issued_warm_ups,
    PAGE_TABLE: current_pages,
    STATUS_TABLE: current_status,
}


def read_table(spark: SparkSession, data_dir: str, *, table: str) -> DataFrame:
    """Read a table from `data_dir`, which is the `output_dir` of an earlier job."""
    store = TableStore(spark, data_dir)
    if table in _READERS:
        return _READERS[table](store)
    return (store.find(table) or store.table(table)).read()


def superseded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directories in an `output_dir` that a retention policy may delete.

    Before deleting them, wait for readers that started before the latest write to finish.
    """
    folders = TableStore(spark, data_dir).superseded_folders()
    return create_literal_df(
        spark, [{"folder": folder} for folder in folders], "folder string"
    )


def leftover_folders(
    spark: SparkSession, data_dir: str, *, idle_hours: float = 24
) -> DataFrame:
    """List stale scratch directories in the checkpoint directory, passed as `data_dir`.

    These hold the tables backing job results, and the output of jobs run without an `output_dir`.
    A directory is listed for retention cleanup once none of its files has been modified for
    `idle_hours`. This cannot detect whether a running application is still reading it.
    """
    dir_name = substring_index("folder", "/", 1)
    cutoff_time = current_timestamp() - make_dt_interval(secs=lit(idle_hours * 3600))
    return (
        inventory(spark, data_dir)
        .where(dir_name.rlike(f"^{SCRATCH_NAME_PATTERN}$"))
        .groupBy(
            concat(lit(f"{Folder(spark, data_dir).full_path()}/"), dir_name).alias(
                "folder"
            )
        )
        .agg(
            count("*").alias("file_count"),
            F.sum("size").alias("total_bytes"),
            F.max("modificationTime").alias("last_written_at"),
        )
        .where(col("last_written_at") <= cutoff_time)
    )
