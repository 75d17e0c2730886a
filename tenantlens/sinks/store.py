"""A directory of named tables, such as a job's output, a registry or a lakehouse."""

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators.latest import apply_latest_changes
from tenantlens.session import run_concurrently, scratch_folder
from tenantlens.sinks.folders import Folder
from tenantlens.sinks.ordinary import DirectoryTable
from tenantlens.sinks.tables import KeyedTable, PartitionedTable, Table

_TABLE_NAME_PATTERN = re.compile(r"\w[\w -]*")


class TableStore:
    """Tables stored under `folder`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return a table's directory, validating the name to prevent path traversal."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid table name.")
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.path(name))

    def find(self, name: str) -> Table | DirectoryTable | None:
        """Return the named table, detecting its type, or None if it does not exist."""
        return self._table_at(self.path(name))

    def all_tables(self) -> dict[str, Table | DirectoryTable]:
        """Return all tables in the store by name, including those written by other tools."""
        names = Folder(self.spark, self.folder).subfolders()
        return {
            name: table
            for name in names
            if (table := self._table_at(f"{self.folder}/{name}"))
        }

    def superseded_folders(self) -> list[str]:
        """List the directories holding superseded files across all tables."""
        tables = self.all_tables().values()
        return [folder for table in tables for folder in table.superseded_folders()]

    def publish(
        self, name: str, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite a table and return `df` as stored, to avoid recomputing it downstream.

        If `keys_df` is given, replace only the rows for those keys and leave the rest unchanged.
        """
        table = self.table(name)
        if keys_df is None or not table.exists():
            table.overwrite(df)
            return table.read()
        return table.replace_keys(df, keys_df)

    def publish_all(
        self, tables: Mapping[str, DataFrame], keys_df: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Publish multiple tables concurrently."""
        published = run_concurrently(
            self.spark, lambda n: self.publish(n, tables[n], keys_df), tables
        )
        return dict(zip(tables, published, strict=True))

    def merge_registry(
        self,
        name: str,
        snapshot_df: DataFrame,
        changes_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> DataFrame:
        """Publish `snapshot_df` after applying the latest change per key across all runs.

        Only changes are carried over from the stored registry. Everything else comes from
        `snapshot_df`, so the result reflects inserts, updates and deletes in the source.
        """
        registry_df = Table(self.spark, self.path(name), snapshot_df.schema).read()
        prior_changes_df = registry_df.dropna(subset=list(order)).select(
            *changes_df.columns
        )
        return self.publish(
            name,
            apply_latest_changes(
                snapshot_df, changes_df.union(prior_changes_df), keys, order
            ),
        )

    def _table_at(self, path: str) -> Table | DirectoryTable | None:
        # Only an upserted table's owner knows its merge logic, so leave its rows unmerged here.
        for factory in (
            Table,
            PartitionedTable,
            partial(KeyedTable, merge=lambda df: df),
        ):
            if (table := factory(self.spark, path)).last_number():
                break
        else:
            table = DirectoryTable(self.spark, path)
        return table if table.exists() else None
