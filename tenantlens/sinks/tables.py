"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Every write goes to a new numbered subfolder, a *commit*, and becomes visible only once Spark
writes its `_SUCCESS` marker. The folder name encodes which earlier commits it supersedes: none
for an append, all for an overwrite, the last few for a compaction. Nothing is ever deleted, so
readers keep a consistent snapshot and a job may read the table it is overwriting. Concurrent
writers are not supported.

A *patch* is a commit that also stores delete keys, which mask matching rows in earlier commits.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, try_element_at
from pyspark.sql.types import StructType

from tenantlens.functions.expressions import nested_literal
from tenantlens.operators.joins import lookup
from tenantlens.operators.rowsets import union_all
from tenantlens.sinks.folders import Folder

_PATCH_KEYS = "_patch/keys"

_log = logging.getLogger(__name__)


class Commit(NamedTuple):
    """A single write, which supersedes all earlier commits numbered `since` or higher."""

    number: int
    since: int


class Table:
    """A folder-backed table. With a declared `schema`, it reads as empty before the first write."""

    PREFIX = "commit"
    MAX_COMMITS = 12
    # Each patch adds one anti join at read time.
    MAX_PATCHES = 3

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._files = Folder(spark, folder)

    def commits(self, after: int = 0) -> list[Commit]:
        """Return the active commits numbered above `after` (by default all), oldest first."""
        active: list[Commit] = []
        for commit in reversed(self._attempts()):
            skip = (
                commit.number <= after
                or bool(active)
                and commit.number >= active[0].since
            )
            if not skip and self._files.contains(f"{self._name(commit)}/_SUCCESS"):
                active.insert(0, commit)
        return active

    def patches(self, commits: Sequence[Commit]) -> list[Commit]:
        """Filter `commits` to those that store delete keys."""
        return [
            commit
            for commit in commits
            if self._files.contains(f"{self._name(commit)}/{_PATCH_KEYS}")
        ]

    def last_number(self) -> int:
        """Return the highest commit number, counting incomplete writes. New commits exceed it."""
        return max((commit.number for commit in self._attempts()), default=0)

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return bool(self.commits())

    def path(self, commit: Commit) -> str:
        """Return the path of a commit's plain Parquet folder."""
        return f"{self.folder}/{self._name(commit)}"

    def size(self, commit: Commit) -> int:
        """Return the size of a commit in bytes."""
        return Folder(self.spark, self.path(commit)).size()

    def live_folders(self) -> list[str]:
        """Return the subfolders that make up the current snapshot."""
        return [self._name(commit) for commit in self.commits()]

    def superseded_folders(self) -> list[str]:
        """Return paths of superseded and aborted commits, which a retention policy may delete."""
        active = self.commits()
        older = [
            commit for commit in self._attempts() if active and commit < active[-1]
        ]
        return [self.path(commit) for commit in older if commit not in active]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if commits := self.commits():
            return self.read_commits(commits)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder}.")
        return self.spark.read.schema(self.schema).parquet()

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, excluding rows deleted by any patches among them."""
        if patches := self.patches(commits[1:]):
            patch_index = commits.index(patches[-1])
            keys = self._keys(patches[-1:])
            earlier_df = lookup(
                self.read_commits(commits[:patch_index]),
                keys,
                keys.columns,
                "left_anti",
            )
            return self.read_commits(commits[patch_index:]).unionByName(earlier_df)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*map(self.path, commits))

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Return the distinct rows of `keys`, a subset of the table's columns, not yet stored.

        The table is first semi-joined to the keys. Spark can broadcast a small key set, in
        which case the table is scanned but not shuffled.
        """
        keys = keys.distinct()
        existing_df = self.read().join(keys, keys.columns, "left_semi")
        return keys.join(
            existing_df.select(*keys.columns).distinct(), keys.columns, "left_anti"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        self.replace(df, since=0)

    def append(self, df: DataFrame) -> None:
        """Append rows that match the table's schema."""
        self.replace(df, since=None)

    def replace(self, df: DataFrame, since: int | None) -> None:
        """Write `df`, superseding commits numbered `since` and up. Append if `since` is None."""
        patches = self.patches(self.commits(after=since - 1)) if since else []
        self._write(df, since, self._keys(patches) if patches else None)

    def replace_keys(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Replace the rows matching `keys` with `df`, and return the new rows read from storage.

        The cost scales with the size of the change, not the size of the table.
        """
        patches = self.patches(self.commits())
        if patches and (key_columns := self._keys(patches).columns) != keys.columns:
            raise ValueError(
                f"The rows of {self.folder} are replaced by {key_columns}."
            )
        path = self._write(df, None, keys)
        self.consolidate(1 + self.MAX_PATCHES)
        return self.spark.read.schema(df.schema).parquet(path)

    def consolidate(self, max_commits: int | None = None) -> None:
        """Compact recent commits into one if the table exceeds `max_commits` (default `MAX_COMMITS`).

        Older commits larger than all later ones combined are retained, so a row is rewritten
        only a logarithmic number of times.
        """
        commits = self.commits()
        if len(commits) <= (max_commits or self.MAX_COMMITS):
            return
        sizes = [self.size(commit) for commit in commits]
        start = 0
        while start < len(commits) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        self.replace(self.read_commits(commits[start:]), since=commits[start].since)

    def _keys(self, patches: Sequence[Commit]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.path(patch)}/{_PATCH_KEYS}" for patch in patches)
        )

    def _write(self, df: DataFrame, since: int | None, keys: DataFrame | None) -> str:
        path = self._next_path(since)
        writer = self._writer(df)
        if keys is not None:
            # Write the delete keys first, so the data's success marker commits both atomically.
            keys.distinct().write.parquet(f"{path}/{_PATCH_KEYS}")
            writer = writer.mode("append")
        writer.parquet(path)
        self.schema = df.schema
        _log.info("Wrote %s.", path)
        return path

    def _name(self, commit: Commit) -> str:
        return f"{self.PREFIX}-{commit.number:09d}-from-{commit.since:09d}"

    def _attempts(self) -> list[Commit]:
        pattern = re.compile(rf"{self.PREFIX}-(\d+)-from-(\d+)")
        matches = filter(
            None, map(pattern.fullmatch, self._files.children(f"{self.PREFIX}-*"))
        )
        return sorted(Commit(int(match[1]), int(match[2])) for match in matches)

    def _next_path(self, since: int | None) -> str:
        number = self.last_number() + 1
        return self.path(Commit(number, number if since is None else since))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    `merge` reduces rows to one per key. It must be insensitive to row order and duplicates,
    which makes upserts idempotent. An upsert writes only its own rows and readers merge the
    commits, so its cost scales with the size of the change, not the size of the table.
    """

    PREFIX = "upserts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._merge = merge

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        df = super().read_commits(commits)
        # Only a single upsert is known to be merged. A compaction may have just concatenated files.
        is_merged = len(commits) == 1 and commits[0].since == commits[0].number
        return df if is_merged else self._merge(df)

    def upsert(self, df: DataFrame) -> None:
        """Merge rows into the table."""
        self.append(self._merge(df))
        self.consolidate()


class PartitionedTable(Table):
    """A table partitioned by `partition_name` that supports overwriting individual partitions.

    Each partition is read from the latest commit that has a folder for it, so `append` acts as
    a dynamic partition overwrite. Commits with no active partitions are not read.
    """

    PREFIX = "partitions"
    COLUMN = "partition_name"
    # Spark's partition name for null values.
    UNNAMED = "__HIVE_DEFAULT_PARTITION__"

    def replace_partitions(self, df: DataFrame, names: Sequence[str]) -> None:
        """Overwrite the named partitions with their rows in `df`, emptying any that have none."""
        path = self._next_path(since=None)
        folder = Folder(self.spark, path)
        for name in names:
            folder.make_child(f"{self.COLUMN}={quote(name, safe='')}")
        self._writer(df.where(col(self.COLUMN).isin(list(names)))).mode(
            "append"
        ).parquet(path)

    def rewrite_partitions(self, max_files: Mapping[str, int]) -> None:
        """Rewrite each partition in `max_files` into at most the given number of files."""
        file_limit = try_element_at(
            nested_literal(dict(max_files), "map<string, int>"), self._partition()
        )
        df = (
            self.read()
            .where(file_limit.isNotNull())
            .withColumn("_file", spark_partition_id() % file_limit)
            .repartition(sum(max_files.values()), self.COLUMN, "_file")
        )
        writer = super()._writer(df.drop("_file")).partitionBy(self.COLUMN)
        writer.parquet(self._next_path(since=None))

    def partition_of(self, folder: str) -> str:
        """Parse the partition name from a partition folder name."""
        return unquote(folder.partition("=")[2])

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        if self.schema is None:
            raw_df = self.spark.read.parquet(
                *map(self.path, commits), recursiveFileLookup=True
            )
            self.schema = raw_df.schema.add(self.COLUMN, "string")
        dfs = [self.spark.read.schema(self.schema).parquet()]
        for commit, folders in self._current(commits).items():
            is_current = self._partition().isin(*map(self.partition_of, folders))
            dfs.append(super().read_commits([commit]).where(is_current))
        return union_all(dfs)

    def _partition(self) -> Column:
        return coalesce(self.COLUMN, lit(self.UNNAMED))

    def _current(self, commits: Sequence[Commit]) -> dict[Commit, list[str]]:
        """Return the partition folders that no later commit has overwritten, keyed by commit."""
        current, overwritten = {}, set()
        for commit in reversed(commits):
            folders = Folder(self.spark, self.path(commit)).subfolders()
            if active := [
                folder
                for folder in folders
                if self.partition_of(folder) not in overwritten
            ]:
                current[commit] = active
            overwritten.update(map(self.partition_of, folders))
        return current

    def live_folders(self) -> list[str]:
        current = self._current(self.commits())
        return [
            f"{self._name(commit)}/{name}"
            for commit in current
            for name in current[commit]
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing gives small partitions one file and spreads large ones over many tasks.
        return (
            super()._writer(df.hint("rebalance", self.COLUMN)).partitionBy(self.COLUMN)
        )
