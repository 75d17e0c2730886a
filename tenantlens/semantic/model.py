"""Bind a semantic model definition to its data."""

import re
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import replace
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tenantlens.semantic.definition import ModelColumn, ModelDefinition, ModelError
from tenantlens.semantic.residency import ModelCache
from tenantlens.session import run_concurrently
from tenantlens.sinks.folders import Folder
from tenantlens.sinks.tables import PartitionedTable

_WILDCARD_PATTERN = re.compile(r"\*\s*(?:[,)]|except\b)", re.IGNORECASE)


class SemanticModel:
    """A model that lazily loads each table in `definition` once, using `read_table`.

    Models with the same `key` share a cache in cluster memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        definition: ModelDefinition,
        read_table: Callable[[str], DataFrame],
        key: str | None = None,
    ):
        self.spark = spark
        self.definition = definition
        self.key = key or uuid.uuid4().hex
        self.memory = ModelCache(spark, self.key)
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    def redefined(self, definition: ModelDefinition) -> "SemanticModel":
        """Return a model with a new definition that shares this model's data and cache."""
        return SemanticModel(self.spark, definition, self.table, self.key)

    def table(self, name: str) -> DataFrame:
        """Return the full table, loading it on first access."""
        if name not in self.definition.tables:
            raise ModelError(f"Unknown table {name!r}.")
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Load the named tables (all by default), listing their files concurrently."""
        table_names = list(
            dict.fromkeys(self.definition.tables if names is None else names)
        )
        return dict(
            zip(
                table_names,
                run_concurrently(self.spark, self.table, table_names),
                strict=True,
            )
        )

    def perspective_columns(
        self, perspective: str, add_keys: bool
    ) -> dict[str, list[str]]:
        """Return a perspective's sorted column names, grouped by table.

        `add_keys` also includes the join keys of the relationships between its tables.
        """
        if perspective not in self.definition.perspectives:
            raise ModelError(f"Unknown perspective {perspective!r}.")
        columns = set(map(ModelColumn.parse, self.definition.perspectives[perspective]))
        tables = {column.table for column in columns}
        for rel in self.definition.relationships:
            if add_keys and {rel.many.table, rel.one.table} <= tables:
                columns |= {rel.many, rel.one}
        return {
            table: sorted(column.name for column in columns if column.table == table)
            for table in sorted(tables)
        }

    def covering(self, name: str, columns: Collection[str]) -> DataFrame:
        """Return the cached table if it contains all of `columns`, otherwise the source table."""
        cached_df = self.memory.held(name)
        return (
            cached_df
            if cached_df is not None and set(columns) <= set(cached_df.columns)
            else self.table(name)
        )

    def mentioned(self, name: str, expressions: Iterable[str]) -> list[str]:
        """Return the table columns that the SQL expressions may read, by name or wildcard."""
        sql = " ".join(expressions).replace("``", "`")
        if _WILDCARD_PATTERN.search(re.sub(r"(?i)count\s*\(\s*\*\s*\)", "", sql)):
            return self.table(name).columns
        return [
            column
            for column in self.table(name).columns
            if re.search(rf"(?<!\w){re.escape(column)}(?!\w)", sql, re.IGNORECASE)
        ]

    def column(self, reference: str) -> ModelColumn:
        """Resolve `'Table'[Column]` or `Table[Column]`."""
        return self.require(ModelColumn.parse(reference))

    def require(self, column: ModelColumn) -> ModelColumn:
        """Return `column` if it exists in the model, otherwise raise `ModelError`."""
        if column.name not in self.table(column.table).columns:
            raise ModelError(f"Table {column.table!r} has no column {column.name!r}.")
        return column

    def partitioned(self, name: str) -> DataFrame:
        """Return a table with a `partition_name` column, set to 'all' if it is unpartitioned."""
        partition_sql = self.definition.partitions.get(name, "'all'")
        return self.table(name).withColumn(PartitionedTable.COLUMN, expr(partition_sql))


def open_model(
    spark: SparkSession,
    data_dir: str,
    model_file: str | None = None,
    relationships: Iterable[str] = (),
) -> SemanticModel:
    """Load the model defined by `model_file` over the `<table>.parquet` data in `data_dir`.

    Defaults to the bundled sales model. The named `relationships` are activated. The cache key
    includes both the directory and the model file, so two files over the same directory have
    separate caches.
    """
    model_path = (
        Path(model_file)
        if model_file
        else resources.files(__package__) / "sales_model.json"
    )
    definition = ModelDefinition.from_json(model_path.read_text(encoding="utf-8"))
    data_path = Folder(spark, data_dir).full_path()
    return SemanticModel(
        spark,
        definition.activating(relationships),
        lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet"),
        f"{data_path} ({model_path.resolve()})" if model_file else data_path,
    )


def open_stored_model(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    model_file: str | None = None,
) -> SemanticModel:
    """Load a model with only the tables found in `data_dir`, or its `model` subdirectory if set."""
    model_dir = f"{data_dir}/{model}" if model else data_dir
    full_model = open_model(spark, model_dir, model_file)
    folder = Folder(spark, model_dir)
    existing_tables = [
        name
        for name in full_model.definition.tables
        if folder.contains(f"{name}.parquet")
    ]
    if not existing_tables:
        raise ModelError(f"{model_dir} holds none of the model's tables.")
    return full_model.redefined(replace(full_model.definition, tables=existing_tables))
