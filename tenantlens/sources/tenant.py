"""Access to the folder that holds a tenant's raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenantlens.session import run_concurrently
from tenantlens.sources.schemas import TABLES, require_schema


@dataclass(frozen=True)
class Tenant:
    """A folder with one Parquet file or dataset, `<table>.parquet`, per raw table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        """Lazily read a table with its declared schema."""
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table}.parquet"

    def check(self, *tables: str) -> "Tenant":
        """Raise `SchemaError` if a table's declared column is missing or has the wrong type.

        Without this check a missing column would be read as all nulls.
        """
        run_concurrently(self.spark, self._check, tables)
        return self

    def _check(self, table: str) -> None:
        stored_df = self.spark.read.parquet(self.path(table))
        require_schema(table, stored_df.schema, self[table].schema)
