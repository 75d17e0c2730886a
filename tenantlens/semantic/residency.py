"""Track which columns of a model are cached in cluster memory.

Each table has at most one cache entry: a cached global temp view named after the model and table.
Later jobs in the same Spark application look up the view by name and check whether its columns
cover their query.
"""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenantlens.functions.expressions import quoted


class ModelCache:
    """The cache entries of the model identified by `model_key`."""

    def __init__(self, spark: SparkSession, model_key: str):
        self._spark = spark
        self._database = spark.conf.get("spark.sql.globalTempDatabase")
        self._prefix = f"model_{hashlib.sha256(model_key.encode()).hexdigest()[:24]}_"

    def entry_for(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Return the projection that this model uses to cache the given columns.

        Spark shares one cache entry between identical plans. The always-true filter makes the plan
        unique to this model, so clearing another model over the same files does not evict it.
        """
        return df.select(*map(quoted, sorted(columns))).where(
            lit(self._prefix).isNotNull()
        )

    def held(self, table: str) -> DataFrame | None:
        """Return a table's cached view, or None if it has none. Reading it scans no files."""
        view = f"{self._database}.{self._view(table)}"
        is_cached = self._spark.catalog.tableExists(
            view
        ) and self._spark.catalog.isCached(view)
        return self._spark.table(view) if is_cached else None

    def hold(self, table: str, df: DataFrame, columns: Collection[str]) -> None:
        """Cache the given columns of `df`, in addition to those already cached for the table."""
        cached_df = self.held(table)
        cached_columns = set() if cached_df is None else set(cached_df.columns)
        view = f"{self._database}.{self._view(table)}"
        if not cached_columns >= set(columns):
            self.release(table)
            self.entry_for(df, cached_columns | set(columns)).createGlobalTempView(
                self._view(table)
            )
            self._spark.table(view).cache()
        try:
            # count() materializes the cache and recomputes any blocks lost with an executor.
            self._spark.table(view).count()
        except BaseException:
            self.release(table)
            raise

    def release(self, table: str) -> None:
        """Evict all columns of a table from the cache."""
        self._spark.catalog.dropGlobalTempView(self._view(table))

    def _view(self, table: str) -> str:
        return self._prefix + table.encode().hex()
