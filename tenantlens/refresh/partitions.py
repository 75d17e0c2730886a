"""Refresh a model's stored tables, in full or by partition."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode

from tenantlens.functions.expressions import or_zero
from tenantlens.operators.rowsets import union_all
from tenantlens.refresh.kinds import DEFAULT_REFRESH_TYPE, REFRESH_TYPES
from tenantlens.session import run_concurrently
from tenantlens.sinks.store import TableStore
from tenantlens.sinks.tables import PartitionedTable

# Maps each table name to the partitions to refresh, or to None for the whole table.
Scope = Mapping[str, Sequence[str] | None]


class StoredModel:
    """Materialized copies of `sources`, each of which has a `partition_name` column."""

    def __init__(self, store: TableStore, sources: Mapping[str, DataFrame]):
        self._spark = store.spark
        self.sources = sources
        self.tables = {
            name: PartitionedTable(store.spark, store.path(name), df.schema)
            for name, df in sources.items()
        }

    def refresh(
        self, scope: Scope | None = None, refresh_type: str = DEFAULT_REFRESH_TYPE
    ) -> None:
        """Refresh the tables and partitions in `scope` (default: all), leaving other files as is.

        `full` and `dataOnly` reload from the source, and `automatic` loads only empty partitions.
        `clearValues` truncates, and `defragment` rewrites the stored rows. `calculate` is a
        no-op because measures are computed at query time.
        """
        validate_refresh(scope, refresh_type, self.tables)
        scope = scope or dict.fromkeys(self.tables)
        if refresh_type != "calculate":
            run_concurrently(
                self._spark,
                lambda name: self._refresh(name, scope[name], refresh_type),
                scope,
            )

    def refresh_in_steps(
        self, steps: Sequence[Mapping], sum_columns: Mapping[str, str]
    ) -> DataFrame:
        """Run refreshes in order, each with an optional `scope` and `refresh_type`.

        All steps are validated before the first write. Return the stored row count and control
        total after each step for every partition that has source rows.
        """
        plan = [
            (s.get("scope"), s.get("refresh_type") or DEFAULT_REFRESH_TYPE)
            for s in steps
        ]
        if not steps or any(step.keys() - {"scope", "refresh_type"} for step in steps):
            raise ValueError(
                "Give one or more steps, which may have a scope and a refresh_type."
            )
        for scope, refresh_type in plan:
            validate_refresh(scope, refresh_type, self.tables)
        summaries = []
        for index, (scope, refresh_type) in enumerate(plan):
            self.refresh(scope, refresh_type)
            summaries.append(
                self.summary(scope, sum_columns).withColumn("pos", lit(index))
            )
        keys = ["table_name", PartitionedTable.COLUMN]
        partitions = union_all(
            df.withColumn("table_name", lit(name)).select(*keys)
            for name, df in self.sources.items()
        )
        return (
            partitions.distinct()
            .select(posexplode(lit([refresh_type for _, refresh_type in plan])), *keys)
            .join(union_all(summaries), ["pos", *keys], "left")
            .selectExpr(
                "pos + 1 AS step_no", "col AS refresh_type", *keys, "row_count", "total"
            )
            .withColumns({name: or_zero(name) for name in ("row_count", "total")})
        )

    def summary(self, scope: Scope | None, sum_columns: Mapping[str, str]) -> DataFrame:
        """Return each stored partition's row count, control total and whether it is in `scope`.

        `sum_columns` maps each table name to the column to sum.
        """
        scope = scope or dict.fromkeys(self.tables)
        return union_all(
            table.read()
            .groupBy(lit(name).alias("table_name"), PartitionedTable.COLUMN)
            .agg(
                _partition_filter(scope.get(name, [])).alias("refreshed"),
                count("*").alias("row_count"),
                or_zero(F.sum(sum_columns.get(name, lit(0))))
                .cast("double")
                .alias("total"),
            )
            for name, table in self.tables.items()
        )

    def _refresh(
        self, name: str, partitions: Sequence[str] | None, refresh_type: str
    ) -> None:
        table, df = self.tables[name], self.sources[name]
        if refresh_type == "clearValues":
            df = df.limit(0)
        elif refresh_type == "defragment":
            df = table.read()

        if refresh_type == "automatic":
            loaded = (
                table.read()
                .select(col(PartitionedTable.COLUMN).alias("_loaded"))
                .distinct()
            )
            join_condition = col(PartitionedTable.COLUMN).eqNullSafe(col("_loaded"))
            table.append(
                df.where(_partition_filter(partitions)).join(
                    loaded, join_condition, "left_anti"
                )
            )
        elif partitions is None:
            table.overwrite(df)
        elif partitions:
            table.replace_partitions(df, partitions)


def validate_refresh(
    scope: Scope | None, refresh_type: str, tables: Collection[str]
) -> None:
    """Raise `ValueError` if the refresh type or any table in `scope` is unknown."""
    if refresh_type not in REFRESH_TYPES:
        raise ValueError(
            f"Unknown refresh type {refresh_type!r}; use one of {REFRESH_TYPES}."
        )
    if unknown := set(scope or ()) - set(tables):
        raise ValueError(f"Unknown tables: {sorted(unknown)}.")


def _partition_filter(partitions: Sequence[str] | None) -> Column:
    if partitions is None:
        return lit(True)
    return col(PartitionedTable.COLUMN).isin(list(partitions))
