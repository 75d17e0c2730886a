"""Create, update and evaluate the stored measures of a model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct
from pyspark.sql.types import BooleanType, NullType, NumericType

from tenantlens.errors import SPARK_ERRORS, is_caused_by_query, get_root_cause
from tenantlens.functions.expressions import quoted
from tenantlens.models.measures import REGISTRY_TABLE
from tenantlens.operators.rowsets import create_literal_df, union_all
from tenantlens.scratch import materialize
from tenantlens.semantic.definition import ModelError, working_name
from tenantlens.semantic.formulas import StoredMeasure, compile_measures
from tenantlens.semantic.model import SemanticModel
from tenantlens.semantic.summaries import (
    Groups,
    resolve_group_columns,
    group_labels,
    measure_values,
    reach_of,
)
from tenantlens.sinks.store import TableStore
from tenantlens.sinks.tables import Table
from tenantlens.sources.requests import generate_request_stamps

_REGISTRY_SCHEMA = """model_id string, table_name string, measure_name string, measure_expression string,
    created_by struct<requested_at: timestamp, request_id: bigint>,
    requested_at timestamp, request_id bigint"""
_OUTPUT_COLUMNS = ("model_id", "table_name", "measure_name", "measure_expression")


class ModelRegistry:
    """One model's rows in the shared table maintained by `create_measures` and `update_measures`.

    Each edit writes only the rows of the affected measure.
    """

    def __init__(self, store: TableStore, model_id: str):
        self._store = store
        self._model_id = model_id

    def measures(self) -> list[StoredMeasure]:
        """Collect all of the model's stored measures for query planning."""
        df = self._rows().where("measure_name IS NOT NULL")
        df = df.select("measure_name", "table_name", "measure_expression")
        return [StoredMeasure(*row) for row in df.collect()]

    def create(self, measure: StoredMeasure, tables: Sequence[str]) -> DataFrame:
        """Add a measure. `status` is 'created', or 'exists' or 'missing_table' if it is rejected.

        The expression is stored unvalidated, as it may reference a measure that does not exist yet.
        """
        values = (self._model_id, measure.table, measure.name, measure.expression)
        record = dict(
            zip(_OUTPUT_COLUMNS, values, strict=True),
            created_by=next(generate_request_stamps()),
        )
        measure_df = create_literal_df(self._store.spark, [record], _REGISTRY_SCHEMA)
        if not self._named(measure.name).isEmpty():
            return _select_with_status(measure_df, "exists")
        if measure.table not in tables:
            return _select_with_status(measure_df, "missing_table")
        return _select_with_status(self._save(measure_df), "created")

    def update(self, name: str, expression: str) -> DataFrame:
        """Replace a measure's expression. `status` is 'updated' or 'missing_measure'."""
        record = {
            "model_id": self._model_id,
            "measure_name": name,
            "measure_expression": expression,
        }
        if (existing_df := self._named(name)).isEmpty():
            return _select_with_status(
                create_literal_df(self._store.spark, [record], _REGISTRY_SCHEMA),
                "missing_measure",
            )
        updates = {
            column: lit(value).cast(existing_df.schema[column].dataType)
            for column, value in (record | next(generate_request_stamps())).items()
        }
        return _select_with_status(
            self._save(existing_df.withColumns(updates)), "updated"
        )

    def _rows(self) -> DataFrame:
        table = Table(
            self._store.spark, self._store.path(REGISTRY_TABLE), _REGISTRY_SCHEMA
        )
        return table.read().where(col("model_id") == self._model_id)

    def _named(self, name: str) -> DataFrame:
        return self._rows().where(col("measure_name") == name)

    def _save(self, df: DataFrame) -> DataFrame:
        return self._store.publish(
            REGISTRY_TABLE, df, df.select("model_id", "measure_name")
        )


def evaluate_measures_with_status(
    model: SemanticModel,
    stored_measures: Sequence[StoredMeasure],
    group_by: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate stored measures (all by default) and return each `measure_value` with a `status`.

    A measure gets an 'ok' row for each group that has rows in its source tables. A measure that
    fails, even on a single input value, gets one 'invalid' row with the error in `problem`.
    Measures are evaluated in one batch to share scans. A failed batch is bisected and retried.
    """
    groups = resolve_group_columns(model, group_by)
    names = sorted(set(names or (measure.name for measure in stored_measures)))
    measures, result_types, errors = compile_measures(model, stored_measures, names)
    model = model.redefined(replace(model.definition, measures=measures))
    for name in set(names) - errors.keys():
        try:
            if not isinstance(result_types[name], NumericType | BooleanType | NullType):
                raise ModelError(
                    f"It gives {result_types[name].simpleString()}, not a number."
                )
            for table in model.definition.tables_behind(name):
                for column in groups.values():
                    model.definition.route(table, column.table)
        except ModelError as error:
            errors[name] = str(error)

    def evaluate_batch(batch: Sequence[str]) -> list[DataFrame]:
        try:
            return (
                [materialize(_unpivot_measures(model, groups, batch))] if batch else []
            )
        except SPARK_ERRORS as error:
            if not is_caused_by_query(error):
                raise
            if len(batch) > 1:
                return evaluate_batch(batch[: len(batch) // 2]) + evaluate_batch(
                    batch[len(batch) // 2 :]
                )
            errors[batch[0]] = get_root_cause(error) + "."
            return []

    valid_dfs = evaluate_batch([name for name in names if name not in errors])
    failures = [{"measure_name": n, "problem": errors[n]} for n in names if n in errors]
    schema = "measure_name string, measure_value double, problem string"
    null_group_columns = {
        name: lit(None).cast(model.table(column.table).schema[column.name].dataType)
        for name, column in groups.items()
    }
    invalid_df = create_literal_df(model.spark, failures, schema).withColumns(
        null_group_columns
    )
    group_aliases = zip(groups, map(quoted, group_labels(groups)), strict=True)
    return union_all([*valid_dfs, invalid_df]).selectExpr(
        "measure_name",
        *(f"{name} AS {alias}" for name, alias in group_aliases),
        "nvl2(problem, 'invalid', 'ok') AS status",
        "measure_value",
        "problem",
    )


def _unpivot_measures(
    model: SemanticModel, groups: Groups, names: Sequence[str]
) -> DataFrame:
    def build_measure_struct(name: str) -> Column:
        tables = {base.table for base in model.definition.base_measures(name).values()}
        return struct(
            lit(name).alias("measure_name"),
            col(working_name(name)).cast("double").alias("measure_value"),
            coalesce(*map(reach_of, tables)).alias("is_reached"),
        )

    wide_df = measure_values(model, groups, names)
    long_df = wide_df.select(*groups, inline(array(*map(build_measure_struct, names))))
    return long_df.where("is_reached").drop("is_reached")


def _select_with_status(df: DataFrame, status: str) -> DataFrame:
    return df.select(*_OUTPUT_COLUMNS, lit(status).alias("status"))
