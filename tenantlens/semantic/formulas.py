"""Compile stored measure expressions into measures that Spark can evaluate.

An expression is Spark SQL over the rows of its table and may use any aggregate function. It may
reference other measures as `[Name]`, and columns of related tables as `'Table'[Column]` or
`Table[Column]`. Only these references are parsed here. Spark's analyzer checks that the rest is
valid and whether it is an aggregate, without reading any data.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType, StructField

from tenantlens.errors import SPARK_ERRORS, get_root_cause, unlogged_query_errors
from tenantlens.functions.expressions import quoted
from tenantlens.semantic.definition import (
    Aggregate,
    AnyMeasure,
    DerivedMeasure,
    ModelColumn,
    ModelError,
    find_measure_references,
    replace_references,
    working_name,
)
from tenantlens.semantic.model import SemanticModel

# Longer referenced expressions are evaluated separately, since inlining could double the
# expression size at every nesting level.
_MAX_INLINE_CHARS = 1000


class StoredMeasure(NamedTuple):
    """A row in a model's measure registry."""

    name: str
    table: str
    expression: str


class CompiledMeasures(NamedTuple):
    """Valid `measures` with their result `types`, and errors (`problems`) for invalid ones."""

    measures: dict[str, AnyMeasure]
    types: dict[str, DataType]
    problems: dict[str, str]


def compile_measures(
    model: SemanticModel, stored_measures: Iterable[StoredMeasure], names: Sequence[str]
) -> CompiledMeasures:
    """Compile the named measures and their dependencies in topological order.

    A measure is invalid if it is undefined, has conflicting definitions, is part of a dependency
    cycle, is rejected by Spark, or references an invalid measure.
    """
    definitions = defaultdict(set)
    for measure in stored_measures:
        definitions[measure.name].add(measure)
    result = CompiledMeasures({}, {}, {})
    dependencies = {}
    pending = list(names)
    while pending:
        if (name := pending.pop()) in dependencies or name in result.problems:
            continue
        if len(definitions[name]) > 1:
            result.problems[name] = "The registry defines it in more than one way."
        elif not any(measure.expression for measure in definitions[name]):
            result.problems[name] = "The registry has no expression for it."
        else:
            dependencies[name] = find_measure_references(
                min(definitions[name]).expression
            )
            pending += dependencies[name]

    while True:
        try:
            compile_order = list(TopologicalSorter(dependencies).static_order())
            break
        except CycleError as error:
            for name in set(error.args[1]):
                result.problems[name] = "It is defined in terms of itself."
                del dependencies[name]

    for name in filter(dependencies.__contains__, compile_order):
        try:
            if invalid_deps := [
                dep for dep in dependencies[name] if dep in result.problems
            ]:
                raise ModelError(
                    f"It cites [{invalid_deps[0]}], which cannot be evaluated."
                )
            with unlogged_query_errors():
                resolved = _resolve_measure(model, min(definitions[name]), result)
            result.measures[name], result.types[name] = resolved
        except (ModelError, *SPARK_ERRORS) as error:
            result.problems[name] = get_root_cause(error) + "."
    return result


def _resolve_measure(
    model: SemanticModel, stored_measure: StoredMeasure, compiled: CompiledMeasures
) -> tuple[AnyMeasure, DataType]:
    """Return the cheapest form of a measure that Spark accepts, with its result type.

    A formula over other measures needs no table scan. An aggregate that references measures on
    the same table inlines them to share one scan. Otherwise, the referenced measures are computed
    first and joined back to the table.
    """
    table_fields = list(model.table(stored_measure.table).schema)
    related = {}
    dependencies = tuple(find_measure_references(stored_measure.expression))
    dep_fields = [
        StructField(working_name(name), compiled.types[name]) for name in dependencies
    ]

    def column_to_sql(column: ModelColumn) -> str | None:
        if column.table not in model.definition.tables:
            return None
        model.require(column)
        if not model.definition.route(stored_measure.table, column.table):
            return quoted(column.name)
        related[working_name(*column)] = column
        return working_name(*column)

    sql = replace_references(stored_measure.expression, working_name, column_to_sql)
    if dependencies and not related:
        with suppress(*SPARK_ERRORS):
            # Also select an ungrouped column so that an aggregate expression fails analysis.
            formula_df = _create_empty_df(model, dep_fields).selectExpr(
                dep_fields[0].name, _wrap_scalar_expression(sql), sql
            )
            return (
                DerivedMeasure(_wrap_scalar_expression(stored_measure.expression)),
                formula_df.schema[1].dataType,
            )

    def analyze_aggregate(measure: Aggregate) -> tuple[Aggregate, DataType]:
        related_fields = [
            StructField(name, model.table(column.table).schema[column.name].dataType)
            for name, column in measure.related.items()
        ]
        empty_df = _create_empty_df(
            model, [*table_fields, *related_fields, *dep_fields]
        )
        wrapped_sql = _wrap_scalar_expression(measure.expression)
        grouped = empty_df.groupBy(*map(working_name, measure.cites))
        result_df = grouped.agg(expr(measure.expression), expr(wrapped_sql))
        return replace(measure, expression=wrapped_sql), result_df.schema[-1].dataType

    if dependencies and (
        inlinable := _get_inlinable_measures(
            stored_measure, dependencies, compiled.measures
        )
    ):
        inlined_sql = replace_references(
            stored_measure.expression,
            lambda name: inlinable[name].expression,
            column_to_sql,
        )
        all_related = related | {
            k: v for dep in inlinable.values() for k, v in dep.related.items()
        }
        with suppress(*SPARK_ERRORS):
            return analyze_aggregate(
                Aggregate(stored_measure.table, inlined_sql, all_related)
            )
    return analyze_aggregate(
        Aggregate(stored_measure.table, sql, related, dependencies)
    )


def _get_inlinable_measures(
    stored_measure: StoredMeasure,
    dependencies: Sequence[str],
    measures: Mapping[str, AnyMeasure],
) -> dict[str, Aggregate] | None:
    """Return the referenced measures if all of them can be inlined, otherwise None."""
    referenced = {name: measures[name] for name in dependencies}
    can_inline = all(
        isinstance(dep, Aggregate)
        and (dep.table, dep.cites) == (stored_measure.table, ())
        and len(dep.expression) <= _MAX_INLINE_CHARS
        for dep in referenced.values()
    )
    return referenced if can_inline else None


def _create_empty_df(model: SemanticModel, fields: Sequence[StructField]) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return model.spark.range(0).select(*null_columns)


def _wrap_scalar_expression(expression: str) -> str:
    """Wrap an expression so it embeds in any SQL and cannot produce multiple rows or columns."""
    return f"coalesce(({expression}\n), NULL)"
