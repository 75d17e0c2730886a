"""Evaluate measures grouped by columns of related tables."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, lit, struct

from tenantlens.functions.expressions import quoted
from tenantlens.operators.joins import lookup
from tenantlens.operators.ordering import top_n_with_rank
from tenantlens.operators.rowsets import union_all
from tenantlens.scratch import materialize
from tenantlens.semantic.definition import (
    Aggregate,
    Measure,
    ModelColumn,
    ModelError,
    Relationship,
    replace_references,
    working_name,
)
from tenantlens.semantic.model import SemanticModel

# Aggregates that support two-phase evaluation: (partial aggregates, final SQL template).
_TWO_PHASE_AGGREGATES = {
    "sum": (["sum"], "sum({0})"),
    "count": (["count"], "sum({0})"),
    "min": (["min"], "min({0})"),
    "max": (["max"], "max({0})"),
    "avg": (["sum", "count"], "try_divide(sum({0}), sum({1}))"),
    "count_distinct": ([], "count(DISTINCT {column})"),
}

# Group-by columns, keyed by the internal alias used until the output columns are named.
Groups = Mapping[str, ModelColumn]


def summarize(
    model: SemanticModel,
    group_by: Sequence[str],
    measures: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Evaluate `measures` for each combination of the `group_by` columns.

    `measures` is a list of measure names, which become snake-case columns, or a mapping from output
    column to measure name. Each measure is aggregated over its own table, which avoids join fan-out
    between tables of different grain. Rows with a null or unmatched join key fall into a null
    group. Groups whose measures are all null are dropped.
    """
    if not measures:
        return distinct_values(model, group_by)
    if not isinstance(measures, Mapping):
        measures = {column_name(name): name for name in measures}
    fact_tables = {
        base.table
        for base in model.definition.base_measures(*measures.values()).values()
    }
    group_tables = [ModelColumn.parse(ref).table for ref in group_by]
    join_paths = [
        model.definition.route(source, target)
        for source in fact_tables
        for target in group_tables
    ]
    model.tables(
        [
            *fact_tables,
            *(relationship.one.table for path in join_paths for relationship in path),
        ]
    )

    groups = resolve_group_columns(model, group_by)
    df = measure_values(model, groups, measures.values())
    measure_columns = [working_name(name) for name in measures.values()]
    if groups:
        df = df.where(
            " OR ".join(f"{column} IS NOT NULL" for column in measure_columns)
        )
    return df.select(*groups, *measure_columns).toDF(*group_labels(groups), *measures)


def measure_values(
    model: SemanticModel, groups: Groups, names: Collection[str]
) -> DataFrame:
    """Return the group-by columns and each named measure, aliased to its `working_name`.

    The column `reach_of(table)` is true for groups that have rows in that fact table. Measures on
    the same table share a scan, unless they depend on other measures being evaluated first.
    """
    base_measures = model.definition.base_measures(*names)
    batches = defaultdict(dict)
    for name, measure in base_measures.items():
        batches[measure.table, type(measure), getattr(measure, "cites", ())][
            name
        ] = measure
    batch_dfs = []
    for (table, measure_type, _), batch in batches.items():
        aggregate = (
            _aggregate_measures if measure_type is Measure else _aggregate_expressions
        )
        values = aggregate(model, table, groups, batch).toDF(
            *groups, *map(working_name, batch)
        )
        batch_dfs.append(values.withColumn(reach_of(table), lit(True)))
    df = union_all(batch_dfs)
    if len(batches) > 1:
        values = [name for name in df.columns if name not in groups]
        df = df.groupBy(*groups).agg(*[F.max(name).alias(name) for name in values])
    for name in model.definition.in_order(names):
        if name not in base_measures:
            formula = replace_references(
                model.definition.measures[name].formula, working_name
            )
            df = df.withColumn(working_name(name), expr(formula))
    return df


def reach_of(table: str) -> str:
    """Return the name of the `measure_values` column that flags groups with rows in `table`."""
    return working_name(table, "rows", "reach")


def resolve_group_columns(model: SemanticModel, group_by: Sequence[str]) -> Groups:
    """Resolve group-by column references and assign each an internal alias."""
    return {f"_group{index}": model.column(ref) for index, ref in enumerate(group_by)}


def group_labels(groups: Groups) -> list[str]:
    """Return output names for group-by columns, prefixing duplicates with their table name."""
    names = [column.name for column in groups.values()]
    return [
        (
            column.name
            if names.count(column.name) == 1
            else f"{column.table}_{column.name}"
        )
        for column in groups.values()
    ]


def distinct_values(model: SemanticModel, group_by: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations of columns from a single table.

    Columns from multiple tables are rejected, since there is no measure to relate their rows.
    """
    columns = [model.column(ref) for ref in group_by]
    if len({column.table for column in columns}) != 1:
        raise ModelError("Without a measure, name columns of exactly one table.")
    names = [column.name for column in columns]
    return (
        model.covering(columns[0].table, names).select(*map(quoted, names)).distinct()
    )


def top_rows(
    model: SemanticModel,
    key: str,
    detail_columns: Sequence[str],
    measures: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return a table's top `limit` rows by the first measure, breaking ties by ascending key.

    `key` must be unique in its table. That table's `detail_columns` are joined to the top rows
    only, instead of being carried through the aggregation.
    """
    key_column = model.column(key)
    measure_columns = [column_name(name) for name in measures]
    totals_df = summarize(model, [key], measures).where(
        isnotnull(quoted(key_column.name))
    )
    top_df = top_n_with_rank(
        totals_df, limit, [desc(measure_columns[0]), quoted(key_column.name)], "place"
    )
    details_df = model.table(key_column.table).select(
        *map(quoted, [key_column.name, *detail_columns])
    )
    return top_df.join(details_df, key_column.name).select(
        "place", *map(quoted, details_df.columns), *measure_columns
    )


def column_name(measure_name: str) -> str:
    """Return a measure's output column name, e.g. `order_count` for `Order Count`."""
    return re.sub(r"\W+", "_", measure_name.strip()).lower()


def _aggregate_measures(
    model: SemanticModel, table: str, groups: Groups, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate one table's measures by the group-by columns.

    Dimensions without measures are joined first. Rows are pre-aggregated as far as possible
    before the last and largest join, which also reduces skew from hot keys.
    """
    local_columns, joins = _split_groups_by_relationship(model, table, groups)
    inputs = {
        f"_input{index}": measure for index, measure in enumerate(measures.values())
    }
    keys = {
        **local_columns,
        **{
            join_key: relationship.many.name
            for join_key, (relationship, _) in joins.items()
        },
    }
    select_exprs = [
        *map(quoted, keys.values()),
        *[measure.of for measure in inputs.values()],
    ]
    df = model.covering(table, model.mentioned(table, select_exprs))
    df = df.selectExpr(*select_exprs).toDF(*keys, *inputs)

    if joins and all(
        measure.aggregate in _TWO_PHASE_AGGREGATES for measure in inputs.values()
    ):
        fact_tables = {
            m.table
            for m in model.definition.measures.values()
            if isinstance(m, Measure)
        }
        join_key = max(joins, key=lambda name: joins[name][0].one.table in fact_tables)
        relationship, dimension_groups = joins.pop(join_key)
        partial_exprs, final_exprs = _two_phase_aggregate_sql(inputs)
        distinct_columns = [
            name for name, m in inputs.items() if m.aggregate == "count_distinct"
        ]
        extra_keys = [
            *(name for name in groups if name not in dimension_groups),
            *distinct_columns,
        ]
        df = _join_dimensions(model, df, joins).groupBy(join_key, *extra_keys)
        df = df.agg(count("*"), *map(expr, partial_exprs))
        dimension_df = _build_dimension(model, relationship, dimension_groups, join_key)
        if all(
            _counts_distinct_join_keys(model, measure, relationship)
            for measure in inputs.values()
        ):
            # With both sides deduplicated, a key occurs once per group, so a plain count is enough.
            # Unlike `distinct`, `groupBy` supports map columns.
            dimension_df = dimension_df.groupBy(join_key, *dimension_groups).agg({})
            final_exprs = [f"count({name})" for name in inputs]
        # With one row per join key, the join cannot be skewed and may reuse the groupBy shuffle.
        join = lookup if extra_keys else DataFrame.join
        df = join(df, dimension_df, [join_key], "left")
    else:
        final_exprs = [
            _single_phase_aggregate_sql(measure, name)
            for name, measure in inputs.items()
        ]
        df = _join_dimensions(model, df, joins)
    return df.groupBy(*groups).agg(*map(expr, final_exprs))


def _aggregate_expressions(
    model: SemanticModel, table: str, groups: Groups, measures: Mapping[str, Aggregate]
) -> DataFrame:
    """Evaluate arbitrary aggregates on one table. They are opaque, so all joins run first."""
    expressions = [measure.expression for measure in measures.values()]
    related_columns = {
        name: column
        for measure in measures.values()
        for name, column in measure.related.items()
    }
    local_columns, joins = _split_groups_by_relationship(
        model, table, {**groups, **related_columns}
    )
    keys = {
        **local_columns,
        **{
            join_key: relationship.many.name
            for join_key, (relationship, _) in joins.items()
        },
    }
    df = model.covering(table, [*keys.values(), *model.mentioned(table, expressions)])
    df = df.withColumns({alias: col(quoted(name)) for alias, name in keys.items()})
    df = _join_dimensions(model, df, joins)
    dependencies = sorted(
        {name for measure in measures.values() for name in measure.cites}
    )
    dependency_columns = [working_name(name) for name in dependencies]
    if dependencies:
        # A struct key makes the join null-safe. Materializing limits plan growth in measure chains.
        group_key = struct(lit(0), *groups).alias("_groups")
        dependencies_df = materialize(
            measure_values(model, groups, dependencies).select(
                group_key, *dependency_columns
            )
        )
        df = lookup(df.select("*", group_key), dependencies_df, ["_groups"])
    return (
        df.groupBy(*groups, *dependency_columns)
        .agg(*map(expr, expressions))
        .drop(*dependency_columns)
    )


def _split_groups_by_relationship(
    model: SemanticModel, table: str, groups: Groups
) -> tuple[dict[str, str], dict[str, tuple[Relationship, Groups]]]:
    """Split group-by columns into local columns and those joined through each relationship."""
    local_columns = {}
    groups_by_relationship = defaultdict(dict)
    for name, column in groups.items():
        if join_path := model.definition.route(table, column.table):
            groups_by_relationship[join_path[0]][name] = column
        else:
            local_columns[name] = column.name
    return local_columns, {
        f"_key{index}": join
        for index, join in enumerate(groups_by_relationship.items())
    }


def _build_dimension(
    model: SemanticModel, relationship: Relationship, groups: Groups, join_key: str
) -> DataFrame:
    """Build a denormalized dimension with its key, aliased to `join_key`, and its group-by columns.

    The small outer dimensions are joined first, so the many side needs one join per relationship.
    """
    local_columns, joins = _split_groups_by_relationship(
        model, relationship.one.table, groups
    )
    foreign_keys = {
        name: next_relationship.many.name
        for name, (next_relationship, _) in joins.items()
    }
    columns = {"_one": relationship.one.name, **local_columns, **foreign_keys}
    df = model.covering(relationship.one.table, columns.values()).select(
        *map(quoted, columns.values())
    )
    return _join_dimensions(model, df.toDF(*columns), joins).selectExpr(
        f"_one AS {join_key}", *groups
    )


def _join_dimensions(
    model: SemanticModel,
    df: DataFrame,
    joins: Mapping[str, tuple[Relationship, Groups]],
) -> DataFrame:
    """Join each dimension's group-by columns to `df` on the corresponding join key."""
    for join_key, (relationship, dimension_groups) in joins.items():
        df = lookup(
            df,
            _build_dimension(model, relationship, dimension_groups, join_key),
            [join_key],
        )
    return df


def _counts_distinct_join_keys(
    model: SemanticModel, measure: Measure, relationship: Relationship
) -> bool:
    """Return whether a measure counts distinct join keys that have the same type on both sides.

    If the types differ, distinct keys on the one side, such as '1' and '01', may match the same row.
    """
    if measure.aggregate != "count_distinct":
        return False
    column = quoted(measure.of) if measure.of.isidentifier() else measure.of
    many_side_type, one_side_type = (
        model.covering(side.table, [side.name])
        .select(quoted(side.name))
        .schema[0]
        .dataType
        for side in (relationship.many, relationship.one)
    )
    return column == quoted(relationship.many.name) and many_side_type == one_side_type


def _single_phase_aggregate_sql(measure: Measure, column: str) -> str:
    if measure.aggregate == "count_distinct":
        return f"count(DISTINCT {column})"
    return f"{measure.aggregate}({column})"


def _two_phase_aggregate_sql(
    inputs: Mapping[str, Measure],
) -> tuple[list[str], list[str]]:
    partial_exprs, final_exprs = [], []
    for column, measure in inputs.items():
        partial_funcs, final_template = _TWO_PHASE_AGGREGATES[measure.aggregate]
        partial_exprs += [
            f"{func}({column}) AS {column}_{func}" for func in partial_funcs
        ]
        final_exprs.append(
            final_template.format(
                *[f"{column}_{func}" for func in partial_funcs], column=column
            )
        )
    return partial_exprs, final_exprs
