"""Semantic model definitions: tables, relationships, measures, perspectives and partitions."""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from graphlib import CycleError, TopologicalSorter
from itertools import islice
from typing import NamedTuple

from tenantlens.operators.rowsets import SQL_QUOTED_OR_COMMENT_PATTERN

# Brackets right after a value are a subscript, not a reference. In names, `]` is escaped as `]]`.
_NAME_PATTERN = r"(?:[^\]]|\]\])+"
_REFERENCE_PATTERN = re.compile(
    rf"""(?:'(?P<quoted>(?:[^']|'')+)' | \b(?P<bare>\w+)) \[(?P<column>(?!\[){_NAME_PATTERN})\]
    | (?<![\w)\]`'"]) \[(?P<measure>{_NAME_PATTERN})\] | {SQL_QUOTED_OR_COMMENT_PATTERN}""",
    re.VERBOSE | re.DOTALL,
)
_QUALIFIED_NAME_PATTERN = re.compile(
    r"(?:'(?P<quoted>.+?)'|(?P<bare>[^'\[]+))\[(?P<column>.+)\]", re.S
)


class ModelError(ValueError):
    """A query references an unknown model object, or its join path is missing or ambiguous."""


class ModelColumn(NamedTuple):
    """A table-qualified column reference."""

    table: str
    name: str

    @classmethod
    def parse(cls, text: str) -> "ModelColumn":
        """Parse `'Table'[Column]` or `Table[Column]`."""
        match = _QUALIFIED_NAME_PATTERN.fullmatch(text)
        if not match:
            raise ModelError(
                f"{text!r} is not of the form 'Table'[Column] or Table[Column]."
            )
        return cls(match["quoted"] or match["bare"], match["column"])


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from the foreign key `many` to the unique key `one`."""

    name: str
    many: ModelColumn
    one: ModelColumn
    active: bool = True


@dataclass(frozen=True)
class Measure:
    """A Spark `aggregate` function applied to a SQL expression, `of`, over one table's rows."""

    table: str
    aggregate: str
    of: str


@dataclass(frozen=True)
class Aggregate:
    """An arbitrary Spark SQL aggregate `expression` over one table's rows.

    Besides the table's own columns, it may reference `related` columns by their aliases in that
    mapping. It may also reference the measures in `cites` by their `working_name`; each resolves
    to the measure's value for the row's group.
    """

    table: str
    expression: str
    related: Mapping[str, ModelColumn] = field(default_factory=dict)
    cites: tuple[str, ...] = ()


@dataclass(frozen=True)
class DerivedMeasure:
    """A SQL expression over other measures, referenced as `[Name]`."""

    formula: str


AnyMeasure = Measure | Aggregate | DerivedMeasure


@dataclass(frozen=True)
class ModelDefinition:
    """The metadata that defines a semantic model.

    `partitions` maps each table to the SQL expression for a row's partition name.
    `control_totals` maps each table to the column that is summed to validate a refresh.
    """

    tables: Sequence[str]
    relationships: Sequence[Relationship] = ()
    measures: Mapping[str, AnyMeasure] = field(default_factory=dict)
    perspectives: Mapping[str, Sequence[str]] = field(default_factory=dict)
    partitions: Mapping[str, str] = field(default_factory=dict)
    control_totals: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "ModelDefinition":
        """Parse a JSON model definition. See `sales_model.json` for an example."""
        config = json.loads(text)
        config["relationships"] = [
            Relationship(
                rel["name"],
                ModelColumn.parse(rel["from"]),
                ModelColumn.parse(rel["to"]),
                rel.get("active", True),
            )
            for rel in config.get("relationships", [])
        ]
        config["measures"] = {
            name: _parse_measure(fields)
            for name, fields in config.get("measures", {}).items()
        }
        return cls(**config)

    def activating(self, names: Iterable[str]) -> "ModelDefinition":
        """Return a copy with the named relationships activated.

        Other relationships to the same target tables are deactivated.
        """
        names = set(names)
        if unknown := names - {rel.name for rel in self.relationships}:
            raise ModelError(f"Unknown relationships: {sorted(unknown)}.")
        target_tables = {
            rel.one.table for rel in self.relationships if rel.name in names
        }
        updated_relationships = [
            (
                replace(rel, active=rel.name in names)
                if rel.one.table in target_tables
                else rel
            )
            for rel in self.relationships
        ]
        return replace(self, relationships=updated_relationships)

    def route(self, source: str, target: str) -> list[Relationship]:
        """Return the unique join path of active relationships from table `source` to `target`."""
        if target not in self.tables:
            raise ModelError(f"Unknown table {target!r}.")
        join_paths = list(islice(self._routes(source, target, {source}), 2))
        if len(join_paths) != 1:
            reason = "More than one route leads" if join_paths else "No route leads"
            raise ModelError(f"{reason} from table {source!r} to table {target!r}.")
        return join_paths[0]

    def in_order(
        self, names: Iterable[str], through_aggregates: bool = False
    ) -> list[str]:
        """Return the named measures and their formulas' dependencies in topological order."""
        dependencies, pending = {}, list(names)
        while pending:
            if (name := pending.pop(0)) in dependencies:
                continue
            if name not in self.measures:
                raise ModelError(f"Unknown measure {name!r}.")
            measure, dependencies[name] = self.measures[name], ()
            if isinstance(measure, DerivedMeasure):
                dependencies[name] = find_measure_references(measure.formula)
            elif through_aggregates and isinstance(measure, Aggregate):
                dependencies[name] = measure.cites
            pending += dependencies[name]
        try:
            return list(TopologicalSorter(dependencies).static_order())
        except CycleError as error:
            name = error.args[1][0]
            raise ModelError(
                f"Measure {name!r} is defined in terms of itself."
            ) from None

    def base_measures(self, *names: str) -> dict[str, Measure | Aggregate]:
        """Resolve the named measures to their underlying aggregates, keyed by name."""
        measures = {name: self.measures[name] for name in self.in_order(names)}
        return {
            name: m for name, m in measures.items() if not isinstance(m, DerivedMeasure)
        }

    def tables_behind(self, name: str) -> set[str]:
        """Return the source tables of a measure, including those of transitive dependencies."""
        measure_names = self.in_order([name], through_aggregates=True)
        return {
            measure.table for measure in self.base_measures(*measure_names).values()
        }

    def _routes(
        self, source: str, target: str, visited: set[str]
    ) -> Iterator[list[Relationship]]:
        if source == target:
            yield []
            return
        for rel in self.relationships:
            next_table = rel.one.table
            if rel.active and rel.many.table == source and next_table not in visited:
                for subpath in self._routes(next_table, target, visited | {next_table}):
                    yield [rel, *subpath]


def replace_references(
    expression: str,
    measure_to_sql: Callable[[str], str],
    column_to_sql: Callable[[ModelColumn], str | None] = lambda _: None,
) -> str:
    """Replace each `[Measure]` and `Table[Column]` reference with SQL.

    A column reference is left unchanged if `column_to_sql` returns None.
    """

    def replace_match(match: re.Match) -> str:
        if match["measure"]:
            return measure_to_sql(match["measure"].replace("]]", "]"))
        if match["column"]:
            table = match["bare"] or match["quoted"].replace("''", "'")
            return (
                column_to_sql(ModelColumn(table, match["column"].replace("]]", "]")))
                or match[0]
            )
        return match[0]

    return _REFERENCE_PATTERN.sub(replace_match, expression)


def find_measure_references(expression: str) -> list[str]:
    """Return the distinct measure names referenced in an expression."""
    names = (match["measure"] for match in _REFERENCE_PATTERN.finditer(expression))
    return list(dict.fromkeys(name.replace("]]", "]") for name in names if name))


def working_name(*names: str) -> str:
    """Hash `names` into a column alias that stays unique despite Spark's case insensitivity."""
    return "_" + hashlib.sha256(json.dumps(names).encode()).hexdigest()[:16]


def _parse_measure(fields: Mapping[str, str]) -> AnyMeasure:
    if "formula" in fields:
        return DerivedMeasure(**fields)
    return Aggregate(**fields) if "expression" in fields else Measure(**fields)
