"""General-purpose building blocks for column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    create_map,
    expr,
    flatten,
    from_json,
    get,
    lit,
    transform,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column. Columns are returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a large nested literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating `value` only once per row."""
    return get(transform(F.array(value), func), 0)


def size_or_zero(array: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(array), lit(0))


def or_empty(array: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(array, F.array())


def or_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(amount, lit(0))


def or_false(condition: ColumnOrName) -> Column:
    """Replace null with false."""
    return coalesce(as_column(condition), lit(False))


def flat_map(array: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each element and flatten the results. Null arrays are treated as empty."""
    return flatten(transform(or_empty(array), lambda element: or_empty(func(element))))


def find_first(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching `predicate`, or null if there is none."""
    return get(F.filter(array, predicate), 0)


def first_matching_label(
    rules: Mapping[str, ColumnOrName], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise` if none matches."""
    matches = [when(as_column(condition), label) for label, condition in rules.items()]
    return coalesce(*matches, lit(otherwise))


def decode_codes(code: ColumnOrName, labels: Mapping[int | str, str]) -> Column:
    """Map codes to their labels. Null and unknown codes map to null."""
    lookup = create_map(*[lit(part) for pair in labels.items() for part in pair])
    return try_element_at(lookup, as_column(code))
