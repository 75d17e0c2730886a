"""Strict JSON parsing and serialization.

A `schema` is a Spark type in DDL notation that lists the fields a job needs from a document.
Parsing follows three rules at every nesting level:

* the text must be exactly one JSON value of the schema's type, or the result is null;
* JSON nulls and values of the wrong type are treated as missing and do not affect other fields;
* duplicate keys in an object resolve to the last value.

Declare text as `string`. Declare numbers and booleans as `variant` and extract them with
`number`, `integer` or `flag`, because Spark's own casts would coerce "5" to 5 and 1 to true.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exists,
    explode,
    greatest,
    length,
    lit,
    named_struct,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    split,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tenantlens.functions.expressions import ColumnOrName, first_matching_label, let

# Spark's JSON parser treats input that exceeds these limits the same as malformed JSON.
MAX_STRING_LENGTH = 20_000_000
MAX_KEY_LENGTH = 50_000
MAX_DIGITS = 1000
MAX_DEPTH = 999

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_END_SENTINEL = "end-of-text-7c1e9b52"
_STRING_LEAF = re.compile(r"(:\s*|array<)string\b")


def parse_json_document(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON text using `schema`, returning null if parsing fails.

    Intended for JSON strings nested in a document already parsed by `with_parsed_json`.
    """
    # Spark ignores anything after the first value. Wrap the text in an array ending in a
    # sentinel, so trailing content either fails the parse or shifts the sentinel's index.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    # Any JSON value casts to a string, but only JSON strings cast to binary.
    strict_schema = _STRING_LEAF.sub(r"\1binary", schema)
    return let(
        wrapped,
        lambda values: when(
            try_variant_get(values, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(values, "$[0]", strict_schema).cast(schema),
        ),
    )


def with_parsed_json(
    df: DataFrame, name: str, text: ColumnOrName, schema: str
) -> DataFrame:
    """Add column `name` containing `text` parsed using `schema`, or null where parsing fails.

    The column is produced by a generator, so the optimizer cannot inline the parse into downstream
    filters. As a side effect, this configures the session to allow duplicate keys in JSON objects,
    which Spark supports only as a session setting.

    Text that exceeds the parser's limits also yields null. Use `exceeded_limit` to distinguish it
    from malformed JSON.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(name, explode(array(parse_json_document(text, schema))))


def exceeded_limit(text: ColumnOrName) -> Column:
    """Return the parser limit that unparseable text exceeds, or null if it is simply malformed.

    The result is 'too_large', 'too_deep', 'long_key' or 'long_number'; such text may still be valid
    JSON. Use only on text that failed to parse, since this check is more expensive than parsing.
    """

    def update_depths(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    def is_long_key(token: Column) -> Column:
        return (length(token) > MAX_KEY_LENGTH + len('"":')) & token.endswith(":")

    strings = regexp_extract_all(text, lit(rf"{_STRING}\s*:?"), 0)
    without_strings = regexp_replace(text, _STRING, " ")
    brackets = split(regexp_replace(without_strings, r"[^\[\]{}]+", ""), "")
    return first_matching_label(
        {
            "too_large": octet_length(text) > MAX_STRING_LENGTH,
            "too_deep": aggregate(brackets, lit([0, 0]), update_depths)[1] > MAX_DEPTH,
            "long_key": exists(strings, is_long_key),
            "long_number": without_strings.rlike(
                rf"(?<![\d.])[\d.]{{{MAX_DIGITS + 1}}}"
            ),
        }
    )


def string(value: ColumnOrName) -> Column:
    """Extract a string from a variant, or null if it is not a JSON string."""
    return try_variant_get(value, "$", "binary").cast("string")


def number(value: ColumnOrName, data_type: str = "double") -> Column:
    """Cast a variant to `data_type`, returning null unless it is a JSON number within range."""
    is_number = substring(schema_of_variant(value), 1, 7).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return when(is_number, try_variant_get(value, "$", data_type))


def integer(value: ColumnOrName) -> Column:
    """Extract an integer from a numeric variant, truncating any fractional part."""
    return number(value, "int")


def flag(value: ColumnOrName) -> Column:
    """Extract a boolean from a variant, or null if it is not a JSON boolean."""
    return when(
        schema_of_variant(value) == "BOOLEAN", try_variant_get(value, "$", "boolean")
    )


def members(value: ColumnOrName) -> Column:
    """Extract a variant's members as a map of variants, or null if it is not a JSON object."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_object(**fields: Column | str | int) -> Column:
    """Build a struct to serialize as a JSON object. Non-Column values become literals."""
    return named_struct(*[lit(part) for field in fields.items() for part in field])


def serialize_json(value: Column, keep_nulls: bool = True) -> Column:
    """Serialize a struct or array to JSON. `keep_nulls` overrides the session's null handling."""
    return to_json(value, {"ignoreNullFields": str(not keep_nulls).lower()})
