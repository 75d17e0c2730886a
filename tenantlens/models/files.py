"""Extract properties and measures from model definition files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    try_variant_get,
)

from tenantlens.functions.encoding import decode_payload
from tenantlens.functions.expressions import size_or_zero, flat_map, let
from tenantlens.functions.json_text import (
    flag,
    integer,
    members,
    number,
    string,
    with_parsed_json,
)
from tenantlens.sources.definitions import MODEL_FILE, get_latest_fetches

DEFAULT_PROPERTIES = (
    "Model.DefaultMode",
    "Model.DirectLakeBehavior",
    "CompatibilityLevel",
)

_PROPERTIES_SCHEMA = """struct<
    compatibilityLevel: variant,
    model: struct<
        defaultMode: string,
        directLakeBehavior: string,
        relationships: array<struct<>>,
        tables: array<struct<columns: array<struct<>>, measures: array<struct<>>>>>>"""

_MEASURES_SCHEMA = """struct<model: struct<tables: array<struct<
    name: string, measures: array<struct<name: string, expression: variant>>>>>>"""


def properties(models: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each model's settings and object counts, or nulls if it has no readable file."""
    tables = "file.model.tables"
    file_properties = _parse_model_files(definitions, _PROPERTIES_SCHEMA).select(
        "model_id",
        integer("file.compatibilityLevel").alias("compatibility_level"),
        col("file.model.defaultMode").alias("default_mode"),
        col("file.model.directLakeBehavior").alias("direct_lake_behavior"),
        size_or_zero(tables).alias("table_count"),
        size_or_zero("file.model.relationships").alias("relationship_count"),
        size_or_zero(flat_map(tables, lambda table: table["columns"])).alias(
            "column_count"
        ),
        size_or_zero(flat_map(tables, lambda table: table["measures"])).alias(
            "measure_count"
        ),
    )
    model_info = models.selectExpr(
        "item_id AS model_id", "workspace_id", "display_name AS model_name"
    )
    return model_info.join(file_properties, "model_id", "left")


def extract_properties(definitions: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Extract scalar properties from each model's latest file as (model_id, name, value).

    Each path is dot-separated and starts at the root, such as Model.DefaultMode. The first letter
    of each segment is lowercased to match the JSON keys.
    """

    def build_entry(path: str) -> Column:
        node = col("file")
        for segment in path.split("."):
            node = try_element_at(members(node), lit(segment[:1].lower() + segment[1:]))
        return struct(lit(path), let(node, _scalar_to_string))

    entries = array(*map(build_entry, dict.fromkeys(paths)))
    return (
        _parse_model_files(definitions, "variant")
        .select(
            "model_id",
            inline(entries.cast("array<struct<name: string, value: string>>")),
        )
        .where("value IS NOT NULL")
    )


def extract_measures(definitions: DataFrame) -> DataFrame:
    """Extract measures from each model's latest file, joining expressions stored as line arrays."""
    lines = try_variant_get("expression", "$", "array<variant>")
    expression = coalesce(
        string("expression"), array_join(transform(lines, string), "\n")
    )
    return (
        _parse_model_files(definitions, _MEASURES_SCHEMA)
        .selectExpr("model_id", "inline(file.model.tables) AS (table_name, measures)")
        .selectExpr(
            "model_id", "table_name", "inline(measures) AS (measure_name, expression)"
        )
        .select(
            "model_id",
            "table_name",
            "measure_name",
            expression.alias("measure_expression"),
        )
    )


def _scalar_to_string(value: Column) -> Column:
    return coalesce(string(value), number(value, "string"), flag(value).cast("string"))


def _parse_model_files(definitions: DataFrame, schema: str) -> DataFrame:
    fetches = get_latest_fetches(definitions, MODEL_FILE)
    parsed = with_parsed_json(fetches, "file", decode_payload("payload"), schema)
    return parsed.where("file IS NOT NULL").selectExpr("item_id AS model_id", "file")
