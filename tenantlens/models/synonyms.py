"""Extract per-culture synonyms for a model's tables, columns, measures and hierarchies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnotnull,
    lower,
    max_by,
    regexp_replace,
    translate,
    when,
)

from tenantlens.functions.expressions import decode_codes, let, or_zero
from tenantlens.functions.json_text import number, string, with_parsed_json
from tenantlens.operators.joins import lookup
from tenantlens.operators.latest import latest_per_key
from tenantlens.operators.rowsets import union_all
from tenantlens.sources.catalog import listing

_CULTURE_SCHEMA = "struct<Language: string, Entities: map<string, struct<>>>"
_ENTITY_SCHEMA = """struct<
    Definition: struct<Binding: struct<ConceptualEntity: string, ConceptualProperty: string>>,
    Terms: array<map<string, struct<
        Type: variant, State: variant, Weight: variant, LastModified: variant>>>>"""
_ISO_BASIC_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

_ENTITY_KEY = ("entity_key", "model_id", "culture_place")
_OBJECT_KEY = ["model_id", "table_name", "object_name"]


def merge_terms(catalogs: DataFrame) -> DataFrame:
    """Return one row per entity and lowercased term, with the last value set for each property.

    An explicit null overwrites an earlier value; an omitted property does not.
    `is_table` flags entities that are bound to a whole table.
    """

    def get_last_value(name: str, value: Column) -> Column:
        return max_by(value, when(isnotnull(f"properties.{name}"), col("place")))

    weight = get_last_value("Weight", number("properties.Weight", "decimal(18,2)"))
    return (
        _term_occurrences(_extract_entities(catalogs))
        .groupBy(
            *_ENTITY_KEY, "culture_name", "binding", lower("term").alias("synonym")
        )
        .agg(
            get_last_value("Type", string("properties.Type")).alias("term_type"),
            get_last_value("State", string("properties.State")).alias("term_state"),
            or_zero(weight).alias("weight"),
            _parse_iso_timestamp(
                get_last_value("LastModified", string("properties.LastModified"))
            ).alias("at"),
        )
        .selectExpr(
            "model_id",
            "culture_name",
            "entity_key",
            "binding.ConceptualEntity AS table_name",
            "coalesce(binding.ConceptualProperty, binding.ConceptualEntity) AS object_name",
            "binding.ConceptualProperty IS NULL AS is_table",
            "synonym",
            "term_type",
            "term_state",
            "weight",
            "at AS last_modified",
        )
    )


def with_object_types(
    terms: DataFrame, catalogs: DataFrame, columns: DataFrame
) -> DataFrame:
    """Replace `is_table` in the output of `merge_terms` with the referenced `object_type`.

    The type is null if the model has no such object. `columns` holds the model columns with their
    table names.
    """
    # Listed in order of precedence, for names shared by multiple object types.
    sources_by_type = {
        "Measure": (listing(catalogs, "measure"), "measure_name"),
        "Column": (columns, "explicit_name"),
        "Hierarchy": (listing(catalogs, "hierarchy"), "hierarchy_name"),
    }
    objects = union_all(
        df.selectExpr(
            "model_id", "table_name", f"{name_col} AS object_name", f"{rank} AS kind"
        )
        for rank, (df, name_col) in enumerate(sources_by_type.values())
    )
    preferred_types = objects.groupBy(*_OBJECT_KEY).agg(F.min("kind").alias("kind"))
    matched_type = decode_codes("kind", dict(enumerate(sources_by_type)))
    object_type = when(col("is_table"), "Table").otherwise(matched_type)
    output_cols = [
        object_type.alias("object_type") if c == "is_table" else c
        for c in terms.columns
    ]
    return lookup(terms, preferred_types, _OBJECT_KEY).select(*output_cols)


def find_ambiguous_terms(terms: DataFrame) -> DataFrame:
    """Find non-deleted synonyms shared by multiple objects in a culture, with the best match."""
    sort_key = "struct(-weight AS negated_weight, table_name, object_name)"
    return (
        terms.where("term_state IS DISTINCT FROM 'Deleted' AND table_name IS NOT NULL")
        .groupBy("model_id", "culture_name", "synonym")
        .agg(
            count_distinct("table_name", "object_name").alias("object_count"),
            expr(f"min({sort_key}) AS best"),
        )
        .where("object_count > 1")
        .selectExpr(
            "* EXCEPT (best)",
            "best.table_name AS best_table_name",
            "best.object_name AS best_object_name",
            "-best.negated_weight AS best_weight",
        )
    )


def _extract_entities(catalogs: DataFrame) -> DataFrame:
    """Extract the entities of each parseable culture as raw JSON, partitioned by entity.

    The raw JSON is needed to preserve term order. `from_json` provides it, but also keeps
    non-object values and duplicate keys; the strict parse and final deduplication remove those.
    """
    cultures = catalogs.selectExpr(
        "model_id", "posexplode(culture_list.linguistic_json) AS (culture_place, text)"
    )
    entities = (
        with_parsed_json(cultures, "culture", "text", _CULTURE_SCHEMA)
        .where("culture.Entities IS NOT NULL")
        .selectExpr(
            "model_id",
            "culture_place",
            "culture.Language AS culture_name",
            "map_keys(map_filter(culture.Entities, (key, entity) -> entity IS NULL)) AS malformed",
            "text",
        )
        .selectExpr(
            "* EXCEPT (text)",
            """posexplode(from_json(text, 'Entities map<string, string>').Entities)
               AS (entity_place, entity_key, entity_text)""",
        )
        .where("NOT array_contains(malformed, entity_key)")
        .drop("malformed")
    )
    return latest_per_key(entities, _ENTITY_KEY, ["entity_place"])


def _term_occurrences(entities: DataFrame) -> DataFrame:
    """Return one row per term occurrence, with its properties and document position (`place`).

    Parsing sorts object keys, so the order of terms within an entry is recovered from the
    entry's raw JSON.
    """
    entries = """zip_with(
        entity.Terms,
        from_json(entity_text, 'Terms array<string>').Terms,
        (terms, text) -> struct(terms, reverse(json_object_keys(text)) AS last_to_first))"""
    occurrences = """transform(map_entries(entry.terms), mention -> struct(
        mention.key AS term,
        mention.value AS properties,
        array(entry_place, -array_position(entry.last_to_first, mention.key)) AS place))"""
    entity_cols = (*_ENTITY_KEY, "culture_name", "binding")
    return (
        with_parsed_json(entities, "entity", "entity_text", _ENTITY_SCHEMA)
        .withColumn("binding", col("entity.Definition.Binding"))
        .selectExpr(*entity_cols, f"posexplode({entries}) AS (entry_place, entry)")
        .selectExpr(*entity_cols, f"inline({occurrences})")
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone. Other input, including a bare date, is null."""
    with_seconds = regexp_replace(
        text, r"T\d\d(?<colon>:?)\d\d(?=[Z+-])", "$0${colon}00"
    )
    extended = regexp_replace(with_seconds, _ISO_BASIC_PATTERN, "$1-$2-$3T$4:$5:$6")
    return let(
        translate(extended, ",", "."),
        lambda value: when(
            value.rlike(_ISO_TIMESTAMP_PATTERN), value.try_cast("timestamp")
        ),
    )
