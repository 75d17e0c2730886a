"""Extract the model fields (columns, measures, hierarchy levels) that reports show or filter on.

Every field type is first normalized to one struct: (object_type, object_name, origin, sparkline).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, map_entries, transform

from tenantlens.functions.expressions import flat_map, or_false
from tenantlens.functions.json_text import flag, parse_json_document, with_parsed_json
from tenantlens.reports import shapes
from tenantlens.reports.documents import Reports, explode_elements

FIELD_COLUMNS = ("object_type", "table_name", "object_name")

_QUERY_PATH = "visual.singleVisual.prototypeQuery"
_PROJECTIONS_PATH = "visual.singleVisual.projections"
_ALIASED_TABLES_SQL = "filter(aliases, alias -> alias.Name = origin.Source).Entity"


def filter_field_sql(expression: str) -> str:
    """Build SQL for the field a filter expression references. It yields null if there is none."""
    candidates = [
        _hierarchy_level_sql(f"{expression}.HierarchyLevel"),
        _property_field_sql(f"{expression}.Measure", "Measure"),
        _property_field_sql(f"{expression}.Column", "Column"),
    ]
    return f"coalesce({', '.join(candidates)})"


def visual_objects(reports: Reports) -> DataFrame:
    """List the fields each visual shows, with their tables and assigned roles."""
    placements = flat_map(
        map_entries(_PROJECTIONS_PATH),
        lambda role: transform(
            role["value"], lambda entry: entry.withField("role", role["key"])
        ),
    )
    matching_placements_sql = (
        "filter(placements, entry -> entry.queryRef = table_name || '.' || object_name)"
    )
    return (
        reports.visuals(shapes.VISUAL_QUERY_SCHEMA)
        .withColumns({"aliases": col(f"{_QUERY_PATH}.From"), "placements": placements})
        .selectExpr("*", f"inline({_visual_fields_sql()})")
        .selectExpr("*", f"explode_outer({_ALIASED_TABLES_SQL}) AS table_name")
        .selectExpr("*", f"explode_outer({matching_placements_sql}) AS placement")
        .select(
            "report_id",
            "page_id",
            "visual_id",
            col("placement.role").alias("data_point_location"),
            "object_name",
            "object_type",
            "table_name",
            or_false(flag("placement.active")).alias("active"),
            "sparkline",
        )
    )


def extract_field_usage(reports: DataFrame) -> DataFrame:
    """Extract every field reference from visuals and from filters at any level in a single pass.

    Columns: report_id, page_id, visual_id, in_filter and `FIELD_COLUMNS`. Elements with no field
    references get a row with a null field, so every parseable report has at least one row.
    """
    elements = explode_elements(reports).where("readable")
    visual_config = expr("IF(level = 'visual', config, NULL)")
    filter_refs_sql = f"transform(nvl(filters, array()), entry -> {filter_field_sql('entry.expression')})"
    tables_sql = f"IF(in_filter, array(origin.Entity), {_ALIASED_TABLES_SQL})"
    return (
        with_parsed_json(elements, "visual", visual_config, shapes.VISUAL_FIELDS_SCHEMA)
        .where("level != 'visual' OR visual IS NOT NULL")
        .withColumn("filters", parse_json_document("filters", shapes.FILTERS_SCHEMA))
        .selectExpr(
            "report_id",
            "page_id",
            "visual.name AS visual_id",
            f"{_QUERY_PATH}.From AS aliases",
            f"explode(map(false, {_visual_fields_sql()}, true, {filter_refs_sql})) AS (in_filter, fields)",
        )
        .selectExpr("*", "inline_outer(fields)")
        .selectExpr("*", f"explode_outer({tables_sql}) AS table_name")
        .select("report_id", "page_id", "visual_id", "in_filter", *FIELD_COLUMNS)
    )


def _visual_fields_sql() -> str:
    """Build SQL for all fields in a visual's query. An incomplete query yields an empty array."""
    sparkline_path = "entry.SparklineData.Measure"
    candidates = [
        _property_field_sql("entry.Column", "Column"),
        _property_field_sql("entry.Measure", "Measure"),
        _hierarchy_level_sql("entry.HierarchyLevel"),
        _property_field_sql("entry.Aggregation.Expression.Column", "Column"),
        _property_field_sql(f"{sparkline_path}.Measure", "Measure", sparkline=True),
        _property_field_sql(
            f"{sparkline_path}.Aggregation.Expression.Column", "Column", sparkline=True
        ),
    ]
    axis_sql = _property_field_sql("axis.Column", "Column", sparkline=True)
    is_complete = f"{_PROJECTIONS_PATH} IS NOT NULL AND {_QUERY_PATH}.From IS NOT NULL"
    return f"""flatten(transform(
        nvl(IF({is_complete}, {_QUERY_PATH}.Select, NULL), array()),
        entry -> array_compact(concat(
            array({", ".join(candidates)}),
            transform(nvl(entry.SparklineData.Groupings, array()), axis -> {axis_sql})))))"""


def _property_field_sql(node: str, object_type: str, sparkline: bool = False) -> str:
    return _field_struct_sql(object_type, f"{node}.Property", node, sparkline)


def _hierarchy_level_sql(node: str) -> str:
    hierarchy = f"{node}.Expression.Hierarchy"
    return _field_struct_sql(
        "Hierarchy", f"{hierarchy}.Hierarchy || '.' || {node}.Level", hierarchy, False
    )


def _field_struct_sql(
    object_type: str, name_sql: str, node: str, sparkline: bool
) -> str:
    return f"""IF({name_sql} IS NULL, NULL, struct(
        '{object_type}' AS object_type,
        {name_sql} AS object_name,
        {node}.Expression.SourceRef AS origin,
        {sparkline} AS sparkline))"""
