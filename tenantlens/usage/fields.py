"""Compare the fields that reports reference with the fields that models define.

All comparisons are keyed by model and field, so the rows of a model with many reports are
distributed across partitions by field, and `lookup` splits any remaining skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tenantlens.functions.text import join_with_dot
from tenantlens.operators.joins import fan_out, flag_exists, lookup
from tenantlens.operators.rowsets import union_all
from tenantlens.reports.fields import FIELD_COLUMNS
from tenantlens.sources.catalog import join_columns_to_tables, listing

_MODEL_FIELD_KEY = ["model_id", *FIELD_COLUMNS]


def get_bound_field_uses(field_uses: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per bound report and field, with its model ID and visual and filter counts."""
    bindings = items.selectExpr(
        "item_id AS report_id", "bound_model_id AS model_id"
    ).dropna()
    return (
        field_uses.dropna(subset=list(FIELD_COLUMNS))
        .groupBy("report_id", *FIELD_COLUMNS)
        .agg(
            expr(
                "count(DISTINCT IF(in_filter, NULL, (page_id, visual_id))) AS visuals"
            ),
            count_if("in_filter").alias("filters"),
        )
        .join(bindings, "report_id")
    )


def list_model_fields(
    catalogs: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """List each model's columns, measures and hierarchy levels under the names reports use."""
    sources_by_type = {
        "Column": (join_columns_to_tables(columns, tables), "explicit_name"),
        "Measure": (listing(catalogs, "measure"), "measure_name"),
        "Hierarchy": (
            listing(catalogs, "hierarchy"),
            join_with_dot("hierarchy_name", "level_name"),
        ),
    }
    return union_all(
        df.select("model_id", lit(object_type), "table_name", name_col).toDF(
            *_MODEL_FIELD_KEY
        )
        for object_type, (df, name_col) in sources_by_type.items()
    )


def aggregate_field_usage(bound_uses: DataFrame) -> DataFrame:
    """Count reports, visuals and filters per field from the output of `get_bound_field_uses`."""
    return bound_uses.groupBy(*_MODEL_FIELD_KEY).agg(
        count("*").alias("report_count"),
        F.sum("visuals").alias("visual_count"),
        F.sum("filters").alias("filter_count"),
    )


def find_broken_fields(
    bound_uses: DataFrame, catalogs: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """Find fields in `bound_uses` missing from their model, skipping models without a catalog."""
    unmatched = lookup(
        bound_uses,
        list_model_fields(catalogs, tables, columns),
        _MODEL_FIELD_KEY,
        "left_anti",
    )
    broken_fields = lookup(unmatched, catalogs, ["model_id"], "left_semi")
    return flag_exists(
        broken_fields, tables, ["model_id", "table_name"], "has_table"
    ).selectExpr(
        "report_id",
        *FIELD_COLUMNS,
        "model_id",
        "IF(has_table, 'missing_object', 'missing_table') AS problem",
    )


def compute_rebind_impact(
    rebinds: DataFrame, field_uses: DataFrame, model_fields: DataFrame
) -> DataFrame:
    """For each rebind, count the report's fields that are missing from the target model.

    The counts are null for reports absent from `field_uses`. Each (report, model) pair is
    evaluated once, even if it was requested multiple times.
    """
    rebind_key = ["report_id", "model_id"]
    report_fields = field_uses.select("report_id", *FIELD_COLUMNS).distinct()
    required_fields = fan_out(
        rebinds.select(*rebind_key).distinct(), report_fields, ["report_id"]
    )
    counts = (
        flag_exists(required_fields, model_fields, _MODEL_FIELD_KEY, "is_available")
        .groupBy(*rebind_key)
        .agg(
            expr("count(table_name, object_name) AS field_count"),
            expr(
                "count(table_name, object_name) - count_if(is_available) AS missing_count"
            ),
        )
    )
    return lookup(rebinds, counts, rebind_key).selectExpr(
        "request_id",
        *rebind_key,
        "field_count",
        "missing_count",
        "missing_count = 0 AS is_safe",
    )
