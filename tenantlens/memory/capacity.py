"""Model memory usage per capacity, and checks against capacity limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from tenantlens.functions.expressions import or_zero
from tenantlens.operators.joins import lookup

# Maps each measurable published limit to the SQL expression for its observed value.
MEASURED_LIMITS = {
    "Row groups per table": "double(max_segments)",
    "Rows per table (millions)": "max_rows / 1000000",
    "Max memory (GB)": "resident_size_all_segments / 1073741824",
}


def capacity_memory(
    capacities: DataFrame,
    placements: DataFrame,
    items: DataFrame,
    resident_sizes: DataFrame,
) -> DataFrame:
    """Return each capacity's model and workspace counts, resident memory and largest model.

    `placements` maps workspaces to capacities, and `resident_sizes` holds memory usage per model.
    """
    models = resident_sizes.join(_model_workspaces(items), "model_id").selectExpr(
        "workspace_id",
        "resident_size_all_segments AS size",
        "struct(-resident_size_all_segments AS negated_size, model_id) AS standing",
    )
    per_workspace = models.groupBy("workspace_id").agg(
        count("*").alias("models"),
        F.sum("size").alias("size"),
        F.min("standing").alias("best"),
    )
    per_capacity = (
        per_workspace.join(
            placements.select("workspace_id", "capacity_id"), "workspace_id"
        )
        .groupBy("capacity_id")
        .agg(
            F.sum("models").alias("models"),
            count("*").alias("workspaces"),
            F.sum("size").alias("size"),
            F.min("best").alias("best"),
        )
    )
    return capacities.join(per_capacity, "capacity_id", "left").selectExpr(
        "capacity_id",
        "sku",
        "nvl(models, 0) AS model_count",
        "nvl(workspaces, 0) AS workspace_count",
        "nvl(size, 0) AS resident_size",
        "best.model_id AS largest_model_id",
        "-best.negated_size AS largest_model_size",
    )


def guardrail_breaches(
    models: DataFrame,
    items: DataFrame,
    limits: DataFrame,
    largest_columns: DataFrame,
    resident_sizes: DataFrame,
) -> DataFrame:
    """Check each model in `models` against every measurable limit of its workspace.

    `limits` holds the workspace guardrails, `largest_columns` each model's maximum segment and
    row counts, and `resident_sizes` its memory usage.
    """
    model_metrics = (
        models.join(_model_workspaces(items), "model_id")
        .join(largest_columns, "model_id", "left")
        .join(resident_sizes, "model_id", "left")
    )
    limit_name = col("limit_name")
    measurable_limits = limits.where(limit_name.isin(*MEASURED_LIMITS))
    observed = coalesce(
        *[
            when(limit_name == name, expr(metric))
            for name, metric in MEASURED_LIMITS.items()
        ]
    )
    return (
        lookup(model_metrics, measurable_limits, ["workspace_id"], "inner")
        .select(
            "model_id",
            "sku",
            "limit_name",
            "limit_value",
            or_zero(observed).alias("observed"),
        )
        .selectExpr("*", "(observed > limit_value) IS TRUE AS exceeded")
    )


def _model_workspaces(items: DataFrame) -> DataFrame:
    return items.selectExpr("item_id AS model_id", "workspace_id")
