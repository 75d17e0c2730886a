"""Aggregate the status poll log into per-refresh status and per-model reliability metrics.

Polls are ordered by event time, not arrival time. Everything is computed with aggregations,
so partial aggregation reduces a refresh with days of polls before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tenantlens.operators.joins import lookup
from tenantlens.refresh.kinds import FINAL_STATUSES
from tenantlens.session import checkpoint
from tenantlens.sources.items import ItemSelection


def summarize_refreshes(polls: DataFrame) -> DataFrame:
    """Return one row per refresh, with its latest status and when it first finished or completed.

    `poll_count` includes duplicate rows. No other column is affected by duplicates.
    """
    is_final = col("refresh_status").isin(*FINAL_STATUSES)
    return (
        polls.groupBy("refresh_id")
        .agg(
            expr(
                "min_by(struct(model_id, refresh_type, started_at), polled_at) AS opening"
            ),
            expr(
                "max_by(refresh_status, nvl2(refresh_status, polled_at, NULL)) AS status"
            ),
            count("*").alias("poll_count"),
            F.min(when(is_final, col("polled_at"))).alias("finished_at"),
            expr(
                "min(IF(refresh_status = 'Completed', polled_at, NULL)) AS completed_at"
            ),
        )
        .selectExpr(
            "refresh_id",
            "opening.*",
            "status AS refresh_status",
            "poll_count",
            "finished_at",
            f"{_elapsed_seconds_sql('finished_at')} AS duration_seconds",
            f"{_elapsed_seconds_sql('completed_at')} AS completion_seconds",
        )
    )


def refresh_status(polls: DataFrame) -> DataFrame:
    """Return each refresh's latest status, distinct poll count and duration."""
    return summarize_refreshes(polls.drop("received_at").distinct()).drop(
        "completion_seconds"
    )


def status_of(models: ItemSelection) -> DataFrame:
    """Return `refresh_status` for the selected models. A refresh's first poll sets its model."""
    polls = models.tenant["refresh_polls"]
    if models.ids("model_id") is not None:
        refresh_ids = models["refresh_polls"].select("refresh_id").distinct()
        polls = lookup(polls, refresh_ids, ["refresh_id"], "left_semi")
    return models.narrow(refresh_status(polls), "model_id")


def summarize_reliability(polls: DataFrame) -> DataFrame:
    """Return each model's refresh counts by status, last success and failure count since then."""
    runs = checkpoint(
        summarize_refreshes(polls).select("model_id", "started_at", "refresh_status")
    )
    model_stats = runs.groupBy("model_id").agg(
        count("*").alias("refresh_count"),
        *[
            count_if(col("refresh_status") == status).alias(f"{status.lower()}_count")
            for status in FINAL_STATUSES
        ],
        expr(
            "max(IF(refresh_status = 'Completed', started_at, NULL)) AS last_success_at"
        ),
    )
    recent_failures = (
        lookup(runs.where("refresh_status = 'Failed'"), model_stats, ["model_id"])
        .where("last_success_at IS NULL OR started_at > last_success_at")
        .groupBy("model_id")
        .count()
    )
    return model_stats.join(recent_failures, "model_id", "left").selectExpr(
        "* EXCEPT (last_success_at, count)",
        "refresh_count - completed_count - failed_count - cancelled_count AS open_count",
        "last_success_at",
        "nvl(count, 0) AS failures_since_success",
    )


def _elapsed_seconds_sql(end_column: str) -> str:
    return f"(unix_micros({end_column}) - unix_micros(opening.started_at)) / 1e6"
