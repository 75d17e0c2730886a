"""Refresh duration statistics and forecasts."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_r2,
    regr_slope,
    regr_sxx,
    try_divide,
    var_pop,
)

from tenantlens.functions.expressions import or_zero
from tenantlens.operators.joins import lookup
from tenantlens.refresh.status import summarize_refreshes
from tenantlens.session import checkpoint

PERCENTILES = (50, 90, 99)
# A refresh type's effect adjusts the pooled regression only if it exceeds this many standard errors.
SIGNIFICANCE_THRESHOLD = 2.0


def duration_percentiles(polls: DataFrame) -> DataFrame:
    """Compute percentile and maximum durations of completed refreshes per UTC day and refresh type.

    Percentiles are approximated with mergeable sketches and have a rank error of at most 0.01%.
    """
    day = expr(
        "date_from_unix_date(floor(unix_seconds(started_at) / 86400)) AS start_day"
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        summarize_refreshes(polls)
        .where("completion_seconds IS NOT NULL")
        .groupBy(day, "refresh_type")
        .agg(
            count("*").alias("refresh_count"),
            F.max("completion_seconds").alias("max_seconds"),
            percentile_approx("completion_seconds", quantiles, 10_000).alias(
                "estimates"
            ),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            *[
                f"estimates[{index}] AS p{p}_seconds"
                for index, p in enumerate(PERCENTILES)
            ],
        )
    )


def duration_forecast(
    polls: DataFrame, model_sizes: DataFrame, train_before: date
) -> DataFrame:
    """Train on refreshes started before a UTC date and predict durations for the rest.

    `model_sizes` has columns (model_id, stored_size).
    """
    cutoff = datetime.combine(train_before, time(), UTC)
    completed_df = summarize_refreshes(polls).where("completion_seconds > 0")
    runs = checkpoint(
        lookup(completed_df, model_sizes, ["model_id"]).select(
            "refresh_id",
            "model_id",
            "refresh_type",
            expr("greatest(stored_size, 0) AS model_size"),
            col("completion_seconds").alias("actual_seconds"),
            (col("started_at") < cutoff).alias("is_training"),
        )
    )
    predictions = predict_durations(
        runs.where("is_training"), runs.where("NOT is_training")
    )
    return predictions.drop("is_training")


def predict_durations(training_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to `runs`; it is null if `training_df` is empty.

    Fits a pooled linear regression of log duration on log model size, then adjusts the intercept
    and slope per refresh type, so rare or unseen types fall back to the pooled fit.
    Both fits are computed in closed form from aggregates over the training rows.
    """
    log_size = log1p("model_size")
    log_duration = log("actual_seconds")
    fit = training_df.agg(
        avg(log_size).alias("mean_size"),
        avg(log_duration).alias("mean_duration"),
        or_zero(regr_slope(log_duration, log_size)).alias("slope"),
        (var_pop(log_duration) * (1 - or_zero(regr_r2(log_duration, log_size)))).alias(
            "noise"
        ),
    ).first()
    if fit.mean_size is None:
        return runs.withColumn("predicted_seconds", lit(None).cast("double"))

    pooled_estimate = fit.mean_duration + fit.slope * (log_size - fit.mean_size)
    residual = log_duration - pooled_estimate
    type_effects = training_df.groupBy("refresh_type").agg(
        avg(log_size).alias("centre"),
        _apply_shrinkage(avg(residual), count("*"), fit.noise).alias("level"),
        _apply_shrinkage(
            regr_slope(residual, log_size), regr_sxx(residual, log_size), fit.noise
        ).alias("tilt"),
    )
    log_estimate = pooled_estimate + or_zero(
        col("level") + col("tilt") * (log_size - col("centre"))
    )
    # Clamp only to keep extreme extrapolations positive and finite.
    seconds = exp(least(greatest(log_estimate, lit(-100.0)), lit(100.0)))
    return lookup(runs, type_effects, ["refresh_type"]).select(
        *runs.columns, seconds.alias("predicted_seconds")
    )


def _apply_shrinkage(effect: Column, weight: Column, residual_var: float) -> Column:
    """Shrink `effect` toward zero based on its sampling variance, `residual_var / weight`."""
    shrinkage = try_divide(
        lit(SIGNIFICANCE_THRESHOLD**2 * residual_var), weight * effect * effect
    )
    return or_zero(effect * greatest(1 - shrinkage, lit(0.0)))
