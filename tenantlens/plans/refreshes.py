"""Plans for user-requested refreshes and for refreshes that resolve table fallback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    transform,
    when,
)

from tenantlens.functions.expressions import first_matching_label, or_empty, or_zero
from tenantlens.functions.json_text import json_object, serialize_json
from tenantlens.operators.joins import lookup
from tenantlens.plans.outbox import if_accepted
from tenantlens.refresh.kinds import DEFAULT_REFRESH_TYPE, REFRESH_TYPES
from tenantlens.sources.items import with_model_id

# Fallback reason codes that a refresh resolves: not framed (1) and transient error (4).
RECOVERABLE_FALLBACK_REASONS = (1, 4)
NO_FRAMING_NEEDED_MESSAGE = "No tables in your dataset need framing."


def frame_plan(catalogs: DataFrame) -> DataFrame:
    """Plan a full refresh per model, limited to tables with a recoverable fallback reason."""
    recoverable_fallbacks = F.filter(
        or_empty("fallback_list"),
        lambda entry: entry["fallback_reason"].isin(*RECOVERABLE_FALLBACK_REASONS),
    )
    tables = array_distinct(array_compact(recoverable_fallbacks["table_name"]))
    needs_refresh = array_size("tables") > 0
    objects = transform("tables", lambda table: json_object(table=table))
    return catalogs.select("model_id", tables.alias("tables")).select(
        "model_id",
        array_size("tables").alias("table_count"),
        when(needs_refresh, array_join("tables", ", ")).alias("tables_string"),
        when(needs_refresh, "full").alias("refresh_type"),
        when(needs_refresh, serialize_json(objects)).alias("objects_json"),
        when(~needs_refresh, NO_FRAMING_NEEDED_MESSAGE).alias("message"),
    )


def build_refresh_plan(
    requests: DataFrame, items: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return each refresh request with its status, table and partition counts, and request body.

    Requests are joined to pre-aggregated partition counts to avoid fan-out, so each
    whole-model request produces one row regardless of the model's size.
    """
    objects = transform(
        "refresh_objects",
        lambda obj: json_object(
            table=obj["table_name"], partition=obj["partition_name"]
        ),
    )
    effective_type = coalesce("refresh_type", lit(DEFAULT_REFRESH_TYPE))
    scopes = with_model_id(requests, items).select(
        "request_id",
        "model_id",
        effective_type.alias("effective_type"),
        explode(_requested_scopes()).alias("scope"),
    )
    request_cols = ("request_id", "model_id", "effective_type")
    # A request may list both a table and some of its partitions; use the larger count.
    table_coverage = (
        lookup(scopes, _scope_sizes(partitions), ["model_id", "scope"])
        .groupBy(*request_cols, get("scope", 0))
        .agg(
            expr(
                "bool_or(partitions IS NULL AND array_size(scope) > 0) AS covers_nothing"
            ),
            expr("max(tables) AS tables"),
            expr(
                "greatest(max(partitions), count(DISTINCT get(scope, 1))) AS partitions"
            ),
        )
    )
    status = first_matching_label(
        {
            "invalid_type": ~col("effective_type").isin(*REFRESH_TYPES),
            "missing_model": "model_id IS NULL",
            "unknown_object": bool_or("covers_nothing"),
        },
        "ok",
    )
    validated_df = table_coverage.groupBy(*request_cols).agg(
        status.alias("status"),
        or_zero(F.sum("tables")).alias("table_count"),
        F.sum("partitions").alias("partition_count"),
    )
    request_bodies = requests.select(
        "request_id", _refresh_body(effective_type, objects).alias("body")
    )
    return validated_df.join(request_bodies, "request_id").select(
        *request_cols,
        "status",
        if_accepted("table_count").alias("table_count"),
        if_accepted("partition_count").alias("partition_count"),
        if_accepted("body").alias("request_body"),
    )


def build_full_refresh_calls(df: DataFrame) -> DataFrame:
    """Build one full-refresh call per distinct model in `df`."""
    return (
        df.select("model_id")
        .distinct()
        .withColumn("request_body", _refresh_body("full"))
    )


def _refresh_body(refresh_type: Column | str, objects: Column | None = None) -> Column:
    """Build a refresh request body. Omitting `objects` refreshes the whole model."""
    return serialize_json(
        json_object(type=refresh_type, objects=objects), keep_nulls=False
    )


def _requested_scopes() -> Column:
    """Return a request's objects as scope paths: [] for the model, [table] or [table, partition]."""
    object_paths = expr("""transform(refresh_objects, wanted -> IF(
        wanted.partition_name IS NULL,
        array(wanted.table_name),
        array(wanted.table_name, wanted.partition_name)))""")
    has_objects = array_size("refresh_objects") > 0
    return when(has_objects, object_paths).otherwise(array(array()))


def _scope_sizes(partitions: DataFrame) -> DataFrame:
    """Count tables and partitions per model and scope path."""
    return (
        partitions.select("model_id", "table_name", "partition_name")
        .dropna()
        .distinct()
        .selectExpr(
            "model_id",
            "table_name",
            "explode(array(array(), array(table_name), array(table_name, partition_name))) scope",
        )
        .groupBy("model_id", "scope")
        .agg(
            count_distinct("table_name").alias("tables"), count("*").alias("partitions")
        )
    )
