"""Maintain the measure registry by applying creation and update requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tenantlens.functions.expressions import first_matching_label
from tenantlens.operators.joins import flag_exists, lookup
from tenantlens.operators.latest import apply_latest_changes
from tenantlens.sinks.store import TableStore
from tenantlens.sources.catalog import listing
from tenantlens.sources.requests import REQUEST_ORDER, with_null_request_stamp

REGISTRY_TABLE = "measure_registry"
DECISIONS_TABLE = "measure_decisions"
REJECTIONS_TABLE = "measure_refusals"

# Measure names are unique across all tables of a model.
_MEASURE_KEY = ["model_id", "measure_name"]
_MEASURE_COLUMNS = ("model_id", "table_name", "measure_name", "measure_expression")


def collected_measures(catalogs: DataFrame) -> DataFrame:
    """Return the catalog measures as registry rows with null request metadata.

    `created_by` holds the timestamp and id of the request that created a measure; `requested_at`
    and `request_id` identify its latest update.
    """
    null_request = lit(None).cast("struct<requested_at: timestamp, request_id: bigint>")
    return with_null_request_stamp(
        listing(catalogs, "measure").withColumn("created_by", null_request)
    )


def open_registry(
    catalogs: DataFrame, items: DataFrame, store: TableStore
) -> DataFrame:
    """Merge the current catalog measures with the creations and updates from previous runs.

    A created measure is retained until it appears in a catalog or its model no longer exists.
    """
    current = collected_measures(catalogs)
    if not store.table(REGISTRY_TABLE).exists():
        return current
    stored = store.table(REGISTRY_TABLE).read()
    unmatched = lookup(
        stored.where("created_by IS NOT NULL"), current, _MEASURE_KEY, "left_anti"
    )
    pending = lookup(
        unmatched, items.selectExpr("item_id AS model_id"), ["model_id"], "left_semi"
    )
    return updated(current.unionByName(pending), stored)


def updated(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the registry with the latest requested expression applied to each measure."""
    changes = requests.select(
        *_MEASURE_KEY, "measure_expression", *REQUEST_ORDER
    ).dropna()
    return apply_latest_changes(registry, changes, _MEASURE_KEY, REQUEST_ORDER)


def validate_creation_requests(
    requests: DataFrame, registry: DataFrame, tables: DataFrame
) -> DataFrame:
    """Assign each creation request the status it would get under sequential processing.

    No replay is needed: the earliest valid request for a name creates the measure, and later
    requests for that name are duplicates. `created_by` is set on the requests whose measure
    still needs to be inserted.
    """
    existing = registry.groupBy(*_MEASURE_KEY).agg(
        struct(F.max("created_by").alias("by")).alias("taken")
    )
    enriched_requests = flag_exists(
        lookup(requests, existing, _MEASURE_KEY),
        tables,
        ["model_id", "table_name"],
        "has_table",
    ).withColumn("turn", struct(*REQUEST_ORDER))
    earliest_valid = (
        enriched_requests.where(
            "taken IS NULL AND has_table AND measure_expression IS NOT NULL"
        )
        .groupBy(*_MEASURE_KEY)
        .agg(F.min("turn").alias("winning_turn"))
    )
    # A name created in a previous run counts as available to requests that predate its creation,
    # but only when choosing the rejection reason: a late-arriving request cannot create it again.
    status_rules = {
        "missing_model": "model_id IS NULL",
        "invalid": "measure_name IS NULL OR measure_expression IS NULL",
        "created": "taken.by = turn",
        "exists": "IF(taken.by > turn, has_table, taken IS NOT NULL) OR winning_turn < turn",
        "missing_table": "NOT has_table",
    }
    return lookup(enriched_requests, earliest_valid, _MEASURE_KEY).select(
        "request_id",
        *_MEASURE_COLUMNS,
        first_matching_label(status_rules, "created").alias("status"),
        expr("IF(winning_turn = turn, turn, NULL) AS created_by"),
    )


def create_measures(
    requests: DataFrame, registry: DataFrame, tables: DataFrame, store: TableStore
) -> DataFrame:
    """Insert valid new measures, record rejected requests, and return each request's status.

    `requests` must include `model_id`. Reruns are idempotent: a request that created its measure
    in a previous run is reported as 'created' again but inserts nothing.
    """
    decisions = store.publish(
        DECISIONS_TABLE, validate_creation_requests(requests, registry, tables)
    )
    inserts = decisions.where("created_by IS NOT NULL").select(
        *_MEASURE_COLUMNS, "created_by"
    )
    outcomes = decisions.drop("measure_expression", "created_by")
    store.publish_all(
        {
            REGISTRY_TABLE: registry.unionByName(with_null_request_stamp(inserts)),
            REJECTIONS_TABLE: outcomes.where("status != 'created'"),
        }
    )
    return outcomes


def update_measures(
    requests: DataFrame, registry: DataFrame, store: TableStore
) -> DataFrame:
    """Apply the latest requested expression to each measure, then publish and return the registry.

    `requests` must include `model_id`.
    """
    return store.publish(REGISTRY_TABLE, updated(registry, requests)).select(
        *_MEASURE_COLUMNS, "request_id"
    )
