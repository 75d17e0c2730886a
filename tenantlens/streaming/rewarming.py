"""Model rewarming: snapshot resident columns, refresh, wait for completion, then warm the cache.

Each step reads its state from a stored table and writes only missing rows, so the pipeline is
idempotent and can be restarted at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from tenantlens.functions.expressions import first_matching_label
from tenantlens.operators.joins import lookup
from tenantlens.plans.cache import resident_columns, build_warm_up_queries
from tenantlens.plans.refreshes import build_full_refresh_calls
from tenantlens.refresh.kinds import FINAL_STATUSES
from tenantlens.scratch import Scratch
from tenantlens.sinks.store import TableStore
from tenantlens.sinks.tables import KeyedTable, Table
from tenantlens.sources.items import ItemSelection
from tenantlens.streaming.arrivals import FileStreamSource

SAVED_COLUMNS_TABLE = "rewarm_saved_columns"
REFRESH_OUTBOX = "rewarm_refresh_outbox"
FINISHED_REFRESHES_TABLE = "rewarm_refresh_endings"
QUERY_OUTBOX = "rewarm_query_outbox"

_REFRESH_KEY = ["model_id", "refresh_id"]


def save_columns_and_request_refreshes(
    models: ItemSelection, store: TableStore, start_over: bool
) -> None:
    """Snapshot the resident columns of models that have no snapshot, then request refreshes.

    Each model waits for its latest refresh in the poll log. A model with no resident columns is
    saved with a null column name. `start_over` overwrites the selected models' existing snapshots.
    """
    columns = models["storage_columns"]
    latest_refresh_id = expr(
        "max(struct(started_at, refresh_id)).refresh_id AS refresh_id"
    )
    latest_refreshes = (
        models["refresh_polls"].groupBy("model_id").agg(latest_refresh_id)
    )
    refreshes = (
        columns.select("model_id").distinct().join(latest_refreshes, "model_id", "left")
    )
    snapshot = lookup(resident_columns(columns), refreshes, ["model_id"], "right")
    snapshot_table = Table(
        store.spark, store.path(SAVED_COLUMNS_TABLE), snapshot.schema
    )
    if start_over:
        store.publish(SAVED_COLUMNS_TABLE, snapshot, models.ids("model_id"))
    else:
        saved_model_ids = snapshot_table.read().select("model_id").distinct()
        snapshot_table.append(
            lookup(snapshot, saved_model_ids, ["model_id"], "left_anti")
        )
        snapshot_table.consolidate()
    requests = snapshot_table.read().select(*_REFRESH_KEY).distinct()
    store.publish(
        REFRESH_OUTBOX, requests.join(build_full_refresh_calls(requests), "model_id")
    )


def warm_up_after_refresh(source: FileStreamSource, store: TableStore) -> None:
    """Stream refresh polls and write a model's warm-up queries once its awaited refresh completes.

    All finished refreshes are recorded, since a later run may add a model that waits for one.
    Spark's state store deduplicates repeated polls of the same result. Only the first micro-batch
    of a run can be a replay, so later batches do not read the outbox.
    """
    finished_table = _finished_refreshes_table(store)
    schema = (
        "model_id string, refresh_id string, table_name string, column_count bigint"
    )
    outbox = Table(
        store.spark, store.path(QUERY_OUTBOX), f"{schema}, query_text string"
    )
    saved_columns = (
        store.table(SAVED_COLUMNS_TABLE).read().where("column_name IS NOT NULL")
    )
    is_resuming = outbox.exists()

    def write_warm_up_queries(finished_refreshes: DataFrame) -> None:
        completed = finished_refreshes.where("completed").select(*_REFRESH_KEY)
        completed = outbox.unseen(completed) if is_resuming else completed
        outbox.append(
            build_warm_up_queries(
                lookup(saved_columns, completed, _REFRESH_KEY, "left_semi"),
                *_REFRESH_KEY,
            )
        )
        outbox.consolidate()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal is_resuming
        with Scratch(store.spark) as scratch:
            # Evaluating the batch commits its state, so materialize it to evaluate it only once.
            if not (finished_refreshes := scratch.write(batch_df)).isEmpty():
                finished_table.upsert(finished_refreshes)
                write_warm_up_queries(finished_refreshes)
        is_resuming = False

    if finished_table.exists():
        write_warm_up_queries(finished_table.read())
    final_polls = (
        source.read(store.spark, "refresh_polls")
        .where(col("refresh_status").isin(*FINAL_STATUSES))
        .selectExpr(*_REFRESH_KEY, "refresh_status = 'Completed' AS completed")
        .dropDuplicates()
    )
    source.run(final_polls.writeStream.foreachBatch(process_batch), store, QUERY_OUTBOX)


def outcomes(store: TableStore) -> DataFrame:
    """Return each saved column with its refresh outcome: 'rewarmed', 'failed' or 'waiting'."""
    saved_columns = (
        store.table(SAVED_COLUMNS_TABLE).read().where("column_name IS NOT NULL")
    )
    outcome = first_matching_label(
        {"rewarmed": "completed", "failed": "NOT completed"}, "waiting"
    )
    return lookup(saved_columns, refresh_endings(store), _REFRESH_KEY).select(
        "model_id",
        "table_name",
        "column_name",
        "temperature",
        "refresh_id",
        outcome.alias("outcome"),
    )


def refresh_endings(store: TableStore) -> DataFrame:
    """Return the finished refreshes and whether any poll reported them as completed."""
    return _finished_refreshes_table(store).read()


def _finished_refreshes_table(store: TableStore) -> KeyedTable:
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*_REFRESH_KEY).agg(bool_or("completed").alias("completed"))

    schema = "model_id string, refresh_id string, completed boolean"
    return KeyedTable(store.spark, store.path(FINISHED_REFRESHES_TABLE), merge, schema)
