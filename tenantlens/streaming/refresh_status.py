"""Track the latest status of every refresh from a stream of polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tenantlens.functions.expressions import or_false
from tenantlens.refresh.kinds import FINAL_STATUSES
from tenantlens.sinks.store import TableStore
from tenantlens.sinks.tables import KeyedTable
from tenantlens.streaming.arrivals import FileStreamSource

STATUS_TABLE = "live_refresh_status"


def track_status(source: FileStreamSource, store: TableStore) -> None:
    """Aggregate polls in Spark's state store, and upsert the refreshes changed by each batch.

    The state holds one small row per refresh and never expires, so late polls are never dropped.
    """
    table = _status_table(store)
    states = source.read(store.spark, "refresh_polls").selectExpr(
        "refresh_id",
        "model_id",
        "polled_at AS last_polled_at",
        "refresh_status",
        "nvl2(refresh_status, polled_at, NULL) AS status_at",
    )
    writer = _merge_states(states).writeStream.outputMode("update")
    source.run(
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        store,
        STATUS_TABLE,
    )


def current_status(store: TableStore) -> DataFrame:
    """Read the current snapshot of the status table. Safe to call while the stream runs."""
    is_finished = or_false(col("refresh_status").isin(*FINAL_STATUSES))
    return (
        _status_table(store)
        .read()
        .drop("status_at")
        .withColumn("is_finished", is_finished)
    )


def _status_table(store: TableStore) -> KeyedTable:
    schema = """refresh_id string, model_id string, last_polled_at timestamp,
        refresh_status string, status_at timestamp"""
    return KeyedTable(store.spark, store.path(STATUS_TABLE), _merge_states, schema)


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge states per refresh. `status_at` is tracked separately, as failed polls have no status."""
    return states.groupBy("refresh_id").agg(
        max_by("model_id", "last_polled_at").alias("model_id"),
        F.max("last_polled_at").alias("last_polled_at"),
        max_by("refresh_status", "status_at").alias("refresh_status"),
        F.max("status_at").alias("status_at"),
    )
