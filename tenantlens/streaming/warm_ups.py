"""Issue warm-up queries once per completed refresh."""

import uuid

from pyspark.sql import DataFrame

from tenantlens.operators.joins import fan_out
from tenantlens.plans.cache import build_warm_up_queries
from tenantlens.scratch import Scratch
from tenantlens.sinks.folders import Folder
from tenantlens.sinks.store import TableStore
from tenantlens.streaming.arrivals import FileStreamSource

QUERIES_TABLE = "model_warm_up_queries"
OUTBOX = "refresh_warm_up_outbox"

_WARM_UP_SCHEMA = """refresh_id string, model_id string, table_name string, column_count bigint,
    query_text string"""


def issue_warm_ups(
    source: FileStreamSource, resident_columns: DataFrame, store: TableStore
) -> None:
    """Append warm-up queries for a model's `resident_columns` when one of its refreshes completes.

    Spark's state store deduplicates repeated polls of a completed refresh, however late they
    arrive. The outbox is a Parquet directory partitioned by `batch_id`. Each partition is staged
    and renamed once fully written, so a replayed batch only checks whether its own partition
    exists. No batch reads or lists the output of earlier batches.
    """
    queries = store.publish(
        QUERIES_TABLE, build_warm_up_queries(resident_columns, "model_id")
    )
    outbox = Folder(store.spark, store.path(OUTBOX))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch_id={batch_id}"
        staging_dir = f"_attempt-{uuid.uuid4().hex}"
        with Scratch(store.spark) as scratch:
            # Evaluating the batch commits its state, so evaluate it exactly once, even on a replay.
            completed_refreshes = scratch.write(batch_df)
            if not outbox.contains(partition) and not completed_refreshes.isEmpty():
                warm_ups = fan_out(completed_refreshes, queries, ["model_id"])
                warm_ups.write.parquet(f"{outbox.full_path()}/{staging_dir}")
                outbox.rename(staging_dir, partition)

    polls = source.read(store.spark, "refresh_polls")
    completions = polls.where("refresh_status = 'Completed'").select(
        "refresh_id", "model_id"
    )
    source.run(
        completions.dropDuplicates().writeStream.foreachBatch(process_batch),
        store,
        OUTBOX,
    )


def issued_warm_ups(store: TableStore) -> DataFrame:
    """Return all warm-up queries issued so far."""
    outbox = Folder(store.spark, store.path(OUTBOX))
    paths = [outbox.full_path()] if outbox.exists() else []
    return store.spark.read.schema(_WARM_UP_SCHEMA).parquet(*paths).drop("batch_id")
