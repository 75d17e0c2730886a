"""Spark session setup and the shared directory for intermediate job data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every sort and aggregate zeroes a memory page up front, and the default size is up to 64 MB.
    "spark.buffer.pageSize": "4m",
    # Delete checkpoint files once the DataFrames that read them are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many stages generate more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts, and per-session class loaders make generated code slow to compile.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These apply only where neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A row may contain a whole document, so use smaller read batches.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Documents compress well but are costly to parse, so allow small shuffle partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rows with the same hot key also compress well, so lower the skew join threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streaming state grows over time. Keep it off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
CONCURRENT_ACTIONS = 8
SCRATCH_NAME_PATTERN = "tenantlens-[0-9a-f]{32}"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("tenantlens")
    if master:
        builder = builder.master(master)
    config = {**STARTUP_SETTINGS, **(settings or {})}
    spark = builder.config(map=config).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if key not in config and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may do without the setting. On a cluster a machine's temporary
    folder would vanish with the machine, so the job refuses to start.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tenantlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/tenantlens-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession,
    action: Callable,
    arguments: Iterable,
    at_once: int = CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
