"""Table file listings as DataFrames.

A table may have millions of files. Spark lists and filters them and passes them to the Hadoop
FileSystem API, so a listing is never collected into Python.
"""

from collections.abc import Callable, Sequence
from itertools import chain

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    collect_list,
    expr,
    lit,
    regexp_replace,
    replace,
    substr,
    transform,
    url_decode,
)
from pyspark.sql.types import StructType

from tenantlens.functions.expressions import ColumnOrName
from tenantlens.session import run_concurrently
from tenantlens.sinks.folders import GLOB_CHAR_PATTERN, Folder, escape_glob

FILES_PER_MOVE = 128


def scan_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the `path`, `size` and `content` of every data file under `folders`.

    Like other Spark readers, this skips empty files and names that start with `.` or `_`, except
    for partition directories starting with `_`. A file is opened only if `content` is selected.
    """
    existing_paths = [
        escape_glob(folder) for folder in folders if Folder(spark, folder).exists()
    ]
    scan_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return scan_df.withColumnRenamed("length", "size")


def inventory(
    spark: SparkSession, root: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Run `scan_files` under `root`, adding each file's relative `folder` and its `url`.

    The `url` matches the file's `_metadata.file_path` in any scan.
    """
    root = Folder(spark, root).full_path()
    folder = regexp_replace(substr("path", lit(len(root) + 2)), r"/?[^/]*\z", "")
    files_df = scan_files(spark, [f"{root}/{name}" for name in subfolders])
    return coalesce_listing(
        files_df.withColumns({"url": F.col("_metadata.file_path"), "folder": folder})
    )


def coalesce_listing(files_df: DataFrame) -> DataFrame:
    """Coalesce a file listing, since Spark splits scans by file size and plans too many tasks."""
    spark = files_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files_df.coalesce(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def list_file_urls(scan_df: DataFrame) -> DataFrame:
    """Return the `url` of every input file of a scan, including empty files."""
    spark = scan_df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    urls_df = DataFrame(
        spark._jsparkSession.createDataset(
            _input_files_as_java_list(scan_df), encoder
        ).toDF(),
        spark,
    )
    return urls_df.select(regexp_replace("value", r"^(\w+):///", "$1:/").alias("url"))


def have_same_input_files(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two scans have the same set of input files."""
    hash_set = getattr(left_df.sparkSession._jvm, "java.util.HashSet")
    return hash_set(_input_files_as_java_list(left_df)).equals(
        hash_set(_input_files_as_java_list(right_df))
    )


def percent_decode(col: ColumnOrName) -> Column:
    """Decode the %XX escapes in a URL or partition directory name."""
    return url_decode(
        replace(regexp_replace(col, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B"))
    )


def for_each_group(
    files_df: DataFrame,
    key: Column,
    schema: StructType,
    action: Callable[[str, DataFrame], None],
) -> None:
    """Group Parquet files by `key` and call `action` with each key and a scan of its files.

    Concurrency is high enough to keep all cores busy even if each call launches only one task.
    """
    spark = files_df.sparkSession

    def process_group(row: JavaObject) -> None:
        paths = _to_typed_java_array(
            spark, "java.lang.String", row.getList(1).toArray()
        )
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        action(row.getString(0), DataFrame(reader._jreader.parquet(paths), spark))

    groups_df = files_df.groupBy(key).agg(collect_list(_escape_globs(F.col("path"))))
    max_workers = 2 * spark.sparkContext.defaultParallelism
    run_concurrently(spark, process_group, groups_df._jdf.collectAsList(), max_workers)


def read_in_file_order(scan_df: DataFrame) -> DataFrame:
    """Read a plain file scan in a single task, ordered by file name and then row position.

    Spark reads the largest splits first, and this is not configurable. Sorting would buffer all
    rows in the task, and one scan per file would fill driver memory with copies of the Hadoop
    configuration. Instead, the planned splits are reordered in place before they are read.
    """
    spark = scan_df.sparkSession
    rdd = scan_df._jdf.queryExecution().toRdd()
    planned_splits = [partition.files() for partition in rdd.partitions()]
    sorted_splits = iter(
        sorted(chain(*planned_splits), key=lambda s: (s.toPath().getName(), s.start()))
    )
    for splits in planned_splits:
        for i in range(len(splits)):
            splits[i] = next(sorted_splits)
    jdf = spark._jsparkSession.internalCreateDataFrame(
        rdd, scan_df._jdf.schema(), False
    )
    return DataFrame(jdf, spark).coalesce(1)


def move_files(files_df: DataFrame, target_dir: Column) -> None:
    """Move the file at each `path` into its `target_dir`, in concurrent batches."""
    _run_moves(
        files_df.withColumn("target", target_dir)
        .withColumn("call", expr(f"monotonically_increasing_id() DIV {FILES_PER_MOVE}"))
        .groupBy("target", "call")
        .agg(array_append(collect_list("path"), F.col("target")))
        .drop("call")
    )


def rename_files(files_df: DataFrame, new_path: Column) -> None:
    """Rename the file at each `path` to `new_path` within the same directory."""
    folder = regexp_replace("path", r"/[^/]*\z", "")
    _run_moves(files_df.select(folder, array("path", new_path)))


def _run_moves(moves_df: DataFrame) -> None:
    """Run one Hadoop `-mv` command per row, concurrently.

    Each row has a directory to create if missing, and source paths followed by their destination.
    """
    spark = moves_df.sparkSession
    fs_shell = getattr(spark._jvm, "org.apache.hadoop.fs.FsShell")

    def run_move(command: JavaObject) -> None:
        folder = command.getString(0)
        args = _to_typed_java_array(
            spark, "java.lang.String", command.getList(1).toArray()
        )
        Folder(spark, folder).make_child("")
        if fs_shell(spark._jsc.hadoopConfiguration()).run(args):
            raise OSError(f"Could not move all files to {folder}.")

    escaped = transform("paths", _escape_globs)
    commands_df = moves_df.toDF("folder", "paths").select(
        "folder", array_prepend(escaped, "-mv")
    )
    run_concurrently(spark, run_move, commands_df._jdf.collectAsList())


def _escape_globs(path: Column) -> Column:
    return regexp_replace(path, GLOB_CHAR_PATTERN, r"\\$0")


def _input_files_as_java_list(scan_df: DataFrame) -> JavaObject:
    urls = _to_typed_java_array(
        scan_df.sparkSession, "java.lang.Object", scan_df._jdf.inputFiles()
    )
    return getattr(scan_df.sparkSession._jvm, "java.util.Arrays").asList(urls)


def _to_typed_java_array(
    spark: SparkSession, class_name: str, values: JavaObject
) -> JavaObject:
    """Copy to a JVM array of `class_name`, as Py4J method lookup needs the exact element type."""
    result = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, class_name), len(values)
    )
    getattr(spark._jvm, "java.lang.System").arraycopy(values, 0, result, 0, len(values))
    return result
