"""Distributed file listing and reading for delivery folders.

Executors list the folders and read the files, so a listing is an ordinary DataFrame: it can be
filtered and joined with an ingestion log before any file is opened, and is never collected in a
single process. Unlike Spark's file sources, this includes zero-byte files and names starting with
`_` or `.`. `file_path` is always relative to the delivery folder.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardflow.operators.relational import create_literal_df
from yardflow.sources import folder_watch, task_files
from yardflow.sources.filesystem import Folder
from yardflow.sources.scratch import materialize

# Pickle the reader modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(task_files)
cloudpickle.register_pickle_by_value(folder_watch)

# Repartition folders across tasks down to this depth. Below it, each task lists its own subtrees recursively.
LISTING_FANOUT_DEPTH = 2

# Target bytes read per task, and the estimated cost of opening a file, in bytes.
TASK_BYTES = 32 << 20
FILE_OPEN_COST_BYTES = 32 << 10

END_OF_FILE = 1 << 62


def _list_files_recursively(entries: DataFrame, location: str) -> DataFrame:
    for _ in range(LISTING_FANOUT_DEPTH):
        entries = entries.mapInArrow(
            partial(task_files.list_entries, location, False), task_files.ENTRY_COLUMNS
        )
        entries = entries.repartition(
            entries.sparkSession.sparkContext.defaultParallelism, "file_path"
        )
    return entries.mapInArrow(
        partial(task_files.list_entries, location, True), task_files.ENTRY_COLUMNS
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the `file_path` and `length` of every file under a folder."""
    root_entry = create_literal_df(spark, [("", None)], task_files.ENTRY_COLUMNS)
    return materialize(_list_files_recursively(root_entry, Folder(spark, path).path))


def stream_files(spark: SparkSession, path: str, keeps_running: bool) -> DataFrame:
    """Return a streaming listing of a folder, with the same columns as `list_files`.

    Each micro-batch lists all files currently present, so the consumer must track those already processed.
    Emits one batch per run or, if `keeps_running` is set, one each time the folder changes.
    """
    location = Folder(spark, path).path
    spark.dataSource.register(folder_watch.FolderWatchDataSource)
    reader = spark.readStream.format(folder_watch.FolderWatchDataSource.name())
    return _list_files_recursively(
        reader.load(location=location, keeps_running=keeps_running), location
    )


def _read_ranges(ranges: DataFrame, path: str) -> DataFrame:
    spark = ranges.sparkSession
    read_cost = F.least("stop", "length") - F.col("start") + FILE_OPEN_COST_BYTES
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (ranges.agg(F.sum(read_cost)).first()[0] or 0) // TASK_BYTES,
    )
    schema = ranges.withColumn("content", F.lit(b"")).schema.toNullable()
    read_partition = partial(task_files.read_ranges, Folder(spark, path).path)
    return (
        ranges.repartition(num_partitions, "file_path", "start")
        .mapInArrow(read_partition, schema)
        .drop("stop")
    )


def with_contents(files: DataFrame, path: str) -> DataFrame:
    """Add a `content` column with each file's full contents to a folder listing."""
    return _read_ranges(
        files.withColumns({"start": F.lit(0), "stop": F.lit(END_OF_FILE)}), path
    ).drop("start")


def read_segments(files: DataFrame, path: str, segment_bytes: int) -> DataFrame:
    """Read the listed files in parallel as line-aligned segments. The `start` offset orders them within a file."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(segment_bytes)
    )
    ranges = files.withColumn("start", F.explode(offsets)).withColumn(
        "stop", F.col("start") + segment_bytes
    )
    return _read_ranges(ranges, path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under a folder as (file_path, length, content) rows."""
    return with_contents(list_files(spark, path), path)


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file as a (file_path, content) row."""
    folder, _, name = Folder(spark, path).path.rpartition("/")
    listing = create_literal_df(spark, [(name, 0)], "file_path string, length long")
    return with_contents(listing, f"{folder}/").drop("length")
