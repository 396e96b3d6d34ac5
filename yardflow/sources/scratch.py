"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from yardflow.operators.relational import named
from yardflow.session import session_settings
from yardflow.sources.filesystem import OwnedFolder

# By default, a finished job's shuffle files stay on disk until JVM garbage collection runs.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Intended for steps that write their results and return no DataFrame, especially streaming micro-batches.
    """
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def create_app_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a folder shared by all executors, deleted when the application exits."""
    folder = OwnedFolder(spark, f"{_shared_folder(spark)}/yardflow-")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder shared by all executors, deleted when its `scratch_scope` or the application exits."""
    scoped_folders = _scope.get()
    if scoped_folders is None:
        return create_app_scratch_folder(spark).path
    folder = OwnedFolder(spark, f"{_shared_folder(spark)}/yardflow-")
    scoped_folders.append(folder)
    return folder.path


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using `session` if given.

    This truncates the lineage in a way that survives executor loss, enables column pruning
    downstream, and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = session or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return (
        spark.read.schema(rows.schema).parquet(path).select(*map(named, rows.columns))
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize `build_df()` and delete its intermediate files. Intended for steps as large as their input."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(), session_settings(
        spark, SHUFFLE_CLEANUP_CONF | COMPRESSION_CONF
    ):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
