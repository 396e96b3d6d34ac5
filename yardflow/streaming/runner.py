"""Read landing folders as streams, and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardflow.schemas import get_extract_schema
from yardflow.session import session_settings
from yardflow.sources.scratch import materialize, scratch_scope
from yardflow.sources.store import TableStore, Transaction

# Without a watermark the state retains every distinct row, so it must be stored on disk rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark would skip files modified more than a week before the newest file.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_extract_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land under `folder` as a stream with the declared schema of `table`."""
    reader = spark.readStream.schema(get_extract_schema(table)).options(
        **LANDING_OPTIONS
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to the one task that holds its state, whereas
    an aggregation combines duplicates before the shuffle. `current_timestamp` is fixed per micro-batch,
    even on replay, so a row is new if and only if its first-seen and last-seen times are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class StreamTarget:
    """A streaming sink whose store holds both the output tables and the checkpoints, as they must stay in sync.

    With a trigger `interval` such as "1 minute", a query keeps running. Without one, it processes all
    available data and stops. In both cases, a restart resumes from the checkpoint.
    `state_partitions` is fixed by a query's first run and defaults to `spark.sql.shuffle.partitions`.
    """

    store: TableStore
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. A micro-batch may be replayed after a restart."""
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(scratch_scope()(process_batch))
            .option("checkpointLocation", f"{self.store.root.path}/_checkpoints/{name}")
            .trigger(
                **(
                    {"processingTime": self.interval}
                    if self.interval
                    else {"availableNow": True}
                )
            )
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(
            stream.sparkSession, {**STATE_STORE_CONF, **shuffle_conf}
        ):
            return writer.start()

    def maintain(
        self,
        name: str,
        stream: DataFrame,
        apply_batch: Callable[[DataFrame, Transaction], None],
    ) -> StreamingQuery:
        """Apply each micro-batch exactly once by committing its ID in the same transaction as its changes.

        A replayed micro-batch is still fully consumed, because that is what updates the streaming state.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            materialized_df = materialize(batch_df, session=self.store.spark)
            if not self.store.snapshot().has_applied(name, batch_id):
                with self.store.update() as txn:
                    apply_batch(materialized_df, txn)
                    txn.mark_applied(name, batch_id)

        return self.start(name, stream, process_batch)
