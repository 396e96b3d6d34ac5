"""Streaming loads: CSV files and position history into staging, and history into the star schema's fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yardflow.incremental.star import FactMerger
from yardflow.plans.star_mart import FACT
from yardflow.schemas import DEFAULT_CODES, BusinessCodes
from yardflow.sources.extracts import Extracts
from yardflow.sources.files import stream_files
from yardflow.sources.scratch import materialize
from yardflow.staging.cleaning import has_required_columns
from yardflow.staging.csv_load import (
    DEFAULT_SETTINGS,
    LoadSettings,
    create_staging_tables,
    load_new_files,
)
from yardflow.streaming.runner import StreamTarget, deduplicate_stream

CLEAN_HISTORY = "clean_history"


def stream_csv_staging(
    source: str, target: StreamTarget, settings: LoadSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Load CSV extracts into the seven staging tables as they land under `source`.

    Files go through the batch loader, whose load log also makes replayed micro-batches idempotent.
    Files must appear atomically: write under a temporary name, then rename. Executors list the files,
    including empty and hidden ones, and a join with the log identifies the new ones, so no single
    process holds the full listing.
    """
    staging = target.store

    def load_batch(files: DataFrame, _batch_id: int) -> None:
        load_new_files(
            source, materialize(files, session=staging.spark), staging, settings
        )

    create_staging_tables(staging)
    return target.start(
        "csv_landings",
        stream_files(staging.spark, source, bool(target.interval)),
        load_batch,
    )


def stream_clean_history(history: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append history rows with a non-null stack, deduplicated across the entire stream."""
    deduplicated = deduplicate_stream(
        history.filter(has_required_columns("item_location"))
    )
    return target.maintain(
        CLEAN_HISTORY,
        deduplicated,
        lambda batch_df, txn: txn.append(CLEAN_HISTORY, batch_df),
    )


def stream_star_fact(
    extracts: Extracts, target: StreamTarget, codes: BusinessCodes = DEFAULT_CODES
) -> StreamingQuery:
    """Incrementally update the fact table. `extracts.item_location` is a stream; the other six extracts are static."""
    merger = FactMerger(extracts, target.store, codes)

    def merge_batch(history: DataFrame, batch_id: int) -> None:
        merger.merge(history, "stream", batch_id)

    return target.start(
        FACT, extracts.item_location.select("item_key", "stack"), merge_batch
    )
