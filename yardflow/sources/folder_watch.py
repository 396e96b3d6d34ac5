"""A streaming source that signals when a delivery folder needs to be listed again.

Spark's file sources collect every file's status in one process, several times per batch, and track
every path seen. This source stores a single value as its offset and delegates listing to the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from yardflow.sources.task_files import ENTRY_COLUMNS, compute_folder_checksum


class _FolderChangeReader(DataSourceStreamReader):
    def __init__(self, location: str, keeps_running: bool) -> None:
        self.location = location
        self.keeps_running = keeps_running
        self.run = uuid.uuid4().hex

    def initialOffset(self) -> dict:
        return {"state": ""}

    def latestOffset(self) -> dict:
        return {
            "state": (
                compute_folder_checksum(self.location)
                if self.keeps_running
                else self.run
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(0)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield "", None


class FolderWatchDataSource(DataSource):
    """Emits the root entry for listing `location`: once per run, or once per change if `keeps_running` is set."""

    @classmethod
    def name(cls) -> str:
        return "yardflow_folder_watch"

    def schema(self) -> str:
        return ENTRY_COLUMNS

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderChangeReader(
            self.options["location"], self.options["keeps_running"] == "true"
        )
