"""Spark catalog tables, readable by name from any tool that shares the catalog."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yardflow.operators.relational import project_to_schema
from yardflow.sources.filesystem import Folder, OwnedFolder
from yardflow.sources.store import Snapshot

DELIVERY_PROPERTY = "yardflow.delivery."
DONE = "done"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


class Namespace:
    """A catalog database, created if missing. Its tables are external Parquet tables under `location`."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.location = Folder(spark, location).path
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(self.location)}"
        )

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def __contains__(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.spark.table(self._qualified(table))

    def _write_folder(self, df: DataFrame) -> str:
        folder = OwnedFolder(self.spark, f"{self.location}/table-").path
        df.write.parquet(folder)
        return folder

    def _point_at(self, table: str, schema: StructType, folder: str) -> None:
        """Set a table's location to `folder`. The table stays available to readers unless its schema changes."""
        name = self._qualified(table)
        if table in self and self.read(table).schema == schema.toNullable():
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder)}")
            self.spark.catalog.refreshTable(name)
            return
        if table in self:
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} has other columns, and dropping it would remove its files"
                )
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, folder, "parquet", schema)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            self._point_at(
                table,
                schema,
                self._write_folder(project_to_schema(self.spark.range(0), schema)),
            )

    def append(self, table: str, df: DataFrame, delivery_id: str) -> None:
        """Append a delivery to the named table exactly once. Concurrent writers to a table are not supported.

        A table property records the row count before the append and is set to `DONE` afterwards. If a run
        is interrupted in between, the retry compares row counts to determine whether the append happened.
        """
        name = self._qualified(table)
        key = DELIVERY_PROPERTY + quote(delivery_id, safe="")
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        delivery_states = {
            prop: state
            for prop, state in properties.items()
            if prop.startswith(DELIVERY_PROPERTY)
        }
        if delivery_states.get(key) == DONE:
            return
        if pending_keys := [
            prop
            for prop, state in delivery_states.items()
            if prop != key and state != DONE
        ]:
            raise RuntimeError(
                f"{name} is waiting for {pending_keys[0]} to be repeated"
            )

        def set_delivery_state(state: object) -> None:
            self.spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ({_quote_literal(key)} = '{state}')"
            )

        self.spark.catalog.refreshTable(name)
        current_count = self.read(table).count()
        appended_count = current_count - int(delivery_states.get(key, current_count))
        if not appended_count:
            set_delivery_state(current_count)
            project_to_schema(df, self.read(table).schema).write.insertInto(name)
        elif appended_count != df.count():
            raise RuntimeError(f"{name} holds a part of delivery {delivery_id}")
        set_delivery_state(DONE)

    def publish(self, snapshot: Snapshot, table: str) -> None:
        """Create or replace a catalog table from a snapshot. Single-folder tables are referenced, not copied."""
        folders = snapshot.folders(table)
        folder = (
            folders[0]
            if len(folders) == 1
            else self._write_folder(snapshot.read(table))
        )
        self._point_at(table, snapshot.schemas()[table], folder)
