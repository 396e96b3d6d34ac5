"""Named Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A versioned manifest, written last, lists the folders of each
table. Readers use the latest manifest, so partial writes from an interrupted job are never visible
and rerunning it is always safe. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardflow.operators.relational import create_empty_df
from yardflow.session import run_concurrently
from yardflow.sources.filesystem import Folder, OwnedFolder
from yardflow.sources.scratch import create_scratch_folder

MANIFESTS_DIR = "_manifests"
PARTITION_COLUMN = "stored_part"
UNPARTITIONED = "whole"


def get_affected_partitions(rows: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition values. `partition_expr` must have low cardinality, e.g. months or hash buckets."""
    return [row[0] for row in rows.select(partition_expr).distinct().collect()]


class Snapshot:
    """A view of a store's tables at one manifest version."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict) -> None:
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["tables"]

    def schemas(self) -> dict[str, StructType]:
        """Return each table's schema, keyed by table name."""
        return {
            name: StructType.fromJson(table["schema"])
            for name, table in sorted(self.manifest["tables"].items())
        }

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's Parquet folders, optionally limited to the given partitions."""
        if name not in self:
            raise LookupError(f"{self.root.path} has no table {name}")
        partition_folders = self.manifest["tables"][name]["parts"]
        partition_keys = (
            partition_folders if partitions is None else map(str, partitions)
        )
        return [
            f"{self.root.path}/{folder}"
            for key in partition_keys
            for folder in partition_folders.get(key, ())
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._read_folders(name, self.folders(name, partitions))

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.schemas()[name]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a named delivery, or the given micro-batch of a stream, has already been applied."""
        return batch_id <= self.manifest["applied"].get(source, -1)


class Transaction(Snapshot):
    """Written but uncommitted changes. Reads within the transaction see its own writes."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.spark, base.root, copy.deepcopy(base.manifest))
        self.manifest["version"] += 1
        self.written: list[OwnedFolder] = []

    def _write(
        self, name: str, rows: DataFrame, partition: Column | int | None
    ) -> dict[str, list[str]]:
        safe_name = re.sub(r"[^A-Za-z0-9]", "_", name)
        folder = OwnedFolder(self.spark, f"{self.root.path}/{safe_name}/")
        self.written.append(folder)
        relative_path = folder.path.removeprefix(f"{self.root.path}/")
        if not isinstance(partition, Column):
            rows.write.parquet(folder.path)
            return {
                UNPARTITIONED if partition is None else str(partition): [relative_path]
            }
        rows.withColumn(PARTITION_COLUMN, partition).hint(
            "rebalance", PARTITION_COLUMN
        ).write.partitionBy(PARTITION_COLUMN).parquet(folder.path)
        return {
            entry.removeprefix(f"{PARTITION_COLUMN}="): [f"{relative_path}/{entry}"]
            for entry in folder.matching(f"{PARTITION_COLUMN}=*")
        }

    def _parts_of(self, name: str, rows: DataFrame) -> dict[str, list[str]]:
        if name not in self:
            self.create(name, rows.schema)
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schemas()[name]
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"table {name} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return self.manifest["tables"][name]["parts"]

    def create(self, name: str, schema: StructType, keep_rows: bool = False) -> None:
        """Set a table's schema, including field metadata, and truncate the table unless `keep_rows` is set."""
        partition_folders = self.manifest["tables"][name]["parts"] if keep_rows else {}
        self.manifest["tables"][name] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": partition_folders,
        }

    def drop(self, names: Iterable[str]) -> None:
        """Drop tables if they exist. Their files are retained for readers of older snapshots."""
        for name in names:
            self.manifest["tables"].pop(name, None)

    def append(
        self, name: str, rows: DataFrame, partition: Column | int | None = None
    ) -> None:
        """Append rows to a table, creating it if needed. `partition` is an integer or a non-null integer column."""
        partition_folders = self._parts_of(name, rows)
        for key, folders in self._write(name, rows, partition).items():
            partition_folders.setdefault(key, []).extend(folders)

    def append_unseen(
        self, name: str, rows: DataFrame, partition_expr: Column
    ) -> DataFrame:
        """Append the distinct rows not yet in a table and read them back. Only affected partitions are scanned."""
        self._parts_of(name, rows)
        existing_df = self.read(name, get_affected_partitions(rows, partition_expr))
        existing_folders = set(self.folders(name))
        combined_df = rows.withColumn("_is_new", F.lit(True)).unionByName(
            existing_df.withColumn("_is_new", F.lit(False))
        )
        new_df = (
            combined_df.groupBy(rows.columns)
            .agg(F.bool_and("_is_new").alias("_is_new"))
            .filter("_is_new")
        )
        self.append(name, new_df.drop("_is_new"), partition_expr)
        return self._read_folders(
            name,
            [folder for folder in self.folders(name) if folder not in existing_folders],
        )

    def replace(
        self, name: str, rows: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Overwrite a table with `rows` and read it back."""
        self.create(name, rows.schema)
        self.append(name, rows, partition_expr)
        return self.read(name)

    def append_all(
        self, tables: Mapping[str, DataFrame], partition: int | None = None
    ) -> None:
        """Append to several independent tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.append(name, tables[name], partition), tables
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        for name, df in tables.items():
            self.create(name, df.schema)
        self.append_all(tables)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | int,
        partitions: Collection[int],
    ) -> None:
        """Overwrite the given `partitions` with `rows`, leaving other partitions untouched."""
        partition_folders = self._parts_of(name, rows)
        if UNPARTITIONED in partition_folders:
            raise ValueError(f"table {name} is not partitioned")
        written_partitions = self._write(name, rows, partition)
        if unexpected_partitions := written_partitions.keys() - set(
            map(str, partitions)
        ):
            raise ValueError(
                f"rows for {name} fall into parts {sorted(unexpected_partitions)}, which are not being replaced"
            )
        for value in partitions:
            partition_folders.pop(str(value), None)
        partition_folders.update(written_partitions)

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions by applying `merge_fn` to the union of their rows and `changes_df`.

        An unpartitioned table becomes partitioned on its first merge.
        """
        if name not in self:
            self.replace(name, merge_fn(changes_df), partition_expr)
        elif UNPARTITIONED in self._parts_of(name, changes_df):
            self.replace(
                name, merge_fn(self.read(name).unionByName(changes_df)), partition_expr
            )
        else:
            partitions = get_affected_partitions(changes_df, partition_expr)
            self.replace_parts(
                name,
                merge_fn(self.read(name, partitions).unionByName(changes_df)),
                partition_expr,
                partitions,
            )

    def mark_applied(self, source: str, batch_id: int = 0) -> None:
        """Mark a delivery or micro-batch as applied. The marker is committed atomically with the data."""
        self.manifest["applied"][source] = batch_id

    def forget_applied(self, prefix: str) -> None:
        """Clear the applied markers of all deliveries and streams whose names start with `prefix`."""
        applied = self.manifest["applied"]
        self.manifest["applied"] = {
            source: applied[source]
            for source in applied
            if not source.startswith(prefix)
        }


class TableStore:
    """A folder of tables, such as a staging area or a warehouse."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in shared scratch storage, deleted when its `scratch_scope` or the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, isolated from later updates."""
        manifest_path = self.root.last_matching(f"{MANIFESTS_DIR}/*.json")
        manifest = (
            json.loads(self.root.read_text(manifest_path))
            if manifest_path
            else {"version": 0, "tables": {}, "applied": {}}
        )
        return Snapshot(self.spark, self.root, manifest)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. If the block raises, its written files are deleted."""
        txn = Transaction(self.snapshot())
        try:
            yield txn
        except Exception:
            for folder in txn.written:
                folder.remove()
            raise
        self.publish(txn)

    def publish(self, txn: Transaction) -> None:
        """Commit a transaction by writing its manifest. Raises FileExistsError if another writer committed first."""
        self.root.create_text(
            f"{MANIFESTS_DIR}/{txn.manifest['version']:012d}.json",
            json.dumps(txn.manifest),
        )

    def unused_folders(self) -> list[str]:
        """List orphaned folders from superseded or killed runs. They are safe to delete while no job is running."""
        snapshot = self.snapshot()
        referenced_folders = {
            folder.partition(f"/{PARTITION_COLUMN}=")[0]
            for name in snapshot.schemas()
            for folder in snapshot.folders(name)
        }
        data_folders = (
            f"{self.root.path}/{entry}"
            for entry in self.root.matching("*/" + "[0-9a-f]" * 32)
        )
        return [folder for folder in data_folders if folder not in referenced_folders]
