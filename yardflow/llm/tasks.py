"""Helpers for running numpy code on the executors, over Arrow batches of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardflow.llm.arrays import bounded_slices
from yardflow.sources.scratch import create_app_scratch_folder

# One array or list per field of the output schema.
Columns = Sequence[object]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors once per context, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(resources.files("yardflow"), "yardflow"):
            archive.writestr(path, source)
    folder = create_app_scratch_folder(spark)
    name = f"yardflow-{uuid.uuid4().hex}.zip"
    folder.create(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _initialized_contexts.add(spark.sparkContext)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, returning rows that match `schema_ddl`."""
    _prepare_session(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each Arrow batch independently, returning rows that match `schema_ddl`."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema_ddl,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each cogroup with rows on both sides. The caller must bound the group sizes."""
    _prepare_session(left.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def apply(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        results = (
            func(left_table, right_table)
            if len(left_table) and len(right_table)
            else ()
        )
        return pa.Table.from_batches(
            [_to_record_batch(columns, schema) for columns in results], schema
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(apply, schema_ddl)
    )


def apply_arrow_udf(
    spark: SparkSession,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[Columns]],
    schema_ddl: str,
) -> Column:
    """Compute one `schema_ddl` struct per row from `input_col`. Only that column is sent to the Python workers."""
    _prepare_session(spark)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compute(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_record_batch(columns, schema).to_struct_array()
                for columns in func(values)
            ]
        )

    return F.arrow_udf(compute, StructType.fromDDL(schema_ddl))(input_col)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) in chunks of about `CHUNK_BYTES`, never splitting a text."""
    for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield row_slice, texts[row_slice].to_pylist()


def apply_text_udf(
    spark: SparkSession, func: Callable[[list[bytes]], Columns], schema_ddl: str
) -> Column:
    """Build a struct column by applying `func` to text chunks. It must return one value per field for each text."""
    return apply_arrow_udf(
        spark,
        text_bytes(),
        lambda texts: (func(chunk) for _, chunk in iter_text_chunks(texts)),
        schema_ddl,
    )


def with_text_udf_columns(
    docs: DataFrame, func: Callable[[list[bytes]], Columns], schema_ddl: str
) -> DataFrame:
    """Add the struct fields returned by `apply_text_udf` as top-level columns."""
    results = apply_text_udf(docs.sparkSession, func, schema_ddl)
    return docs.withColumns(
        {name: results[name] for name in StructType.fromDDL(schema_ddl).names}
    )


def map_texts(
    docs: DataFrame, func: Callable[[list[bytes]], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each chunk of texts, producing any number of rows per chunk."""
    return map_batches(
        docs.select(text_bytes()),
        lambda batch: (func(chunk) for _, chunk in iter_text_chunks(batch["text"])),
        schema_ddl,
    )
