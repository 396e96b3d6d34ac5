"""Read .xlsx workbooks in parallel.

A workbook is a zip archive and is not splittable, so each is decoded by one task; the format limits a
sheet to about a million rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from yardflow.sources import xlsx

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

ROWS_PER_BLOCK = 5_000
MAX_BUFFERED_BLOCKS = 20

BLOCK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "header": pa.list_(pa.string()),
        "rows": pa.list_(
            pa.struct({"row_no": pa.int32(), "cells": pa.list_(pa.string())})
        ),
    }
)


def decode_workbooks(files_df: DataFrame, first_sheet_only: bool = False) -> DataFrame:
    """Decode each file's `content` into blocks of sheet rows, each with its sheet's row 1 as `header`.

    Every selected sheet yields at least one block. A file with any decoding error, even in an
    unselected sheet, yields a single block with the error in `problem`.
    """
    schema = pa.schema(
        [*to_arrow_schema(files_df.drop("content").schema), *BLOCK_SCHEMA]
    )

    def iter_sheet_blocks(workbook: xlsx.Workbook) -> Iterator[dict]:
        for sheet_no, (sheet_name, part_name) in enumerate(workbook.sheets, start=1):
            rows = workbook.rows(part_name)
            if first_sheet_only and sheet_no > 1:
                deque(rows, maxlen=0)
                continue
            block = list(islice(rows, ROWS_PER_BLOCK))
            sheet_metadata = {
                "sheet_no": sheet_no,
                "sheet_name": sheet_name,
                "header": dict(reversed(block)).get(1, []),
            }
            yield {**sheet_metadata, "rows": block}
            while block := list(islice(rows, ROWS_PER_BLOCK)):
                yield {**sheet_metadata, "rows": block}

    def decode_file(content: bytes) -> Iterator[dict]:
        """Validate the whole file before emitting any block. Files too large to buffer are decoded twice."""
        try:
            workbook = xlsx.Workbook(content)
            buffered_blocks = deque(
                iter_sheet_blocks(workbook), maxlen=MAX_BUFFERED_BLOCKS
            )
        except xlsx.DECODING_ERRORS as error:
            return iter([{"problem": f"{type(error).__name__}: {error}", "rows": []}])
        return (
            iter(buffered_blocks)
            if len(buffered_blocks) < MAX_BUFFERED_BLOCKS
            else iter_sheet_blocks(workbook)
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, buffered_rows = [], 0
        for batch in batches:
            for file_metadata, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"], strict=True
            ):
                for block in decode_file(content.as_py()):
                    blocks.append(file_metadata | block)
                    buffered_rows += len(block["rows"])
                    if buffered_rows >= ROWS_PER_BLOCK:
                        yield pa.RecordBatch.from_pylist(blocks, schema)
                        blocks, buffered_rows = [], 0
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks, schema)

    return files_df.mapInArrow(decode_batches, from_arrow_schema(schema))


def explode_sheet_rows(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row, including headers: (file_path, sheet_no, sheet_name, row_no, cells)."""
    return blocks_df.select("file_path", "sheet_no", "sheet_name", F.inline("rows"))


def get_unreadable_workbooks(blocks_df: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with the `reason`."""
    return (
        blocks_df.dropna(subset=["problem"])
        .select("file_path", F.col("problem").alias("reason"))
        .distinct()
    )
