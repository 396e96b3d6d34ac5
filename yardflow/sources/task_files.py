"""List and read source files inside Spark tasks using Arrow filesystems."""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Hadoop URI schemes mapped to their Arrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

BATCH_BYTES = 8 << 20
BATCH_ENTRIES = 10_000
PEEK_BYTES = 1 << 16

ENTRY_COLUMNS = "file_path string, length long"
ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "length": pa.int64()})


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    scheme, host, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


def list_entries(
    location: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder (an entry with a null `length`) into its contents. Files pass through unchanged."""
    filesystem, root = _resolve_filesystem(location)
    for batch in batches:
        yield batch.drop_null()
        pending_folders = batch.filter(batch["length"].is_null())[
            "file_path"
        ].to_pylist()
        entries = []
        while pending_folders:
            folder = pending_folders.pop()
            for entry in filesystem.get_file_info(
                FileSelector(posixpath.join(root, folder))
            ):
                path = posixpath.join(folder, entry.base_name)
                is_folder = entry.type == FileType.Directory
                if recursive and is_folder:
                    pending_folders.append(path)
                else:
                    entries.append(
                        {"file_path": path, "length": None if is_folder else entry.size}
                    )
            if len(entries) >= BATCH_ENTRIES or not pending_folders:
                yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)
                entries = []


def compute_folder_checksum(location: str) -> str:
    """Compute a checksum of all file paths and sizes under a folder, without holding the full listing in memory."""
    root_batch = pa.RecordBatch.from_pylist([{"file_path": ""}], ENTRY_SCHEMA)
    files = (
        file
        for batch in list_entries(location, True, iter([root_batch]))
        for file in batch.to_pylist()
    )
    return hex(
        sum(
            int.from_bytes(
                hashlib.blake2b(repr(file).encode(), digest_size=16).digest()
            )
            for file in files
        )
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the byte offset of the first line starting at or after `offset`, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(PEEK_BYTES, offset - 1)
        if (line_end := chunk.find(b"\n")) >= 0:
            return offset + line_end
        offset += len(chunk)
    return min(offset, file.size())


def read_ranges(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a `content` column with the lines of each `file_path` that begin in the byte range [`start`, `stop`)."""
    filesystem, root = _resolve_filesystem(location)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for ranges_read, byte_range in enumerate(
            batch.select(["file_path", "start", "stop"]).to_pylist(), start=1
        ):
            with filesystem.open_input_file(
                posixpath.join(root, byte_range["file_path"])
            ) as file:
                start, stop = _find_line_start(
                    file, byte_range["start"]
                ), _find_line_start(file, byte_range["stop"])
                contents.append(file.read_at(stop - start, start))
            buffered_bytes += stop - start
            if buffered_bytes >= BATCH_BYTES or ranges_read == len(batch):
                yield batch[ranges_read - len(contents) : ranges_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
