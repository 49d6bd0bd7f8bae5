"""Executor-side I/O for upload folders: listing, reading and writing files.

This module imports nothing from the package, so it can be pickled by value and shipped to executors with the task.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

ENTRY_SCHEMA = pa.schema(
    {
        "src_file": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)


def _open(uri: str) -> tuple[FileSystem, FileInfo, str]:
    """Resolve ``uri`` to its filesystem, file info and root directory. The root of a file is its parent."""
    fs, path = FileSystem.from_uri(uri)
    target = fs.get_file_info(path)
    return fs, target, posixpath.dirname(path) if target.is_file else path


def _build_entry_batch(file_infos: list[FileInfo], root: str) -> pa.RecordBatch:
    prefix_len = len(root.rstrip("/")) + 1
    rows = [
        (info.path[prefix_len:], info.type == FileType.Directory, info.mtime, info.size)
        for info in file_infos
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(ENTRY_SCHEMA)))


def list_top(_: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """Yield the top-level entries under ``uri``, or a single entry if it points to a file."""
    fs, target, root = _open(uri)
    yield _build_entry_batch(
        [target] if target.is_file else fs.get_file_info(FileSelector(root)), root
    )


def list_below(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """Yield the input entries and a recursive listing of each directory among them."""
    fs, _, root = _open(uri)
    for batch in batches:
        yield batch.cast(ENTRY_SCHEMA)
        for name in batch["src_file"].filter(batch["is_folder"]).to_pylist():
            yield _build_entry_batch(
                fs.get_file_info(FileSelector(f"{root}/{name}", recursive=True)), root
            )


def _read(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def read_files(names: pa.Array, uri: str) -> pa.Array:
    """Read the contents of the named files into a binary array."""
    fs, _, root = _open(uri)
    return pa.array(
        (_read(fs, f"{root}/{name}") for name in names.to_pylist()), pa.binary()
    )


def read_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches with ``file_bytes`` read lazily from ``location``, one file at a time."""
    cached_open = cache(_open)
    for batch in batches:
        for index, location in enumerate(batch["location"]):
            fs, _, root = cached_open(location["folder"].as_py())
            content = _read(fs, f"{root}/{location['name'].as_py()}")
            yield batch.slice(index, 1).append_column(
                "file_bytes", pa.array([content], pa.binary())
            )


def write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``file_bytes`` to its ``src_file`` path, relative to ``uri``."""
    fs, _, root = _open(uri)
    for batch in batches:
        for name, content in zip(batch["src_file"], batch["file_bytes"]):
            path = f"{root}/{name.as_py()}"
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_py())
        yield batch.select(["src_file"])
