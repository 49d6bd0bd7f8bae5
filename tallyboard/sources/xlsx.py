"""Executor-side xlsx parsing: unzip a workbook and extract the raw cells of one sheet.

Cells are returned as (kind, value) pairs. Conversion to dates, durations, numbers and nulls is handled by Spark
expressions in :mod:`tallyboard.functions.cells`. This module imports nothing from the package, so it can be
pickled by value and shipped to executors with the task.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched
from typing import IO
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa

TEXT, NUMBER, DURATION, DATE_1900, DATE_1904 = (
    "text",
    "number",
    "duration",
    "date_1900",
    "date_1904",
)

# Each file produces one metadata record (null ``src_row``) with its header cells and errors, then one per data row.
RECORD_SCHEMA = pa.schema(
    {
        "src_file": pa.string(),
        "received_at": pa.timestamp("us"),
        "src_row": pa.int64(),
        "cells": pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()})),
        "read_error": pa.string(),
        "absent_headers": pa.list_(pa.string()),
    }
)
RECORDS_PER_BATCH = 10_000
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
EMPTY_FILE_MESSAGE = "The file is empty"

# Built-in Office Open XML number format IDs for dates and time-only values.
DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
TIME_FORMAT_IDS = {*range(18, 22), 32, 33, *range(45, 48)}

_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[(?!h+\]|m+\]|s+\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cell = tuple[str, str]


def _classify_number_format(format_id: int, code: str | None, date_kind: str) -> str:
    if code is None:
        return (
            date_kind
            if format_id in DATE_FORMAT_IDS
            else DURATION if format_id in TIME_FORMAT_IDS else NUMBER
        )
    format_chars = set(_FORMAT_LITERAL_PATTERN.sub("", code.lower()).partition(";")[0])
    if format_chars & {"d", "y"}:
        return date_kind
    if format_chars & {"h", "s", "["}:
        return DURATION
    return date_kind if "m" in format_chars else NUMBER


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string element's plain text or concatenated rich-text runs, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    index = (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )
    if not 0 <= index < MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return index


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            path
        )
    return targets


def _classify_styles(styles: ElementTree.Element, date_kind: str) -> dict[str, str]:
    """Map each cell style index to its value kind: number, date or duration."""
    custom_formats = styles.iterfind("{*}numFmts/{*}numFmt")
    format_codes = {
        int(entry.attrib["numFmtId"]): entry.get("formatCode")
        for entry in custom_formats
    }
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_index): _classify_number_format(
            format_id, format_codes.get(format_id), date_kind
        )
        for style_index, format_id in enumerate(format_ids)
    }


class _ChecksumArchive(zipfile.ZipFile):
    """ZIP archive that tracks unread parts. Reading verifies a part's checksum, so only these need a separate pass."""

    def __init__(self, content: bytes):
        super().__init__(io.BytesIO(content))
        self._unread = set(self.namelist())

    def open(self, name: str, *args, **kwargs) -> IO[bytes]:
        self._unread.discard(name)
        return super().open(name, *args, **kwargs)

    def verify_unread(self) -> None:
        for name in sorted(self._unread):
            with self.open(name) as part:
                while part.read(2**20):
                    pass


class _WorkbookReader:
    """Workbook reader that preloads shared strings and styles. Raises when opening or reading a corrupt file."""

    def __init__(self, content: bytes):
        self._archive = _ChecksumArchive(content)
        workbook_path = _read_relationships(self._archive, "")["officeDocument"]
        self._book = ElementTree.fromstring(self._archive.read(workbook_path))
        self._parts = _read_relationships(self._archive, workbook_path)
        self._namespace = self._book.tag.removesuffix("workbook")
        self._strings = [
            _extract_text(item)
            for item in self._optional_part("sharedStrings").iterfind("{*}si")
        ]
        is_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in self._book.iterfind("{*}workbookPr")
        )
        self._kinds = _classify_styles(
            self._optional_part("styles"), DATE_1904 if is_1904_epoch else DATE_1900
        )

    def _optional_part(self, kind: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            self._archive.read(self._parts[kind])
            if kind in self._parts
            else "<absent/>"
        )

    def _sheet(self, active: bool) -> str:
        sheet_paths = [
            self._archive.getinfo(self._parts[rel_id]).filename
            for sheet in self._book.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]
        view = self._book.find("{*}bookViews/{*}workbookView")
        return sheet_paths[
            int(view.get("activeTab", 0)) if active and view is not None else 0
        ]

    def _cell(self, element: ElementTree.Element) -> Cell | None:
        """Parse a cell, using the cached result for formulas. Return ``None`` for empty and error cells."""
        cell_type = element.get("t", "n")
        value = element.findtext(f"{self._namespace}v")
        if cell_type == "inlineStr":
            inline = element.find(f"{self._namespace}is")
            return None if inline is None else (TEXT, _extract_text(inline))
        if cell_type == "str" and value is not None:
            return TEXT, value
        if cell_type == "e" or not value:
            return None
        if cell_type == "s":
            return TEXT, self._strings[int(value)]
        if cell_type == "b":
            return TEXT, "FALSE" if value == "0" else "TRUE"
        if cell_type == "d":
            return TEXT, value.removesuffix("Z").partition(".")[0].replace("T", " ")
        number_text = (
            str(int(value))
            if value.isdigit()
            else np.format_float_positional(float(value) + 0.0, trim="-")
        )
        return self._kinds.get(element.get("s", "0"), NUMBER), number_text

    def rows(self, active_sheet: bool) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield (row number, cells by column index) for each non-empty row of the active or first sheet."""
        row_tag = f"{self._namespace}row"
        cell_tag = f"{self._namespace}c"
        column_index, row_no = cache(_column_index), 0
        for _, row in ElementTree.iterparse(
            self._archive.open(self._sheet(active_sheet))
        ):
            if row.tag != row_tag:
                continue
            # A row or cell without an explicit reference directly follows the previous one.
            row_no = int(row.get("r", row_no + 1))
            index = -1
            cells = {}
            if not 1 <= row_no <= MAX_ROWS:
                raise ValueError(f"no such row: {row_no}")
            for element in row.findall(cell_tag):
                letters = element.get("r", "").rstrip("0123456789")
                index = column_index(letters) if letters else index + 1
                if cell := self._cell(element):
                    cells[index] = cell
            row.clear()
            if cells:
                yield row_no, cells
        self._archive.verify_unread()


def _to_dense_row(cells: dict[int, Cell]) -> list[Cell | None]:
    return [cells.get(index) for index in range(max(cells, default=-1) + 1)]


def _header_positions(header: dict[int, Cell]) -> dict[str, int]:
    """Map each normalized header to its column index, keeping the leftmost of any duplicates."""
    positions = {}
    for index, (kind, value) in sorted(header.items()):
        if kind == TEXT:
            positions.setdefault(
                value.replace("\N{NO-BREAK SPACE}", " ").strip(), index
            )
    return positions


def _read_record_batches(
    file: dict, keep_rows: bool, require_headers: bool
) -> list[pa.RecordBatch]:
    """Read a file into record batches, selecting the columns in ``headers``, or all columns if it is empty.

    Rows are buffered as compact Arrow batches until the entire sheet has been read without errors.
    """
    content, header_row, headers = (
        file["file_bytes"],
        file["header_row"],
        file["headers"],
    )
    header, positions = {}, {}

    def build_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
        rows_with_lineage = [
            (file["src_file"], file["received_at"], *row) for row in rows
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows_with_lineage, pa.struct(RECORD_SCHEMA))
        )

    def iter_data_rows() -> Iterator[tuple]:
        nonlocal header, positions
        for row_no, cells in _WorkbookReader(content).rows(
            active_sheet=header_row is None
        ):
            if row_no == header_row:
                header, positions = cells, _header_positions(cells)
            elif keep_rows and row_no > (header_row or 0):
                yield row_no, [
                    cells.get(positions.get(name)) for name in headers
                ] or _to_dense_row(cells), None, None

    try:
        data_batches = [
            build_batch(chunk) for chunk in batched(iter_data_rows(), RECORDS_PER_BATCH)
        ]
    except _CORRUPT_FILE_ERRORS as error:
        return [
            build_batch(
                [
                    (
                        None,
                        None,
                        (
                            f"{type(error).__name__}: {error}"
                            if content
                            else EMPTY_FILE_MESSAGE
                        ),
                        None,
                    )
                ]
            )
        ]
    missing = [name for name in headers if require_headers and name not in positions]
    return [
        build_batch([(None, _to_dense_row(header), None, missing)]),
        *([] if missing else data_batches),
    ]


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    keep_rows: bool = True,
    require_headers: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Decode batches of files into :data:`RECORD_SCHEMA` batches, holding one large file in memory at a time."""
    buffer, row_count = [], 0
    for file in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    ):
        for record_batch in _read_record_batches(file, keep_rows, require_headers):
            buffer.append(record_batch)
            row_count += len(record_batch)
            if row_count >= RECORDS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
