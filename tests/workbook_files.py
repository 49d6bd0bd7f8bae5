"""Test helpers that build small xlsx files and parse the sample workbooks with regular expressions."""

from __future__ import annotations

import datetime as dt
import html
import io
import re
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from string import ascii_uppercase

import pyarrow.parquet as pq

from tallyboard.sources.catalog import DELIVERY_WORKBOOKS, NUMBER, TIME, Field, Workbook

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_NULL_MARKERS = {"", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan", "None"}

DATE_STYLE, DURATION_STYLE = 1, 2
CUSTOM_FORMATS = (
    '0.00" h"',
    r"dd/mm/yyyy\ hh:mm",
    "[h]:mm",
    r"[Red]0.0\ \d",
    "mmm",
    "General",
)
FIRST_CUSTOM_STYLE = 3


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def _build_relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    body = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{body}</Relationships>'


def build_workbook_parts(
    *sheets: Sequence[Sequence],
    active: int = 0,
    from_1904: bool = False,
    shared: bool = True,
) -> dict[str, str]:
    """Build a workbook's XML parts, keyed by archive path. Sheet files are numbered in reverse tab order."""
    shared_strings: list[str] = []
    epoch = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)

    def encode_cell(value: object) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, dt.datetime):
            return RawCell(
                f's="{DATE_STYLE}"', f"<v>{(value - epoch) / dt.timedelta(days=1)}</v>"
            )
        if isinstance(value, dt.timedelta):
            return RawCell(
                f's="{DURATION_STYLE}"', f"<v>{value / dt.timedelta(days=1)}</v>"
            )
        if not isinstance(value, str):
            return RawCell("", f"<v>{value}</v>")
        text_xml = f'<t xml:space="preserve">{html.escape(value)}</t>'
        if not shared:
            return RawCell('t="inlineStr"', f"<is>{text_xml}</is>")
        shared_strings.append(f"<si>{text_xml}</si>")
        return RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = (
            (letter, encode_cell(value))
            for letter, value in zip(ascii_uppercase, values)
            if value is not None
        )
        body = "".join(
            f'<c r="{letter}{row_number}" {cell.attributes}>{cell.content}</c>'
            for letter, cell in cells
        )
        return f'<row r="{row_number}">{body}</row>' if values else ""

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    parts = {
        f"xl/{path}": (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{''.join(build_row_xml(*row) for row in enumerate(rows, 1))}"
            "</sheetData></worksheet>"
        )
        for path, rows in zip(sheet_paths, sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="S{n}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n in range(len(sheets))
    )
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode="{html.escape(code)}"/>'
        for n, code in enumerate(CUSTOM_FORMATS, 164)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{n}"/>'
        for n in (0, 22, 46, *range(164, 164 + len(CUSTOM_FORMATS)))
    )
    return parts | {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/>'
            f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [
                *(("worksheet", path) for path in sheet_paths),
                ("styles", "/xl/styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ]
        ),
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>",
    }


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(*sheets: Sequence[Sequence], **options) -> bytes:
    return zip_parts(build_workbook_parts(*sheets, **options))


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def parse_sample_cells(
    content: bytes, active: bool
) -> dict[int, dict[int, object]] | None:
    """Return cell values keyed by row and column, or None if the file is unreadable.

    Only supports the markup and styles used in the sample files.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    workbook_xml = parts["xl/workbook.xml"]
    rel_id = re.findall(r'r:id="(\w+)"', workbook_xml)[
        int(re.search(r'activeTab="(\d+)"', workbook_xml)[1]) if active else 0
    ]
    sheet_xml = parts[
        "xl/"
        + re.search(
            rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    epoch = (
        dt.datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else dt.datetime(1899, 12, 30)
    )

    rows: dict[int, dict[int, object]] = {}
    for letter, row_number, attributes, body in re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.S
    ):
        raw_value = "".join(re.findall("<v>(.*?)</v>", body))
        if 't="e"' in attributes:
            continue
        if "t=" in attributes:
            value = html.unescape(
                re.sub(
                    "<[^>]+>",
                    "",
                    shared_strings[int(raw_value)] if 't="s"' in attributes else body,
                )
            )
        elif re.search('s="[123]"', attributes):
            value = epoch + dt.timedelta(seconds=round(float(raw_value) * 86400))
        elif re.search('s="[45]"', attributes):
            value = dt.timedelta(seconds=round(float(raw_value) * 86400))
        else:
            value = float(raw_value)
        rows.setdefault(int(row_number), {})[ascii_uppercase.index(letter) + 1] = value
    return rows


def as_text(value: object) -> str | None:
    if isinstance(value, dt.timedelta):
        seconds = int(value.total_seconds())
        return f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    if isinstance(value, float):
        return str(value).removesuffix(".0")
    return None if value is None else str(value)


def _cast_to_field_type(value: object, field: Field) -> object:
    if field.data_type == NUMBER:
        return (
            float(value) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", str(value)) else None
        )
    if field.data_type != TIME:
        return as_text(value)
    for timestamp_format in (
        date + time
        for date in ("%Y-%m-%d", "%m/%d/%Y")
        for time in ("", " %H:%M", " %H:%M:%S")
    ):
        try:
            return dt.datetime.strptime(str(value).strip(), timestamp_format)
        except ValueError:
            continue
    return None


@dataclass
class SampleFile:
    """An archived upload whose file name matches a delivery workbook."""

    path: str
    received_at: dt.datetime
    book: Workbook
    cells: dict[int, dict[int, object]] | None

    @property
    def header_cells(self) -> list[tuple[int, str, str]]:
        """The column number, raw text and normalized text of each header."""
        row = self.cells.get(self.book.banner_rows + 1, {})
        return [
            (column, raw, raw.replace("\xa0", " ").strip())
            for column, raw in row.items()
            if isinstance(raw, str)
        ]

    @property
    def absent_headers(self) -> int | None:
        return (
            None
            if self.cells is None
            else len(set(self.book.headers) - {name for *_, name in self.header_cells})
        )

    def rows(self) -> list[tuple]:
        """Return rows matching the source table schema, or an empty list if the file is invalid."""
        if self.absent_headers != 0:
            return []
        if not self.book.headers:
            return [
                (
                    self.path,
                    row_number,
                    self.received_at,
                    dt.date(2023, 1, 1),
                    [as_text(row.get(column)) for column in range(1, max(row) + 1)],
                )
                for row_number, row in self.cells.items()
            ]
        column_by_header = {
            name: column for column, _, name in reversed(self.header_cells)
        }
        fields, records = self.book.source.fields, []
        for row_number, row in self.cells.items():
            values = [
                (
                    None
                    if (value := row.get(column_by_header.get(field.header)))
                    in _NULL_MARKERS
                    else value
                )
                for field in fields
            ]
            if row_number > self.book.banner_rows + 1 and any(
                value is not None for value in values
            ):
                typed_values = (
                    self.book.implied(field.name) or _cast_to_field_type(value, field)
                    for value, field in zip(values, fields)
                )
                records.append((self.path, row_number, self.received_at, *typed_values))
        return records


def load_sample_files(folder: str) -> list[SampleFile]:
    workbooks_by_name = {
        workbook.file_name: workbook for workbook in DELIVERY_WORKBOOKS
    }
    return [
        SampleFile(
            row["src_file"],
            row["received_at"],
            workbook,
            parse_sample_cells(row["file_bytes"], active=not workbook.headers),
        )
        for row in pq.read_table(Path(folder, "workbooks.parquet")).to_pylist()
        if (workbook := workbooks_by_name.get(row["src_file"].rpartition("/")[2]))
    ]
