"""Read xlsx workbooks in parallel.

Workbooks are not splittable and a sheet is limited to about a million rows, so parallelism comes from the number
of files. The Python decoder only extracts raw cells; casting and all downstream processing use Spark expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    desc,
    get,
    lit,
    min_by,
    posexplode,
    raise_error,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tallyboard.functions.cells import cast_cell, read_cell
from tallyboard.functions.dates import MONTH_FIRST
from tallyboard.functions.text import normalize_header
from tallyboard.scratch import materialize_with_metrics
from tallyboard.sources import folders, xlsx
from tallyboard.sources.catalog import (
    LINEAGE_COLUMNS,
    NUMBER,
    TEXT,
    TIME,
    Field,
    Workbook,
)
from tallyboard.sources.uploads import file_name, scan_uploads

log = logging.getLogger(__name__)

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

OK = "ok"
BAD_HEADER = "bad_header"
UNREADABLE = "unreadable"
MISSING = "missing"

# Exclude the lock files that spreadsheet applications create next to open workbooks.
WORKBOOK_PATTERN = "[!~]*.xlsx"


def _decode(
    uploads: DataFrame, header_row: Column, headers: Column, **options: bool
) -> DataFrame:
    needs_read = "file_bytes" not in uploads.columns
    files = uploads.select(
        "src_file",
        "received_at",
        "location" if needs_read else "file_bytes",
        header_row.cast("int").alias("header_row"),
        headers.cast("array<string>").alias("headers"),
    )
    schema = from_arrow_schema(xlsx.RECORD_SCHEMA, prefer_timestamp_ntz=True)
    read = folders.read_each if needs_read else iter
    decode = partial(xlsx.decode_batches, **options)
    records = files.mapInArrow(lambda batches: decode(read(batches)), schema)
    return records.withColumn("cells", transform("cells", read_cell))


def lookup_by_file_name(mapping: Mapping[str, object]) -> Column:
    """Look up each row's file name in ``mapping``, returning null if there is no match."""
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(lookup_map, file_name())


def decode_workbooks(
    uploads: DataFrame,
    workbooks: Sequence[Workbook],
    keep_rows: bool = True,
    all_columns: bool = False,
) -> DataFrame:
    """Decode uploads that match ``workbooks`` by file name, keeping only declared columns unless ``all_columns``.

    Returns :data:`tallyboard.sources.xlsx.RECORD_SCHEMA` rows with parsed cells. An invalid file produces an error
    record and no data rows.
    """
    header_rows = {
        book.file_name: book.banner_rows + 1 if book.headers else None
        for book in workbooks
    }
    headers = {
        book.file_name: [] if all_columns else book.headers for book in workbooks
    }
    matched = uploads.where(file_name().isin(*headers))
    return _decode(
        matched,
        lookup_by_file_name(header_rows),
        lookup_by_file_name(headers),
        keep_rows=keep_rows,
    )


def _error_reason() -> Column:
    header_error = concat(lit("Absent headers: "), array_join("absent_headers", "; "))
    return coalesce("read_error", when(size("absent_headers") > 0, header_error))


def get_file_statuses(records: DataFrame) -> DataFrame:
    """Return one row per decoded file with its ``status``, ``absent_headers`` and error ``reason``, if any."""
    status = (
        when(col("read_error").isNotNull(), UNREADABLE)
        .when(_error_reason().isNotNull(), BAD_HEADER)
        .otherwise(OK)
    )
    return records.where(col("src_row").isNull()).select(
        "src_file",
        status.alias("status"),
        "absent_headers",
        _error_reason().alias("reason"),
    )


def find_invalid_files(records: DataFrame) -> DataFrame:
    """Return the files that are unreadable or missing a header, with the error reason."""
    return (
        get_file_statuses(records)
        .where(col("status") != OK)
        .select("src_file", "status", "reason")
    )


def extract_typed_rows(
    records: DataFrame, fields: Sequence[Field], formats: Sequence[str] = MONTH_FIRST
) -> DataFrame:
    """Return data rows with at least one non-empty field, casting each field to its declared type."""
    typed_columns = (
        cast_cell(get("cells", index), field.data_type, formats).alias(field.name)
        for index, field in enumerate(fields)
    )
    non_empty_rows = records.where(
        col("src_row").isNotNull() & array_contains("cells.filled", True)
    )
    return non_empty_rows.select(*LINEAGE_COLUMNS, *typed_columns)


def extract_grid_rows(records: DataFrame) -> DataFrame:
    """Return the rows of headerless files, with ``cells`` as an array of strings in column order."""
    return records.where(col("src_row").isNotNull()).select(
        *LINEAGE_COLUMNS, col("cells.text").alias("cells")
    )


def infer_column_types(records: DataFrame, *group_by: Column) -> DataFrame:
    """Count values by type and infer a ``data_type`` for each ``header``. Expects files decoded with all columns.

    If a file has duplicate headers, the leftmost is used, consistent with how columns are read.
    """
    cell = col("cell")
    is_header = col("src_row").isNull()
    has_value = ~is_header & cell["filled"]
    kind = cell["kind"]
    count_conditions = {
        "value_count": has_value,
        "numbers": has_value & kind.isin(xlsx.NUMBER, xlsx.DURATION),
        "times": has_value & kind.isin(xlsx.DATE_1900, xlsx.DATE_1904),
    }
    data_type = (
        when(col("value_count") == 0, "string")
        .when(col("numbers") == col("value_count"), "double")
        .when(col("times") == col("value_count"), "timestamp_ntz")
        .otherwise("string")
    )
    return (
        records.select(
            "src_file", "src_row", posexplode("cells").alias("index", "cell")
        )
        .groupBy("src_file", "index")
        .agg(
            F.max(
                when(is_header & (kind == xlsx.TEXT), normalize_header(cell["text"]))
            ).alias("header"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .where(col("header") != "")
        .groupBy("src_file", "header")
        .agg(
            F.min("index").alias("index"),
            *(min_by(name, "index").alias(name) for name in count_conditions),
        )
        .groupBy(*group_by, "header")
        .agg(
            (F.min("index") + 1).alias("min_column"),
            count("*").alias("files"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        .withColumn("data_type", data_type)
    )


def _infer_fields(records: DataFrame) -> list[Field]:
    """Infer a field per distinct header across all files, resolving case-insensitive name collisions with a suffix."""
    inferred = (
        infer_column_types(records)
        .orderBy(desc("files"), "min_column", "header")
        .take(xlsx.MAX_COLUMNS + 1)
    )
    if len(inferred) > xlsx.MAX_COLUMNS:
        raise ValueError(
            f"The workbooks have more than {xlsx.MAX_COLUMNS} different headers; give a schema"
        )
    types = {"string": TEXT, "double": NUMBER, "timestamp_ntz": TIME}
    fields, used_names = [], set(LINEAGE_COLUMNS)
    for column in inferred:
        name, suffix = column.header, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{column.header} ({suffix})"
        used_names.add(name.lower())
        fields.append(Field(name, types[column.data_type], column.header))
    return fields


def _handle_invalid_files(
    records: DataFrame, strict: bool, quarantine: str | None
) -> DataFrame:
    """Fail on invalid files if ``strict`` with no ``quarantine`` path; otherwise warn and optionally quarantine."""
    if strict and quarantine is None:
        error_expr = raise_error(concat("src_file", lit(": "), _error_reason()))
        return records.withColumn(
            "src_row",
            when(_error_reason().isNull(), col("src_row")).otherwise(error_expr),
        )
    records, metrics = materialize_with_metrics(
        records,
        faults=count(_error_reason()),
        first=min_by("src_file", _error_reason()),
    )
    if quarantine is not None:
        find_invalid_files(records).write.mode("append").parquet(quarantine)
    if metrics["faults"]:
        log.warning(
            "Skipped %d faulty workbooks, such as %s",
            metrics["faults"],
            metrics["first"],
        )
    return records


def scan_workbooks_offset(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    skip_rows: int,
    pattern: str = WORKBOOK_PATTERN,
    strict: bool = True,
    formats: Sequence[str] = MONTH_FIRST,
    quarantine: str | None = None,
) -> DataFrame:
    """Read the first sheet of every workbook under ``path``, skipping ``skip_rows`` rows before the header.

    Schema fields are matched to headers by name, regardless of column order. Without a schema, an initial pass infers
    headers and types across all files, and columns missing from a file are filled with nulls.

    If ``strict``, the job fails with the offending path when no file matches, a file is unreadable or a header is
    missing; otherwise invalid files are skipped with a warning. With a ``quarantine`` path, invalid files never fail
    the job and are recorded in the table at that path.
    """
    uploads = scan_uploads(spark, path, pattern, required=strict, with_bytes=False)
    header_row = lit(skip_rows + 1)
    if schema is None:
        fields = _infer_fields(_decode(uploads, header_row, array()))
    else:
        fields = [Field(field.name, field.dataType, field.name) for field in schema]
    records = _decode(
        uploads,
        header_row,
        lit([field.header for field in fields]),
        require_headers=bool(schema),
    )
    return extract_typed_rows(
        _handle_invalid_files(records, strict, quarantine), fields, formats
    )


def scan_workbooks(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    pattern: str = WORKBOOK_PATTERN,
    strict: bool = True,
    formats: Sequence[str] = MONTH_FIRST,
    quarantine: str | None = None,
) -> DataFrame:
    """Read workbooks whose first row is the header. See :func:`scan_workbooks_offset`."""
    return scan_workbooks_offset(
        spark, path, schema, 0, pattern, strict, formats, quarantine
    )


def scan_cell_grid(
    spark: SparkSession,
    path: str,
    pattern: str = WORKBOOK_PATTERN,
    strict: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Read the active sheet of every workbook under ``path`` as a text grid, using cached results for formulas."""
    records = _decode(
        scan_uploads(spark, path, pattern, required=strict, with_bytes=False),
        lit(None),
        array(),
    )
    return extract_grid_rows(_handle_invalid_files(records, strict, quarantine))
