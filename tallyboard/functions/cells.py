"""Parse spreadsheet cells as text, numbers and timestamps.

A *stored* cell is a struct of its ``kind`` and the raw ``value`` from the file. :func:`read_cell` parses it
once, after which casting it to any declared type is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, format_string, struct, when
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallyboard.functions.dates import (
    ISO_DATE,
    MONTH_FIRST,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    normalize_timestamp,
    add_seconds,
)
from tallyboard.functions.numbers import parse_decimal
from tallyboard.sources.xlsx import DATE_1900, DATE_1904, DURATION

# Placeholders that users and export tools write for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Excel's 1900 date system assigns serial 60 to the nonexistent 29 February 1900.
_EXCEL_1900_LEAP_DAY_SERIAL = 60
# Date serials that fall within the years 1 to 9999 in both date systems.
_VALID_SERIAL_RANGE = (-693_593, 2_957_003)


def _serial_to_seconds(cell: Column) -> Column:
    return floor(cell["value"].cast("double") * SECONDS_PER_DAY + 0.5)


def _decode_date_cell(cell: Column) -> Column:
    serial = cell["value"].cast("double")
    epoch = (
        when(cell["kind"] == DATE_1904, timestamp_ntz_literal("1904-01-01"))
        .when(
            (serial > 0) & (serial < _EXCEL_1900_LEAP_DAY_SERIAL),
            timestamp_ntz_literal("1899-12-31"),
        )
        .otherwise(timestamp_ntz_literal("1899-12-30"))
    )
    timestamp = when(
        serial.between(*_VALID_SERIAL_RANGE),
        add_seconds(epoch, _serial_to_seconds(cell)),
    )
    return when(cell["kind"].isin(DATE_1900, DATE_1904), timestamp)


def _format_duration_cell(cell: Column) -> Column:
    signed_seconds = _serial_to_seconds(cell)
    seconds = F.abs(signed_seconds)
    sign = when(signed_seconds < 0, "-").otherwise("")
    hours = floor(seconds / SECONDS_PER_HOUR)
    minutes = floor(seconds / 60) % 60
    return when(
        cell["kind"] == DURATION,
        format_string("%s%d:%02d:%02d", sign, hours, minutes, seconds % 60),
    )


def read_cell(stored: Column) -> Column:
    """Parse a stored cell into a struct of ``kind``, ``text``, ``number`` and ``filled``.

    Text is unchanged, dates are formatted as ``yyyy-MM-dd HH:mm:ss``, durations as ``H:MM:SS`` and other numbers as
    plain digits. Numbers keep their value regardless of display format. ``filled`` is false for missing-value
    markers. Empty cells and error cells are null.
    """
    value = stored["value"]
    cell = struct(
        stored["kind"].alias("kind"),
        coalesce(
            _decode_date_cell(stored).cast("string"),
            _format_duration_cell(stored),
            value,
        ).alias("text"),
        parse_decimal(value).alias("number"),
        (~value.isin(*MISSING_MARKERS)).alias("filled"),
    )
    return when(stored.isNotNull(), cell)


def cast_cell(
    cell: Column, data_type: DataType, formats: Sequence[str] = MONTH_FIRST
) -> Column:
    """Cast a cell from :func:`read_cell` to ``data_type``, returning null if the value is missing or cannot be cast.

    Dates and timestamps are parsed from date-formatted cells or text matching one of ``formats``.
    """
    if isinstance(data_type, NumericType):
        value = cell["number"]
    elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        value = normalize_timestamp(cell["text"], [ISO_DATE, *formats])
    else:
        value = when(cell["filled"], cell["text"])
    return value.try_cast(data_type)
