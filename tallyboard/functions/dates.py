"""Date, timestamp and duration expressions. All results are independent of the session time zone."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    trunc,
    try_element_at,
    when,
)

from tallyboard.functions.names import ColumnOrName, as_column
from tallyboard.functions.text import WHITE_SPACE

ISO_DATE = "yyyy-MM-dd"
MONTH_FIRST = (ISO_DATE, "M/d/yyyy")
DAY_FIRST = (ISO_DATE, "d/M/yyyy")

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "1970-01-01"

_DATE_FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>0[1-9]|1[0-2])",
    "M": "(?<month>0?[1-9]|1[0-2])",
    "dd": "(?<day>0[1-9]|[12][0-9]|3[01])",
    "d": "(?<day>0?[1-9]|[12][0-9]|3[01])",
}
_TIME_OF_DAY_PATTERN = "(?<time> (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
_WHITESPACE_PATTERN = (
    "[" + "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE) + "]*+"
)
_DURATION_PATTERN = rf"\A{_WHITESPACE_PATTERN}((?:[0-9]+ days )?[0-9]+:[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?){_WHITESPACE_PATTERN}\z"

# Fast path: most dates match this pattern, and casting them costs a quarter as much as the full regex parse.
_STRICT_ISO_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _date_format_to_regex(date_format: str) -> str:
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    if sorted(token[0] for token in tokens if token in _DATE_FIELD_PATTERNS) != [
        "M",
        "d",
        "y",
    ]:
        raise ValueError(
            f"Date format {date_format!r} needs yyyy, M or MM, and d or dd, once each"
        )
    date_pattern = "".join(
        _DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    return rf"\A{_WHITESPACE_PATTERN}{date_pattern}{_TIME_OF_DAY_PATTERN}{_WHITESPACE_PATTERN}\z"


def _parse_datetime(
    column: ColumnOrName, formats: Sequence[str], iso_template: str, data_type: str
) -> Column:
    text = as_column(column).cast("string")
    iso_candidates = [
        when(text.rlike(pattern), regexp_replace(text, pattern, iso_template))
        for pattern in map(_date_format_to_regex, dict.fromkeys(formats))
    ]
    if formats[0] == ISO_DATE:
        iso_candidates.insert(0, when(text.rlike(_STRICT_ISO_PATTERN), text))
    return coalesce(*(iso_text.try_cast(data_type) for iso_text in iso_candidates))


def normalize_date(
    column: ColumnOrName, formats: Sequence[str] = MONTH_FIRST
) -> Column:
    """Parse text as a date using the first matching format, dropping any time of day.

    Words, bare numbers and invalid dates return null. Formats are explicit so that parsing one row never
    depends on other rows.
    """
    return _parse_datetime(column, formats, "${year}-${month}-${day}", "date")


def normalize_timestamp(
    column: ColumnOrName, formats: Sequence[str] = MONTH_FIRST
) -> Column:
    """Parse text like :func:`normalize_date`, keeping the time of day (midnight if absent)."""
    return _parse_datetime(
        column, formats, "${year}-${month}-${day}${time}", "timestamp_ntz"
    )


def day_number_to_date(
    day: ColumnOrName, year: Column | int, month: Column | int
) -> Column:
    """Convert a day-of-month header such as ``7`` or ``07`` to a date, or null if non-numeric or out of range."""
    header = as_column(day).cast("string")
    day_number = when(header.rlike(r"\A0*[0-9]{1,2}\z"), header.cast("int"))
    month_start = make_date(lit(year), lit(month), lit(1))
    return when(
        day_number.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day_number - 1),
    )


def duration_to_seconds(column: ColumnOrName) -> Column:
    """Convert ``[N days ]H:MM:SS[.fraction]`` to seconds. Anything else, including bare numbers, returns null."""
    duration = regexp_extract(as_column(column).cast("string"), _DURATION_PATTERN, 1)
    # Non-matching text yields a single part, so minutes is null and so is the result.
    parts = split(concat(lit("0"), replace(duration, lit(" days "), lit(":"))), ":")
    seconds, minutes, hours, days = (
        try_element_at(parts, lit(-index)).cast("double") for index in (1, 2, 3, 4)
    )
    return (
        coalesce(days, lit(0)) * SECONDS_PER_DAY
        + hours * SECONDS_PER_HOUR
        + minutes * 60
        + seconds
    )


def truncate_to_day(column: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(column).cast("date")


def truncate_to_month(column: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(column), "month")


def truncate_to_week(column: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return trunc(truncate_to_day(column), "week")


def timestamp_ntz_literal(value: str | dt.date) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds between two wall-clock timestamps as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(column: ColumnOrName) -> Column:
    """Return the exact wall-clock seconds since 1970-01-01 as a decimal."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), column)


def time_bucket(column: ColumnOrName, width: dt.timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return floor(epoch_seconds(column).cast("double") / width.total_seconds())


def add_seconds(start: ColumnOrName, seconds: Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return as_column(start) + seconds.cast("long").cast("interval second")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert the result of :func:`epoch_seconds` back to a timestamp, rounded down to the second."""
    return add_seconds(timestamp_ntz_literal(_EPOCH), floor(seconds))
