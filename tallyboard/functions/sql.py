"""DuckDB SQL equivalents of the cleaning functions.

Each package has an ``sql`` module with reference queries over the source tables. These queries favour
readability over performance and are used only by the tests to verify the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
_TIME_OF_DAY_PATTERN = "( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def key(text: str) -> str:
    return f"lower({strip_whitespace(text)})"


def nan_as_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def total(columns: Iterable[str]) -> str:
    return (
        "("
        + " + ".join(f"coalesce({nan_as_null(column)}, 0)" for column in columns)
        + ")"
    )


def any_nonzero(columns: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(f"coalesce({nan_as_null(column)}, 0) <> 0" for column in columns)
        + ")"
    )


def truncate_to_month(column: str) -> str:
    return f"date_trunc('month', {column})::DATE"


def truncate_to_week(column: str) -> str:
    return f"date_trunc('week', {column})::DATE"


def parse_date(text: str, slash_format: str = "%m/%d/%Y") -> str:
    trimmed = strip_whitespace(text)
    pattern = (
        "([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
        + _TIME_OF_DAY_PATTERN
    )
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND NOT contains({text}, '0000')
        THEN try_strptime(split_part({trimmed}, ' ', 1), ['%Y-%m-%d', '{slash_format}'])::DATE END"""


def parse_count(text: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({strip_whitespace(text)}, '[0-9]{{1,18}}') THEN TRY_CAST({strip_whitespace(text)} AS BIGINT) END
    """


def parse_duration_seconds(text: str) -> str:
    pattern = r"^(?:([0-9]+) days )?([0-9]+):([0-5][0-9]):([0-5][0-9](?:\.[0-9]+)?)$"
    days, hours, minutes, seconds = (
        f"TRY_CAST(regexp_extract({strip_whitespace(text)}, '{pattern}', {group}) AS DOUBLE)"
        for group in (1, 2, 3, 4)
    )
    return (
        f"(coalesce({days}, 0) * 86400 + {hours} * 3600 + {minutes} * 60 + {seconds})"
    )


def try_repair_text(text: str) -> str:
    """Return SQL that decodes the text's Latin-1 bytes as UTF-8, yielding null on failure."""
    hex_digits = f"list_transform(string_split({text}, ''), lambda c: printf('%02x', unicode(c)))"
    return rf"""CASE WHEN regexp_full_match({text}, '[\x00-\x7f]*') THEN {text}
        WHEN regexp_full_match({text}, '[\x00-\xff]*') THEN TRY(decode(unhex(array_to_string({hex_digits}, '')))) END"""


def repair_text(text: str) -> str:
    return f"coalesce({try_repair_text(text)}, {text})"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
