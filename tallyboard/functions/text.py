"""Normalization and encoding repair for manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    encode,
    length,
    lit,
    lower,
    octet_length,
    raise_error,
    substring,
    substring_index,
    translate,
    try_validate_utf8,
    when,
)

from tallyboard.functions.names import ColumnOrName, as_column

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def trim_label(column: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and no-break spaces, preserving case."""
    text = as_column(column).cast("string")
    # Trimming by a character set costs more than the scan, so skip it when both ends are visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_key(column: ColumnOrName) -> Column:
    """Trim and lowercase a login, name or team for comparison, preserving accents."""
    return lower(trim_label(column))


def first_token(column: ColumnOrName) -> Column:
    """Return the normalized text before the first space, such as the login in ``ADT_A Alex Martin``."""
    return substring_index(normalize_key(column), " ", 1)


def normalize_header(column: ColumnOrName) -> Column:
    """Normalize a sheet header for comparison: replace no-break spaces with regular spaces, then trim."""
    return trim_label(translate(as_column(column), NO_BREAK_SPACE, " "))


def try_repair_text(column: ColumnOrName) -> Column:
    """Repair mojibake (UTF-8 decoded as Latin-1), returning null if the text cannot have been produced that way."""
    text = as_column(column)
    as_utf8 = try_validate_utf8(encode(text, "ISO-8859-1").cast("string"))
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).when(~text.rlike(r"[^\x00-\xff]"), as_utf8)


def is_repairable(column: ColumnOrName) -> Column:
    """Return whether :func:`repair_text` accepts the text in strict mode. Null and plain ASCII are accepted."""
    return as_column(column).isNull() | try_repair_text(column).isNotNull()


def repair_text(column: ColumnOrName, strict: bool = False) -> Column:
    """Undo one round of UTF-8 decoded as Latin-1. Other text is left unchanged, or fails the job if ``strict``."""
    text = as_column(column)
    fallback = text
    if strict:
        error_message = concat(lit("Text is not UTF-8 misread as Latin-1: "), text)
        fallback = when(text.isNotNull(), raise_error(error_message))
    return coalesce(try_repair_text(text), fallback)


def equals_after_repair(column: ColumnOrName, label: str) -> Column:
    """Return whether :func:`repair_text` would produce ``label``.

    At most two strings repair to ``label``, so comparing against them avoids decoding each row.
    """
    try:
        unchanged_by_repair = label.encode("latin-1").decode() == label
    except UnicodeError:
        unchanged_by_repair = True
    mojibake = label.encode().decode("latin-1")
    return as_column(column).isin(
        [mojibake, label] if unchanged_by_repair else [mojibake]
    )
