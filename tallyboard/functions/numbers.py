"""Null-safe arithmetic and numeric parsing."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, when

from tallyboard.functions.names import ColumnOrName, as_column
from tallyboard.functions.text import trim_label


def nan_as_null(column: ColumnOrName) -> Column:
    """Replace NaN with null.

    NaN marks a missing value in the exports, but Spark would count it and propagate it through sums.
    """
    return nanvl(as_column(column), lit(None).cast("double"))


def or_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(column), lit(0))


def row_total(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise, treating null as 0."""
    return reduce(operator.add, map(or_zero, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_nonzero(columns: Iterable[ColumnOrName]) -> Column:
    """Return whether any column is non-null and nonzero, including negative values."""
    return any_of(or_zero(column) != 0 for column in columns)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    divisor = as_column(denominator)
    return when(divisor > 0, as_column(numerator) / divisor)


def parse_count(column: ColumnOrName) -> Column:
    """Parse a count of 1 to 18 digits, ignoring surrounding whitespace. Anything else returns null."""
    text = trim_label(column)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.cast("long"))


def parse_decimal(column: ColumnOrName) -> Column:
    """Parse a plain number with an optional minus sign and decimal point. Anything else returns null."""
    text = as_column(column)
    return when(
        text.rlike(r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"), text.cast("double")
    )
