"""Helpers for referencing columns whose names contain dots, spaces or other special characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """The name as an SQL identifier; ``Owner.LastName`` is then not taken for a struct field."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column
