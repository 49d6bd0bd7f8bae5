"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    transform,
    translate,
    xxhash64,
)

from tallyboard.filesystem import is_plain_scan
from tallyboard.functions.names import as_column
from tallyboard.scratch import materialize

PASSTHROUGH_COLUMN = "carried"


def pack_columns(
    df: DataFrame, keep: Sequence[str] | None = None, **working_columns: Column
) -> DataFrame:
    """Select ``working_columns`` and pack the ``keep`` columns (all by default) into a passthrough struct."""
    passthrough = F.struct(*map(as_column, keep or df.columns)).alias(
        PASSTHROUGH_COLUMN
    )
    # Keep the struct last: when Spark splits it into fields below an explode, it can fail to bind later columns.
    return df.select(
        *(column.alias(name) for name, column in working_columns.items()), passthrough
    )


def _file_row_id(df: DataFrame) -> Column | None:
    """Return a row ID built from the file path hash and row index, or None if ``df`` is not a plain Parquet scan."""
    if not is_plain_scan(df):
        return None
    try:
        metadata = df.metadataColumn("_metadata")
        row_id = F.struct(
            xxhash64(metadata["file_path"]).alias("file"),
            metadata["row_index"].alias("index"),
        )
        df.select(row_id)
    except AnalysisException:
        return None
    return row_id


def pack_columns_with_row_id(
    df: DataFrame, keep: Sequence[str] | None, **working_columns: Column
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`pack_columns` and add a unique ``row`` ID.

    Returns two DataFrames with matching IDs: the materialized ``working_columns``, and the same rows with the
    passthrough struct. If ``keep`` is unset and ``df`` is a plain Parquet scan, IDs come from file metadata and the
    passthrough columns are reread from the source instead of being materialized.
    """
    file_row_id = None if keep else _file_row_id(df)
    if file_row_id is not None:
        packed_df = pack_columns(df, row=file_row_id, **working_columns)
        return materialize(packed_df.drop(PASSTHROUGH_COLUMN)), packed_df
    generated_row_id = F.struct(
        lit(0).alias("file"), monotonically_increasing_id().alias("index")
    )
    packed_df = materialize(
        pack_columns(df, keep, row=generated_row_id, **working_columns)
    )
    return packed_df.drop(PASSTHROUGH_COLUMN), packed_df


def unpack_columns(df: DataFrame, *names: str, **computed_columns: Column) -> DataFrame:
    """Unpack the passthrough struct and append the result columns, which replace any columns of the same name."""
    passthrough = {
        name: col(PASSTHROUGH_COLUMN)[name]
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
    }
    columns = passthrough | {name: col(name) for name in names} | computed_columns
    return df.select(
        *{name.lower(): column.alias(name) for name, column in columns.items()}.values()
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns. It is evaluated once, even if a later filter reads a field."""
    expanded_df = pack_columns(df, fields=struct).select(
        PASSTHROUGH_COLUMN, inline(array("fields"))
    )
    return unpack_columns(expanded_df, *expanded_df.columns[1:])


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
