"""Unpivot tables to long format, so that a single aggregation can profile any number of tables and columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, get, inline, lit, posexplode, struct
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from tallyboard.functions.dates import epoch_seconds
from tallyboard.functions.names import as_column
from tallyboard.functions.numbers import nan_as_null
from tallyboard.operators.columns import FLOATING_TYPES, TEMPORAL_TYPES
from tallyboard.operators.literals import literal_table
from tallyboard.operators.rows import union_by_name
from tallyboard.sources.catalog import LINEAGE_COLUMNS, Tables

COLUMN_KEYS = ("source_table", "column_name")
EVERY_TYPE = (DataType,)
TEXT = (StringType,)
NUMBERS = (NumericType,)
TIMES = TEMPORAL_TYPES


@dataclass(frozen=True)
class SourceColumn:
    """A non-lineage column. ``position`` is 1-based within its table; ``column_id`` is unique across all tables."""

    column_id: int
    table: str
    name: str
    position: int
    data_type: DataType

    @property
    def type_name(self) -> str:
        return (
            "timestamp"
            if isinstance(self.data_type, TimestampNTZType)
            else self.data_type.simpleString()
        )


ColumnExprBuilder = Callable[[SourceColumn], Column]


def as_stored(column: SourceColumn) -> Column:
    """Return the column in its original type, replacing NaN with null."""
    return (
        nan_as_null(column.name)
        if isinstance(column.data_type, FLOATING_TYPES)
        else as_column(column.name)
    )


def as_number(column: SourceColumn) -> Column:
    """Cast the column to double, replacing NaN with null."""
    # Adding zero normalizes -0.0 to 0.0.
    return nan_as_null(as_column(column.name).cast("double")) + 0.0


def as_seconds(column: SourceColumn) -> Column:
    """Convert a date or timestamp column to exact seconds since the Unix epoch."""
    return epoch_seconds(as_column(column.name).cast("timestamp_ntz"))


def content(df: DataFrame) -> DataFrame:
    """Drop the lineage columns."""
    return df.drop(*LINEAGE_COLUMNS)


@dataclass(frozen=True)
class ColumnSet:
    """A selection of non-lineage columns from one or more tables.

    Unpivoted rows carry only the compact ``column_id`` through shuffles; names are joined back at the end.
    """

    tables: Tables
    columns: tuple[SourceColumn, ...]

    @classmethod
    def of(cls, tables: Tables, types: tuple[type, ...] = EVERY_TYPE) -> ColumnSet:
        """Select the columns whose type is one of ``types``. Column IDs are independent of this filter."""
        columns = []
        for table, df in tables.items():
            fields = (field for field in df.schema if field.name not in LINEAGE_COLUMNS)
            for position, field in enumerate(fields, start=1):
                columns.append(
                    SourceColumn(
                        len(columns), table, field.name, position, field.dataType
                    )
                )
        return cls(
            tables,
            tuple(column for column in columns if isinstance(column.data_type, types)),
        )

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    def by_table(self) -> Iterator[tuple[DataFrame, list[SourceColumn]]]:
        """Yield each table with its columns. An empty set yields an empty placeholder to preserve result schemas."""
        if not self.columns:
            yield literal_table(self.spark, [], "blank string"), [
                SourceColumn(-1, "", "blank", 1, StringType())
            ]
        for table, df in self.tables.items():
            if table_columns := [
                column for column in self.columns if column.table == table
            ]:
                yield df, table_columns

    def cell_count(self) -> int:
        """Return the row count of :meth:`values` without reading any column data."""
        widths_df = union_by_name(
            df.select(lit(len(columns)).alias("cells"))
            for df, columns in self.by_table()
        )
        return widths_df.agg(F.sum("cells")).first()[0] or 0

    def values(
        self, expr_builder: ColumnExprBuilder = as_stored, *extra_columns: Column
    ) -> DataFrame:
        """Unpivot to ``column_id`` and ``value``, keeping nulls. ``expr_builder`` must give all columns one type."""

        def unpivot(df: DataFrame, columns: list[SourceColumn]) -> DataFrame:
            column_ids = lit([column.column_id for column in columns])
            exploded_df = df.select(
                posexplode(array(*map(expr_builder, columns))).alias("place", "value"),
                *extra_columns,
            )
            return exploded_df.select(
                get(column_ids, "place").alias("column_id"), *exploded_df.columns[1:]
            )

        return union_by_name(unpivot(df, columns) for df, columns in self.by_table())

    def value_counts(self, expr_builder: ColumnExprBuilder = as_stored) -> DataFrame:
        """Count the ``rows`` for each distinct ``value`` of each column, including null."""
        return (
            self.values(expr_builder)
            .groupBy("column_id", "value")
            .agg(count("*").alias("rows"))
        )

    def over_value_counts(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate :meth:`value_counts` to one row per column that has rows. Column types may differ."""
        columns_by_type = defaultdict(list)
        for column in self.columns:
            columns_by_type[column.data_type].append(column)
        subsets = [
            replace(self, columns=tuple(columns))
            for columns in columns_by_type.values()
        ] or [self]
        return union_by_name(
            subset.value_counts().groupBy("column_id").agg(*agg_exprs)
            for subset in subsets
        )

    def aggregated(
        self, build_aggs: Callable[[SourceColumn], Mapping[str, Column]]
    ) -> DataFrame:
        """Return one row of aggregates per column, scanning each table once without unpivoting it."""

        def build_stats_struct(column: SourceColumn) -> Column:
            fields = {"column_id": lit(column.column_id), **build_aggs(column)}
            return struct(*(value.alias(name) for name, value in fields.items()))

        return union_by_name(
            df.agg(array(*map(build_stats_struct, columns)).alias("figures")).select(
                inline("figures")
            )
            for df, columns in self.by_table()
        )

    def pairs(self) -> list[tuple[SourceColumn, SourceColumn]]:
        """Return all column pairs within each table. A pair's list index is its ``pair_id``."""
        return [(a, b) for a, b in combinations(self.columns, 2) if a.table == b.table]

    def pair_counts(
        self, expr_builder: ColumnExprBuilder, without: Collection[SourceColumn] = ()
    ) -> DataFrame:
        """Count the ``rows`` for each distinct (``x``, ``y``) of each column pair, identified by ``pair_id``.

        Pairs with a column in ``without`` are excluded; the remaining pairs keep their IDs.
        """
        pair_ids = {pair: pair_id for pair_id, pair in enumerate(self.pairs())}

        def unpivot_pairs(df: DataFrame, columns: list[SourceColumn]) -> DataFrame:
            values_df = df.select(
                *(
                    expr_builder(column).alias(f"c{column.position}")
                    for column in columns
                )
            )
            included_columns = (column for column in columns if column not in without)
            pairs = [
                f"{pair_ids[a, b]}, c{a.position}, c{b.position}"
                for a, b in combinations(included_columns, 2)
            ]
            if not pairs:
                return (
                    values_df.select(lit(-1), *values_df.columns[:1] * 2)
                    .toDF("pair_id", "x", "y")
                    .filter("false")
                )
            return values_df.selectExpr(
                f"stack({len(pairs)}, {', '.join(pairs)}) AS (pair_id, x, y)"
            )

        pairs_df = union_by_name(
            unpivot_pairs(df, columns) for df, columns in self.by_table()
        )
        return pairs_df.groupBy("pair_id", "x", "y").agg(count("*").alias("rows"))

    def pair_catalog(self) -> DataFrame:
        """Return a lookup table from ``pair_id`` to the table name and both column names."""
        rows = [
            (pair_id, a.table, a.name, b.name)
            for pair_id, (a, b) in enumerate(self.pairs())
        ]
        return literal_table(
            self.spark,
            rows,
            "pair_id int, source_table string, column_a string, column_b string",
        )

    def catalog(self) -> DataFrame:
        """Return each column's ID, table, name, position and type."""
        rows = [
            (
                column.column_id,
                column.table,
                column.name,
                column.position,
                column.type_name,
            )
            for column in self.columns
        ]
        schema = "column_id int, source_table string, column_name string, column_position int, data_type string"
        return literal_table(self.spark, rows, schema)

    def named(self, results_df: DataFrame) -> DataFrame:
        """Replace ``column_id`` with the table and column names."""
        return (
            self.catalog()
            .select("column_id", *COLUMN_KEYS)
            .join(results_df, "column_id")
            .drop("column_id")
        )

    def for_every_column(self, results_df: DataFrame) -> DataFrame:
        """Left join the catalog with ``results_df``, leaving nulls for columns that have no results."""
        return self.catalog().join(results_df, "column_id", "left").drop("column_id")
