"""Repairs for unambiguous data quality issues, with an audit log of every change.

All repairs are computed from the original input and added to each row as annotation columns. The repaired table and
its log are both derived from those columns, so they are always consistent. Only rows that may need a repair are
shuffled or materialized; the rest pass straight through to the output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyboard.functions.dates import DAY_FIRST, normalize_date
from tallyboard.functions.numbers import any_of
from tallyboard.functions.text import normalize_key, repair_text
from tallyboard.operators.ordering import FILE_ORDER
from tallyboard.operators.rows import filter_equals, union_by_name
from tallyboard.operators.sieve import split_by_bloom_filter
from tallyboard.operators.sizing import with_shuffle_partitions
from tallyboard.operators.skew import balanced_join
from tallyboard.profiling.values import ColumnSet, as_stored
from tallyboard.quality.identities import suggest_name_matches
from tallyboard.quality.sheets import infer_sheet_date_orders
from tallyboard.scratch import materialize
from tallyboard.sources.catalog import (
    ATTENDANCE,
    CSAT_SURVEYS,
    MANUAL_SHEETS,
    SYSTEM_EXPORTS,
    Source,
)

RESENT = "resent"

# Repair type recorded in the log for each repairable column.
REPAIR_TYPE_BY_COLUMN = {
    "date_saisie": "date",
    "pseudos": "name",
    "origin": "encoding",
    "commentaire": "encoding",
}


def _repaired_column_name(column: str) -> str:
    return f"mended_{column}"


def _prefiltered_left_join(rows: DataFrame, faults: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to ``faults``, using a Bloom filter to shuffle only the rows whose key may match."""
    faults = materialize(faults)
    key_hash = xxhash64(key).alias("digest")
    candidates, unmatched_rows = split_by_bloom_filter(
        rows, key_hash, faults.select(key_hash)
    )
    return union_by_name(
        [unmatched_rows, materialize(balanced_join(candidates, faults, [key], "left"))]
    )


def _flag_resent_rows(rows: DataFrame) -> DataFrame:
    """Flag rows whose content appears in an earlier file. Duplicates within the first file are not flagged.

    A row with a unique hash cannot be resent, so only the remaining rows need a full content comparison.
    """
    content = struct(*map(as_stored, ColumnSet.of({"": rows}).columns))
    row_count = rows.count()
    content_hash = xxhash64(content).alias("digest")
    duplicate_hashes = (
        rows.groupBy(content_hash).count().filter(col("count") > 1).select("digest")
    )
    candidates, unique_rows = split_by_bloom_filter(
        rows, content_hash, with_shuffle_partitions(duplicate_hashes, row_count)
    )

    keyed = materialize(candidates).withColumn("content", content)
    first_file = F.min(struct("received_at", "src_file"))["src_file"].alias(
        "first_file"
    )
    joined = balanced_join(keyed, keyed.groupBy("content").agg(first_file), ["content"])
    flagged = joined.select(
        *rows.columns, (~col("src_file").eqNullSafe(col("first_file"))).alias(RESENT)
    )
    return union_by_name(
        [
            unique_rows.withColumn(RESENT, lit(False)),
            materialize(with_shuffle_partitions(flagged, row_count)),
        ]
    )


def _add_date_repairs(rows: DataFrame) -> DataFrame:
    """Add corrected ISO dates for confirmed day-first sheets where month-first parsing fails or gives another date."""
    day_first_files = filter_equals(
        infer_sheet_date_orders({"": rows}), "date_order", "day_first"
    ).select("src_file", "date_order")
    day_first_date = normalize_date("date_saisie", DAY_FIRST)
    is_misparsed = col("date_order").isNotNull() & ~day_first_date.eqNullSafe(
        normalize_date("date_saisie")
    )
    joined = _prefiltered_left_join(rows, day_first_files, "src_file")
    return joined.withColumn(
        _repaired_column_name("date_saisie"),
        when(is_misparsed, day_first_date.cast("string")),
    )


def _add_name_repairs(rows: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Add the corrected name for each misspelling with exactly one roster match."""
    unique_matches = filter_equals(suggestions, "candidates", 1)
    corrections = unique_matches.select(
        "sheet_name", col("suggested_name").alias(_repaired_column_name("pseudos"))
    )
    return _prefiltered_left_join(
        rows.withColumn("sheet_name", normalize_key("pseudos")),
        corrections,
        "sheet_name",
    )


@dataclass(frozen=True)
class RepairedSource:
    """A source's rows annotated with their repairs."""

    source: Source
    noted: DataFrame

    @classmethod
    def of(cls, source: Source, rows: DataFrame, roster: DataFrame) -> RepairedSource:
        """Annotate ``rows`` with the repairs that apply to ``source``. ``roster`` must already be cleaned.

        Only system exports can overlap, and only manual sheets have manually entered dates.
        """
        annotated = (
            _flag_resent_rows(rows)
            if source in SYSTEM_EXPORTS
            else rows.withColumn(RESENT, lit(False))
        )
        if source in MANUAL_SHEETS:
            annotated = _add_date_repairs(annotated)
        if source == ATTENDANCE:
            annotated = _add_name_repairs(annotated, suggest_name_matches(rows, roster))
        if source == CSAT_SURVEYS:
            annotated = annotated.withColumns(
                {
                    _repaired_column_name(name): repair_text(name)
                    for name in ("origin", "commentaire")
                }
            )
        return cls(source, annotated)

    def _repairable(self) -> list[str]:
        return [
            name
            for name in REPAIR_TYPE_BY_COLUMN
            if _repaired_column_name(name) in self.noted.columns
        ]

    def rows(self) -> DataFrame:
        """Return the repaired table in the source's original schema."""
        repaired_columns = {
            name: coalesce(_repaired_column_name(name), name)
            for name in self._repairable()
        }
        return (
            self.noted.filter(~col(RESENT))
            .withColumns(repaired_columns)
            .select(self.source.schema.names)
        )

    def log(self) -> DataFrame:
        """Return one entry per dropped row (with an empty ``column_name``) and per changed cell in retained rows."""

        def build_entry(
            column: str, repair_type: str, old_value: Column, new_value: Column
        ) -> Column:
            fields = {
                "column_name": lit(column),
                "repair": lit(repair_type),
                "old_text": old_value,
                "new_text": new_value,
            }
            return struct(
                *(value.cast("string").alias(name) for name, value in fields.items())
            )

        def build_change_entry(name: str) -> Column:
            old_value = col(name)
            new_value = col(_repaired_column_name(name))
            return when(
                ~col(RESENT) & (old_value != new_value),
                build_entry(name, REPAIR_TYPE_BY_COLUMN[name], old_value, new_value),
            )

        drop_entry = when(col(RESENT), build_entry("", RESENT, lit(None), lit(None)))
        entries = inline(
            array_compact(
                array(drop_entry, *map(build_change_entry, self._repairable()))
            )
        )
        has_repair = any_of(
            [
                col(RESENT),
                *(
                    col(_repaired_column_name(name)).isNotNull()
                    for name in self._repairable()
                ),
            ]
        )
        return self.noted.filter(has_repair).select(
            lit(self.source.name).alias("source_table"), *FILE_ORDER, entries
        )
