"""CSV exports for BI tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyboard.operators.columns import nans_as_nulls
from tallyboard.operators.ordering import ascending, sort_rows
from tallyboard.sinks.snapshots import RunDate, snapshot_path, write_audited
from tallyboard.sources.csv import DIALECT

# CSV files that may contain quoted line breaks are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000


def _sort_for_write(
    df: DataFrame, sort_by: Sequence[str], single_file: bool
) -> DataFrame:
    if single_file:
        single_partition_df = df.repartition(1)
        return (
            single_partition_df.sortWithinPartitions(*ascending(sort_by))
            if sort_by
            else single_partition_df
        )
    if not sort_by:
        return df
    # Break ties by input partition ID, so that a skewed key can still be split across several files.
    return sort_rows(
        df.withColumn("_origin", spark_partition_id()), [*sort_by, "_origin"]
    ).drop("_origin")


def sink_csv(
    df: DataFrame,
    table: str,
    run_date: RunDate,
    single_file: bool = False,
    sort_by: Sequence[str] = (),
    attempt: int = 1,
) -> str:
    """Write a CSV snapshot for ``run_date`` and return its path. Null, NaN and empty strings become empty fields.

    Rows are sorted by ``sort_by``, nulls last, across files in name order. ``single_file`` writes the whole export
    in one task and is meant for small extracts.
    """
    path = snapshot_path(table, run_date)
    export_df = _sort_for_write(nans_as_nulls(df), sort_by, single_file)
    options = {
        **DIALECT,
        "emptyValue": "",
        "maxRecordsPerFile": 0 if single_file else ROWS_PER_FILE,
    }
    write_audited(
        export_df,
        path,
        lambda out_df: out_df.write.mode("overwrite").options(**options).csv(path),
        attempt,
    )
    return path
