"""Tests for sources, snapshots, CSV exports and merge tables."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from tallyboard import scratch
from tallyboard.ingest.exchange import export_and_verify, inspect_csv, require_same_rows
from tallyboard.operators.aggregate import sum_by_keys
from tallyboard.operators.columns import MissingColumnsError
from tallyboard.operators.literals import literal_table
from tallyboard.sinks.csv import sink_csv
from tallyboard.sinks.merge_table import MergeTable
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import (
    read_audit_record,
    scan_parquet,
    scan_snapshots,
    sink_parquet,
)
from tallyboard.sources.catalog import ATTENDANCE, EVALUATIONS, ROSTER
from tallyboard.sources.tables import scan_source, scan_sources_by_name
from tests.compare import assert_rows_equal
from tests.sessions import settings
from tests.tables import at, day, get_file_mtimes

JAN, FEB = day("2023-01-01"), day("2023-02-01")


def inject_failure(df, column):
    return df.repartition(2).withColumn(
        column, when(col(column) < 0, col(column)).otherwise(raise_error("lost"))
    )


def test_errors_list_missing_sources_and_columns(spark, awkward_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{awkward_dir}/roster.parquet").drop(["log_sf"]),
        tmp_path / "roster.parquet",
    )
    with pytest.raises(FileNotFoundError, match="attendance.*evaluations"):
        scan_sources_by_name(spark, str(tmp_path), [ROSTER, ATTENDANCE, EVALUATIONS])
    with pytest.raises(MissingColumnsError, match="roster.*log_sf"):
        scan_source(spark, str(tmp_path), ROSTER)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_rerun_overwrites_only_its_own_snapshot_even_when_empty(spark, tmp_path):
    df = spark.range(3).withColumn("part", col("id") % 2)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        sink_parquet(df, str(tmp_path), JAN, partition_by=["part"])
        february_mtimes = get_file_mtimes(
            sink_parquet(df.limit(1), str(tmp_path), FEB, partition_by=["part"])
        )
        sink_parquet(df.filter("false"), str(tmp_path), JAN, partition_by=["part"])
    assert_rows_equal(scan_snapshots(spark, str(tmp_path)), [(FEB, 0, 0)])
    assert_rows_equal(scan_parquet(spark, str(tmp_path), JAN), [])
    assert february_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_failed_write_leaves_no_readable_snapshot(spark, tmp_path):
    sink_parquet(spark.range(3), str(tmp_path), JAN)
    with pytest.raises(PySparkException):
        sink_parquet(inject_failure(spark.range(3), "id"), str(tmp_path), JAN)
    with pytest.raises(FileNotFoundError, match="2023-01-01"):
        scan_parquet(spark, str(tmp_path), JAN)


def test_rejects_invalid_run_date(spark, tmp_path):
    with pytest.raises(ValueError):
        sink_parquet(spark.range(1), str(tmp_path), "x/../..")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("single_file", [False, True])
def test_csv_rows_are_sorted_across_part_files_and_counted_once(
    spark, tmp_path, single_file
):
    df = spark.range(500, numPartitions=5).select(
        nullif(col("id") * 7 % 500, lit(3)).alias("key"), "id"
    )
    files = sorted(
        Path(sink_csv(df, str(tmp_path), JAN, single_file, sort_by=["key"])).glob(
            "*.csv"
        )
    )
    keys = [
        row["key"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert keys == [*(str(n) for n in range(500) if n != 3), ""]
    assert (len(files) == 1) == single_file
    assert read_audit_record(spark, str(tmp_path), JAN).row_count == 500


def test_edge_case_strings_round_trip_through_csv(spark, tmp_path):
    # These strings are synthetic test data.
    texts = [
        'Zoé, dite "Z"',
        "a\r\nb",
        "\r",
        "\n",
        " \tpad ",
        "\\",
        '\\"',
        '"',
        '""',
        "#x",
        "N/A",
        "007",
        "😀",
        '"\x00"',
        "x" * 50_000,
    ]
    rows = [(text, at("2022-10-02 02:30:00.000001"), 1e-9, text) for text in texts]
    df = literal_table(
        spark,
        [*rows, ("", None, float("nan"), None)],
        "a string, at timestamp_ntz, x double, b string",
    )
    assert_rows_equal(
        export_and_verify(df, RunOutput(spark, str(tmp_path)), "texts"),
        [*rows, (None,) * 4],
    )


def test_export_verification_detects_mismatches(spark):
    written_df = literal_table(spark, [("a", None)], "x string, y string")
    for read_df in (written_df.select("y", "x"), written_df.union(written_df)):
        with pytest.raises(ValueError, match="does not read back"):
            require_same_rows(written_df, read_df)


def test_csv_column_types_are_inferred_from_all_files(spark, tmp_path):
    header = "day,n,x,word,none,no.day\n"
    (tmp_path / "1.csv").write_text(f"{header}2023-01-02,1,2,3,,2023-01-02\n")
    (tmp_path / "2.csv").write_text(f"{header},-20,1.0E10,three,,2023-02-30\n")
    expected_columns = [
        ("day", "date", 1),
        ("n", "integer", 2),
        ("x", "number", 2),
        ("word", "text", 2),
        ("none", "empty", 0),
        ("no.day", "text", 2),
    ]
    assert_rows_equal(
        inspect_csv(spark, str(tmp_path)),
        [
            (name, position, dtype, 2, non_null_count)
            for position, (name, dtype, non_null_count) in enumerate(
                expected_columns, 1
            )
        ],
    )


def test_merge_table_upsert_is_idempotent_and_atomic(spark, tmp_path):
    schema = "day date, n bigint"
    table = MergeTable(spark, str(tmp_path), schema, col("day"))

    def merge_counts(stored_df, updates_df):
        return sum_by_keys(stored_df.unionByName(updates_df), ["day"])

    table.upsert(0, literal_table(spark, [(JAN, 1), (FEB, 2)], schema), merge_counts)
    january_files = set(table.read([str(JAN)]).inputFiles())
    late_df = literal_table(spark, [(FEB, 5)], schema)
    with pytest.raises(PySparkException):
        table.upsert(
            1,
            late_df,
            lambda stored_df, updates_df: inject_failure(
                merge_counts(stored_df, updates_df), "n"
            ),
        )
    assert_rows_equal(table.read(), [(JAN, 1), (FEB, 2)])

    for _ in range(2):
        table.upsert(1, late_df, merge_counts)
    assert_rows_equal(table.read(), [(JAN, 1), (FEB, 7)])
    assert january_files < set(table.read().inputFiles())


def test_merge_table_reader_sees_new_commits_and_lists_superseded_folders(
    spark, tmp_path
):
    schema = "day date, n bigint"
    writer, reader = (
        MergeTable(spark, str(tmp_path), schema, col("day")) for _ in range(2)
    )
    for batch_id, rows in enumerate([[(JAN, 1)], [(FEB, 2)], [(FEB, 5)]]):
        writer.add(batch_id, literal_table(spark, rows, schema), ["day"])
        assert reader.applied_batches()[-1] == batch_id
    assert_rows_equal(reader.read(), [(JAN, 1), (FEB, 7)])
    (superseded_dir,) = reader.superseded_folders()
    assert_rows_equal(spark.read.parquet(superseded_dir).select("day", "n"), [(FEB, 2)])


def test_append_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    schema = "day date, n bigint"
    table = MergeTable(spark, str(tmp_path), schema, col("day"))
    batches = [[(JAN, 0), (FEB, 0)], *([(FEB, n)] for n in range(1, 17))]
    for batch_id, rows in enumerate(batches):
        existing_files = set(table.read().inputFiles())
        for _ in range(2):
            table.append(batch_id, literal_table(spark, rows, schema))
        assert existing_files < set(table.read().inputFiles())
    assert_rows_equal(table.read(), [row for rows in batches for row in rows])
    assert table.superseded_folders() == []


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    schema = "day date, n bigint"
    table = MergeTable(spark, str(tmp_path), schema)
    batch_df = literal_table(spark, [(JAN, 1)], schema)
    table.append(0, batch_df)
    table.append(1, batch_df)
    with pytest.raises(PySparkException):
        table.append(2, inject_failure(batch_df, "n"))
    assert_rows_equal(table.read(), [(JAN, 1), (JAN, 1)])
    table.append(2, batch_df)
    assert_rows_equal(table.read(), [(JAN, 1)] * 3)
