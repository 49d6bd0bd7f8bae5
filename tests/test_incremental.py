"""Tests for incremental loads with late-arriving, replayed and out-of-order batches."""

import pytest
from pyspark.sql.functions import udf

from tallyboard.functions.dates import DAY_FIRST
from tallyboard.incremental import sql
from tallyboard.incremental.attendance import CurrentAttendance
from tallyboard.incremental.batches import iter_monthly_batches
from tallyboard.incremental.jobs import merge_mail_deliveries
from tallyboard.incremental.roster_history import RosterHistory
from tallyboard.incremental.scorecard import PublishedScorecard
from tallyboard.plans.config import ScorecardConfig
from tallyboard.sources.catalog import ATTENDANCE
from tallyboard.sources.tables import scan_sources_by_name
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    at,
    day,
    get_file_mtimes,
    add_ingestion_metadata,
    create_source_df,
    create_source_dfs,
    write_tables,
)


def test_replayed_mail_deliveries_write_nothing(spark, awkward_dir, tmp_path):
    merge_mail_deliveries(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(
        merge_mail_deliveries(spark, awkward_dir, str(tmp_path)),
        sql.STORED_MAIL_VOLUME,
        awkward_dir,
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incomplete_month_is_deferred_to_avoid_losing_late_rows(spark, tmp_path):
    mail = ("FR", at("2023-01-02 09:00"), "adt_a", "T")
    early_rows = add_ingestion_metadata([mail], "early.xlsx", "2023-01-03")
    late_rows = add_ingestion_metadata([mail], "late.xlsx", "2023-01-31 23:59")
    output_dir = str(tmp_path / "out")
    mid_month_dir = write_tables(tmp_path / "mid", mail_messages=early_rows)
    assert_rows_equal(
        merge_mail_deliveries(
            spark, mid_month_dir, output_dir, today=day("2023-01-31")
        ),
        [],
    )
    month_end_dir = write_tables(tmp_path / "end", mail_messages=early_rows + late_rows)
    assert_rows_equal(
        merge_mail_deliveries(
            spark, month_end_dir, output_dir, today=day("2023-02-01")
        ).select("mails_fr"),
        [(2,)],
    )


def test_attendance_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    sources = scan_sources_by_name(spark, awkward_dir, [ATTENDANCE])
    attendance = CurrentAttendance(spark, str(tmp_path))
    batches = list(iter_monthly_batches(sources))
    for month, batch in [*reversed(batches), batches[1]]:
        attendance.merge(str(month), batch["attendance"])
    assert_matches_sql(attendance.read(), sql.CURRENT_ATTENDANCE, awkward_dir)
    merged_count = sum(row.versions for row in attendance.read().collect())
    assert (
        merged_count + attendance.quarantine.read().count()
        == sources["attendance"].count()
    )


def test_roster_history_tracks_team_changes_as_scd2(spark, tmp_path):
    october = day("2022-10-01")
    january = day("2023-01-01")
    april = day("2023-04-01")
    versions = [
        (october, [("Nord", "a"), ("Nord", "b"), (None, "c"), ("Nord", None)]),
        (january, [("Sud", " A"), ("Nord", "c"), ("Sud", "d"), ("Est", "d")]),
        (january, [("Ignored", "a")]),
        (april, [("Nord", "a"), ("NORD", "b")]),
    ]
    history = RosterHistory(spark, str(tmp_path))
    for valid_from, rows in versions:
        history.merge(
            create_source_df(
                spark, "roster", add_ingestion_metadata((*row, "name") for row in rows)
            ),
            valid_from,
        )
    expected = [
        *(
            ("a", october, january, "nord", True),
            ("a", january, april, "sud", True),
            ("a", april, None, "nord", True),
        ),
        *(("b", october, None, "nord", True), ("d", january, None, "est", False)),
        *(("c", october, january, None, False), ("c", january, None, "nord", False)),
    ]
    assert_rows_equal(history.table.read(), expected)
    with pytest.raises(ValueError, match="older"):
        history.merge(create_source_df(spark, "roster", []), day("2023-02-01"))


def test_refresh_overwrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    jan_2 = day("2023-01-02")
    jan_3 = day("2023-01-03")
    call_day = day("2023-02-05")
    february = day("2023-02-01")
    rows = {
        "roster": add_ingestion_metadata([("Nord", "adt_a", "Alex")]),
        "mail_messages": add_ingestion_metadata(
            [
                ("FR", at(f"{date} 09:00"), login, "T")
                for date in (jan_2, jan_3)
                for login in ("adt_a", "adt_b")
            ]
        ),
        "call_report_rows": add_ingestion_metadata(
            [(february, ["Traités", "5"]), (february, ["adt_a", "4"])]
        ),
    }
    scorecard = PublishedScorecard(spark, str(tmp_path))

    def refresh_and_assert(expected):
        scorecard.refresh(create_source_dfs(spark, **rows))
        assert_rows_equal(
            scorecard.read().select("work_date", "agent", "mails_fr"), expected
        )

    refresh_and_assert(
        [(jan_2, "alex", 1), (jan_3, "alex", 1), (call_day, "alex", None)]
    )
    partition_mtimes = get_file_mtimes(f"{scorecard.path}/work_date={jan_3}")

    # Add a late-arriving mail, an undated attendance row, and a header-only correction that removes the calls.
    rows["mail_messages"] += add_ingestion_metadata(
        [("FR", at(f"{jan_2} 18:00"), "adt_a", "T")], "late.xlsx", "2023-03-01"
    )
    rows["attendance"] = add_ingestion_metadata(
        [("lundi", "Alex", 7.0, None, None)], received="2023-03-01"
    )
    rows["call_report_rows"].append(
        ("sheet.xlsx", 9, at("2023-03-01"), february, ["Traités (corrigé)", "5"])
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(scorecard.ledger, "append", lambda *args: 1 / 0)
        scorecard.refresh(create_source_dfs(spark, **rows))
    updated_rows = [(jan_2, "alex", 2), (jan_3, "alex", 1), (None, "alex", None)]
    refresh_and_assert(updated_rows)
    assert get_file_mtimes(f"{scorecard.path}/work_date={jan_3}") == partition_mtimes

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    refresh_and_assert(updated_rows)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun

    rows["roster"] += add_ingestion_metadata([("Sud", "adt_b", "Sam")], "new site.xlsx")
    refresh_and_assert([*updated_rows, (jan_2, "sam", 1), (jan_3, "sam", 1)])


def test_refresh_scans_source_once_to_detect_changes_and_once_to_rebuild(
    spark, tmp_path
):
    mail = ("FR", at("2023-01-02 09:00"), "adt_a", "T")
    sources = create_source_dfs(
        spark,
        roster=add_ingestion_metadata([("Nord", "adt_a", "Alex")]),
        mail_messages=add_ingestion_metadata([mail]),
    )
    scorecard = PublishedScorecard(spark, str(tmp_path))
    scorecard.refresh(sources)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    mails_df = create_source_df(
        spark,
        "mail_messages",
        add_ingestion_metadata([mail]) + add_ingestion_metadata([mail], "late.xlsx"),
    )
    scorecard.refresh(
        {**sources, "mail_messages": mails_df.filter(count_row.asNondeterministic()())}
    )
    assert_rows_equal(scorecard.read().select("mails_fr"), [(2,)])
    assert rows_read.value == 2 * mails_df.count()


def test_dirty_rows_affect_only_their_partitions_and_ledger_records_each_file_once(
    spark, tmp_path
):
    def make_attendance_rows(dates, *metadata_args):
        return add_ingestion_metadata(
            [(date, "Alex", 7.0, None, None) for date in dates], *metadata_args
        )

    rows = {
        "roster": add_ingestion_metadata([("Nord", "adt_a", "Alex")]),
        "attendance": make_attendance_rows(["2023-01-02"]),
    }
    scorecard = PublishedScorecard(
        spark, str(tmp_path), ScorecardConfig(date_formats={"attendance": DAY_FIRST})
    )
    scorecard.refresh(create_source_dfs(spark, **rows))
    partition_mtimes = get_file_mtimes(f"{scorecard.path}/work_date=2023-01-02")

    rows["attendance"] += 2 * make_attendance_rows(
        ["1/2/2023", None], "late.xlsx"
    ) + make_attendance_rows(["2023-01-02"], None)
    rows["tally_pdd"] = add_ingestion_metadata(
        [("1/3/2023", "adt_a", "1"), ("1/4/2023", None, "2")]
    )
    scorecard.refresh(create_source_dfs(spark, **rows))
    expected_dates = [
        day("2023-01-02"),
        day("2023-01-03"),
        *2 * [day("2023-02-01"), None],
    ]
    assert_rows_equal(scorecard.read().select("work_date"), zip(expected_dates))
    assert get_file_mtimes(f"{scorecard.path}/work_date=2023-01-02") == partition_mtimes
    expected_files = [
        *((name, "sheet.xlsx") for name in rows),
        ("attendance", "late.xlsx"),
        ("attendance", None),
    ]
    assert_rows_equal(
        scorecard.ledger.read().select("source_table", "src_file"), expected_files
    )
