"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

import pytest

from tallyboard.analytics import cases, productivity, satisfaction
from tallyboard.analytics import jobs as analytics
from tallyboard.cli import main
from tallyboard.operators.literals import literal_table
from tallyboard.plans.scorecard import with_roster
from tallyboard.profiling import jobs as profiling
from tallyboard.profiling.correlations import correlations
from tallyboard.profiling.drift import profile_drift
from tallyboard.quality import jobs as quality
from tallyboard.quality import lineage
from tallyboard.quality.date_orders import reconcile_date_orders
from tallyboard.sinks.outputs import RunOutput
from tallyboard.steps import cleaning, combining
from tests.compare import assert_rows_equal, query
from tests.tables import (
    at,
    day,
    get_file_mtimes,
    add_ingestion_metadata,
    create_source_df,
    create_source_dfs,
    write_tables,
)

NAN = float("nan")
ROSTER = add_ingestion_metadata([("Nord", "adt_a", "Anne Martin")])


def make_survey_rows(*scores):
    return add_ingestion_metadata(
        [
            (at(timestamp), " ADT_A", "E-mail", score, None, None, None)
            for timestamp, score in scores
        ]
    )


def make_evaluation_rows(*scores):
    return add_ingestion_metadata(
        [
            (at(timestamp), "adt_a", "Mail 2021", "code", score)
            for timestamp, score in scores
        ]
    )


def make_tally_row(date, total):
    return (date, "adt_a", 1.0, *[None] * 6, total)


def test_evaluation_windows_are_half_open_and_ignore_out_of_window_outliers(spark):
    outside_scores = [
        ("2022-10-01", 1e17),
        ("2022-12-01 11:59:59.999999", 1e17),
        ("2022-12-29 12:00", 1e17),
    ]
    before_scores = [
        ("2022-12-01 12:00", 5.0),
        ("2022-12-15 11:59:59.999999", 3.0),
        ("2022-12-10", NAN),
    ]
    after_scores = [
        ("2022-12-15 12:00", 2.0),
        ("2022-12-20", 3.0),
        ("2022-12-29 11:59:59.999999", 4.0),
    ]
    evaluations_df = create_source_df(
        spark,
        "evaluations",
        make_evaluation_rows(("2022-12-15 12:00", 1.0), ("2023-06-01", None)),
    )
    surveys_df = create_source_df(
        spark,
        "csat_surveys",
        make_survey_rows(*outside_scores, *before_scores, *after_scores),
    )
    result_df = satisfaction.compute_evaluation_effect(evaluations_df, surveys_df)
    assert_rows_equal(
        result_df.drop("src_file"),
        [(1, "adt_a", 2, 4.0, 3, 3.0), (2, "adt_a", 0, None, 0, None)],
    )


def test_evaluation_as_of_join_is_inclusive_and_breaks_ties_by_highest_score(spark):
    evaluation_rows = make_evaluation_rows(
        ("2022-12-01", 90.0),
        ("2022-12-05", 40.0),
        ("2022-12-05", 60.0),
        ("2022-12-06", NAN),
    )
    survey_rows = make_survey_rows(
        ("2022-11-30", 1.0),
        ("2022-12-04", 1.0),
        ("2022-12-05", 1.0),
        ("2022-12-07", 1.0),
    )
    tables = create_source_dfs(
        spark, csat_surveys=survey_rows, evaluations=evaluation_rows
    )
    result_df = satisfaction.join_latest_evaluation_scores(
        tables["csat_surveys"], tables["evaluations"]
    )
    assert_rows_equal(
        result_df.select("src_row", "latest_mark"),
        [(1, None), (2, 90.0), (3, 60.0), (4, 60.0)],
    )


@pytest.fixture(scope="module")
def two_cases(spark):
    mails = [
        ("2022-12-01 10:00", "adt_a", "1"),
        ("2022-12-02", "ADT_A ", "1"),
        ("2022-12-02", "adt_b", "2"),
    ]
    closures = [
        ("closed", "2022-12-01 09:59"),
        ("archived", "2022-12-01 11:00"),
        *[("closed", "2022-12-03 10:00")] * 2,
    ]
    return create_source_dfs(
        spark,
        mail_messages=add_ingestion_metadata(
            [("FR", at(timestamp), *rest) for timestamp, *rest in mails]
        ),
        case_closures=add_ingestion_metadata(
            [
                (feed, at(timestamp), None, None, "1", None)
                for feed, timestamp in closures
            ]
        ),
    )


def test_case_timeline_uses_first_non_archived_closure_after_first_mail(two_cases):
    timeline_df = cases.build_case_timeline(
        two_cases["mail_messages"],
        two_cases["case_closures"],
        two_cases["csat_surveys"],
    )
    metrics_df = timeline_df.select(
        "numero_requete", "mails", "logins", "closings", "seconds_to_close"
    )
    assert_rows_equal(metrics_df, [("1", 2, 1, 1, 2 * 86_400), ("2", 1, 1, 0, None)])


def test_backlog_tracks_daily_opened_and_closed_cases(two_cases):
    backlog_df = cases.compute_case_backlog(
        cases.build_case_lifetimes(
            two_cases["mail_messages"], two_cases["case_closures"]
        )
    )
    expected = [
        ("2022-12-01", 1, 0, 1, 0),
        ("2022-12-02", 1, 0, 2, 0),
        ("2022-12-03", 0, 1, 1, 0),
    ]
    assert_rows_equal(backlog_df, [(day(date), *counts) for date, *counts in expected])


def test_leaderboard_ranks_ties_equally_and_excludes_agents_without_hours(spark):
    rows = [
        ("a", "nord", 1, 9),
        ("b", "nord", 2, 18),
        ("c", "nord", 1, 1),
        ("d", "sud", 1, 5),
        ("e", "sud", 0, 7),
    ]
    schema = "work_date date, login string, equipe string, hours double, items double"
    leaderboard_df = productivity.build_team_leaderboard(
        literal_table(spark, [(day("2022-12-31"), *row) for row in rows], schema)
    )
    expected = [("a", 1, 2 / 3), ("b", 1, 2 / 3), ("c", 3, 0.0), ("d", 1, 1 / 3)]
    assert_rows_equal(
        leaderboard_df.select("login", "team_rank", "overall_percentile"), expected
    )


def test_correlations_use_complete_pairs_and_mean_ranks(spark):
    points = [
        (1.0, 1.0, 7.0),
        (2.0, 4.0, 7.0),
        (3.0, 4.0, 7.0),
        (10.0, 7.0, 7.0),
        (NAN, 99.0, 7.0),
        (0.0, None, 7.0),
    ]
    result_df = correlations(
        {"t": literal_table(spark, points, "a double, b double, c double")}
    ).drop("source_table")
    assert_rows_equal(
        result_df,
        [
            ("a", "b", 4, 0.9, 0.9**0.5),
            ("a", "c", 5, None, None),
            ("b", "c", 5, None, None),
        ],
    )


def test_fanout_is_product_of_row_counts_per_join_key(spark, tmp_path):
    attendance_rows = add_ingestion_metadata(
        [
            (date, "Anne Martin", 1.0, None, None)
            for date in ("2022-12-01", "12/1/2022", "2022-12-01")
        ]
    )
    input_dir = write_tables(
        tmp_path,
        roster=ROSTER,
        attendance=attendance_rows,
        tally_bo=add_ingestion_metadata([make_tally_row("2022-12-01", 1.0)] * 2),
    )
    assert_rows_equal(
        quality.scorecard_fanout(spark, input_dir),
        [(day("2022-12-01"), "adt_a", 3, 2, 0, 1, 6, 0)],
    )


def test_reconciliation_assigns_exactly_one_outcome_per_source_row(spark, tmp_path):
    sent_at = at("2022-12-01")
    mails = (
        [("FR", sent_at, " ADT_A", "1")] * 4
        + [("FR", sent_at, "adt_x", "1")] * 3
        + [("FR", None, "adt_a", "1")] * 2
    )
    input_dir = write_tables(
        tmp_path,
        roster=ROSTER,
        mail_messages=add_ingestion_metadata([*mails, ("FR", sent_at, None, "1")]),
    )
    result_df = (
        quality.row_reconciliation(spark, input_dir)
        .filter("row_count > 0")
        .select("outcome", "row_count")
    )
    assert_rows_equal(
        result_df, [("used", 4), ("unlisted_login", 3), ("no_date", 2), ("no_agent", 1)]
    )


def test_duplicate_closure_check_normalizes_owner_and_ignores_null_case_ids(
    spark, tmp_path
):
    closures = [("adt_a", "1"), (" ADT_A", "1"), ("adt_b", "1"), *[("adt_a", None)] * 3]
    rows = add_ingestion_metadata(
        [("closed", None, owner, None, case_id, None) for owner, case_id in closures]
    )
    assert_rows_equal(
        combining.repeated_closings(spark, write_tables(tmp_path, case_closures=rows)),
        [("closed", 3, 1, 1)],
    )


def test_casts_evaluation_counts_to_integers_and_preserves_fractional_scores(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, evaluations=make_evaluation_rows(("2022-12-01", 7.5))
    )
    result_df = cleaning.whole_evaluation_counts(spark, input_dir)
    assert_rows_equal(result_df, [("adt_a", day("2022-12-01"), 1, 7.5, None, None)])


def test_parses_day_numbers_only_from_header_rows(spark, tmp_path):
    block = (["Traités", "30", "31", "Total"], ["adt_a", "7", "8", "15"])
    grid = add_ingestion_metadata([(day("2022-11-01"), cells) for cells in block])
    result_df = cleaning.report_day_numbers(
        spark, write_tables(tmp_path, call_report_rows=grid)
    )
    assert_rows_equal(
        result_df.select("cell_text", "work_date"),
        [("30", day("2022-11-30")), ("31", None), ("Total", None)],
    )


def test_drift_compares_only_consecutive_months(spark):
    rows_by_date = {
        "2022-10-09": [("a", 1.0), ("a", 2.0), ("b", 3.0), ("b", 4.0)],
        "2022-11-30": [("a", 4.0), ("c", NAN)],
    }
    rows = [
        (at(date), *row)
        for date, batch in (rows_by_date | {"2023-01-01": [("a", 1.0)]}).items()
        for row in batch
    ]
    drift_df = profile_drift(
        {
            "t": literal_table(
                spark, rows, "received_at timestamp_ntz, word string, size double"
            )
        }
    )
    november = day("2022-11-01")
    assert_rows_equal(
        drift_df,
        [
            ("t", "word", november, 0.0, 0.0, 1, 0.5),
            ("t", "size", november, 0.5, 0.0, 0, 0.75),
        ],
    )


def test_preview_accepts_custom_source_and_row_limits(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        tally_rs=add_ingestion_metadata([(None, name, None) for name in "abcd"]),
    )
    preview_df = profiling.source_previews(
        spark, input_dir, "tally_rs", head=1, tail=2
    ).filter("column_name = 'agent'")
    expected = [("head", 1, "a"), ("tail", 1, "c"), ("tail", 2, "d")]
    assert_rows_equal(
        preview_df.select("source_end", "line_no", "text_value"), expected
    )


def test_lineage_validation_rejects_mismatched_totals(spark):
    survey_rows = make_survey_rows(("2022-12-01", 4.0), ("2022-12-01", 3.0))
    tables = with_roster(
        create_source_dfs(spark, roster=ROSTER, csat_surveys=survey_rows)
    )
    with pytest.raises(ValueError, match="amabilite_mail"):
        lineage.validate_contribution_totals(
            lineage.compute_contributions(tables).filter("src_row = 1"), tables
        )


def test_day_first_dates_are_parsed_consistently_across_jobs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        roster=ROSTER,
        attendance=add_ingestion_metadata(
            [
                (date, "Anne Martin", hours, 0, 0)
                for date, hours in (("11/3/2022", 7), ("11/13/2022", 1))
            ]
        ),
        tally_bo=add_ingestion_metadata([make_tally_row("11/3/2022", 5.0)]),
        tally_rs=add_ingestion_metadata([("11/3/2022", "adt_a", "1")]),
        mail_messages=add_ingestion_metadata([("FR", at("2022-03-11"), "adt_a", "1")]),
    )
    march = day("2022-03-11")
    november = day("2022-11-03")
    expected = [
        *((job, march, 1, 7.0, 5.0) for job in ("agent_scorecard", "agent_day_facts")),
        *(
            (job, november, 1, 0.0, 1.0)
            for job in ("agent_scorecard", "agent_day_facts")
        ),
        *(
            (job, march, 1, 7.0, 0.0)
            for job in ("attendance_corrections_merge", "attendance_streaks")
        ),
        ("agent_scorecard", None, 1, 1.0, 0.0),
        ("market_week_trend", day("2022-03-07"), 1, 7.0, 0.0),
    ]
    output = RunOutput(spark, str(tmp_path / "out"))
    assert_rows_equal(reconcile_date_orders(spark, input_dir, output.folder), expected)

    path_args = ["--input", input_dir, "--output", output.folder]
    assert (
        main(["report", "attendance_streaks", "--day-first", "attendance", *path_args])
        == 0
    )
    assert output.read("reports/attendance_streaks").first().first_date == march
    partition_path = f"{output.table('agent_day_facts')}/run_date={output.run_date}"
    productivity_df = analytics.rolling_productivity(
        spark, "", agent_days=partition_path
    )
    assert_rows_equal(productivity_df.select("work_date"), [(march,), (november,)])


def test_repair_sources_applies_and_logs_repairs_without_modifying_input(
    spark, tmp_path
):
    def make_attendance_rows(*rows):
        return [(*row, 7.0, None, None) for row in rows]

    # The mojibake in the origin value is synthetic test data.
    survey_row = (at("2022-12-01"), "adt_a", "TÃ©lÃ©phone", NAN, None, None, "déjà")
    duplicate_row = (*survey_row[:3], None, *survey_row[4:])
    day_first_rows = make_attendance_rows(
        ("25/11/2022", "Ane Martin"),
        ("3/11/2022 9:00", "Anne Martin "),
        ("4/4/2022", "Nobody"),
    )
    input_dir = write_tables(
        tmp_path / "in",
        roster=ROSTER,
        attendance=add_ingestion_metadata(day_first_rows, "a")
        + add_ingestion_metadata(make_attendance_rows(("3/11/2022", None)), "b"),
        csat_surveys=add_ingestion_metadata([survey_row] * 2, "z", "2022-12-02")
        + add_ingestion_metadata([duplicate_row], "a", "2022-12-03"),
    )
    original_mtimes = get_file_mtimes(input_dir)
    for _ in range(2):
        repair_log_df = quality.repair_sources(
            spark, input_dir, str(tmp_path / "out"), "2023-01-01"
        )
    expected = [
        ("attendance", "a", 1, "date_saisie", "date", "25/11/2022", "2022-11-25"),
        ("attendance", "a", 2, "date_saisie", "date", "3/11/2022 9:00", "2022-11-03"),
        ("attendance", "a", 1, "pseudos", "name", "Ane Martin", "anne martin"),
        *(
            (
                "csat_surveys",
                "z",
                row_number,
                "origin",
                "encoding",
                "TÃ©lÃ©phone",
                "Téléphone",
            )
            for row_number in (1, 2)
        ),
        ("csat_surveys", "a", 1, "", "resent", None, None),
    ]
    assert_rows_equal(repair_log_df, expected)
    repaired_dir = str(tmp_path / "out/repaired/run_date=2023-01-01")
    assert query(
        repaired_dir,
        "SELECT date_saisie, pseudos FROM attendance ORDER BY src_file, src_row",
    ) == [
        ("2022-11-25", "anne martin"),
        ("2022-11-03", "Anne Martin "),
        ("4/4/2022", "Nobody"),
        ("3/11/2022", None),
    ]
    assert (
        query(repaired_dir, "SELECT origin, isnan(q3a_amabilite) FROM csat_surveys")
        == [("Téléphone", True)] * 2
    )
    assert (
        quality.resent_rows(spark, repaired_dir).first().sent_before == 0
        and get_file_mtimes(input_dir) == original_mtimes
    )


def test_repair_sources_rejects_overwriting_input(spark, tmp_path):
    input_dir = write_tables(tmp_path / "repaired/run_date=2023-01-01", roster=ROSTER)
    original_mtimes = get_file_mtimes(input_dir)
    with pytest.raises(ValueError, match="its own input"):
        quality.repair_sources(
            spark, f"file://{input_dir}/", str(tmp_path), "2023-01-01"
        )
    assert get_file_mtimes(input_dir) == original_mtimes
