"""Unit tests for the scorecard's handling of nulls, zeros and duplicates."""

from dataclasses import replace

from tallyboard.functions.dates import DAY_FIRST
from tallyboard.operators.aggregate import DailyCount
from tallyboard.plans import calls, facts
from tallyboard.plans.config import DEFAULTS
from tallyboard.plans.scorecard import (
    FACTS,
    ROSTER_TABLE,
    consolidate_scorecard,
    with_roster,
)
from tests.compare import assert_rows_equal
from tests.tables import (
    at,
    day,
    add_ingestion_metadata,
    create_source_df,
    create_source_dfs,
)

D2 = day("2023-01-02")
MORNING = at("2023-01-02 09:00")
AFTERNOON = at("2023-01-02 15:00")
ROSTER = [("Nord", "adt_a", "Alex"), ("Sud", None, "Sam"), ("Sud", "adt_idle", "Idle")]
NAN = float("nan")


def tables(spark, **rows):
    return with_roster(
        create_source_dfs(
            spark,
            roster=add_ingestion_metadata(ROSTER),
            **{
                name: add_ingestion_metadata(source_rows)
                for name, source_rows in rows.items()
            },
        )
    )


def build_fact(spark, fact_name, config=DEFAULTS, **rows):
    return FACTS[fact_name].build(tables(spark, **rows), config)


def build_consolidated_scorecard(spark, fact_names, **rows):
    sources = tables(spark, **rows)
    return consolidate_scorecard(
        {name: FACTS[name].build(sources, DEFAULTS) for name in fact_names},
        sources[ROSTER_TABLE],
    )


def make_back_office_row(date, agent, activity, total):
    return date, agent, activity, *[None] * 6, total


def report(spark, **lines_by_file):
    rows = [
        row
        for name, lines in lines_by_file.items()
        for row in add_ingestion_metadata(
            [(day("2023-01-01"), cells) for cells in lines], name
        )
    ]
    return create_source_df(spark, "call_report_rows", rows)


def test_mail_volume_groups_by_date_and_normalized_login_and_counts_duplicates(spark):
    mails = [
        ("FR", MORNING, "ADT_A", "T1"),
        ("FR", AFTERNOON, "\xa0adt_a", "T1"),
        ("FR", None, "adt_a", "T2"),
        ("FR", MORNING, None, "T3"),
    ]
    assert_rows_equal(
        build_fact(spark, "mail_volume", mail_messages=mails), [(D2, "adt_a", 0, 2, 0)]
    )


def test_mail_feeds_are_configurable(spark):
    nl_count_spec = DailyCount(
        "mails_nl",
        "mail_messages",
        "date_message",
        "cree_par",
        "numero_requete",
        ("market", "NL"),
    )
    mails = [("NL", MORNING, "adt_a", "T1"), ("FR", MORNING, "adt_b", "T2")]
    result = build_fact(
        spark,
        "mail_volume",
        replace(DEFAULTS, mail_counts=[nl_count_spec]),
        mail_messages=mails,
    )
    assert result.columns == ["work_date", "login", "mails_nl"]
    assert_rows_equal(result, [(D2, "adt_a", 1)])


def test_duplicate_join_keys_fan_out_and_null_dates_match(spark):
    result = build_consolidated_scorecard(
        spark,
        ["production_hours", "backoffice_tallies"],
        attendance=[
            (date, "Alex", hours, None, None)
            for date, hours in (("2023-01-02", 7.0), ("1/2/2023", 8.0), ("lundi", 1.0))
        ],
        tally_bo=[
            make_back_office_row(date, "adt_a", 1.0, total)
            for date, total in (("2023-01-02", 3.0), ("2023-01-02", 4.0), (None, 5.0))
        ],
    )
    combinations = [(D2, hours, total) for hours in (7.0, 8.0) for total in (3.0, 4.0)]
    assert_rows_equal(
        result.select("work_date", "h_prod_sc_fr", "bat_bo"),
        [*combinations, (None, 1.0, 5.0)],
    )


def test_drops_null_and_unmatched_logins_and_leaves_missing_facts_null(spark):
    result = build_consolidated_scorecard(
        spark,
        ["production_hours", "mail_volume"],
        attendance=[
            ("2023-01-02", name, 7.0, None, None)
            for name in ("Alex", "Sam", "Nobody", None)
        ],
        mail_messages=[("FR", MORNING, login, "T1") for login in ("adt_x", None)],
    )
    assert_rows_equal(result, [(D2, "alex", 7.0, 0.0, 0.0, None, None, None, "nord")])


def test_drops_template_rows_and_zero_fills_only_worked_days(spark):
    attendance = [
        ("2023-01-02", "Alex", None, NAN, None),
        ("0", "Alex", 0.0, None, NAN),
        ("2023-01-02", "Alex", 2.0, -2.0, None),
        ("0", "Alex", 2.0, None, NAN),
    ]
    expected = [
        (D2, "adt_a", None, None, None),
        (D2, "adt_a", 2.0, -2.0, None),
        (None, "adt_a", 2.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        build_fact(spark, "production_hours", attendance=attendance), expected
    )


def test_day_first_date_format_is_configurable_per_source(spark):
    config = replace(DEFAULTS, date_formats={"tally_pdd": DAY_FIRST})
    rows = [("02/01/2023", "adt_a", "C1")]
    expected = [
        (D2, "adt_a", None, None, 1, None),
        (day("2023-02-01"), "adt_a", None, None, None, 1),
    ]
    assert_rows_equal(
        build_fact(spark, "backoffice_tallies", config, tally_pdd=rows, tally_rs=rows),
        expected,
    )


def test_manual_total_requires_activity_and_all_null_queue_counts_as_zero(spark):
    tally_bo = [
        make_back_office_row("2023-01-02", "adt_a", 0.0, 9.0),
        make_back_office_row("2023-01-02", "adt_b", -1.0, None),
    ]
    result = build_fact(
        spark,
        "backoffice_tallies",
        tally_bo=tally_bo,
        tally_ba=[(MORNING, "adt_a", None)],
    )
    assert_rows_equal(
        result,
        [(D2, "adt_a", 0, None, None, None), (D2, "adt_b", None, None, None, None)],
    )


def test_csat_is_zero_for_channel_without_scores_and_null_for_channel_without_rows(
    spark,
):
    surveys = [
        (MORNING, "adt_a", "Téléphone", None, NAN, None, None),
        (MORNING, "adt_a", "E-mail ", 5.0, 1.0, None, None),
    ]
    assert_rows_equal(
        facts.csat_scores(
            create_source_df(spark, "csat_surveys", add_ingestion_metadata(surveys))
        ),
        [("adt_a", D2, 0.0, 0.0, None, None)],
    )


def test_case_total_includes_unknown_statuses(spark):
    closures = [
        ("closed", MORNING, "adt_a", status, None, None)
        for status in (" Fermée", "Autre", None)
    ]
    assert_rows_equal(
        build_fact(spark, "closed_cases", case_closures=closures),
        [(D2, "adt_a", 1, 0, 0, 0, 3)],
    )


def test_call_activity_uses_last_matching_block(spark):
    titles = ("Traités", "% Traités", "Non traités", None)
    lines = [
        line
        for count, title in enumerate(titles)
        for line in ([title, "2"], ["adt_a Alex", str(count)], [])
    ]
    assert_rows_equal(
        calls.call_activity(report(spark, one=lines)),
        [("adt_a", D2, 1, None, None, None)],
    )


def test_reports_without_handled_calls_are_flagged_and_excluded(spark):
    handled_block = [["Traités", "2"], ["adt_a", "4"], None]
    outgoing_block = [["Sortants effectués", "2"], ["adt_a", "6"], None]
    report_df = report(
        spark,
        good=handled_block,
        absent=outgoing_block,
        emptied=[*handled_block, ["Traités (corrigé)", "2"]],
        blank=[None],
    )
    cells_df = calls.call_cells(report_df)
    assert_rows_equal(
        calls.call_metrics(cells_df), [("adt_a", D2, 4, None, None, None)]
    )
    assert_rows_equal(
        calls.reports_without_calls(report_df, cells_df).select("src_file"),
        [("absent",), ("emptied",), ("blank",)],
    )
