"""Tests that check the models against exact solutions, simple baselines and held-out data."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyboard.analytics.jobs import load_teams
from tallyboard.analytics.sql import AGENT_DAY_FACTS, AUTHORED_MAILS
from tallyboard.functions.dates import timestamp_ntz_literal
from tallyboard.models import jobs, resolution
from tallyboard.models.anomalies import anomaly_scores
from tallyboard.models.forecast import team_mail_forecast
from tallyboard.models.segments import agent_segments
from tallyboard.models.time_standards import fit_time_standards
from tallyboard.operators.literals import literal_table
from tallyboard.plans.sql import LOGIN_TEAMS
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import snapshot_path
from tallyboard.sources.catalog import MAIL_MESSAGES
from tallyboard.sources.tables import scan_source
from tests.brute_force import compute_roc_auc
from tests.compare import assert_rows_equal, query, collect_sorted_rows
from tests.tables import at, day, add_ingestion_metadata, create_source_dfs

TERMS = ("mails", "calls", "tallies")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_time_standards_match_least_squares_solution(spark, folder):
    days = np.array(
        query(
            folder,
            f"SELECT mails, calls, tallies, hours FROM ({AGENT_DAY_FACTS}) WHERE hours > 0",
        )
    )
    coefficients, residuals, rank, _ = np.linalg.lstsq(days[:, :3], days[:, 3])
    if rank == len(TERMS):
        rmse = float(np.sqrt(residuals[0] / len(days)))
        expected = [
            (term, coefficient, len(days), rmse)
            for term, coefficient in zip(TERMS, coefficients.tolist())
        ]
    else:
        expected = [(term, None, len(days), None) for term in TERMS]
    assert_rows_equal(jobs.activity_time_standards(spark, folder), expected)


def test_time_standards_recover_known_positive_and_negative_coefficients(spark):
    volumes = [
        (10, 0, 0.0),
        (10, 0, 0.0),
        (4, 9, 0.5),
        (0, 30, 2.0),
        (1_000_000, 1, -3.0),
    ]
    days = [
        (mails, calls, tallies, mails / 2 + calls / 4 - tallies)
        for mails, calls, tallies in volumes
    ]
    df = literal_table(
        spark,
        [*days, (9, 9, 9.0, 0.0)],
        "mails long, calls long, tallies double, hours double",
    )
    fit = {row.term: row for row in fit_time_standards(df).collect()}
    assert [fit[term].coefficient for term in TERMS] == pytest.approx([0.5, 0.25, -1])
    assert (fit["mails"].rows_used, fit["mails"].rmse) == (
        5,
        pytest.approx(0, abs=1e-6),
    )


@pytest.mark.parametrize(
    "days",
    [
        [],
        [(1, 0, 2.0), (3, 0, 1.0), (5, 0, 9.0)],
        [(1, 2, 3.0), (4, 1, 5.0), (7, 7, 14.0), (2, 9, 11.0)],
    ],
)
def test_time_standards_are_null_without_a_unique_solution(spark, days):
    df = literal_table(
        spark,
        [(*volumes, 7.0) for volumes in days],
        "mails long, calls long, tallies double, hours double",
    )
    assert_rows_equal(
        fit_time_standards(df), [(term, None, len(days), None) for term in TERMS]
    )


def spread(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_segment_inertia_is_no_worse_than_grouping_by_largest_share(spark, folder):
    segments_df = jobs.agent_segments(spark, folder)
    shares_sql = ", ".join(f"sum({term}) / sum(items)" for term in TERMS)
    expected = query(
        folder,
        f"SELECT login, {shares_sql} FROM ({AGENT_DAY_FACTS}) GROUP BY ALL HAVING sum(items) > 0",
    )
    assert_rows_equal(segments_df.drop("segment_no"), expected)
    assignments = np.array(collect_sorted_rows(segments_df.drop("login")))
    points = assignments[:, :3]
    labels = assignments[:, 3]
    assert set(labels) == {0, 1, 2, 3}
    assert spread(points, labels) <= spread(points, points.argmax(axis=1))


@pytest.mark.parametrize("mixes", [0, 1, 3, 4, 5])
def test_all_segments_are_used_when_mail_share_dominates(spark, mixes):
    days = [
        (f"{n}x{scale}", 90 * scale, n * scale, 0.0, float((90 + n) * scale))
        for n in range(mixes)
        for scale in (1, 2, 3)
    ]
    df = literal_table(
        spark,
        days,
        "login string, mails long, calls long, tallies double, items double",
    )
    assignments = {
        (row.login[0], row.segment_no) for row in agent_segments(df).collect()
    }
    assert len(assignments) == mixes and len(
        {segment for _, segment in assignments}
    ) == min(mixes, 4)


def test_forecast_outperforms_trailing_mean_baseline(spark, medium_dir):
    statement = f"""
    SELECT equipe, work_date, count(*) FROM ({AUTHORED_MAILS}) JOIN ({LOGIN_TEAMS}) USING (login)
    WHERE equipe IS NOT NULL AND numero_requete IS NOT NULL GROUP BY ALL
    """
    daily_counts = defaultdict(
        int, {row[:2]: row[2] for row in query(medium_dir, statement)}
    )
    origin = jobs.FORECAST_ORIGIN
    teams = {team for team, date in daily_counts if date < origin}
    baseline = {
        team: sum(
            daily_counts[team, origin - dt.timedelta(lag)] for lag in range(1, 29)
        )
        / 28
        for team in teams
    }
    forecast_keys = [
        (team, origin + dt.timedelta(offset)) for team in teams for offset in range(14)
    ]

    forecast_df = jobs.team_mail_forecast(spark, medium_dir)
    assert_rows_equal(
        forecast_df.drop("forecast_mails"),
        [(*key, daily_counts[key]) for key in forecast_keys],
    )
    error = sum(
        abs(actual - predicted)
        for *_, actual, predicted in collect_sorted_rows(forecast_df)
    )
    assert error <= 0.8 * sum(
        abs(daily_counts[key] - baseline[key[0]]) for key in forecast_keys
    )


def test_forecast_has_no_lookahead_bias(spark, awkward_dir):
    mails_df = scan_source(spark, awkward_dir, MAIL_MESSAGES)
    teams_df = load_teams(spark, awkward_dir)
    origin = jobs.FORECAST_ORIGIN
    history_only_forecast = collect_sorted_rows(
        team_mail_forecast(
            mails_df.filter(col("date_message") < timestamp_ntz_literal(origin)),
            teams_df,
            origin,
        ).drop("actual_mails")
    )
    assert history_only_forecast and all(
        0 <= row[-1] < 1000 for row in history_only_forecast
    )
    assert_rows_equal(
        team_mail_forecast(mails_df, teams_df, origin).drop("actual_mails"),
        history_only_forecast,
    )


def test_saved_resolution_model_scores_held_out_responses(spark, medium_dir, tmp_path):
    output = RunOutput(spark, str(tmp_path))
    predictions = collect_sorted_rows(
        jobs.predict_resolutions(spark, medium_dir, output.folder, output.run_date)
    )
    held_out_sql = """
    SELECT src_file, src_row, q1_resolution::INT FROM csat_surveys
    WHERE q1_resolution IN (0, 1) AND date_enquete >= '2022-12-01'
    """
    assert sorted(row[:3] for row in predictions) == sorted(
        query(medium_dir, held_out_sql)
    )
    assert compute_roc_auc([row[2:] for row in predictions]) >= 0.72

    model_path = snapshot_path(output.table(jobs.MODEL_TABLE), output.run_date)
    assert_rows_equal(
        resolution.predict_resolution(
            output.read("resolution_features").filter("NOT known"), model_path
        ),
        predictions,
    )


def test_features_do_not_leak_future_data_or_held_out_labels(spark, tmp_path):
    earlier_time = at("2022-12-02 09:00")
    survey_time = at("2022-12-03 09:00")
    sources = create_source_dfs(
        spark,
        csat_surveys=add_ingestion_metadata(
            [
                (time, login, "E-mail", 5.0, 1.0, case, None)
                for time, login, case in (
                    (survey_time, "a", "1"),
                    (earlier_time, "a", None),
                    (survey_time, None, None),
                )
            ]
        ),
        mail_messages=add_ingestion_metadata(
            [("FR", earlier_time, "a", "1"), ("FR", survey_time, "b", "1")]
        ),
        case_closures=add_ingestion_metadata(
            [("closed", survey_time, "a", "Fermée", "1", None)]
        ),
        evaluations=add_ingestion_metadata(
            [(survey_time, "a", "Mail 2021", "V", 100.0)]
        ),
    )
    dfs = (
        sources[name]
        for name in ("csat_surveys", "mail_messages", "case_closures", "evaluations")
    )
    features_df = resolution.build_answer_features(*dfs, day("2022-12-01"))
    first_row = features_df.filter("src_row = 1").first()
    assert {
        name: first_row[name] for name in resolution.FEATURES if first_row[name]
    } == {"by_mail": 1, "has_mails": 1, "mail_effort": np.log(2)}

    resolution.train_resolution_model(
        features_df.filter("known"), str(tmp_path / "model")
    )
    assert_rows_equal(
        resolution.predict_resolution(features_df, str(tmp_path / "model")).select(
            "probability"
        ),
        [(0.5,)] * 3,
    )


def test_anomaly_scores_use_per_agent_baselines(spark):
    dates = [day("2022-10-01") + dt.timedelta(n) for n in range(30)]
    hours = [
        (date, login, 70.0 if (login, n) == ("a", 5) else 7.0 + n % 3 / 4)
        for n, date in enumerate(dates)
        for login in "ab"
    ]
    tallies = [
        (date, login, (baseline + n % 5) * (8.0 if (login, n) == ("a", 9) else 1.0))
        for n, date in enumerate(dates)
        for login, baseline in (("a", 10), ("b", 110))
    ]
    facts = {
        "hours": literal_table(
            spark,
            [*hours, (None, "a", 99.0), (dates[0], "new", 3.0)],
            "work_date date, login string, hours double",
        ),
        "tallies": literal_table(
            spark, tallies, "work_date date, login string, bat_bo double"
        ),
    }
    scores_df = anomaly_scores(
        facts, literal_table(spark, [("a", "nord")], "login string, equipe string")
    )
    assert scores_df.count() == 61
    flagged_df = scores_df.filter("needs_review").select(
        "work_date", "login", "equipe", "metric"
    )
    assert_rows_equal(
        flagged_df,
        [(dates[5], "a", "nord", "hours"), (dates[9], "a", "nord", "bat_bo")],
    )


def test_mistyped_hours_in_sample_exports_are_flagged(spark, large_dir):
    # Only the largest sample has hours inflated 10x for names that match the roster.
    scores_df = jobs.scorecard_anomaly_scores(spark, large_dir).select(
        "work_date", "login", "needs_review"
    )
    review_flags = {
        (work_date, login): flagged
        for work_date, login, flagged in collect_sorted_rows(scores_df)
    }
    outliers = query(
        large_dir, f"SELECT work_date, login FROM ({AGENT_DAY_FACTS}) WHERE hours > 40"
    )
    assert outliers and all(review_flags[agent_day] for agent_day in outliers)
    assert sum(review_flags.values()) < 0.05 * len(review_flags)


def test_forecast_uses_full_history_and_downweights_older_weeks(spark):
    teams_df = literal_table(spark, [("adt_a", "nord")], "login string, equipe string")

    def compute_forecast_total(*dates):
        rows = add_ingestion_metadata(
            [("FR", at(date), "adt_a", "1") for date in ("2022-09-05", *dates)]
        )
        mails_df = create_source_dfs(spark, mail_messages=rows)["mail_messages"]
        return sum(
            row.forecast_mails
            for row in team_mail_forecast(
                mails_df, teams_df, day("2022-12-18")
            ).collect()
        )

    assert (
        0
        < compute_forecast_total()
        < compute_forecast_total("2022-09-12")
        < compute_forecast_total("2022-12-12")
    )


def test_segmentation_logs_non_convergence(spark, small_dir, caplog):
    jobs.agent_segments(spark, small_dir, max_steps=1)
    assert "still improving after 1 steps" in caplog.text
