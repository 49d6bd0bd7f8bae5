"""Tests that check approximate jobs against exact computations, within their error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    exp,
    format_string,
    lit,
    pmod,
    rand,
    randn,
    when,
    xxhash64,
)

from tallyboard.analytics import jobs as analytics
from tallyboard.analytics.satisfaction import sample_cases_for_review
from tallyboard.analytics.sql import AUTHORED_MAILS, CASE_TIMELINE
from tallyboard.functions.sql import (
    key,
    truncate_to_month,
    total,
    parse_date,
    truncate_to_week,
)
from tallyboard.plans.sql import LOGIN_TEAMS
from tallyboard.profiling import estimates
from tallyboard.profiling import jobs as profiling
from tallyboard.profiling.alerts import profile_alerts
from tallyboard.profiling.associations import compute_associations
from tallyboard.profiling.sql import COLUMN_PROFILES, NUMERIC_SUMMARY_STATS
from tallyboard.quality.jobs import name_suggestions, recoverable_hours
from tallyboard.sources.catalog import HOUR_COLUMNS, MAIL_MESSAGES
from tallyboard.sources.tables import scan_source
from tests.brute_force import levenshtein, is_within_rank_error
from tests.compare import assert_rows_equal, query, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = {
        (table, column): (non_nulls, non_nulls + nulls - duplicates - (nulls > 0))
        for table, column, _, _, non_nulls, nulls, duplicates in query(
            folder, COLUMN_PROFILES
        )
    }
    actual = collect_sorted_rows(profiling.approx_distinct_profile(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        column: non_nulls for column, (non_nulls, _) in exact.items()
    }
    assert all(is_count_within_tolerance(row[3], exact[row[:2]][1]) for row in actual)


def test_approx_quartiles_are_within_rank_error(spark, folder):
    actual = collect_sorted_rows(profiling.approx_quartiles(spark, folder))
    assert len(actual) == 3 * len(
        query(folder, f"FROM ({NUMERIC_SUMMARY_STATS}) WHERE value_count > 0")
    )
    for table, column, percentile, count, estimate in actual:
        values = [
            value
            for (value,) in query(
                folder, f"SELECT {column} FROM {table} WHERE NOT isnan({column})"
            )
        ]
        assert count == len(values) and is_within_rank_error(
            estimate, values, percentile / 100, 0.001
        )


def test_approx_frequent_values_are_within_tolerance(spark, folder):
    actual = collect_sorted_rows(profiling.approx_frequent_values(spark, folder))
    for column in ("cree_par", "numero_requete"):
        exact = dict(
            query(
                folder,
                f"SELECT {column}, count(*) FROM mail_messages WHERE {column} IS NOT NULL GROUP BY ALL",
            )
        )
        row_count = sum(exact.values())
        reported = {
            value: count
            for name, value, non_nulls, count in actual
            if name == column and non_nulls == row_count
        }
        assert {
            value for value, count in exact.items() if count >= 0.004 * row_count
        } <= reported.keys()
        assert all(
            exact[value] >= 0.002 * row_count
            and abs(count - exact[value]) <= 0.001 * row_count
            for value, count in reported.items()
        )


def test_approx_frequent_finds_heavy_hitters_when_cardinality_exceeds_capacity(spark):
    n = col("id")
    value = (
        when(n % 3 == 0, "hot")
        .when(n % 150 == 1, "")
        .when(n % 900 == 2, "rare")
        .otherwise(n.cast("string"))
    )
    actual = estimates.approx_frequent(
        {"t": spark.range(600_000, numPartitions=6).select(value.alias("v"))}
    ).collect()
    assert {row.value_text: row.approx_count for row in actual} == pytest.approx(
        {"hot": 200_000, "": 4_000}, abs=600
    )


def test_approx_closing_times_are_within_rank_error(spark, folder):
    statement = f"""
    SELECT {truncate_to_week("opened_at")}, list(seconds_to_close) FROM ({CASE_TIMELINE}) WHERE closings > 0 GROUP BY ALL
    """
    durations = dict(query(folder, statement))
    actual = collect_sorted_rows(analytics.approx_closing_times(spark, folder))
    expected = {
        (week, pct, len(durations[week])) for week in durations for pct in (50, 90, 99)
    }
    assert {row[:3] for row in actual} == expected
    assert all(
        is_within_rank_error(estimate, durations[week], pct / 100, 0.005)
        for week, pct, _, estimate in actual
    )


def test_approx_cases_touched_are_within_tolerance(spark, folder):
    statement = f"""
    SELECT ['team_month', 'team', 'month'][grouping(equipe, month_start) + 1], equipe, month_start,
        count(*), count(DISTINCT numero_requete)
    FROM (SELECT *, {truncate_to_month("work_date")} AS month_start FROM ({AUTHORED_MAILS})) JOIN ({LOGIN_TEAMS}) USING (login)
    WHERE equipe IS NOT NULL AND numero_requete IS NOT NULL
    GROUP BY GROUPING SETS ((equipe, month_start), (equipe), (month_start))
    """
    exact = {row[:4]: row[4] for row in query(folder, statement)}
    actual = {
        row[:4]: row[4]
        for row in collect_sorted_rows(analytics.approx_cases_touched(spark, folder))
    }
    assert actual.keys() == exact.keys() and all(
        is_count_within_tolerance(actual[group], exact[group]) for group in exact
    )


def test_review_sample_is_complete_unbiased_and_deterministic(spark, folder):
    statement = f"""
    SELECT login, {truncate_to_month("work_date")}, list_sort(list(DISTINCT numero_requete))
    FROM ({AUTHORED_MAILS}) WHERE numero_requete IS NOT NULL GROUP BY ALL
    """
    cases = {row[:2]: row[2] for row in query(folder, statement)}
    sample = collect_sorted_rows(analytics.review_sample(spark, folder))
    sampled_cases = defaultdict(dict)
    centered_ranks = []
    for login, month_start, pick_no, case, case_count in sample:
        assert case_count == len(cases[login, month_start])
        sampled_cases[login, month_start][case] = pick_no
        centered_ranks.append(
            (cases[login, month_start].index(case) + 0.5) / case_count - 0.5
        )
    assert all(
        sorted(sampled_cases[group].values()) == [1, 2, 3][: len(cases[group])]
        for group in cases
    )
    assert abs(sum(centered_ranks)) <= 2 * math.sqrt(len(centered_ranks))

    mails_df = scan_source(spark, folder, MAIL_MESSAGES)
    assert_rows_equal(
        sample_cases_for_review(
            mails_df.union(mails_df.filter("src_row < 20")).repartition(5)
        ),
        sample,
    )


def test_name_suggestions_match_brute_force(spark, folder):
    roster_names = {
        name
        for (name,) in query(folder, f"SELECT {key('fiche_de_presence')} FROM roster")
    } - {None}
    expected = []
    for name, row_count in query(
        folder,
        f"SELECT {key('pseudos')}, count(*) FROM attendance WHERE pseudos IS NOT NULL GROUP BY ALL",
    ):
        if name not in roster_names:
            matches = sorted(
                (distance, other)
                for other in roster_names
                if (distance := levenshtein(name, other)) <= 2
            )
            expected.append(
                (
                    name,
                    row_count,
                    len(matches),
                    *(reversed(matches[0]) if matches else (None, None)),
                )
            )
    assert_rows_equal(name_suggestions(spark, folder), expected)


def test_recoverable_hours_require_unambiguous_name_match(spark, folder):
    roster_names = {
        name
        for (name,) in query(folder, f"SELECT {key('fiche_de_presence')} FROM roster")
    } - {None}
    statement = f"""
    SELECT {key("pseudos")}, {truncate_to_month(parse_date("date_saisie"))} AS month_start, count(*), sum({total(HOUR_COLUMNS)})
    FROM attendance WHERE pseudos IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL
    """
    recovered = defaultdict(list)
    for name, month_start, row_count, hours in query(folder, statement):
        matches = (
            []
            if name in roster_names
            else [other for other in roster_names if levenshtein(name, other) <= 2]
        )
        if len(matches) == 1:
            recovered[matches[0], month_start].append((1, row_count, hours))
    expected = [
        (*group, *map(sum, zip(*metrics))) for group, metrics in recovered.items()
    ]
    assert_rows_equal(recoverable_hours(spark, folder), expected)


def test_alerts_detect_injected_issues_without_false_positives(spark):
    n = col("id")
    df = spark.range(3000).select(
        format_string("C%06d", n).alias("code"),
        pmod(xxhash64(n), lit(4)).cast("string").alias("queue"),
        (pmod(xxhash64(n), lit(4)) * 10 + rand(1)).alias("minutes"),
        rand(2).alias("noise"),
        when(rand(3) < 0.4, exp(randn(4) * 2)).alias("amount"),
        when(rand(5) < 0.02, " no").otherwise("yes").alias("answer"),
        lit("1/2/2023").alias("typed"),
    )
    alerts = profile_alerts({"t": df}).orderBy("alert_rank").collect()
    assert {
        row.column_name: row.detail for row in alerts if row.alert == "meaning"
    } == {
        "code": "identifier",
        "queue": "category",
        "minutes": "measure",
        "noise": "measure",
        "amount": "measure",
        "answer": "flag",
        "typed": "date typed as text",
    }
    assert {
        (row.alert, row.column_name, row.other_column)
        for row in alerts
        if row.severity > 0
    } == {
        ("associated", "queue", "minutes"),
        ("missing", "amount", None),
        ("skewed", "amount", None),
        ("imbalanced", "answer", None),
        ("padded", "answer", None),
        ("constant", "typed", None),
    }
    assert [row.severity for row in alerts] == sorted(
        (row.severity for row in alerts), reverse=True
    )


def test_alerts_cover_every_source_column(spark, awkward_dir):
    alerts = profiling.profile_alerts(spark, awkward_dir).collect()
    profiled_columns = sorted(
        (row.source_table, row.column_name) for row in alerts if row.alert == "meaning"
    )
    assert profiled_columns == sorted(
        row[:2] for row in query(awkward_dir, COLUMN_PROFILES)
    )
    assert all(0 <= row.severity <= 1 for row in alerts)


def test_association_stays_strong_at_high_cardinality(spark):
    staff_df = spark.range(50_000).selectExpr(
        "string(id % 10000) AS login", "string(id % 10000 % 7) AS team"
    )
    assert compute_associations({"staff": staff_df}).first().strength == pytest.approx(
        0.894, abs=0.001
    )


def test_market_and_author_are_associated_in_large_sample(spark, large_dir):
    mails_df = scan_source(spark, large_dir, MAIL_MESSAGES).select("market", "cree_par")
    assert compute_associations({"mails": mails_df}).first().strength == pytest.approx(
        0.54, abs=0.01
    )
