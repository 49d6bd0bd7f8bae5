"""Multi-row steps: splitting reports into blocks, aggregating, joining and sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.text import normalize_key, trim_label
from tallyboard.operators import aggregate, joins, ordering, reshape
from tallyboard.operators.aggregate import AGENT_DAY
from tallyboard.operators.columns import nans_as_nulls
from tallyboard.operators.ordering import FILE_ORDER
from tallyboard.operators.rows import filter_equals, filter_not_null
from tallyboard.plans import facts
from tallyboard.plans.config import CASE_STATUSES, DEFAULTS
from tallyboard.profiling.completeness import count_duplicate_keys, find_duplicate_keys
from tallyboard.sources import catalog
from tallyboard.sources.tables import scan_source, scan_sources_by_name, scan_sources

_BLOCK_COLUMNS = ("block_no", "first_row", "title")


def _load_report_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    return reshape.split_stacked_tables(
        scan_source(spark, input_dir, catalog.CALL_REPORT_ROWS)
    )


def _load_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    return facts.agent_roster(scan_source(spark, input_dir, catalog.ROSTER))


def _load_mail_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    return facts.mail_volume(
        scan_sources_by_name(
            spark, input_dir, [catalog.MAIL_MESSAGES, catalog.CASE_CLOSURES]
        )
    )


def report_rows_by_block(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each non-empty call report row to its block."""
    return _load_report_blocks(spark, input_dir).select(*FILE_ORDER, *_BLOCK_COLUMNS)


def report_rows_below_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the call report data rows, with the first cell as the row label."""
    return reshape.promote_header_row(_load_report_blocks(spark, input_dir)).select(
        *FILE_ORDER, *_BLOCK_COLUMNS, "row_label"
    )


def chosen_report_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the rows of the handled and outgoing call blocks."""
    grid = scan_source(spark, input_dir, catalog.CALL_REPORT_ROWS)
    selected_blocks = reshape.select_titled_blocks(
        grid, [DEFAULTS.handled_title, DEFAULTS.outgoing_title]
    )
    return selected_blocks.select(*FILE_ORDER, *_BLOCK_COLUMNS, "label")


def cases_per_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count non-null case numbers by feed and raw status, exposing statuses that only count towards the total."""
    closures = scan_source(spark, input_dir, catalog.CASE_CLOSURES)
    return aggregate.count_by_keys(
        closures, ["feed", "statut"], "numero_requete", "cases"
    )


def daily_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count PDD queue orders per agent and day."""
    orders = scan_source(spark, input_dir, catalog.TALLY_PDD)
    return aggregate.daily_metric(
        orders, "date_saisie", "agent", "numero_commande", "bat_pdd"
    )


def daily_friendliness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum friendliness scores by day and channel, as a control total for the per-agent sums."""
    surveys = facts.scored_surveys(scan_source(spark, input_dir, catalog.CSAT_SURVEYS))
    sum_columns = {
        facts.PHONE: {"amabilite_telephone": "q3a_amabilite"},
        facts.MAIL: {"amabilite_mail": "q3a_amabilite"},
    }
    return aggregate.sum_by_channel(surveys, ["work_date"], "channel", sum_columns)


def marks_per_login(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count evaluations and sum scores per login over the full period, as a control total for the daily metrics."""
    evaluations = facts.scored_evaluations(
        scan_source(spark, input_dir, catalog.EVALUATIONS)
    )
    output_columns = {
        facts.MAIL: ("retour_mail", "eval_mail"),
        facts.PHONE: ("retour_call", "eval_call"),
    }
    return aggregate.count_sum_by_channel(
        evaluations, ["login"], "channel", "code_evaluation", "note", output_columns
    )


def statuses_per_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count case closure rows per source file, pivoted by status."""
    closures = scan_source(spark, input_dir, catalog.CASE_CLOSURES).withColumn(
        "statut", trim_label("statut")
    )
    return aggregate.pivot_status_counts(
        closures, ["src_file"], "statut", CASE_STATUSES
    )


def answers_per_channel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the scores that contribute to each agent-day's friendliness sums, by channel."""
    surveys = facts.scored_surveys(scan_source(spark, input_dir, catalog.CSAT_SURVEYS))
    phone_counts, mail_counts = (
        aggregate.count_by_keys(
            filter_equals(surveys, "channel", channel),
            AGENT_DAY,
            "q3a_amabilite",
            f"{channel}_scores",
        )
        for channel in (facts.PHONE, facts.MAIL)
    )
    return joins.join_channels(phone_counts, mail_counts, AGENT_DAY)


def hours_beside_typed_tallies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Outer join the two manually entered fact tables to show how null dates and duplicate keys are matched."""
    attendance, tally_bo = scan_sources(
        spark, input_dir, catalog.ATTENDANCE, catalog.TALLY_BO
    )
    hours = filter_not_null(
        facts.production_hours(attendance, _load_roster(spark, input_dir)), "login"
    )
    return joins.join_outer_many([hours, facts.manual_tallies(tally_bo)], AGENT_DAY)


def mail_days_with_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join case closures and CSAT scores onto daily mail volume."""
    closures, surveys = scan_sources(
        spark, input_dir, catalog.CASE_CLOSURES, catalog.CSAT_SURVEYS
    )
    outcomes = [facts.closed_cases(closures), facts.csat_scores(surveys)]
    return joins.join_left_many(
        _load_mail_volume(spark, input_dir), outcomes, AGENT_DAY
    )


def attendance_logins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each attendance row to its roster login. A row may match multiple logins."""
    agent_names = scan_source(spark, input_dir, catalog.ATTENDANCE).select(
        *FILE_ORDER, normalize_key("pseudos").alias("agent")
    )
    return joins.resolve_identity(agent_names, _load_roster(spark, input_dir))


def named_mail_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich daily mail volume with each agent's name and team from the roster."""
    return joins.enrich_with_roster(
        _load_mail_volume(spark, input_dir), _load_roster(spark, input_dir)
    )


def sorted_mail_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort the mail fact table in export order and add each row's sort position."""
    sort_keys = ["login", "work_date"]
    return ordering.sort_rows(
        ordering.with_sort_position(_load_mail_volume(spark, input_dir), sort_keys),
        sort_keys,
    )


def lowest_marks(spark: SparkSession, input_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` lowest-scoring evaluations for manual review."""
    evaluations = nans_as_nulls(
        scan_source(spark, input_dir, catalog.EVALUATIONS)
    ).select(*FILE_ORDER, "agent", "note")
    return ordering.top_k(
        evaluations, ["note", *FILE_ORDER], k, position="sort_position"
    )


def first_mails(spark: SparkSession, input_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the mail export."""
    return ordering.head_rows(scan_source(spark, input_dir, catalog.MAIL_MESSAGES), n=n)


def last_mails(spark: SparkSession, input_dir: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows of the mail export."""
    return ordering.tail_rows(scan_source(spark, input_dir, catalog.MAIL_MESSAGES), n=n)


def repeated_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return PDD rows with a duplicate (order, agent) key. Order counts include these duplicates."""
    return find_duplicate_keys(
        scan_source(spark, input_dir, catalog.TALLY_PDD), ["numero_commande", "agent"]
    )


def repeated_closings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate closures of the same case by the same owner, per feed."""
    closures = filter_not_null(
        scan_source(spark, input_dir, catalog.CASE_CLOSURES),
        "numero_requete",
        "proprietaire",
    )
    closures_with_login = closures.withColumn("login", normalize_key("proprietaire"))
    return count_duplicate_keys(
        closures_with_login, ["numero_requete", "login"], per=["feed"]
    )
