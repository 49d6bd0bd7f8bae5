"""Identity resolution checks for unmatched, duplicate and linked roster logins and names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tallyboard.functions.dates import MONTH_FIRST, truncate_to_month, normalize_date
from tallyboard.functions.numbers import or_zero, row_total
from tallyboard.functions.text import normalize_key
from tallyboard.operators.aggregate import sum_by_keys
from tallyboard.operators.columns import nans_as_nulls
from tallyboard.operators.graphs import connected_components
from tallyboard.operators.rows import fill_zero, filter_not_null, union_by_name
from tallyboard.operators.similarity import edit_distance_join
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize
from tallyboard.sources.catalog import ATTENDANCE, HOUR_COLUMNS, SOURCES, Tables

MAX_EDIT_DISTANCE = 2


def _unpivot_roster(roster: DataFrame) -> DataFrame:
    """Unpivot each roster row into a login row and a name row with ``kind``, ``agent_text`` and ``counterpart``."""
    identity_structs = (
        struct(
            lit(kind).alias("kind"),
            col(key_column).alias("agent_text"),
            col(other_column).alias("counterpart"),
        )
        for kind, key_column, other_column in (
            ("login", "login", "agent"),
            ("name", "agent", "login"),
        )
    )
    return filter_not_null(
        roster.select("equipe", inline(array(*identity_structs))), "agent_text"
    )


def find_unmatched_identities(tables: Tables, roster: DataFrame) -> DataFrame:
    """Find each source's logins (names, for attendance) missing from the cleaned roster. Their work is not scored."""
    source_identities = union_by_name(
        df.select(
            lit(name).alias("source_table"),
            col(SOURCES[name].agent).alias("spelling"),
            "src_file",
        )
        for name, df in tables.items()
    )
    kind = when(col("source_table") == ATTENDANCE.name, "name").otherwise("login")
    return (
        filter_not_null(source_identities, "spelling")
        .groupBy("source_table", "spelling", "src_file")
        .agg(count("*").alias("rows"))
        .withColumns({"kind": kind, "agent_text": normalize_key("spelling")})
        .join(
            _unpivot_roster(roster).select("kind", "agent_text").distinct(),
            ["kind", "agent_text"],
            "left_anti",
        )
        .groupBy("source_table", "agent_text")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("spelling").alias("spellings"),
            count_distinct("src_file").alias("files"),
        )
    )


def suggest_name_matches(
    attendance: DataFrame, roster: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the closest roster name within ``max_distance`` edits for each unmatched attendance name."""
    roster_names = (
        filter_not_null(roster, "agent")
        .select(col("agent").alias("suggested_name"))
        .distinct()
    )
    grouped_by_name = filter_not_null(attendance, "pseudos").groupBy(
        normalize_key("pseudos").alias("sheet_name")
    )
    unmatched_names = materialize(
        grouped_by_name.agg(count("*").alias("row_count")).join(
            roster_names.toDF("sheet_name"), "sheet_name", "left_anti"
        )
    )
    best_matches = (
        edit_distance_join(
            unmatched_names.select("sheet_name"), roster_names, max_distance
        )
        .groupBy("sheet_name")
        .agg(
            count("*").alias("candidates"),
            F.min(struct("edit_distance", "suggested_name")).alias("best"),
        )
    )
    return fill_zero(
        unmatched_names.join(best_matches, "sheet_name", "left"), ["candidates"]
    ).select(
        "sheet_name",
        "row_count",
        "candidates",
        "best.suggested_name",
        "best.edit_distance",
    )


def compute_recoverable_hours(
    attendance: DataFrame, suggestions: DataFrame, formats: Sequence[str] = MONTH_FIRST
) -> DataFrame:
    """Sum the dated hours logged under misspellings with exactly one roster match, per roster name and month."""
    attendance_hours = nans_as_nulls(attendance).select(
        normalize_key("pseudos").alias("sheet_name"),
        truncate_to_month(normalize_date("date_saisie", formats)).alias("month_start"),
        lit(1).alias("row_count"),
        row_total(HOUR_COLUMNS).alias("hours"),
    )
    unique_matches = suggestions.filter(col("candidates") == 1).select(
        "sheet_name", col("suggested_name").alias("agent")
    )
    return (
        sum_by_keys(attendance_hours, ["sheet_name", "month_start"])
        .join(unique_matches, "sheet_name")
        .groupBy("agent", "month_start")
        .agg(
            count("*").alias("misspellings"),
            F.sum("row_count").alias("row_count"),
            F.sum("hours").alias("hours"),
        )
    )


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Find logins and names that appear on multiple roster rows and cause join fan-out in the scorecard."""
    return (
        _unpivot_roster(roster)
        .groupBy("kind", "agent_text")
        .agg(
            count("*").alias("roster_rows"),
            count_distinct("equipe").alias("teams"),
            count_distinct("counterpart").alias("counterparts"),
        )
        .filter(col("roster_rows") > 1)
    )


def cluster_identities(roster: DataFrame) -> DataFrame:
    """Cluster logins that are transitively connected by shared names.

    Logins with the same name are each linked to the smallest one (the anchor) rather than pairwise.
    """
    roster_logins = filter_not_null(roster, "login").select("login", "agent")
    named_logins = filter_not_null(roster_logins, "agent")
    anchors = named_logins.groupBy("agent").agg(F.min("login").alias("anchor"))
    components = connected_components(
        balanced_join(named_logins, anchors, ["agent"]).select("login", "anchor")
    )

    # Attribute each name to its anchor login so that it is counted only once in its cluster.
    name_counts = union_by_name(
        [
            roster_logins.select("login"),
            anchors.select(col("anchor").alias("login"), lit(1).alias("names")),
        ]
    )
    members = materialize(
        name_counts.groupBy("login")
        .agg(or_zero(F.sum("names")).alias("names"))
        .join(components.toDF("login", "component"), "login", "left")
        .select("login", "names", coalesce("component", "login").alias("cluster_login"))
    )
    cluster_sizes = members.groupBy("cluster_login").agg(
        count("*").alias("cluster_logins"), F.sum("names").alias("cluster_names")
    )
    return balanced_join(members, cluster_sizes, ["cluster_login"]).select(
        "login", "cluster_login", "cluster_logins", "cluster_names"
    )
