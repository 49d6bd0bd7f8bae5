"""Build the scorecard by joining all daily fact tables and adding each agent's name and team."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyboard.operators.aggregate import AGENT_DAY
from tallyboard.operators.columns import move_keys_first
from tallyboard.operators.joins import join_outer_many
from tallyboard.operators.rows import filter_not_null
from tallyboard.plans import calls, facts
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.scratch import materialize
from tallyboard.session import map_concurrently
from tallyboard.sources.catalog import Tables

ROSTER_TABLE = "agent_roster"
HOURS_TABLE = "production_hours"
CALLS_TABLE = "call_activity"
SCORECARD_TABLE = "agent_scorecard"
SCORECARD_ORDER = ("agent", "work_date")


@dataclass(frozen=True)
class Fact:
    """Definition of a daily fact table: its builder, its source tables, and whether its join keys are unique."""

    build: Callable[[Tables, ScorecardConfig], DataFrame]
    sources: Callable[[ScorecardConfig], list[str]]
    unique_keys: bool


# Listed in scorecard column order.
FACTS = {
    HOURS_TABLE: Fact(
        lambda tables, config: facts.production_hours(
            tables["attendance"], tables[ROSTER_TABLE], config
        ),
        lambda config: ["attendance"],
        unique_keys=False,
    ),
    "backoffice_tallies": Fact(
        facts.backoffice_tallies,
        lambda config: ["tally_bo", *(spec.table for spec in config.tally_counts)],
        unique_keys=False,
    ),
    "mail_volume": Fact(
        facts.mail_volume,
        lambda config: [spec.table for spec in config.mail_counts],
        unique_keys=True,
    ),
    "csat_scores": Fact(
        lambda tables, config: facts.csat_scores(tables["csat_surveys"], config),
        lambda config: ["csat_surveys"],
        unique_keys=True,
    ),
    "quality_evaluations": Fact(
        lambda tables, config: facts.quality_evaluations(tables["evaluations"], config),
        lambda config: ["evaluations"],
        unique_keys=True,
    ),
    "closed_cases": Fact(
        lambda tables, config: facts.closed_cases(tables["case_closures"], config),
        lambda config: ["case_closures"],
        unique_keys=True,
    ),
    CALLS_TABLE: Fact(
        lambda tables, config: calls.call_activity(tables["call_report_rows"], config),
        lambda config: ["call_report_rows"],
        unique_keys=False,
    ),
}


def consolidate_scorecard(facts_by_name: Tables, roster: DataFrame) -> DataFrame:
    """Outer-join the given facts, then replace each login with the name and team of every matching roster row.

    A fact's columns are null for join keys it lacks. Duplicate keys fan out, and logins not in the roster are dropped.
    Facts other than the built-in ones are assumed to have duplicate keys.
    """
    has_unique_keys = [
        name in FACTS and FACTS[name].unique_keys for name in facts_by_name
    ]
    fact_dfs = [filter_not_null(df, "login") for df in facts_by_name.values()]
    joined = join_outer_many(
        fact_dfs,
        AGENT_DAY,
        has_unique_keys,
        lookup=roster.select("login", "agent", "equipe"),
    )
    return move_keys_first(joined.drop("login"), ["work_date", "agent"])


def with_roster(sources: Tables) -> Tables:
    """Return all inputs of the fact builders: the source tables plus the cleaned roster."""
    return {**sources, ROSTER_TABLE: facts.agent_roster(sources["roster"])}


def build_facts(
    tables: Tables, config: ScorecardConfig = DEFAULTS
) -> dict[str, DataFrame]:
    """Build all seven fact tables concurrently from the output of :func:`with_roster`.

    Facts are much smaller than their sources and are read several times downstream, so they are materialized to
    shared storage.
    """
    spark = tables[ROSTER_TABLE].sparkSession
    fact_dfs = map_concurrently(
        spark, lambda fact: materialize(fact.build(tables, config)), FACTS.values()
    )
    return dict(zip(FACTS, fact_dfs))


def agent_scorecard(sources: Tables, config: ScorecardConfig = DEFAULTS) -> DataFrame:
    """Build the 30-column scorecard directly from the sources, without writing snapshots or an export."""
    tables = with_roster(sources)
    return consolidate_scorecard(build_facts(tables, config), tables[ROSTER_TABLE])
