"""Scorecard pipeline for one run date: stage the roster and facts, merge them, publish, and audit.

Each attempt for a run date is numbered in a journal, and each table's audit record stores the attempt that wrote
it as ``start``. This lets a resumed run distinguish completed work from incomplete or stale output.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyboard import filesystem
from tallyboard.operators.columns import rename_columns
from tallyboard.operators.literals import literal_table
from tallyboard.plans import calls
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.facts import agent_roster
from tallyboard.plans.scorecard import (
    CALLS_TABLE,
    FACTS,
    HOURS_TABLE,
    ROSTER_TABLE,
    SCORECARD_ORDER,
    SCORECARD_TABLE,
    consolidate_scorecard,
)
from tallyboard.session import map_concurrently, run_concurrently
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import snapshot_path
from tallyboard.sources.catalog import Tables

log = logging.getLogger(__name__)

TASKS = (ROSTER_TABLE, *FACTS, SCORECARD_TABLE)
CALL_ERRORS_TABLE = "call_report_errors"
AUDIT_TABLE = "audit"
JOURNAL = "journal"


def csv_table(name: str) -> str:
    """Return the output name of a table's CSV export."""
    return f"{name}_csv"


# Table -> upstream tables that must be complete for it to count as complete. Listed in topological order.
_DEPENDENCIES = {
    ROSTER_TABLE: [],
    CALL_ERRORS_TABLE: [],
    **dict.fromkeys(FACTS, []),
    HOURS_TABLE: [ROSTER_TABLE],
    CALLS_TABLE: [CALL_ERRORS_TABLE],
    SCORECARD_TABLE: [ROSTER_TABLE, *FACTS],
    csv_table(SCORECARD_TABLE): [SCORECARD_TABLE],
    AUDIT_TABLE: [csv_table(SCORECARD_TABLE)],
}


class ScorecardRun:
    """The steps of a scorecard run. Each can be called individually; :meth:`execute` runs them all."""

    def __init__(self, output: RunOutput, config: ScorecardConfig = DEFAULTS):
        self.output = output
        self.config = config
        self._journal = snapshot_path(output.table(JOURNAL), output.run_date)
        self._start: int | None = None
        self._starting = threading.Lock()

    def begin(self, continues_from: int | None = None) -> None:
        """Record a new attempt in the journal. Output written before attempt ``continues_from`` is stale."""
        self._start = len(filesystem.list_names(self.output.spark, self._journal)) + 1
        entry_path = filesystem.join(self._journal, f"{self._start:06d}.json")
        filesystem.write_json_atomic(
            self.output.spark,
            entry_path,
            {"continues_from": continues_from or self._start},
        )

    def _oldest_valid_start(self) -> int:
        entries = filesystem.list_names(self.output.spark, self._journal)
        if not entries:
            return 1
        return filesystem.read_json(
            self.output.spark, filesystem.join(self._journal, entries[-1])
        )["continues_from"]

    def _current_start(self) -> int:
        """Return the current attempt number. A standalone step begins an attempt that resumes the previous one."""
        with self._starting:
            if self._start is None:
                self.begin(self._oldest_valid_start())
        return self._start

    def _write(self, name: str, df: DataFrame) -> None:
        self.output.write(name, df, start=self._current_start())

    def stage_roster(self, sources: Tables) -> None:
        """Stage the cleaned roster, which is read by the hours fact and the merge step."""
        self._write(ROSTER_TABLE, agent_roster(sources["roster"]))

    def stage_fact(self, name: str, sources: Tables) -> None:
        """Stage one fact table. The hours fact fails unless the roster is staged for the same run date."""
        if name == CALLS_TABLE:
            self._stage_calls(sources["call_report_rows"])
            return
        if name == HOURS_TABLE:
            sources = {**sources, ROSTER_TABLE: self.output.read(ROSTER_TABLE)}
        self._write(name, FACTS[name].build(sources, self.config))

    def _stage_calls(self, report_rows: DataFrame) -> None:
        cells = calls.call_cells(report_rows, self.config)
        run_concurrently(
            self.output.spark,
            lambda: self._write(CALLS_TABLE, calls.call_metrics(cells, self.config)),
            lambda: self._write(
                CALL_ERRORS_TABLE,
                calls.reports_without_calls(report_rows, cells, self.config),
            ),
        )
        if n_errors := self.output.record(CALL_ERRORS_TABLE).row_count:
            log.error(
                "%d call reports have no handled calls; see %s",
                n_errors,
                self.output.table(CALL_ERRORS_TABLE),
            )

    def stage_facts(self, names: Sequence[str], sources: Tables) -> None:
        """Stage several fact tables concurrently; they do not depend on one another."""
        map_concurrently(
            self.output.spark, lambda name: self.stage_fact(name, sources), names
        )

    def merge(
        self, fact_names: Sequence[str] = tuple(FACTS), table: str = SCORECARD_TABLE
    ) -> None:
        """Join the staged facts with the staged roster. A missing snapshot raises an error that names it."""
        staged_facts = {name: self.output.read(name) for name in fact_names}
        self._write(
            table, consolidate_scorecard(staged_facts, self.output.read(ROSTER_TABLE))
        )

    def publish(self, table: str = SCORECARD_TABLE, single_file: bool = False) -> str:
        """Export a merged table as CSV with the BI column labels, sorted by agent and date."""
        labels = self.config.csv_labels
        labelled_df = rename_columns(self.output.read(table), labels)
        sort_columns = [labels.get(name, name) for name in SCORECARD_ORDER]
        return self.output.export(
            csv_table(table),
            labelled_df,
            sort_columns,
            single_file,
            self._current_start(),
        )

    def write_audit(self) -> None:
        """Write one audit row per completed task, with its attempt number and its table's row and column counts."""
        records = ((task, self.output.record(task)) for task in TASKS)
        rows = [
            (task, record.start, record.row_count, record.column_count)
            for task, record in records
            if record
        ]
        schema = (
            "task string, finished_in_start int, row_count bigint, column_count int"
        )
        self._write(
            AUDIT_TABLE, literal_table(self.output.spark, rows, schema).coalesce(1)
        )

    def unfinished(self) -> list[str]:
        """Return the tables that are missing, incomplete, from a superseded run, or older than a dependency."""
        min_attempt = self._oldest_valid_start()
        attempt_by_table: dict[str, int] = {}
        for table, dependencies in _DEPENDENCIES.items():
            record = self.output.record(table)
            if record is None or not all(
                name in attempt_by_table for name in dependencies
            ):
                continue
            if record.start >= max(
                [min_attempt, *(attempt_by_table[name] for name in dependencies)]
            ):
                attempt_by_table[table] = record.start
        return [table for table in _DEPENDENCIES if table not in attempt_by_table]

    def execute(
        self, sources: Tables, resume: bool = False, single_file: bool = False
    ) -> None:
        """Run all steps or, with ``resume``, only those an interrupted run did not complete."""
        if resume and not self.unfinished():
            return
        self.begin(self._oldest_valid_start() if resume else None)
        pending = self.unfinished()
        if ROSTER_TABLE in pending:
            self.stage_roster(sources)
        self.stage_facts([name for name in FACTS if name in pending], sources)
        if SCORECARD_TABLE in pending:
            self.merge()
        if csv_table(SCORECARD_TABLE) in pending:
            self.publish(single_file=single_file)
        self.write_audit()
