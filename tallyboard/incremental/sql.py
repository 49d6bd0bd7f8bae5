"""DuckDB reference queries that define the expected final state of the incremental tables for tests."""

from tallyboard.functions.sql import key, truncate_to_month, nan_as_null, parse_date
from tallyboard.plans.sql import MAIL_COUNT_COLUMNS, MAIL_VOLUME_ROWS, closed_cases_sql
from tallyboard.sources.catalog import HOUR_COLUMNS

STORED_MAIL_VOLUME = f"""
SELECT work_date, login, {MAIL_COUNT_COLUMNS},
    count(DISTINCT {truncate_to_month("received_at")}) AS batches, max({truncate_to_month("received_at")}) AS last_batch
FROM ({MAIL_VOLUME_ROWS}) GROUP BY ALL
"""

CURRENT_ATTENDANCE = f"""
SELECT agent, work_date, {", ".join(f"{nan_as_null(name)} AS {name}" for name in HOUR_COLUMNS)}, src_file, src_row,
    count(*) OVER (PARTITION BY agent, work_date) AS versions
FROM (SELECT *, {key("pseudos")} AS agent, {parse_date("date_saisie")} AS work_date FROM attendance)
WHERE agent IS NOT NULL AND work_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agent, work_date ORDER BY received_at DESC, src_file DESC, src_row DESC) = 1
"""


def closed_cases_as_of(cutoff: str) -> str:
    return closed_cases_sql(f"(FROM case_closures WHERE received_at < '{cutoff}')")


RESTATED_AGENT_DAYS = f"""
SELECT work_date, login, CASE WHEN earlier.total IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    earlier.total AS total_before, later.total AS total_after, earlier.fermee AS fermee_before,
        later.fermee AS fermee_after
FROM ({closed_cases_sql("case_closures")}) later
LEFT JOIN ({closed_cases_as_of("2022-12-02")}) earlier USING (work_date, login)
WHERE work_date < '2022-12-01' AND earlier.total IS DISTINCT FROM later.total
"""
