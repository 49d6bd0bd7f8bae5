"""DuckDB reference queries for the roster, fact tables and scorecard, used by the tests."""

from tallyboard.functions.sql import (
    any_nonzero,
    key,
    nan_as_null,
    repair_text,
    strip_whitespace,
    total,
    parse_count,
    parse_date,
    parse_duration_seconds,
)
from tallyboard.sources.catalog import BO_ACTIVITIES, HOUR_COLUMNS

AGENT_ROSTER = f"""
SELECT {key('equipe')} AS equipe, {key('log_sf')} AS login, {key('fiche_de_presence')} AS agent FROM roster
"""

LOGIN_TEAMS = (
    f"SELECT login, min(equipe) AS equipe FROM ({AGENT_ROSTER}) GROUP BY login"
)

_FILLED_HOURS = ", ".join(
    f"coalesce({nan_as_null(name)}, CASE WHEN {total(HOUR_COLUMNS)} > 0 THEN 0 END) AS {name}"
    for name in HOUR_COLUMNS
)

PRODUCTION_HOURS = f"""
SELECT {parse_date("date_saisie")} AS work_date, login, {_FILLED_HOURS}
FROM attendance JOIN ({AGENT_ROSTER}) ON agent = {key("pseudos")}
WHERE date_saisie <> '0' OR {any_nonzero(HOUR_COLUMNS)}
"""

COUNTED_TALLIES = f"""
SELECT * FROM
    (SELECT date_creation::DATE AS work_date, {key("cree_par")} AS login, count(motif) AS bat_ba
     FROM tally_ba GROUP BY ALL)
FULL JOIN
    (SELECT {parse_date("date_saisie")} AS work_date, {key("agent")} AS login, count(numero_commande) AS bat_pdd
     FROM tally_pdd GROUP BY ALL) USING (work_date, login)
FULL JOIN
    (SELECT {parse_date("date_saisie")} AS work_date, {key("agent")} AS login, count(numero_requete) AS bat_rs
     FROM tally_rs GROUP BY ALL) USING (work_date, login)
WHERE work_date IS NOT NULL AND login IS NOT NULL
"""

MANUAL_TALLIES = f"""
SELECT {parse_date("date_saisie")} AS work_date, {key("agent")} AS login, {nan_as_null("total_saisi")} AS bat_bo
FROM tally_bo WHERE agent IS NOT NULL AND {any_nonzero(BO_ACTIVITIES)}
"""

BACKOFFICE_TALLIES = f"""
SELECT work_date, login, bat_ba, bat_bo, bat_pdd, bat_rs
FROM ({COUNTED_TALLIES}) FULL JOIN ({MANUAL_TALLIES}) USING (work_date, login)
"""

MAIL_VOLUME_ROWS = f"""
SELECT * FROM (
    SELECT date_message::DATE AS work_date, {key("cree_par")} AS login, market AS feed, numero_requete AS item,
        received_at
    FROM mail_messages WHERE market IN ('FR', 'BEFR')
    UNION ALL
    SELECT date_fermeture::DATE, {key("proprietaire")}, feed, statut, received_at FROM case_closures
    WHERE feed = 'archived'
) WHERE work_date IS NOT NULL AND login IS NOT NULL
"""

MAIL_COUNT_COLUMNS = """
    count(item) FILTER (feed = 'BEFR') AS mails_befr,
    count(item) FILTER (feed = 'FR') AS mails_fr,
    count(item) FILTER (feed = 'archived') AS mails_archives
"""

MAIL_VOLUME = f"SELECT work_date, login, {MAIL_COUNT_COLUMNS} FROM ({MAIL_VOLUME_ROWS}) GROUP BY ALL"

SCORED_SURVEYS = f"""
SELECT * FROM (
    SELECT {key("owner_lastname")} AS login, date_enquete::DATE AS work_date,
        CASE {repair_text("origin")} WHEN 'Téléphone' THEN 'phone' WHEN 'E-mail' THEN 'mail' END AS channel,
        {nan_as_null("q3a_amabilite")} AS friendliness, {nan_as_null("q1_resolution")} AS resolution
    FROM csat_surveys
) WHERE login IS NOT NULL AND work_date IS NOT NULL AND channel IS NOT NULL
"""

CSAT_SCORES = f"""
SELECT login, work_date,
    sum(coalesce(friendliness, 0)) FILTER (channel = 'phone') AS amabilite_telephone,
    sum(coalesce(resolution, 0)) FILTER (channel = 'phone') AS resolution_telephone,
    sum(coalesce(friendliness, 0)) FILTER (channel = 'mail') AS amabilite_mail,
    sum(coalesce(resolution, 0)) FILTER (channel = 'mail') AS resolution_mail
FROM ({SCORED_SURVEYS}) GROUP BY ALL
"""

SCORED_EVALUATIONS = f"""
SELECT * FROM (
    SELECT {key("agent")} AS login, date_evaluation::DATE AS work_date,
        CASE {strip_whitespace("type_appel")} WHEN 'Call entrant 2021' THEN 'phone' WHEN 'Mail 2021' THEN 'mail' END AS channel,
        code_evaluation, {nan_as_null("note")} AS mark
    FROM evaluations
) WHERE login IS NOT NULL AND work_date IS NOT NULL AND channel IS NOT NULL
"""

QUALITY_EVALUATIONS = f"""
WITH per_channel AS (
    SELECT login, work_date, channel, count(code_evaluation) AS codes, coalesce(sum(mark), 0) AS marks
    FROM ({SCORED_EVALUATIONS}) GROUP BY ALL
)
SELECT login, work_date, m.codes AS retour_mail, m.marks AS eval_mail, p.codes AS retour_call, p.marks AS eval_call
FROM (FROM per_channel WHERE channel = 'mail') m FULL JOIN (FROM per_channel WHERE channel = 'phone') p
    USING (login, work_date)
"""


def closed_cases_sql(closures_table: str) -> str:
    return f"""
    SELECT work_date, login,
        count(*) FILTER (status = 'Fermée') AS fermee,
        count(*) FILTER (status = 'Fermée en attente retour client') AS fear,
        count(*) FILTER (status = 'Doublon') AS doublon,
        count(*) FILTER (status = 'Spam') AS spam,
        count(*) AS total
    FROM (
        SELECT date_fermeture::DATE AS work_date, {key("proprietaire")} AS login, {strip_whitespace("statut")} AS status
        FROM {closures_table} WHERE feed = 'closed'
    ) WHERE work_date IS NOT NULL AND login IS NOT NULL GROUP BY ALL
    """


CLOSED_CASES = closed_cases_sql("case_closures")

BLOCK_ROWS = f"""
WITH filled AS (
    SELECT *, src_row - row_number() OVER (PARTITION BY src_file ORDER BY src_row) AS island
    FROM call_report_rows WHERE list_count(cells) > 0
), headed AS (
    SELECT *, dense_rank() OVER (PARTITION BY src_file ORDER BY island)::INT AS block_no,
        first(src_row) OVER block AS first_row, first(cells) OVER block AS headings
    FROM filled WINDOW block AS (PARTITION BY src_file, island ORDER BY src_row)
)
SELECT *, {strip_whitespace("headings[1]")} AS title FROM headed
"""

REPORT_BLOCKS = f"SELECT src_file, block_no, first_row, count(*) AS row_count, title FROM ({BLOCK_ROWS}) GROUP BY ALL"

REPORT_CELLS_LONG = f"""
WITH placed AS (
    SELECT *, split_part({key("cells[1]")}, ' ', 1) AS login, unnest(range(2, len(headings) + 1))::INT AS column_no
    FROM ({BLOCK_ROWS}) WHERE title IS NOT NULL AND src_row > first_row
), numbered AS (
    SELECT *, TRY_CAST(headings[column_no] AS INT) AS day_no FROM placed
    WHERE starts_with(login, 'adt_') AND regexp_full_match(headings[column_no], '[0-9]+')
)
SELECT src_file, src_row, column_no, block_no, title, login,
    date_trunc('month', report_month)::DATE + (day_no - 1) AS work_date, cells[column_no] AS cell_text
FROM numbered WHERE day_no BETWEEN 1 AND day(last_day(report_month))
"""


def latest_block_cells_sql(label: str) -> str:
    return f"""
    SELECT * FROM ({REPORT_CELLS_LONG}) JOIN (
        SELECT src_file, max(block_no) AS block_no FROM ({BLOCK_ROWS}) WHERE contains(title, '{label}') GROUP BY ALL
    ) USING (src_file, block_no)
    """


CALL_ACTIVITY = f"""
SELECT login, work_date,
    {parse_count("handled.cell_text")} AS appels_traites,
    {parse_duration_seconds("handling.cell_text")} AS duree_moy_traitement,
    {parse_duration_seconds("talk.cell_text")} AS duree_moy_com,
    {parse_count("outgoing.cell_text")} AS appels_sortants
FROM ({latest_block_cells_sql("Traités")}) handled
LEFT JOIN ({latest_block_cells_sql("Durée moy de traitement")}) handling USING (src_file, login, work_date)
LEFT JOIN ({latest_block_cells_sql("Durée moy com")}) talk USING (src_file, login, work_date)
LEFT JOIN ({latest_block_cells_sql("Sortants effectués")}) outgoing USING (src_file, login, work_date)
"""

ALL_FACTS = (
    PRODUCTION_HOURS,
    BACKOFFICE_TALLIES,
    MAIL_VOLUME,
    CSAT_SCORES,
    QUALITY_EVALUATIONS,
    CLOSED_CASES,
    CALL_ACTIVITY,
)


def outer_join_sql(*facts: str) -> str:
    """Build a full outer join of the facts on date and login, comparing dates as strings so that null dates match."""
    first, *rest = (
        f"(SELECT * REPLACE (coalesce(work_date::VARCHAR, 'none') AS work_date) FROM ({fact}))"
        for fact in facts
    )
    joins = " ".join(f"FULL JOIN {fact} USING (work_date, login)" for fact in rest)
    return f"SELECT * REPLACE (TRY_CAST(work_date AS DATE) AS work_date) FROM (SELECT * FROM {first} {joins})"


def consolidated_scorecard_sql(*facts: str) -> str:
    return f"""
    SELECT work_date, agent, joined.* EXCLUDE (work_date, login), equipe
    FROM ({outer_join_sql(*facts)}) joined JOIN ({AGENT_ROSTER}) USING (login)
    """


AGENT_SCORECARD = consolidated_scorecard_sql(*ALL_FACTS)

WRITTEN_WORK_SCORECARD = f"""
SELECT *, rank() OVER (ORDER BY agent NULLS LAST, work_date) AS sort_position
FROM ({consolidated_scorecard_sql(MAIL_VOLUME, QUALITY_EVALUATIONS, CLOSED_CASES)})
"""
