"""DuckDB SQL reference queries for testing individual steps."""

from tallyboard.functions.sql import (
    any_nonzero,
    key,
    nan_as_null,
    repair_text,
    strip_whitespace,
    total,
    parse_date,
    parse_duration_seconds,
    union_all,
)
from tallyboard.plans import sql as plans
from tallyboard.profiling.sql import null_flags_sql
from tallyboard.sources import catalog
from tallyboard.sources.catalog import BO_ACTIVITIES, HOUR_COLUMNS


def _sheet_rows_sql(source: catalog.Source) -> str:
    columns = (
        (
            f"{nan_as_null(f.name)} AS {f.name}"
            if f.data_type == catalog.NUMBER
            else f.name
        )
        for f in source.fields
    )
    return f"(SELECT src_file, src_row, {', '.join(columns)} FROM {source.name})"


def _replace_columns_sql(
    source: catalog.Source, columns: tuple[str, ...], template: str
) -> str:
    replacements = ", ".join(
        f"{template.replace('?', name)} AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {_sheet_rows_sql(source)}"


SOURCE_INVENTORY = union_all(
    f"""SELECT '{source.name}' AS source_table, count(*) AS row_count, min(received_at) AS first_received_at,
        max(received_at) AS last_received_at
    FROM {source.name}"""
    for source in catalog.SCORECARD_SOURCES
)
ALL_MAILS = "SELECT * FROM mail_messages"
EXPORTED_CLOSED_CASES = (
    f"SELECT * REPLACE (nullif(login, '') AS login) FROM ({plans.CLOSED_CASES})"
)
INFERRED_CLOSED_CASES = f"""
SELECT work_date, login, COLUMNS(* EXCLUDE (work_date, login))::INT FROM ({EXPORTED_CLOSED_CASES})
"""
STAGED_SIZES = union_all(
    f"SELECT '{task}' AS task, count(*) AS row_count, {column_count} AS column_count FROM ({fact_sql})"
    for task, column_count, fact_sql in (
        ("mail_volume", 5, plans.MAIL_VOLUME),
        ("quality_evaluations", 6, plans.QUALITY_EVALUATIONS),
        ("closed_cases", 7, plans.CLOSED_CASES),
    )
)

RENAMED_ROSTER = "SELECT src_file, src_row, equipe, log_sf AS login, fiche_de_presence AS agent FROM roster"
NORMALIZED_ROSTER = f"SELECT equipe, login AS log_sf, agent AS fiche_de_presence FROM ({plans.AGENT_ROSTER})"
COUNTED_MAIL_COLUMNS = (
    "SELECT date_message, cree_par, market, numero_requete FROM mail_messages"
)
CLOSURES_WITHOUT_CASE_NUMBERS = """
SELECT src_file, src_row, feed, date_fermeture, proprietaire, statut FROM case_closures
"""
EVALUATIONS_KEYS_FIRST = f"""
SELECT date_evaluation, agent, * EXCLUDE (date_evaluation, agent) FROM {_sheet_rows_sql(catalog.EVALUATIONS)}
"""
MAIL_SURVEY_RESPONSES = (
    f"SELECT * FROM {_sheet_rows_sql(catalog.CSAT_SURVEYS)} WHERE origin = 'E-mail'"
)
REPORT_ROW_LABELS = f"SELECT src_file, src_row, split_part({key('cells[1]')}, ' ', 1) AS login FROM call_report_rows"
REPORT_AGENT_ROWS = (
    f"SELECT * FROM ({REPORT_ROW_LABELS}) WHERE starts_with(login, 'adt_')"
)

_REPORT_CELLS = """
SELECT * FROM (
    SELECT src_file, src_row, report_month, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS cell_text
    FROM call_report_rows
) WHERE cell_text IS NOT NULL
"""
REPORT_DAY_NUMBERS = f"""
SELECT *, CASE WHEN regexp_full_match(cell_text, '0*[0-9]{{1,2}}')
    THEN TRY_CAST(strftime(report_month, '%Y-%m-') || right(cell_text, 2) AS DATE) END AS work_date
FROM ({_REPORT_CELLS}) SEMI JOIN (FROM ({plans.BLOCK_ROWS}) WHERE src_row = first_row) USING (src_file, src_row)
WHERE column_no > 1
"""
REPORT_DURATIONS = f"SELECT *, {parse_duration_seconds('cell_text')} AS duration_seconds FROM ({_REPORT_CELLS})"

ACTIVE_TALLY_ROWS = f"SELECT * FROM {_sheet_rows_sql(catalog.TALLY_BO)} WHERE {any_nonzero(BO_ACTIVITIES)}"
ZERO_FILLED_TALLIES = _replace_columns_sql(
    catalog.TALLY_BO, BO_ACTIVITIES, "coalesce(?, 0)"
)
ZERO_FILLED_HOURS = _replace_columns_sql(
    catalog.ATTENDANCE,
    HOUR_COLUMNS,
    f"coalesce(?, CASE WHEN {total(HOUR_COLUMNS)} > 0 THEN 0 END)",
)
TOTAL_HOURS = (
    f"SELECT src_file, src_row, {total(HOUR_COLUMNS)} AS hours FROM attendance"
)
ATTENDANCE_DATES = f"SELECT src_file, src_row, date_saisie, {parse_date('date_saisie')} AS work_date FROM attendance"
MAIL_LOGINS = (
    f"SELECT src_file, src_row, cree_par, {key('cree_par')} AS login FROM mail_messages"
)
CLOSURE_STATUSES = f"SELECT src_file, src_row, {strip_whitespace('statut')} AS statut FROM case_closures"
REPAIRED_ORIGINS = (
    f"SELECT src_file, src_row, {repair_text('origin')} AS origin FROM csat_surveys"
)
INCOMPLETE_EVALUATIONS = null_flags_sql(catalog.EVALUATIONS)

REPORT_ROWS_BY_BLOCK = (
    f"SELECT src_file, src_row, block_no, first_row, title FROM ({plans.BLOCK_ROWS})"
)
REPORT_ROWS_BELOW_HEADERS = f"""
SELECT src_file, src_row, block_no, first_row, title, cells[1] AS row_label FROM ({plans.BLOCK_ROWS})
WHERE src_row > first_row
"""
SELECTED_REPORT_ROWS = union_all(
    f"""SELECT *, '{label}' AS label FROM ({REPORT_ROWS_BY_BLOCK}) WHERE contains(title, '{label}')
    QUALIFY block_no = max(block_no) OVER (PARTITION BY src_file)"""
    for label in ("Traités", "Sortants effectués")
)

CASES_PER_STATUS = """
SELECT feed, statut, count(numero_requete) AS cases FROM case_closures WHERE statut IS NOT NULL GROUP BY ALL
"""
DAILY_ORDERS = f"SELECT work_date, login, bat_pdd FROM ({plans.COUNTED_TALLIES}) WHERE bat_pdd IS NOT NULL"
DAILY_FRIENDLINESS = f"""
SELECT work_date, sum(amabilite_telephone) AS amabilite_telephone, sum(amabilite_mail) AS amabilite_mail
FROM ({plans.CSAT_SCORES}) GROUP BY ALL
"""
EVALUATION_SCORES_PER_LOGIN = f"""
SELECT login, sum(retour_mail)::BIGINT AS retour_mail, sum(eval_mail) AS eval_mail,
    sum(retour_call)::BIGINT AS retour_call, sum(eval_call) AS eval_call
FROM ({plans.QUALITY_EVALUATIONS}) GROUP BY ALL
"""
STATUSES_PER_FILE = f"""
SELECT src_file, count(*) FILTER (statut = 'Fermée') AS fermee,
    count(*) FILTER (statut = 'Fermée en attente retour client') AS fear,
    count(*) FILTER (statut = 'Doublon') AS doublon, count(*) FILTER (statut = 'Spam') AS spam, count(*) AS total
FROM ({CLOSURE_STATUSES}) GROUP BY ALL
"""

RESPONSES_PER_CHANNEL = f"""
SELECT work_date, login, max(scores) FILTER (channel = 'phone') AS phone_scores,
    max(scores) FILTER (channel = 'mail') AS mail_scores
FROM (SELECT work_date, login, channel, count(friendliness) AS scores FROM ({plans.SCORED_SURVEYS}) GROUP BY ALL)
    GROUP BY ALL
"""
HOURS_WITH_MANUAL_TALLIES = f"""
SELECT * FROM ({plans.outer_join_sql(plans.PRODUCTION_HOURS, plans.MANUAL_TALLIES)}) WHERE login IS NOT NULL
"""
MAIL_DAYS_WITH_OUTCOMES = f"""
SELECT * FROM ({plans.MAIL_VOLUME})
LEFT JOIN ({plans.CLOSED_CASES}) USING (work_date, login) LEFT JOIN ({plans.CSAT_SCORES}) USING (work_date, login)
"""
ATTENDANCE_LOGINS = f"""
SELECT src_file, src_row, login FROM attendance JOIN ({plans.AGENT_ROSTER}) ON agent = {key('pseudos')}
"""
MAIL_VOLUME_WITH_ROSTER = f"""
SELECT work_date, mails_befr, mails_fr, mails_archives, agent, equipe
FROM ({plans.MAIL_VOLUME}) JOIN ({plans.AGENT_ROSTER}) USING (login)
"""

SORTED_MAIL_VOLUME = f"SELECT *, rank() OVER (ORDER BY login, work_date) AS sort_position FROM ({plans.MAIL_VOLUME})"
LOWEST_EVALUATION_SCORES = f"""
SELECT row_number() OVER (ORDER BY note NULLS LAST, src_file, src_row)::INT AS sort_position, src_file, src_row, agent,
    note
FROM {_sheet_rows_sql(catalog.EVALUATIONS)} QUALIFY sort_position <= 20
"""
FIRST_MAILS = "SELECT * FROM mail_messages ORDER BY src_file, src_row LIMIT 5"
LAST_MAILS = "SELECT * FROM mail_messages ORDER BY src_file DESC, src_row DESC LIMIT 5"
DUPLICATE_ORDERS = """
SELECT *, count(*) OVER (PARTITION BY numero_commande, agent) AS key_rows FROM tally_pdd QUALIFY key_rows > 1
"""
DUPLICATE_CLOSURE_COUNTS = f"""
SELECT feed, count(*) AS row_count, count(*) FILTER (copy_no = 2) AS repeated_keys,
    count(*) FILTER (copy_no > 1) AS extra_rows
FROM (
    SELECT feed, row_number() OVER (PARTITION BY feed, numero_requete, {key("proprietaire")}) AS copy_no
    FROM case_closures WHERE numero_requete IS NOT NULL AND proprietaire IS NOT NULL
) GROUP BY feed
"""
