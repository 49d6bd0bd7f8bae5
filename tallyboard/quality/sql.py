"""DuckDB SQL equivalents of the data-quality checks, used by the tests."""

from tallyboard.functions.sql import (
    any_nonzero,
    try_repair_text,
    key,
    nan_as_null,
    repair_text,
    strip_whitespace,
    total,
    parse_count,
    parse_date,
    parse_duration_seconds,
    union_all,
)
from tallyboard.plans.config import CASE_STATUSES
from tallyboard.plans.sql import (
    AGENT_ROSTER,
    ALL_FACTS,
    BLOCK_ROWS,
    MAIL_VOLUME,
    REPORT_CELLS_LONG,
    latest_block_cells_sql,
)
from tallyboard.profiling.sql import content_columns_sql
from tallyboard.sources.catalog import (
    BO_ACTIVITIES,
    FLAT_SOURCES,
    HOUR_COLUMNS,
    MANUAL_SHEETS,
    SYSTEM_EXPORTS,
)

_RAW_SHEET_DATES = union_all(
    f"SELECT '{source.name}' AS source_table, src_file, src_row, date_saisie FROM {source.name}"
    for source in MANUAL_SHEETS
)

SHEET_DATES = f"""
SELECT source_table, src_file, src_row,
    {parse_date("date_saisie")} AS work_date, {parse_date("date_saisie", "%d/%m/%Y")} AS day_first_date,
    CASE WHEN date_saisie IS NULL THEN 'missing'
        WHEN work_date IS NULL AND day_first_date IS NULL THEN 'unreadable'
        WHEN work_date IS NULL THEN 'day_first_only'
        WHEN work_date <> day_first_date THEN 'ambiguous' ELSE 'ok' END AS verdict
FROM ({_RAW_SHEET_DATES})
"""

SHEET_DATE_ORDERS = f"""
SELECT source_table, src_file,
    count(work_date) FILTER (day_first_date IS NULL) AS month_first_dates,
    count(day_first_date) FILTER (work_date IS NULL) AS day_first_dates,
    count(*) FILTER (work_date <> day_first_date) AS ambiguous_dates,
    CASE WHEN month_first_dates > 0 AND day_first_dates > 0 THEN 'mixed' WHEN month_first_dates > 0 THEN 'month_first'
        WHEN day_first_dates > 0 THEN 'day_first' ELSE 'unproven' END AS date_order
FROM ({SHEET_DATES}) GROUP BY source_table, src_file
"""

ENCODING_REPAIRS = f"""
SELECT src_file, src_row, {repair_text("s.origin")} AS origin, {repair_text("s.commentaire")} AS commentaire,
    {repair_text("s.origin")} IS DISTINCT FROM s.origin
        OR {repair_text("s.commentaire")} IS DISTINCT FROM s.commentaire AS changed,
    (s.origin IS NULL OR {try_repair_text("s.origin")} IS NOT NULL)
        AND (s.commentaire IS NULL OR {try_repair_text("s.commentaire")} IS NOT NULL) AS strict_ok
FROM csat_surveys s
"""

TALLY_TOTAL_MISMATCHES = f"""
SELECT src_file, src_row, {key("agent")} AS login, {nan_as_null("t.total_saisi")} AS total_saisi,
    {total(BO_ACTIVITIES)} AS activity_sum, agent IS NOT NULL AND {any_nonzero(BO_ACTIVITIES)} AS in_tallies
FROM tally_bo t WHERE abs({total(["t.total_saisi"])} - {total(BO_ACTIVITIES)}) > 0.000001
"""

DUPLICATE_TICKET_ROWS = """
SELECT src_file, src_row, date_message, cree_par, numero_requete,
    count(*) OVER (PARTITION BY numero_requete, cree_par) AS key_rows
FROM mail_messages WHERE market = 'FR' QUALIFY key_rows > 1
"""

FIRST_DUPLICATE_TICKETS = f"""
SELECT row_number() OVER (ORDER BY numero_requete NULLS LAST, src_file, src_row)::INT AS sort_position,
    numero_requete, cree_par, date_message, src_file, src_row
FROM ({DUPLICATE_TICKET_ROWS}) QUALIFY sort_position <= 20
"""

DUPLICATE_TICKET_COUNTS = f"""
SELECT market, count(*) AS row_count, count(*) FILTER (copy_no = 2) AS repeated_keys,
    count(*) FILTER (copy_no > 1) AS extra_rows, count(*) FILTER (cleaned_copy_no > 1) AS extra_rows_cleaned
FROM (
    SELECT market, row_number() OVER (PARTITION BY market, numero_requete, cree_par) AS copy_no,
        row_number() OVER (PARTITION BY market, numero_requete, {key("cree_par")}) AS cleaned_copy_no
    FROM mail_messages
) GROUP BY market
"""

MAIL_FILE_HEAD_AND_TAIL = union_all(
    f"""SELECT src_file, '{file_end}' AS file_end,
        row_number() OVER (PARTITION BY src_file ORDER BY src_row)::INT AS line_no,
        src_row, date_message, cree_par, numero_requete
    FROM (FROM mail_messages QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_row {direction}) <= 5)"""
    for file_end, direction in (("head", "ASC"), ("tail", "DESC"))
)

CALL_TOTALS = f"""
WITH summed AS (
    SELECT src_file, src_row, login, coalesce(sum({parse_count("cell_text")}), 0)::BIGINT AS day_sum,
        count(cell_text) FILTER ({parse_count("cell_text")} IS NULL) AS junk_cells
    FROM ({REPORT_CELLS_LONG}) WHERE contains(title, 'Traités') OR contains(title, 'Sortants effectués') GROUP BY ALL
)
SELECT src_file, src_row, title, login, day_sum, junk_cells,
    {parse_count("cells[list_position(headings, 'Total')]")} AS stated_total, stated_total = day_sum AS agrees
FROM summed JOIN ({BLOCK_ROWS}) USING (src_file, src_row)
"""

DROPPED_OUTBOUND_CALLS = f"""
SELECT src_file, login, sum({parse_count("cell_text")})::BIGINT AS lost_calls, count(DISTINCT work_date) AS lost_days
FROM ({latest_block_cells_sql("Sortants effectués")}) ANTI JOIN ({latest_block_cells_sql("Traités")}) USING (src_file, login, work_date)
WHERE {parse_count("cell_text")} > 0 GROUP BY ALL
"""

UNMATCHED_IDENTITIES = union_all(
    f"""SELECT '{source.name}' AS source_table, agent_text, count(*) AS row_count,
        count(DISTINCT spelling) AS spellings, count(DISTINCT src_file) AS files
    FROM (SELECT src_file, {source.agent} AS spelling, {key(source.agent)} AS agent_text FROM {source.name})
    ANTI JOIN ({AGENT_ROSTER}) ON agent_text = {"agent" if source.name == "attendance" else "login"}
    WHERE agent_text IS NOT NULL GROUP BY agent_text"""
    for source in FLAT_SOURCES
    if source.agent
)

ROSTER_CONFLICTS = union_all(
    f"""SELECT '{kind}' AS kind, {key_column} AS agent_text, count(*) AS roster_rows, count(DISTINCT equipe) AS teams,
        count(DISTINCT {counterpart_column}) AS counterparts
    FROM ({AGENT_ROSTER}) WHERE {key_column} IS NOT NULL GROUP BY {key_column} HAVING count(*) > 1"""
    for kind, key_column, counterpart_column in (
        ("login", "login", "agent"),
        ("name", "agent", "login"),
    )
)

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE listed AS (SELECT DISTINCT login, agent FROM ({AGENT_ROSTER}) WHERE login IS NOT NULL),
reach(login, reached) AS (
    SELECT login, login FROM listed
    UNION
    SELECT reach.login, b.login FROM reach JOIN listed a ON a.login = reached JOIN listed b ON a.agent = b.agent
)
SELECT reach.login, min(reached) AS cluster_login, count(DISTINCT reached) AS cluster_logins,
    count(DISTINCT agent) AS cluster_names
FROM reach JOIN listed ON listed.login = reached GROUP BY reach.login
"""

_SCORED_CHANNELS = {
    "tally_ba": "true",
    "mail_messages": "market IN ('FR', 'BEFR')",
    "case_closures": "feed IN ('closed', 'archived')",
    "csat_surveys": f"{repair_text('origin')} IN ('Téléphone', 'E-mail')",
    "evaluations": f"{strip_whitespace('type_appel')} IN ('Mail 2021', 'Call entrant 2021')",
}

ROW_OUTCOMES = union_all(f"""SELECT '{source.name}' AS source_table,
        CASE WHEN {source.agent} IS NULL THEN 'no_agent' WHEN {source.date} IS NULL THEN 'no_date'
            WHEN ({_SCORED_CHANNELS[source.name]}) IS NOT TRUE THEN 'other_channel'
            WHEN login IS NULL THEN 'unlisted_login' ELSE 'used' END AS outcome,
        count(*) AS row_count
    FROM {source.name} LEFT JOIN (SELECT DISTINCT login FROM ({AGENT_ROSTER})) ON login = {key(source.agent)}
    GROUP BY outcome""" for source in SYSTEM_EXPORTS)

_FACT_KEYS = union_all(
    f"SELECT work_date, login, {index} AS fact_no FROM ({fact})"
    for index, fact in enumerate(ALL_FACTS, 1)
)

SCORECARD_FANOUT = f"""
SELECT work_date, login, hours_rows, tally_rows, call_rows, roster_rows,
    roster_rows * greatest(hours_rows, 1) * greatest(tally_rows, 1) * greatest(call_rows, 1) AS scorecard_rows,
    (scorecard_rows - 1) * coalesce(mails_fr + mails_befr, 0) AS overstated_mails
FROM (
    SELECT work_date, login, count(*) FILTER (fact_no = 1) AS hours_rows, count(*) FILTER (fact_no = 2) AS tally_rows,
        count(*) FILTER (fact_no = 7) AS call_rows
    FROM ({_FACT_KEYS}) GROUP BY ALL
)
JOIN (SELECT login, count(*) AS roster_rows FROM ({AGENT_ROSTER}) GROUP BY ALL) USING (login)
LEFT JOIN ({MAIL_VOLUME}) USING (work_date, login)
WHERE scorecard_rows > 1
"""

_DATED_ROWS = union_all(
    f"""SELECT '{source.name}' AS source_table, {source.date}::DATE AS work_date, received_at
    FROM {source.name} WHERE {source.date} IS NOT NULL"""
    for source in SYSTEM_EXPORTS
)

SOURCE_DAY_COVERAGE = f"""
WITH dated AS ({_DATED_ROWS}), calendar AS (
    SELECT source_table, unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS work_date
    FROM dated GROUP BY source_table
)
SELECT *, quantile_cont(row_count, 0.5) OVER (PARTITION BY source_table, dayofweek(work_date)) AS usual_count,
    row_count < usual_count / 2 AS thin
FROM (
    SELECT source_table, work_date, count(received_at) AS row_count
    FROM calendar LEFT JOIN dated USING (source_table, work_date) GROUP BY ALL
)
"""

ARRIVAL_DELAYS = f"""
SELECT *, sum(row_count) OVER (PARTITION BY source_table ORDER BY delay_days)
    / sum(row_count) OVER (PARTITION BY source_table) AS cumulative_share
FROM (SELECT source_table, (received_at::DATE - work_date)::INT AS delay_days, count(*) AS row_count
    FROM ({_DATED_ROWS}) GROUP BY ALL)
"""

DUPLICATES_PER_FILE = union_all(
    f"""SELECT '{source.name}' AS source_table, src_file, count(*) AS row_count,
        count(*) FILTER (copy_in_file > 1) AS repeated_in_file,
        count(*) FILTER (copy_in_file = 1 AND first_file <> src_file) AS sent_before
    FROM (
        SELECT src_file, row_number() OVER (PARTITION BY src_file, {content_columns_sql(source)}) AS copy_in_file,
            first(src_file) OVER (PARTITION BY {content_columns_sql(source)} ORDER BY received_at, src_file) AS first_file
        FROM {source.name}
    ) GROUP BY src_file HAVING repeated_in_file + sent_before > 0"""
    for source in SYSTEM_EXPORTS
)


def _contributions_sql(
    rows: str, date: str, agent: str, undated: bool = False, **metric_exprs: str
) -> str:
    return union_all(
        f"""SELECT * FROM (
            SELECT {date} AS work_date, {key(agent)} AS login, '{metric}' AS metric, src_file, src_row,
                ({expr})::DOUBLE AS worth
            FROM {rows}
        ) WHERE {undated} OR work_date IS NOT NULL"""
        for metric, expr in metric_exprs.items()
    )


def _call_contributions_sql(block_label: str, **metric_exprs: str) -> str:
    matched_cells = f"({latest_block_cells_sql(block_label)}) SEMI JOIN ({latest_block_cells_sql('Traités')}) USING (src_file, login, work_date)"
    return _contributions_sql(matched_cells, "work_date", "login", **metric_exprs)


_SHEET_DATE = parse_date("date_saisie")
_CONTRIBUTIONS = (
    _contributions_sql(
        f"attendance JOIN (SELECT DISTINCT agent, login FROM ({AGENT_ROSTER})) ON agent = {key('pseudos')}",
        _SHEET_DATE,
        "login",
        undated=True,
        **{name: nan_as_null(name) for name in HOUR_COLUMNS},
    ),
    _contributions_sql(
        f"tally_bo WHERE {any_nonzero(BO_ACTIVITIES)}",
        _SHEET_DATE,
        "agent",
        undated=True,
        bat_bo=nan_as_null("total_saisi"),
    ),
    _contributions_sql(
        "tally_ba", "date_creation::DATE", "cree_par", bat_ba="motif IS NOT NULL"
    ),
    _contributions_sql(
        "tally_pdd", _SHEET_DATE, "agent", bat_pdd="numero_commande IS NOT NULL"
    ),
    _contributions_sql(
        "tally_rs", _SHEET_DATE, "agent", bat_rs="numero_requete IS NOT NULL"
    ),
    _contributions_sql(
        "mail_messages WHERE numero_requete IS NOT NULL",
        "date_message::DATE",
        "cree_par",
        mails_fr="market = 'FR'",
        mails_befr="market = 'BEFR'",
    ),
    _contributions_sql(
        "case_closures",
        "date_fermeture::DATE",
        "proprietaire",
        mails_archives="feed = 'archived' AND statut IS NOT NULL",
        total="feed = 'closed'",
        **{
            name: f"feed = 'closed' AND {strip_whitespace('statut')} = '{status}'"
            for name, status in CASE_STATUSES.items()
        },
    ),
    *(
        _contributions_sql(
            f"csat_surveys WHERE {repair_text('origin')} = '{origin}'",
            "date_enquete::DATE",
            "owner_lastname",
            **{
                f"amabilite_{channel}": nan_as_null("q3a_amabilite"),
                f"resolution_{channel}": nan_as_null("q1_resolution"),
            },
        )
        for channel, origin in (("telephone", "Téléphone"), ("mail", "E-mail"))
    ),
    *(
        _contributions_sql(
            f"evaluations WHERE {strip_whitespace('type_appel')} = '{call_type}'",
            "date_evaluation::DATE",
            "agent",
            **{
                f"retour_{channel}": "code_evaluation IS NOT NULL",
                f"eval_{channel}": nan_as_null("note"),
            },
        )
        for channel, call_type in (("mail", "Mail 2021"), ("call", "Call entrant 2021"))
    ),
    _call_contributions_sql("Traités", appels_traites=parse_count("cell_text")),
    _call_contributions_sql(
        "Durée moy de traitement",
        duree_moy_traitement=parse_duration_seconds("cell_text"),
    ),
    _call_contributions_sql(
        "Durée moy com", duree_moy_com=parse_duration_seconds("cell_text")
    ),
    _call_contributions_sql(
        "Sortants effectués", appels_sortants=parse_count("cell_text")
    ),
)

SCORECARD_LINEAGE = f"""
SELECT work_date, login, metric, src_file, count(*) AS contributions, sum(worth) AS amount, min(src_row) AS first_row
FROM ({union_all(_CONTRIBUTIONS)}) WHERE worth <> 0 AND login IN (SELECT login FROM ({AGENT_ROSTER})) GROUP BY ALL
"""
