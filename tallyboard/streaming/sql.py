"""DuckDB batch queries that tests use as the expected output of each streaming job once all input is processed."""

from tallyboard.analytics.sql import AUTHORED_MAILS
from tallyboard.functions.sql import key, nan_as_null, strip_whitespace
from tallyboard.plans.sql import LOGIN_TEAMS, SCORED_SURVEYS

_ON_TIME_MAILS = (
    f"FROM ({AUTHORED_MAILS}) WHERE received_at <= date_message + INTERVAL 168 HOUR"
)

ON_TIME_MAIL_VOLUME = f"""
SELECT work_date, login, count(numero_requete) FILTER (market = 'BEFR') AS mails_befr,
    count(numero_requete) FILTER (market = 'FR') AS mails_fr
FROM ({_ON_TIME_MAILS}) WHERE market IN ('FR', 'BEFR') GROUP BY ALL
"""

DISTINCT_MAILS = f"""
SELECT market, date_message, {key("cree_par")} AS login, numero_requete, min(received_at) AS first_received_at
FROM mail_messages WHERE date_message IS NOT NULL GROUP BY ALL
"""

MAIL_SESSIONS = f"""
WITH marked AS (
    SELECT login, date_message,
        date_message > lag(date_message) OVER (PARTITION BY login ORDER BY date_message) + INTERVAL 30 MINUTE
            AS after_break
    FROM ({_ON_TIME_MAILS})
)
SELECT login, min(date_message) AS started_at, max(date_message) AS ended_at, count(*) AS mails
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY login ORDER BY date_message) AS breaks FROM marked)
GROUP BY login, breaks
"""

CASE_STATUS = f"""
SELECT numero_requete, {strip_whitespace("statut")} AS statut, {key("proprietaire")} AS login,
    min(date_fermeture) OVER (PARTITION BY numero_requete) AS first_closed_at, date_fermeture AS last_closed_at,
    count(*) OVER (PARTITION BY numero_requete) AS rows_seen
FROM case_closures WHERE feed = 'closed' AND numero_requete IS NOT NULL AND date_fermeture IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY numero_requete ORDER BY date_fermeture DESC, received_at DESC, src_file DESC, src_row DESC
) = 1
"""

CLOSURES_WITH_RESPONSES = f"""
SELECT c.src_file AS closure_file, c.src_row AS closure_row, s.src_file AS survey_file, s.src_row AS survey_row,
    numero_requete, {key("proprietaire")} AS login,
    (epoch_us(date_enquete) - epoch_us(date_fermeture)) // 1000000 AS delay_seconds,
        {nan_as_null("q1_resolution")} AS q1_resolution
FROM case_closures c JOIN csat_surveys s USING (numero_requete)
WHERE feed = 'closed' AND date_enquete BETWEEN date_fermeture AND date_fermeture + INTERVAL 72 HOUR
"""

TEAM_SATISFACTION_WINDOWS = f"""
SELECT equipe, window_start, count(*) AS surveys, avg(friendliness) AS mean_friendliness,
    avg(resolution) AS resolution_rate
FROM (SELECT *, work_date - unnest(range(7))::INT AS window_start FROM ({SCORED_SURVEYS}))
JOIN ({LOGIN_TEAMS}) USING (login) WHERE equipe IS NOT NULL GROUP BY ALL
"""

UNRESOLVED_ALERTS = f"""
WITH answers AS (
    SELECT *, {key("owner_lastname")} AS login FROM csat_surveys
    WHERE owner_lastname IS NOT NULL AND q1_resolution IN (0, 1)
), third_in_a_row AS (
    SELECT *, lag(received_at, 2) OVER arrival AS run_started_at FROM answers
    WINDOW arrival AS (PARTITION BY login ORDER BY received_at, src_file, src_row)
    QUALIFY q1_resolution = 0 AND lag(q1_resolution, 1) OVER arrival = 0 AND lag(q1_resolution, 2) OVER arrival = 0
        AND lag(q1_resolution, 3) OVER arrival IS DISTINCT FROM 0
)
SELECT login, row_number() OVER (PARTITION BY login ORDER BY received_at, src_file, src_row)::INT AS alert_no,
    src_file, src_row, received_at, run_started_at
FROM third_in_a_row
"""
