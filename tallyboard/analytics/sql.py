"""DuckDB SQL reference implementations of the analytics reports, used by the tests."""

from tallyboard.functions.sql import (
    key,
    truncate_to_month,
    nan_as_null,
    strip_whitespace,
    total,
    parse_count,
    parse_date,
    truncate_to_week,
)
from tallyboard.plans.sql import (
    AGENT_ROSTER,
    CALL_ACTIVITY,
    COUNTED_TALLIES,
    LOGIN_TEAMS,
    MAIL_VOLUME,
    SCORED_EVALUATIONS,
    SCORED_SURVEYS,
    MANUAL_TALLIES,
    latest_block_cells_sql,
)
from tallyboard.sources.catalog import HOUR_COLUMNS

_DAILY_HOURS = f"""
SELECT {parse_date("date_saisie")} AS work_date, {key("pseudos")} AS agent, sum({total(HOUR_COLUMNS)}) AS hours
FROM attendance GROUP BY ALL
"""

AUTHORED_MAILS = f"""
SELECT *, {key("cree_par")} AS login, date_message::DATE AS work_date
FROM mail_messages WHERE cree_par IS NOT NULL AND date_message IS NOT NULL
"""

AGENT_DAY_FACTS = f"""
WITH parts AS (
    SELECT work_date, login, hours
    FROM ({_DAILY_HOURS}) JOIN (SELECT DISTINCT agent, login FROM ({AGENT_ROSTER})) USING (agent)
    UNION ALL BY NAME SELECT work_date, login, mails_fr + mails_befr AS mails FROM ({MAIL_VOLUME})
    UNION ALL BY NAME SELECT work_date, login, {parse_count("cell_text")} AS calls FROM ({latest_block_cells_sql("Traités")})
    UNION ALL BY NAME SELECT work_date, login, bat_bo AS tallies FROM ({MANUAL_TALLIES})
    UNION ALL BY NAME SELECT work_date, login, list_sum([bat_ba, bat_pdd, bat_rs])::DOUBLE AS tallies
    FROM ({COUNTED_TALLIES})
), days AS (
    SELECT work_date, login, coalesce(sum(hours), 0) AS hours, coalesce(sum(mails), 0)::BIGINT AS mails,
        coalesce(sum(calls), 0)::BIGINT AS calls, coalesce(sum(tallies), 0) AS tallies
    FROM parts WHERE work_date IS NOT NULL AND login IS NOT NULL GROUP BY ALL
)
SELECT work_date, login, equipe, hours, mails, calls, tallies, mails + calls + tallies AS items
FROM days LEFT JOIN ({LOGIN_TEAMS}) USING (login) WHERE hours <> 0 OR mails <> 0 OR calls <> 0 OR tallies <> 0
"""

ATTENDANCE_ACTIVITY_GAPS = f"""
SELECT work_date, login, equipe,
    CASE WHEN hours > 0 AND items <= 0 THEN 'no_activity' WHEN items > 0 AND hours <= 0 THEN 'no_hours' END AS gap,
        hours, items
FROM ({AGENT_DAY_FACTS}) WHERE gap IS NOT NULL
"""

TEAM_ROLLUP = f"""
SELECT ['team_month', 'team', 'month', 'all'][grouping(equipe, month_start) + 1] AS level_name, equipe, month_start,
    count(DISTINCT login) AS agents, sum(hours) AS hours, sum(items) AS items,
    CASE WHEN sum(hours) > 0 THEN sum(items) / sum(hours) END AS items_per_hour
FROM (SELECT *, {truncate_to_month("work_date")} AS month_start FROM ({AGENT_DAY_FACTS}))
GROUP BY CUBE (equipe, month_start) HAVING count(*) > 0
"""

TEAM_LEADERBOARD = f"""
SELECT *, items / hours AS items_per_hour,
    rank() OVER (PARTITION BY month_start, equipe ORDER BY items / hours DESC) AS team_rank,
    percent_rank() OVER (PARTITION BY month_start ORDER BY items / hours) AS overall_percentile
FROM (
    SELECT {truncate_to_month("work_date")} AS month_start, login, equipe, sum(hours) AS hours, sum(items) AS items
    FROM ({AGENT_DAY_FACTS}) GROUP BY ALL
) WHERE equipe IS NOT NULL AND hours > 0
"""

ROLLING_PRODUCTIVITY = f"""
WITH days AS ({AGENT_DAY_FACTS})
SELECT today.work_date, login,
    sum(past.hours) FILTER (today.work_date - past.work_date < 7) AS hours_7d,
    sum(past.items) FILTER (today.work_date - past.work_date < 7) AS items_7d,
    CASE WHEN hours_7d > 0 THEN items_7d / hours_7d END AS rate_7d,
    sum(past.hours) AS hours_28d, sum(past.items) AS items_28d,
    CASE WHEN hours_28d > 0 THEN items_28d / hours_28d END AS rate_28d
FROM days today JOIN days past USING (login)
WHERE today.work_date - past.work_date BETWEEN 0 AND 27 GROUP BY today.work_date, login
"""

ATTENDANCE_STREAKS = f"""
WITH worked AS (
    SELECT *, work_date - row_number() OVER (PARTITION BY agent ORDER BY work_date)::INT AS streak
    FROM ({_DAILY_HOURS}) WHERE agent IS NOT NULL AND work_date IS NOT NULL AND hours > 0
)
SELECT *, (first_date - lag(last_date) OVER (PARTITION BY agent ORDER BY first_date) - 1)::INT AS rest_days_before
FROM (
    SELECT agent, min(work_date) AS first_date, max(work_date) AS last_date, count(*)::INT AS days_worked,
        sum(hours) AS hours
    FROM worked GROUP BY agent, streak
)
"""

TEAM_HANDLING_TIME = f"""
SELECT equipe, {truncate_to_month("work_date")} AS month_start, count(DISTINCT login) AS agents,
    sum(appels_traites)::BIGINT AS calls,
    sum(duree_moy_traitement * appels_traites) / sum(appels_traites) FILTER (duree_moy_traitement IS NOT NULL)
        AS mean_handling_seconds,
    sum(duree_moy_com * appels_traites) / sum(appels_traites) FILTER (duree_moy_com IS NOT NULL) AS mean_talk_seconds
FROM ({CALL_ACTIVITY}) LEFT JOIN ({LOGIN_TEAMS}) USING (login) WHERE appels_traites > 0 GROUP BY ALL
"""

MARKET_WEEK_TREND = f"""
WITH sent AS (
    SELECT market, {truncate_to_week("work_date")} AS week_start, count(*) AS mails FROM ({AUTHORED_MAILS})
    WHERE market IN ('FR', 'BEFR') AND numero_requete IS NOT NULL GROUP BY ALL
), staffed AS (
    SELECT {truncate_to_week(parse_date("date_saisie"))} AS week_start,
        sum({nan_as_null("h_prod_sc_fr")}) AS fr, sum({nan_as_null("h_prod_sc_befr")}) AS befr
    FROM attendance GROUP BY ALL
)
SELECT s.market, s.week_start, s.mails, coalesce(CASE s.market WHEN 'FR' THEN fr ELSE befr END, 0) AS hours,
    CASE WHEN hours > 0 THEN s.mails / hours END AS mails_per_hour,
    coalesce(p.mails, 0) AS previous_mails, s.mails / p.mails AS week_ratio
FROM sent s LEFT JOIN staffed USING (week_start)
LEFT JOIN sent p ON p.market = s.market AND p.week_start = s.week_start - 7
"""

MAIL_DAY_OUTLIERS = f"""
WITH daily AS (SELECT login, work_date, count(*) AS mails FROM ({AUTHORED_MAILS})
    WHERE numero_requete IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN mails > q3_mails + 1.5 * (q3_mails - q1_mails) THEN 'high'
    WHEN mails < q1_mails - 1.5 * (q3_mails - q1_mails) THEN 'low' END AS direction
FROM daily JOIN (
    SELECT login, quantile_cont(mails, 0.25) AS q1_mails, quantile_cont(mails, 0.75) AS q3_mails FROM daily GROUP BY ALL
) USING (login) WHERE direction IS NOT NULL
"""

MAIL_HOURLY_LOAD = f"""
SELECT *, mails / sum(mails) OVER (PARTITION BY market) AS market_share FROM (
    SELECT market, isodow(work_date)::INT AS weekday_no, hour(date_message)::INT AS hour_no, count(*) AS mails,
        count(DISTINCT (login, work_date)) AS agent_hours
    FROM ({AUTHORED_MAILS}) WHERE login <> 'adt_auto' GROUP BY ALL
)
"""

CASE_TIMELINE = f"""
WITH opened AS (
    SELECT numero_requete, count(*) AS mails, count(DISTINCT {key("cree_par")}) AS logins,
        min(date_message) AS opened_at
    FROM mail_messages WHERE numero_requete IS NOT NULL AND date_message IS NOT NULL GROUP BY ALL
), closed AS (
    SELECT numero_requete, count(DISTINCT date_fermeture) AS times, min(date_fermeture) AS closed_at
    FROM opened JOIN case_closures USING (numero_requete)
    WHERE feed = 'closed' AND date_fermeture >= opened_at GROUP BY ALL
), answered AS (SELECT numero_requete, avg({nan_as_null("q1_resolution")}) AS mean_resolution FROM csat_surveys GROUP BY ALL)
SELECT opened.*, coalesce(times, 0) AS closings, closed_at,
    (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS seconds_to_close, mean_resolution
FROM opened LEFT JOIN closed USING (numero_requete) LEFT JOIN answered USING (numero_requete)
"""

CASE_BACKLOG = f"""
WITH cases AS (SELECT opened_at::DATE AS opened, closed_at::DATE AS closed FROM ({CASE_TIMELINE})),
calendar AS (
    SELECT unnest(generate_series(min(opened), greatest(max(opened), max(closed)), INTERVAL 1 DAY))::DATE AS work_date
    FROM cases
)
SELECT work_date, count(*) FILTER (opened = work_date) AS cases_opened,
    count(*) FILTER (closed = work_date) AS cases_closed,
    count(*) FILTER (closed IS NULL OR closed > work_date) AS backlog,
    count(*) FILTER ((closed IS NULL OR closed > work_date) AND work_date - opened >= 7) AS aged_backlog
FROM calendar JOIN cases ON opened <= work_date GROUP BY work_date
"""

DUPLICATE_CASE_ROOTS = f"""
WITH RECURSIVE links AS (
    SELECT numero_requete, min(requete_parente) AS parent_case FROM case_closures
    WHERE feed = 'closed' AND {strip_whitespace("statut")} = 'Doublon' AND numero_requete IS NOT NULL
        AND requete_parente IS NOT NULL
    GROUP BY ALL
), descendants(numero_requete, root_case, hops) AS (
    SELECT numero_requete, parent_case, 1 FROM links WHERE parent_case NOT IN (SELECT numero_requete FROM links)
    UNION ALL
    SELECT links.numero_requete, root_case, hops + 1
    FROM links JOIN descendants ON parent_case = descendants.numero_requete
)
SELECT * FROM links LEFT JOIN descendants USING (numero_requete)
"""

AGENT_HANDOFFS = f"""
SELECT from_login, login AS to_login, count(*) AS handoffs, count(DISTINCT numero_requete) AS case_count,
    avg(wait) AS mean_wait_seconds
FROM (
    SELECT numero_requete, login, lag(login) OVER thread AS from_login,
        (epoch_us(date_message) - epoch_us(lag(date_message) OVER thread)) / 1000000 AS wait
    FROM ({AUTHORED_MAILS}) WHERE login <> 'adt_auto' AND numero_requete <> '0000000000'
    WINDOW thread AS (PARTITION BY numero_requete ORDER BY date_message, login)
) WHERE from_login <> login GROUP BY ALL
"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""scores_{step + 1} AS MATERIALIZED (
        SELECT login, handoffs_in, handoffs_out, n, 0.15 / n + 0.85 * (
            coalesce(inflow, 0) + (SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE handoffs_out = 0) / n
        ) AS score
        FROM scores_0 LEFT JOIN (
            SELECT to_login, sum(score * handoffs / handoffs_out) AS inflow
            FROM edges JOIN scores_{step} ON login = from_login GROUP BY to_login
        ) ON login = to_login
    )""" for step in range(20))

HANDOFF_RANK = f"""
WITH edges AS MATERIALIZED ({AGENT_HANDOFFS}), scores_0 AS MATERIALIZED (
    SELECT login, sum(received)::BIGINT AS handoffs_in, sum(sent)::BIGINT AS handoffs_out,
        count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT to_login AS login, handoffs AS received, 0 AS sent FROM edges UNION ALL SELECT from_login, 0, handoffs
        FROM edges)
    GROUP BY login
), {_PAGERANK_ITERATION_CTES}
SELECT login, score, handoffs_in, handoffs_out FROM scores_20
"""

AGENT_MONTH_QUALITY = f"""
SELECT month_start, login, channel, coalesce(answers, 0) AS surveys, mean_friendliness, resolution_rate,
    coalesce(marked, 0) AS reviews, mean_mark
FROM (
    SELECT {truncate_to_month("work_date")} AS month_start, login, channel, count(*) AS answers,
        avg(friendliness) AS mean_friendliness, avg(resolution) AS resolution_rate
    FROM ({SCORED_SURVEYS}) GROUP BY ALL
) FULL JOIN (
    SELECT {truncate_to_month("work_date")} AS month_start, login, channel, count(*) AS marked, avg(mark) AS mean_mark
    FROM ({SCORED_EVALUATIONS}) GROUP BY ALL
) USING (month_start, login, channel)
"""

EVALUATION_EFFECT = f"""
SELECT src_file, src_row, e.login,
    count(score) FILTER (date_enquete < date_evaluation) AS surveys_before,
    avg(score) FILTER (date_enquete < date_evaluation) AS mean_before,
    count(score) FILTER (date_enquete >= date_evaluation) AS surveys_after,
    avg(score) FILTER (date_enquete >= date_evaluation) AS mean_after
FROM (SELECT *, {key("agent")} AS login FROM evaluations WHERE agent IS NOT NULL AND date_evaluation IS NOT NULL) e
LEFT JOIN (SELECT {key("owner_lastname")} AS login, date_enquete, {nan_as_null("q3a_amabilite")} AS score
    FROM csat_surveys) s
    ON s.login = e.login AND date_enquete >= date_evaluation - INTERVAL 14 DAY
        AND date_enquete < date_evaluation + INTERVAL 14 DAY
GROUP BY ALL
"""

LATEST_MARKS = f"""
SELECT src_file, src_row, s.login, date_enquete, note AS latest_mark, date_evaluation AS evaluated_at
FROM (SELECT *, {key("owner_lastname")} AS login FROM csat_surveys) s
LEFT JOIN (SELECT {key("agent")} AS login, date_evaluation, note FROM evaluations WHERE NOT isnan(note)) e
    ON s.login = e.login AND date_evaluation <= date_enquete
QUALIFY row_number() OVER (PARTITION BY src_file, src_row ORDER BY date_evaluation DESC, note DESC) = 1
"""

EVALUATION_COVERAGE = f"""
SELECT equipe, month_start, count(DISTINCT login) AS active_agents,
    count(DISTINCT login) FILTER (reviewed) AS reviewed_agents,
    count(*) FILTER (reviewed IS NULL) AS unreviewed_mails
FROM (SELECT login, {truncate_to_month("work_date")} AS month_start FROM ({AUTHORED_MAILS}))
LEFT JOIN (
    SELECT DISTINCT login, {truncate_to_month("work_date")} AS month_start, true AS reviewed FROM ({SCORED_EVALUATIONS})
    WHERE channel = 'mail'
) USING (login, month_start)
LEFT JOIN ({LOGIN_TEAMS}) USING (login) GROUP BY ALL
"""
