"""DuckDB SQL for the daily report metrics, using the default parameters."""

from __future__ import annotations

from feedgauge.plans.experiments_sql import COUNTS, SEGMENTS

VALID_EVENT_FILTER = "user_id IS NOT NULL AND event_time IS NOT NULL"

FEED_KPIS_HISTORY = f"""
SELECT event_time::DATE AS date, count(DISTINCT user_id) AS dau, {COUNTS}
FROM feed_actions WHERE {VALID_EVENT_FILTER} GROUP BY 1"""

MESSAGE_KPIS_HISTORY = f"""
WITH sent AS (SELECT *, event_time::DATE AS date FROM message_actions WHERE {VALID_EVENT_FILTER}),
talks AS (
    SELECT date, count(DISTINCT user_id) AS writers FROM sent WHERE user_id != receiver_id
    GROUP BY date, least(user_id, receiver_id), greatest(user_id, receiver_id))
SELECT date, count(*) AS messages, count(DISTINCT user_id) AS dau_msg,
       count(DISTINCT receiver_id) AS receivers,
       (SELECT count(*) FROM talks WHERE talks.date = sent.date) AS pairs,
       (SELECT count(*) FROM talks WHERE talks.date = sent.date AND writers = 2) AS mutual_pairs
FROM sent GROUP BY date"""

APP_KPIS = f"""
SELECT date, dau, likes, views, ctr, messages, dau_msg
FROM ({FEED_KPIS_HISTORY}) JOIN ({MESSAGE_KPIS_HISTORY}) USING (date)"""

REPORT_WEEK = (
    f"SELECT * FROM ({APP_KPIS}) WHERE date BETWEEN '2022-09-24' AND '2022-10-01'"
)

KPI_BASELINE_HISTORY = f"""
WITH figures AS (
    SELECT date, unnest(['dau', 'likes', 'views', 'ctr', 'messages', 'dau_msg']) AS metric,
           unnest([dau, likes, views, ctr, messages, dau_msg]) AS value
    FROM ({APP_KPIS}))
SELECT today.date, today.metric, today.value, avg(earlier.value) AS baseline,
       count(earlier.value)::INT AS baseline_days, today.value / nullif(baseline, 0) - 1 AS change
FROM figures AS today
LEFT JOIN figures AS earlier
  ON earlier.metric = today.metric AND earlier.date BETWEEN today.date - 7 AND today.date - 1
GROUP BY 1, 2, 3"""

REPORT_CHART_SERIES = f"""
SELECT metric, date, strftime(date, '%a %d/%m') AS label, value,
       avg(value) FILTER (date < '2022-10-01') OVER (PARTITION BY metric) AS baseline
FROM (SELECT date, unnest(['messages', 'ctr', 'likes', 'views']) AS metric,
             unnest([messages, ctr, likes, views]) AS value FROM ({REPORT_WEEK}))"""

SEGMENT_CONTRIBUTIONS = f"""
WITH baseline_days AS (SELECT date FROM ({REPORT_WEEK}) WHERE date < '2022-10-01'),
counted AS (
    SELECT event_time::DATE AS date, action || 's' AS metric, os, gender, age FROM feed_actions
    WHERE {VALID_EVENT_FILTER} AND action IN ('like', 'view')
    UNION ALL
    SELECT event_time::DATE, 'messages', os, gender, age FROM message_actions WHERE {VALID_EVENT_FILTER}),
sums AS (
    SELECT metric, dimension, dimension_value, count(*) FILTER (date = '2022-10-01') AS value,
           (count(*) - value) / (SELECT nullif(count(*), 0) FROM baseline_days) AS baseline
    FROM counted, {SEGMENTS}
    WHERE date = '2022-10-01' OR date IN (SELECT date FROM baseline_days) GROUP BY 1, 2, 3)
SELECT *, (value - baseline) / nullif(sum(baseline) OVER (PARTITION BY metric, dimension), 0)
       AS contribution
FROM sums"""

VISITS_CTE = f"""visits AS (
    SELECT DISTINCT 'feed' AS feature, user_id, event_time::DATE AS date
    FROM feed_actions WHERE {VALID_EVENT_FILTER}
    UNION SELECT 'message', user_id, event_time::DATE FROM message_actions WHERE {VALID_EVENT_FILTER})"""

AUDIENCE_OVERLAP = f"""
WITH {VISITS_CTE},
users AS (
    SELECT date, user_id, list(feature ORDER BY feature) AS used,
           NOT EXISTS (FROM visits AS v WHERE v.user_id = visits.user_id AND v.date < visits.date)
           AS is_new
    FROM visits GROUP BY date, user_id)
SELECT date, count(*) FILTER (used = ['feed']) AS feed_only,
       count(*) FILTER (used = ['message']) AS messenger_only,
       count(*) FILTER (len(used) = 2) AS both_features, count(*) AS dau_app,
       count(*) FILTER (is_new) AS new_users
FROM users GROUP BY date"""

WEEKLY_GROWTH = f"""
WITH {VISITS_CTE},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM visits),
calendar AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week FROM weeks),
counts AS (
    SELECT week, count(user_id) AS active,
           count(*) FILTER (week = (SELECT min(week) FROM weeks WHERE user_id = now.user_id))
               AS new_users,
           count(user_id) FILTER ((user_id, week - 7) IN (SELECT (user_id, week) FROM weeks))
               AS retained
    FROM calendar LEFT JOIN weeks AS now USING (week) GROUP BY week)
SELECT *, active - new_users - retained AS resurrected,
       (SELECT count(*) FROM weeks WHERE week = counts.week - 7) - retained AS churned
FROM counts"""

ROLLING_ACTIVE_USERS = f"""
WITH {VISITS_CTE}, active AS (FROM visits UNION SELECT 'app', user_id, date FROM visits)
SELECT days.feature, days.date, count(*) FILTER (active.date = days.date) AS dau,
       count(DISTINCT user_id) AS wau, dau / wau AS stickiness
FROM (SELECT DISTINCT feature, date FROM active) AS days
JOIN active ON active.feature = days.feature AND active.date BETWEEN days.date - 6 AND days.date
GROUP BY 1, 2"""
