"""DuckDB reference queries for the monitoring analyses with default parameters."""

from __future__ import annotations

from feedgauge.plans.experiments_sql import COUNTS, SEGMENTS

SLOT_EXPR = "time_bucket(INTERVAL 15 MINUTES, event_time::TIMESTAMP)"
ALERT_CONDITION = "(value > up + 1e-9 OR value < low - 1e-9)"

_FEED_METRICS = ("users_feed", "likes", "views", "ctr")
_METRICS = (*_FEED_METRICS, "users_msg", "messages_sent")


def slots(condition: str = "true", source: str = "", keys: str = "") -> str:
    """Build a subquery that aggregates the events matching `condition` into slot metrics.

    `source` is appended to the FROM clause. `keys` adds grouping columns and must end in a comma.
    """
    clauses = (
        f"{source} WHERE event_time IS NOT NULL AND {condition} GROUP BY {keys} ts"
    )
    return f"""(
    SELECT {keys} ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm,
           users_feed, users_msg, likes, views, ctr, messages_sent
    FROM (SELECT {keys} {SLOT_EXPR} AS ts, count(DISTINCT user_id) AS users_feed, {COUNTS}
          FROM feed_actions {clauses})
    JOIN (SELECT {keys} {SLOT_EXPR} AS ts, count(DISTINCT user_id) AS users_msg,
                 count(receiver_id) AS messages_sent
          FROM message_actions {clauses}) USING ({keys} ts))"""


def build_series_query(
    table: str, keys: str = "", metrics: tuple[str, ...] = _METRICS
) -> str:
    """Build a subquery that unpivots a slot table to long format."""
    values = ", ".join(metrics)
    return f"""(
    SELECT {keys} unnest({list(metrics)}) AS metric, ts, unnest([{values}]) AS value
    FROM {table})"""


def _build_mean_bound_expr(bound: str, window: str) -> str:
    mean = f"avg({bound}) {window}"
    return f"CASE WHEN count({bound}) {window} >= 2 THEN if(abs({mean}) <= 1e-9, 0, {mean}) END"


def bands(series: str, by: str = "metric") -> str:
    """Build a subquery that adds quartiles and centered and as-of bands to long-format series."""
    window_spec = f"PARTITION BY {by} ORDER BY ts"
    lags = ", ".join(
        f"lag(value, {offset}) OVER ({window_spec})" for offset in range(1, 6)
    )
    frame = f"{window_spec} ROWS BETWEEN 2 PRECEDING AND"
    mean_bounds = ", ".join(
        f"{_build_mean_bound_expr(raw_bound, f'OVER ({frame} {end})')} AS {name}{suffix}"
        for suffix, end in (("", "2 FOLLOWING"), ("_asof", "CURRENT ROW"))
        for name, raw_bound in (("low", "q25 - 3 * iqr"), ("up", "q75 + 3 * iqr"))
    )
    return f"""(
    SELECT *, {mean_bounds} FROM (
        SELECT * EXCLUDE (past), if(list_count(past) = 5, past[2], NULL) AS q25,
               if(list_count(past) = 5, past[4], NULL) AS q75, q75 - q25 AS iqr
        FROM (SELECT *, list_sort([{lags}]) AS past FROM {series})))"""


def build_evaluation_query(series: str, by: str = "metric") -> str:
    """Build a subquery that returns each slot's value and its as-of alert bounds."""
    return f"""(
    SELECT {by}, ts, value, low_asof AS low, up_asof AS up,
           1 - value / nullif(lag(value) OVER (PARTITION BY {by} ORDER BY ts), 0) AS diff,
           ts = max(ts) OVER (PARTITION BY {by}) AS is_newest
    FROM {bands(series, by)})"""


_HISTORY_SERIES = build_series_query(slots())

SLOT_METRICS = f"""
SELECT *, ts = '2022-10-02 19:00' AS is_open
FROM {slots("event_time::TIMESTAMP BETWEEN '2022-10-01' AND '2022-10-02 19:07'")}"""

IQR_BANDS = f"SELECT * FROM {bands(_HISTORY_SERIES)}"

ALERT_BACKTEST = f"""
SELECT ts::DATE AS date, metric, count(*) AS slots,
       count(*) FILTER (value IS NOT NULL AND low IS NOT NULL) AS judged,
       count(*) FILTER (value > up + 1e-9) AS alerts_high,
       count(*) FILTER (value < low - 1e-9) AS alerts_low
FROM {build_evaluation_query(_HISTORY_SERIES)} GROUP BY ALL"""

ALERT_INCIDENTS = f"""
WITH placed AS (SELECT *, dense_rank() OVER (ORDER BY ts) AS place FROM {build_evaluation_query(_HISTORY_SERIES)})
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS slots, count(*) AS alerts,
       string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics
FROM (SELECT *, place - dense_rank() OVER (ORDER BY ts) AS run FROM placed WHERE {ALERT_CONDITION})
GROUP BY run"""

ALERT_RULE_EVALUATION = f"""
WITH watched AS (
    SELECT *, coalesce(iqr_factor, 3) AS a, coalesce(history_slots, 5) AS n
    FROM alert_rules JOIN {_HISTORY_SERIES} USING (metric) WHERE n >= 1 AND isfinite(a)),
quartiles AS (
    SELECT *, if(count(value) OVER past = n, quantile_cont(value, 0.25) OVER past, NULL) AS q25,
           quantile_cont(value, 0.75) OVER past AS q75
    FROM watched
    WINDOW past AS (PARTITION BY rule_id ORDER BY ts ROWS BETWEEN n PRECEDING AND 1 PRECEDING))
SELECT rule_id, ts, metric, mention, value,
       {_build_mean_bound_expr("q25 - a * (q75 - q25)", "OVER recent")} AS low,
       {_build_mean_bound_expr("q75 + a * (q75 - q25)", "OVER recent")} AS up
FROM quartiles
WINDOW recent AS (PARTITION BY rule_id ORDER BY ts ROWS BETWEEN n // 2 PRECEDING AND CURRENT ROW)
QUALIFY {ALERT_CONDITION}"""

_SEGMENT_COLUMNS = "dimension, dimension_value,"
SEGMENT_ALERTS = f"""
WITH segment_slots AS (
    SELECT {_SEGMENT_COLUMNS} {SLOT_EXPR} AS ts, count(DISTINCT user_id) AS users_feed, {COUNTS}
    FROM feed_actions, {SEGMENTS} WHERE event_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT {_SEGMENT_COLUMNS} metric, ts, value, low, up
FROM {build_evaluation_query(build_series_query("segment_slots", _SEGMENT_COLUMNS, _FEED_METRICS), f"{_SEGMENT_COLUMNS} metric")}
WHERE {ALERT_CONDITION}"""

_POLLED_SLOTS = slots(
    "arrived_at::TIMESTAMP < poll_time AND event_time::TIMESTAMP < poll_time",
    source="JOIN polls ON read_date = event_time::DATE",
    keys="poll_time,",
)
ALERT_POLL_REPLAY = f"""
WITH polls AS (
    SELECT poll_time, unnest([poll_time::DATE - 1, poll_time::DATE]) AS read_date
    FROM generate_series(TIMESTAMP '2022-09-13', TIMESTAMP '2022-10-03', INTERVAL 15 MINUTES)
         AS times(poll_time))
SELECT poll_time, metric, ts, value, low, up
FROM {build_evaluation_query(build_series_query(_POLLED_SLOTS, "poll_time,"), "poll_time, metric")}
WHERE is_newest AND {ALERT_CONDITION}"""

SLOT_SEASONAL_COMPARISON = f"""
WITH history AS {_HISTORY_SERIES}
SELECT now.metric, now.ts, now.value, max(earlier.value) FILTER (back = 1) AS day_ago,
       max(earlier.value) FILTER (back = 7) AS week_ago, avg(earlier.value) AS baseline,
       now.value / nullif(baseline, 0) - 1 AS change
FROM (SELECT *, unnest(range(1, 8))::INT AS back FROM history) AS now
LEFT JOIN history AS earlier ON earlier.metric = now.metric AND earlier.ts = now.ts - to_days(back)
GROUP BY 1, 2, 3"""

LOG_OUTAGES = f"""
WITH counts AS (
    SELECT 'feed' AS source, {SLOT_EXPR} AS ts, count(*) AS n FROM feed_actions GROUP BY ts
    UNION ALL SELECT 'message', {SLOT_EXPR} AS ts, count(*) FROM message_actions GROUP BY ts),
grid AS (
    SELECT ts, unnest(['feed', 'message']) AS log_name
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTES)) AS ts FROM counts)),
silent AS (
    SELECT log_name, ts, coalesce(sum(n), 0) AS other,
           epoch(ts) / 900 - row_number() OVER (PARTITION BY log_name ORDER BY ts) AS run
    FROM grid LEFT JOIN counts USING (ts)
    GROUP BY log_name, ts HAVING count(*) FILTER (source = log_name) = 0)
SELECT log_name, min(ts) AS gap_start, max(ts) + INTERVAL 15 MINUTES AS gap_end, count(*) AS slots,
       sum(other)::BIGINT AS other_rows
FROM silent GROUP BY log_name, run"""


def _build_audit_query(log_name: str, extra_columns: str, valid_condition: str) -> str:
    return f"""
    SELECT '{log_name}' AS log_name, event_time::DATE AS date, count(*) AS n_rows,
           count(*) - count(DISTINCT (user_id, event_time, gender, age, os, {extra_columns}))
               AS repeated,
           count(*) - count(user_id) AS no_user, count(*) - count(*) FILTER ({valid_condition}) AS unusable,
           count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL) AS no_profile,
           count(*) FILTER (arrived_at > event_time + INTERVAL 15 MINUTES) AS late,
           count(*) FILTER (arrived_at < event_time) AS early,
           count(*) FILTER (arrived_at >= event_time::DATE + INTERVAL 36 HOURS) AS missed_load
    FROM {log_name}_actions GROUP BY 2"""


LOG_QUALITY_AUDIT = f"""
{_build_audit_query("feed", "action, exp_group", "action IN ('view', 'like')")}
UNION ALL {_build_audit_query("message", "receiver_id", "receiver_id IS NOT NULL")}"""
