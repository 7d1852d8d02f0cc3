"""DuckDB reference queries for the activity tables with default parameters."""

from __future__ import annotations

from feedgauge.plans.experiments_sql import COUNTS, SEGMENTS
from feedgauge.plans.reports_sql import VALID_EVENT_FILTER

MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_sent",
    "users_received",
)

_DAY_FILTER = "event_date = '2022-10-01'"
_COALESCED_MEASURES = ", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURES)


def build_activity_ctes(
    feed: str = "feed_actions", messages: str = "message_actions"
) -> str:
    """Build the CTEs that aggregate both logs into `activity` per date, user and profile."""
    keys = ("event_date", "user_id", "gender", "age", "os")
    return f"""
    feed_side AS (
        SELECT event_time::DATE AS event_date, user_id, gender, age, os, {COUNTS}
        FROM {feed} WHERE {VALID_EVENT_FILTER} GROUP BY 1, 2, 3, 4, 5),
    addressed AS (
        SELECT event_time::DATE AS event_date, user_id, receiver_id
        FROM {messages} WHERE {VALID_EVENT_FILTER} AND receiver_id IS NOT NULL),
    traffic AS (
        SELECT * FROM (
            SELECT event_date, user_id, count(*) AS messages_sent,
                   count(DISTINCT receiver_id) AS users_sent FROM addressed GROUP BY 1, 2)
        FULL JOIN (
            SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
                   count(DISTINCT addressed.user_id) AS users_received FROM addressed GROUP BY 1, 2)
        USING (event_date, user_id)),
    profiles AS (SELECT DISTINCT user_id, gender, age, os FROM {messages}),
    message_side AS (SELECT * FROM traffic JOIN profiles USING (user_id)),
    activity AS (
        SELECT {", ".join(f"coalesce(f.{key}, m.{key}) AS {key}" for key in keys)}, {_COALESCED_MEASURES}
        FROM feed_side AS f FULL JOIN message_side AS m
          ON {" AND ".join(f"f.{key} IS NOT DISTINCT FROM m.{key}" for key in keys)})"""


def build_rollup_query(table: str) -> str:
    """Build a query that sums per-profile activity by date and dimension."""
    sums = ", ".join(f"sum({name})::BIGINT AS {name}" for name in MEASURES)
    return f"""
    SELECT event_date, dimension, dimension_value, {sums} FROM {table}, {SEGMENTS} GROUP BY ALL"""


USER_FEED_ACTIVITY = f"""
WITH {build_activity_ctes()} SELECT user_id, gender, age, os, views, likes FROM feed_side WHERE {_DAY_FILTER}"""

USER_MESSAGE_ACTIVITY = f"""
WITH {build_activity_ctes()}
SELECT user_id, gender, age, os, messages_sent, messages_received, users_sent, users_received
FROM activity WHERE {_DAY_FILTER} AND messages_sent + messages_received > 0"""

USER_ACTIVITY = f"WITH {build_activity_ctes()} SELECT * EXCLUDE (event_date) FROM activity WHERE {_DAY_FILTER}"

CUBE_WITH_REGISTRY_PROFILES = f"""
WITH {build_activity_ctes()},
user_days AS (
    SELECT event_date, user_id, {_COALESCED_MEASURES}
    FROM (SELECT event_date, user_id, sum(views) AS views, sum(likes) AS likes
          FROM feed_side GROUP BY 1, 2)
    FULL JOIN traffic USING (event_date, user_id)),
registered AS (
    SELECT user_days.*, gender, age, os
    FROM user_days LEFT JOIN profile_changes AS version
      ON version.user_id = user_days.user_id AND changed_at::DATE <= event_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_date, user_days.user_id ORDER BY changed_at DESC, change_id DESC))
{build_rollup_query("registered")}"""

CUBE_CROSS_DIMENSIONS = f"""
SELECT event_time::DATE AS date,
       ['os,gender,age', 'os,gender', 'os,age', 'os', 'gender,age', 'gender', 'age', 'all']
           [grouping(os, gender, age) + 1] AS dimensions,
       os, gender, age, count(DISTINCT user_id) AS dau, {COUNTS}
FROM feed_actions WHERE {VALID_EVENT_FILTER} GROUP BY event_time::DATE, CUBE (os, gender, age)"""

CUBE_RECONCILIATION = f"""
WITH {build_activity_ctes()}, held AS (SELECT user_id, count(*) AS n FROM profiles GROUP BY user_id)
SELECT event_date AS date, count(*) AS messages, sum(sender.n)::BIGINT AS cube_sent,
       coalesce(sum(receiver.n), 0)::BIGINT AS cube_received,
       count(*) - count(receiver.n) AS dropped,
       count(DISTINCT receiver_id) FILTER (receiver.n IS NULL) AS dropped_users,
       cube_sent - messages AS extra_sent, cube_received + dropped - messages AS extra_received
FROM addressed
JOIN held AS sender ON sender.user_id = addressed.user_id
LEFT JOIN held AS receiver ON receiver.user_id = receiver_id
GROUP BY event_date"""
