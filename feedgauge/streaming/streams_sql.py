"""DuckDB reference queries for the streaming outputs after all input has been processed."""

from feedgauge.jobs.jobs_sql import PARSED_LINES
from feedgauge.plans.experiments_sql import REGISTERED, samples, study, welch
from feedgauge.plans.monitoring_sql import (
    ALERT_CONDITION,
    build_series_query,
    slots,
    build_evaluation_query,
)

_ON_TIME_SLOTS = slots("arrived_at::DATE - event_time::DATE < 2")

LIVE_SLOTS = f"SELECT * FROM {_ON_TIME_SLOTS}"

STANDING_ALERTS = f"""
SELECT metric, ts, value, low, up FROM {build_evaluation_query(build_series_query(_ON_TIME_SLOTS))}
WHERE {ALERT_CONDITION} AND NOT is_newest"""

EXPERIMENT_TESTS = f"""
WITH {study(REGISTERED)}, {samples("ctr")}
SELECT id AS experiment_id, n_control, n_treatment, mean_control, mean_treatment, t, dof, p_value
FROM {welch()}"""

STORED_LINE_COUNTS = f"""
SELECT log_name, status, event_time::DATE AS event_date, count(*) AS n_lines
FROM ({PARSED_LINES}) GROUP BY ALL"""
