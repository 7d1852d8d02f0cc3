"""Specs for all tables written by the batch and streaming jobs."""

from __future__ import annotations

from feedgauge.operators.cube.profiles import current_profiles, merge_sender_profiles
from feedgauge.operators.events import EVENT_COUNTS
from feedgauge.operators.reports.sketches import merge_counted_sketches
from feedgauge.sources.deltas import merge_by_sum
from feedgauge.sources.schemas import INPUT_TABLES, PROFILE, Columns
from feedgauge.sources.warehouse import TableSpec


def _columns_of_type(dtype: str, *names: str) -> Columns:
    return dict.fromkeys(names, dtype)


_DATE_COLUMN = {"date": "date"}
_EVENT_DATE_COLUMN = {"event_date": "date"}
_SEGMENT_COLUMNS = _columns_of_type("string", "dimension", "dimension_value")
_MESSAGE_MEASURES = _columns_of_type(
    "bigint", "messages_received", "messages_sent", "users_sent", "users_received"
)
_CUBE_COLUMNS = {
    **_EVENT_DATE_COLUMN,
    **_SEGMENT_COLUMNS,
    **_columns_of_type("bigint", "views", "likes"),
    **_MESSAGE_MEASURES,
}
_KPI_COLUMNS = {
    **_DATE_COLUMN,
    **_columns_of_type("bigint", "dau", "likes", "views"),
    "ctr": "double",
    **_columns_of_type("bigint", "messages", "dau_msg"),
}
_BAND_COLUMNS = {
    "metric": "string",
    "ts": "timestamp",
    **_columns_of_type("double", "value", "low", "up"),
}

# The cube and the profile tables it can be built from.
CUBE = TableSpec("cube", _CUBE_COLUMNS, ["event_date"])
SENDER_PROFILES = TableSpec(
    "sender_profiles",
    {
        "user_id": "bigint",
        **PROFILE,
        "messages": "bigint",
        **_columns_of_type("timestamp", "first_seen", "last_seen"),
    },
    merge=merge_sender_profiles,
)
CURRENT_PROFILES = TableSpec(
    "current_profiles", INPUT_TABLES["profile_changes"], merge=current_profiles
)

# Ingested logs. They use the input tables' names and columns, so other jobs can read them.
INGESTED_LOGS = {
    log: TableSpec(
        table,
        {"line_id": "bigint", **INPUT_TABLES[table], **_EVENT_DATE_COLUMN},
        ["event_date"],
    )
    for log, table in (("feed", "feed_actions"), ("message", "message_actions"))
}
QUARANTINE = TableSpec(
    "quarantine", {**INPUT_TABLES["export_lines"], "status": "string"}, ["status"]
)

# The event store. Its two logs can also be used as input, with `<output>/events` as `data_dir`.
_DELIVERY_COLUMNS = {"deliveries": "bigint", **_EVENT_DATE_COLUMN}
_COMBINED_LOG_COLUMNS = {
    **INPUT_TABLES["feed_actions"],
    **INPUT_TABLES["message_actions"],
}
EVENT_COMPRESSION = "zstd"
EVENT_STORE = {
    name: TableSpec(
        f"events/{table}",
        {**columns, **_DELIVERY_COLUMNS},
        ["event_date"],
        compression=EVENT_COMPRESSION,
    )
    for name, table, columns in (
        ("feed", "feed_actions", INPUT_TABLES["feed_actions"]),
        ("message", "message_actions", INPUT_TABLES["message_actions"]),
        (
            "quarantine",
            "quarantine",
            {
                **_columns_of_type("string", "log_name", "status"),
                **_COMBINED_LOG_COLUMNS,
            },
        ),
    )
}

# Reports and alerts. Each message gets its own partition, so it cannot overwrite another.
OUTBOX = TableSpec(
    "outbox",
    _columns_of_type("string", "kind", "period", "metric", "text"),
    ["kind", "period", "metric"],
)
REPORT_CHARTS = TableSpec(
    "report_charts",
    {
        **_columns_of_type("string", "kind", "period", "metric"),
        **_DATE_COLUMN,
        "label": "string",
        **_columns_of_type("double", "value", "baseline"),
    },
    ["kind", "period"],
)
KPI_EXPORT = TableSpec(
    "weekly_kpis",
    {**_KPI_COLUMNS, **_columns_of_type("string", "label", "period")},
    ["period"],
    file_format="csv",
)
ALERT_CHARTS = TableSpec(
    "alert_charts", {"period": "string", **_BAND_COLUMNS}, ["period", "metric"]
)
USER_SKETCHES = TableSpec(
    "user_sketches", {**_DATE_COLUMN, **_SEGMENT_COLUMNS, "sketch": "binary"}, ["date"]
)

# Experiment analyses, partitioned by a name built from the analysis type, dates and arms.
ARM_SIZES = TableSpec(
    "arm_sizes",
    {
        "analysis": "string",
        "exp_group": "int",
        **_columns_of_type("bigint", "users", "users_with_ctr"),
    },
    ["analysis"],
)
BOOTSTRAP_REPLICATES = TableSpec(
    "bootstrap_replicates",
    {
        "analysis": "string",
        "replicate": "int",
        **_columns_of_type("double", "ctr_control", "ctr_treatment", "diff"),
    },
    ["analysis"],
)
HISTOGRAMS = TableSpec(
    "histograms",
    {
        **_columns_of_type("string", "analysis", "metric"),
        **_columns_of_type("int", "control", "treatment", "exp_group"),
        **_columns_of_type("bigint", "bin", "bins"),
        **_columns_of_type("double", "lo", "hi"),
        "n": "bigint",
    },
    ["analysis"],
)

# Test results supporting each registered experiment's decision, and new user-to-arm assignments.
_TEST_RESULT_COLUMNS = {
    **_columns_of_type("bigint", "experiment_id", "n_control", "n_treatment"),
    "metric": "string",
    "p_value": "double",
}
EXPERIMENT_SUMMARIES = TableSpec(
    "experiment_summaries",
    {**_TEST_RESULT_COLUMNS, "test": "string", "statistic": "double"},
    ["experiment_id"],
)
LINEARIZATION_TESTS = TableSpec(
    "linearization_tests",
    {**_TEST_RESULT_COLUMNS, **_columns_of_type("double", "control_ctr", "t", "dof")},
    ["experiment_id"],
)
ARM_ASSIGNMENTS = TableSpec(
    "arm_assignments",
    {
        "user_id": "bigint",
        **PROFILE,
        **_columns_of_type("int", "previous_group", "exp_group"),
        "seed": "bigint",
    },
    ["seed"],
)

# Output tables maintained by the streaming jobs.
DAILY_KPIS = TableSpec("daily_kpis", _KPI_COLUMNS, ["date"])
SLOTS = TableSpec(
    "slots",
    {
        "ts": "timestamp",
        **_DATE_COLUMN,
        "hm": "string",
        **_columns_of_type("bigint", "users_feed", "users_msg", "likes", "views"),
        "ctr": "double",
        "messages_sent": "bigint",
    },
    ["date"],
)
SLOT_USERS = TableSpec(
    "slot_users",
    {
        "log_name": "string",
        "ts": "timestamp",
        **_columns_of_type("bigint", "n_rows", "users"),
        **_DATE_COLUMN,
    },
    ["date"],
)
ALERT_OUTBOX = TableSpec(
    "alert_outbox",
    {**_BAND_COLUMNS, **_columns_of_type("string", "text", "status"), **_DATE_COLUMN},
    ["date"],
)
EXPERIMENT_TESTS = TableSpec(
    "experiment_tests",
    {
        **_columns_of_type("bigint", "experiment_id", "n_control", "n_treatment"),
        **_columns_of_type(
            "double", "mean_control", "mean_treatment", "t", "dof", "p_value"
        ),
    },
    ["experiment_id"],
)

# Streaming state. Tables that grow with the user count are sorted by a hash bucket of the user ID.
_TIME_BUCKET_COLUMNS = {**_DATE_COLUMN, "ts": "timestamp"}
_USER_KEY_COLUMNS = {"bucket": "int", "user_id": "bigint"}
_TRAFFIC_COUNTS = _columns_of_type("bigint", "users_feed", "users_msg", *EVENT_COUNTS)
_ARM_OUTCOME_COLUMNS = {
    "experiment_id": "bigint",
    "exp_group": "int",
    **_columns_of_type("bigint", "likes", "views"),
}

SEEN_USERS = TableSpec(
    "sightings",
    {**_TIME_BUCKET_COLUMNS, "log_name": "string", "user_id": "bigint"},
    ["date"],
)
TRAFFIC = TableSpec(
    "traffic",
    {**_TIME_BUCKET_COLUMNS, **_TRAFFIC_COUNTS},
    ["date"],
    merge=merge_by_sum(*_TRAFFIC_COUNTS),
)
SLOT_SKETCHES = TableSpec(
    "sketches",
    {
        **_TIME_BUCKET_COLUMNS,
        "log_name": "string",
        "n_rows": "bigint",
        "sketch": "binary",
    },
    ["date"],
    merge=merge_counted_sketches,
)
SEEN_PAIRS = TableSpec(
    "pairs",
    {**_EVENT_DATE_COLUMN, **_columns_of_type("bigint", "user_id", "receiver_id")},
    ["event_date"],
)
SEEN_PROFILES = TableSpec(
    "profiles", {**_USER_KEY_COLUMNS, **PROFILE}, sort_by=["bucket"]
)
MESSAGE_COUNTS = TableSpec(
    "message_counts",
    {**_USER_KEY_COLUMNS, **_EVENT_DATE_COLUMN, **_MESSAGE_MEASURES},
    merge=merge_by_sum(*_MESSAGE_MEASURES),
    sort_by=["bucket"],
)
CUBE_TOTALS = TableSpec(
    "totals",
    _CUBE_COLUMNS,
    ["event_date"],
    merge=merge_by_sum("views", "likes", *_MESSAGE_MEASURES),
)
USER_TOTALS = TableSpec(
    "users",
    {**_USER_KEY_COLUMNS, **_ARM_OUTCOME_COLUMNS},
    ["experiment_id"],
    merge=merge_by_sum("likes", "views"),
    sort_by=["bucket"],
)
OUTCOME_COUNTS = TableSpec(
    "outcomes",
    {**_ARM_OUTCOME_COLUMNS, "users": "bigint"},
    ["experiment_id"],
    merge=lambda df: merge_by_sum("users")(df).filter("users != 0"),
)
