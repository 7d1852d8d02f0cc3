"""Validation of the raw text export: tab-separated fields, no quoting, `\\N` for null."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedgauge.sources.schemas import FEED_FIELDS, MESSAGE_FIELDS

LOG_SCHEMAS = {"feed": FEED_FIELDS, "message": MESSAGE_FIELDS}
FIELDS = (
    "user_id",
    "receiver_id",
    "event_time",
    "action",
    "exp_group",
    "gender",
    "age",
    "os",
)

_FIELD_TYPES = {**FEED_FIELDS, **MESSAGE_FIELDS}
_NULL_MARKER = r"\N"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `status` and, if that is `ok`, its typed `FIELDS`.

    Otherwise the status is the first validation error: `unknown_log`, `bad_shape`, `header`,
    `bad_number` or `bad_time`. Text is never trimmed, and fields not in the log's schema are null.
    """
    extracted = lines.selectExpr(
        "*", "split(raw_line, '\\t', -1) AS fields"
    ).selectExpr("*", *(f"{_extract_field(name)} AS {name}_text" for name in FIELDS))
    typed = extracted.selectExpr(
        "*", *(f"{_cast_field(name)} AS {name}" for name in FIELDS)
    )
    expected_field_count = _case_by_log(
        {log: str(len(schema)) for log, schema in LOG_SCHEMAS.items()}
    )
    has_invalid_number = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)"
        for name in FIELDS
        if _FIELD_TYPES[name] in ("int", "bigint")
    )
    status_expr = f"""
        CASE WHEN {expected_field_count} IS NULL THEN 'unknown_log'
             WHEN raw_line IS NULL OR size(fields) != {expected_field_count} THEN 'bad_shape'
             WHEN fields[0] = 'user_id' THEN 'header'
             WHEN {has_invalid_number} THEN 'bad_number'
             WHEN event_time IS NULL THEN 'bad_time'
             ELSE 'ok' END AS status"""
    return typed.selectExpr("*", status_expr).selectExpr(
        *lines.columns,
        "status",
        *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in FIELDS),
    )


def _case_by_log(expressions: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN '{log}' THEN {expression}" for log, expression in expressions.items()
    )
    return f"(CASE log_name {cases} END)"


def _extract_field(name: str) -> str:
    exprs_by_log = {
        log: f"get(fields, {list(schema).index(name)})"
        for log, schema in LOG_SCHEMAS.items()
        if name in schema
    }
    return f"nullif({_case_by_log(exprs_by_log)}, r'{_NULL_MARKER}')"


def _cast_field(name: str) -> str:
    """Return SQL that casts a field to its type, yielding null if the text is invalid.

    The regex checks are needed because Spark's casts are lenient.
    """
    text_col = f"{name}_text"
    data_type = _FIELD_TYPES[name]
    if data_type == "string":
        return text_col
    if data_type == "timestamp":
        utc_timestamp = f"try_cast({text_col} || 'Z' AS timestamp)"
        return f"if({text_col} RLIKE r'{_TIMESTAMP_PATTERN}' AND {text_col} >= '1970', {utc_timestamp}, NULL)"
    return f"if({text_col} RLIKE r'{_INTEGER_PATTERN}', try_cast({text_col} AS {data_type}), NULL)"
