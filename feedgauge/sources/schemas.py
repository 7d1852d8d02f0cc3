"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

PROFILE: Columns = {"gender": "int", "age": "int", "os": "string"}

FEED_FIELDS: Columns = {
    "user_id": "bigint",
    "event_time": "timestamp",
    "action": "string",
    "exp_group": "int",
    **PROFILE,
}
MESSAGE_FIELDS: Columns = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "event_time": "timestamp",
    **PROFILE,
}

INPUT_TABLES: Mapping[str, Columns] = {
    "feed_actions": {**FEED_FIELDS, "arrived_at": "timestamp"},
    "message_actions": {**MESSAGE_FIELDS, "arrived_at": "timestamp"},
    "profile_changes": {
        "user_id": "bigint",
        "change_id": "bigint",
        "changed_at": "timestamp",
        **PROFILE,
    },
    "export_lines": {"line_id": "bigint", "log_name": "string", "raw_line": "string"},
    "experiments": {
        "experiment_id": "bigint",
        "control_group": "int",
        "treatment_group": "int",
        "start_date": "date",
        "end_date": "date",
    },
    "alert_rules": {
        "rule_id": "bigint",
        "metric": "string",
        "iqr_factor": "double",
        "history_slots": "int",
        "mention": "string",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def validate_columns(
    table: str, actual_schema: StructType, expected_columns: Columns
) -> None:
    """Raise `SchemaError` listing every expected column that is missing or has the wrong type.

    Without this check, Spark would read a missing Parquet column as nulls and reports would show
    zeros.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected_columns.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
