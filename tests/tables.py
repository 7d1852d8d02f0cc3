"""Builders for small input tables. All rows are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedgauge.periods import clock_time
from feedgauge.sources.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_event(
    user_id: int | None, time: datetime | str | None, **overrides: object
) -> dict:
    """Build a feed view event with no arrival delay; `overrides` can set any column."""
    event_time = None if time is None else clock_time(time)
    row = {
        "user_id": user_id,
        "event_time": event_time,
        "action": "view",
        "exp_group": 1,
    }
    arrival = {"arrived_at": event_time or clock_time("2022-10-01")}
    return {**row, "gender": 0, "age": 30, "os": "iOS", **arrival, **overrides}


def message(
    sender: int | None,
    receiver: int | None,
    time: datetime | str | None,
    **overrides: object,
) -> dict:
    """Build a message event with no arrival delay."""
    return make_event(sender, time, receiver_id=receiver, **overrides)


class TableFactory:
    """Builds DataFrames or Parquet input files from lists of rows."""

    def __init__(self, spark: SparkSession, data_dir: Path) -> None:
        self._spark = spark
        self._folder = data_dir

    def frame(self, schema: str, rows: Sequence[tuple]) -> DataFrame:
        """Create a DataFrame from tuples and a DDL schema such as `a int, b string`."""
        column_types = dict(column.split() for column in schema.split(","))
        records = [dict(zip(column_types, row)) for row in rows]
        return self._spark.createDataFrame(_to_arrow_table(column_types, records))

    def feed(self, rows: Sequence[dict]) -> DataFrame:
        """Create a DataFrame with the `feed_actions` schema."""
        return self._spark.createDataFrame(
            _to_arrow_table(INPUT_TABLES["feed_actions"], rows)
        )

    def messages(self, rows: Sequence[dict]) -> DataFrame:
        """Create a DataFrame with the `message_actions` schema."""
        return self._spark.createDataFrame(
            _to_arrow_table(INPUT_TABLES["message_actions"], rows)
        )

    def users(self, rows: Sequence[tuple[int, int, int]]) -> DataFrame:
        """Create a per-user DataFrame from (arm, likes, views) tuples; user IDs start at 0."""
        user_rows = [
            (
                int(arm),
                user_id,
                int(likes),
                int(views),
                float(likes / views) if views else None,
            )
            for user_id, (arm, likes, views) in enumerate(rows)
        ]
        schema = "exp_group int, user_id bigint, likes bigint, views bigint, ctr double"
        return self.frame(schema, user_rows)

    def land(self, **tables: Sequence[dict]) -> str:
        """Append one Parquet file to each named input table and return the input directory."""
        for name, rows in tables.items():
            table_dir = self._folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            part_number = len(list(table_dir.iterdir()))
            temp_path = table_dir / ".draft"
            pq.write_table(_to_arrow_table(INPUT_TABLES[name], rows), temp_path)
            temp_path.rename(table_dir / f"part-{part_number}.parquet")
        return str(self._folder)


def _to_arrow_table(column_types: dict[str, str], rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def generate_edge_case_rows(events: int = 4000, seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for all input tables. One hot user has about a third of the events."""
    choice = random.Random(seed).choice
    user_ids = [
        None,
        0,
        -1,
        -(2**63),
        2**63 - 1,
        2**60 + 1,
        2**60 + 2,
        *range(1, 80),
        *[707] * 40,
    ]
    feed, messages, profile_changes = [], [], []
    for i in range(events):
        action = choice(["view"] * 5 + ["like"] * 2 + [None, "LIKE", "like "])
        arm = choice([None, 0, 1, 1, 2, 2, 3, -5])
        row = {
            **_generate_edge_case_event(choice, user_ids),
            "action": action,
            "exp_group": arm,
        }
        feed += [row] * choice([1, 1, 1, 2])
        row = {
            **_generate_edge_case_event(choice, user_ids),
            "receiver_id": choice([*user_ids, 888, 999]),
        }
        messages += [row] * choice([0, 1, 1, 2])
        row = _generate_edge_case_event(choice, user_ids[1:60])
        change = {
            **row,
            "change_id": choice([1, -1]) * i,
            "changed_at": row["arrived_at"],
        }
        profile_changes += [change] * choice([0] * 20 + [1, 2])
    lines = [
        row
        for line_id in range(600)
        for row in [_generate_edge_case_line(choice, line_id)] * choice([1, 2])
    ]
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "profile_changes": profile_changes,
        "export_lines": lines,
        "experiments": _to_dicts_with_ids("experiments", _EXPERIMENTS),
        "alert_rules": _to_dicts_with_ids("alert_rules", _ALERT_RULES),
    }


def _generate_edge_case_event(choice, user_ids: Sequence[int | None]) -> dict:
    day = clock_time("2022-09-12") + timedelta(
        days=choice([2, 3, 8, 9, 10, 15, 16, 19, 19, 20, 20])
    )
    slot_offset = timedelta(
        minutes=15 * choice([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 74, 75, 76, 96])
    )
    time = (
        day
        + slot_offset
        + timedelta(microseconds=choice([0, 0, -1, 1, 420_000_000, 420_000_001]))
    )
    return {
        "user_id": choice(user_ids),
        "event_time": choice([time] * 30 + [None]),
        "arrived_at": time
        + timedelta(minutes=choice([0, 0, 0, 0, -20, 15, 16, 1440, 2160, 2880])),
        "gender": choice([None, 0, 1, 1]),
        "age": choice([None, -1, 20, 30, 999]),
        "os": choice(
            [None, "", "iOS", "iOS ", "ios", 'a/b="c"', "null", "Андроид" * 200]
        ),
    }


def _generate_edge_case_line(choice, line_id: int) -> dict:
    malformed = ["+1", "1.0", " 1", "", "-", "١", "1\n", "1e3", str(2**31), str(2**63)]
    numbers = ["1"] * 25 + [
        "-0",
        "007",
        "\\N",
        str(-(2**31)),
        "0" * 30 + "5",
        *malformed,
    ]
    times = ["2022-09-12 10:07:42"] * 6 + [
        "1970-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "2024-02-29 00:00:00",
        "2022-02-29 00:00:00",
        "2022-09-25 03:00:00",
        "2022-09-12 24:00:00",
        "2022-09-12 10:07:60",
        "2022-9-12 10:07:42",
        "2022-09-12T10:07:42",
        "2022-09-12 10:07:42\n",
        "\\N",
    ]
    texts = ["view", "", "\\N", ' "x\r']
    field_values = {
        "feed": [[*numbers, "user_id"], times, texts, numbers, numbers, numbers, texts],
        "message": [[*numbers, "user_id"], numbers, times, numbers, numbers, texts],
    }
    log_name = choice(list(field_values))
    line = "\t".join(choice(values) for values in field_values[log_name])
    return {
        "line_id": line_id,
        "log_name": choice([log_name] * 15 + ["feed", "message", "Feed"]),
        "raw_line": choice([line] * 20 + [None, "", line + "\t"]),
    }


def _to_dicts_with_ids(table_name: str, rows: Sequence[tuple]) -> list[dict]:
    return [
        dict(zip(INPUT_TABLES[table_name], (row_id, *row)))
        for row_id, row in enumerate(rows)
    ]


_EXPERIMENTS = [
    (1, 2, date(2022, 9, 21), date(2022, 9, 27)),
    (2, 1, date(2022, 9, 22), None),
    (1, 1, date(2022, 9, 1), date.max),
    (-5, 3, date.min, date(2022, 9, 21)),
    (0, 7, date(2022, 9, 14), date(2022, 9, 30)),
    (1, 3, date(2022, 9, 27), date(2022, 9, 21)),
]
_ALERT_RULES = [
    ("views", None, None, None),
    ("views", 0.0, 3, ""),
    ("ctr", 1.5, 8, "@someone"),
    ("users_msg", -1.0, 2, None),
    ("messages_sent", 0.5, 6, None),
    ("likes", 1.0, 1, None),
    ("likes", 1.0, 0, None),
    ("likes", 1.0, 2**31 - 1, None),
    ("likes", float("nan"), 5, None),
    ("likes", float("-inf"), 5, None),
    ("CTR", 1.0, 5, None),
]
