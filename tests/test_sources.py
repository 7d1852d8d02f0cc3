"""Tests for input schema validation, output tables, catalog access and the shared directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from feedgauge.jobs.reports import feed_report_job
from feedgauge.periods import Period
from feedgauge.plans.reports import report_week
from feedgauge.session import materialize, get_shared_dir
from feedgauge.sources.deltas import DeltaLog, MergeOnReadTable, merge_by_sum
from feedgauge.sources.inputs import read_table, stream_table
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.tables import PartitionedTable
from feedgauge.streaming.metrics import stream_daily_kpis
from tests.compare import to_sorted_tuples
from tests.failures import InjectedFailure, list_data_files
from tests.tables import make_event, message

COLUMNS = {"event_date": "date", "name": "string"}
MONDAY = date(2022, 9, 26)
TUESDAY = date(2022, 9, 27)


@pytest.fixture
def rows(tables):
    return lambda *records: tables.frame("event_date date, name string", records)


@pytest.fixture
def table(spark, output):
    return PartitionedTable(spark, output, COLUMNS, ["event_date"])


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_schema_error_lists_missing_and_mistyped_columns(spark, tables, output, read):
    invalid_df = (
        tables.feed([make_event(1, None)]).drop("action").withColumn("age", F.lit("30"))
    )
    invalid_df.write.parquet(f"{output}/feed_actions.parquet")
    with pytest.raises(SchemaError, match="action is missing; age is string, not int"):
        read(spark, output, "feed_actions")


@pytest.mark.parametrize("action", [None, pa.array([1])], ids=["missing", "mistyped"])
def test_schema_mismatch_in_any_file_fails_job_before_writing(
    spark, tables, output, action
):
    data_dir = tables.land(feed_actions=[make_event(1, "2022-10-01")])
    feed_dir = Path(data_dir, "feed_actions.parquet")
    invalid_table = pq.read_table(feed_dir).drop_columns("action")
    invalid_table = (
        invalid_table
        if action is None
        else invalid_table.append_column("action", action)
    )
    pq.write_table(invalid_table, feed_dir / "part-1.parquet")
    with pytest.raises(SchemaError, match="part-1.parquet: action is"):
        feed_report_job(spark, data_dir, output)
    assert not Path(output).exists()


def test_schema_validation_skips_partitions_outside_period(spark, tables, output):
    feed_df = tables.feed([make_event(1, "2022-09-26")])
    feed_dir = f"{output}/feed_actions.parquet"
    feed_df.write.parquet(f"{feed_dir}/event_date={MONDAY}")
    feed_df.drop("os").write.parquet(f"{feed_dir}/event_date={TUESDAY}")
    assert read_table(spark, output, "feed_actions", Period.day(MONDAY)).count() == 1
    with pytest.raises(SchemaError, match="os is missing"):
        read_table(spark, output, "feed_actions")


def test_reads_inputs_from_catalog(spark, tables, output):
    spark.sql("CREATE DATABASE app")
    tables.feed([make_event(1, "2022-09-26")]).write.saveAsTable("app.feed_actions")
    tables.messages([message(1, 2, "2022-09-26")]).write.saveAsTable(
        "app.message_actions"
    )
    expected = [(MONDAY, 1, 0, 1, 0.0, 1, 1)]
    assert to_sorted_tuples(report_week(spark, "catalog:app")) == expected
    assert to_sorted_tuples(stream_daily_kpis(spark, "catalog:app", output)) == expected


def test_stream_accepts_empty_source_directory(spark, tmp_path):
    (tmp_path / "export_lines.parquet").mkdir()
    assert stream_table(spark, str(tmp_path), "export_lines").isStreaming


def test_new_table_is_empty_and_enforces_schema(spark, table, output, rows):
    assert table.read().dtypes == list(COLUMNS.items()) and table.read().count() == 0
    with pytest.raises(SchemaError):
        table.append(rows((MONDAY, "a")).drop("name"))
    with pytest.raises(SchemaError):
        PartitionedTable(
            spark, output, {**COLUMNS, "name": "int"}, ["event_date"]
        ).read()


def test_append_duplicates_rows_and_replace_partitions_is_idempotent(table, rows):
    for _ in range(2):
        table.append(rows((MONDAY, "a")))
        table.replace_partitions(rows((TUESDAY, "b")))
    assert to_sorted_tuples(table.read()) == [
        (MONDAY, "a"),
        (MONDAY, "a"),
        (TUESDAY, "b"),
    ]


def test_uncommitted_files_from_failed_append_are_not_published(table, output, rows):
    # Simulate the output of a task that finished before its job failed without committing.
    orphaned_task_dir = f"{output}/_temporary/0/task_202210010000_0001_m_000000"
    rows((MONDAY, "a")).write.partitionBy("event_date").parquet(orphaned_task_dir)
    table.append(rows((MONDAY, "a")))
    assert to_sorted_tuples(table.read()) == [(MONDAY, "a")]


def test_unchanged_partitions_are_not_rewritten(table, output, rows):
    table.replace_changed_partitions(
        rows((MONDAY, None), (TUESDAY, "a"), (TUESDAY, "b"))
    )
    monday_files = list_data_files(f"{output}/event_date={MONDAY}")
    table.replace_changed_partitions(
        rows((MONDAY, None), (TUESDAY, "a"), (TUESDAY, "c"))
    )
    assert to_sorted_tuples(table.read()) == [
        (MONDAY, None),
        (TUESDAY, "a"),
        (TUESDAY, "c"),
    ]
    assert monday_files == list_data_files(f"{output}/event_date={MONDAY}")


def test_registered_table_is_queryable_with_sql(spark, table, rows):
    for day in (MONDAY, TUESDAY):
        table.append(rows((day, "a")))
        table.register("registered_in_a_test")
    assert (
        spark.sql("SELECT DISTINCT event_date FROM registered_in_a_test").count() == 2
    )


def test_loads_are_idempotent_and_atomic(spark, output, rows):
    table = MergeOnReadTable(DeltaLog(spark, output, COLUMNS, DataFrame.distinct))
    first_df = rows((MONDAY, "a"))
    second_df = rows((MONDAY, "b"))
    assert table.apply("12:00/a", first_df) and not table.apply("12:00/a", second_df)
    initial_files = list_data_files(output)
    with patch(
        "feedgauge.sources.files.Folder.add_text", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        table.apply("b", rows((MONDAY, "lost")))
    assert to_sorted_tuples(table.read(), "name") == [("a",)]
    assert table.apply("b", second_df)
    assert to_sorted_tuples(table.read(), "name") == [("a",), ("b",)]
    assert table.applied_loads() == ["12:00/a", "b"]
    assert initial_files < list_data_files(output)


def test_loads_are_compacted_and_superseded_files_expire(spark, output):
    log = DeltaLog(
        spark, output, {"key": "int", "n": "bigint"}, merge_by_sum("n"), sort_by=["key"]
    )
    for version in range(22):
        log.write(
            version, spark.range(1).selectExpr(f"{version % 2} AS key", "1L AS n")
        )
        if version == 0:
            initial_files = list_data_files(output)
    assert len(list_data_files(output)) == 7 and not initial_files & list_data_files(
        output
    )
    assert len(log.read(22).inputFiles()) == 4
    assert to_sorted_tuples(log.merge(log.read(22))) == [(0, 11), (1, 11)]
    assert to_sorted_tuples(log.merge(log.read(21))) == [(0, 11), (1, 10)]


def test_insert_missing_scans_only_incoming_id_ranges(spark, output):
    table = PartitionedTable(
        spark, output, {"id": "bigint", "status": "string"}, ["status"]
    )
    table.insert_missing(spark.range(10_000).withColumn("status", F.lit("bad")), "id")
    incoming_df = (
        spark.range(10_002)
        .filter("id = 7 OR id > 9997")
        .withColumn("status", F.lit("bad"))
    )
    with patch.object(
        type(incoming_df), "join", autospec=True, side_effect=type(incoming_df).join
    ) as join_spy:
        table.insert_missing(incoming_df, "id")
    scanned_df = join_spy.call_args.args[1]
    assert (
        to_sorted_tuples(scanned_df) == [(7,), (9998,), (9999,)]
        and table.read().count() == 10_002
    )
    assert (
        "GreaterThanOrEqual(id,7)"
        in scanned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    paths_before = set(Path(shared_dir).iterdir())
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(shared_dir).iterdir()) - paths_before and materialized_df.count() == 3
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
