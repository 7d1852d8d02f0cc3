"""Streaming anomaly alerts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import ON_CALL
from feedgauge.functions.times import is_in_dates, utc_date
from feedgauge.operators.monitoring.alerts import format_alert_text, evaluate_slots
from feedgauge.operators.monitoring.bands import HISTORY_SLOTS, IQR_FACTOR
from feedgauge.operators.monitoring.slots import unpivot_slots
from feedgauge.sources.outputs import ALERT_OUTBOX, SLOTS
from feedgauge.sources.warehouse import Output, Warehouse
from feedgauge.streaming.metrics import build_slot_events, update_slots
from feedgauge.streaming.runner import AVAILABLE_NOW, Pace, materialize_and_overwrite
from feedgauge.streaming.state import BatchState


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    trigger: Pace = AVAILABLE_NOW,
    mention: str = ON_CALL,
    iqr_factor: float = IQR_FACTOR,
    history_slots: int = HISTORY_SLOTS,
) -> DataFrame:
    """Evaluate each slot once a newer one exists, and return the active alerts.

    The alert outbox has one row per slot and metric that has ever alerted. Late-arriving data
    updates the row's values or changes its `status` from `raised` to `withdrawn`. This stream also
    maintains the slot table, so run it instead of `stream_slot_metrics` for a given warehouse.
    """
    warehouse = Warehouse.at(spark, output)
    stream_name = "alerts"
    slots = warehouse.table(SLOTS)
    outbox = warehouse.table(ALERT_OUTBOX)
    # A slot affects the bands of this many later slots, and its arrival triggers evaluation of the
    # previous slot. Every stored date has at least one slot, so this many dates on either side are
    # always enough.
    lookback = history_slots + history_slots // 2

    def process_batch(events: DataFrame, batch_id: int) -> None:
        updated_dates = update_slots(
            events, BatchState(warehouse, stream_name, batch_id)
        )
        stored_dates = [date.fromisoformat(day) for day in slots.partitions()]
        affected_dates = _expand_with_neighbors(
            stored_dates, updated_dates, before=1, after=lookback
        )
        input_dates = _expand_with_neighbors(
            stored_dates, affected_dates, before=lookback, after=1
        )
        series = unpivot_slots(
            slots.read().filter(is_in_dates(F.col("date"), input_dates))
        )
        evaluated_slots = evaluate_slots(
            series, factor=iqr_factor, history=history_slots
        )
        alert_columns = {
            "text": format_alert_text(mention),
            "status": F.lit("raised"),
            "date": utc_date("ts"),
        }
        alerts = evaluated_slots.filter("is_alert AND NOT is_newest").withColumns(
            alert_columns
        )
        raised_alerts, existing_alerts = (
            df.select(*outbox.columns).filter(
                is_in_dates(F.col("date"), affected_dates)
            )
            for df in (alerts, outbox.read())
        )
        stale_alerts = existing_alerts.join(
            raised_alerts, ["metric", "ts"], "left_anti"
        )
        withdrawn_alerts = stale_alerts.withColumn("status", F.lit("withdrawn"))
        materialize_and_overwrite(outbox, raised_alerts.unionByName(withdrawn_alerts))

    trigger.run(
        build_slot_events(*trigger.read_logs(spark, data_dir)),
        process_batch,
        warehouse.checkpoint(stream_name),
    )
    return (
        outbox.read()
        .filter("status = 'raised'")
        .select("metric", "ts", "value", "low", "up")
    )


def _expand_with_neighbors(
    dates: Sequence[date], selected_dates: Collection[date], before: int, after: int
) -> set[date]:
    """Return each selected entry of sorted `dates` with `before` and `after` adjacent entries."""
    indices = (i for i, day in enumerate(dates) if day in selected_dates)
    return {day for i in indices for day in dates[max(0, i - before) : i + after + 1]}
