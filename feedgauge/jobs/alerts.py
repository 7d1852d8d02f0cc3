"""Anomaly detection job that runs every 15 minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import CHECK_TIME, ON_CALL
from feedgauge.functions.times import slot_label
from feedgauge.operators.monitoring.alerts import get_latest_alerts, evaluate_slots
from feedgauge.operators.monitoring.bands import HISTORY_SLOTS, IQR_FACTOR, iqr_bands
from feedgauge.operators.monitoring.slots import compute_recent_slots, unpivot_slots
from feedgauge.periods import Period, clock_time
from feedgauge.session import materialize, materialize_with_metrics
from feedgauge.sources.inputs import read_logs
from feedgauge.sources.outputs import ALERT_CHARTS, OUTBOX
from feedgauge.sources.warehouse import Output, Warehouse


def anomaly_alert_job(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    clock: datetime = CHECK_TIME,
    mention: str = ON_CALL,
    factor: float = IQR_FACTOR,
    history: int = HISTORY_SLOTS,
) -> DataFrame:
    """Check the six metrics in the latest complete slot, publish alerts and return the results.

    Each alert is keyed by slot and metric, and stored with the time series and IQR band for its
    chart. Retries, and later runs that find no newer slot, therefore publish no duplicates.
    """
    logs = read_logs(spark, data_dir, Period.ending(clock_time(clock).date(), 2))
    series_df = unpivot_slots(materialize(compute_recent_slots(*logs, clock)))
    results_df, observed = materialize_with_metrics(
        get_latest_alerts(
            evaluate_slots(series_df, factor=factor, history=history), mention
        ),
        alerting=F.expr("collect_list(if(is_alert = 1, metric, NULL))"),
        slot=slot_label(F.max("ts")),
    )
    if observed["alerting"]:
        warehouse = Warehouse.at(spark, output)
        is_alerting = F.col("metric").isin(observed["alerting"])
        partition_values = {"kind": F.lit("alert"), "period": F.lit(observed["slot"])}
        charts_df = iqr_bands(
            series_df.filter(is_alerting), factor=factor, history=history
        )
        warehouse.table(ALERT_CHARTS).replace_partitions(
            charts_df.withColumns(partition_values)
        )
        warehouse.table(OUTBOX).replace_partitions(
            results_df.filter(is_alerting).withColumns(partition_values)
        )
    return results_df
