"""Rolling interquartile range (IQR) bands for time series of (`ts`, `value`) rows.

A slot's raw bounds lie `factor` IQRs outside the quartiles of the preceding `history` slots, all
of which must be non-null. The bounds are then smoothed with a moving average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

IQR_FACTOR = 3.0
HISTORY_SLOTS = 5

# Floating-point tolerance: smaller differences raise no alert, and bounds this close to 0 become 0.
TOLERANCE = 1e-9

# A ROWS frame has the same length for every series. To allow a per-series history, row numbers are
# divided by that history and RANGE frames are used instead. The epsilon keeps rounding error from
# affecting rows that fall exactly on a frame boundary.
_FRAME_EPSILON = 1e-8
_HISTORY_FRAME = f"{1 + _FRAME_EPSILON}D PRECEDING AND {_FRAME_EPSILON}D PRECEDING"
_TRAILING_HALF_FRAME = f"{0.5 + _FRAME_EPSILON}D PRECEDING AND CURRENT ROW"
_CENTERED_FRAME = (
    f"{0.5 + _FRAME_EPSILON}D PRECEDING AND {0.5 - _FRAME_EPSILON}D FOLLOWING"
)


def iqr_bands(
    series: DataFrame,
    by: Sequence[str] = ("metric",),
    factor: float | str = IQR_FACTOR,
    history: int | str = HISTORY_SLOTS,
) -> DataFrame:
    """Add `q25`, `q75`, `iqr` and two smoothed bands to every row of each `by` series.

    `low` and `up` are centered moving averages of the raw bounds, suitable for charts. `low_asof`
    and `up_asof` are trailing averages: the point-in-time bounds that applied when the slot was
    the latest. Both bands are equal in the latest row. An average needs at least two raw bounds.

    `factor` and `history` are either numbers or names of columns with per-series settings.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}"

    def over(frame: str) -> str:
        return f"OVER ({partition_clause} ORDER BY place RANGE BETWEEN {frame})"

    def quantile(probability: float) -> str:
        position = f"(({history} - 1) * {probability}D)"
        lower = f"past[floor({position})]"
        upper = f"past[ceil({position})]"
        return f"if(size(past) = {history}, {lower} + {position} % 1 * ({upper} - {lower}), NULL)"

    def moving_average(raw_bound: str, frame: str) -> str:
        mean = f"avg({raw_bound}) {over(frame)}"
        return f"if(count(iqr) {over(frame)} < 2, NULL, if(abs({mean}) <= {TOLERANCE}, 0, {mean}))"

    raw_bounds = {"low": f"q25 - {factor} * iqr", "up": f"q75 + {factor} * iqr"}
    smoothed_bounds = [
        f"{moving_average(raw_bound, frame)} AS {name}{suffix}"
        for suffix, frame in (("", _CENTERED_FRAME), ("_asof", _TRAILING_HALF_FRAME))
        for name, raw_bound in raw_bounds.items()
    ]
    return (
        series.selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY ts) / {history} AS place",
        )
        .selectExpr(
            "*", f"sort_array(collect_list(value) {over(_HISTORY_FRAME)}) AS past"
        )
        .selectExpr(
            "*",
            f"{quantile(0.25)} AS q25",
            f"{quantile(0.75)} AS q75",
            "q75 - q25 AS iqr",
        )
        .selectExpr(*series.columns, "q25", "q75", "iqr", *smoothed_bounds)
    )


def with_alert_flags(bands: DataFrame) -> DataFrame:
    """Compare each slot's value with its trailing band, which replaces `low` and `up`.

    Adds `is_high`, `is_low` and `is_alert`; all are false if the value or bounds are null.
    """
    is_high = f"coalesce(value > up_asof + {TOLERANCE}, false)"
    is_low = f"coalesce(value < low_asof - {TOLERANCE}, false)"
    passthrough_cols = [
        name
        for name in bands.columns
        if name not in ("low", "up", "low_asof", "up_asof")
    ]
    return bands.selectExpr(
        *passthrough_cols,
        "low_asof AS low",
        "up_asof AS up",
        f"{is_high} AS is_high",
        f"{is_low} AS is_low",
        f"{is_high} OR {is_low} AS is_alert",
    )
