"""Tests for column expressions and date periods."""

import math
from datetime import UTC, date, datetime

import pytest
import xxhash
from pyspark.sql import functions as F

from feedgauge.functions import distributions, times
from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.text import format_fixed, format_percent
from feedgauge.periods import Period, clock_time, yesterday


def evaluate_expression(tables, dtype, values, expression):
    df = tables.frame(f"x {dtype}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def test_p_values_match_known_critical_values(spark):
    p_values = spark.range(1).select(
        distributions.student_p_value(F.lit(2.228138852), F.lit(10)),
        distributions.student_p_value(F.lit(-12.70620474), F.lit(1)),
        distributions.student_p_value(F.lit(1.959963985), F.lit(1e9)),
        distributions.normal_p_value(F.lit(-1.959963985)),
        distributions.chi_square_p_value(F.lit(18.30703805), F.lit(10)),
    )
    assert list(p_values.first()) == pytest.approx([0.05] * 5, rel=1e-6)


def test_student_p_value_handles_null_and_extreme_inputs(tables):
    p_value = distributions.student_p_value(F.col("x"), F.lit(500))
    assert evaluate_expression(tables, "double", [None, 0.0, 1e6], p_value) == [
        None,
        1.0,
        0.0,
    ]


def test_log_gamma(tables):
    points = [1e-4, 0.5, 1.0, 2.0, 7.3, 1e4, 1e12]
    actual = evaluate_expression(tables, "double", points, distributions.log_gamma("x"))
    assert actual == pytest.approx(
        [math.lgamma(x) for x in points], rel=1e-12, abs=1e-12
    )


@pytest.mark.parametrize(("kind", "width"), [("bigint", 8), ("int", 4)])
@pytest.mark.parametrize("buckets", [50, 7])
def test_hash_bucket_matches_reference_xxh64(tables, kind, width, buckets):
    ids = [*range(-50, 200), 2 ** (8 * width - 1) - 1, -(2 ** (8 * width - 1))]
    hashes = [
        xxhash.xxh64_intdigest(i.to_bytes(width, "little", signed=True)) for i in ids
    ]
    assert evaluate_expression(tables, kind, ids, hash_bucket("x", buckets)) == [
        h % buckets for h in hashes
    ]


def test_number_formatting_rounds_half_to_even_and_preserves_sign(tables):
    integers = evaluate_expression(
        tables, "double", [2.5, 3.5, -2.5, 1234567.0, None], format_fixed(F.col("x"))
    )
    assert integers == ["2", "4", "-2", "1234567", "n/a"]
    percents = evaluate_expression(
        tables, "double", [-0.031, 0.00125, -0.00001, 0.0], format_percent(F.col("x"))
    )
    assert percents == ["-3.10%", "0.12%", "-0.00%", "0.00%"]


def test_date_and_slot_labels_use_utc(tables):
    timestamps = ["2022-10-01 23:59:59.999999", "2022-10-02 00:00", "1969-12-31 23:50"]
    label = times.slot_label(times.slot_start("x"))
    assert evaluate_expression(
        tables, "timestamp", map(clock_time, timestamps), label
    ) == [
        "2022-10-01 23:45",
        "2022-10-02 00:00",
        "1969-12-31 23:45",
    ]
    assert evaluate_expression(
        tables, "date", [date(2022, 10, 1)], times.weekday_label("x")
    ) == ["Sat 01/10"]


def test_period_parsing_and_date_ranges():
    week = Period.parse("2022-09-21..2022-09-27")
    assert week == Period.ending(date(2022, 9, 27), 7)
    assert str(week.before(7)) == "2022-09-14..2022-09-20"
    assert Period.parse("2022-10-01").dates() == [date(2022, 10, 1)]
    assert Period(week.last, week.first).dates() == []


def test_clock_times_are_normalized_to_utc():
    assert clock_time("2022-10-02T01:00+03:00") == datetime(2022, 10, 1, 22, tzinfo=UTC)
    assert yesterday(datetime(2022, 10, 2)) == date(2022, 10, 1)
    with pytest.raises(ValueError):
        clock_time("2022-10-32 12:00")
