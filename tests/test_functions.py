"""Tests that compare column functions with plain Python reference results."""

import hashlib
import math
from datetime import date, timedelta
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from runrate.functions import dates, daysets, money
from runrate.functions.hashing import hash_bucket
from runrate.functions.labels import LabelBins

spark_hypothesis_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)
large_integers = st.integers(-(10**12), 10**12)


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_cents_rounds_half_away_from_zero_despite_float_error(spark):
    amounts = [1.005, -1.005, 0.1 + 0.2, 95.78999999999999, 0.004, 2.675, None]
    rows = [(amount,) for amount in amounts]
    expected = [101, -101, 30, 9579, 0, 268, None]
    assert evaluate(spark, "x double", rows, money.cents("x")) == expected


def test_total_price_uses_decimal_arithmetic(spark):
    rows = [
        (12, 50.0),
        (6_500, 0.02),
        (11, 0.015),
        (2**40, 0.03),
        (None, 1.0),
        (1, None),
    ]
    expected = [60_000, 13_000, 17, 3 * 2**40, None, None]
    assert (
        evaluate(spark, "n long, p double", rows, money.total_price_cents("n", "p"))
        == expected
    )


@spark_hypothesis_settings
@given(st.lists(st.tuples(large_integers, large_integers), min_size=1, max_size=50))
@example([(1, 8), (-1, 8), (1, -8), (-1, -8), (29, 200), (201, 200), (5, 0), (0, -3)])
def test_rounded_ratio_is_exact(spark, pairs):
    def compute_expected(numerator, denominator):
        if denominator == 0:
            return None
        ratio = Fraction(numerator, denominator)
        return math.copysign(math.floor(abs(ratio) * 100 + Fraction(1, 2)), ratio) / 100

    actual = evaluate(spark, "a long, b long", pairs, money.rounded_ratio("a", "b", 2))
    assert actual == [compute_expected(*pair) for pair in pairs]


def test_month_numbers_round_trip_around_the_epoch_and_leap_days(spark):
    days = [date(1969, 12, 31), date(1970, 1, 1), date(2024, 2, 10), date(2100, 2, 28)]
    month = dates.month_number("day")
    bounds = struct(month, dates.month_start(month), dates.month_end(month))
    for day, (month_number, start, end) in zip(
        days, evaluate(spark, "day date", zip(days), bounds)
    ):
        assert month_number == dates.to_month_number(day)
        assert start == day.replace(day=1)
        assert end == dates.last_day_of_month(month_number)
        assert (end.month, (end + timedelta(1)).day) == (day.month, 1)


def test_month_counts_as_completed_on_its_last_day():
    assert dates.last_completed_month(date(2024, 2, 28)) == dates.to_month_number(
        date(2024, 1, 1)
    )
    assert dates.last_completed_month(date(2024, 2, 29)) == dates.to_month_number(
        date(2024, 2, 1)
    )


def test_daysets_match_day_ranges_across_block_boundaries(spark):
    boundaries = [-65, -64, -1, 0, 1, 62, 63, 64, 130]
    ranges = [
        (first, last) for first in boundaries for last in boundaries if first <= last
    ]
    block_days = dates.explode_range(
        daysets.block_start_day("block"), daysets.last_day("block")
    )
    members = (
        spark.createDataFrame(ranges, "first int, last int")
        .withColumn(
            "block", dates.explode_range(daysets.block("first"), daysets.block("last"))
        )
        .withColumn("day", block_days)
        .filter(daysets.contains(daysets.between("first", "last", "block"), col("day")))
    )
    expected = [
        (first, last, day) for first, last in ranges for day in range(first, last + 1)
    ]
    assert sorted(map(tuple, members.drop("block").collect())) == expected


def test_days_until_next_returns_distance_to_next_day_in_set(spark):
    distances = (daysets.days_until_next("days", lit(day)) for day in (64, 65, 70, 127))
    days = spark.createDataFrame(zip([64, 65, 65, None, 70, 127]), "day int")
    dayset_df = days.agg(daysets.collect(col("day")).alias("days"))
    assert tuple(dayset_df.select(*distances).first()) == (1, 5, 57, None)


def test_hash_buckets_can_be_reproduced_outside_spark(spark):
    keys = ["A1", "", "größe"]
    expected = [
        int(hashlib.md5(f"{key}:salt".encode()).hexdigest()[:8], 16) % 97
        for key in keys
    ]
    bucket = hash_bucket(["key", lit("salt")], 97)
    assert evaluate(spark, "key string", zip([*keys, None]), bucket) == [
        *expected,
        None,
    ]


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    label = LabelBins(("low", "mid", "high"), (15, 35)).label("x")
    values = zip([14, 15, 34, 35, None])
    assert evaluate(spark, "x int", values, label) == [
        "low",
        "mid",
        "mid",
        "high",
        None,
    ]


@pytest.mark.parametrize("cuts", [(35, 15), (15,)])
def test_label_bins_rejects_invalid_cut_points(cuts):
    with pytest.raises(ValueError):
        LabelBins(("low", "mid", "high"), cuts)
