"""Tests for zero-filling missing days in sparse usage data: shuffle partitioning and edge cases."""

import re
from datetime import date, timedelta

from runrate.operators.usage import zero_fill_usage
from runrate.plans.usage import usage_zero_fill
from tests.support import make_df, plan_of, collect_sorted_rows, write_tables


def day(offset):
    return (date(1969, 11, 20) + timedelta(days=offset)).isoformat()


def test_zero_fill_shuffles_usage_once_on_composite_key(spark, awkward_dir):
    keys = re.findall(
        r"hashpartitioning\((.*)", plan_of(usage_zero_fill(spark, awkward_dir))
    )
    # The first shuffle deduplicates the account dimension.
    assert ["first" in key for key in keys] == [False, True]


def test_zero_fill_parallelism_scales_with_account_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "runrate.operators.usage.ACCOUNT_DAYS_PER_TASK", 10, raising=False
    )
    tasks = spark.sparkContext.defaultParallelism + 10
    data_dir = write_tables(
        tmp_path,
        dim_account=[(f"A{i}", "mid", "eu", None) for i in range(tasks)],
        calendar_day=[(day(offset),) for offset in range(10)],
    )
    assert f", {tasks}), REPARTITION_BY_NUM" in plan_of(
        usage_zero_fill(spark, data_dir)
    )


def test_zero_fill_handles_dirty_rows_long_inactivity_and_calendar_gaps(spark):
    # Synthetic rows with nulls, duplicates and empty strings, near 1970 where epoch days flip sign.
    calendar_offsets = [
        offset for offset in range(150) if offset not in (42, *range(80, 115))
    ]
    accounts = [
        ("A", None, None, day(10)),
        ("A", None, None, day(50)),
        ("A", None, None, None),
        ("", None, None, None),
        (None, None, None, day(140)),
        ("future", None, None, day(150)),
    ]
    excluded = [
        ("A", day(9)),
        ("A", day(42)),
        ("A", day(150)),
        ("A", None),
        ("unlisted", day(20)),
    ]
    usage = [
        *[("A", "team", day(10), 2, -1, None)] * 2,
        ("A", "pro", day(10), 1, None, True),
        ("A", None, day(70), None, None, None),
        (None, "team", day(149), 4, 4, False),
        *(
            (account, "team", usage_date, 9, 9, True)
            for account, usage_date in excluded
        ),
    ]
    expected_usage = {
        ("A", 10): (5, -2, True, True),
        ("A", 70): (0, 0, False, True),
        (None, 149): (4, 4, False, True),
    }
    tables = make_df(spark, "usage_daily", usage), make_df(
        spark, "dim_account", accounts
    )
    calendar = make_df(
        spark, "calendar_day", [(day(offset),) for offset in calendar_offsets]
    )

    assert collect_sorted_rows(zero_fill_usage(*tables, calendar)) == [
        (
            account,
            day(offset),
            *expected_usage.get((account, offset), (0, 0, False, False)),
        )
        for account, start_offset in (("", 0), ("A", 10), (None, 140))
        for offset in calendar_offsets
        if offset >= start_offset
    ]
    assert zero_fill_usage(*tables, make_df(spark, "calendar_day", [])).isEmpty()
