"""Tests that physical plans scale and that skewed keys are spread across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from runrate.catalog import JOBS
from runrate.operators.frames import join_skewed
from runrate.operators.intervals import (
    join_events_to_windows,
    sum_overlapping_intervals,
)
from runrate.operators.keys import with_sequence_key
from tests.support import (
    LARGE_DATA_CONFIG,
    configured,
    get_physical_operators,
    plan_of,
    recorded_writes,
)


@pytest.fixture
def hot_rows(spark):
    """Return 90,000 rows for a single day, a third of which share one key."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key",
        "xxhash64(id) AS payload",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 0.1 SECOND AS event_timestamp",
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("mrr_month_end_account", 1, 0),
        ("hash_sample_user_days", 1, 0),
        ("mrr_movements", 1, 2),
        ("arr_bridge", 1, 3),
        ("activation_7d_user", 1, 3),
        ("approx_heavy_accounts", 1, 1),
        ("account_health_scorecard", 7, 2),
    ],
)
def test_scan_and_shuffle_counts_for_main_jobs(
    spark, awkward_dir, name, scans, shuffles
):
    operators = get_physical_operators(JOBS[name](spark, awkward_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)


@pytest.mark.parametrize(
    ("name", "table", "scans", "shuffles"),
    [
        ("revenue_mart_build", "subscriptions", 4, 7),
        ("mrr_assertions_run", "subscriptions", 4, 14),
        ("feature_use_by_plan", "product_events", 1, 9),
        ("user_sessions_build", "product_events", 1, 3),
        ("service_incidents", "usage_daily", 1, 6),
    ],
)
def test_scan_and_shuffle_counts_across_all_steps(
    spark, awkward_dir, name, table, scans, shuffles
):
    with recorded_writes() as steps:
        steps.append(JOBS[name](spark, awkward_dir))
    plans = "".join(map(plan_of, steps))
    assert len(re.findall(rf"Location: .*/{table}\.parquet", plans)) == scans
    assert (
        sum(get_physical_operators(step).count("Exchange") for step in steps)
        <= shuffles
    )


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write 90,000 product and web events for one day, a third from a single user and account."""
    data_dir = tmp_path_factory.mktemp("hot")
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key",
        "if(id < 3000, 0, pmod(xxhash64(id), 4) + 1) AS step",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 0.1 SECOND AS ts",
    )
    event_names = "array('signup', 'project_create', 'paywall_view', 'subscribe_click', 'job_run')"
    df.selectExpr(
        "ts AS event_timestamp",
        "string(key) AS account_id",
        "string(key) AS user_id",
        f"{event_names}[step] AS event_name",
    ).write.parquet(f"{data_dir}/product_events.parquet")
    type_expr = (
        "array('view', 'view', 'click', 'purchase', 'click')[step] AS event_type"
    )
    df.selectExpr("ts", "key AS user_id", type_expr).write.parquet(
        f"{data_dir}/events.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", ["product_funnel", "store_event_funnel"])
def test_funnel_uses_skew_join_for_hot_user(spark, hot_dir, name):
    with configured(spark, LARGE_DATA_CONFIG):
        funnel = JOBS[name](spark, hot_dir)
        assert funnel.toArrow().num_rows == 1
        assert "skew=true" in plan_of(funnel)


@pytest.mark.parametrize(
    ("name", "is_split"), [("stream_activation_7d", False), ("stream_pql_alerts", True)]
)
def test_stream_preaggregates_or_splits_skewed_account(spark, hot_dir, name, is_split):
    with configured(spark, LARGE_DATA_CONFIG), recorded_writes() as written_dfs:
        JOBS[name](spark, hot_dir)
        (log_df,) = (df for df in written_dfs if "event_month" in df.columns)
        row_count = log_df.toArrow().num_rows
        plan = plan_of(log_df).partition("Initial Plan")[0]
    if is_split:
        assert "skew=true" in plan
    else:
        assert row_count <= 3_000 and plan.index("Join") < plan.index("HashAggregate")


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = plan_of(JOBS["mrr_as_of_company"](spark, awkward_dir))
    assert "LessThanOrEqual(start_date,2025-08-30)" in plan
    assert "GreaterThan(cancel_date,2025-08-30)" in plan
    assert "seats_committed" not in plan


def test_recent_reports_prune_month_partitions(spark, awkward_dir, tmp_path):
    JOBS["base_tables_load"](spark, awkward_dir, output_dir=str(tmp_path))
    for name in ("seat_utilisation", "account_health_scorecard"):
        plan = plan_of(JOBS[name](spark, str(tmp_path)))
        assert re.search(r"PartitionFilters: .*event_month#\d+ >= 2025-09-01", plan)


@pytest.mark.parametrize(
    "name", ["top_mrr_movers", "pql_accounts_total", "mrr_restatement"]
)
def test_rank_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, awkward_dir))
    )


def test_lookup_join_splits_skewed_partition(spark, hot_rows):
    with configured(spark, LARGE_DATA_CONFIG):
        joined = join_skewed(hot_rows, hot_rows.groupBy("key").count(), ["key"], "left")
        assert joined.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined)


def test_window_join_splits_skewed_partition(spark, hot_rows):
    windows = hot_rows.groupBy("key").agg(
        F.min("event_timestamp").alias("window_start"),
        F.max("event_timestamp").alias("window_end"),
    )
    with configured(spark, LARGE_DATA_CONFIG):
        joined = join_events_to_windows(hot_rows, windows, "key", block_days=7)
        assert joined.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined)


def test_overlapping_intervals_aggregate_to_one_segment_per_period(spark):
    intervals = spark.range(60_000).selectExpr(
        "0 AS key", "id % 3 AS first", "3 AS last", "1 AS n"
    )
    segments = sum_overlapping_intervals(intervals, ["key"], ["n"], horizon=9).drop(
        "key"
    )
    assert sorted(map(tuple, segments.collect())) == [
        (0, 0, 20_000, 0),
        (1, 1, 40_000, 20_000),
        (2, 3, 60_000, 40_000),
        (4, 9, 0, 60_000),
    ]


def test_sequence_keys_are_gapless_across_partitions_and_not_truncated(spark, hot_rows):
    with configured(spark, LARGE_DATA_CONFIG):
        keyed = with_sequence_key(
            hot_rows.select("key"), "number", ["key"], "K", digits=3
        )
    sorted_pdf = keyed.toPandas().sort_values(
        "number", key=lambda keys: keys.str[1:].astype(int)
    )
    assert list(sorted_pdf.number) == [f"K{number:03d}" for number in range(1, 90_001)]
    assert sorted_pdf.key.is_monotonic_increasing
