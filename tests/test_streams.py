"""Tests that streams match batch results for any micro-batching and recover from failed writes."""

import itertools
import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from runrate.catalog import JOBS
from runrate.plans import streams
from runrate.sources.inputs import Inputs
from runrate.sources.warehouse import Warehouse
from runrate.streaming.events import EventIngest
from runrate.streaming.usage import MonthlyUsage
from tests import awkward_data
from tests.support import (
    LARGE_DATA_CONFIG,
    make_arrow_table,
    assert_matches_sql,
    configured,
    event,
    make_df,
    get_physical_operators,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
    stopped_at,
    subscription,
)


class StreamHarness:
    """Writes input files to per-table source directories and streams them into a warehouse."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.extract = base_dir / "extract"
        self.warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        self._numbers = itertools.count()

    def deliver(self, table, rows):
        path = self.extract / f"{table}.parquet" / f"{next(self._numbers)}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file, then rename, so a running stream never reads a partial file.
        temp_file = self.extract / "draft"
        pq.write_table(make_arrow_table(table, rows), temp_file)
        return temp_file.rename(path)

    def run(self, job, **params):
        params.update(output_dir=self.warehouse.location, files_per_batch=1)
        return job(self.spark, str(self.extract), **params)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "source", "stops"),
    [
        (
            streams.stream_events_ingest,
            "product_events",
            ["accepted_events", "event_arrivals"],
        ),
        (
            streams.stream_usage_monthly,
            "usage_daily",
            ["usage_monthly", "usage_monthly_log"],
        ),
        (streams.stream_activation_7d, "product_events", ["account_activation"]),
        (streams.stream_pql_alerts, "product_events", ["lead_alerts"]),
        (streams.stream_live_mrr, "subscription_changes", ["live_mrr", "live_mrr_log"]),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    feed, awkward_dir, job, source, stops
):
    tables = awkward_data.tables(seed=1)
    feed.deliver("subscriptions", tables["subscriptions"])
    num_files = len(stops) + 2
    first, *middle, last = (
        tables[source][offset::num_files] for offset in range(num_files)
    )

    feed.deliver(source, first)
    for table, rows in zip(stops, middle):
        feed.run(job)
        feed.deliver(source, rows)
        with stopped_at(table):
            feed.run(job)
    feed.deliver(source, last)
    assert_matches_sql(feed.run(job), awkward_dir, job.__name__)
    assert_matches_sql(feed.run(job), awkward_dir, job.__name__)


@pytest.mark.parametrize(
    "job", [streams.stream_events_ingest, streams.stream_activation_7d]
)
def test_stream_starts_with_empty_source(feed, job):
    (feed.extract / "product_events.parquet").mkdir(parents=True)
    assert feed.run(job).isEmpty()
    feed.deliver("product_events", [event("2024-01-01", "signup")])
    assert feed.run(job).count() == 1


def test_running_stream_picks_up_new_files(spark, feed):
    row = ("A", "team", "2024-01-05", 7, 1, True)
    feed.deliver("usage_daily", [row])
    job = MonthlyUsage(feed.warehouse)
    usage = Inputs(spark, str(feed.extract)).stream("usage_daily", files_per_batch=1)
    query = job.start(usage, every="100 milliseconds")
    try:
        query.processAllAvailable()
        feed.deliver("usage_daily", [row, ("A", "team", "2024-01-02", 3, None, None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        ("A", "2024-01-01", 10, 1, 2, 1, "2024-01-05")
    ]


def test_stream_rejects_existing_tables_without_checkpoint(spark, feed):
    rows = [event("2024-01-01", "signup")]
    EventIngest(feed.warehouse).apply_batch(
        make_df(spark, "product_events", rows), batch_id=5
    )
    feed.deliver("product_events", rows)
    with pytest.raises(RuntimeError, match="checkpoint"):
        feed.run(streams.stream_events_ingest)


def test_stream_reads_file_with_old_modification_time(feed):
    feed.deliver("product_events", [event("2024-01-02", "signup")])
    feed.run(streams.stream_events_ingest)
    os.utime(
        feed.deliver("product_events", [event("2024-01-01", "signup")]), (10**9, 10**9)
    )
    assert collect_sorted_rows(
        feed.run(streams.stream_events_ingest), "rows_stored"
    ) == [(1,), (1,)]


def test_ingest_deduplicates_events_and_records_rejection_reasons(feed):
    feed.deliver(
        "product_events",
        [event("2024-01-01", " SignUp "), event("2024-01-01", "hello")],
    )
    feed.run(streams.stream_events_ingest)
    late = [
        event("2024-01-01", "signup"),
        event("2024-01-01", "signup", account=None, user=None),
    ]
    feed.deliver("product_events", late)
    counts = feed.run(streams.stream_events_ingest)

    assert collect_sorted_rows(counts) == [("2024-01-01", 4, 2, 1, 1)]
    accepted_df = feed.warehouse.table("accepted_events").read(["2024-01-01"])
    assert collect_sorted_rows(accepted_df, "event_name") == [("signup",)]
    assert collect_sorted_rows(
        feed.warehouse.read("rejected_events"), "event_name", "reason"
    ) == [
        ("hello", "unlisted event_name"),
        ("signup", "missing account_id, user_id"),
    ]


def test_ingest_parallelism_scales_with_batch_and_history_size(
    spark, feed, monkeypatch
):
    monkeypatch.setattr("runrate.streaming.events.ROWS_PER_TASK", 100, raising=False)
    tasks = spark.sparkContext.defaultParallelism + 10
    rows = [event("2024-01-01", "job_run", user=f"U{n}") for n in range(100 * tasks)]

    def ingest(events):
        feed.deliver("product_events", events)
        with configured(spark, LARGE_DATA_CONFIG), recorded_writes() as written_dfs:
            counts = feed.run(streams.stream_events_ingest)
        (accepted_df,) = (
            df for df in written_dfs if {"user_id", "event_date"} <= set(df.columns)
        )
        operators = get_physical_operators(accepted_df)
        assert operators.index("Exchange") < operators.index("HashAggregate")
        partition_counts = re.findall(
            r"hashpartitioning\(event_timestamp.*, (\d+)\)", plan_of(accepted_df)
        )
        return set(map(int, partition_counts)), collect_sorted_rows(
            counts, "rows_stored", "repeats_dropped"
        )

    assert ingest(rows) == ({tasks}, [(len(rows), 0)])
    assert ingest([rows[0], event("2024-01-01", "signup")]) == (
        {tasks + 1},
        [(len(rows) + 1, 1)],
    )


def test_late_signup_retracts_activation_and_can_match_earlier_action(feed):
    def ingest(*events):
        feed.deliver("product_events", events)
        return collect_sorted_rows(feed.run(streams.stream_activation_7d))

    assert (
        ingest(event("2024-01-07 23:00", "job_run"), event("2024-03-02", "job_run"))
        == []
    )
    assert ingest(event("2024-03-01", "signup")) == [
        ("A", "2024-03-01", "2024-03-02", True)
    ]
    assert ingest(event("2024-02-01", "signup")) == [("A", "2024-02-01", None, False)]
    assert ingest(event("2024-01-01", "signup")) == [
        ("A", "2024-01-01", "2024-01-07", True)
    ]


def test_late_signup_retracts_alert_and_later_events_are_dropped(feed):
    def ingest(*events):
        feed.deliver("product_events", events)
        return collect_sorted_rows(feed.run(streams.stream_pql_alerts), "reason")

    signals = ("job_run", "api_call", "job_run", "subscribe_click")
    tied_events = [event("2024-03-02", name) for name in signals]
    assert ingest(event("2024-03-01", "signup"), *tied_events) == [("subscribe_click",)]
    assert ingest(event("2024-01-01", "signup")) == []
    assert ingest(event("2024-06-01", "job_run")) == []
    assert feed.warehouse.read("lead_alerts_log").count() == 6


def test_live_mrr_reflects_cdc_records_and_new_as_of_date(feed):
    team = subscription("A", "2024-01-01", "2025-11-15")
    pro = subscription("A", "2025-10-05", plan="pro", mrr=250)

    def ingest(*changes, **params):
        feed.deliver("subscription_changes", changes)
        return collect_sorted_rows(feed.run(streams.stream_live_mrr, **params))

    feed.deliver("subscriptions", [team, team])
    assert ingest((1, "2025-10-05", "upsert", *pro)) == [
        ("pro", 1, 1, 250),
        ("team", 2, 1, 200),
    ]
    assert ingest((3, "2025-10-07", "delete", *pro)) == [("team", 2, 1, 200)]
    assert ingest((2, "2025-10-06", "upsert", *pro)) == [("team", 2, 1, 200)]
    november_end = date(2025, 11, 30)
    assert ingest((4, "2025-11-01", "upsert", *pro), as_of=november_end) == [
        ("pro", 1, 1, 250)
    ]


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_fails_when_source_is_missing(feed, name):
    feed.deliver("subscriptions", [subscription("A", "2024-01-01")])
    with pytest.raises(FileNotFoundError, match="to stream"):
        feed.run(JOBS[name])


def files_read(written_dfs, table):
    return {
        path for df in written_dfs for path in df.inputFiles() if f"/{table}" in path
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_activation_7d, "account_activation"),
        (streams.stream_pql_alerts, "lead_alerts"),
    ],
)
def test_batch_reads_and_writes_only_its_cohort_partition_despite_long_history(
    feed, job, table
):
    days = [f"{year}-{month:02d}-01" for year in (2023, 2024) for month in range(1, 13)]
    names = ("signup", "job_run", "subscribe_click")
    feed.deliver(
        "product_events", [event(day, name, day) for day in days for name in names]
    )
    files_before = set(feed.run(job).inputFiles())

    ongoing_events = [event("2024-12-02", "job_run", account) for account in days]
    feed.deliver(
        "product_events", [event("2024-12-02", name) for name in names] + ongoing_events
    )
    with recorded_writes() as written_dfs:
        result = feed.run(job)
    assert result.count() == 25
    touched_files = files_read(written_dfs, table) | (
        files_before ^ set(result.inputFiles())
    )
    assert touched_files and all("_month=2024-12-01" in path for path in touched_files)


def test_live_mrr_does_not_store_or_read_ended_subscriptions(feed):
    ended = [
        subscription(f"A{n % 100}", "2023-01-01", "2024-01-01") for n in range(2000)
    ]
    feed.deliver(
        "subscriptions",
        ended + [subscription(f"A{n}", "2024-01-01") for n in range(100)],
    )
    feed.deliver("subscription_changes", [])
    feed.run(streams.stream_live_mrr)
    base_df = feed.warehouse.read("live_mrr_base")

    reactivation = (1, "2025-10-05", "upsert", *subscription("A1", "2023-01-01"))
    feed.deliver("subscription_changes", [reactivation])
    with recorded_writes() as written_dfs:
        assert collect_sorted_rows(feed.run(streams.stream_live_mrr)) == [
            ("team", 101, 100, 10_100)
        ]
    assert base_df.count() == 100
    assert len(files_read(written_dfs, "live_mrr_base")) == 1
    assert set(feed.warehouse.read("live_mrr_base").inputFiles()) == set(
        base_df.inputFiles()
    )
