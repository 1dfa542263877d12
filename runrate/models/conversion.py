"""A lead score: the chance that an account still unpaid after two weeks pays within 90 days."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, lower

from runrate.functions import daysets
from runrate.functions.columns import fill_null
from runrate.functions.dates import to_utc_date, add_days, start_of_day
from runrate.models.logistic import fit_probability, log_scale
from runrate.operators.intervals import join_events_to_windows
from runrate.operators.ledger import paid_dates
from runrate.sources.scratch import stage
from runrate.vocabulary import EVENT_NAMES

OBSERVED_DAYS = 14
OUTCOME_DAYS = 90


def conversion_scores(
    accounts: DataFrame,
    events: DataFrame,
    subscriptions: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """``conversion_probability`` of the accounts first seen ``first_day`` through ``last_day``.

    The model learns from accounts whose 90 days ended before ``first_day``, and sees only each
    account's first two weeks of events. ``converted`` is what happened, for judging the model.
    """
    seen = col("first_seen_date")
    paid = col("paid_date")
    outcome_known = date_add(seen, OUTCOME_DAYS) < first_day
    to_score = seen.between(first_day, last_day)
    # Staged, so that the events need no shuffle when the candidates are measured to be few.
    candidates = stage(
        accounts.groupBy("account_id")
        .agg(F.min(seen).alias("first_seen_date"))
        .filter(outcome_known | to_score)
        .join(paid_dates(subscriptions), "account_id", "left")
        .filter(fill_null(paid >= date_add(seen, OBSERVED_DAYS), True))
        .withColumn("converted", fill_null(paid < date_add(seen, OUTCOME_DAYS), False))
    )
    observable = events.filter(
        to_utc_date("event_timestamp") < last_day + timedelta(OBSERVED_DAYS)
    )
    examples = stage(
        candidates.join(
            _count_early_events(observable, candidates), "account_id", "left"
        )
    )

    # Accounts that predate the event log would only teach that silence is harmless.
    history = examples.filter(outcome_known)
    log_begins = history.select(F.min("first_event_date")).scalar()
    training = history.filter(fill_null(seen >= log_begins, True))
    probability = fit_probability(training, _features(), col("converted"))
    return examples.filter(to_score).select(
        "account_id",
        "first_seen_date",
        "converted",
        probability.alias("conversion_probability"),
    )


def _features() -> dict[str, Column]:
    counts = ("events", "second_week_events", "active_days", *EVENT_NAMES)
    return {name: log_scale(name) for name in counts}


def _count_early_events(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Counts of each candidate's events in the two weeks from its first-seen date."""
    start = start_of_day("first_seen_date")
    instant = col("event_timestamp")
    windows = candidates.select(
        "account_id",
        start.alias("window_start"),
        add_days(start, OBSERVED_DAYS).alias("window_end"),
    )
    return (
        join_events_to_windows(events, windows, "account_id", OBSERVED_DAYS)
        .filter(instant < col("window_end"))
        .withColumn("name", lower("event_name"))
        .groupBy("account_id")
        .agg(
            F.min(to_utc_date(instant)).alias("first_event_date"),
            count("*").alias("events"),
            count_if(instant >= add_days("window_start", 7)).alias(
                "second_week_events"
            ),
            daysets.count_distinct_dates(to_utc_date(instant)).alias("active_days"),
            *(count_if(col("name") == name).alias(name) for name in EVENT_NAMES),
        )
    )
