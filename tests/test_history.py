"""Opening times from stored sketches and lifecycle periods, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import lifecycle, open_times, subscribers
from inboxlens.operators.fact import engagement_fact
from inboxlens.operators.history import lifetime_history
from inboxlens.plans import jobs
from inboxlens.sources.extracts import EmailExtracts
from inboxlens.sources.store import checkpoint_dir

EVENT = "subscriberid long, sendid long, eventdate string"
D = dt.date


def test_hours_to_the_first_open_in_time(spark):
    sends = [(1, 5, "2022-06-01 10:00:00"), (1, 5, "2022-06-01 10:00:00"), (1, 5, "2022-06-02 10:00:00"),
             (2, 5, "2022-06-01 10:00:00"), (3, 5, "2022-06-01 10:00:00"), (4, 5, "2022-06-01 10:00:00"),
             (None, 5, "2022-06-01 10:00:00"), (1, 6, "2022-06-25 00:00:01"), (1, 7, "no time")]
    opens = [(1, 5, "2022-06-01 09:00:00"), (1, 5, "2022-06-02 10:00:00"), (1, 5, "2022-06-03 10:00:00"),
             (2, 5, "2022-06-08 10:00:00"), (3, 5, "2022-06-08 10:00:01"), (4, 6, "2022-06-01 11:00:00"),
             (None, 5, "2022-06-01 11:00:00"), (1, 6, "2022-06-25 01:00:01"), (1, 7, "2022-06-01 11:00:00")]
    make = lambda rows: spark.createDataFrame(rows, EVENT)
    got = open_times.first_open_hours(make(sends), make(opens), "2022-07-02")
    # The second mail of person 1 is opened at once; the mail of June 25 still has a second to go.
    assert sorted(map(tuple, got.collect())) == [(D(2022, 6, 1), 24.0), (D(2022, 6, 1), 168.0), (D(2022, 6, 2), 0.0)]


def test_quantiles_of_any_range_come_close_to_exact_ranks(spark):
    draw = random.Random(3)
    rows = [(D(2022, 1, 1) + dt.timedelta(days=draw.randrange(120)), float(int(draw.expovariate(0.05)))) for _ in range(60_000)]
    rows += [(D(2022, 6, 1), 2.5)]
    sketches = open_times.open_time_sketches(spark.createDataFrame(rows, "send_date date, hours double"))
    ranges = open_times.months_and_whole("2022-01-01", "2022-03-31") + [(D(2022, 1, 20), D(2022, 2, 3)), (D(2022, 6, 1), D(2022, 6, 1)), (D(2023, 1, 1), D(2023, 2, 1))]
    got = open_times.open_time_quantiles(sketches, ranges).orderBy("range_start", "range_end", "p").collect()
    assert len(got) == 9 * (len(ranges) - 1)
    for r in got:
        values = [h for d, h in rows if r["range_start"] <= d <= r["range_end"]]
        below, upto = sum(v < r["hours"] for v in values), sum(v <= r["hours"] for v in values)
        assert r["hours"] in values
        assert below + 1 - 0.01 * len(values) - 1 <= r["p"] * len(values) <= upto + 0.01 * len(values) + 1
    for a, b in zip(got, got[1:]):
        assert b["range_start"] != a["range_start"] or b["range_end"] != a["range_end"] or a["hours"] <= b["hours"]


def test_months_are_cut_at_both_ends():
    assert open_times.months_and_whole("2022-01-30", "2022-03-02") == [
        (D(2022, 1, 30), D(2022, 1, 31)), (D(2022, 2, 1), D(2022, 2, 28)), (D(2022, 3, 1), D(2022, 3, 2)), (D(2022, 1, 30), D(2022, 3, 2))]
    assert lifecycle.month_ends("2022-01-31", "2022-03-30") == [D(2022, 1, 31), D(2022, 2, 28)]


@pytest.mark.parametrize("key", ["a", None])
def test_periods_end_with_the_label_or_a_missing_month(spark, key):
    ends = lifecycle.month_ends("2022-10-01", "2023-05-31")
    labels = ["Engaged", "Engaged", "Inactive", "Engaged", None, "Engaged", "Engaged", "Engaged"]
    rows = [(key, label, end) for label, end in zip(labels, ends) if label] + [("A", "Engaged", ends[2])]
    got = lifecycle.lifecycle_periods(spark.createDataFrame(rows, "subscriberkey string, lifecycle string, month_end date"))
    assert sorted((r["lifecycle"], r["valid_from"], r["valid_to"], r["months"]) for r in got.collect() if r["subscriberkey"] == key) == [
        ("Engaged", ends[0], ends[1], 2), ("Engaged", ends[3], ends[3], 1), ("Engaged", ends[5], ends[7], 3), ("Inactive", ends[2], ends[2], 1)]


def made_up_extracts(spark):
    """Sends with two jobs, opens under two keys, late events, unsubscribes and unreadable times."""
    draw = random.Random(5)
    day = lambda a, b: f"2022-{draw.randint(a, b):02d}-{draw.choice([1, 15, 28]):02d} {draw.choice(['00:00:00', '10:00:00'])}"
    sends = [(draw.choice([f"k{i % 20}", f"k{i % 20}", None, "k3"]), i % 20, draw.randrange(6), day(1, 6) if i % 15 else "no time") for i in range(300)]
    events = lambda n, late: [(draw.choice([f"k{s[1]}", "other", None]), s[1], s[2], day(1, late)) for s in draw.sample(sends, n)]
    make = lambda rows: spark.createDataFrame(rows, f"subscriberkey string, {EVENT}")
    bounces = make(events(60, 8)).withColumn("bouncecategory", F.when(F.col("subscriberid") % 2 == 0, "hard"))
    jobs = spark.createDataFrame([(n % 5, "mail", f"subject {n}") for n in range(7)], "sendid long, emailname string, subject string")
    return EmailExtracts(sends=make(sends), opens=make(events(200, 8)), clicks=make(events(60, 8)), bounces=bounces,
                         unsubscribes=make(events(12, 8)), send_jobs=jobs)


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "skew_check_rows": 0}])
def test_measures_of_each_month_end_are_those_of_that_day(spark, limits):
    ex, ends = made_up_extracts(spark), lifecycle.month_ends("2022-02-01", "2022-08-31")
    columns = ["subscriberkey", "ttl_delivered", "days_on_file", "days_since_last_sent", "days_since_last_open"]
    got = lifetime_history(ex, ends, **limits).cache()
    for end in ends:
        fact = engagement_fact(ex, end).cache()
        want = subscribers.lifetime_engagement(subscribers.subscriber_activity(fact, end, windows=())).select(*columns)
        rows = sorted(map(tuple, want.collect()), key=str)
        assert len(rows) > 10 and sorted(map(tuple, got.where(F.col("month_end") == end).select(*columns).collect()), key=str) == rows


def test_more_month_ends_store_no_more_copies(spark, sf0001, scratch_dir):
    def copies(end):
        folder = Path(checkpoint_dir(spark).removeprefix("file:"))
        before = set(folder.iterdir()) if folder.exists() else set()
        jobs.run_lifecycle_history(spark, sf0001, "2022-02-01", end, root=scratch_dir)
        return len(set(folder.iterdir()) - before)

    assert copies("2022-05-31") == copies("2022-02-28")
