"""Sessions, collisions, survival and subtotals on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from inboxlens.operators import audience, sales

EVENT = "subscriberid long, sendid long, eventdate string"


def sessions(spark, opens, clicks=(), gap=30):
    make = lambda rows: spark.createDataFrame([(s, j, f"2022-06-{t}") for s, j, t in rows], EVENT)
    got = audience.reading_sessions(make(opens), make(clicks), gap_minutes=gap)
    text = lambda t: t.astimezone(dt.timezone.utc).strftime("%d %H:%M:%S")
    return sorted((r["subscriberid"], text(r["session_start"]), text(r["session_end"]), r["opens"], r["clicks"], r["mails"]) for r in got.collect())


def test_a_gap_of_exactly_the_limit_starts_a_session(spark):
    assert sessions(spark, [(1, 5, "01 10:00:00"), (1, 5, "01 10:29:59"), (1, 6, "01 10:59:59"), (2, 5, "01 10:10:00")]) == [
        (1, "01 10:00:00", "01 10:29:59", 2, 0, 1), (1, "01 10:59:59", "01 10:59:59", 1, 0, 1), (2, "01 10:10:00", "01 10:10:00", 1, 0, 1)]


def test_a_late_event_joins_sessions_also_over_midnight(spark):
    opens = [(1, 5, "01 23:20:00"), (1, 5, "02 00:10:00"), (1, 5, "02 00:10:00"), (1, 7, "02 00:30:00")]
    assert len(sessions(spark, opens)) == 2
    assert sessions(spark, opens, [(1, 6, "01 23:45:00")]) == [(1, "01 23:20:00", "02 00:30:00", 3, 1, 3)]


def test_days_on_end_are_one_session(spark):
    every = [(1, day, f"{day:02} {hour:02}:{minute}:00") for day in range(1, 4) for hour in range(24) for minute in ("00", "20", "40")]
    assert sessions(spark, every) == [(1, "01 00:00:00", "03 23:40:00", 216, 0, 3)]


def test_collisions_count_people_once_and_both_ends_in(spark):
    sends = spark.createDataFrame(
        [(1, 10, "2022-06-01 12:00:00"), (1, 11, "2022-06-02 12:00:00"), (1, 10, "2022-06-02 13:00:00"), (1, 11, "2022-06-02 12:00:00"),
         (2, 11, "2022-06-01 12:00:00"), (2, 10, "2022-06-02 12:00:01"), (3, 12, "2022-06-01 00:00:00"), (3, 10, "2022-06-01 00:00:00")], EVENT)
    pairs = lambda hours: {tuple(r) for r in audience.campaign_collisions(sends, hours=hours).collect()}
    assert pairs(24) == {(10, 11, 1), (10, 12, 1)}
    assert pairs(25) == {(10, 11, 2), (10, 12, 1)} and pairs(0) == {(10, 12, 1)}


def test_people_who_stay_count_as_long_as_they_are_followed(spark):
    sends = spark.createDataFrame([(i, 1, f"2023-01-{day} 08:00:00") for i, day in enumerate(("01", "01", "11", "21", "21"))], EVENT)
    left = spark.createDataFrame([(0, None, "2023-01-11 09:00:00"), (2, 1, "2023-01-01 00:00:00"), (3, 1, "2023-01-31 00:00:00"),
                                  (3, 1, "2023-01-31 00:00:00"), (4, 1, "2023-01-31 00:00:01"), (9, 1, "2023-01-05 00:00:00")], EVENT)
    got = [tuple(r) for r in audience.unsubscribe_survival(sends, left).orderBy("days").collect()]
    assert [r[:3] for r in got] == [(0, 5, 1), (10, 4, 2)]
    assert [r[3] for r in got] == pytest.approx([80, 40])
    everyone = [tuple(r) for r in audience.unsubscribe_survival(sends.where("subscriberid = 0"), left).collect()]
    assert everyone == [(10, 1, 1, 0.0)]


def test_totals_and_null_values_stay_apart(spark):
    rows = [(1, 7, None, 5.0, "web", 901), (1, 7, None, 5.0, "web", 901), (2, 7, dt.datetime(2022, 6, 3, tzinfo=dt.timezone.utc), None, "web", 901),
            (3, None, None, -2.0, "app", 902)]
    got = sales.sales_cube(spark.createDataFrame(
        rows, "txn_id long, member_id long, checkdate timestamp, netsalesamount double, channel string, store_id int")).collect()
    of = {tuple(r)[:6]: tuple(r)[6:] for r in got}
    assert len(of) == len(got)
    assert of[None, None, None, 1, 1, 1] == (3, 1, 3.0)
    assert of[None, None, None, 0, 1, 1] == (2, 1, 3.0)
    assert of[None, "web", None, 1, 0, 1] == (2, 1, 5.0)


def test_overlap_counts_every_pair_in_blocks_of_campaigns(spark, monkeypatch):
    monkeypatch.setattr(audience, "PAIR_CELLS", 60)  # 30 campaigns in blocks of two
    chance = random.Random(5)
    got = {p: {c * 7 for c in range(30) if p == 0 or chance.random() < 0.2} for p in range(40)}  # person 0 gets all
    rows = [(p, c) for p, cs in got.items() for c in cs]
    found = audience.audience_overlap(spark.createDataFrame(rows + rows[:50], "subscriberid long, sendid long"), 4).collect()
    expected = set()
    for c in {c for _, c in rows}:
        people = [cs for cs in got.values() if c in cs]
        shared = Counter(o for cs in people for o in cs if o != c)
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:4]
        expected |= {(c, i, o, k, k * 100 / len(people)) for i, (o, k) in enumerate(best, 1)}
    assert len(found) == 120 and {tuple(r) for r in found} == expected


def test_subject_test_joins_no_large_tables(spark):
    sends = spark.createDataFrame([(1, 5, "2022-06-01 10:00:00"), (1, 5, "2022-06-02 10:00:00"), (2, 5, "2022-06-01 10:00:00"), (None, 5, "2022-06-01 10:00:00")], EVENT)
    opens = spark.createDataFrame([(1, 5, "2022-06-03 10:00:00"), (1, 5, "2022-06-03 11:00:00"), (3, 5, "2022-06-03 10:00:00"), (None, 5, "2022-06-03 10:00:00")], EVENT)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = audience.subject_test(sends, opens, spark.createDataFrame([(5, "hello")], "sendid long, subject string"))
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert [(r["mails"], r["opened"], r["people"]) for r in got.collect()] == [(4, 2, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
