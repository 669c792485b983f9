"""Hand-made rows for each semantic rule that is easy to get wrong.

All subscriber keys, ids and events below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inboxlens.functions import labels as L
from inboxlens.functions.times import hour_boundaries_between, parse_event_time
from inboxlens.operators import campaigns as C
from inboxlens.operators import fact as FA
from inboxlens.operators import lifecycle as LC
from inboxlens.operators import subscribers as S
from inboxlens.sources.extracts import EmailExtracts, require_columns

EVENT_SCHEMA = "subscriberkey string, subscriberid bigint, sendid bigint, eventdate string"
BOUNCE_SCHEMA = EVENT_SCHEMA + ", bouncecategory string, bouncereason string"
JOBS_SCHEMA = "sendid bigint, emailname string, subject string"
AS_OF = dt.date(2023, 1, 31)


def utc(*a):
    return dt.datetime(*a)


def extracts(spark, sends, opens=(), clicks=(), bounces=(), unsubs=(), jobs=((1, "Camp", "Subj"),)):
    return EmailExtracts(
        spark.createDataFrame(list(sends), EVENT_SCHEMA),
        spark.createDataFrame(list(opens), EVENT_SCHEMA),
        spark.createDataFrame(list(clicks), EVENT_SCHEMA),
        spark.createDataFrame(list(bounces), BOUNCE_SCHEMA),
        spark.createDataFrame(list(unsubs), EVENT_SCHEMA),
        spark.createDataFrame(list(jobs), JOBS_SCHEMA),
    )


def test_event_time_shapes(spark):
    rows = [
        ("2022-03-04 05:06:07", utc(2022, 3, 4, 5, 6, 7)),
        ("2022-03-04 05:06:07.250", utc(2022, 3, 4, 5, 6, 7, 250000)),
        ("  2022-03-04 05:06:07 ", utc(2022, 3, 4, 5, 6, 7)),
        ("03/04/2022 12:30:00 AM", utc(2022, 3, 4, 0, 30)),
        ("03/04/2022 12:30:00 PM", utc(2022, 3, 4, 12, 30)),
        ("03/04/2022 01:30:00 PM", utc(2022, 3, 4, 13, 30)),
        ("2022-3-04 05:06:07", None),
        ("2022-02-30 05:06:07", None),
        ("03/04/2022 13:30:00 PM", None),
        ("03/04/2022 00:30:00 AM", None),
        ("13/04/2022 01:30:00 PM", None),
        ("2022-03-04T05:06:07", None),
        ("not a date", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r["t"] for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [r[1] for r in rows]


def test_event_time_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2022-03-04 23:30:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(F.unix_seconds(parse_event_time("s")).alias("u")).first()["u"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == int(dt.datetime(2022, 3, 4, 23, 30, tzinfo=dt.timezone.utc).timestamp())


def test_hour_boundaries(spark):
    df = spark.createDataFrame(
        [(utc(2022, 1, 1, 10, 59), utc(2022, 1, 1, 11, 1)), (utc(2022, 1, 1, 10, 1), utc(2022, 1, 1, 10, 59)),
         (utc(2022, 1, 1, 11, 0), utc(2022, 1, 1, 8, 30))], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(hour_boundaries_between("a", "b")).collect()]
    assert got == [1, 0, -3]


def test_as_of_cut_sends_whole_day_events_midnight(spark):
    ex = extracts(
        spark,
        sends=[("k1", 1, 1, "2023-01-31 15:00:00"), ("k1", 1, 2, "2023-02-01 00:00:00")],
        opens=[("k1", 1, 1, "2023-01-31 00:00:00"), ("k1", 1, 1, "2023-01-31 00:00:01")],
        jobs=[(1, "A", "s"), (2, "B", "s")],
    )
    f = FA.engagement_fact(ex, AS_OF).collect()
    assert len(f) == 1 and f[0]["sendid"] == 1
    assert f[0]["total_opens"] == 1
    assert f[0]["time_to_first_open"] == -15


def test_fan_out_by_keys_and_bounce_categories(spark):
    ex = extracts(
        spark,
        sends=[("k1", 7, 1, "2022-06-01 10:00:00")],
        opens=[("k1", 7, 1, "2022-06-01 11:00:00"), ("K1 ", 7, 1, "2022-06-01 12:00:00")],
        bounces=[("k1", 7, 1, "2022-06-01 10:05:00", "Hard bounce", "r1"),
                 ("k1", 7, 1, "2022-06-01 10:06:00", "Soft bounce", None)],
    )
    f = FA.engagement_fact(ex, AS_OF)
    assert f.count() == 4
    assert {r["subscriberkey"] for r in f.collect()} == {"k1"}
    summary = C.campaign_summary(f).first()
    assert summary["ttl_sent_mails"] == 4 and summary["ttl_bounced"] == 4 and summary["unique_opens"] == 1


def test_unmatched_job_and_null_key(spark):
    ex = extracts(spark, sends=[(None, 3, 9, "2022-06-01 10:00:00"), ("k3", 3, 9, "2022-06-01 10:00:00")],
                  jobs=[(1, "A", "s")])
    f = FA.engagement_fact(ex, AS_OF)
    assert f.where(F.col("emailname").isNull()).count() == 2
    s = C.campaign_summary(f).first()
    assert s["ttl_sent_mails"] == 1


def test_unsubscribe_exclusion_same_day_stays_null_key_stays(spark):
    ex = extracts(
        spark,
        sends=[("k1", 1, 1, "2022-06-01 10:00:00"), ("k1", 1, 2, "2022-06-10 08:00:00"),
               ("k1", 1, 3, "2022-06-10 20:00:00"), ("k1", 1, 4, "2022-06-11 08:00:00"),
               (None, 2, 1, "2022-06-20 10:00:00")],
        unsubs=[("k1", 1, 2, "2022-06-10 09:00:00")],
        jobs=[(i, f"c{i}", "s") for i in (1, 2, 3, 4)],
    )
    f = FA.engagement_fact(ex, AS_OF)
    kept = S.unsubscribe_exclusion(f)
    assert sorted((r["subscriberkey"] or "", r["sendid"]) for r in kept.collect()) == [
        ("", 1), ("k1", 1), ("k1", 2), ("k1", 3)]
    act = S.subscriber_activity(f, AS_OF)
    rows = {r["subscriberkey"]: r for r in act.collect()}
    assert set(rows) == {"k1", None}
    assert rows["k1"]["ttl_sent_mails"] == 3
    # Recency is taken before the exclusion, volumes after it.
    assert rows["k1"]["days_since_last_sent"] == (AS_OF - dt.date(2022, 6, 11)).days
    assert rows[None]["days_since_last_sent"] is None


def test_salted_unsubscribe_join_equals_broadcast(spark):
    sends = [(f"k{i % 3}", i % 3, i, f"2022-06-{1 + i % 20:02d} 10:00:00") for i in range(60)]
    unsubs = [("k1", 1, 10, "2022-06-05 10:00:00"), ("k2", 2, 11, "2022-06-12 10:00:00")]
    ex = extracts(spark, sends=sends, unsubs=unsubs, jobs=[(i, "c", "s") for i in range(60)])
    f = FA.engagement_fact(ex, AS_OF)
    small = S.subscriber_activity(f, AS_OF).collect()
    salted = S.subscriber_activity(f, AS_OF, broadcast_bytes=0).collect()
    assert sorted(map(tuple, small), key=str) == sorted(map(tuple, salted), key=str)


def test_never_opened_rule(spark):
    life = spark.createDataFrame(
        [("k1", 10, 10, 0, 0, 400, 20, None, None, dt.date(2023, 1, 11), None, None)],
        "subscriberkey string, ttl_sent_mails bigint, ttl_delivered bigint, unique_opens bigint, "
        "unique_clicks bigint, days_on_file int, days_since_last_sent int, days_since_last_open int, "
        "days_since_last_click int, last_email_send_date date, last_email_open_date date, "
        "diff_btw_last_send_last_open int")
    assert LC.lifecycle_segment(life).first()["lifecycle"] == L.ENGAGED
    assert LC.lifecycle_segment(life, fix_never_opened=True).first()["lifecycle"] == L.NEVER_OPENED


def test_pivot_cells_are_zero_not_null(spark):
    cross = spark.createDataFrame([("k1", "Low", "Engaged"), ("k2", "High", "Dormant"), (None, "Low", None)],
                                  "subscriberkey string, tier string, lifecycle string")
    rows = {r["tier"]: r.asDict() for r in LC.segment_pivot(cross).collect()}
    assert rows["Low"]["engaged"] == 1 and rows["Low"]["dormant"] == 0
    assert all(v is not None for r in rows.values() for v in r.values())


def test_send_hour_is_utc_whatever_the_session_zone(spark):
    # 2022-06-05 is a Sunday; 23:30 UTC is still Sunday in UTC but Sunday 16:30 in Los Angeles
    # and Monday in Tokyo, so a zone-dependent hour or weekday would move the rows.
    ex = extracts(
        spark,
        sends=[("k1", 1, 1, "2022-06-05 23:30:00"), ("k2", 2, 1, "2022-06-05 23:59:59"),
               ("k3", 3, 1, "06/06/2022 12:15:00 AM"), (None, 4, 1, "2022-06-05 23:00:00")],
        opens=[("k1", 1, 1, "2022-06-06 08:00:00")],
        bounces=[("k2", 2, 1, "2022-06-06 00:00:05", "Hard bounce", None)],
    )
    f = FA.engagement_fact(ex, AS_OF)
    before = spark.conf.get("spark.sql.session.timeZone")
    got = {}
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got[zone] = sorted(tuple(r) for r in C.send_hour_engagement(f).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert got["UTC"] == got["America/Los_Angeles"] == got["Asia/Tokyo"]
    assert got["UTC"] == [(1, 0, 1, 1, 0, 0, 0.0, 0.0), (7, 23, 2, 1, 1, 0, 100.0, 0.0)]


def test_bounce_categories_fan_out_and_null_category(spark):
    # One send bounced under two categories counts in both; a bounce with no
    # category is its own row; a send outside the range is left out.
    ex = extracts(
        spark,
        sends=[("k1", 1, 1, "2022-06-01 10:00:00"), ("k2", 2, 1, "2022-06-01 10:00:00"),
               ("k2", 2, 2, "2022-06-02 10:00:00"), ("k3", 3, 3, "2021-06-01 10:00:00")],
        bounces=[("k1", 1, 1, "2022-06-01 10:01:00", "Hard bounce", None),
                 ("k1", 1, 1, "2022-06-01 10:02:00", "Soft bounce", None),
                 ("k2", 2, 1, "2022-06-01 10:03:00", "Hard bounce", None),
                 ("k2", 2, 2, "2022-06-02 10:03:00", None, None),
                 ("k3", 3, 3, "2021-06-01 10:03:00", "Hard bounce", None)],
        jobs=[(1, "A", "s"), (2, "B", "s"), (3, "C", "s")],
    )
    got = {r["bouncetype"]: (r["bounced_mails"], r["bounced_subscribers"])
           for r in C.bounce_category_summary(FA.engagement_fact(ex, AS_OF)).collect()}
    assert got == {"Hard bounce": (2, 2), "Soft bounce": (1, 1), None: (1, 1)}


def test_top_bottom_with_undefined_rates(spark):
    perf = spark.createDataFrame(
        [("a", 50.0), ("b", None), ("c", 70.0), ("d", 50.0), ("e", None)], "emailname string, open_rate double")
    top = [(r["position"], r["emailname"]) for r in C.top_campaigns(perf, "open", 3).collect()]
    bottom = [(r["position"], r["emailname"]) for r in C.bottom_campaigns(perf, "open", 3).collect()]
    assert sorted(top) == [(1, "c"), (2, "a"), (3, "d")]
    assert sorted(bottom) == [(1, "e"), (2, "b"), (3, "d")]


def test_missing_required_column_fails_before_rows(spark):
    df = spark.createDataFrame([("k", 1)], "subscriberkey string, subscriberid bigint")
    with pytest.raises(ValueError, match="sendid"):
        require_columns(df, "email_opens")


def test_catalog_source(spark):
    from inboxlens.sources.warehouse import extracts_from_catalog

    names = {}
    for t, extra in (("email_sends", ""), ("email_opens", ""), ("email_clicks", ""),
                     ("email_bounces", ", bouncecategory string, bouncereason string"),
                     ("email_unsubscribes", "")):
        spark.createDataFrame([], EVENT_SCHEMA + extra).createOrReplaceTempView(f"t_{t}")
        names[t] = f"t_{t}"
    spark.createDataFrame([(1, "A", "s")], JOBS_SCHEMA).createOrReplaceTempView("t_send_jobs")
    names["send_jobs"] = "t_send_jobs"
    ex = extracts_from_catalog(spark, names)
    assert FA.engagement_fact(ex).count() == 0


def test_orphan_rows_null_ids_and_repeated_pairs(spark):
    from inboxlens.operators.quality import orphan_events
    t = "2022-06-01 10:00:00"
    sends = [("a", 1, 1, t), ("a", 1, 1, t), ("b", None, 1, t), ("c", 3, 2, t), ("d", 4, None, t)]
    opens = [("a", 1, 1, t)] * 5 + [("b", None, 1, t), ("x", 9, 1, t), ("c", 3, 2, t), ("d", 4, None, t)]
    clicks = [("a", 1, 1, t), ("c", 3, 2, t)]
    unsubs = [("z", 8, 8, t)]
    ex = extracts(spark, sends, opens, clicks, (), unsubs)
    got = {r["table_name"]: (r["rows"], r["orphan_rows"]) for r in orphan_events(ex).collect()}
    # Send job 1 exists, send 2 and the NULL send id have none.
    assert got["email_sends"] == (5, 2)
    # NULL ids never attach, even where a send carries the same NULL.
    assert got["email_opens"] == (9, 3)
    assert got["email_clicks"] == (2, 0)
    assert got["email_bounces"] == (0, 0)
    assert got["email_unsubscribes"] == (1, 1)
