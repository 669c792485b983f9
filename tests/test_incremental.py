"""Incremental refresh and the streaming summary end equal to a full rebuild.

All rows are made up for the tests: a few subscribers, sends and events with
late-landing rows, repeated rows, a second key for one subscriber id, and an
unparseable time.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from inboxlens.operators.campaigns import campaign_summary
from inboxlens.operators.fact import engagement_fact
from inboxlens.plans.incremental import IncrementalEngagement, landed_rows
from inboxlens.sources.extracts import EmailExtracts
from inboxlens.streaming.campaign_stream import run_campaign_summary_stream

EV = "subscriberkey string, subscriberid bigint, sendid bigint, eventdate string, extracted_at timestamp"
BO = ("subscriberkey string, subscriberid bigint, sendid bigint, eventdate string, bouncecategory string, "
      "bouncereason string, extracted_at timestamp")


def day(n: int, h: int = 2) -> dt.datetime:
    return dt.datetime(2022, 11, 1, h) + dt.timedelta(days=n)


def tables(spark):
    sends = [
        ("kA", 1, 10, "2022-11-01 09:00:00", day(1)),
        ("kA", 1, 11, "2022-11-20 09:00:00", day(20)),
        ("kA", 1, 11, "2022-11-20 09:00:00", day(20)),          # repeated row
        ("kB", 2, 10, "2022-11-01 09:05:00", day(1)),
        ("kb ", 2, 12, "12/15/2022 08:00:00 AM", day(45)),        # second key of id 2
        ("kC", 3, 12, "2022-12-15 08:00:00", day(45)),
        ("kC", 3, 13, "not a time", day(46)),
        ("kD", 4, 13, "2023-01-20 08:00:00", day(81)),
    ]
    opens = [
        ("kA", 1, 10, "2022-11-01 10:00:00", day(2)),
        ("kA", 1, 10, "2022-11-03 10:00:00", day(70)),           # lands 67 days late
        ("kb ", 2, 10, "2022-11-02 10:00:00", day(3)),
        ("kC", 3, 12, "2022-12-16 08:00:00", day(46)),
        ("kD", 4, 13, "2023-02-02 08:00:00", day(95)),           # after the as-of date
    ]
    clicks = [("kA", 1, 10, "2022-11-01 10:05:00", day(75))]
    bounces = [("kB", 2, 10, "2022-11-01 09:06:00", "Soft bounce", "mailbox full", day(2)),
               ("kB", 2, 10, "2022-11-01 09:07:00", "Hard bounce", None, day(50))]
    unsubs = [("kC", 3, 12, "2022-12-20 08:00:00", day(50)), ("kC", 3, None, "2022-12-21 08:00:00", day(51))]
    jobs = [(10, "Welcome", "Hi"), (11, "Sale", "Save"), (12, "News", "Read"), (13, "News", "Read again")]
    return {
        "email_sends": spark.createDataFrame(sends, EV),
        "email_opens": spark.createDataFrame(opens, EV),
        "email_clicks": spark.createDataFrame(clicks, EV),
        "email_bounces": spark.createDataFrame(bounces, BO),
        "email_unsubscribes": spark.createDataFrame(unsubs, EV),
    }, spark.createDataFrame(jobs, "sendid bigint, emailname string, subject string")


def full(spark):
    t, jobs = tables(spark)
    ex = EmailExtracts(t["email_sends"], t["email_opens"], t["email_clicks"], t["email_bounces"],
                       t["email_unsubscribes"], jobs)
    fact = engagement_fact(ex)
    return fact, campaign_summary(fact)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_batches_in_any_split_equal_full_rebuild(spark, scratch_dir):
    t, jobs = tables(spark)
    fact, summary = full(spark)
    for name, marks in (("two", [day(40), day(120)]), ("many", [day(n) for n in (1, 3, 20, 46, 50, 75, 96)])):
        inc = IncrementalEngagement(spark, os.path.join(scratch_dir, name))
        for m in marks:
            inc.refresh(t, jobs, m)
        assert rows(inc.stored_fact()) == rows(fact)
        assert rows(inc.stored_summary().select(*summary.columns)) == rows(summary)


def test_retried_batch_does_not_double(spark, scratch_dir):
    t, jobs = tables(spark)
    fact, _ = full(spark)
    inc = IncrementalEngagement(spark, os.path.join(scratch_dir, "retry"))
    inc.refresh(t, jobs, day(30))
    # A stop after landing batch 2 but before it was recorded: the rerun uses the
    # same batch id and replaces what the first attempt wrote.
    batch2 = landed_rows(t).where((F.col("extracted_at") > F.lit(day(30))) & (F.col("extracted_at") <= F.lit(day(60))))
    inc.apply_batch(2, batch2, jobs, None)
    inc.apply_batch(2, batch2, jobs, day(60))
    assert inc.last_batch()[0] == 2
    inc.refresh(t, jobs, day(200))
    assert rows(inc.stored_fact()) == rows(fact)


def test_stream_catches_up_and_resumes(spark, scratch_dir):
    t, jobs = tables(spark)
    _, summary = full(spark)
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")

    def land(lo, hi):
        for name, df in t.items():
            cut = (F.col("extracted_at") > F.lit(lo)) & (F.col("extracted_at") <= F.lit(hi))
            df.where(cut).coalesce(1).write.mode("append").parquet(os.path.join(landing, name))

    land(day(-1), day(20))
    land(day(20), day(47))
    run_campaign_summary_stream(spark, landing, lambda: jobs, state)
    land(day(47), day(200))
    resumed = run_campaign_summary_stream(spark, landing, lambda: jobs, state)
    assert rows(resumed.select(*summary.columns)) == rows(summary)


def test_nothing_landed_gives_empty_tables(spark, scratch_dir):
    inc = IncrementalEngagement(spark, os.path.join(scratch_dir, "empty"))
    _, summary = full(spark)
    assert inc.stored_summary().count() == 0
    assert inc.stored_summary().columns == summary.columns
    assert inc.stored_fact().count() == 0


def test_unfinished_writes_of_a_stopped_batch_are_repeated(spark, scratch_dir):
    t, jobs = tables(spark)
    fact, _ = full(spark)
    inc = IncrementalEngagement(spark, os.path.join(scratch_dir, "stopped"))
    os.makedirs(os.path.join(inc.state_dir, "batches", f"{1:012d}", "_temporary"))
    assert inc.last_batch() == (0, None)
    inc.refresh(t, jobs, day(30))
    for name in (f"batches/{2:012d}", "send_jobs/begun", "parts/begun/sends"):  # begun, without data files
        os.makedirs(os.path.join(inc.state_dir, name, "_temporary"))
    assert inc.last_batch()[0] == 1
    inc.refresh(t, jobs, day(200))
    assert rows(inc.stored_fact()) == rows(fact)
    assert inc.unused_parts() == ["begun"]


def test_one_state_serves_any_as_of_date(spark, scratch_dir):
    t, jobs = tables(spark)
    state = os.path.join(scratch_dir, "dates")
    midnight = spark.createDataFrame([("kA", 1, 10, "2022-11-30 00:00:00", day(31)),
                                      ("kA", 1, 10, "2022-11-30 00:00:01", day(31))], EV)
    t["email_opens"] = t["email_opens"].unionByName(midnight)
    for mark in (day(25), day(200)):
        IncrementalEngagement(spark, state).refresh(t, jobs, mark)
    ex = EmailExtracts(*t.values(), jobs)
    for as_of in ("2022-11-30", "2022-12-01", "2022-12-15", "2023-01-31", "2023-03-01"):
        inc = IncrementalEngagement(spark, state, as_of)
        fact = engagement_fact(ex, as_of)
        assert rows(inc.stored_fact()) == rows(fact)
        assert rows(inc.stored_summary()) == rows(campaign_summary(fact))


def test_a_batch_reads_no_history_and_few_parts_stay_live(spark, scratch_dir):
    t, jobs = tables(spark)
    fact, _ = full(spark)
    inc = IncrementalEngagement(spark, os.path.join(scratch_dir, "parts"), merge_every=3)
    inc.refresh(t, jobs, day(71))
    first = inc.live_parts()
    inc.refresh(t, jobs, day(76))  # one late click
    late = [p for p in inc.live_parts() if p not in first]
    assert len(late) == 1 and set(first) <= set(inc.live_parts())
    part = os.path.join(inc.state_dir, "parts", late[0])
    assert spark.read.parquet(os.path.join(part, "events")).count() == 1
    assert spark.read.schema("sendid bigint").parquet(os.path.join(part, "sends")).count() == 0
    for n in (*range(77, 86), 96):
        inc.refresh(t, jobs, day(n))
        assert len(inc.live_parts()) <= 2 * 3  # 12 batches reach the third level
    assert rows(inc.stored_fact()) == rows(fact)
    assert not set(inc.unused_parts()) & set(inc.live_parts())


def test_batches_that_come_again_change_nothing(spark, scratch_dir):
    t, jobs = tables(spark)
    fact, _ = full(spark)
    inc = IncrementalEngagement(spark, os.path.join(scratch_dir, "again"), merge_every=2)
    cut = [day(-1), day(20), day(47), day(60), day(200)]
    for n, (lo, hi) in enumerate(zip(cut, cut[1:]), 1):
        batch = landed_rows(t).where((F.col("extracted_at") > F.lit(lo)) & (F.col("extracted_at") <= F.lit(hi)))
        inc.apply_batch(n, batch, jobs, hi)
        inc.apply_batch(n, batch, jobs, hi)
        if n > 1:
            inc.apply_batch(n - 1, batch, jobs, hi)
    assert inc.last_batch() == (4, day(200))
    assert rows(inc.stored_fact()) == rows(fact)


def test_renamed_campaigns_show_their_new_name(spark, scratch_dir):
    t, jobs = tables(spark)
    inc = IncrementalEngagement(spark, os.path.join(scratch_dir, "renamed"))
    inc.refresh(t, jobs, day(76))
    renamed = jobs.withColumn("emailname", F.when(F.col("sendid") == 12, "New name").otherwise(F.col("emailname")))
    inc.refresh(t, renamed, day(77))
    assert {r[0] for r in inc.stored_summary().where("sendid = 12").select("emailname").collect()} == {"New name"}


def test_campaigns_that_start_while_the_stream_runs_get_names(spark, scratch_dir):
    t, jobs = tables(spark)
    landing = os.path.join(scratch_dir, "landing-named")
    for lo, hi in ((-1, 20), (20, 200)):
        cut = (F.col("extracted_at") > F.lit(day(lo))) & (F.col("extracted_at") <= F.lit(day(hi)))
        t["email_sends"].where(cut).coalesce(1).write.mode("append").parquet(os.path.join(landing, "email_sends"))
    known = iter([jobs.where("sendid = 10"), jobs, jobs, jobs])
    named = run_campaign_summary_stream(spark, landing, lambda: next(known), os.path.join(scratch_dir, "state-named"))
    assert named.where("emailname is null").count() == 0


def test_a_micro_batch_is_parsed_once_and_kept_while_in_use(spark, scratch_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(IncrementalEngagement, "apply_batch", lambda self, batch, rows, jobs, high: seen.append((rows.storageLevel.useMemory, dict(rows.dtypes)["eventdate"])))
    landing = os.path.join(scratch_dir, "landing-kept")
    spark.createDataFrame([("k", 1, 5, "2022-06-01 10:00:00")], "subscriberkey string, subscriberid long, sendid long, eventdate string").write.parquet(f"{landing}/email_sends")
    run_campaign_summary_stream(spark, landing, lambda: spark.createDataFrame([(5, "mail", "hello")], "sendid long, emailname string, subject string"), os.path.join(scratch_dir, "state-kept"))
    assert seen == [(True, "timestamp")]


def test_a_batch_is_rolled_up_without_sorting_or_parsing_twice(spark, scratch_dir, monkeypatch):
    t, jobs = tables(spark)
    plans = []
    write = IncrementalEngagement._write_part

    def seen(self, batch, *frames):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in frames)
        return write(self, batch, *frames)
    monkeypatch.setattr(IncrementalEngagement, "_write_part", seen)
    IncrementalEngagement(spark, os.path.join(scratch_dir, "plans")).refresh(t, jobs, day(200))
    assert len(plans) == 2 and all("RLIKE" in p for p in plans)
    assert not any("SortAggregate" in p for p in plans)
    assert not [line for p in plans for line in p.splitlines() if "Filter" in line and "RLIKE" in line]
