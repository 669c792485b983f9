"""First opens and bounce warnings from rows that arrive in batches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from inboxlens.streaming import mail_watch as W

ROW = "table_name string, subscriberid long, sendid long, eventdate string, extracted_at timestamp"
SENT = dt.datetime(2022, 6, 1, 8, tzinfo=dt.timezone.utc)


def row(table: str, person: int, campaign: int, hours: float, landed: float = 0):
    """An event some hours after SENT, in the extract ``landed`` hours later."""
    time = SENT + dt.timedelta(hours=hours)
    return f"email_{table}", person, campaign, time.strftime("%Y-%m-%d %H:%M:%S"), time + dt.timedelta(hours=landed)


def latency(watch) -> dict:
    hours = lambda t: None if t is None else (t.astimezone(dt.timezone.utc) - SENT).total_seconds() / 3600
    return {(r["subscriberid"], r["sendid"], hours(r["send_time"])): hours(r["first_open_time"]) for r in W.open_latency(watch).collect()}


def test_late_opens_correct_mails_listed_as_unopened(spark, tmp_path):
    watch = W.open_watch(spark, str(tmp_path))
    add = lambda i, *rows: watch.add(spark.createDataFrame(rows, ROW), i)
    assert latency(watch) == {}
    add(0, row("opens", 2, 10, 3), row("sends", 1, 10, 0), row("sends", 1, 10, 0), row("opens", 1, 11, 1), row("opens", 1, 10, -1))
    assert latency(watch) == {(1, 10, 0): None}
    late = [row("opens", 1, 10, 168), row("opens", 1, 10, 169), row("sends", 1, 10, 0), row("sends", 2, 10, 2)]
    add(1, *late)
    assert latency(watch) == {(1, 10, 0): 168, (2, 10, 2): 3}
    add(2, row("opens", 1, 10, 0), row("clicks", 2, 10, 2), ("email_opens", 2, 10, "soon", SENT))
    again = W.open_watch(spark, str(tmp_path))  # after a stop, the last batch is taken in again
    again.add(spark.createDataFrame([row("opens", 1, 10, 0)], ROW), 2)
    assert latency(again) == {(1, 10, 0): 0, (2, 10, 2): 3}
    assert again.stored("mails").count() == 2


def test_split_into_batches_does_not_matter(spark, tmp_path):
    chance = random.Random(2)
    rows = [row("sends", chance.randrange(9), chance.randrange(3), chance.randrange(300)) for _ in range(60)]
    rows += [row("opens", chance.randrange(9), chance.randrange(3), chance.randrange(500)) for _ in range(90)]
    found = []
    for parts in (1, 4):
        watch = W.open_watch(spark, str(tmp_path / str(parts)))
        chance.shuffle(rows)
        for i in range(parts):
            watch.add(spark.createDataFrame(rows[i::parts], ROW), i)
        found.append(latency(watch))
    assert found[0] == found[1] and len(set(found[0].values())) > 5


def land(spark, folder, rows):
    for table in ("email_sends", "email_bounces"):
        part = [r[1:] for r in rows if r[0] == table]
        frame = spark.createDataFrame(part, "subscriberid long, sendid long, eventdate string, extracted_at timestamp")
        frame.selectExpr("'k' AS subscriberkey", "*", "'Hard bounce' AS bouncecategory", "'no such box' AS bouncereason").coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def test_warns_once_per_campaign_also_after_a_restart(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    run = lambda: {tuple(r)[0]: tuple(r)[2:4] for r in W.run_bounce_alerts(spark, landing, state).collect()}
    warnings = lambda: sorted((r["sendid"], r["mails"], r["bounced"]) for r in W.BounceAlerts(spark, state).warnings().collect())
    land(spark, landing, [row("sends", i, c, 0.2) for i in range(40) for c in (1, 2)] + [row("bounces", i, 1, 0.3) for i in range(2)])
    assert run() == {} and warnings() == []            # exactly the limit
    land(spark, landing, [row("bounces", 2, 1, 1.2), row("bounces", 3, 2, 1.3), row("bounces", 4, 2, 0.5, landed=49)])
    assert run() == {1: (40, 3)} and warnings() == [(1, 40, 3)]
    land(spark, landing, [row("bounces", 5, 1, 0.4), row("sends", 99, 1, 5)]
         + [row("sends", i, 3, 0.2) for i in range(19)] + [row("bounces", i, 3, 0.2) for i in range(5)])
    assert run() == {1: (40, 4)} and warnings() == [(1, 40, 3)]
    land(spark, landing, [row("sends", 20, 3, 0.2), row("bounces", 7, 9, 0.2)])   # the mail that makes it enough
    assert run() == {1: (40, 4), 3: (20, 5)} and warnings() == [(1, 40, 3), (3, 20, 5)]


def test_many_small_files_are_taken_in_together(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for c in range(4):
        land(spark, landing, [row("sends", i, c, 0.2) for i in range(20)] + [row("bounces", i, c, 0.3) for i in range(c)])
    assert {r["sendid"]: r["bounced"] for r in W.run_bounce_alerts(spark, landing, state).collect()} == {2: 2, 3: 3}
    assert [r[0] for r in W.BounceAlerts(spark, state).watch.stored("mails").select("_batch").distinct().collect()] == [0]


def test_first_opens_take_small_files_in_together(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for c in range(3):
        land(spark, landing, [row("sends", i, c, 0) for i in range(5)])
    assert W.run_open_latency_stream(spark, landing, state).count() == 15
    assert [r[0] for r in W.open_watch(spark, state).stored("mails").select("_batch").distinct().collect()] == [0]


def test_a_batch_reads_nothing_that_is_stored(spark, tmp_path, monkeypatch):
    watch = W.open_watch(spark, str(tmp_path))
    watch.add(spark.createDataFrame([row("opens", 1, 10, 5), row("sends", 2, 10, 0), row("sends", None, 10, 0)], ROW), 0)

    def read(*_):
        raise AssertionError("a batch reads stored rows")
    with monkeypatch.context() as patch:
        for name in ("stored", "rows"):
            patch.setattr(W.MailWatch, name, read, raising=False)
        watch.add(spark.createDataFrame([row("sends", 1, 10, h) for h in (0, 5, 6)] + [row("opens", 2, 10, 9), row("opens", None, 10, 1)], ROW), 1)
    assert latency(watch) == {(1, 10, 0): 5, (1, 10, 5): 5, (1, 10, 6): None, (2, 10, 0): 9, (None, 10, 0): None}
