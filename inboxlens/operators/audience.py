"""Who gets and reads which campaigns: reading sessions, shared audiences, campaigns that meet
in one inbox, and how long people stay subscribed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF
from inboxlens.functions.times import date_lit, days_between, utc_date, utc_instant
from inboxlens.operators.sizing import broadcast_if_small, shuffle_partitions
from inboxlens.sources.extracts import EVENT_TIME_SQL, event_time
from inboxlens.sources.store import cut_lineage

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def mails(sends: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct (subscriberid, sendid, send time ``t``) up to the end of the as-of date."""
    return (sends.select("subscriberid", "sendid", event_time(sends).alias("t"))
            .where(utc_date("t") <= date_lit(as_of)).distinct())


def reading_sessions(opens: DataFrame, clicks: DataFrame, as_of=DEFAULT_AS_OF, gap_minutes: int = 30) -> DataFrame:
    """Opens and clicks of a subscriber, each less than ``gap_minutes`` after the one before,
    as one row per session.

    Events delivered twice count once. The result depends only on the events, so one that
    lands late can join two sessions. Sessions are first formed within each day, then joined
    across midnight, so an address that opens very many mails spreads over its days.
    """
    def events(df: DataFrame, kind: str) -> DataFrame:
        return (df.select("subscriberid", "sendid", event_time(df).alias("t"), F.lit(kind).alias("kind"))
                .where(F.col("t") <= utc_instant(as_of)))

    # Spark joins events that are exactly the gap apart, so its gap is one microsecond shorter.
    gap = gap_minutes * MICROS_PER_MINUTE - 1
    by_day = (events(opens, "open").unionByName(events(clicks, "click")).distinct()
              .groupBy("subscriberid", utc_date("t").alias("day"), F.session_window("t", f"{gap} microseconds").alias("session"))
              .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count_if(F.col("kind") == "open").alias("opens"),
                   F.count_if(F.col("kind") == "click").alias("clicks"), F.collect_set("sendid").alias("sent")))
    length = F.unix_micros("end") - F.unix_micros("start")
    reach = F.make_interval(secs=((length + gap) / 1_000_000).cast("decimal(18,6)"))
    found = (by_day.groupBy("subscriberid", F.session_window("start", reach).alias("session"))
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("opens").alias("opens"), F.sum("clicks").alias("clicks"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("sent")))).cast("long").alias("mails")))
    return found.select("subscriberid", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                        "opens", "clicks", "mails", (length / MICROS_PER_MINUTE).alias("minutes"))


# Counts of campaign pairs that one task keeps, 4 bytes each.
PAIR_CELLS = 1 << 27


def _count_shared(campaigns: int, rows: int, n: int):
    """For partitions of (block, got) rows, each of one block: the ``n`` campaigns that share most
    people with each of the block's ``rows`` campaigns. ``got`` lists the campaigns of one person."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if shared is None:
                first = batch.column("block")[0].as_py() * rows
                shared = np.zeros((min(rows, campaigns - first), campaigns), dtype=np.int32)
            lists = batch.column("got")
            ends = lists.offsets.to_numpy()
            flat = lists.values.to_numpy().astype(np.int64)
            inside = np.flatnonzero((flat >= first) & (flat < first + len(shared)))
            inside = inside[(inside >= ends[0]) & (inside < ends[-1])]
            person = np.searchsorted(ends, inside, side="right") - 1
            for campaign, start, end in zip((flat[inside] - first).tolist(), ends[person].tolist(), ends[person + 1].tolist()):
                counts = shared[campaign]
                counts[flat[start:end]] += 1
        for i in range(0 if shared is None else len(shared)):
            people = int(shared[i, first + i])
            shared[i, first + i] = 0
            others = np.flatnonzero(shared[i])
            if len(others) > n:  # all that reach the n-th highest count, so equal ones are told apart by id
                least = np.partition(shared[i, others], -max(n, 1))[-max(n, 1)]
                others = others[shared[i, others] >= least]
            others = others[np.argsort(-shared[i, others], kind="stable")][:n]
            yield pa.RecordBatch.from_pydict({
                "campaign": pa.array([first + i] * len(others), pa.int32()), "position": pa.array(range(1, len(others) + 1), pa.int32()),
                "other": pa.array(others, pa.int32()), "shared": pa.array(shared[i, others], pa.int64()),
                "recipients": pa.array([people] * len(others), pa.int64())})
    return count


def audience_overlap(sends: DataFrame, n: int = 10) -> DataFrame:
    """For each campaign the ``n`` others that most of its recipients got too.

    Campaigns are numbered in order of their id and cut into blocks. Each person's list of
    campaigns goes once to every block it touches, and the block's task counts all pairs of its
    campaigns in place. No pair is shuffled, and one address that gets every campaign is one list.
    """
    spark = sends.sparkSession
    got = cut_lineage(sends.select("subscriberid", "sendid").where(F.col("subscriberid").isNotNull() & F.col("sendid").isNotNull()).distinct())
    ids = got.select("sendid").distinct().orderBy("sendid").rdd.zipWithIndex().map(lambda r: (r[0][0], r[1]))
    numbers = cut_lineage(spark.createDataFrame(ids, "sendid bigint, campaign int"))
    campaigns = numbers.count()
    rows = max(1, min(PAIR_CELLS // max(campaigns, 1), -(-campaigns // shuffle_partitions(spark))))
    blocks = max(1, -(-campaigns // rows))
    lists = got.join(broadcast_if_small(numbers), "sendid").groupBy("subscriberid").agg(F.collect_list("campaign").alias("got"))
    block = F.explode(F.array_distinct(F.transform("got", lambda c: F.floor(c / rows).cast("int"))))
    best = (lists.select(block.alias("block"), "got").repartitionById(blocks, F.col("block"))
            .mapInArrow(_count_shared(campaigns, rows, n), "campaign int, position int, other int, shared bigint, recipients bigint"))
    others = numbers.select(F.col("sendid").alias("other_sendid"), F.col("campaign").alias("other"))
    return (best.join(numbers, "campaign").join(others, "other")
            .select("sendid", "position", "other_sendid", "shared", (F.col("shared") * 100 / F.col("recipients")).alias("share")))


def campaign_collisions(sends: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Pairs of campaigns that reached the same person within ``hours``, and how many people.

    Time is cut into spans of ``hours``. A mail meets those of its own span and the next, so
    no task compares a person's whole history, and an always-on campaign spreads over all
    people and spans.
    """
    length = hours * MICROS_PER_HOUR
    at = mails(sends, as_of).select("subscriberid", "sendid", F.unix_micros("t").alias("at"))
    span = F.floor(F.col("at") / max(length, 1))
    first = at.select("subscriberid", F.explode(F.array(span, span + 1)).alias("span"), "sendid", "at")
    second = at.select("subscriberid", span.alias("span"), F.col("sendid").alias("later_sendid"), F.col("at").alias("later"))
    apart = F.col("later") - F.col("at")
    return (first.join(second, ["subscriberid", "span"])
            .where((F.col("sendid") != F.col("later_sendid")) & apart.between(0, length))
            .select("subscriberid", F.least("sendid", "later_sendid").alias("sendid"), F.greatest("sendid", "later_sendid").alias("other_sendid"))
            .distinct().groupBy("sendid", "other_sendid").agg(F.count(F.lit(1)).alias("people")))


def unsubscribe_survival(sends: DataFrame, unsubscribes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of people still subscribed by days since their first mail (Kaplan-Meier): those
    who have not left yet count as long as they were followed.

    People are summed per number of days before anything is put in order, so the running
    sums go over at most as many rows as there are days in the data.
    """
    starts = mails(sends, as_of).groupBy("subscriberid").agg(utc_date(F.min("t")).alias("start"))
    left = (unsubscribes.select("subscriberid", event_time(unsubscribes).alias("t")).where(F.col("t") <= utc_instant(as_of))
            .groupBy("subscriberid").agg(utc_date(F.min("t")).alias("left")))
    followed = F.greatest(days_between("start", F.coalesce("left", date_lit(as_of))), F.lit(0))
    per_day = (starts.join(left, "subscriberid", "left").groupBy(followed.alias("days"))
               .agg(F.count(F.lit(1)).alias("people"), F.count("left").alias("unsubscribed")))
    at_risk = F.sum("people").over(Window.orderBy(F.desc("days")))
    stayed = F.when(F.col("unsubscribed") == F.col("at_risk"), 0.0).otherwise(F.exp(F.sum(
        F.when(F.col("unsubscribed") < F.col("at_risk"), F.log1p(-F.col("unsubscribed") / F.col("at_risk")))).over(Window.orderBy("days"))))
    return (per_day.withColumn("at_risk", at_risk).where("unsubscribed > 0")
            .select("days", "at_risk", "unsubscribed", (100 * stayed).alias("still_subscribed")))


def subject_test(sends: DataFrame, opens: DataFrame, send_jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open rate of each subject line with 95% limits.

    A person's mails are alike, so people and not mails are what chance draws: the limits
    come from how far each person's opens lie from the average. They follow from sums per
    person, without drawing samples, so reruns agree.
    """
    subjects = send_jobs.groupBy("sendid").agg(F.min("subject").alias("subject")).where(F.col("subject").isNotNull())
    # Opens are rows without a send time, so mails meet them in one aggregation: a join would sort both in each task.
    opened = (opens.where((event_time(opens) <= utc_instant(as_of)) & F.col("subscriberid").isNotNull())
              .select("subscriberid", "sendid", F.lit(None).cast("timestamp").alias("t")))
    per_mail = (mails(sends, as_of).union(opened).groupBy("subscriberid", "sendid")
                .agg(F.count("t").alias("mails"), F.max(F.col("t").isNull()).alias("opened")).where(F.col("mails") > 0))
    people = (per_mail.join(broadcast_if_small(subjects), "sendid").groupBy("subject", "subscriberid")
              .agg(F.sum("mails").alias("m"), F.sum(F.when(F.col("opened"), F.col("mails")).otherwise(0)).alias("o")))
    m, o = F.col("m").cast("double"), F.col("o").cast("double")
    sums = people.groupBy("subject").agg(F.sum("m").alias("mails"), F.sum("o").alias("opened"), F.count(F.lit(1)).alias("people"),
                                         F.sum(o * o).alias("oo"), F.sum(o * m).alias("om"), F.sum(m * m).alias("mm"))
    rate = F.col("opened") / F.col("mails")
    spread = F.sqrt(F.greatest(F.col("oo") - 2 * rate * F.col("om") + rate * rate * F.col("mm"), F.lit(0.0))) * 100 / F.col("mails")
    return sums.select("subject", "mails", "opened", "people", (rate * 100).alias("open_rate"),
                       (rate * 100 - 1.96 * spread).alias("low"), (rate * 100 + 1.96 * spread).alias("high"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default parameters.
# ---------------------------------------------------------------------------

_MAILS = f"""mails AS (
  SELECT DISTINCT subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_sends
  WHERE CAST(({EVENT_TIME_SQL}) AS DATE) <= DATE '2023-01-31'
)"""

READING_SESSIONS_SQL = f"""
WITH events AS (
  SELECT 'open' AS kind, subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_opens
  UNION SELECT 'click', subscriberid, sendid, {EVENT_TIME_SQL} FROM email_clicks
),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 30 MINUTE, true) AS starts FROM events
  WHERE t <= TIMESTAMP '2023-01-31 00:00:00' WINDOW w AS (PARTITION BY subscriberid ORDER BY t)
),
numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY subscriberid ORDER BY t RANGE UNBOUNDED PRECEDING) AS nth FROM marked
)
SELECT subscriberid, min(t) AS session_start, max(t) AS session_end, count(*) FILTER (WHERE kind = 'open') AS opens,
       count(*) FILTER (WHERE kind = 'click') AS clicks, count(DISTINCT sendid) AS mails,
       date_diff('microsecond', min(t), max(t)) / 60000000.0 AS minutes
FROM numbered GROUP BY subscriberid, nth"""

AUDIENCE_OVERLAP_SQL = """
WITH got AS (SELECT DISTINCT sendid, subscriberid FROM email_sends),
sizes AS (SELECT sendid, count(*) AS recipients FROM got GROUP BY sendid),
pairs AS (
  SELECT a.sendid, b.sendid AS other_sendid, count(*) AS shared
  FROM got a JOIN got b ON a.subscriberid = b.subscriberid AND a.sendid <> b.sendid GROUP BY 1, 2
)
SELECT sendid, row_number() OVER (PARTITION BY sendid ORDER BY shared DESC, other_sendid)::INTEGER AS position,
       other_sendid, shared, shared * 100.0 / recipients AS share
FROM pairs JOIN sizes USING (sendid) QUALIFY position <= 10"""

CAMPAIGN_COLLISIONS_SQL = f"""
WITH {_MAILS}
SELECT a.sendid, b.sendid AS other_sendid, count(DISTINCT a.subscriberid) AS people
FROM mails a JOIN mails b ON a.subscriberid = b.subscriberid AND a.sendid < b.sendid
 AND b.t BETWEEN a.t - INTERVAL 24 HOUR AND a.t + INTERVAL 24 HOUR GROUP BY 1, 2"""

UNSUBSCRIBE_SURVIVAL_SQL = f"""
WITH {_MAILS},
starts AS (SELECT subscriberid, CAST(min(t) AS DATE) AS start FROM mails GROUP BY 1),
leavers AS (
  SELECT subscriberid, CAST(min({EVENT_TIME_SQL}) AS DATE) AS gone FROM email_unsubscribes
  WHERE ({EVENT_TIME_SQL}) <= TIMESTAMP '2023-01-31 00:00:00' GROUP BY 1
),
people AS (
  SELECT greatest(coalesce(gone, DATE '2023-01-31') - start, 0)::INTEGER AS days, gone FROM starts LEFT JOIN leavers USING (subscriberid)
),
risks AS (
  SELECT l.days, count(*) AS at_risk, count(*) FILTER (WHERE p.days = l.days AND gone IS NOT NULL) AS unsubscribed
  FROM (SELECT DISTINCT days FROM people WHERE gone IS NOT NULL) l JOIN people p ON p.days >= l.days GROUP BY l.days
)
SELECT days, at_risk, unsubscribed,
       100 * product(1 - unsubscribed / at_risk::DOUBLE) OVER (ORDER BY days) AS still_subscribed FROM risks"""

SUBJECT_TEST_SQL = f"""
WITH {_MAILS},
subjects AS (SELECT sendid, min(subject) AS subject FROM send_jobs GROUP BY 1 HAVING min(subject) IS NOT NULL),
opened AS (
  SELECT DISTINCT subscriberid, sendid, 1 AS opened FROM email_opens WHERE ({EVENT_TIME_SQL}) <= TIMESTAMP '2023-01-31 00:00:00'
),
people AS (
  SELECT subject, subscriberid, count(*) AS m, count(opened) AS o
  FROM mails JOIN subjects USING (sendid) LEFT JOIN opened USING (subscriberid, sendid) GROUP BY 1, 2
),
rates AS (SELECT subject, sum(m)::BIGINT AS mails, sum(o)::BIGINT AS opened, count(*) AS people, sum(o) / sum(m) AS rate FROM people GROUP BY 1),
spreads AS (SELECT subject, sqrt(sum((o - m * rate) ** 2)) * 100 / any_value(mails) AS s FROM people JOIN rates USING (subject) GROUP BY 1)
SELECT subject, mails, opened, people, rate * 100 AS open_rate, rate * 100 - 1.96 * s AS low, rate * 100 + 1.96 * s AS high
FROM rates JOIN spreads USING (subject)"""
