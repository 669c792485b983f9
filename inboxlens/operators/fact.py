"""The engagement fact: one row per send up to the as-of date with its events.

Plan shape (per as-of date):

* each event table is rolled up on its natural key over parsed times at or
  before as-of 00:00 UTC, with map-side partial aggregation, so a hot
  subscriber or send collapses before the shuffle;
* the send base joins the send jobs through a size-checked broadcast;
* the four roll-ups join the send base on (subscriberid, sendid). All four joins
  share that hash partitioning, so the send base is shuffled once and adaptive
  execution can broadcast a small roll-up;
* a chain of joins is out of reach of adaptive skew splitting, so a pair
  holding a large share of the sends (repeated rows, one address mailed many
  times by one send) and a large share of NULL pairs are found in a sample
  and salted over many tasks.

Roll-ups keep subscriberkey in their grouping but the joins ignore it, so a
subscriber id carrying two keys, or a send bounced under two categories,
multiplies the send row. That fan-out is part of the report's definition.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF, as_date
from inboxlens.functions.times import hour_boundaries_between, utc_date, utc_instant
from inboxlens.operators.sizing import (
    DEFAULT_BROADCAST_BYTES,
    MIN_ROWS_TO_CHECK,
    broadcast_if_small,
    measure_key_skew,
    salt_big_side,
    salt_small_side,
)
from inboxlens.sources.extracts import EVENT_TIME_SQL, EmailExtracts, event_time

JOIN_KEYS = ["subscriberid", "sendid"]
ROLLUP_KEYS = ["subscriberkey", "subscriberid", "sendid"]

FACT_COLUMNS = [
    "sendid", "emailname", "subject", "send_date", "send_time", "subscriberkey", "subscriberid",
    "isbounced", "bouncetype", "bounce_time", "total_opens", "first_open_time", "last_open_time",
    "total_clicks", "first_click_time", "last_click_time", "time_to_first_open",
    "unsubscribed_time", "has_unsubscribed",
]


def send_base(sends: DataFrame, send_jobs: DataFrame, as_of=DEFAULT_AS_OF,
              broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Sends whose time parses and whose UTC date is on or before ``as_of`` (the whole
    day in), paired with every send job of the same sendid (none: NULL name)."""
    return _send_base(sends, send_jobs, as_of, broadcast_bytes, with_position=False)


def _send_base(sends: DataFrame, send_jobs: DataFrame, as_of, broadcast_bytes: int,
               with_position: bool) -> DataFrame:
    day_after = as_date(as_of) + _dt.timedelta(days=1)
    # The position is taken on the extract as read, before any shuffle, so a
    # retried task numbers its rows the same way.
    position = [F.monotonically_increasing_id().alias("_pos")] if with_position else []
    s = sends.select("subscriberkey", "subscriberid", "sendid", event_time(sends).alias("send_time"), *position)
    s = s.where(F.col("send_time") < utc_instant(day_after))
    jobs = send_jobs.select("sendid", "emailname", "subject")
    joined = s.join(broadcast_if_small(jobs, broadcast_bytes), "sendid", "left")
    return joined.select(
        "subscriberkey", "subscriberid", "sendid", "emailname", "subject", "send_time",
        utc_date("send_time").alias("send_date"), *(["_pos"] if with_position else []),
    )


def _timed_events(events: DataFrame, *extra: str) -> DataFrame:
    """Event rows with their parsed time ``_t`` (NULL when it does not parse)."""
    return events.select(*ROLLUP_KEYS, *extra, event_time(events).alias("_t"))


def _until(as_of) -> F.Column:
    # Events count at or before as_of 00:00 UTC. The condition is folded into the
    # aggregates (and empty groups dropped after them) rather than filtered first:
    # a filter on the parsed time makes Spark parse every row twice, once for the
    # filter and once for the projection.
    return F.col("_t") <= utc_instant(as_of)


def _rollup(events: DataFrame, as_of, keys: list[str], aggs) -> DataFrame:
    inside = _until(as_of)
    out = events.groupBy(*keys).agg(F.count_if(inside).alias("_n"), *[a(inside) for a in aggs])
    return out.where(F.col("_n") > 0)


def open_rollup(opens: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (subscriberkey, subscriberid, sendid): open count, first and last open."""
    return _rollup(_timed_events(opens), as_of, ROLLUP_KEYS, [
        lambda c: F.min(F.when(c, F.col("_t"))).alias("first_open_time"),
        lambda c: F.max(F.when(c, F.col("_t"))).alias("last_open_time"),
    ]).select(*ROLLUP_KEYS, F.col("_n").alias("total_opens"), "first_open_time", "last_open_time")


def click_rollup(clicks: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (subscriberkey, subscriberid, sendid): click count, first and last click."""
    return _rollup(_timed_events(clicks), as_of, ROLLUP_KEYS, [
        lambda c: F.min(F.when(c, F.col("_t"))).alias("first_click_time"),
        lambda c: F.max(F.when(c, F.col("_t"))).alias("last_click_time"),
    ]).select(*ROLLUP_KEYS, F.col("_n").alias("total_clicks"), "first_click_time", "last_click_time")


def bounce_rollup(bounces: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (subscriberkey, subscriberid, sendid, bouncecategory): first bounce and the
    greatest non-null reason (code-point order)."""
    if "bouncereason" not in bounces.columns:
        bounces = bounces.withColumn("bouncereason", F.lit(None).cast("string"))
    keys = ROLLUP_KEYS + ["bouncecategory"]
    return _rollup(_timed_events(bounces, "bouncecategory", "bouncereason"), as_of, keys, [
        lambda c: F.min(F.when(c, F.col("_t"))).alias("bounce_time"),
        lambda c: F.max(F.when(c, F.col("bouncereason"))).alias("bouncereason"),
    ]).select(*keys, "bounce_time", "bouncereason")


def unsubscribe_rollup(unsubscribes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (subscriberkey, subscriberid, sendid): first unsubscribe time."""
    return _rollup(_timed_events(unsubscribes), as_of, ROLLUP_KEYS, [
        lambda c: F.min(F.when(c, F.col("_t"))).alias("unsubscribed_time"),
    ]).select(*ROLLUP_KEYS, "unsubscribed_time")


@dataclass(frozen=True)
class EventRollups:
    """The four roll-ups whose events the fact attaches to its sends."""

    opens: DataFrame
    clicks: DataFrame
    bounces: DataFrame
    unsubscribes: DataFrame


def engagement_fact(extracts: EmailExtracts, as_of=DEFAULT_AS_OF,
                    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                    skew_check_rows: int | None = MIN_ROWS_TO_CHECK) -> DataFrame:
    """One row per send (times fan-out) with opens, clicks, bounce and unsubscribe."""
    rollups = EventRollups(open_rollup(extracts.opens, as_of), click_rollup(extracts.clicks, as_of),
                           bounce_rollup(extracts.bounces, as_of), unsubscribe_rollup(extracts.unsubscribes, as_of))
    return attach_events(extracts.sends, extracts.send_jobs, rollups, as_of, broadcast_bytes, skew_check_rows)


def attach_events(sends: DataFrame, send_jobs: DataFrame, rollups: EventRollups, as_of=DEFAULT_AS_OF,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                  skew_check_rows: int | None = MIN_ROWS_TO_CHECK) -> DataFrame:
    """The engagement fact from sends and roll-ups taken at the same ``as_of``.

    When the sends have at least ``skew_check_rows`` rows (``None``: never), a
    sample of their (subscriberid, sendid) pairs is checked for pairs holding
    more than one shuffle partition's share, and for a large share of NULL
    pairs. Those rows are salted over many tasks (see ``sizing``); without
    any, the plan is the plain chain of joins.
    """
    skew = None
    if skew_check_rows is not None:
        skew = measure_key_skew(sends, JOIN_KEYS, min_rows=skew_check_rows)
    salted = skew is not None and skew.any
    base = _send_base(sends, send_jobs, as_of, broadcast_bytes, with_position=salted)
    opens = rollups.opens.drop("subscriberkey")
    clicks = rollups.clicks.drop("subscriberkey")
    bounces = rollups.bounces.select(*JOIN_KEYS, F.col("bouncecategory").alias("bouncetype"), "bounce_time",
                                     F.lit(1).alias("_bounced"))
    unsubs = rollups.unsubscribes.select(*JOIN_KEYS, "unsubscribed_time", F.lit(1).alias("_unsub"))
    keys = JOIN_KEYS
    if salted:
        keys = JOIN_KEYS + ["_salt"]
        base = salt_big_side(base, skew, "_pos").drop("_pos")
        opens, clicks, bounces, unsubs = (salt_small_side(r, skew) for r in (opens, clicks, bounces, unsubs))
    joined = (base.join(opens, keys, "left")
              .join(clicks, keys, "left")
              .join(bounces, keys, "left")
              .join(unsubs, keys, "left"))
    return joined.select(
        "sendid", "emailname", "subject", "send_date", "send_time", "subscriberkey", "subscriberid",
        F.coalesce(F.col("_bounced"), F.lit(0)).cast("int").alias("isbounced"),
        "bouncetype", "bounce_time", "total_opens", "first_open_time", "last_open_time",
        "total_clicks", "first_click_time", "last_click_time",
        F.when(F.col("first_open_time").isNotNull(),
               hour_boundaries_between("send_time", "first_open_time")).alias("time_to_first_open"),
        "unsubscribed_time",
        F.coalesce(F.col("_unsub"), F.lit(0)).cast("int").alias("has_unsubscribed"),
    )


def time_to_first_open(fact: DataFrame) -> DataFrame:
    """Opened fact rows with the clock-hour boundaries from send to first open."""
    return fact.where(F.col("first_open_time").isNotNull()).select(
        "sendid", "subscriberkey", "subscriberid", "send_time", "first_open_time",
        hour_boundaries_between("send_time", "first_open_time").alias("hours"),
    )


# Bands of hours from send to first open: (order, label, lowest hour, highest hour).
OPEN_DELAY_BANDS = (
    (1, "before send", None, -1),
    (2, "same hour", 0, 0),
    (3, "1 hour", 1, 1),
    (4, "2-3 hours", 2, 3),
    (5, "4-23 hours", 4, 23),
    (6, "1-2 days", 24, 71),
    (7, "3 days or more", 72, None),
)


def time_to_first_open_hist(fact: DataFrame) -> DataFrame:
    """Opened sends and distinct subscribers per band of hours to first open.

    Two aggregation levels (per band and subscriber, then per band) so the
    distinct count merges map-side; the bands are a fixed list of seven.
    """
    hours = hour_boundaries_between("send_time", "first_open_time")
    band = None
    order = None
    for pos, label, lo, hi in OPEN_DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (hours >= lo)
        if hi is not None:
            cond = cond & (hours <= hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
        order = F.when(cond, pos) if order is None else order.when(cond, pos)
    opened = fact.where(F.col("first_open_time").isNotNull()).select(
        order.cast("int").alias("band_order"), band.alias("band"), "subscriberkey")
    per_key = opened.groupBy("band_order", "band", "subscriberkey").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("band_order", "band").agg(
        F.sum("_n").cast("long").alias("opened_sends"),
        F.count("subscriberkey").alias("subscribers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operators above, over views named after the
# extract tables, with the default as-of date. Used by the tests as an
# independent statement of the same results.
# ---------------------------------------------------------------------------


SEND_BASE_CTES = f"""
sends_parsed AS (
  SELECT subscriberkey, subscriberid, sendid, {EVENT_TIME_SQL} AS send_time FROM email_sends
),
send_base AS (
  SELECT s.subscriberkey, s.subscriberid, s.sendid, j.emailname, j.subject, s.send_time,
         CAST(s.send_time AS DATE) AS send_date
  FROM sends_parsed s LEFT JOIN send_jobs j ON s.sendid = j.sendid
  WHERE s.send_time IS NOT NULL AND CAST(s.send_time AS DATE) <= DATE '2023-01-31'
)"""

ROLLUP_CTES = f"""
opens_parsed AS (
  SELECT subscriberkey, subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_opens
),
open_rollup AS (
  SELECT subscriberkey, subscriberid, sendid, count(*) AS total_opens,
         min(t) AS first_open_time, max(t) AS last_open_time
  FROM opens_parsed WHERE t <= TIMESTAMP '2023-01-31 00:00:00'
  GROUP BY subscriberkey, subscriberid, sendid
),
clicks_parsed AS (
  SELECT subscriberkey, subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_clicks
),
click_rollup AS (
  SELECT subscriberkey, subscriberid, sendid, count(*) AS total_clicks,
         min(t) AS first_click_time, max(t) AS last_click_time
  FROM clicks_parsed WHERE t <= TIMESTAMP '2023-01-31 00:00:00'
  GROUP BY subscriberkey, subscriberid, sendid
),
bounces_parsed AS (
  SELECT subscriberkey, subscriberid, sendid, bouncecategory, bouncereason, {EVENT_TIME_SQL} AS t
  FROM email_bounces
),
bounce_rollup AS (
  SELECT subscriberkey, subscriberid, sendid, bouncecategory, min(t) AS bounce_time,
         max(bouncereason) AS bouncereason
  FROM bounces_parsed WHERE t <= TIMESTAMP '2023-01-31 00:00:00'
  GROUP BY subscriberkey, subscriberid, sendid, bouncecategory
),
unsubs_parsed AS (
  SELECT subscriberkey, subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_unsubscribes
),
unsubscribe_rollup AS (
  SELECT subscriberkey, subscriberid, sendid, min(t) AS unsubscribed_time
  FROM unsubs_parsed WHERE t <= TIMESTAMP '2023-01-31 00:00:00'
  GROUP BY subscriberkey, subscriberid, sendid
)"""

ENGAGEMENT_FACT_CTES = SEND_BASE_CTES + "," + ROLLUP_CTES + """,
engagement_fact AS (
  SELECT b.sendid, b.emailname, b.subject, b.send_date, b.send_time, b.subscriberkey, b.subscriberid,
         CASE WHEN g.subscriberid IS NOT NULL THEN 1 ELSE 0 END AS isbounced,
         g.bouncecategory AS bouncetype, g.bounce_time,
         o.total_opens, o.first_open_time, o.last_open_time,
         c.total_clicks, c.first_click_time, c.last_click_time,
         CASE WHEN o.first_open_time IS NULL THEN NULL
              ELSE date_diff('hour', b.send_time, o.first_open_time) END AS time_to_first_open,
         u.unsubscribed_time,
         CASE WHEN u.subscriberid IS NOT NULL THEN 1 ELSE 0 END AS has_unsubscribed
  FROM send_base b
  LEFT JOIN open_rollup o ON b.subscriberid = o.subscriberid AND b.sendid = o.sendid
  LEFT JOIN click_rollup c ON b.subscriberid = c.subscriberid AND b.sendid = c.sendid
  LEFT JOIN bounce_rollup g ON b.subscriberid = g.subscriberid AND b.sendid = g.sendid
  LEFT JOIN unsubscribe_rollup u ON b.subscriberid = u.subscriberid AND b.sendid = u.sendid
)"""

SEND_BASE_SQL = "WITH " + SEND_BASE_CTES + "\nSELECT * FROM send_base"
OPEN_ROLLUP_SQL = "WITH " + ROLLUP_CTES + "\nSELECT * FROM open_rollup"
CLICK_ROLLUP_SQL = "WITH " + ROLLUP_CTES + "\nSELECT * FROM click_rollup"
BOUNCE_ROLLUP_SQL = "WITH " + ROLLUP_CTES + "\nSELECT * FROM bounce_rollup"
UNSUBSCRIBE_ROLLUP_SQL = "WITH " + ROLLUP_CTES + "\nSELECT * FROM unsubscribe_rollup"
ENGAGEMENT_FACT_SQL = "WITH " + ENGAGEMENT_FACT_CTES + "\nSELECT * FROM engagement_fact"
TIME_TO_FIRST_OPEN_SQL = "WITH " + ENGAGEMENT_FACT_CTES + """
SELECT sendid, subscriberkey, subscriberid, send_time, first_open_time,
       date_diff('hour', send_time, first_open_time) AS hours
FROM engagement_fact WHERE first_open_time IS NOT NULL"""

TIME_TO_FIRST_OPEN_HIST_SQL = "WITH " + ENGAGEMENT_FACT_CTES + """,
opened AS (
  SELECT subscriberkey, date_diff('hour', send_time, first_open_time) AS h
  FROM engagement_fact WHERE first_open_time IS NOT NULL
),
banded AS (
  SELECT subscriberkey,
         CASE WHEN h < 0 THEN 1 WHEN h = 0 THEN 2 WHEN h = 1 THEN 3 WHEN h <= 3 THEN 4
              WHEN h <= 23 THEN 5 WHEN h <= 71 THEN 6 ELSE 7 END AS band_order
  FROM opened
)
SELECT band_order::INTEGER AS band_order,
       CASE band_order WHEN 1 THEN 'before send' WHEN 2 THEN 'same hour' WHEN 3 THEN '1 hour'
            WHEN 4 THEN '2-3 hours' WHEN 5 THEN '4-23 hours' WHEN 6 THEN '1-2 days'
            ELSE '3 days or more' END AS band,
       count(*) AS opened_sends, count(DISTINCT subscriberkey) AS subscribers
FROM banded GROUP BY band_order"""
