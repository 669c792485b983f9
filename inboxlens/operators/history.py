"""Lifetime measures of each subscriber at many month ends, from one pass over the extracts.

The engagement fact of a month end differs from that of the month before in few rows. Rows
here therefore carry the month ends at which they hold: from ``since`` on and before
``until`` (null: no end). Each send meets its events once, and what reaches a subscriber are
the changes per month end, which running totals turn into the measures of every month end.

Counts are those of ``engagement_fact``: a send repeats for each job of its sendid and for
each roll-up of its opens, clicks, bounces and unsubscribes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.times import day_counted, days_between, utc_date
from inboxlens.operators.fact import JOIN_KEYS, ROLLUP_KEYS
from inboxlens.operators.sizing import (
    DEFAULT_BROADCAST_BYTES,
    MIN_ROWS_TO_CHECK,
    broadcast_if_small,
    measure_key_skew,
    payload_bytes,
    salt_big_side,
    salt_small_side,
    salted_left_join,
)
from inboxlens.sources.extracts import BOUNCES, CLICKS, OPENS, UNSUBSCRIBES, EmailExtracts, event_time
from inboxlens.sources.store import cut_lineage


def _month_end(day: Column, ends: list[dt.date]) -> Column:
    """The first of ``ends`` on or after ``day``; later than all of them if there is none."""
    return F.when(day.isNotNull(), F.greatest(F.last_day(day), F.lit(ends[0])))


def _periods(changes: DataFrame, keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """Running ``totals`` over the changes of each key (one row per ``since``), each from its
    month end to the next change, and a first period without totals before all changes."""
    order = Window.partitionBy(*keys).orderBy("since")
    running = changes.select(*keys, "since", F.lead("since").over(order).alias("until"), F.row_number().over(order).alias("_nth"),
                             *[total.over(order).alias(name) for name, total in totals.items()])
    period = F.struct("since", "until", *totals)
    before = F.struct(F.lit(None).cast("date").alias("since"), F.col("since").alias("until"),
                      *[F.lit(None).cast(running.schema[name].dataType).alias(name) for name in totals])
    return running.select(*keys, F.inline(F.when(F.col("_nth") == 1, F.array(before, period)).otherwise(F.array(period))))


def _holds(since: str, until: str) -> Column:
    return F.col(since).isNull() | F.col(until).isNull() | (F.col(since) < F.col(until))


def event_periods(extracts: EmailExtracts, ends: list[dt.date]) -> DataFrame:
    """Per (subscriberid, sendid) with events: ``copies`` that the fact has of each of its sends,
    whether they ``bounced``, and the date of the last open, as periods."""
    events = None
    for name, table in ((OPENS, extracts.opens), (CLICKS, extracts.clicks), (BOUNCES, extracts.bounces), (UNSUBSCRIBES, extracts.unsubscribes)):
        category = F.col("bouncecategory") if name == BOUNCES else F.lit(None).cast("string")
        rows = table.select(F.lit(name).alias("kind"), *ROLLUP_KEYS, category.alias("category"), event_time(table).alias("t"))
        events = rows if events is None else events.unionByName(rows)
    rollup = [*JOIN_KEYS, "kind", "subscriberkey", "category"]
    monthly = (events.groupBy(*rollup, _month_end(day_counted("t"), ends).alias("since")).agg(F.max("t").alias("t"))
               .where(F.col("t").isNotNull() & (F.col("since") <= F.lit(ends[-1]))).repartition(*JOIN_KEYS))
    first = F.row_number().over(Window.partitionBy(*rollup).orderBy("since")) == 1
    kinds = (OPENS, CLICKS, BOUNCES, UNSUBSCRIBES)
    changes = (monthly.withColumn("first", first).groupBy(*JOIN_KEYS, "since")
               .agg(*[F.count_if(F.col("first") & (F.col("kind") == kind)).alias(kind) for kind in kinds],
                    F.max(F.when(F.col("kind") == OPENS, utc_date("t"))).alias("opened")))
    copies = F.lit(1)
    periods = _periods(changes, JOIN_KEYS, {kind: F.sum(kind) for kind in kinds} | {"last_open": F.max("opened")})
    for kind in kinds:
        copies = copies * F.greatest(F.col(kind), F.lit(1))
    return periods.select(*JOIN_KEYS, F.col("since").alias("event_since"), "until", copies.alias("copies"),
                          (F.col(BOUNCES) > 0).alias("bounced"), "last_open")


def unsubscribe_periods(extracts: EmailExtracts, ends: list[dt.date]) -> DataFrame:
    """Per subscriberkey that ever unsubscribed from a send: the latest unsubscribe date, as periods."""
    left = extracts.unsubscribes
    first = (left.select(*ROLLUP_KEYS, event_time(left).alias("left")).groupBy(*ROLLUP_KEYS).agg(F.min("left").alias("left"))
             .where(F.col("left").isNotNull()).drop("subscriberkey"))
    sends = extracts.sends.where(F.col("subscriberkey").isNotNull())
    met = sends.join(broadcast_if_small(first), JOIN_KEYS)
    sent = utc_date(event_time(sends))
    since = F.when(sent.isNotNull(), F.greatest(_month_end(sent, ends), _month_end(day_counted("left"), ends)))
    changes = (met.select("subscriberkey", since.alias("since"), utc_date("left").alias("left"))
               .groupBy("subscriberkey", "since").agg(F.max("left").alias("left")).where(F.col("since") <= F.lit(ends[-1])))
    periods = _periods(changes, ["subscriberkey"], {"last_unsubscribe": F.max("left")})
    return periods.withColumnsRenamed({"since": "left_since", "until": "left_until"})


def lifetime_history(extracts: EmailExtracts, ends: list[dt.date], broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                     skew_check_rows: int = MIN_ROWS_TO_CHECK) -> DataFrame:
    """Per subscriberkey and month end (successive ones), the measures that lifecycle labels need, as
    ``lifetime_engagement`` has them on that day; no row where that has none."""
    sends = extracts.sends
    jobs = extracts.send_jobs.groupBy("sendid").agg(F.count(F.lit(1)).alias("jobs"))
    skew = measure_key_skew(sends, JOIN_KEYS, min_rows=skew_check_rows)
    keys, events = JOIN_KEYS, event_periods(extracts, ends)
    rows = sends.select(*ROLLUP_KEYS, utc_date(event_time(sends)).alias("sent"), F.monotonically_increasing_id().alias("_pos"))
    if skew is not None and skew.any:
        keys, rows, events = [*JOIN_KEYS, "_salt"], salt_big_side(rows, skew, "_pos"), salt_small_side(events, skew)
    rows = (rows.drop("_pos").withColumn("since", _month_end(F.col("sent"), ends)).where(F.col("since") <= F.lit(ends[-1]))
            .join(events, keys, "left").where(_holds("since", "until"))
            .join(broadcast_if_small(jobs, broadcast_bytes), "sendid", "left")
            .select("subscriberkey", "sent", F.greatest("since", "event_since").alias("since"), "until", "last_open",
                    (F.coalesce("copies", F.lit(1)) * F.coalesce("jobs", F.lit(1))).alias("copies"), F.coalesce("bounced", F.lit(False)).alias("bounced")))

    left = cut_lineage(unsubscribe_periods(extracts, ends))
    if payload_bytes(left) <= broadcast_bytes:
        rows = rows.join(F.broadcast(left), "subscriberkey", "left")
    else:
        rows = salted_left_join(cut_lineage(rows), left, "subscriberkey")
    kept = F.when(F.col("last_unsubscribe").isNull() | (F.col("sent") <= F.col("last_unsubscribe")), F.col("copies")).otherwise(0)
    rows = (rows.withColumns({"since": F.greatest("since", "left_since"), "until": F.least("until", "left_until")}).where(_holds("since", "until"))
            .select("subscriberkey", "sent", "since", "until", "last_open", kept.alias("kept"), F.when(F.col("bounced"), 0).otherwise(kept).alias("delivered")))

    starts = F.struct(F.col("since").alias("month_end"), "kept", "delivered", "sent", "last_open")
    none = F.lit(None).cast("date")
    ended = F.struct(F.col("until").alias("month_end"), (-F.col("kept")).alias("kept"), (-F.col("delivered")).alias("delivered"),
                     none.alias("sent"), none.alias("last_open"))
    changes = (rows.select("subscriberkey", F.inline(F.when(F.col("until").isNull(), F.array(starts)).otherwise(F.array(starts, ended))))
               .groupBy("subscriberkey", "month_end")
               .agg(F.sum("kept").alias("kept"), F.sum("delivered").alias("delivered"), F.min("sent").alias("first_sent"),
                    F.max("sent").alias("last_sent"), F.max("last_open").alias("last_open")))
    order = Window.partitionBy("subscriberkey").orderBy("month_end")
    totals = changes.select("subscriberkey", "month_end", F.lead("month_end").over(order).alias("next"),
                            F.sum("kept").over(order).alias("kept"), F.sum("delivered").over(order).alias("ttl_delivered"),
                            F.min("first_sent").over(order).alias("first_sent"), F.max("last_sent").over(order).alias("last_sent"),
                            F.max("last_open").over(order).alias("last_open")).where(F.col("kept") > 0)
    held = F.filter(F.array(*[F.lit(d) for d in ends]), lambda d: (d >= F.col("month_end")) & (F.col("next").isNull() | (d < F.col("next"))))
    since = lambda day: F.when(F.col("subscriberkey").isNotNull(), days_between(day, "month_end"))
    return (totals.withColumn("month_end", F.explode(held))
            .select("subscriberkey", "month_end", "ttl_delivered", since("first_sent").alias("days_on_file"),
                    since("last_sent").alias("days_since_last_sent"), since("last_open").alias("days_since_last_open")))
