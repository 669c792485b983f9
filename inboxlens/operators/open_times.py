"""How fast mails are opened, in any range of send dates.

A quantile sketch per send date holds a few thousand sample values with their weights,
whatever the number of mails. Sketches of many days merge into one, so a range is answered
from the stored days alone, without the events.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF, DEFAULT_REPORT_END, DEFAULT_REPORT_START
from inboxlens.functions.times import as_date, utc_date, utc_instant
from inboxlens.sources.extracts import event_time

# Size of the sketches: ranks are off by about 0.3% of the mails.
SKETCH_SIZE = 1000
DECILES = tuple(n / 10 for n in range(1, 10))


def first_open_hours(sends: DataFrame, opens: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Send date and hours to the first open within ``days`` days of each mail that was opened
    in that time. A mail is a distinct (subscriberid, sendid, send time), listed once its days
    are over at ``as_of``; rows without ids or a readable time are left out.

    Mails and opens of a person and send lie in one order of time, latest first, so the last
    open passed before a mail is its first one. No mail meets more than one open."""
    ids, within = ["subscriberid", "sendid"], F.lit(dt.timedelta(days=days))
    mails = (sends.select(*ids, event_time(sends).alias("t"), F.lit(None).cast("timestamp").alias("opened"))
             .where(F.col("t") + within <= utc_instant(as_of)))
    seen = opens.select(*ids, event_time(opens).alias("t")).where(F.col("t").isNotNull()).withColumn("opened", F.col("t"))
    rows = mails.unionByName(seen).dropna(subset=ids).distinct()
    latest_first = (Window.partitionBy(*ids).orderBy(F.col("t").desc(), F.col("opened").desc_nulls_last())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("first", F.last("opened", ignorenulls=True).over(latest_first))
            .where(F.col("opened").isNull() & (F.col("first") <= F.col("t") + within))
            .select(utc_date("t").alias("send_date"),
                    ((F.unix_micros("first") - F.unix_micros("t")) / 3_600_000_000).alias("hours")))


def open_time_sketches(hours: DataFrame) -> DataFrame:
    """One summary per send date: opened mails and the sketch of their hours."""
    return hours.groupBy("send_date").agg(F.count("hours").alias("opened_mails"),
                                          F.kll_sketch_agg_double("hours", SKETCH_SIZE).alias("sketch"))


def months_and_whole(start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> list[tuple[dt.date, dt.date]]:
    """Each calendar month from ``start`` to ``end``, cut at both, and the whole range."""
    start, end = as_date(start), as_date(end)
    ranges, first = [], start
    while first <= end:
        last = min(end, first.replace(day=calendar.monthrange(first.year, first.month)[1]))
        ranges.append((first, last))
        first = last + dt.timedelta(days=1)
    return ranges if ranges == [(start, end)] else ranges + [(start, end)]


def open_time_quantiles(sketches: DataFrame, ranges: list[tuple[dt.date, dt.date]],
                        shares: tuple[float, ...] = DECILES) -> DataFrame:
    """Hours within which each share ``p`` of the opened mails was opened, per range of send
    dates (both ends in). Ranges without opened mails have no rows."""
    listed = F.array(*[F.struct(F.lit(a).alias("range_start"), F.lit(b).alias("range_end")) for a, b in ranges])
    holding = F.filter(listed, lambda r: F.col("send_date").between(r["range_start"], r["range_end"]))
    merged = (sketches.select(F.explode(holding).alias("range"), "sketch").groupBy("range.range_start", "range.range_end")
              .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    p = F.array(*[F.lit(s) for s in shares])
    found = F.arrays_zip(p.alias("p"), F.kll_sketch_get_quantile_double("sketch", p).alias("hours"))
    return merged.select("range_start", "range_end", F.inline(found).alias("p", "hours"))
