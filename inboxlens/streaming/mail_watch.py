"""What happens to each mail soon after it is sent, kept current while rows keep arriving.

Sends and one kind of event (opens or bounces) arrive as files. Each micro-batch adds its
rows to two stored tables, a folder per batch each:

* ``mails``: subscriberid, sendid and send time;
* ``events``: subscriberid, sendid and time of the events.

A batch reads nothing that is stored and stores each row once, so its time depends on its own
size only. Mails and events meet when a result is read, so it doesn't matter which of them
landed first, or how late. Files keep their rows in order of time, so a result that needs a
stretch of time skips the rest. A batch that is repeated after a stop replaces what it left,
so it neither loses nor repeats anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF
from inboxlens.functions.times import parse_event_time, utc_instant
from inboxlens.operators.sizing import broadcast_if_small
from inboxlens.sources.extracts import BOUNCES, EVENT_TIME_SQL, OPENS, SENDS
from inboxlens.streaming.campaign_stream import event_stream

MAIL = ["subscriberid", "sendid", "t"]
_TABLES = {
    "mails": "subscriberid bigint, sendid bigint, t timestamp, _batch bigint",
    "events": "subscriberid bigint, sendid bigint, at timestamp, _batch bigint",
    "warnings": "sendid bigint, hour timestamp, mails bigint, bounced bigint, bounce_rate double, _batch bigint",
}
_TIMES = {"mails": "t", "events": "at"}


class MailWatch:
    """Mails and the first event of each within ``hours`` of sending. With ``max_delay_hours``,
    rows that landed longer than that after their time are left out."""

    def __init__(self, spark: SparkSession, state_dir: str, event_table: str, hours: int, max_delay_hours: int | None = None):
        self.spark, self.state_dir, self.event_table = spark, state_dir.rstrip("/"), event_table
        self.within, self.max_delay_hours = dt.timedelta(hours=hours), max_delay_hours

    def rows(self, name: str) -> DataFrame:
        """What all batches stored of a table, a mail as often as it landed."""
        path = f"{self.state_dir}/{name}"
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], _TABLES[name])
        rows = self.spark.read.schema(_TABLES[name]).parquet(path)
        return rows.where(F.col(_TIMES[name]).isNotNull()) if name in _TIMES else rows

    def stored(self, name: str, before: int | None = None) -> DataFrame:
        """A stored table, or what batches before the given one stored of it. Each mail is there
        once, with the batch that brought it first."""
        rows = self.rows(name)
        if name == "mails":
            rows = rows.groupBy(*MAIL).agg(F.min("_batch").alias("_batch"))
        return rows if before is None else rows.where(F.col("_batch") < before)

    def write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.state_dir}/{name}/_batch={batch_id}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of rows with ``table_name``, ids, ``eventdate`` and ``extracted_at``."""
        # Rows to leave out are stored without a time and dropped when read: a filter on the
        # parsed time would make Spark parse every row twice.
        timed = batch.select("table_name", "subscriberid", "sendid", parse_event_time("eventdate").alias("t"), "extracted_at")
        if self.max_delay_hours is not None:
            in_time = F.col("extracted_at") <= F.col("t") + F.lit(dt.timedelta(hours=self.max_delay_hours))
            timed = timed.withColumn("t", F.when(in_time, F.col("t")))
        for name, table in (("mails", SENDS), ("events", self.event_table)):
            rows = timed.where(F.col("table_name") == table).select("subscriberid", "sendid", F.col("t").alias(_TIMES[name]))
            self.write(rows.sortWithinPartitions(_TIMES[name]), name, batch_id)

    def with_first(self, mails: DataFrame, events: DataFrame) -> DataFrame:
        """Each of the given mails once, with the first of the given events that follows it within
        the time allowed, null if there is none.

        Both are read together from the latest to the earliest, each mail taking the event seen
        last. Joining them would pair all of a person's mails and events of a campaign, which are
        many where it sends every day."""
        both = mails.select(*MAIL, F.lit(None).cast("timestamp").alias("at")).union(events.select("subscriberid", "sendid", "at", "at"))
        # An event at the very time of the mail follows it.
        so_far = (Window.partitionBy("subscriberid", "sendid").orderBy(F.desc("t"), F.asc_nulls_last("at"))
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        follows = F.col("subscriberid").isNotNull() & F.col("sendid").isNotNull() & (F.col("next") <= F.col("t") + F.lit(self.within))
        return (both.withColumn("next", F.last("at", ignorenulls=True).over(so_far)).where(F.col("at").isNull())
                .select(*MAIL, F.when(follows, F.col("next")).alias("first")).distinct())


def start(watch: MailWatch, landing_dir: str, after_batch=None, available_now: bool = False,
          processing_time: str = "5 minutes", files_per_trigger: int | None = None):
    """Start the streaming query; ``after_batch`` is called with the id of each batch taken in."""
    def process(batch: DataFrame, batch_id: int) -> None:
        watch.add(batch, int(batch_id))
        if after_batch is not None:
            after_batch(int(batch_id))

    stream = event_stream(watch.spark, landing_dir, files_per_trigger, (SENDS, watch.event_table))
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{watch.state_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


# -- opens: which mails to send again -----------------------------------------------

def open_watch(spark: SparkSession, state_dir: str, days: int = 7) -> MailWatch:
    return MailWatch(spark, state_dir, OPENS, 24 * days)


def open_latency(watch: MailWatch, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mails whose days were over at ``as_of`` with their first open in that time, null for
    those to send again. It can be read at any time; opens that land later correct it."""
    end = utc_instant(as_of)
    mails = watch.rows("mails").where(F.col("t") <= end - F.lit(watch.within))
    opens = watch.rows("events").where(F.col("at") <= end)
    return watch.with_first(mails, opens).select("subscriberid", "sendid", F.col("t").alias("send_time"), F.col("first").alias("first_open_time"))


def run_open_latency_stream(spark: SparkSession, landing_dir: str, state_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Take in all that has landed since the last run, and return the list as it is then."""
    watch = open_watch(spark, state_dir, days)
    start(watch, landing_dir, available_now=True).awaitTermination()
    return open_latency(watch, as_of)


# -- bounces: which campaigns to stop -------------------------------------------------

def clock_hour(time: F.Column) -> F.Column:
    """The UTC clock hour of a time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


class BounceAlerts:
    """Warns once per campaign, as soon as more than ``limit`` percent of at least ``min_mails``
    mails sent within a clock hour have bounced within an hour each."""

    def __init__(self, spark: SparkSession, state_dir: str, limit: float = 5, min_mails: int = 20, max_delay_hours: int = 48):
        self.watch = MailWatch(spark, state_dir, BOUNCES, 1, max_delay_hours)
        self.limit, self.min_mails = limit, min_mails

    def alerts(self, among: DataFrame | None = None) -> DataFrame:
        """The first hour of each campaign that passes the limit, by all rows so far; with
        ``among``, the first of those (sendid, hour) pairs."""
        mails, bounces = self.watch.rows("mails"), self.watch.rows("events")
        if among is not None:
            start, end = among.agg(F.min("hour"), F.max("hour") + F.expr("INTERVAL 1 HOUR")).first()
            inside = F.col("t").between(start, end) if start else F.lit(False)
            mails = (mails.where(inside).withColumn("hour", clock_hour(F.col("t")))
                     .join(broadcast_if_small(among), ["sendid", "hour"], "left_semi"))
            bounces = bounces.where(F.col("at").between(start, end + self.watch.within) if start else F.lit(False))
        hours = (self.watch.with_first(mails, bounces).groupBy("sendid", clock_hour(F.col("t")).alias("hour"))
                 .agg(F.count(F.lit(1)).alias("mails"), F.count("first").alias("bounced"))
                 .withColumn("bounce_rate", F.col("bounced") * 100 / F.col("mails"))
                 .where((F.col("mails") >= self.min_mails) & (F.col("bounce_rate") > self.limit)))
        return (hours.groupBy("sendid").agg(F.min(F.struct("hour", "mails", "bounced", "bounce_rate")).alias("first"))
                .select("sendid", "first.*"))

    def warn(self, batch_id: int) -> None:
        """Store warnings for the campaigns that this batch took over the limit. Only hours in
        which it has new mails, or that its bounces may follow, can have passed it, so no others
        are counted again."""
        mails, bounces = (self.watch.rows(name).where(F.col("_batch") == batch_id) for name in ("mails", "events"))
        reach = F.sequence(clock_hour(F.col("at") - F.lit(self.watch.within)), clock_hour(F.col("at")), F.expr("INTERVAL 1 HOUR"))
        hours = mails.select("sendid", clock_hour(F.col("t")).alias("hour")).union(bounces.select("sendid", F.explode(reach)))
        warned = self.watch.stored("warnings", batch_id).select("sendid")
        self.watch.write(self.alerts(hours.distinct().join(warned, "sendid", "left_anti")), "warnings", batch_id)

    def warnings(self) -> DataFrame:
        """All warnings given, with the numbers as they were then."""
        return self.watch.stored("warnings")


def run_bounce_alerts(spark: SparkSession, landing_dir: str, state_dir: str, limit: float = 5, min_mails: int = 20) -> DataFrame:
    """Take in all that has landed since the last run, warn, and return the alerts by all rows so far."""
    alerts = BounceAlerts(spark, state_dir, limit, min_mails)
    start(alerts.watch, landing_dir, alerts.warn, available_now=True).awaitTermination()
    return alerts.alerts()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default parameters.
# ---------------------------------------------------------------------------

OPEN_LATENCY_SQL = f"""
WITH mails AS (SELECT DISTINCT subscriberid, sendid, {EVENT_TIME_SQL} AS send_time FROM email_sends),
opens AS (SELECT subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_opens)
SELECT m.subscriberid, m.sendid, send_time, min(t) AS first_open_time
FROM mails m LEFT JOIN opens o ON m.subscriberid = o.subscriberid AND m.sendid = o.sendid
 AND t BETWEEN send_time AND send_time + INTERVAL 7 DAY
WHERE send_time + INTERVAL 7 DAY <= TIMESTAMP '2023-01-31 00:00:00' GROUP BY 1, 2, 3"""

BOUNCE_ALERTS_SQL = f"""
WITH sent AS (
  SELECT DISTINCT subscriberid, sendid, {EVENT_TIME_SQL} AS send_time FROM email_sends
  WHERE timezone('UTC', extracted_at) <= ({EVENT_TIME_SQL}) + INTERVAL 48 HOUR
),
bounces AS (
  SELECT subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_bounces
  WHERE timezone('UTC', extracted_at) <= ({EVENT_TIME_SQL}) + INTERVAL 48 HOUR
),
mails AS (
  SELECT s.*, EXISTS (SELECT 1 FROM bounces b WHERE b.subscriberid = s.subscriberid AND b.sendid = s.sendid
                      AND t BETWEEN send_time AND send_time + INTERVAL 1 HOUR) AS bounced FROM sent s
)
SELECT sendid, date_trunc('hour', send_time) AS hour, count(*) AS mails, count(*) FILTER (WHERE bounced) AS bounced,
       count(*) FILTER (WHERE bounced) * 100.0 / count(*) AS bounce_rate
FROM mails GROUP BY 1, 2 HAVING count(*) >= 20 AND bounce_rate > 5
QUALIFY row_number() OVER (PARTITION BY sendid ORDER BY hour) = 1"""
