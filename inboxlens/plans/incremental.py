"""Engagement fact and campaign summary over extracts that arrive in batches.

Counts, first and last times of events can be merged, so raw events are needed
only once. Each batch

1. stores its sends, and its events rolled up per person, send and day, as a new part,
2. merges parts once ``merge_every`` of a size have gathered, so that few parts are
   live at any time and a row is rewritten only a few times in its life,
3. records the batch: its high mark, its send jobs and the parts that are live now.

A batch reads no history but the parts it merges. The fact and the summary are put
together from the live parts when they are read. Each file of a part is ordered by send id,
so a filter on ``sendid`` reads only that campaign's share of it.

Events keep the first as-of date that counts them. The same parts therefore serve any
as-of date, earlier or later, and give what a full rebuild at that date gives.

Only recorded batches count, and a record names its parts: a batch repeated after a stop
at any point replaces what it left, also if it had been recorded. Parts that have been
merged stay for readers that still use them; ``unused_parts`` lists those to expire.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF
from inboxlens.functions.times import as_date, day_counted
from inboxlens.operators.campaigns import campaign_summary
from inboxlens.operators.fact import ROLLUP_KEYS, EventRollups, attach_events
from inboxlens.sources.extracts import BOUNCES, CLICKS, OPENS, SENDS, UNSUBSCRIBES, event_time

LANDED_COLUMNS = ["table_name", "subscriberkey", "subscriberid", "sendid", "eventdate",
                  "bouncecategory", "bouncereason", "extracted_at"]
_LANDED_TYPES = {"table_name": "string", "subscriberkey": "string", "subscriberid": "bigint",
                 "sendid": "bigint", "eventdate": "string", "bouncecategory": "string",
                 "bouncereason": "string", "extracted_at": "timestamp"}


def landed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The given event tables in one frame with a table_name column (raw eventdate)."""
    out = None
    for name, df in tables.items():
        cols = []
        for c in LANDED_COLUMNS:
            if c == "table_name":
                cols.append(F.lit(name).alias(c))
            elif c in df.columns:
                cols.append(F.col(c).cast(_LANDED_TYPES[c]).alias(c))
            else:
                cols.append(F.lit(None).cast(_LANDED_TYPES[c]).alias(c))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


_PERSON = "subscriberkey string, subscriberid bigint, sendid bigint"
SENDS_SCHEMA = f"{_PERSON}, eventdate timestamp"
EVENTS_SCHEMA = (f"table_name string, {_PERSON}, bouncecategory string, counts_from date, events bigint, "
                 "first_time timestamp, last_time timestamp, bouncereason string")
# Events of a part are rolled up per these columns. The reason of a bounce is one of them, as
# Spark sorts all rows to find the greatest of several texts, but not to group by a text.
PART_KEYS = ["table_name", *ROLLUP_KEYS, "bouncecategory", "bouncereason", "counts_from"]
JOBS_SCHEMA = "sendid bigint, emailname string, subject string"
RECORD_SCHEMA = ("batch_id bigint, high_mark timestamp, send_jobs string, "
                 "parts array<struct<folder: string, level: int>>")


def _merge(events: DataFrame, *keys: str) -> DataFrame:
    """Rolled-up events with one row per ``keys``."""
    return events.groupBy(*keys).agg(F.sum("events").alias("events"), F.min("first_time").alias("first_time"),
                                     F.max("last_time").alias("last_time"))


class IncrementalEngagement:
    """Stored sends and event roll-ups, kept current batch by batch, and the engagement fact
    and campaign summary at ``as_of`` over them."""

    def __init__(self, spark: SparkSession, state_dir: str, as_of=DEFAULT_AS_OF, merge_every: int = 8):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.as_of = as_date(as_of)
        self.merge_every = merge_every

    # -- records -----------------------------------------------------------
    def _folders(self, pattern: str) -> list[str]:
        """Names of the folders whose files match, in order."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.state_dir}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted({f.getPath().getParent().getName() for f in found or ()})

    def _record(self, before: int | None = None) -> Row | None:
        """Record of the last batch, or of the last one before batch ``before``."""
        names = [n for n in self._folders("batches/*/_SUCCESS") if before is None or int(n) < before]
        if not names:
            return None
        return self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.state_dir}/batches/{names[-1]}").first()

    def last_batch(self) -> tuple[int, _dt.datetime | None]:
        """(last recorded batch id, its high mark); (0, None) before the first batch."""
        last = self._record()
        return (0, None) if last is None else (last["batch_id"], last["high_mark"])

    def live_parts(self) -> list[str]:
        """Folders that the fact and the summary are read from."""
        last = self._record()
        return [] if last is None else [p["folder"] for p in last["parts"]]

    def unused_parts(self) -> list[str]:
        """Folders under ``parts`` that neither the last batch nor a repeat of it needs. Those
        of a batch that is running now are among them, so expire them by age."""
        last = self._record()
        if last is None:
            return self._folders("parts/*/*")
        earlier = self._record(last["batch_id"])
        needed = {p["folder"] for r in (last, earlier) if r is not None for p in r["parts"]}
        return [f for f in self._folders("parts/*/*") if f not in needed]

    # -- parts -------------------------------------------------------------
    def _read(self, name: str, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.state_dir}/parts/{f}/{name}" for f in folders])

    def _write_part(self, batch_id: int, sends: DataFrame, events: DataFrame) -> str:
        folder = f"{batch_id:012d}-{uuid.uuid4().hex}"
        sends.sortWithinPartitions("sendid").write.parquet(f"{self.state_dir}/parts/{folder}/sends")
        events.sortWithinPartitions("table_name", "sendid").write.parquet(f"{self.state_dir}/parts/{folder}/events")
        return folder

    def _merge_due(self, parts: list[tuple[str, int]]) -> tuple[list[str], int]:
        """Parts to merge now and the level of the result. A full level moves up as one part,
        which may fill the next level too."""
        due, level = [], 0
        while True:
            same = [folder for folder, at in parts if at == level]
            if len(same) + bool(due) < self.merge_every:
                return due, level
            due, level = due + same, level + 1

    # -- one batch ---------------------------------------------------------
    def apply_batch(self, batch_id: int, new_rows: DataFrame, send_jobs: DataFrame, high_mark=None) -> None:
        """Add one batch of raw event rows (``landed_rows`` layout). The last batch may be
        repeated and then replaces its first try; earlier ones are in and change nothing."""
        if self.last_batch()[0] > batch_id:
            return
        before = self._record(batch_id)
        parts = [] if before is None else [(p["folder"], p["level"]) for p in before["parts"]]

        # Rows whose time does not parse are dropped from events after counting and from sends when
        # read: a filter on the parsed time would make Spark parse every row twice.
        timed = new_rows.withColumn("eventdate", event_time(new_rows))
        sends = timed.where(F.col("table_name") == SENDS).select(*ROLLUP_KEYS, "eventdate")
        events = (timed.where(F.col("table_name") != SENDS).withColumn("counts_from", day_counted("eventdate")).groupBy(*PART_KEYS)
                  .agg(F.count("eventdate").alias("events"), F.min("eventdate").alias("first_time"), F.max("eventdate").alias("last_time"))
                  .where(F.col("events") > 0))
        parts.append((self._write_part(batch_id, sends, events), 0))

        due, level = self._merge_due(parts)
        if due:
            merged = _merge(self._read("events", EVENTS_SCHEMA, due), *PART_KEYS)
            folder = self._write_part(batch_id, self._read("sends", SENDS_SCHEMA, due), merged)
            parts = [p for p in parts if p[0] not in due] + [(folder, level)]

        jobs = f"send_jobs/{batch_id:012d}-{uuid.uuid4().hex}"
        send_jobs.select("sendid", "emailname", "subject").write.parquet(f"{self.state_dir}/{jobs}")
        record = self.spark.createDataFrame([(batch_id, high_mark, jobs, parts)], RECORD_SCHEMA)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.state_dir}/batches/{batch_id:012d}")

    # -- a run over extract tables ------------------------------------------
    def refresh(self, tables: dict[str, DataFrame], send_jobs: DataFrame, up_to) -> None:
        """Take rows landed after the last recorded high mark and at or before ``up_to``."""
        batch, last_mark = self.last_batch()
        rows = landed_rows(tables).where(F.col("extracted_at") <= F.lit(up_to).cast("timestamp"))
        if last_mark is not None:
            rows = rows.where(F.col("extracted_at") > F.lit(last_mark).cast("timestamp"))
        self.apply_batch(batch + 1, rows, send_jobs, up_to)

    # -- results -------------------------------------------------------------
    def stored_fact(self, send_jobs: DataFrame | None = None) -> DataFrame:
        """The engagement fact at ``as_of``; empty before any send has landed. Names are those
        of ``send_jobs``, or of the send jobs as the last batch found them."""
        last = self._record()
        folders = [] if last is None else [p["folder"] for p in last["parts"]]
        jobs = send_jobs if send_jobs is not None else (
            self.spark.createDataFrame([], JOBS_SCHEMA) if last is None
            else self.spark.read.schema(JOBS_SCHEMA).parquet(f"{self.state_dir}/{last['send_jobs']}"))
        events = self._read("events", EVENTS_SCHEMA, folders).where(F.col("counts_from") <= F.lit(self.as_of))

        def rollup(table: str, *extra: str) -> DataFrame:
            return _merge(events.where(F.col("table_name") == table), *ROLLUP_KEYS, *extra)

        def counted(table: str, kind: str) -> DataFrame:
            return rollup(table).select(*ROLLUP_KEYS, F.col("events").alias(f"total_{kind}s"),
                                        F.col("first_time").alias(f"first_{kind}_time"),
                                        F.col("last_time").alias(f"last_{kind}_time"))

        rollups = EventRollups(
            counted(OPENS, "open"), counted(CLICKS, "click"),
            rollup(BOUNCES, "bouncecategory").withColumnRenamed("first_time", "bounce_time"),
            rollup(UNSUBSCRIBES).select(*ROLLUP_KEYS, F.col("first_time").alias("unsubscribed_time")))
        return attach_events(self._read("sends", SENDS_SCHEMA, folders), jobs, rollups, self.as_of)

    def stored_summary(self, send_jobs: DataFrame | None = None) -> DataFrame:
        """The campaign summary at ``as_of``; empty before any send has landed."""
        return campaign_summary(self.stored_fact(send_jobs))
