"""Keep the stored campaign summary current while extract rows keep arriving.

The five event tables are read as file streams from their landing folders
(new Parquet files as the platform exports them, in export order). The
streams are unioned into one micro-batch stream. A micro-batch takes files up to a number
of bytes, so many small files do not mean many small batches, and one batch stays bounded
after a long stop. ``foreachBatch`` hands each
micro-batch to :class:`inboxlens.plans.incremental.IncrementalEngagement`,
which adds their counts and times to what is stored, without reading the history. The
summary is put together from these when it is read. Rows that land weeks after their
event still count; no watermark drops them. The send jobs are read anew for each micro-batch, so campaigns that
start while the stream runs get their names.

Exactly once: Structured Streaming's checkpoint records which files each
micro-batch read. A micro-batch replayed after a stop keeps its id and replaces what its
first try stored, so a replay neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from inboxlens.config import DEFAULT_AS_OF
from inboxlens.plans.incremental import IncrementalEngagement, landed_rows
from inboxlens.sources.extracts import BOUNCES, EVENT_TABLES, event_time

_COMMON = [
    StructField("subscriberkey", StringType()),
    StructField("subscriberid", LongType()),
    StructField("sendid", LongType()),
    StructField("eventdate", StringType()),
]
_EXTRACTED = [StructField("extracted_at", TimestampType())]

# Columns the summary needs from each landing stream (the files may hold more).
STREAM_SCHEMAS = {
    name: StructType(_COMMON
                     + ([StructField("bouncecategory", StringType()), StructField("bouncereason", StringType())]
                        if name == BOUNCES else [])
                     + _EXTRACTED)
    for name in EVENT_TABLES
}


# Bytes of files that a micro-batch takes from each landing folder.
BATCH_BYTES = 1 << 30


def _ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a landing folder that does not exist yet (a table with no file so far)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def event_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None,
                 tables: tuple[str, ...] = EVENT_TABLES) -> DataFrame:
    """Union of the landing streams of the given tables in the landed-row layout. A micro-batch
    takes ``BATCH_BYTES`` from each folder, or ``files_per_trigger`` files if that is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    for name in tables:
        _ensure_folder(spark, f"{landing_dir.rstrip('/')}/{name}")
    streams = {
        name: spark.readStream.schema(STREAM_SCHEMAS[name])
        .option(*limit)
        .parquet(f"{landing_dir.rstrip('/')}/{name}")
        for name in tables
    }
    return landed_rows(streams)


def start_campaign_summary_stream(spark: SparkSession, landing_dir: str,
                                  send_jobs: Callable[[], DataFrame], state_dir: str, as_of=DEFAULT_AS_OF, available_now: bool = False,
                                  processing_time: str = "5 minutes", files_per_trigger: int | None = None):
    """Start the streaming query; returns the StreamingQuery. ``send_jobs`` is called for
    each micro-batch and reads the table as it is then."""
    refresher = IncrementalEngagement(spark, f"{state_dir.rstrip('/')}/tables", as_of)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each use of a micro-batch would read all its files and parse all its times again.
        parsed = batch.withColumn("eventdate", event_time(batch)).persist()
        try:
            high = parsed.agg(F.max("extracted_at").alias("m")).first()["m"]
            refresher.apply_batch(int(batch_id) + 1, parsed, send_jobs(), high)
        finally:
            parsed.unpersist()

    writer = (event_stream(spark, landing_dir, files_per_trigger).writeStream
              .foreachBatch(process)
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stored_campaign_summary(spark: SparkSession, state_dir: str, as_of=DEFAULT_AS_OF,
                            send_jobs: DataFrame | None = None) -> DataFrame:
    """The summary table the stream keeps current, with names from ``send_jobs`` if given."""
    return IncrementalEngagement(spark, f"{state_dir.rstrip('/')}/tables", as_of).stored_summary(send_jobs)


def run_campaign_summary_stream(spark: SparkSession, landing_dir: str,
                                send_jobs: Callable[[], DataFrame], state_dir: str,
                                as_of=DEFAULT_AS_OF, files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has landed (available-now trigger) and return the
    stored summary, with the names that campaigns have by then; rerunning later picks up
    only files that arrived since."""
    query = start_campaign_summary_stream(spark, landing_dir, send_jobs, state_dir, as_of,
                                          available_now=True, files_per_trigger=files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stored_campaign_summary(spark, state_dir, as_of, send_jobs())
