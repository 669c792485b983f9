"""Reading the raw email and purchase extracts.

The extracts arrive as Parquet tables (one per platform export). Each reader
checks the columns the jobs need against the file schema before any row is
read, then projects those columns with their declared types. Event times
arrive as text and are parsed once, with unparseable rows reported and
quarantined rather than silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from inboxlens.functions.times import parse_event_time

SENDS = "email_sends"
OPENS = "email_opens"
CLICKS = "email_clicks"
BOUNCES = "email_bounces"
UNSUBSCRIBES = "email_unsubscribes"
SEND_JOBS = "send_jobs"
PURCHASES = "purchases"
LOYALTY_CARDS = "loyalty_cards"

EVENT_TABLES = (SENDS, OPENS, CLICKS, BOUNCES, UNSUBSCRIBES)
EMAIL_TABLES = EVENT_TABLES + (SEND_JOBS,)

_EVENT_KEYS = ("subscriberkey", "subscriberid", "sendid", "eventdate")

# Columns each job needs, with their declared types.
REQUIRED_COLUMNS = {
    SENDS: _EVENT_KEYS,
    OPENS: _EVENT_KEYS,
    CLICKS: _EVENT_KEYS,
    BOUNCES: _EVENT_KEYS + ("bouncecategory",),
    UNSUBSCRIBES: _EVENT_KEYS,
    SEND_JOBS: ("sendid", "emailname", "subject"),
    PURCHASES: ("member_id", "checkdate", "netsalesamount"),
    LOYALTY_CARDS: ("member_id", "subscriberkey"),
}

DECLARED_TYPES = {
    "subscriberkey": "string",
    "subscriberid": "bigint",
    "sendid": "bigint",
    "bouncecategory": "string",
    "bouncereason": "string",
    "emailname": "string",
    "subject": "string",
    "extracted_at": "timestamp",
    "member_id": "bigint",
    "checkdate": "timestamp",
    "netsalesamount": "double",
    "txn_id": "bigint",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one extract under a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, table: str, required=None) -> DataFrame:
    """Fail before reading rows when a column the jobs need is absent."""
    required = REQUIRED_COLUMNS[table] if required is None else required
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks required column(s) {missing}; has {sorted(present)}")
    return df


def declare(df: DataFrame) -> DataFrame:
    """Cast known columns to their declared types, keeping all columns.

    ``eventdate`` stays as it is: text in raw extracts, a timestamp in loaded ones.
    """
    return df.select(
        [F.col(c).cast(DECLARED_TYPES[c]).alias(c) if c in DECLARED_TYPES else F.col(c)
         for c in df.columns]
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract; the schema check only touches the file footer."""
    df = spark.read.parquet(table_path(base_dir, name))
    return declare(require_columns(df, name))


@dataclass(frozen=True)
class EmailExtracts:
    """The six email-platform tables as the jobs receive them."""

    sends: DataFrame
    opens: DataFrame
    clicks: DataFrame
    bounces: DataFrame
    unsubscribes: DataFrame
    send_jobs: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            SENDS: self.sends,
            OPENS: self.opens,
            CLICKS: self.clicks,
            BOUNCES: self.bounces,
            UNSUBSCRIBES: self.unsubscribes,
            SEND_JOBS: self.send_jobs,
        }

    def events(self) -> dict[str, DataFrame]:
        d = self.by_name()
        d.pop(SEND_JOBS)
        return d


def read_email_extracts(spark: SparkSession, base_dir: str) -> EmailExtracts:
    """Read the six email tables from a folder of ``<name>.parquet`` tables."""
    return EmailExtracts(*(read_table(spark, base_dir, n) for n in EMAIL_TABLES))


def read_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PURCHASES)


def event_time(df: DataFrame) -> "F.Column":
    """The parsed event time of an extract, whether eventdate is raw text or already
    a timestamp (as written by :func:`load_email_extracts`)."""
    dtype = df.schema["eventdate"].dataType
    if isinstance(dtype, TimestampType):
        return F.col("eventdate")
    if isinstance(dtype, StringType):
        return parse_event_time("eventdate")
    return F.col("eventdate").cast("timestamp")


def extract_load_report(extracts: EmailExtracts) -> DataFrame:
    """Per table: rows read, parsed, rejected and repeated.

    For the event tables rows_parsed + rows_rejected = rows_read; send_jobs has
    no event time, so all its rows count as parsed.
    """
    parts = []
    for name, df in extracts.by_name().items():
        if name == SEND_JOBS:
            ok = F.lit(True)
        else:
            ok = event_time(df).isNotNull()
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        groups = groups.withColumn("_ok", ok)
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
                F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n"))), F.lit(0)).cast("long")
                .alias("rows_parsed"),
                F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0)).cast("long")
                .alias("rows_rejected"),
                (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long")
                .alias("rows_repeated"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_time_rejects(extracts: EmailExtracts) -> DataFrame:
    """Rows of the five event tables whose eventdate does not parse, with their table."""
    parts = []
    for name, df in extracts.events().items():
        parts.append(
            df.where(event_time(df).isNull()).select(
                F.lit(name).alias("table_name"),
                "subscriberkey",
                "subscriberid",
                "sendid",
                F.col("eventdate").cast("string").alias("eventdate"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parsed_events(df: DataFrame) -> DataFrame:
    """Rows whose event time parses, with eventdate replaced by the UTC timestamp."""
    return df.withColumn("eventdate", event_time(df)).where(F.col("eventdate").isNotNull())


def purchase_load_report(purchases: DataFrame) -> DataFrame:
    """One row describing the purchase extract: size, missing values, returns, copies."""
    require_columns(purchases, PURCHASES)
    groups = purchases.groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("_n"))
    whole = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("member_id").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_member"),
        F.coalesce(F.sum(F.when(F.col("checkdate").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_date"),
        F.coalesce(F.sum(F.when(F.col("netsalesamount").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_amount"),
        F.coalesce(F.sum(F.when(F.col("netsalesamount") < 0, F.col("_n"))), F.lit(0)).cast("long")
        .alias("returns"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("rows_repeated"),
    )
    if "txn_id" in purchases.columns:
        per_txn = purchases.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
            F.count(F.lit(1)).alias("_n"))
        repeated_ids = per_txn.agg(F.count_if(F.col("_n") > 1).cast("long").alias("repeated_txn_ids"))
    else:
        repeated_ids = purchases.sparkSession.range(1).select(F.lit(0).cast("long").alias("repeated_txn_ids"))
    # Both sides hold one row: stack them and fold into one row.
    cols = whole.columns + ["repeated_txn_ids"]
    stacked = whole.withColumn("repeated_txn_ids", F.lit(None).cast("long")).unionByName(
        repeated_ids.select(
            *[F.lit(None).cast("long").alias(c) for c in whole.columns], "repeated_txn_ids"))
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the extract tables.
# ---------------------------------------------------------------------------


def _parse_sql(col: str) -> str:
    """DuckDB statement of :func:`inboxlens.functions.times.parse_event_time`."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') "
        f"THEN try_cast(trim({col}) AS TIMESTAMP) "
        f"WHEN regexp_full_match(trim({col}), '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} (AM|PM)') "
        f"THEN try_strptime(trim({col}), '%m/%d/%Y %I:%M:%S %p') END"
    )


EVENT_TIME_SQL = _parse_sql("eventdate")

LOAD_EMAIL_EXTRACTS_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{t}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE ({EVENT_TIME_SQL}) IS NOT NULL) AS rows_parsed,
       count(*) FILTER (WHERE ({EVENT_TIME_SQL}) IS NULL) AS rows_rejected,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_repeated
FROM {t}""" for t in EVENT_TABLES]
    + [f"""SELECT '{SEND_JOBS}', count(*), count(*), 0,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {SEND_JOBS}))
FROM {SEND_JOBS}"""])

EVENT_TIME_REJECTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, subscriberkey, subscriberid, sendid, eventdate
FROM {t} WHERE ({EVENT_TIME_SQL}) IS NULL""" for t in EVENT_TABLES)

LOAD_PURCHASES_SQL = """
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE member_id IS NULL) AS null_member,
       count(*) FILTER (WHERE checkdate IS NULL) AS null_date,
       count(*) FILTER (WHERE netsalesamount IS NULL) AS null_amount,
       count(*) FILTER (WHERE netsalesamount < 0) AS returns,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS rows_repeated,
       (SELECT count(*) FROM (SELECT txn_id FROM purchases WHERE txn_id IS NOT NULL
                              GROUP BY txn_id HAVING count(*) > 1)) AS repeated_txn_ids
FROM purchases"""
