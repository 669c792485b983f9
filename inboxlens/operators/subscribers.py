"""Per-subscriber engagement: unsubscribe exclusion, look-back windows and
lifetime measures.

Both per-subscriber tables (look-back windows and lifetime) come from one
shared aggregate, ``subscriber_activity``:

1. the latest unsubscribe date per subscriberkey is small (only subscribers who
   ever unsubscribed) and joins the fact through a size-checked broadcast; a row
   is *kept* unless it was sent after that date;
2. level one groups by (subscriberkey, sendid), turning "distinct sends opened"
   into 0/1 flags and counting rows; map-side partial aggregation folds
   repeated sends of one job (a daily digest) before the shuffle;
3. level two groups by subscriberkey and sums. A hot subscriberkey (a seed-list
   address) is summed in parallel partial aggregates, never collected.

Measures taken before the exclusion (days since last send, open, click) and
after it (counts, last send and open dates) sit side by side in the result,
so the lifecycle and tier reports need no join between the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF, WINDOWS
from inboxlens.functions.times import date_lit, days_between, in_lookback, utc_date
from inboxlens.operators.campaigns import CAMPAIGN_SUMMARY_CTES
from inboxlens.operators.fact import FACT_COLUMNS
from inboxlens.operators.sizing import DEFAULT_BROADCAST_BYTES, payload_bytes, salted_left_join


def last_unsubscribe_dates(fact: DataFrame) -> DataFrame:
    """Per non-null subscriberkey that ever unsubscribed: the latest unsubscribe date."""
    return (fact.where(F.col("subscriberkey").isNotNull() & F.col("unsubscribed_time").isNotNull())
            .groupBy("subscriberkey")
            .agg(F.max(utc_date("unsubscribed_time")).alias("_last_unsub")))


def _with_last_unsubscribe(fact: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Attach each row's latest unsubscribe date of its key.

    The per-key dates are measured first: within ``broadcast_bytes`` they are
    broadcast and the fact is not shuffled at all; beyond it the join is salted
    by row position, so a hot key (even one made of repeated rows) still
    spreads over many tasks. Equi-joins never
    match a NULL key, so those rows keep no date and all stay. Pass a stored or
    checkpointed fact: it is read twice (dates, then rows).
    """
    dates = last_unsubscribe_dates(fact)
    if payload_bytes(dates) <= broadcast_bytes:
        return fact.join(F.broadcast(dates), "subscriberkey", "left")
    return salted_left_join(fact, dates, "subscriberkey")


def _kept() -> F.Column:
    return F.col("_last_unsub").isNull() | (F.col("send_date") <= F.col("_last_unsub"))


def unsubscribe_exclusion(fact: DataFrame,
                          broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Fact rows minus each subscriber's sends dated after their latest unsubscribe."""
    return _with_last_unsubscribe(fact, broadcast_bytes).where(_kept()).select(*FACT_COLUMNS)


# Columns of the fact that subscriber_activity reads.
ACTIVITY_COLUMNS = ["subscriberkey", "sendid", "send_date", "isbounced", "total_opens", "last_open_time",
                    "total_clicks", "last_click_time", "unsubscribed_time"]


def subscriber_activity(fact: DataFrame, as_of=DEFAULT_AS_OF, windows=WINDOWS,
                        broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """One row per subscriberkey that keeps at least one send after the exclusion
    (NULL key as one row), with look-back and lifetime measures."""
    rows = _with_last_unsubscribe(fact, broadcast_bytes)
    kept = _kept()
    delivered = F.col("isbounced") == 0
    opened = F.col("total_opens") > 0
    clicked = F.col("total_clicks") > 0
    open_date = utc_date("last_open_time")
    level1 = [
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & delivered).alias("delivered"),
        F.max(F.when(kept & opened, 1).otherwise(0)).alias("opened"),
        F.max(F.when(kept & clicked, 1).otherwise(0)).alias("clicked"),
        F.min(F.when(kept, F.col("send_date"))).alias("first_send_kept"),
        F.max(F.when(kept, F.col("send_date"))).alias("last_send_kept"),
        F.max(F.when(kept, open_date)).alias("last_open_kept"),
        F.min("send_date").alias("first_send_all"),
        F.max("send_date").alias("last_send_all"),
        F.max(open_date).alias("last_open_all"),
        F.max(utc_date("last_click_time")).alias("last_click_all"),
    ]
    for n in windows:
        w = kept & in_lookback("send_date", as_of, n)
        level1 += [
            F.count_if(w).alias(f"sent_{n}"),
            F.count_if(w & delivered).alias(f"delivered_{n}"),
            F.max(F.when(w & opened, 1).otherwise(0)).alias(f"opened_{n}"),
            F.max(F.when(w & clicked, 1).otherwise(0)).alias(f"clicked_{n}"),
        ]
    per_send = rows.groupBy("subscriberkey", "sendid").agg(*level1)

    sums = ["kept_rows", "delivered", "opened", "clicked"]
    for n in windows:
        sums += [f"sent_{n}", f"delivered_{n}", f"opened_{n}", f"clicked_{n}"]
    level2 = [F.sum(c).cast("long").alias(c) for c in sums]
    level2 += [F.min(c).alias(c) for c in ("first_send_kept", "first_send_all")]
    level2 += [F.max(c).alias(c) for c in
               ("last_send_kept", "last_open_kept", "last_send_all", "last_open_all", "last_click_all")]
    per_key = per_send.groupBy("subscriberkey").agg(*level2).where(F.col("kept_rows") > 0)

    asof = date_lit(as_of)
    nullkey = F.col("subscriberkey").isNull()
    out = [
        "subscriberkey",
        days_between("first_send_kept", asof).alias("days_on_file"),
    ]
    for n in windows:
        out += [
            F.col(f"sent_{n}").alias(f"ttl_sent_mails_{n}days"),
            F.col(f"delivered_{n}").alias(f"ttl_delivered_{n}days"),
            F.col(f"opened_{n}").alias(f"unique_opens_{n}days"),
            F.col(f"clicked_{n}").alias(f"unique_clicks_{n}days"),
        ]
    out += [
        F.col("kept_rows").alias("ttl_sent_mails"),
        F.col("delivered").alias("ttl_delivered"),
        F.col("opened").alias("unique_opens"),
        F.col("clicked").alias("unique_clicks"),
        # Measures over all fact rows of the key, before the exclusion; the
        # reports leave them empty for the NULL key.
        F.when(~nullkey, days_between("first_send_all", asof)).alias("lifetime_days_on_file"),
        F.when(~nullkey, days_between("last_send_all", asof)).alias("days_since_last_sent"),
        F.when(~nullkey, days_between("last_open_all", asof)).alias("days_since_last_open"),
        F.when(~nullkey, days_between("last_click_all", asof)).alias("days_since_last_click"),
        F.col("last_send_kept").alias("last_email_send_date"),
        F.col("last_open_kept").alias("last_email_open_date"),
        days_between("last_open_kept", "last_send_kept").alias("diff_btw_last_send_last_open"),
    ]
    return per_key.select(*out)


def windowed_columns(windows=WINDOWS) -> list[str]:
    cols = ["subscriberkey", "days_on_file"]
    for n in windows:
        cols += [f"ttl_sent_mails_{n}days", f"ttl_delivered_{n}days", f"unique_opens_{n}days",
                 f"unique_clicks_{n}days"]
    return cols


def windowed_engagement(activity: DataFrame, windows=WINDOWS) -> DataFrame:
    """Per subscriber: days on file and, per look-back window, mails sent and
    delivered and distinct sends opened and clicked."""
    return activity.select(*windowed_columns(windows))


def lifetime_engagement(activity: DataFrame) -> DataFrame:
    """Per subscriber over all time: volumes after the exclusion, recency before it."""
    return activity.select(
        "subscriberkey", "ttl_sent_mails", "ttl_delivered", "unique_opens", "unique_clicks",
        F.col("lifetime_days_on_file").alias("days_on_file"),
        "days_since_last_sent", "days_since_last_open", "days_since_last_click",
        "last_email_send_date", "last_email_open_date", "diff_btw_last_send_last_open",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default as-of date.
# ---------------------------------------------------------------------------

SUBSCRIBER_CTES = CAMPAIGN_SUMMARY_CTES + """,
last_unsub AS (
  SELECT subscriberkey, max(CAST(unsubscribed_time AS DATE)) AS u
  FROM engagement_fact WHERE subscriberkey IS NOT NULL GROUP BY subscriberkey
),
unsubscribe_exclusion AS (
  SELECT f.* FROM engagement_fact f LEFT JOIN last_unsub l ON f.subscriberkey = l.subscriberkey
  WHERE l.u IS NULL OR f.send_date <= l.u
),
windowed_engagement AS (
  SELECT subscriberkey,
         date_diff('day', min(send_date), DATE '2023-01-31')::INTEGER AS days_on_file,
         count(*) FILTER (WHERE send_date BETWEEN DATE '2023-01-31' - INTERVAL 90 DAY AND DATE '2023-01-31') AS ttl_sent_mails_90days,
         count(*) FILTER (WHERE isbounced = 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 90 DAY AND DATE '2023-01-31') AS ttl_delivered_90days,
         count(DISTINCT sendid) FILTER (WHERE total_opens > 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 90 DAY AND DATE '2023-01-31') AS unique_opens_90days,
         count(DISTINCT sendid) FILTER (WHERE total_clicks > 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 90 DAY AND DATE '2023-01-31') AS unique_clicks_90days,
         count(*) FILTER (WHERE send_date BETWEEN DATE '2023-01-31' - INTERVAL 180 DAY AND DATE '2023-01-31') AS ttl_sent_mails_180days,
         count(*) FILTER (WHERE isbounced = 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 180 DAY AND DATE '2023-01-31') AS ttl_delivered_180days,
         count(DISTINCT sendid) FILTER (WHERE total_opens > 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 180 DAY AND DATE '2023-01-31') AS unique_opens_180days,
         count(DISTINCT sendid) FILTER (WHERE total_clicks > 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 180 DAY AND DATE '2023-01-31') AS unique_clicks_180days,
         count(*) FILTER (WHERE send_date BETWEEN DATE '2023-01-31' - INTERVAL 365 DAY AND DATE '2023-01-31') AS ttl_sent_mails_365days,
         count(*) FILTER (WHERE isbounced = 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 365 DAY AND DATE '2023-01-31') AS ttl_delivered_365days,
         count(DISTINCT sendid) FILTER (WHERE total_opens > 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 365 DAY AND DATE '2023-01-31') AS unique_opens_365days,
         count(DISTINCT sendid) FILTER (WHERE total_clicks > 0 AND send_date BETWEEN DATE '2023-01-31' - INTERVAL 365 DAY AND DATE '2023-01-31') AS unique_clicks_365days
  FROM unsubscribe_exclusion GROUP BY subscriberkey
),
all_dates AS (
  SELECT subscriberkey, min(send_date) AS first_send, max(send_date) AS last_send,
         max(CAST(last_open_time AS DATE)) AS last_open, max(CAST(last_click_time AS DATE)) AS last_click
  FROM engagement_fact WHERE subscriberkey IS NOT NULL GROUP BY subscriberkey
),
kept_totals AS (
  SELECT subscriberkey, count(*) AS ttl_sent_mails,
         count(*) FILTER (WHERE isbounced = 0) AS ttl_delivered,
         count(DISTINCT sendid) FILTER (WHERE total_opens > 0) AS unique_opens,
         count(DISTINCT sendid) FILTER (WHERE total_clicks > 0) AS unique_clicks,
         max(send_date) AS last_email_send_date,
         max(CAST(last_open_time AS DATE)) AS last_email_open_date
  FROM unsubscribe_exclusion GROUP BY subscriberkey
),
lifetime_engagement AS (
  SELECT k.subscriberkey, k.ttl_sent_mails, k.ttl_delivered, k.unique_opens, k.unique_clicks,
         date_diff('day', a.first_send, DATE '2023-01-31')::INTEGER AS days_on_file,
         date_diff('day', a.last_send, DATE '2023-01-31')::INTEGER AS days_since_last_sent,
         date_diff('day', a.last_open, DATE '2023-01-31')::INTEGER AS days_since_last_open,
         date_diff('day', a.last_click, DATE '2023-01-31')::INTEGER AS days_since_last_click,
         k.last_email_send_date, k.last_email_open_date,
         date_diff('day', k.last_email_open_date, k.last_email_send_date)::INTEGER AS diff_btw_last_send_last_open
  FROM kept_totals k LEFT JOIN all_dates a ON k.subscriberkey = a.subscriberkey
)"""

UNSUBSCRIBE_EXCLUSION_SQL = "WITH " + SUBSCRIBER_CTES + "\nSELECT * FROM unsubscribe_exclusion"
WINDOWED_ENGAGEMENT_SQL = "WITH " + SUBSCRIBER_CTES + "\nSELECT * FROM windowed_engagement"
LIFETIME_ENGAGEMENT_SQL = "WITH " + SUBSCRIBER_CTES + "\nSELECT * FROM lifetime_engagement"
