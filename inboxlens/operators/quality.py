"""Data-quality checks on the email extracts: identities carried under several
subscriber keys, and events or sends the engagement fact cannot attach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.times import WHITE_SPACE
from inboxlens.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from inboxlens.sources.extracts import SENDS, EmailExtracts


def normalised_key(col: str) -> F.Column:
    """Key with surrounding white space removed and case folded."""
    return F.lower(F.trim(F.col(col), F.lit(WHITE_SPACE)))


def subscriber_key_conflicts(extracts: EmailExtracts) -> DataFrame:
    """Subscriber ids that appear under two or more distinct non-null keys across
    the five event tables, with how many keys, how many of those keys are
    variants of another (same after trimming and case folding), and all rows.

    Three small aggregations, all with map-side partial counts: per (id, key),
    per (id, normalised key) and per id; a hot id is never gathered in one task.
    """
    ids = None
    for df in extracts.events().values():
        part = df.select("subscriberid", "subscriberkey")
        ids = part if ids is None else ids.unionByName(part)
    per_key = ids.groupBy("subscriberid", "subscriberkey").agg(F.count(F.lit(1)).alias("_rows"))
    per_norm = (per_key.groupBy("subscriberid", normalised_key("subscriberkey").alias("_norm"))
                .agg(F.count("subscriberkey").alias("_keys"), F.sum("_rows").alias("_rows")))
    return (per_norm.groupBy("subscriberid").agg(
        F.sum("_keys").alias("key_count"),
        F.coalesce(F.sum(F.when(F.col("_keys") >= 2, F.col("_keys"))), F.lit(0)).alias("variant_count"),
        F.sum("_rows").alias("rows"))
        .where((F.col("key_count") >= 2) & F.col("subscriberid").isNotNull()))


def orphan_events(extracts: EmailExtracts,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per table: all rows and rows the engagement fact cannot attach. Events need a
    send with the same (subscriberid, sendid); sends need a send job.

    No event table is joined to the sends. Sends and events go into one
    aggregation per (subscriberid, sendid) that counts each table's rows and
    notes whether a send exists; partial counts merge map-side, so a pair
    repeated millions of times costs one row per map task. Sends are counted
    per sendid before meeting the send jobs, so that join has one row per key.
    """
    names = [name for name in extracts.events() if name != SENDS]
    keyed = F.col("subscriberid").isNotNull() & F.col("sendid").isNotNull()
    tagged = extracts.sends.select("subscriberid", "sendid", F.lit(SENDS).alias("_table"))
    for name in names:
        df = extracts.events()[name]
        tagged = tagged.unionByName(df.select("subscriberid", "sendid", F.lit(name).alias("_table")))
    per_pair = tagged.groupBy("subscriberid", "sendid").agg(
        F.max(F.when((F.col("_table") == SENDS) & keyed, 1).otherwise(0)).alias("_sent"),
        *[F.count_if(F.col("_table") == name).alias(f"_n{i}") for i, name in enumerate(names)])
    totals = []
    for i, _ in enumerate(names):
        totals += [F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_rows{i}"),
                   F.coalesce(F.sum(F.when(F.col("_sent") == 0, F.col(f"_n{i}"))), F.lit(0)).alias(f"_orph{i}")]
    events = per_pair.agg(*totals).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(f"_rows{i}").alias("rows"),
                 F.col(f"_orph{i}").alias("orphan_rows"))
        for i, name in enumerate(names)])).alias("_r")).select("_r.*")

    jobs = extracts.send_jobs.select("sendid").distinct().withColumn("_job", F.lit(True))
    per_send = extracts.sends.groupBy("sendid").agg(F.count(F.lit(1)).alias("_n"))
    sends = (per_send.join(broadcast_if_small(jobs, broadcast_bytes), "sendid", "left")
             .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                  F.coalesce(F.sum(F.when(F.col("_job").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_rows"))
             .select(F.lit(SENDS).alias("table_name"), "rows", "orphan_rows"))
    return sends.unionByName(events).select(
        "table_name", F.col("rows").cast("long"), F.col("orphan_rows").cast("long"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

SUBSCRIBER_KEY_CONFLICTS_SQL = """
WITH ids AS (
  SELECT subscriberid, subscriberkey FROM email_sends
  UNION ALL SELECT subscriberid, subscriberkey FROM email_opens
  UNION ALL SELECT subscriberid, subscriberkey FROM email_clicks
  UNION ALL SELECT subscriberid, subscriberkey FROM email_bounces
  UNION ALL SELECT subscriberid, subscriberkey FROM email_unsubscribes
),
keys AS (
  SELECT DISTINCT subscriberid, subscriberkey,
         lower(regexp_replace(subscriberkey, '^\\s+|\\s+$', '', 'g')) AS norm
  FROM ids WHERE subscriberkey IS NOT NULL
),
counted AS (
  SELECT subscriberid, subscriberkey, count(*) OVER (PARTITION BY subscriberid, norm) AS same_norm FROM keys
),
per_id AS (
  SELECT subscriberid, count(*) AS key_count, count(*) FILTER (WHERE same_norm >= 2) AS variant_count
  FROM counted GROUP BY subscriberid HAVING count(*) >= 2
)
SELECT p.subscriberid, p.key_count, p.variant_count, r.rows
FROM per_id p JOIN (SELECT subscriberid, count(*) AS rows FROM ids GROUP BY subscriberid) r
  ON p.subscriberid = r.subscriberid"""

ORPHAN_EVENTS_SQL = """
WITH pairs AS (SELECT DISTINCT subscriberid, sendid FROM email_sends),
jobs AS (SELECT DISTINCT sendid FROM send_jobs)
SELECT 'email_sends' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE sendid NOT IN (SELECT sendid FROM jobs) OR sendid IS NULL) AS orphan_rows
FROM email_sends
""" + "".join(f"""UNION ALL
SELECT '{t}', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pairs p
                                          WHERE p.subscriberid = e.subscriberid AND p.sendid = e.sendid))
FROM {t} e
""" for t in ("email_opens", "email_clicks", "email_bounces", "email_unsubscribes"))
