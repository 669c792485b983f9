"""Reports over catalog tables that the caller names, with results stored as catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF, DEFAULT_TIER_THRESHOLDS, WINDOWS
from inboxlens.operators import campaigns, fact, lifecycle, subscribers
from inboxlens.operators import value as V
from inboxlens.sources.warehouse import extracts_from_catalog, purchases_from_catalog


def customer_value(spark: SparkSession, table: str, output: str, customer: str, date: str, amount: str,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency segment and revenue of each customer in the catalog table ``table``, whose
    columns the caller names; stored as the catalog table ``output``, which replaces an
    earlier one. Fails before reading rows if a named column is missing."""
    names = {"customer": customer, "date": date, "amount": amount}
    bought = purchases_from_catalog(spark, table, **names)
    revenue = V.revenue_rollup(V.transaction_flags(bought, **names, as_of=as_of))
    segments = V.recency_segment(V.recency_base(V.recency_rollup(bought, **names), as_of))
    # Both sides hold one row per customer; the null customer meets itself.
    joined = segments.alias("s").join(revenue.alias("r"), F.col("s.customer_id").eqNullSafe(F.col("r.customer_id")), "left")
    money = [F.coalesce(F.col(f"r.{c}"), F.lit(0)).cast(revenue.schema[c].dataType).alias(c)
             for c in ("p12m_txns", "p12m_netsales", "p6m_txns", "p6m_netsales", "avg_rev_12m")]
    joined.select("s.customer_id", *money, "s.days_since_last_purchase", "s.index", "s.segment_recency").write.mode(
        "overwrite").saveAsTable(output)
    return spark.table(output)


def email_report(spark: SparkSession, tables: dict[str, str], output: str, as_of=DEFAULT_AS_OF,
                 thresholds: dict[int, tuple[float, float]] | None = None) -> DataFrame:
    """Subscribers per look-back window, engagement tier and lifecycle label.

    ``tables`` maps the standard names of the six email tables to the catalog's, and
    ``thresholds`` look-back windows to their own pair of open rates (default: 50 and 80).
    Engagement fact, campaign summary, the subscriber tables and the segments of each
    window are stored as catalog tables whose names start with ``output``; they replace earlier
    ones. Fails before reading rows if a table or column is missing or a pair is out of order.
    """
    pairs = {n: (thresholds or {}).get(n, DEFAULT_TIER_THRESHOLDS) for n in WINDOWS}
    if unknown := set(thresholds or {}) - set(WINDOWS):
        raise ValueError(f"no look-back window of {sorted(unknown)} days; there are {list(WINDOWS)}")
    if wrong := {n: pair for n, pair in pairs.items() if not pair[0] < pair[1]}:
        raise ValueError(f"the first threshold must be below the second: {wrong}")
    extracts = extracts_from_catalog(spark, tables)

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").saveAsTable(f"{output}_{name}")
        return spark.table(f"{output}_{name}")

    stored = store(fact.engagement_fact(extracts, as_of), "engagement_fact")
    store(campaigns.campaign_summary(stored), "campaign_summary")
    activity = store(subscribers.subscriber_activity(stored, as_of), "subscriber_activity")
    store(subscribers.windowed_engagement(activity), "windowed_engagement")
    store(subscribers.lifetime_engagement(activity), "lifetime_engagement")
    counted = []
    for n, (t1, t2) in pairs.items():
        segments = store(lifecycle.segment_cross(activity, n, t1, t2), f"segments_{n}")
        counted.append(segments.where(F.col("subscriberkey").isNotNull()).groupBy("tier", "lifecycle").agg(F.count(F.lit(1)).alias("customers"))
                       .select(F.lit(n).cast("int").alias("window_days"), F.lit(float(t1)).alias("t1"), F.lit(float(t2)).alias("t2"),
                               "tier", "lifecycle", "customers"))
    return store(reduce(DataFrame.unionByName, counted), "segment_counts")
