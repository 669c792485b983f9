"""Whole report runs.

``email_segments_report`` and ``ltv_segments_report`` build every table of the
two reports at one as-of date. The expensive bases (engagement fact,
per-subscriber activity, per-customer revenue and recency) are stored once and
reread, which cuts the lineage and lets all downstream reports share them; the
remaining reports are small aggregates over those stored tables. Each run
returns a manifest: one row per stored table with its row count.

``email_ltv_segments`` joins both sides on the person: email subscribers
carry a subscriberid, which equals the loyalty member_id of members who get
email.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF, DEFAULT_REPORT_END, DEFAULT_REPORT_START, DEFAULT_TIER_THRESHOLDS
from inboxlens.config import DEFAULT_TOP_N, WINDOWS
from inboxlens.operators import campaigns as C
from inboxlens.operators import distribution as D
from inboxlens.operators import fact as FA
from inboxlens.operators import lifecycle as LC
from inboxlens.operators import subscribers as S
from inboxlens.operators import tiers as T
from inboxlens.operators import value as V
from inboxlens.plans.jobs import CURVE_DEFAULT_THRESHOLDS, PURCHASE_COLUMNS
from inboxlens.sources import extracts as X
from inboxlens.sources.store import cut_lineage, materialize
from inboxlens.sources.warehouse import purchases_from_catalog

T1, T2 = DEFAULT_TIER_THRESHOLDS
_MANIFEST_SCHEMA = "table_name string, rows bigint"


def _manifest(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    # Row counts of stored Parquet tables; one row per table written by the run.
    # Each count is a small job of its own, so they run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(lambda df: df.count(), stored.values()))
    return spark.createDataFrame(list(zip(stored.keys(), counts)), _MANIFEST_SCHEMA)


def _run_concurrently(tasks, workers: int = 4) -> None:
    """Run independent store steps as concurrent Spark jobs (one driver thread
    each), so small report tables do not wait on one another."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def email_segments_report(extracts: X.EmailExtracts, as_of=DEFAULT_AS_OF, start=DEFAULT_REPORT_START,
                          end=DEFAULT_REPORT_END, t1: float = T1, t2: float = T2, n: int = DEFAULT_TOP_N,
                          fix_never_opened: bool = False, root: str | None = None) -> dict[str, DataFrame]:
    """Build and store every table of the email report; returns them by name.

    The fact is stored first; the campaign branch and the subscriber branch
    then run side by side, and the small per-window reports run concurrently.
    """
    out: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        out[name] = materialize(df, name, root)
        return out[name]

    fact = keep("engagement_fact", FA.engagement_fact(extracts, as_of))

    def campaign_branch():
        summary = keep("campaign_summary", C.campaign_summary(fact))
        keep("campaign_kpis", C.campaign_kpis(summary, start, end))
        keep("daily_trend", C.daily_trend(summary, start, end))
        keep("send_hour_engagement", C.send_hour_engagement(fact, start, end))
        keep("bounce_category_summary", C.bounce_category_summary(fact, start, end))
        perf = keep("campaign_performance", C.campaign_performance(summary, start, end))
        keep("campaign_rankings", C.campaign_rankings(perf, n))

    def subscriber_branch():
        activity = keep("subscriber_activity", S.subscriber_activity(fact, as_of))
        lifetime = keep("lifetime_engagement", S.lifetime_engagement(activity))

        def window_reports(w):
            def run():
                hist = keep(f"open_rate_hist_{w}", T.open_rate_hist(activity, w))
                keep(f"open_rate_zero_bands_{w}", T.open_rate_zero_bands(hist))
                cdf = keep(f"open_rate_cdf_{w}", T.open_rate_cdf(hist))
                keep(f"open_rate_thresholds_{w}", D.curve_threshold_percentile(cdf, "open_rate", t1, t2))
                keep(f"tier_report_{w}", T.tier_report(T.tier_summary(activity, w, t1, t2)))
            return run

        def gap_reports():
            gap_hist = keep("open_gap_hist", LC.open_gap_hist(lifetime))
            gap_cdf = keep("open_gap_cdf", LC.open_gap_cdf(gap_hist))
            g1, g2 = CURVE_DEFAULT_THRESHOLDS["open_gap"]
            keep("open_gap_thresholds", D.curve_threshold_percentile(gap_cdf, "gap", g1, g2))

        _run_concurrently([
            lambda: keep("windowed_engagement", S.windowed_engagement(activity)),
            *[window_reports(w) for w in WINDOWS],
            lambda: keep("tier_summary_all_windows", T.tier_summary_all_windows(activity, t1, t2)),
            gap_reports,
            lambda: keep("lifecycle_summary", LC.lifecycle_summary(lifetime, fix_never_opened)),
            lambda: keep("segment_pivot_all_windows",
                         LC.segment_pivot_all_windows(activity, t1, t2, fix_never_opened)),
            lambda: keep("subscriber_profile", LC.subscriber_profile(activity, t1, t2, fix_never_opened)),
        ])

    _run_concurrently([campaign_branch, subscriber_branch], workers=2)
    return out


def ltv_segments_report(purchases: DataFrame, as_of=DEFAULT_AS_OF, customer: str = "member_id",
                        date: str = "checkdate", amount: str = "netsalesamount",
                        root: str | None = None) -> dict[str, DataFrame]:
    """Build and store every table of the customer-value report; returns them by name."""
    out: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        out[name] = materialize(df, name, root)
        return out[name]

    cols = {"customer": customer, "date": date, "amount": amount}

    def revenue_branch():
        revenue = keep("revenue_rollup", V.revenue_rollup(V.transaction_flags(purchases, as_of=as_of, **cols)))

        def frequency():
            fhist = keep("frequency_hist", V.frequency_hist(revenue))
            fcdf = keep("frequency_cdf", V.frequency_cdf(fhist))
            keep("frequency_thresholds", D.curve_threshold_percentile(
                fcdf, "p12m_txns", *CURVE_DEFAULT_THRESHOLDS["frequency"]))

        def revenue_curve():
            rhist = keep("revenue_hist", V.revenue_hist(revenue))
            rcdf = keep("revenue_cdf", V.revenue_cdf(rhist))
            keep("revenue_thresholds", D.curve_threshold_percentile(
                rcdf, "avg_rev", *CURVE_DEFAULT_THRESHOLDS["revenue"]))

        _run_concurrently([frequency, revenue_curve], workers=2)

    def recency_branch():
        segments = keep("recency_segment",
                        V.recency_segment(V.recency_base(V.recency_rollup(purchases, **cols), as_of)))
        keep("recency_index_cdf", V.recency_index_cdf(segments))

    _run_concurrently([revenue_branch, recency_branch], workers=2)
    return out


def email_ltv_segments(extracts: X.EmailExtracts, purchases: DataFrame, as_of=DEFAULT_AS_OF,
                       t1: float = T1, t2: float = T2, fix_never_opened: bool = False,
                       customer: str = "member_id", date: str = "checkdate",
                       amount: str = "netsalesamount") -> DataFrame:
    """Members per email segment (lifecycle label, or 90-day tier) crossed with
    their recency segment, with their 12-month purchases and net sales.

    Each subscriberkey is mapped to its subscriberid through the fact; a member
    with two keys in different email segments counts once in each. Members
    without purchases have recency segment NULL and zero sales.
    """
    fact = cut_lineage(FA.engagement_fact(extracts, as_of))
    activity = S.subscriber_activity(fact, as_of)
    profile = LC.subscriber_profile(activity, t1, t2, fix_never_opened).where(F.col("subscriberkey").isNotNull())
    key_to_id = fact.select("subscriberkey", "subscriberid").where(F.col("subscriberkey").isNotNull()).distinct()
    cols = {"customer": customer, "date": date, "amount": amount}
    revenue = V.revenue_rollup(V.transaction_flags(purchases, as_of=as_of, **cols))
    recency = V.recency_segment(V.recency_base(V.recency_rollup(purchases, **cols), as_of))
    value = (revenue.where(F.col("customer_id").isNotNull())
             .join(recency.select("customer_id", "segment_recency"), "customer_id", "full_outer"))
    segments = (profile.select("subscriberkey", F.lit("lifecycle").alias("segment_type"),
                               F.col("lifecycle").alias("segment"))
                .unionByName(profile.select("subscriberkey", F.lit("tier_90").alias("segment_type"),
                                            F.col("tier_90").alias("segment"))))
    per_member = (segments.join(key_to_id, "subscriberkey")
                  .select("segment_type", "segment", F.col("subscriberid").alias("customer_id"))
                  .distinct()
                  .join(value, "customer_id", "left"))
    return per_member.groupBy("segment_type", "segment", "segment_recency").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("p12m_txns"), F.lit(0)).cast("long").alias("p12m_txns"),
        F.coalesce(F.sum("p12m_netsales"), F.lit(0.0)).alias("p12m_netsales"),
        (F.coalesce(F.sum("p12m_netsales"), F.lit(0.0)) / F.count(F.lit(1))).alias("netsales_per_member"),
    )


def run_email_segments_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                              root: str | None = None, **options) -> DataFrame:
    """``options``: report range, tier thresholds and the other parameters of
    :func:`email_segments_report`."""
    return _manifest(spark, email_segments_report(X.read_email_extracts(spark, base_dir), as_of, root=root, **options))


def run_ltv_segments_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                            root: str | None = None, table: str | None = None, **columns) -> DataFrame:
    """``table``: a catalog table to read instead of the purchases in ``base_dir``;
    ``columns``: its ``customer``, ``date`` and ``amount`` columns."""
    columns = PURCHASE_COLUMNS | columns
    purchases = purchases_from_catalog(spark, table, **columns) if table else X.read_purchases(spark, base_dir)
    return _manifest(spark, ltv_segments_report(purchases, as_of, root=root, **columns))


def run_email_ltv_segments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return email_ltv_segments(X.read_email_extracts(spark, base_dir), X.read_purchases(spark, base_dir),
                              as_of, **PURCHASE_COLUMNS)


def run_materialize_result(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                           root: str | None = None) -> DataFrame:
    """Store the campaign summary as a named table, replacing any earlier copy, and
    return the stored copy as reports reread it."""
    summary = C.campaign_summary(FA.engagement_fact(X.read_email_extracts(spark, base_dir), as_of))
    return materialize(summary, "campaign_summary_stored", root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the combined segments, default parameters.
# ---------------------------------------------------------------------------

EMAIL_LTV_SEGMENTS_SQL = "WITH " + LC.LIFECYCLE_CTES + "," + V.VALUE_CTES + """,
profile AS (
  SELECT t.subscriberkey, t.tier AS tier_90, l.lifecycle
  FROM tiered_fa_90 t LEFT JOIN lifecycle_segment l ON t.subscriberkey = l.subscriberkey
  WHERE t.subscriberkey IS NOT NULL
),
segments AS (
  SELECT subscriberkey, 'lifecycle' AS segment_type, lifecycle AS segment FROM profile
  UNION ALL
  SELECT subscriberkey, 'tier_90', tier_90 FROM profile
),
key_to_id AS (
  SELECT DISTINCT subscriberkey, subscriberid FROM engagement_fact WHERE subscriberkey IS NOT NULL
),
member_value AS (
  SELECT coalesce(r.customer_id, s.customer_id) AS customer_id, r.p12m_txns, r.p12m_netsales, s.segment_recency
  FROM (SELECT * FROM revenue_rollup WHERE customer_id IS NOT NULL) r
  FULL OUTER JOIN recency_segment s ON r.customer_id = s.customer_id
),
per_member AS (
  SELECT DISTINCT g.segment_type, g.segment, k.subscriberid AS customer_id
  FROM segments g JOIN key_to_id k ON g.subscriberkey = k.subscriberkey
)
SELECT p.segment_type, p.segment, v.segment_recency,
       count(*) AS members,
       coalesce(sum(v.p12m_txns), 0)::BIGINT AS p12m_txns,
       coalesce(sum(v.p12m_netsales), 0.0)::DOUBLE AS p12m_netsales,
       coalesce(sum(v.p12m_netsales), 0.0)::DOUBLE / count(*) AS netsales_per_member
FROM per_member p LEFT JOIN member_value v ON p.customer_id = v.customer_id
GROUP BY 1, 2, 3"""
