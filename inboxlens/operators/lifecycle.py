"""Lifecycle segments, the open-gap curve and the tier-by-lifecycle cross-tab.

All inputs are per-subscriber rows from ``subscriber_activity``, which carries
look-back counts and lifetime recency side by side; tier and lifecycle of a
subscriber are therefore two projections of the same row and need no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_REPORT_END, DEFAULT_REPORT_START, DEFAULT_TIER_THRESHOLDS, MIN_DELIVERED, WINDOWS, as_date
from inboxlens.functions import labels as L
from inboxlens.functions.rates import open_rate
from inboxlens.operators.distribution import cumulative_share
from inboxlens.operators.tiers import TIER_CTES

T1, T2 = DEFAULT_TIER_THRESHOLDS


def open_gap_hist(lifetime: DataFrame) -> DataFrame:
    """Engaged subscribers (three or more delivered, at least one open) per gap in
    days between last send and last open, negative gaps counted as 0."""
    engaged = lifetime.where((F.col("ttl_delivered") >= MIN_DELIVERED) & (F.col("unique_opens") > 0))
    return (engaged.select("subscriberkey",
                           F.greatest(F.col("diff_btw_last_send_last_open"), F.lit(0)).alias("gap"))
            .groupBy("gap").agg(F.count("subscriberkey").alias("customers")))


def open_gap_cdf(hist: DataFrame) -> DataFrame:
    """Cumulative share of engaged subscribers by open gap, with the largest gap."""
    return cumulative_share(hist, "gap", "customers", max_col="max_gap").select(
        "gap", "customers", "cum_pct", F.col("max_gap").cast("int").alias("max_gap"))


def lifecycle_column(fix_never_opened: bool = False) -> F.Column:
    return L.lifecycle("ttl_delivered", "days_on_file", "days_since_last_sent", "days_since_last_open",
                       fix_never_opened)


def lifecycle_segment(lifetime: DataFrame, fix_never_opened: bool = False, *keep: str) -> DataFrame:
    """Per subscriber: lifecycle label from send and open recency, beside the columns to ``keep``."""
    return lifetime.select("subscriberkey", *keep, lifecycle_column(fix_never_opened).alias("lifecycle"))


def lifecycle_summary(lifetime: DataFrame, fix_never_opened: bool = False) -> DataFrame:
    """Per label: subscribers and their delivered mails (reported as total_sent),
    distinct sends opened and clicked."""
    return (lifetime.withColumn("lifecycle", lifecycle_column(fix_never_opened))
            .groupBy("lifecycle").agg(
                F.count("subscriberkey").alias("customers"),
                F.sum("ttl_delivered").cast("long").alias("total_sent"),
                F.sum("unique_opens").cast("long").alias("total_opens"),
                F.sum("unique_clicks").cast("long").alias("total_clicks")))


def tier_expr(n: int, t1: float, t2: float, use_file_age: bool = True) -> F.Column:
    """Tier over window N computed on a per-subscriber activity row."""
    rate = open_rate(f"unique_opens_{n}days", f"ttl_delivered_{n}days")
    return L.engagement_tier(rate, f"ttl_delivered_{n}days", "days_on_file", t1, t2, use_file_age)


def lifecycle_of(fix_never_opened: bool = False) -> F.Column:
    """Lifecycle label computed on a per-subscriber activity row (NULL for the NULL key)."""
    label = L.lifecycle("ttl_delivered", "lifetime_days_on_file", "days_since_last_sent",
                        "days_since_last_open", fix_never_opened)
    return F.when(F.col("subscriberkey").isNotNull(), label)


def segment_cross(activity: DataFrame, n: int = 90, t1: float = T1, t2: float = T2,
                  fix_never_opened: bool = False) -> DataFrame:
    """Per subscriber: tier over window N (file-age rule on) beside the lifecycle
    label; the NULL-key row has no lifecycle label."""
    return activity.select("subscriberkey", tier_expr(n, t1, t2).alias("tier"),
                           lifecycle_of(fix_never_opened).alias("lifecycle"))


def _pivot_cells() -> list[F.Column]:
    """One conditional count per lifecycle label: partial counts merge map-side and the
    column set is fixed by the label list."""
    return [F.count(F.when(F.col("lifecycle") == label, F.col("subscriberkey"))).alias(col)
            for label, col in L.LIFECYCLE_COLUMNS]


def segment_pivot(cross: DataFrame) -> DataFrame:
    """Tiers as rows, the nine lifecycle labels as columns, distinct subscribers in
    each cell (0 for pairs that never occur)."""
    return cross.groupBy("tier").agg(*_pivot_cells())


def segment_pivot_all_windows(activity: DataFrame, t1: float = T1, t2: float = T2,
                              fix_never_opened: bool = False) -> DataFrame:
    """The cross-tabulation for all windows, from one pass over the subscribers."""
    tiers = [F.struct(F.lit(n).cast("int").alias("window_days"), tier_expr(n, t1, t2).alias("tier")) for n in WINDOWS]
    rows = activity.select("subscriberkey", lifecycle_of(fix_never_opened).alias("lifecycle"), F.inline(F.array(*tiers)))
    return rows.groupBy("window_days", "tier").agg(*_pivot_cells())


def subscriber_profile(activity: DataFrame, t1: float = T1, t2: float = T2,
                       fix_never_opened: bool = False) -> DataFrame:
    """One row per subscriber: tiers for all three windows (file-age rule on),
    lifecycle label and days since last open."""
    cols = ["subscriberkey", "days_on_file"]
    for n in WINDOWS:
        cols += [open_rate(f"unique_opens_{n}days", f"ttl_delivered_{n}days").alias(f"open_rate_{n}"),
                 tier_expr(n, t1, t2).alias(f"tier_{n}")]
    cols += [lifecycle_of(fix_never_opened).alias("lifecycle"), "days_since_last_open"]
    return activity.select(*cols)



def lifecycle_transition(earlier: DataFrame, later: DataFrame, from_as_of, to_as_of,
                         fix_never_opened: bool = False) -> DataFrame:
    """Subscribers per (lifecycle label at an earlier as-of date, label at a later
    one), from the per-subscriber activity rows computed at each date.

    A NULL label on one side means the subscriber had no kept send at that date
    (not yet on file, or every send excluded). The NULL key is not a subscriber
    and is left out. Each side holds one row per key, so the full outer join has
    no hot keys; both sides come out of an aggregation on subscriberkey, so the
    join can reuse that partitioning, and the final count merges map-side.
    """
    def labels(activity: DataFrame, name: str) -> DataFrame:
        return activity.where(F.col("subscriberkey").isNotNull()).select(
            "subscriberkey", lifecycle_of(fix_never_opened).alias(name))

    pairs = labels(earlier, "from_lifecycle").join(labels(later, "to_lifecycle"), "subscriberkey", "full")
    return (pairs.groupBy("from_lifecycle", "to_lifecycle")
            .agg(F.count("subscriberkey").alias("customers"))
            .select(F.lit(from_as_of).cast("date").alias("from_as_of"),
                    F.lit(to_as_of).cast("date").alias("to_as_of"),
                    "from_lifecycle", "to_lifecycle", "customers"))


def month_ends(start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> list[dt.date]:
    """Last days of months from ``start`` to ``end``, both ends in."""
    start, end = as_date(start), as_date(end)
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    return [d for d in days if (d + dt.timedelta(days=1)).day == 1]


def lifecycle_periods(labels: DataFrame) -> DataFrame:
    """Periods in which a subscriber keeps one label, from (subscriberkey, lifecycle,
    month_end) rows, one per key and month end; a month without a row ends the period.

    Within a period, month number and row number rise together, so their difference names it.
    A key has one row per month, so no group is large; the NULL key counts as one key."""
    month = F.year("month_end") * 12 + F.month("month_end")
    place = F.row_number().over(Window.partitionBy("subscriberkey", "lifecycle").orderBy("month_end"))
    return (labels.withColumn("_period", month - place).groupBy("subscriberkey", "lifecycle", "_period")
            .agg(F.min("month_end").alias("valid_from"), F.max("month_end").alias("valid_to"),
                 F.count("month_end").cast("int").alias("months")).drop("_period"))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default as-of date and thresholds.
# ---------------------------------------------------------------------------

# Days since the last open, from the longest; never opened counts as 0 days.
_LIFECYCLE_SQL = """CASE WHEN ttl_delivered = 0 THEN 'No Emails Delivered'
     WHEN ttl_delivered < 3 OR days_on_file < 30 THEN 'New Customer'
     WHEN days_since_last_sent >= 365 THEN 'Not Targeted'
     WHEN days_since_last_sent IS NULL THEN 'Other'
     ELSE CASE WHEN days_since_last_open >= 365 THEN 'Other'
               WHEN days_since_last_open > 180 THEN 'Dormant'
               WHEN days_since_last_open > 90 THEN 'Inactive'
               WHEN days_since_last_open > 45 THEN 'Engaged but at Risk'
               ELSE 'Engaged' END END"""

LIFECYCLE_CTES = TIER_CTES + f""",
lifecycle_segment AS (
  SELECT *, {_LIFECYCLE_SQL} AS lifecycle FROM lifetime_engagement
),
open_gap_hist AS (
  SELECT greatest(diff_btw_last_send_last_open, 0) AS gap, count(subscriberkey) AS customers
  FROM lifetime_engagement WHERE ttl_delivered >= 3 AND unique_opens > 0 GROUP BY 1
)""" + "".join(f""",
segment_cross_{n} AS (
  SELECT t.subscriberkey, t.tier, l.lifecycle
  FROM tiered_fa_{n} t LEFT JOIN lifecycle_segment l ON t.subscriberkey = l.subscriberkey
)""" for n in WINDOWS)

_PIVOT_CELLS = ",\n       ".join(
    f"count(subscriberkey) FILTER (WHERE lifecycle = '{label}') AS {col}" for label, col in L.LIFECYCLE_COLUMNS)

OPEN_GAP_HIST_SQL = "WITH " + LIFECYCLE_CTES + "\nSELECT gap::INTEGER AS gap, customers FROM open_gap_hist"
OPEN_GAP_CDF_SQL = "WITH " + LIFECYCLE_CTES + """
SELECT gap::INTEGER AS gap, customers,
       sum(customers) OVER (ORDER BY gap) * 100.0 / sum(customers) OVER () AS cum_pct,
       (max(gap) OVER ())::INTEGER AS max_gap
FROM open_gap_hist"""
LIFECYCLE_SEGMENT_SQL = "WITH " + LIFECYCLE_CTES + "\nSELECT subscriberkey, lifecycle FROM lifecycle_segment"
LIFECYCLE_SUMMARY_SQL = "WITH " + LIFECYCLE_CTES + """
SELECT lifecycle, count(subscriberkey) AS customers, sum(ttl_delivered)::BIGINT AS total_sent,
       sum(unique_opens)::BIGINT AS total_opens, sum(unique_clicks)::BIGINT AS total_clicks
FROM lifecycle_segment GROUP BY lifecycle"""
SEGMENT_CROSS_SQL = "WITH " + LIFECYCLE_CTES + "\nSELECT * FROM segment_cross_90"
SEGMENT_PIVOT_SQL = "WITH " + LIFECYCLE_CTES + f"""
SELECT tier, {_PIVOT_CELLS}
FROM segment_cross_90 GROUP BY tier"""
SEGMENT_PIVOT_ALL_WINDOWS_SQL = "WITH " + LIFECYCLE_CTES + "\n" + "\nUNION ALL\n".join(f"""
SELECT {n}::INTEGER AS window_days, tier, {_PIVOT_CELLS}
FROM segment_cross_{n} GROUP BY tier""" for n in WINDOWS)
SUBSCRIBER_PROFILE_SQL = "WITH " + LIFECYCLE_CTES + """
SELECT t90.subscriberkey, t90.days_on_file,
       t90.open_rate AS open_rate_90, t90.tier AS tier_90,
       t180.open_rate AS open_rate_180, t180.tier AS tier_180,
       t365.open_rate AS open_rate_365, t365.tier AS tier_365,
       l.lifecycle, l.days_since_last_open
FROM tiered_fa_90 t90
JOIN tiered_fa_180 t180 ON t90.subscriberkey IS NOT DISTINCT FROM t180.subscriberkey
JOIN tiered_fa_365 t365 ON t90.subscriberkey IS NOT DISTINCT FROM t365.subscriberkey
LEFT JOIN lifecycle_segment l ON t90.subscriberkey = l.subscriberkey"""


# Transition between a quarter before the as-of date (2022-11-01) and the
# as-of date: the lifecycle statement run at both dates.
_EARLIER_LIFECYCLE_CTES = LIFECYCLE_CTES.replace("2023-01-31", "2022-11-01")
LIFECYCLE_TRANSITION_SQL = f"""
SELECT DATE '2022-11-01' AS from_as_of, DATE '2023-01-31' AS to_as_of,
       e.lifecycle AS from_lifecycle, l.lifecycle AS to_lifecycle, count(*)::BIGINT AS customers
FROM (WITH {_EARLIER_LIFECYCLE_CTES}
      SELECT subscriberkey, lifecycle FROM lifecycle_segment WHERE subscriberkey IS NOT NULL) e
FULL OUTER JOIN (WITH {LIFECYCLE_CTES}
      SELECT subscriberkey, lifecycle FROM lifecycle_segment WHERE subscriberkey IS NOT NULL) l
  ON e.subscriberkey = l.subscriberkey
GROUP BY ALL"""

_MONTHLY_LABELS_SQL = " UNION ALL ".join(f"""
SELECT *, DATE '{day}' AS month_end
FROM (WITH {LIFECYCLE_CTES.replace("2023-01-31", str(day))} SELECT subscriberkey, lifecycle FROM lifecycle_segment)"""
                                         for day in month_ends())
LIFECYCLE_HISTORY_SQL = f"""
WITH labels AS ({_MONTHLY_LABELS_SQL}),
numbered AS (
  SELECT *, year(month_end) * 12 + month(month_end)
            - row_number() OVER (PARTITION BY subscriberkey, lifecycle ORDER BY month_end) AS period
  FROM labels
)
SELECT subscriberkey, lifecycle, min(month_end) AS valid_from, max(month_end) AS valid_to, count(*)::INTEGER AS months
FROM numbered GROUP BY subscriberkey, lifecycle, period"""
