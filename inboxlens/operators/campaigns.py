"""Campaign reporting: per-campaign summary, headline KPIs, daily trend,
per-name performance and top/bottom rankings.

The summary's distinct-subscriber counts are computed in two aggregation
levels instead of conditional ``count(DISTINCT ...)``: first per campaign and
subscriberkey (0/1 flags, row counts), then per campaign (sums). Both levels
aggregate partially on the map side, so neither a hot campaign (an always-on
triggered job) nor a hot subscriber lands in one task, and no Expand node
multiplies the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_REPORT_END, DEFAULT_REPORT_START, DEFAULT_TOP_N, as_date
from inboxlens.functions.rates import percent, report_rate
from inboxlens.functions.times import utc_hour
from inboxlens.operators.fact import ENGAGEMENT_FACT_CTES

CAMPAIGN_KEYS = ["sendid", "emailname", "subject", "send_date"]
METRICS = ("delivery", "open", "click", "unsubscribe")


def campaign_summary(fact: DataFrame) -> DataFrame:
    """Per (sendid, emailname, subject, send_date): mails sent, delivered, bounced
    (fact rows with a subscriberkey) and distinct subscriberkeys that opened,
    clicked or unsubscribed."""
    key = F.col("subscriberkey").isNotNull()
    per_subscriber = fact.groupBy(*CAMPAIGN_KEYS, "subscriberkey").agg(
        F.count_if(key).alias("_sent"),
        F.count_if(key & (F.col("isbounced") == 0)).alias("_delivered"),
        F.count_if(key & (F.col("isbounced") == 1)).alias("_bounced"),
        F.max(F.when(key & (F.col("total_opens") > 0), 1).otherwise(0)).alias("_opened"),
        F.max(F.when(key & (F.col("total_clicks") > 0), 1).otherwise(0)).alias("_clicked"),
        F.max(F.when(key & (F.col("has_unsubscribed") == 1), 1).otherwise(0)).alias("_unsub"),
    )
    return per_subscriber.groupBy(*CAMPAIGN_KEYS).agg(
        F.sum("_sent").cast("long").alias("ttl_sent_mails"),
        F.sum("_delivered").cast("long").alias("ttl_delivered"),
        F.sum("_bounced").cast("long").alias("ttl_bounced"),
        F.sum("_opened").cast("long").alias("unique_opens"),
        F.sum("_clicked").cast("long").alias("unique_clicks"),
        F.sum("_unsub").cast("long").alias("ttl_unsubscribes"),
    )


def _in_range(summary: DataFrame, start, end) -> DataFrame:
    return summary.where(F.col("send_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def campaign_kpis(summary: DataFrame, start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> DataFrame:
    """One row of totals over campaigns sent in [start, end]; rates rounded half-even."""
    s = _in_range(summary, start, end)
    totals = s.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(a) for c, a in (
            ("ttl_sent_mails", "total_sent"), ("ttl_delivered", "total_delivered"),
            ("ttl_bounced", "total_bounced"), ("unique_opens", "total_unique_opens"),
            ("unique_clicks", "total_unique_clicks"), ("ttl_unsubscribes", "total_unsubscribes"))]
    )
    return totals.withColumns({
        "open_rate": report_rate("total_unique_opens", "total_delivered"),
        "click_rate": report_rate("total_unique_clicks", "total_delivered"),
    })


def daily_trend(summary: DataFrame, start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> DataFrame:
    """Per send date in [start, end]: volumes and unrounded open, click, delivery rates."""
    s = _in_range(summary, start, end)
    day = s.groupBy("send_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ("ttl_sent_mails", "ttl_delivered", "unique_opens", "unique_clicks")])
    return day.withColumns({
        "open_rate": percent("unique_opens", "ttl_delivered"),
        "click_rate": percent("unique_clicks", "ttl_delivered"),
        "delivery_rate": percent("ttl_delivered", "ttl_sent_mails"),
    })


def campaign_performance(summary: DataFrame, start=DEFAULT_REPORT_START,
                         end=DEFAULT_REPORT_END) -> DataFrame:
    """Per campaign name (exact text, NULL names left out) over [start, end]."""
    s = _in_range(summary, start, end).where(F.col("emailname").isNotNull())
    per_name = s.groupBy("emailname").agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ("ttl_sent_mails", "ttl_delivered", "unique_opens", "unique_clicks", "ttl_unsubscribes")])
    return per_name.withColumns({
        "delivery_rate": percent("ttl_delivered", "ttl_sent_mails"),
        "open_rate": percent("unique_opens", "ttl_delivered"),
        "click_rate": percent("unique_clicks", "ttl_delivered"),
        "unsubscribe_rate": percent("ttl_unsubscribes", "ttl_delivered"),
    })


def _rate_column(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    return f"{metric}_rate"


def _ranked(performance: DataFrame, metric: str, n: int, best: bool) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    rate = F.col(_rate_column(metric))
    if best:
        order = [rate.desc_nulls_last(), F.col("emailname").asc()]
    else:
        # The exact reverse of the best-first order: the last rows of that order first.
        order = [rate.asc_nulls_first(), F.col("emailname").desc()]
    # orderBy + limit plans a distributed top-k (TakeOrderedAndProject); the
    # position window then runs over at most n rows.
    top = performance.select("emailname", rate.alias("rate")).orderBy(*order).limit(n)
    pos_order = ([F.col("rate").desc_nulls_last(), F.col("emailname").asc()] if best
                 else [F.col("rate").asc_nulls_first(), F.col("emailname").desc()])
    return top.select(F.row_number().over(Window.orderBy(*pos_order)).cast("int").alias("position"),
                      "emailname", "rate")


def top_campaigns(performance: DataFrame, metric: str = "open", n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n names with the highest rate (NULL rates last, ties by name)."""
    return _ranked(performance, metric, n, best=True)


def bottom_campaigns(performance: DataFrame, metric: str = "open",
                     n: int = DEFAULT_TOP_N) -> DataFrame:
    """The last n rows of the best-first order, position 1 being the very last."""
    return _ranked(performance, metric, n, best=False)


def campaign_rankings(performance: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top and bottom n names for each of the four rates."""
    parts = []
    for metric in METRICS:
        for side, fn in (("top", top_campaigns), ("bottom", bottom_campaigns)):
            parts.append(fn(performance, metric, n).select(
                F.lit(metric).alias("metric"), F.lit(side).alias("side"), "position", "emailname", "rate"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def campaign_reach_approx(fact: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per sendid: HyperLogLog++ estimates of distinct recipients, openers and clickers.

    The sketches merge map-side, so a send job holding a large share of all sends
    is aggregated in parallel; a standard error of 2% keeps estimates within 5%
    of the exact count for nearly all sends, in small sketches.
    """
    key = F.col("subscriberkey")
    return fact.groupBy("sendid").agg(
        F.approx_count_distinct(key, relative_sd).cast("double").alias("recipients"),
        F.approx_count_distinct(F.when(F.col("total_opens") > 0, key), relative_sd)
        .cast("double").alias("openers"),
        F.approx_count_distinct(F.when(F.col("total_clicks") > 0, key), relative_sd)
        .cast("double").alias("clickers"),
    )


def send_hour_engagement(fact: DataFrame, start=DEFAULT_REPORT_START,
                         end=DEFAULT_REPORT_END) -> DataFrame:
    """Per UTC weekday (1 Monday .. 7 Sunday) and hour of sending, over sends dated
    in [start, end]: mails sent and delivered, sends opened and clicked, and the
    unrounded open and click rates per delivered mail, for choosing send times.

    Every count is of fact rows with a subscriberkey, so the counts add up across
    tasks: one aggregation with map-side partial sums, and at most 168 groups per
    task reach the shuffle however the sends concentrate on a few hours.
    """
    key = F.col("subscriberkey").isNotNull()
    in_range = fact.where(F.col("send_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    per_hour = in_range.groupBy(
        (F.weekday("send_date") + 1).cast("int").alias("send_weekday"),
        utc_hour("send_time").alias("send_hour"),
    ).agg(
        F.count_if(key).alias("ttl_sent_mails"),
        F.count_if(key & (F.col("isbounced") == 0)).alias("ttl_delivered"),
        F.count_if(key & (F.col("total_opens") > 0)).alias("opened_sends"),
        F.count_if(key & (F.col("total_clicks") > 0)).alias("clicked_sends"),
    )
    return per_hour.withColumns({
        "open_rate": percent("opened_sends", "ttl_delivered"),
        "click_rate": percent("clicked_sends", "ttl_delivered"),
    })


def bounce_category_summary(fact: DataFrame, start=DEFAULT_REPORT_START,
                            end=DEFAULT_REPORT_END) -> DataFrame:
    """Per bounce category, over sends dated in [start, end]: bounced mails (fact
    rows with a subscriberkey) and distinct subscribers who bounced, for telling
    hard from soft delivery failures. A NULL category is kept as its own row.

    The distinct count takes two aggregation levels (per category and
    subscriber, then per category), both partial on the map side, so a category
    holding most of the bounces is still counted in parallel.
    """
    bounced = (fact.where(F.col("send_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
               .where((F.col("isbounced") == 1) & F.col("subscriberkey").isNotNull()))
    per_subscriber = bounced.groupBy("bouncetype", "subscriberkey").agg(F.count(F.lit(1)).alias("_n"))
    return per_subscriber.groupBy("bouncetype").agg(
        F.sum("_n").cast("long").alias("bounced_mails"),
        F.count(F.lit(1)).alias("bounced_subscribers"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default as-of date and report range.
# ---------------------------------------------------------------------------

CAMPAIGN_SUMMARY_CTES = ENGAGEMENT_FACT_CTES + """,
campaign_summary AS (
  SELECT sendid, emailname, subject, send_date,
         count(subscriberkey) AS ttl_sent_mails,
         count(CASE WHEN isbounced = 0 THEN subscriberkey END) AS ttl_delivered,
         count(CASE WHEN isbounced = 1 THEN subscriberkey END) AS ttl_bounced,
         count(DISTINCT CASE WHEN total_opens > 0 THEN subscriberkey END) AS unique_opens,
         count(DISTINCT CASE WHEN total_clicks > 0 THEN subscriberkey END) AS unique_clicks,
         count(DISTINCT CASE WHEN has_unsubscribed = 1 THEN subscriberkey END) AS ttl_unsubscribes
  FROM engagement_fact
  GROUP BY sendid, emailname, subject, send_date
),
summary_in_range AS (
  SELECT * FROM campaign_summary WHERE send_date BETWEEN DATE '2022-02-01' AND DATE '2023-01-31'
),
campaign_performance AS (
  SELECT emailname,
         sum(ttl_sent_mails)::BIGINT AS ttl_sent_mails, sum(ttl_delivered)::BIGINT AS ttl_delivered,
         sum(unique_opens)::BIGINT AS unique_opens, sum(unique_clicks)::BIGINT AS unique_clicks,
         sum(ttl_unsubscribes)::BIGINT AS ttl_unsubscribes,
         sum(ttl_delivered)::DOUBLE * 100 / nullif(sum(ttl_sent_mails), 0)::DOUBLE AS delivery_rate,
         sum(unique_opens)::DOUBLE * 100 / nullif(sum(ttl_delivered), 0)::DOUBLE AS open_rate,
         sum(unique_clicks)::DOUBLE * 100 / nullif(sum(ttl_delivered), 0)::DOUBLE AS click_rate,
         sum(ttl_unsubscribes)::DOUBLE * 100 / nullif(sum(ttl_delivered), 0)::DOUBLE AS unsubscribe_rate
  FROM summary_in_range WHERE emailname IS NOT NULL
  GROUP BY emailname
)"""

CAMPAIGN_SUMMARY_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + "\nSELECT * FROM campaign_summary"

CAMPAIGN_KPIS_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + """
SELECT coalesce(sum(ttl_sent_mails), 0)::BIGINT AS total_sent,
       coalesce(sum(ttl_delivered), 0)::BIGINT AS total_delivered,
       coalesce(sum(ttl_bounced), 0)::BIGINT AS total_bounced,
       coalesce(sum(unique_opens), 0)::BIGINT AS total_unique_opens,
       coalesce(sum(unique_clicks), 0)::BIGINT AS total_unique_clicks,
       coalesce(sum(ttl_unsubscribes), 0)::BIGINT AS total_unsubscribes,
       round_even(sum(unique_opens)::DOUBLE * 100 / nullif(sum(ttl_delivered), 0)::DOUBLE, 2) AS open_rate,
       round_even(sum(unique_clicks)::DOUBLE * 100 / nullif(sum(ttl_delivered), 0)::DOUBLE, 2) AS click_rate
FROM summary_in_range"""

DAILY_TREND_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + """
SELECT send_date, sum(ttl_sent_mails)::BIGINT AS ttl_sent_mails, sum(ttl_delivered)::BIGINT AS ttl_delivered,
       sum(unique_opens)::BIGINT AS unique_opens, sum(unique_clicks)::BIGINT AS unique_clicks,
       sum(unique_opens)::DOUBLE * 100 / nullif(sum(ttl_delivered), 0)::DOUBLE AS open_rate,
       sum(unique_clicks)::DOUBLE * 100 / nullif(sum(ttl_delivered), 0)::DOUBLE AS click_rate,
       sum(ttl_delivered)::DOUBLE * 100 / nullif(sum(ttl_sent_mails), 0)::DOUBLE AS delivery_rate
FROM summary_in_range GROUP BY send_date"""

CAMPAIGN_PERFORMANCE_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + "\nSELECT * FROM campaign_performance"

_RANK_SQL = """
SELECT position::INTEGER AS position, emailname, rate FROM (
  SELECT emailname, {rate} AS rate,
         row_number() OVER (ORDER BY {rate} {order_rate}, emailname {order_name}) AS position
  FROM campaign_performance)
WHERE position <= 5"""

TOP_CAMPAIGNS_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + _RANK_SQL.format(
    rate="open_rate", order_rate="DESC NULLS LAST", order_name="ASC")
BOTTOM_CAMPAIGNS_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + _RANK_SQL.format(
    rate="open_rate", order_rate="ASC NULLS FIRST", order_name="DESC")

CAMPAIGN_RANKINGS_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, '{side}' AS side, * FROM ("
    + _RANK_SQL.format(rate=f"{m}_rate", order_rate=o_rate, order_name=o_name) + ")"
    for m in METRICS
    for side, o_rate, o_name in (("top", "DESC NULLS LAST", "ASC"), ("bottom", "ASC NULLS FIRST", "DESC"))
)

SEND_HOUR_ENGAGEMENT_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + """
SELECT isodow(send_date)::INTEGER AS send_weekday, hour(send_time)::INTEGER AS send_hour,
       count(subscriberkey) AS ttl_sent_mails,
       count(CASE WHEN isbounced = 0 THEN subscriberkey END) AS ttl_delivered,
       count(CASE WHEN total_opens > 0 THEN subscriberkey END) AS opened_sends,
       count(CASE WHEN total_clicks > 0 THEN subscriberkey END) AS clicked_sends,
       count(CASE WHEN total_opens > 0 THEN subscriberkey END)::DOUBLE * 100
         / nullif(count(CASE WHEN isbounced = 0 THEN subscriberkey END), 0)::DOUBLE AS open_rate,
       count(CASE WHEN total_clicks > 0 THEN subscriberkey END)::DOUBLE * 100
         / nullif(count(CASE WHEN isbounced = 0 THEN subscriberkey END), 0)::DOUBLE AS click_rate
FROM engagement_fact
WHERE send_date BETWEEN DATE '2022-02-01' AND DATE '2023-01-31'
GROUP BY ALL"""

BOUNCE_CATEGORY_SUMMARY_SQL = "WITH " + CAMPAIGN_SUMMARY_CTES + """
SELECT bouncetype, count(*) AS bounced_mails, count(DISTINCT subscriberkey) AS bounced_subscribers
FROM engagement_fact
WHERE send_date BETWEEN DATE '2022-02-01' AND DATE '2023-01-31'
  AND isbounced = 1 AND subscriberkey IS NOT NULL
GROUP BY bouncetype"""
