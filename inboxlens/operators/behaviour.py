"""How people react over time: purchase cohorts, clicked links, and the effect of
how many mails a person gets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF
from inboxlens.functions.times import date_lit, utc_date, utc_instant
from inboxlens.sources.extracts import CLICKS, EVENT_TIME_SQL, OPENS, UNSUBSCRIBES, EmailExtracts, event_time

MICROS_PER_DAY = 86_400_000_000


def purchase_cohorts(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: the cohort's members, those who
    bought, their share in percent, and net sales.

    Rows with the same txn_id are copies of one purchase; those without member or date
    don't count. Purchases are summed per member and month first, so a member with very
    many of them leaves one row per month.
    """
    bought = (purchases.where(F.col("member_id").isNotNull() & F.col("checkdate").isNotNull()).dropDuplicates(["txn_id"])
              .groupBy("member_id", F.trunc(utc_date("checkdate"), "month").alias("month"))
              .agg(F.sum(F.coalesce("netsalesamount", F.lit(0.0))).alias("net")))
    since = F.months_between("month", "cohort").cast("int")
    cells = (bought.withColumn("cohort", F.min("month").over(Window.partitionBy("member_id")))
             .groupBy("cohort", since.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active"), F.sum("net").alias("net_sales")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort", "months_since", "cohort_size", "active",
                    (F.col("active") * 100 / F.col("cohort_size")).alias("retention"), "net_sales"))


def link_clicks(clicks: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per campaign and link (the URL without query and fragment): clicks, people who
    clicked, and the link's share of the campaign's clicks in percent."""
    counted = clicks.where(event_time(clicks) <= utc_instant(as_of))
    per_person = (counted.groupBy("sendid", F.regexp_extract("url", r"^[^?#]*", 0).alias("link"), "subscriberid")
                  .agg(F.count(F.lit(1)).alias("n")))
    links = per_person.groupBy("sendid", "link").agg(F.sum("n").alias("clicks"), F.count("subscriberid").alias("clickers"))
    return links.withColumn("click_share", F.col("clicks") * 100 / F.sum("clicks").over(Window.partitionBy("sendid")))


def contact_pressure(extracts: EmailExtracts, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Open, click and unsubscribe rates of mails by how many other mails the person got
    in the ``days`` before.

    A person's mails are cut into spans of ``days``. A mail looks back into its own span
    and the one before, so each mail goes to two spans and no task holds the whole
    history of an address that gets very many.
    """
    sends = extracts.sends
    mails = (sends.select("subscriberid", "sendid", event_time(sends).alias("t"))
             .where(utc_date("t") <= date_lit(as_of)).distinct().withColumn("at", F.unix_micros("t")))
    length = days * MICROS_PER_DAY
    span = F.floor(F.col("at") / length)
    spread = mails.select("subscriberid", "sendid", "at", span.alias("own"), F.explode(F.array(span, span + 1)).alias("span"))
    earlier = Window.partitionBy("subscriberid", "span").orderBy("at").rangeBetween(-length, -1)
    counted = (spread.withColumn("prior_mails", F.count(F.lit(1)).over(earlier)).where("span = own")
               .groupBy("subscriberid", "sendid", "prior_mails").agg(F.count(F.lit(1)).alias("mails")))

    reactions = {"opened": OPENS, "clicked": CLICKS, "unsubscribed": UNSUBSCRIBES}
    events = [df.where(event_time(df) <= utc_instant(as_of)).select("subscriberid", "sendid", F.lit(name).alias("what"))
              for name, df in ((n, extracts.by_name()[t]) for n, t in reactions.items())]
    reacted = (reduce(DataFrame.unionByName, events).groupBy("subscriberid", "sendid")
               .agg(*[F.max(F.col("what") == n).alias(n) for n in reactions]))
    sums = counted.join(reacted, ["subscriberid", "sendid"], "left").groupBy("prior_mails").agg(
        F.sum("mails").alias("mails"), *[F.sum(F.when(F.col(n), F.col("mails")).otherwise(0)).alias(n) for n in reactions])
    rates = {"open_rate": "opened", "click_rate": "clicked", "unsubscribe_rate": "unsubscribed"}
    return sums.select("*", *[(F.col(n) * 100 / F.col("mails")).alias(r) for r, n in rates.items()])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default as-of date.
# ---------------------------------------------------------------------------

PURCHASE_COHORTS_SQL = """
WITH bought AS (
  SELECT DISTINCT ON (txn_id) member_id, date_trunc('month', timezone('UTC', checkdate))::DATE AS month, netsalesamount
  FROM purchases WHERE member_id IS NOT NULL AND checkdate IS NOT NULL
),
placed AS (SELECT *, min(month) OVER (PARTITION BY member_id) AS cohort FROM bought),
sizes AS (SELECT cohort, count(DISTINCT member_id) AS cohort_size FROM placed GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT member_id) AS active, count(DISTINCT member_id) * 100.0 / cohort_size AS retention,
       coalesce(sum(netsalesamount), 0) AS net_sales
FROM placed JOIN sizes USING (cohort) GROUP BY 1, 2, 3"""

LINK_CLICKS_SQL = f"""
WITH counted AS (
  SELECT sendid, subscriberid, regexp_extract(url, '^[^?#]*') AS link FROM email_clicks
  WHERE ({EVENT_TIME_SQL}) <= TIMESTAMP '2023-01-31 00:00:00'
)
SELECT sendid, link, count(*) AS clicks, count(DISTINCT subscriberid) AS clickers,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY sendid) AS click_share
FROM counted GROUP BY sendid, link"""

CONTACT_PRESSURE_SQL = f"""
WITH mails AS (
  SELECT DISTINCT subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_sends
  WHERE CAST(({EVENT_TIME_SQL}) AS DATE) <= DATE '2023-01-31'
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY subscriberid ORDER BY t RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                           AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_mails FROM mails
),""" + ",".join(f"""
{name} AS (SELECT DISTINCT subscriberid, sendid, 1 AS {name}_n FROM email_{table}
  WHERE ({EVENT_TIME_SQL}) <= TIMESTAMP '2023-01-31 00:00:00')"""
                 for name, table in (("o", "opens"), ("c", "clicks"), ("u", "unsubscribes"))) + """
SELECT prior_mails, count(*) AS mails, count(o_n) AS opened, count(c_n) AS clicked, count(u_n) AS unsubscribed,
       count(o_n) * 100.0 / count(*) AS open_rate, count(c_n) * 100.0 / count(*) AS click_rate,
       count(u_n) * 100.0 / count(*) AS unsubscribe_rate
FROM counted LEFT JOIN o USING (subscriberid, sendid) LEFT JOIN c USING (subscriberid, sendid)
LEFT JOIN u USING (subscriberid, sendid) GROUP BY prior_mails"""
