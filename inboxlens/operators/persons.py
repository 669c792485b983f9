"""Who is behind the accounts: subscriber ids and loyalty member ids of one person,
the people not to mail any more, and the campaigns that bring sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.times import utc_date
from inboxlens.operators.links import components, with_group_values
from inboxlens.operators.quality import normalised_key
from inboxlens.operators.sizing import broadcast_if_small
from inboxlens.sources.extracts import EVENT_TABLES, EVENT_TIME_SQL, EmailExtracts, event_time
from inboxlens.sources.store import cut_lineage

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def account_keys(extracts: EmailExtracts, purchases: DataFrame, cards: DataFrame) -> DataFrame:
    """Each account with each subscriber key it stands with; null for no key."""
    seen = [df.select("subscriberid", "subscriberkey") for df in extracts.events().values()]
    seen += [cards.select("member_id", "subscriberkey"), purchases.select("member_id", F.lit(None).cast("string"))]
    return (reduce(DataFrame.union, seen).where(F.col("subscriberid").isNotNull())
            .select(F.col("subscriberid").alias("account_id"),
                    F.nullif(normalised_key("subscriberkey"), F.lit("")).alias("key")).distinct())


def person_identity_map(accounts: DataFrame) -> DataFrame:
    """Per account its person (the smallest account joined to it through shared keys, over
    any number of steps) and how many accounts that person has.

    ``accounts`` is the result of :func:`account_keys`. An account links to the smallest
    account of each of its keys, so a key that very many accounts share gives one link each.
    """
    accounts = cut_lineage(accounts)
    links = (with_group_values(accounts.where(F.col("key").isNotNull()), "key", least=F.min("account_id"))
             .select(F.col("account_id").alias("a"), F.col("least").alias("b")).distinct())
    roots = components(links).withColumnRenamed("node", "account_id")
    people = (accounts.select("account_id").distinct().join(roots, "account_id", "left")
              .select("account_id", F.coalesce("root", "account_id").alias("person_id")))
    return (with_group_values(cut_lineage(people), "person_id", accounts=F.count(F.lit(1)))
            .select("account_id", "person_id", "accounts"))


def do_not_mail_list(people: DataFrame, unsubscribes: DataFrame, sends: DataFrame) -> DataFrame:
    """Every account of each person who unsubscribed under any of their accounts, with the
    latest time they did and the mails the account still got on later days.

    ``people`` is the result of :func:`person_identity_map`. Mails are counted per account
    and day before they meet the list, so an address with very many mails leaves few rows.
    """
    asked = (unsubscribes.groupBy(F.col("subscriberid").alias("account_id"))
             .agg(F.max(event_time(unsubscribes)).alias("last"), F.lit(True).alias("asked")))
    marked = cut_lineage(people.select("account_id", "person_id").join(asked, "account_id", "left"))
    listed = (with_group_values(marked, "person_id", unsubscribed_time=F.max("last"), listed=F.max("asked"))
              .where("listed").select("account_id", "person_id", "unsubscribed_time"))
    mails = (sends.select(F.col("subscriberid").alias("account_id"), "sendid", event_time(sends).alias("t"))
             .where(F.col("t").isNotNull()).distinct()
             .groupBy("account_id", utc_date("t").alias("day")).agg(F.count(F.lit(1)).alias("mails")))
    later = F.when(F.col("day") > utc_date("unsubscribed_time"), F.col("mails")).otherwise(0)
    return (listed.join(mails, "account_id", "left").groupBy("account_id", "person_id", "unsubscribed_time")
            .agg(F.sum(later).alias("mails_after"))
            .withColumn("mails_after", F.when(F.col("unsubscribed_time").isNotNull(), F.col("mails_after"))))


def campaign_revenue_attribution(people: DataFrame, clicks: DataFrame, purchases: DataFrame, send_jobs: DataFrame,
                                 days: int = 7) -> DataFrame:
    """Purchases, buyers and revenue per campaign. A purchase counts for the campaign that
    the same person last clicked in the ``days`` before it, or for none (a null sendid).

    Tills record only the date, so store purchases count at the end of their day. Time is
    cut into spans of ``days``: a click goes to its own span and the next, and a purchase
    finds the last click within its span. No task holds a person's whole history.
    Clicks without a subscriber id belong to nobody, so purchases without a member stay uncredited.
    """
    length = days * MICROS_PER_DAY
    # Most accounts are their own person: only the others need a look-up.
    renamed = people.where("account_id != person_id").select("account_id", "person_id")

    def by_person(df: DataFrame) -> DataFrame:
        return (df.join(renamed, "account_id", "left").withColumn("person_id", F.coalesce("person_id", "account_id"))
                .withColumn("span", F.floor(F.col("at") / length)))

    clicked = by_person(clicks.select(F.col("subscriberid").alias("account_id"), "sendid",
                                      F.unix_micros(event_time(clicks)).alias("at"))
                        .where(F.col("at").isNotNull() & F.col("account_id").isNotNull()).groupBy("account_id", "at").agg(F.max("sendid").alias("sendid")))
    clicked = clicked.select("person_id", F.explode(F.array("span", F.col("span") + 1)).alias("span"), "at",
                             F.struct("at", "sendid").alias("click"))
    time = F.unix_micros("checkdate")
    closing = F.floor(time / MICROS_PER_DAY) * MICROS_PER_DAY + (MICROS_PER_DAY - MICROS_PER_SECOND)
    bought = by_person(purchases.dropDuplicates(["txn_id"])
                       .groupBy(F.col("member_id").alias("account_id"),
                                F.when(F.col("channel") == "store", closing).otherwise(time).alias("at"))
                       .agg(F.count(F.lit(1)).alias("purchases"),
                            F.sum(F.coalesce("netsalesamount", F.lit(0.0))).alias("revenue")))
    last = F.max("click").over(Window.partitionBy("person_id", "span").orderBy("at"))
    credited = (bought.unionByName(clicked, allowMissingColumns=True).withColumn("last", last)
                .where(F.col("purchases").isNotNull())
                .withColumn("sendid", F.when(F.col("last.at") >= F.col("at") - length, F.col("last.sendid"))))
    sums = [F.sum(c).alias(c) for c in ("purchases", "revenue")]
    campaigns = (credited.groupBy("sendid", "account_id").agg(*sums)
                 .groupBy("sendid").agg(*sums, F.count("account_id").alias("buyers")))
    names = send_jobs.groupBy("sendid").agg(F.min("emailname").alias("emailname"))
    return campaigns.join(names, "sendid", "left").select("sendid", "emailname", "purchases", "buyers", "revenue")


def journeys(people: DataFrame, clicks: DataFrame, purchases: DataFrame, days: int = 90) -> DataFrame:
    """The campaigns that a purchase's person clicked in the ``days`` before it: one row per
    (txn_id, person_id, sendid) with the time of the last click, ``at``.

    Clicks and purchases meet within spans of ``days``, as in :func:`campaign_revenue_attribution`.
    """
    length = days * MICROS_PER_DAY
    renamed = people.where("account_id != person_id").select("account_id", "person_id")

    def by_person(df: DataFrame) -> DataFrame:
        return (df.where(F.col("account_id").isNotNull() & F.col("at").isNotNull()).join(renamed, "account_id", "left")
                .withColumn("person_id", F.coalesce("person_id", "account_id")).withColumn("span", F.floor(F.col("at") / length)))

    clicked = by_person(clicks.select(F.col("subscriberid").alias("account_id"), "sendid", F.unix_micros(event_time(clicks)).alias("at")).distinct())
    clicked = clicked.select("person_id", F.explode(F.array("span", F.col("span") + 1)).alias("span"), "sendid", "at")
    time = F.unix_micros("checkdate")
    closing = F.floor(time / MICROS_PER_DAY) * MICROS_PER_DAY + (MICROS_PER_DAY - MICROS_PER_SECOND)
    bought = by_person(purchases.dropDuplicates(["txn_id"]).select(
        "txn_id", F.col("member_id").alias("account_id"), F.when(F.col("channel") == "store", closing).otherwise(time).alias("at")))
    return (bought.select("txn_id", "person_id", "span", F.col("at").alias("bought")).join(clicked, ["person_id", "span"])
            .where((F.col("at") <= F.col("bought")) & (F.col("at") >= F.col("bought") - length))
            .groupBy("txn_id", "person_id", "sendid").agg(F.max("at").alias("at")))


def paths_to_purchase(steps: DataFrame, min_people: int = 3) -> DataFrame:
    """Sequences of campaigns that the journeys of at least ``min_people`` persons hold in that
    order, with others between them or not. ``steps`` is the stored result of :func:`journeys`.

    Paths grow by one campaign per round, and only those that enough people took go on: a
    path can't have more people than any part of it. Campaigns of a journey are distinct,
    so a path lies in it in one way.
    """
    place = F.struct("at", "sendid")
    rows = steps.select("txn_id", "person_id", place.alias("end"), F.col("sendid").cast("string").alias("path"))
    found, length, single = None, 1, None
    while True:
        rows = cut_lineage(rows)
        paths = cut_lineage(rows.groupBy("path", "person_id").agg(F.count(F.lit(1)).alias("purchases"))
                            .groupBy("path").agg(F.count(F.lit(1)).alias("people"), F.sum("purchases").alias("purchases"))
                            .where(F.col("people") >= min_people).select("path", F.lit(length).alias("length"), "people", "purchases"))
        found = paths if found is None else found.unionByName(paths)
        if paths.isEmpty():
            return found
        kept = rows.join(broadcast_if_small(paths.select("path")), "path", "left_semi")
        single = kept.select("txn_id", F.col("end").alias("next"), F.col("path").alias("step")) if single is None else single
        rows = (kept.join(single, "txn_id").where("next > end")
                .select("txn_id", "person_id", F.col("next").alias("end"), F.concat_ws(">", "path", "step").alias("path")))
        length += 1


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_PERSONS = "WITH RECURSIVE seen AS (" + " UNION ".join(
    [f"SELECT subscriberid AS account_id, subscriberkey FROM {t}" for t in EVENT_TABLES]
    + ["SELECT member_id, subscriberkey FROM loyalty_cards", "SELECT member_id, NULL FROM purchases"]) + """),
keyed AS (
  SELECT DISTINCT account_id, nullif(lower(regexp_replace(subscriberkey, '^\\s+|\\s+$', '', 'g')), '') AS key
  FROM seen WHERE account_id IS NOT NULL
),
joined AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM keyed a JOIN keyed b USING (key)),
reached(account_id, other) AS (
  SELECT account_id, account_id FROM keyed UNION SELECT account_id, b FROM reached JOIN joined ON other = a
),
persons AS (SELECT account_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY account_id)"""

PERSON_IDENTITY_MAP_SQL = f"{_PERSONS}\nSELECT * FROM persons"

DO_NOT_MAIL_LIST_SQL = f"""{_PERSONS},
asked AS (
  SELECT person_id, max({EVENT_TIME_SQL}) AS unsubscribed_time
  FROM email_unsubscribes JOIN persons ON subscriberid = account_id GROUP BY person_id
),
mails AS (SELECT DISTINCT subscriberid, sendid, {EVENT_TIME_SQL} AS t FROM email_sends)
SELECT account_id, person_id, unsubscribed_time,
       CASE WHEN unsubscribed_time IS NOT NULL THEN count(t) END AS mails_after
FROM persons JOIN asked USING (person_id)
LEFT JOIN mails ON subscriberid = account_id AND CAST(t AS DATE) > CAST(unsubscribed_time AS DATE)
GROUP BY account_id, person_id, unsubscribed_time"""

CAMPAIGN_REVENUE_ATTRIBUTION_SQL = f"""{_PERSONS},
clicked AS (
  SELECT person_id, sendid, {EVENT_TIME_SQL} AS t FROM email_clicks JOIN persons ON subscriberid = account_id
),
once AS (SELECT DISTINCT ON (txn_id) * FROM purchases),
bought AS (
  SELECT txn_id, member_id, person_id, netsalesamount, CASE WHEN channel = 'store'
         THEN date_trunc('day', timezone('UTC', checkdate)) + INTERVAL 86399 SECOND ELSE timezone('UTC', checkdate) END AS moment
  FROM once LEFT JOIN persons ON member_id = account_id
),
credited AS (
  SELECT txn_id, any_value(member_id) AS member_id, any_value(netsalesamount) AS net,
         max({{'t': t, 'sendid': c.sendid}}) FILTER (WHERE t IS NOT NULL) AS click
  FROM bought b LEFT JOIN clicked c ON b.person_id = c.person_id AND t BETWEEN moment - INTERVAL 7 DAY AND moment
  GROUP BY txn_id
),
names AS (SELECT sendid, min(emailname) AS emailname FROM send_jobs GROUP BY sendid)
SELECT click.sendid AS sendid, any_value(emailname) AS emailname, count(*) AS purchases,
       count(DISTINCT member_id) AS buyers, coalesce(sum(net), 0) AS revenue
FROM credited LEFT JOIN names ON click.sendid = names.sendid GROUP BY click.sendid"""


PATHS_TO_PURCHASE_SQL = f"""{_PERSONS},
clicked AS (
  SELECT person_id, sendid, {EVENT_TIME_SQL} AS t FROM email_clicks JOIN persons ON subscriberid = account_id
),
bought AS (
  SELECT DISTINCT ON (txn_id) txn_id, person_id, CASE WHEN channel = 'store'
         THEN date_trunc('day', timezone('UTC', checkdate)) + INTERVAL 86399 SECOND ELSE timezone('UTC', checkdate) END AS moment
  FROM purchases JOIN persons ON member_id = account_id
),
steps AS (
  SELECT txn_id, b.person_id, sendid, max(t) AS t FROM bought b JOIN clicked c ON b.person_id = c.person_id
   AND t BETWEEN moment - INTERVAL 90 DAY AND moment GROUP BY ALL
),
paths(txn_id, person_id, t, sendid, path, length) AS (
  SELECT txn_id, person_id, t, sendid, CAST(sendid AS VARCHAR), 1 FROM steps
  UNION ALL
  SELECT p.txn_id, p.person_id, s.t, s.sendid, p.path || '>' || s.sendid, length + 1
  FROM paths p JOIN steps s ON p.txn_id = s.txn_id AND (s.t, s.sendid) > (p.t, p.sendid)
)
SELECT path, any_value(length)::INTEGER AS length, count(DISTINCT person_id) AS people, count(DISTINCT txn_id) AS purchases
FROM paths GROUP BY path HAVING count(DISTINCT person_id) >= 3"""
