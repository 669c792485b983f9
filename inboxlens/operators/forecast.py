"""Each customer's chance to buy again and future spending, learned from how earlier customers went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.config import as_date
from inboxlens.functions.times import utc_instant
from inboxlens.sources.store import cut_lineage

SECONDS_PER_DAY = 86_400
TRAITS = ("bought_ever", "bought_half", "bought_once", "bought_twice", "days_since_last", "days_since_first", "usual_gap")


def purchase_history(purchases: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Per member with a purchase up to ``day`` 00:00 UTC: traits of the purchases until
    then, and whether one follows within ``days``.

    ``purchases`` holds each purchase once. Traits are logarithms of counts (ever, and
    within half, one and two times ``days``) and of spans in days.
    """
    ago = (F.unix_micros(utc_instant(day)) - F.unix_micros("checkdate")) / (1_000_000 * SECONDS_PER_DAY)
    past = F.col("ago") >= 0

    def within(limit: float):
        return F.log1p(F.count_if(past & (F.col("ago") < limit)))

    ever, first = F.count_if(past), F.max("ago")
    return (purchases.select(F.col("member_id").alias("customer_id"), ago.alias("ago")).where(F.col("ago") >= -days)
            .groupBy("customer_id").agg(
                ever.alias("purchases"), F.log1p(ever).alias("bought_ever"), within(days / 2).alias("bought_half"),
                within(days).alias("bought_once"), within(2 * days).alias("bought_twice"),
                F.log1p(F.min(F.when(past, F.col("ago")))).alias("days_since_last"),
                F.log1p(F.greatest(first, F.lit(0.0))).alias("days_since_first"),
                F.log((F.greatest(first, F.lit(0.0)) + 30) / F.greatest(ever, F.lit(1))).alias("usual_gap"),
                F.max((~past).cast("int")).alias("bought"))
            .where("purchases > 0").drop("purchases"))


def repurchase_propensity(purchases: DataFrame, cutoff="2022-08-04", days: int = 180) -> DataFrame:
    """Per customer at ``cutoff``: the chance of a purchase in the next ``days``, and
    whether there was one.

    The model (logistic regression) learns from the customers of ``days`` earlier and what
    they did up to the cutoff, so nothing later enters it. Without any such customers the
    chance is 0.5 for all.
    """
    day = as_date(cutoff)
    known = purchases.where(F.col("member_id").isNotNull() & F.col("checkdate").isNotNull())
    # Copies of a purchase are equal in all columns.
    known = known.select("txn_id", "member_id", "checkdate").distinct()
    now = purchase_history(known, day, days)
    earlier = cut_lineage(purchase_history(known, day - dt.timedelta(days=days), days))
    if earlier.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("p_buy"), "bought")
    traits = VectorAssembler(inputCols=list(TRAITS), outputCol="traits")
    model = LogisticRegression(featuresCol="traits", labelCol="bought", probabilityCol="chances", regParam=1e-4)
    scored = model.fit(traits.transform(earlier)).transform(traits.transform(now))
    return scored.select("customer_id", vector_to_array("chances")[1].alias("p_buy"), "bought")


SPENDING_TRAITS = ("bought_half", "bought_once", "bought_twice", "spent_once", "spent_twice", "usual_spending",
                   "usual_purchases", "average", "days_since_last", "days_on_file")


def spending_traits(purchases: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Per member with a purchase up to ``day`` 00:00 UTC: purchases and net sales of the last
    half, one and two times ``days``, what is usual in ``days``, and how long ago they bought."""
    ago = (F.unix_micros(utc_instant(day)) - F.unix_micros("checkdate")) / (1_000_000 * SECONDS_PER_DAY)
    count = lambda limit: F.count_if(F.col("ago") < limit)
    spent = lambda limit: F.sum(F.when(F.col("ago") < limit, F.col("net")).otherwise(0.0))
    on_file = F.max("ago") + 30
    return (purchases.select(F.col("member_id").alias("customer_id"), ago.alias("ago"), "net").where(F.col("ago") >= 0)
            .groupBy("customer_id").agg(
                count(days / 2).alias("bought_half"), count(days).alias("bought_once"), count(2 * days).alias("bought_twice"),
                spent(days).alias("spent_once"), spent(2 * days).alias("spent_twice"),
                (F.sum("net") * days / on_file).alias("usual_spending"), (F.count("net") * days / on_file).alias("usual_purchases"),
                F.avg("net").alias("average"), F.log1p(F.min("ago")).alias("days_since_last"), F.log(on_file).alias("days_on_file")))


def net_sales_after(purchases: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Net sales per member after ``day`` 00:00 UTC and at most ``days`` later."""
    start, end = utc_instant(day), utc_instant(day + dt.timedelta(days=days))
    return (purchases.where((F.col("checkdate") > start) & (F.col("checkdate") <= end))
            .groupBy(F.col("member_id").alias("customer_id")).agg(F.sum("net").alias("net_sales")))


def customer_value_forecast(purchases: DataFrame, cutoff="2022-08-04", days: int = 180) -> DataFrame:
    """Per customer at ``cutoff``: net sales to expect in the next ``days``, and what they were.

    A linear regression learns from the customers of ``days`` earlier and what they spent up to
    the cutoff, so nothing later enters the forecast. It is fitted in closed form, in one pass.
    Without any such customers the forecast is the net sales of the last ``days``. Rows with
    one txn_id are copies of one purchase; those without member or date don't count.
    """
    day = as_date(cutoff)
    known = (purchases.where(F.col("member_id").isNotNull() & F.col("checkdate").isNotNull()).dropDuplicates(["txn_id"])
             .select("member_id", "checkdate", F.coalesce("netsalesamount", F.lit(0.0)).alias("net")))
    before = day - dt.timedelta(days=days)

    def with_sales(traits: DataFrame, since: dt.date) -> DataFrame:
        return traits.join(net_sales_after(known, since, days), "customer_id", "left").fillna(0.0, ["net_sales"])

    now = with_sales(spending_traits(known, day, days), day)
    earlier = cut_lineage(with_sales(spending_traits(known, before, days), before))
    if earlier.isEmpty():
        return now.select("customer_id", F.col("spent_once").alias("forecast"), "net_sales")
    traits = VectorAssembler(inputCols=list(SPENDING_TRAITS), outputCol="traits")
    model = LinearRegression(featuresCol="traits", labelCol="net_sales", predictionCol="forecast", solver="normal", regParam=1e-3)
    return model.fit(traits.transform(earlier)).transform(traits.transform(now)).select("customer_id", "forecast", "net_sales")
