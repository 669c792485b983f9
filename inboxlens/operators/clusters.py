"""Natural groups of customers by recency, number and size of their purchases."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_AS_OF
from inboxlens.functions.times import date_lit, days_between, utc_date, utc_instant
from inboxlens.sources.store import cut_lineage

MEASURES = ("days_since_last_purchase", "purchases", "avg_amount")
# k-means ends in the best grouping near its start, so several starts are tried.
STARTS = 8


def customer_measures(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per member: days since the last purchase, purchases and average net sales up to ``as_of``
    00:00 UTC. Rows with one txn_id are copies; those without member or date don't count."""
    known = purchases.where(F.col("member_id").isNotNull() & (F.col("checkdate") <= utc_instant(as_of))).dropDuplicates(["txn_id"])
    return known.groupBy(F.col("member_id").alias("customer_id")).agg(
        days_between(utc_date(F.max("checkdate")), date_lit(as_of)).alias("days_since_last_purchase"),
        F.count("checkdate").alias("purchases"),
        (F.sum(F.coalesce("netsalesamount", F.lit(0.0))) / F.count("checkdate")).alias("avg_amount"))


def value_clusters(purchases: DataFrame, as_of=DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """Customers in ``k`` groups that are alike in the three measures, numbered from 1 by falling
    average net sales per customer.

    Measures are compared by logarithm (negative values as 0), each scaled to mean 0 and standard
    deviation 1. Customers with equal measures share a group and count once, with their
    number as weight. With fewer than ``k`` different customers there are fewer groups.
    """
    rows = cut_lineage(customer_measures(purchases, as_of))
    log = {m: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in MEASURES}
    size = rows.agg(*[f(log[m]).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    if size[0] is None:
        return rows.withColumn("cluster", F.lit(None).cast("int"))
    scaled = [((log[m] - size[f"avg_{m}"]) / (size[f"stddev_pop_{m}"] or 1.0)).alias(f"_{m}") for m in MEASURES]
    weighted = rows.groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("_customers")).select("*", *scaled)
    points = cut_lineage(VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="_point").transform(weighted))
    models = [KMeans(k=k, seed=seed, featuresCol="_point", predictionCol="_group", weightCol="_customers", maxIter=100, tol=1e-5).fit(points)
              for seed in range(1, STARTS + 1)]
    grouped = min(models, key=lambda m: m.summary.trainingCost).transform(points)
    sales = F.sum(F.col("_customers") * F.col("purchases") * F.col("avg_amount")) / F.sum("_customers")
    # One row per group.
    ranked = grouped.groupBy("_group").agg(sales.alias("sales")).orderBy(F.col("sales").desc(), "_group").collect()
    number = F.element_at(F.create_map(*[F.lit(x) for n, r in enumerate(ranked, 1) for x in (r["_group"], n)]), F.col("_group"))
    return (rows.join(grouped.select(*MEASURES, number.cast("int").alias("cluster")), list(MEASURES))
            .select("customer_id", *MEASURES, "cluster"))
