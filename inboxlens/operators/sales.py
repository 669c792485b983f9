"""Net sales with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.times import utc_date

SALES_KEYS = ("month", "channel", "store_id")


def sales_cube(purchases: DataFrame) -> DataFrame:
    """Purchases, buyers and net sales for every combination of month, channel and store, with
    all subtotals and the grand total. ``*_total`` is 1 where a column is summed over and so
    null, and 0 where it is kept; a kept null is a value like any other.

    Purchases are summed per member first, and members stay a key while subtotals are
    formed: buyers are then counted without a distinct count, and a member with very many
    purchases leaves one row per month, channel and store.
    """
    per_member = (purchases.dropDuplicates(["txn_id"])
                  .groupBy(F.trunc(utc_date("checkdate"), "month").alias("month"), "channel", "store_id", "member_id")
                  .agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.coalesce("netsalesamount", F.lit(0.0))).alias("net_sales")))
    kept = [list(c) for k in range(len(SALES_KEYS) + 1) for c in combinations(SALES_KEYS, k)]
    sums = [F.sum(c).alias(c) for c in ("purchases", "net_sales")]
    totals = [F.grouping(c).cast("int").alias(f"{c.removesuffix('_id')}_total") for c in SALES_KEYS]
    cells = per_member.groupingSets([[*c, "member_id"] for c in kept], *SALES_KEYS, "member_id").agg(*totals, *sums)
    keys = [*SALES_KEYS, "month_total", "channel_total", "store_total"]
    return (cells.groupBy(*keys).agg(*sums, F.count("member_id").alias("buyers"))
            .select(*keys, "purchases", "buyers", "net_sales"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

SALES_CUBE_SQL = """
WITH once AS (
  SELECT DISTINCT ON (txn_id) *, date_trunc('month', timezone('UTC', checkdate))::DATE AS month FROM purchases
)
SELECT month, channel, store_id, grouping(month)::INTEGER AS month_total, grouping(channel)::INTEGER AS channel_total,
       grouping(store_id)::INTEGER AS store_total, count(*) AS purchases, count(DISTINCT member_id) AS buyers,
       coalesce(sum(netsalesamount), 0) AS net_sales
FROM once GROUP BY CUBE (month, channel, store_id)"""
