"""Groups of rows that belong together: values of a group on each of its rows, and
groups that links join step by step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.sources.store import cut_lineage

# Rows of one group that a task may take.
GROUP_ROWS = 1_000_000


def with_group_values(rows: DataFrame, key: str, group_rows: int = GROUP_ROWS, **values: Column) -> DataFrame:
    """Adds aggregates over each group of ``key`` to the group's rows; rows without a key go.

    The rows of a group above ``group_rows`` stay where they are and get its values by
    broadcast; there can be at most (rows / ``group_rows``) such groups. Pass stored rows,
    as they are read several times.
    """
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *[v.alias(name) for name, v in values.items()])
    if rows.count() <= group_rows:  # no group can be larger than all rows
        return rows.join(groups.drop("_rows"), key)
    large = F.broadcast(groups.where(F.col("_rows") > group_rows).drop("_rows"))
    others = groups.where(F.col("_rows") <= group_rows).drop("_rows")
    return rows.join(large, key, "left_anti").join(others, key).unionByName(rows.join(large, key))


def components(links: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for all nodes of the links
    (``a``, ``b``) but the roots themselves.

    Each node hands its neighbours on to the smallest of them, first the larger ones,
    then the smaller ones, until nothing changes. Chains shrink by a factor per round.
    """
    def least(edges: DataFrame) -> DataFrame:
        return with_group_values(edges, "u", group_rows, m=F.least(F.min("v"), F.col("u")))

    def pairs(*ends: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ends]))

    edges, before = cut_lineage(links.where("a != b").select(F.col("a").alias("u"), F.col("b").alias("v"))), None
    while True:
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return edges.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
        larger = least(edges.select(pairs(("u", "v"), ("v", "u")))).where("v > u").select(pairs(("v", "m")))
        smaller = least(cut_lineage(larger.distinct())).select(pairs(("v", "m"), ("u", "m")))
        edges, before = cut_lineage(smaller.where("u != v").distinct()), now
