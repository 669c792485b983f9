"""Hot keys in the engagement fact: a pair holding a large share of the sends
(a group of repeated rows) and a large share of NULL pairs are salted over
several tasks, with the same result as the plain join.

All subscribers, sends and events below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import fact as FA
from inboxlens.operators.sizing import measure_key_skew
from inboxlens.sources.extracts import EmailExtracts

EVENT_SCHEMA = "subscriberkey string, subscriberid bigint, sendid bigint, eventdate string"
BOUNCE_SCHEMA = EVENT_SCHEMA + ", bouncecategory string, bouncereason string"
JOBS_SCHEMA = "sendid bigint, emailname string, subject string"

HOT_COPIES = 3000
NULL_ROWS = 1500


@pytest.fixture(scope="module")
def skewed(spark):
    sends = [(f"k{i}", i, 1 + i % 4, f"2023-01-{1 + i % 28:02d} 08:00:00") for i in range(2000)]
    sends += [("hot", 7, 1, "2023-01-10 10:00:00")] * HOT_COPIES  # one row repeated
    sends += [(f"n{i}", None, 2, "2023-01-11 09:00:00") for i in range(NULL_ROWS)]
    sends += [("odd", 8, 3, "not a time")]
    opens = [(f"k{i}", i, 1 + i % 4, "2023-01-29 12:00:00") for i in range(0, 2000, 3)]
    opens += [("hot", 7, 1, "2023-01-10 11:30:00"), ("hot", 7, 1, "2023-01-12 11:30:00"),
              ("hot2", 7, 1, "2023-01-11 01:00:00")]
    opens += [(f"n{i}", None, 2, "2023-01-11 10:00:00") for i in range(5)]
    clicks = [("hot", 7, 1, "2023-01-10 11:31:00")] + [(f"k{i}", i, 1 + i % 4, "2023-01-29 12:01:00")
                                                       for i in range(0, 2000, 7)]
    bounces = [("hot", 7, 1, "2023-01-10 10:05:00", "soft", "full"),
               ("hot", 7, 1, "2023-01-10 10:06:00", "hard", "gone"),
               ("k5", 5, 2, "2023-01-06 08:01:00", "hard", "gone")]
    unsubs = [("hot", 7, 1, "2023-01-20 00:00:00"), ("k9", 9, 2, "2023-01-15 00:00:00")]
    jobs = [(1, "A", "s1"), (2, "B", "s2"), (3, "C", "s3"), (4, "D", "s4")]
    return EmailExtracts(
        spark.createDataFrame(sends, EVENT_SCHEMA).repartition(4),
        spark.createDataFrame(opens, EVENT_SCHEMA),
        spark.createDataFrame(clicks, EVENT_SCHEMA),
        spark.createDataFrame(bounces, BOUNCE_SCHEMA),
        spark.createDataFrame(unsubs, EVENT_SCHEMA),
        spark.createDataFrame(jobs, JOBS_SCHEMA),
    )


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_measure_finds_hot_pair_and_null_share(spark, skewed):
    skew = measure_key_skew(skewed.sends, ["subscriberid", "sendid"], partitions=8, min_rows=0)
    assert [h[:2] for h in skew.hot] == [(7, 1)]
    assert 2 <= skew.hot[0][2] <= 8
    assert skew.spread_nulls


def test_measure_uniform_keys_finds_nothing(spark):
    df = spark.range(20000).select(F.col("id").alias("a"), (F.col("id") % 97).alias("b"))
    skew = measure_key_skew(df, ["a", "b"], partitions=8, min_rows=0)
    assert not skew.any


def test_measure_skips_small_inputs(spark, skewed):
    assert measure_key_skew(skewed.sends, ["subscriberid", "sendid"], min_rows=10**9) is None


def test_salted_fact_equals_plain_fact(spark, skewed):
    plain = FA.engagement_fact(skewed, skew_check_rows=None)
    salted = FA.engagement_fact(skewed, skew_check_rows=0)
    assert "_salt" in salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" not in plain._jdf.queryExecution().executedPlan().toString()
    assert salted.columns == plain.columns
    got, want = _sorted(salted), _sorted(plain)
    assert got == want
    # The repeated send fans out over two open keys and two bounce categories.
    assert sum(1 for r in want if (r[0], r[6]) == (1, 7)) == HOT_COPIES * 2 * 2


def test_hot_rows_spread_over_tasks(spark, skewed):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        # Keep the join partitions as they are, so the spread is visible.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        salted = FA.engagement_fact(skewed, skew_check_rows=0)
        tagged = salted.select("subscriberid", "sendid", F.spark_partition_id().alias("p"))
        hot = tagged.where((F.col("subscriberid") == 7) & (F.col("sendid") == 1)).groupBy("p").count().collect()
        nulls = tagged.where(F.col("subscriberid").isNull()).groupBy("p").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(hot) >= 2 and max(r["count"] for r in hot) < HOT_COPIES * 4
    assert len(nulls) >= 2 and sum(r["count"] for r in nulls) == NULL_ROWS
