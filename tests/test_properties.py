"""Laws the results must obey and plan shapes the operators must keep."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import campaigns as C
from inboxlens.operators import fact as FA
from inboxlens.operators import lifecycle as LC
from inboxlens.operators import subscribers as S
from inboxlens.plans import jobs
from inboxlens.sources.extracts import read_email_extracts, read_purchases
from inboxlens.sources.store import cut_lineage


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def activity(spark, sf001):
    fact = cut_lineage(FA.engagement_fact(read_email_extracts(spark, sf001)))
    return cut_lineage(S.subscriber_activity(fact))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_pivot_rows_sum_to_tier_counts(activity):
    cross = LC.segment_cross(activity, 180)
    pivot = LC.segment_pivot(cross)
    cols = [c for _, c in LC.L.LIFECYCLE_COLUMNS]
    by_tier = {r["tier"]: r["n"] for r in cross.where(F.col("lifecycle").isNotNull())
               .groupBy("tier").agg(F.count("subscriberkey").alias("n")).collect()}
    for r in pivot.collect():
        assert sum(r[c] for c in cols) == by_tier.get(r["tier"], 0)


def test_summary_law_and_partition_independence(spark, sf001):
    ex = read_email_extracts(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(C.campaign_summary(FA.engagement_fact(ex)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(C.campaign_summary(FA.engagement_fact(ex)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
    for r in a:
        assert r[4] == r[5] + r[6]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_send_hours_and_bounce_categories_add_up_to_the_daily_trend(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no tables at {sf_dir}")
    fact = cut_lineage(FA.engagement_fact(read_email_extracts(spark, sf_dir)))
    trend = C.daily_trend(C.campaign_summary(fact)).agg(
        F.sum("ttl_sent_mails").alias("sent"), F.sum("ttl_delivered").alias("delivered")).first()
    hours = C.send_hour_engagement(fact).agg(
        F.sum("ttl_sent_mails").alias("sent"), F.sum("ttl_delivered").alias("delivered"),
        F.min("send_weekday").alias("d0"), F.max("send_weekday").alias("d1"),
        F.min("send_hour").alias("h0"), F.max("send_hour").alias("h1")).first()
    bounced = C.bounce_category_summary(fact).agg(F.sum("bounced_mails").alias("n")).first()["n"] or 0
    assert (hours["sent"] or 0) == (trend["sent"] or 0)
    assert (hours["delivered"] or 0) == (trend["delivered"] or 0)
    assert (hours["sent"] or 0) - (hours["delivered"] or 0) == bounced
    if hours["sent"]:
        assert 1 <= hours["d0"] <= hours["d1"] <= 7 and 0 <= hours["h0"] <= hours["h1"] <= 23


def test_reach_estimates_within_five_percent(spark, sf001):
    fact = cut_lineage(FA.engagement_fact(read_email_extracts(spark, sf001)))
    exact = fact.groupBy("sendid").agg(
        F.count_distinct("subscriberkey").alias("r"),
        F.count_distinct(F.when(F.col("total_opens") > 0, F.col("subscriberkey"))).alias("o"),
        F.count_distinct(F.when(F.col("total_clicks") > 0, F.col("subscriberkey"))).alias("c"))
    joined = C.campaign_reach_approx(fact).join(exact, "sendid").collect()
    assert joined
    for est, tgt in (("recipients", "r"), ("openers", "o"), ("clickers", "c")):
        ok = sum(1 for r in joined if abs(r[est] - r[tgt]) <= 0.05 * r[tgt])
        assert ok >= 0.95 * len(joined)
        assert all(r[est] == 0 for r in joined if r[tgt] == 0)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_job_manifest(spark, sf0001, tmp_path):
    from inboxlens.plans import reports

    manifest = {r["table_name"]: r["rows"] for r in
                reports.run_email_segments_report(spark, sf0001, root=str(tmp_path)).collect()}
    assert manifest["engagement_fact"] > 0 and "segment_pivot_all_windows" in manifest
    again = {r["table_name"]: r["rows"] for r in
             reports.run_email_segments_report(spark, sf0001, root=str(tmp_path)).collect()}
    assert again == manifest
    ltv = {r["table_name"]: r["rows"] for r in reports.run_ltv_segments_report(spark, sf0001, root=str(tmp_path))
           .collect()}
    assert ltv["revenue_rollup"] > 0


def test_curves_and_thresholds(spark, sf0001):
    for name in jobs.CURVES:
        res = jobs.run_curve_threshold_percentile(spark, sf0001, name).orderBy("threshold_rank").collect()
        assert [r["threshold_rank"] for r in res] in ([1, 2], [])
        for r in res:
            assert 0 <= r["percentile"] <= 100
    with pytest.raises(ValueError):
        jobs.run_curve_threshold_percentile(spark, sf0001, "frequency", 10, 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transition_margins_equal_lifecycle_counts(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    earlier, later = dt.date(2022, 11, 1), dt.date(2023, 1, 31)
    moves = jobs.run_lifecycle_transition(spark, sf_dir, later, earlier).cache()
    for side, as_of in (("from_lifecycle", earlier), ("to_lifecycle", later)):
        margin = moves.where(F.col(side).isNotNull()).groupBy(side).agg(F.sum("customers").cast("long"))
        summary = jobs.run_lifecycle_summary(spark, sf_dir, as_of).where(F.col("customers") > 0)
        assert _rows(margin) == _rows(summary.select("lifecycle", "customers"))
    # Every pair comes from a subscriber labelled at one date at least.
    assert moves.where(F.col("from_lifecycle").isNull() & F.col("to_lifecycle").isNull()).count() == 0
    with pytest.raises(ValueError):
        jobs.run_lifecycle_transition(spark, sf_dir, earlier, later)
