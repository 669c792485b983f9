"""Report tables on hand-made rows, with the expected values worked out by hand.

All keys, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from inboxlens.functions.times import parse_event_time
from inboxlens.operators import campaigns as C
from inboxlens.operators import lifecycle as LC
from inboxlens.operators import quality as Q
from inboxlens.plans.catalog import customer_value
from inboxlens.sources.extracts import EmailExtracts
from tests.test_traps import extracts

DAY = dt.date(2022, 6, 1)
SUMMARY = ("sendid long, emailname string, subject string, send_date date, ttl_sent_mails long, ttl_delivered long, "
           "ttl_bounced long, unique_opens long, unique_clicks long, ttl_unsubscribes long")


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_white_space_around_event_times(spark):
    texts = ["\t2022-03-04 05:06:07\n", " 2022-03-04 05:06:07 ", "\x0b03/04/2022 05:06:07 AM\r"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t").alias("p"))
    assert got.where("p is null").count() == 0 and got.distinct().count() == 1


def test_campaign_totals_and_rates(spark):
    summary = spark.createDataFrame([
        (1, "A", "s", DAY, 10, 8, 2, 1, 0, 1), (2, "A", "t", DAY, 10, 8, 2, 2, 1, 0), (3, None, "u", DAY, 5, 0, 5, 0, 0, 0),
        (4, "A", "s", dt.date(2020, 1, 1), 99, 99, 0, 99, 99, 99)], SUMMARY)
    kpis = as_dicts(C.campaign_kpis(summary))[0]
    assert {25, 16, 9, 3, 1} <= set(kpis.values())  # sent, delivered, bounced, opens, clicks
    assert 18.75 in kpis.values() and 6.25 in kpis.values()  # 3 and 1 of 16
    performance = as_dicts(C.campaign_performance(summary))
    assert [r["emailname"] for r in performance] == ["A"]
    assert {20, 16, 3, 1, 80.0, 18.75, 6.25} <= set(performance[0].values())


def subscriber(key, on_file, delivered, opens, clicks):
    row = {"subscriberkey": key, "days_on_file": on_file}
    for n in (90, 180, 365):
        row |= {f"ttl_sent_mails_{n}days": delivered, f"ttl_delivered_{n}days": delivered,
                f"unique_opens_{n}days": opens, f"unique_clicks_{n}days": clicks}
    return row


def test_open_gaps(spark):
    rows = [("a", 3, 1, -5), ("b", 3, 1, 0), ("c", 9, 2, 7), ("d", 2, 2, 7), ("e", 9, 0, None), (None, 9, 1, 7)]
    lifetime = spark.createDataFrame(rows, "subscriberkey string, ttl_delivered long, unique_opens long, diff_btw_last_send_last_open int")
    assert sorted(tuple(r) for r in LC.open_gap_hist(lifetime).collect()) == [(0, 2), (7, 1)]


def test_key_conflicts_count_variants_and_all_rows(spark):
    at = "2022-01-01 00:00:00"
    sends = [("k", 1, 1, at), ("K ", 1, 1, at), ("other", 1, 1, at), (None, 1, 1, at), ("k", 2, 1, at), (None, 2, 1, at)]
    tables: EmailExtracts = extracts(spark, sends, opens=[("k", 1, 1, at)])
    assert [tuple(r) for r in Q.subscriber_key_conflicts(tables).collect()] == [(1, 3, 2, 5)]
    plan = Q.subscriber_key_conflicts(tables)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_customer_value_from_a_catalog_table(spark):
    day = lambda *a: dt.datetime(*a)
    rows = [(1, day(2022, 12, 1), 10.0), (1, day(2022, 12, 11), 20.0), (2, day(2020, 1, 1), 5.0), (None, day(2020, 1, 1), 5.0)]
    spark.createDataFrame(rows, "buyer long, at timestamp, paid double").createOrReplaceTempView("till")
    output = f"value_{uuid.uuid4().hex}"
    for _ in range(2):  # the second run replaces the first
        found = {r["customer_id"]: r for r in customer_value(spark, "till", output, "buyer", "at", "paid").collect()}
    assert (found[1]["p12m_txns"], found[1]["p12m_netsales"], found[1]["avg_rev_12m"]) == (2, 30.0, 15.0)
    assert found[1]["days_since_last_purchase"] == 51 and found[1]["index"] == 5.1 and found[1]["segment_recency"] == "Delayed"
    assert found[2]["p12m_txns"] == found[None]["p12m_txns"] == 0 and found[2]["segment_recency"] == "Delayed"
    with pytest.raises(ValueError, match="lacks"):
        customer_value(spark, "till", output, "buyer", "when", "paid")
