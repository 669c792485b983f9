"""Persons behind accounts, and what is derived from them, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import persons as P
from inboxlens.operators.forecast import repurchase_propensity
from inboxlens.operators.links import components, with_group_values
from inboxlens.sources.extracts import read_purchases

UTC = dt.timezone.utc


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2022, 6, day, hour, minute, tzinfo=UTC)


@pytest.mark.parametrize("group_rows", [1, 3, 1_000_000])
def test_components_reach_over_chains_and_stars(spark, group_rows):
    chance = random.Random(5)
    links = [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(180, 199)] + [(7, 7)]
    links += [(chance.randrange(300, 360), chance.randrange(300, 360)) for _ in range(40)]
    chance.shuffle(links)
    root = {n: n for link in links for n in link}
    for _ in root:  # the smallest label spreads by at least one step each time
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = components(spark.createDataFrame(links, "a long, b long"), group_rows).collect()
    assert sorted((r["node"], r["root"]) for r in got) == sorted((n, r) for n, r in root.items() if n != r)


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_group_values_do_not_depend_on_the_limit(spark):
    rows = spark.createDataFrame([("x", 1), ("x", 1), ("x", 5), ("y", 2), (None, 9)], "k string, v int")
    for limit in (1, 2, 100):
        got = with_group_values(rows, "k", limit, top=F.max("v")).select("k", "v", "top").collect()
        assert sorted(map(tuple, got)) == [("x", 1, 5), ("x", 1, 5), ("x", 5, 5), ("y", 2, 2)]


def test_persons_share_keys_over_any_number_of_steps(spark):
    accounts = spark.createDataFrame(
        [(9, "k1"), (5, "k1"), (5, "k2"), (7, "k2"), (7, "k3"), (8, "k3"), (3, None), (4, None), (6, "k6"), (6, "k7")],
        "account_id long, key string")
    got = {r["account_id"]: (r["person_id"], r["accounts"]) for r in P.person_identity_map(accounts).collect()}
    assert got == {9: (5, 4), 5: (5, 4), 7: (5, 4), 8: (5, 4), 3: (3, 1), 4: (4, 1), 6: (6, 1)}


def people(spark):
    rows = [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)]
    return spark.createDataFrame(rows, "account_id long, person_id long, accounts long")


def test_do_not_mail_list_covers_all_accounts_of_a_person(spark):
    events = "subscriberid long, sendid long, eventdate string"
    asked = spark.createDataFrame([(2, None, "2022-06-03 10:00:00"), (2, 5, "2022-06-01 10:00:00"), (4, 1, "soon")], events)
    sends = spark.createDataFrame(
        [(1, 10, "2022-06-03 23:00:00"), (1, 11, "2022-06-04 00:00:00"), (1, 11, "2022-06-04 00:00:00"),
         (1, 11, "2022-06-05 00:00:00"), (1, 12, None), (3, 11, "2022-06-09 00:00:00"), (4, 11, "2022-06-09 00:00:00")], events)
    got = P.do_not_mail_list(people(spark), asked, sends).select(
        "account_id", "person_id", F.unix_seconds("unsubscribed_time"), "mails_after")
    time = int(at(3, 10).timestamp())
    assert sorted(map(tuple, got.collect())) == [(1, 1, time, 2), (2, 1, time, 0), (4, 4, None, None)]


def test_purchases_go_to_the_last_click_of_the_person(spark):
    clicks = spark.createDataFrame(
        [(1, 10, "2022-06-01 12:00:00"), (2, 11, "2022-06-05 12:00:00"), (1, 12, "2022-06-05 12:00:00"),
         (3, 13, "2022-06-10 20:00:00"), (4, 14, "2022-06-01 00:00:00"), (4, 15, None), (None, 16, "2022-06-09 00:00:00")],
        "subscriberid long, sendid long, eventdate string")
    purchases = spark.createDataFrame(
        [(1, 2, at(5, 12), 10.0, "web"), (1, 2, at(5, 12), 10.0, "web"),   # at the time of two clicks; a copy
         (2, 1, at(5, 11), 1.0, "app"), (3, 2, at(12, 12), -4.0, "web"),   # before them; exactly seven days after
         (4, 2, at(12, 12, 1), 3.0, "web"),                               # a minute too late
         (5, 3, at(10), 7.0, "store"), (6, 3, at(10), 7.0, "web"),         # store purchases count at closing time
         (7, None, at(10), 5.0, "web"), (8, 4, None, None, "store")],
        "txn_id long, member_id long, checkdate timestamp, netsalesamount double, channel string")
    jobs = spark.createDataFrame([(12, None), (12, "b"), (12, "a"), (13, None)], "sendid long, emailname string")
    got = P.campaign_revenue_attribution(people(spark), clicks, purchases, jobs).collect()
    assert {tuple(r) for r in got} == {
        (10, None, 1, 1, 1.0), (12, "a", 2, 1, 6.0), (13, None, 1, 1, 7.0), (None, None, 4, 3, 15.0)}


def test_paths_keep_their_order_and_count_people_once(spark):
    journeys = {1: (1, [10, 11, 12]), 2: (1, [10, 12]), 3: (2, [10, 13, 12]), 4: (3, [12, 10]), 5: (4, [10, 12, 11])}
    steps = [(txn, person, sendid, i) for txn, (person, sendids) in journeys.items() for i, sendid in enumerate(sendids)]
    steps += [(6, 5, 12, 7), (6, 5, 10, 7)]  # at one time: the lower id first
    got = P.paths_to_purchase(spark.createDataFrame(steps, "txn_id long, person_id long, sendid long, at long")).collect()
    assert {tuple(r) for r in got} == {("10", 1, 5, 6), ("12", 1, 5, 6), ("10>12", 2, 4, 5)}


def test_forecast_learns_from_the_past_only(spark, data_root):
    purchases = read_purchases(spark, os.path.join(data_root, "sf0.01"))
    got = {r["customer_id"]: r for r in repurchase_propensity(purchases).collect()}
    mean = sum(r["bought"] for r in got.values()) / len(got)
    error = sum((r["p_buy"] - r["bought"]) ** 2 for r in got.values()) / len(got)
    assert error < 0.5 * mean * (1 - mean)
    past = purchases.where(F.col("checkdate") <= F.lit(dt.datetime(2022, 8, 4, tzinfo=UTC)))
    alone = {r["customer_id"]: r for r in repurchase_propensity(past).collect()}
    assert alone.keys() == got.keys() and not any(r["bought"] for r in alone.values())
    assert all(abs(alone[c]["p_buy"] - got[c]["p_buy"]) < 1e-6 for c in got)


def test_forecast_without_earlier_customers(spark):
    rows = spark.createDataFrame([(1, 5, dt.datetime(2022, 8, 1, tzinfo=UTC)), (2, 5, dt.datetime(2022, 9, 1, tzinfo=UTC)),
                                  (3, 6, dt.datetime(2022, 9, 1, tzinfo=UTC)), (4, None, at(1))],
                                 "txn_id long, member_id long, checkdate timestamp")
    assert [tuple(r) for r in repurchase_propensity(rows).collect()] == [(5, 0.5, 1)]
