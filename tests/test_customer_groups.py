"""Customer groups and spending forecasts: near the best grouping, and close to what followed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlens.operators import clusters, forecast
from inboxlens.sources.extracts import read_purchases

PURCHASE = "txn_id long, member_id long, checkdate timestamp, netsalesamount double"


def least_cost(x: np.ndarray, k: int, starts: int = 60) -> float:
    """Smallest sum of squared distances found by k-means from many random starts."""
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = x[draw.choice(len(x), k, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(k)])
        best = min(best, ((x[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_are_nearly_as_tight_as_can_be(spark, data_root, folder):
    got = clusters.value_clusters(read_purchases(spark, f"{data_root}/{folder}")).toPandas()
    assert got["customer_id"].is_unique and set(got["cluster"]) == {1, 2, 3, 4}
    x = np.log1p(got[list(clusters.MEASURES)].astype(float).clip(lower=0).to_numpy())
    x = (x - x.mean(0)) / x.std(0)
    group = got["cluster"].to_numpy()
    cost = sum(((x[group == g] - x[group == g].mean(0)) ** 2).sum() for g in set(group))
    assert cost <= 1.05 * least_cost(x, 4)
    sales = (got["purchases"] * got["avg_amount"]).groupby(got["cluster"]).mean()
    assert list(sales) == sorted(sales, reverse=True)


def test_few_alike_and_no_customers(spark):
    day = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 1, day, 5.0), (1, 1, day, 5.0), (2, 2, day, 5.0), (3, 3, day, None), (4, None, day, 5.0), (5, 4, None, 5.0), (6, 5, day, -9.0)]
    table = spark.createDataFrame(rows, PURCHASE)
    got = {r["customer_id"]: r for r in clusters.value_clusters(table).collect()}
    assert set(got) == {1, 2, 3, 5} and got[1]["purchases"] == 1
    assert got[1]["cluster"] == got[2]["cluster"] == 1
    assert clusters.value_clusters(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_ranks_customers_and_reads_nothing_later(spark, data_root, folder):
    purchases = read_purchases(spark, f"{data_root}/{folder}")
    got = forecast.customer_value_forecast(purchases).toPandas()
    tenth = len(got) // 10
    reached = got.nlargest(tenth, "forecast")["net_sales"].sum() / got.nlargest(tenth, "net_sales")["net_sales"].sum()
    assert reached >= 0.7 and 1 / 3 <= got["forecast"].sum() / got["net_sales"].sum() <= 3
    past = purchases.where(F.col("checkdate") <= F.lit(dt.datetime(2022, 8, 4, tzinfo=dt.timezone.utc)))
    again = forecast.customer_value_forecast(past).toPandas()
    both = got.merge(again, on="customer_id", how="outer")
    assert len(both) == len(got) and np.allclose(both["forecast_x"], both["forecast_y"]) and (again["net_sales"] == 0).all()


def test_forecast_without_earlier_customers_is_recent_spending(spark):
    at = lambda month: dt.datetime(2022, month, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 1, at(6), 5.0), (2, 1, at(7), 7.0), (3, 1, at(9), 3.0), (3, 1, at(9), 3.0), (4, 2, at(9), 9.0)]
    got = forecast.customer_value_forecast(spark.createDataFrame(rows, PURCHASE))
    assert [tuple(r) for r in got.collect()] == [(1, 12.0, 3.0)]
