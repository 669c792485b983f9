"""The email report over catalog tables with names and thresholds of the caller's."""

from __future__ import annotations

import uuid

import pytest

from inboxlens.plans import jobs
from inboxlens.plans.catalog import email_report
from inboxlens.sources.extracts import EMAIL_TABLES


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    named = {name: f"our_{name}" for name in EMAIL_TABLES}
    for name, ours in named.items():
        spark.read.parquet(f"{sf0001}/{name}.parquet").createOrReplaceTempView(ours)
    return named


def test_each_window_follows_its_own_thresholds(spark, sf0001, tables, tmp_path):
    output = f"report_{uuid.uuid4().hex}"
    for pair in ((10, 20), (40, 70)):  # the second run replaces the tables of the first
        got = email_report(spark, tables, output, thresholds={180: pair})
    counted = {(r["window_days"], r["t1"], r["t2"], r["tier"], r["lifecycle"]): r["customers"] for r in got.collect()}
    expected = {}
    for n, t1, t2 in ((90, 50.0, 80.0), (180, 40.0, 70.0), (365, 50.0, 80.0)):
        cross = jobs.run_segment_cross(spark, sf0001, window=n, t1=t1, t2=t2, root=str(tmp_path / str(n)))
        rows = cross.where("subscriberkey IS NOT NULL").groupBy("tier", "lifecycle").count().collect()
        expected |= {(n, t1, t2, r["tier"], r["lifecycle"]): r["count"] for r in rows}
    assert counted == expected
    stored = {t.name for t in spark.catalog.listTables() if t.name.startswith(output)}
    assert {f"{output}_{n}" for n in ("engagement_fact", "campaign_summary", "windowed_engagement", "lifetime_engagement", "segments_365")} <= stored


def test_fails_before_reading_rows(spark, tables):
    with pytest.raises(ValueError, match="below the second"):
        email_report(spark, tables, "never", thresholds={90: (80, 80)})
    with pytest.raises(ValueError, match="no look-back"):
        email_report(spark, tables, "never", thresholds={30: (1, 2)})
    with pytest.raises(ValueError, match="required column"):
        email_report(spark, tables | {"email_sends": tables["send_jobs"]}, "never")
    assert not any(t.name.startswith("never") for t in spark.catalog.listTables())
