"""Stored results replace earlier copies; lineage cuts never reuse a folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from inboxlens.sources.store import cut_lineage, materialize, read_result


def test_materialize_replaces_earlier_version(spark, scratch_dir):
    first = spark.range(10).withColumn("v", F.lit("a"))
    materialize(first, "numbers", scratch_dir)
    second = spark.range(3).withColumn("v", F.lit("b"))
    stored = materialize(second, "numbers", scratch_dir)
    assert sorted(r["id"] for r in stored.collect()) == [0, 1, 2]
    assert {r["v"] for r in read_result(spark, "numbers", scratch_dir).collect()} == {"b"}
    assert spark.table("numbers").count() == 3
    assert os.listdir(scratch_dir) == ["numbers"]


def test_earlier_results_and_stopped_writes(spark, scratch_dir):
    first = materialize(spark.range(10), "kept", scratch_dir)
    materialize(spark.range(3), "kept", scratch_dir)
    assert first.count() == 10
    os.makedirs(os.path.join(scratch_dir, "kept", "99999999999999999999-stopped", "_temporary"))
    assert read_result(spark, "kept", scratch_dir).count() == 3


def test_cut_lineage_writes_a_new_copy_each_time(spark):
    df = spark.range(5)
    a, b = cut_lineage(df), cut_lineage(df)
    assert a.inputFiles() and b.inputFiles()
    assert set(a.inputFiles()).isdisjoint(b.inputFiles())
    assert sorted(r["id"] for r in a.collect()) == list(range(5))


def test_load_extracts_writes_parsed_tables_and_quarantine(spark, sf0001, scratch_dir):
    from inboxlens.plans.jobs import run_load_email_extracts

    report = {r["table_name"]: r for r in run_load_email_extracts(spark, sf0001, root=scratch_dir).collect()}
    rejects = read_result(spark, "event_time_rejects", scratch_dir)
    for name in ("email_sends", "email_opens", "email_clicks", "email_bounces", "email_unsubscribes"):
        loaded = read_result(spark, f"loaded_{name}", scratch_dir)
        assert dict(loaded.dtypes)["eventdate"] == "timestamp"
        assert loaded.count() == report[name]["rows_parsed"]
        assert rejects.where(F.col("table_name") == name).count() == report[name]["rows_rejected"]
        assert report[name]["rows_parsed"] + report[name]["rows_rejected"] == report[name]["rows_read"]
