"""Erasure on the small tables with nulls and repeated rows, and on rows made up for the tests."""

from __future__ import annotations

import pytest

from inboxlens.plans import erasure, jobs
from inboxlens.sources.store import read_result


def tables(spark, people, purchases=(), cards=()):
    """Event tables that hold the given (subscriberkey, subscriberid) rows in their sends."""
    events = "subscriberkey string, subscriberid long"
    made = {name: spark.createDataFrame(people if name == "email_sends" else [], events) for name in erasure.EVENT_TABLES}
    return made | {"purchases": spark.createDataFrame([(m,) for m in purchases], "member_id long"),
                   "loyalty_cards": spark.createDataFrame(list(cards), "subscriberkey string, member_id long")}


def test_accounts_with_a_shared_key_go_but_chains_stay(spark, tmp_path):
    given = tables(spark, [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 3), (None, 4), ("", 1), ("", 5)], [1, 2, 3, None], [("a", 6), ("c", 3)])
    asked = spark.createDataFrame([(1,), (1,), (None,), (99,)], "id long")
    got = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_persons(given, asked, str(tmp_path)).collect()}
    assert got == dict.fromkeys(erasure.EVENT_TABLES, (0, 0, 0)) | {
        "email_sends": (8, 5, 3), "purchases": (4, 2, 2), "loyalty_cards": (2, 1, 1)}
    left = read_result(spark, "remaining_email_sends", str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([("b", 3), (None, 4), ("", 5)], key=str)


def test_a_key_that_stays_in_a_row_without_account_is_reported(spark, tmp_path):
    given = tables(spark, [("a", 1), ("a", None)])
    with pytest.raises(RuntimeError, match="remaining_email_sends"):
        erasure.erase_persons(given, spark.createDataFrame([(1,)], "id long"), str(tmp_path))


def test_erasing_again_from_the_copies_erases_nothing(spark, data_root, tmp_path):
    got = jobs.run_erase_persons(spark, f"{data_root}/odd", root=str(tmp_path)).collect()
    assert all(r["rows_read"] == r["rows_erased"] + r["rows_left"] for r in got) and sum(r["rows_erased"] for r in got) > 0
    copies = {name: read_result(spark, f"remaining_{name}", str(tmp_path)) for name in erasure.ACCOUNT_COLUMNS}
    asked = spark.read.parquet(f"{data_root}/odd/email_unsubscribes.parquet").where("reason = 'Spam complaint'").select("subscriberid")
    again = erasure.erase_persons(copies, asked, str(tmp_path / "again")).collect()
    assert {r["rows_erased"] for r in again} == {0}
