"""Remove people who ask for erasure from all tables, and check that nothing is left.

An account given for erasure takes with it the accounts that stand with one of its subscriber
keys. Keys are followed one step only: cards change hands, so a longer chain may lead to
somebody else. The given tables stay as they are; the job writes copies without those rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.operators.persons import account_keys
from inboxlens.operators.quality import normalised_key
from inboxlens.operators.sizing import broadcast_if_small
from inboxlens.sources.extracts import EVENT_TABLES, LOYALTY_CARDS, PURCHASES, EmailExtracts
from inboxlens.sources.store import cut_lineage, materialize

ACCOUNT_COLUMNS = dict.fromkeys(EVENT_TABLES, "subscriberid") | {PURCHASES: "member_id", LOYALTY_CARDS: "member_id"}


def _among(df: DataFrame, column: str, values: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` whose column is (left_semi) or isn't (left_anti) among one-column ``values``."""
    listed = broadcast_if_small(values.toDF("_listed"))
    return df.join(listed, F.col(column) == F.col("_listed"), how)


def erase_persons(tables: dict[str, DataFrame], asked: DataFrame, root: str | None = None) -> DataFrame:
    """Store each table without the people behind the ``asked`` accounts (one column of ids) as
    ``remaining_<table>``; per table, the rows read, erased and left.

    ``tables`` holds the five event tables, purchases and loyalty cards. All other rows stay
    unchanged, repeated ones and rows without an account included. Raises RuntimeError if a
    copy still holds an asked account or one of its keys, as in a row that has no account. A
    table counts once its copy is complete, so a rerun after a stop leaves one copy of each.
    """
    asked = cut_lineage(asked.toDF("account_id").dropna().distinct())
    accounts = cut_lineage(account_keys(EmailExtracts(*[tables[t] for t in EVENT_TABLES], send_jobs=None),
                                        tables[PURCHASES], tables[LOYALTY_CARDS]))
    keys = cut_lineage(_among(accounts, "account_id", asked, "left_semi").where(F.col("key").isNotNull()).select("key").distinct())
    erased = cut_lineage(asked.union(_among(accounts, "key", keys, "left_semi").select("account_id")).distinct())

    copies = {name: materialize(_among(tables[name], column, erased, "left_anti"), f"remaining_{name}", root)
              for name, column in ACCOUNT_COLUMNS.items()}
    for name, copy in copies.items():
        found = _among(copy, ACCOUNT_COLUMNS[name], asked, "left_semi").select(F.lit(1))
        if "subscriberkey" in copy.columns:
            found = found.union(_among(copy.select(normalised_key("subscriberkey").alias("key")), "key", keys, "left_semi").select(F.lit(1)))
        if not found.isEmpty():
            raise RuntimeError(f"remaining_{name} still holds rows of people to erase")

    def counts(name: str) -> DataFrame:
        read = tables[name].agg(F.count(F.lit(1)).alias("rows_read"))
        left = copies[name].agg(F.count(F.lit(1)).alias("rows_left"))
        both = read.withColumn("table_name", F.lit(name)).join(left.withColumn("table_name", F.lit(name)), "table_name")
        return both.select("table_name", "rows_read", (F.col("rows_read") - F.col("rows_left")).alias("rows_erased"), "rows_left")

    return reduce(DataFrame.union, map(counts, copies))
