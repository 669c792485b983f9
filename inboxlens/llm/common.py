"""Helpers shared by the text operators.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return. On UTF-8 bytes that is what ``bytes.split()``
yields, so the Python functions work on bytes and the column functions use the
pattern ``WORD``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators.sizing import DEFAULT_BROADCAST_BYTES, payload_bytes, salted_left_join

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def as_bytes(column: str) -> Column:
    """The text as UTF-8 bytes, null as empty, for the Arrow functions."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def look_up(rows: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Left join to a table with few rows per key. It is broadcast when its measured
    payload is within the limit; above it, the keys of ``rows`` are salted, so a key
    holding a third of them still spreads over many tasks."""
    if payload_bytes(small) <= DEFAULT_BROADCAST_BYTES:
        return rows.join(F.broadcast(small), key, "left")
    return salted_left_join(rows, small, key)
