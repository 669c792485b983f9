"""Size-checked broadcast, salted joins and hot-key detection.

A dimension table (send jobs, a list of unsubscribed subscribers) is broadcast
only after measuring it: one cheap aggregate over the projected columns gives
its row count and payload bytes. Above the limit the join stays a shuffle
join, which adaptive execution may still convert at run time. Joins whose big
side may concentrate on a few keys salt those keys (see below).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

# Payload limit for an explicit broadcast. The in-memory hash relation is a few
# times larger than the raw payload, so this stays well below executor memory.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_FIXED_WIDTH_BYTES = 8


def payload_bytes(df: DataFrame) -> int:
    """Rows x fixed-width columns plus the byte length of variable-width columns."""
    var = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    fixed = len(df.columns) - len(var)
    exprs = [F.count(F.lit(1)).alias("_rows")]
    exprs += [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"_b{i}")
              for i, c in enumerate(var)]
    row = df.agg(*exprs).first()
    rows = int(row["_rows"])
    return rows * (fixed * _FIXED_WIDTH_BYTES + 16) + sum(int(row[f"_b{i}"]) for i in range(len(var)))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured payload is within ``max_bytes``."""
    return F.broadcast(df) if payload_bytes(df) <= max_bytes else df


DEFAULT_SALTS = 32


def salted_left_join(big: DataFrame, small: DataFrame, key: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Left join of ``big`` to ``small`` on ``key`` that spreads each key of ``big``
    over ``salts`` tasks.

    ``big`` gets a salt from each row's position in its input partition, so even
    identical copies of one row spread out (pass a stored or checkpointed
    ``big``: its partitions are fixed, so a retried task salts the same rows the
    same way); every row of ``small`` is repeated once per salt. A key holding
    a third of ``big`` is then split across ``salts`` tasks instead of one, for
    ``salts`` copies of the (much smaller) ``small`` side.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, [key, "_salt"], "left").drop("_salt")


# Hot keys of a shuffle join.
#
# A join shuffles each key to one task. When one key (a group of repeated
# rows, a very large send to one address) or the NULL key holds a large share
# of the rows, that task carries the share alone. Adaptive execution splits
# such a partition only for a single join between two shuffles, not for a
# chain of joins sharing one partitioning, so the chain salts its hot keys
# itself: hot keys are found in a bounded sample, their rows on the big side
# get a salt from their input position, and the matching rows of the other
# sides are repeated once per salt.

HOT_SAMPLE_ROWS = 1_000_000
MIN_HOT_HITS = 30
MIN_ROWS_TO_CHECK = 2_000_000


def shuffle_partitions(spark) -> int:
    """The number of partitions a shuffle starts with in this session."""
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        initial = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        if initial:
            return int(initial)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class KeySkew:
    """Keys holding more than one shuffle partition's fair share of rows.

    ``hot`` has one row per hot non-NULL key with its number of salts (at most
    ``partitions`` rows, since no more keys can each hold a 1/partitions
    share); ``spread_nulls`` says the rows with a NULL key part do.
    """

    keys: tuple[str, ...]
    hot: tuple[tuple, ...]
    spread_nulls: bool
    partitions: int
    key_fields: tuple[StructField, ...]

    @property
    def any(self) -> bool:
        return bool(self.hot) or self.spread_nulls

    def hot_frame(self, spark) -> DataFrame:
        schema = StructType(list(self.key_fields) + [StructField("_salts", IntegerType(), False)])
        return spark.createDataFrame(list(self.hot), schema)


def measure_key_skew(df: DataFrame, keys: list[str], partitions: int | None = None,
                     sample_rows: int = HOT_SAMPLE_ROWS,
                     min_rows: int = MIN_ROWS_TO_CHECK) -> KeySkew | None:
    """Estimate from a sample of about ``sample_rows`` rows which keys of ``df``
    hold more than 1/``partitions`` of its rows. ``None`` when ``df`` has
    fewer than ``min_rows`` rows (no task of such a join can be large)."""
    spark = df.sparkSession
    partitions = partitions or shuffle_partitions(spark)
    n = df.count()
    if n == 0 or n < min_rows:
        return None
    fraction = min(1.0, sample_rows / n)
    expected = fraction * n
    min_hits = max(MIN_HOT_HITS, math.ceil(expected / partitions))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    sampled = (df.select(*keys).sample(fraction=fraction, seed=7) if fraction < 1.0 else df.select(*keys))
    counted = (sampled.select(any_null.alias("_null"), *[F.when(~any_null, F.col(k)).alias(k) for k in keys])
               .groupBy("_null", *keys).agg(F.count(F.lit(1)).alias("_hits"))
               .where(F.col("_hits") >= min_hits))
    # At most expected / min_hits + 1 <= partitions + 1 rows reach the driver.
    rows = counted.collect()
    hot, spread_nulls = [], False
    for r in rows:
        if r["_null"]:
            spread_nulls = True
            continue
        salts = min(partitions, max(2, math.ceil(r["_hits"] * partitions / expected)))
        hot.append(tuple(r[k] for k in keys) + (salts,))
    fields = tuple(df.schema[k] for k in keys)
    return KeySkew(tuple(keys), tuple(hot), spread_nulls, partitions, fields)


def salt_big_side(big: DataFrame, skew: KeySkew, position: str) -> DataFrame:
    """Add ``_salt`` to the big side: position mod salts for a hot key, position
    mod partitions for a row with a NULL key part (it matches nothing, so no
    other side needs copies of it), 0 otherwise. ``position`` must be a fixed
    position of the row in its input, so a retried task salts alike."""
    keys = list(skew.keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    out = big
    salt = F.when(F.lit(False), F.lit(0))
    if skew.spread_nulls:
        salt = salt.when(any_null, F.pmod(F.col(position), F.lit(skew.partitions)))
    if skew.hot:
        out = out.join(F.broadcast(skew.hot_frame(big.sparkSession)), keys, "left")
        salt = salt.when(F.col("_salts").isNotNull(), F.pmod(F.col(position), F.col("_salts")))
    out = out.withColumn("_salt", salt.otherwise(0).cast("int"))
    return out.drop("_salts") if skew.hot else out


def salt_small_side(small: DataFrame, skew: KeySkew) -> DataFrame:
    """Add ``_salt`` to another side: every salt of a hot key gets its own copy
    of the key's rows; other keys keep salt 0. Rows with a NULL key part can
    never match and are left out."""
    keys = list(skew.keys)
    small = small.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    if not skew.hot:
        return small.withColumn("_salt", F.lit(0))
    out = small.join(F.broadcast(skew.hot_frame(small.sparkSession)), keys, "left")
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)
    return out.withColumn("_salt", F.explode(copies)).drop("_salts")
