"""Sharding by vector bin packing: bytes, words and rows balanced together.

Documents with equal texts form a group and stay together. Groups are far too
many to place one by one, so they are bundled by a hash of their text; a
group that fits no shard is cut into pieces of an eighth of one instead.
That leaves a few hundred units per shard, whatever the size of the input.
The units are placed from the largest down, each in the shard where the dot
product of its size vector with the shard's remaining capacity is highest.

Within a shard, documents can keep the order they had in a stored table. They
are counted by shard and block of that table, and numbered within each block, so
no shard has to pass through one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import word_count

BUNDLES_PER_SHARD = 256
PIECES_PER_SHARD = 8
BLOCK_ROWS = 65536


def measure(docs: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
            text_col: str = "text", place: Column | None = None) -> DataFrame:
    """The columns in ``carry`` (default: all) with what placing needs: bytes (one more
    than the text has, so empty documents count), words, hashes of text and id, and, if
    slots are to follow an order, ``place`` as :func:`stored_place` gives it."""
    text = F.col(text_col)
    ordered = [] if place is None else [place.alias("_pack_place")]
    return docs.select(*[F.col(f"`{c}`") for c in (carry or docs.columns)],
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("_pack_bytes"),
                       word_count(text).alias("_pack_words"), F.xxhash64(text).alias("_pack_text"),
                       F.xxhash64(F.col(id_col)).alias("_pack_id"), *ordered)


def place(units: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each unit. ``units`` has one row per unit: bytes, words, rows."""
    total = units.sum(axis=0)
    sizes = units / np.where(total > 0, total, 1) * n_shards
    left, shards = np.ones((n_shards, units.shape[1])), np.zeros(len(units), dtype=int)
    for i in np.argsort(-sizes.max(axis=1), kind="stable"):
        shards[i] = s = int(np.argmax(left @ sizes[i]))
        left[s] -= sizes[i]
    return shards


def number_in_order(rows: DataFrame) -> DataFrame:
    """Adds ``_pack_slot``, which counts the rows of each ``_pack_shard`` by ``_pack_place``."""
    place = F.col("_pack_place")
    block = F.struct(place["part"], place["file"], F.floor(place["row"] / BLOCK_ROWS).alias("block"))
    rows, group = rows.withColumn("_pack_block", block), ["_pack_shard", "_pack_block"]
    before = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
              .select(*group, (F.sum("_n").over(Window.partitionBy("_pack_shard").orderBy("_pack_block"))
                               - F.col("_n")).alias("_pack_before")))
    nth = F.row_number().over(Window.partitionBy(*group).orderBy("_pack_place")) - 1
    return rows.withColumn("_pack_nth", nth).join(before, group).withColumn("_pack_slot", F.col("_pack_before") + F.col("_pack_nth"))


def assign_shards(measured: DataFrame, n_shards: int = 16) -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... without gaps in each
    shard) to the rows that :func:`measure` returns. Slots follow the rows' place if they
    were measured with one.

    Equal texts share a shard unless their group exceeds a whole one in bytes, words or rows;
    then it is cut by a hash of the id. Null and empty texts are groups of their own. Repeated
    rows are separate rows with slots of their own. An empty table gives an empty
    result. Input columns named ``shard`` or ``slot`` are replaced.
    """
    spark = measured.sparkSession
    sums = [F.sum("_pack_bytes").alias("bytes"), F.sum("_pack_words").alias("words"), F.count(F.lit(1)).alias("rows")]
    total = measured.agg(*sums).first()
    full = {k: max(1.0, (total[k] or 0) / n_shards) for k in ("bytes", "words", "rows")}
    share = F.greatest(*[F.col(k) / F.lit(v) for k, v in full.items()])
    # Groups of an eighth of a shard or more are numbered in parts of that size, and placed by part
    # or as a whole. At most 3 x n_shards x 8 groups can reach that in any of the three sums.
    large = (measured.groupBy("_pack_text").agg(*sums).where(share * PIECES_PER_SHARD > 1)
             .select("_pack_text", F.ceil(share * PIECES_PER_SHARD).alias("_pack_pieces"), (share > 1).alias("_pack_cut")))
    bundle = F.pmod("_pack_text", F.lit(n_shards * BUNDLES_PER_SHARD))
    part = F.when(F.col("_pack_pieces").isNotNull(), F.xxhash64("_pack_text", F.pmod("_pack_id", "_pack_pieces"))).otherwise(bundle)
    unit = F.when(~F.col("_pack_cut"), F.xxhash64("_pack_text")).otherwise(part)
    rows = (measured.join(F.broadcast(large), "_pack_text", "left").withColumns({"_pack_part": part, "_pack_unit": unit})
            .drop("_pack_pieces", "_pack_cut"))

    parts = rows.groupBy("_pack_unit", "_pack_part").agg(*sums).orderBy("_pack_unit", "_pack_part").collect()
    units = {p["_pack_unit"]: np.zeros(3) for p in parts}
    for p in parts:
        units[p["_pack_unit"]] += [p["bytes"], p["words"], p["rows"]]
    shard_of = dict(zip(units, place(np.array(list(units.values())).reshape(-1, 3), n_shards).tolist()))
    filled, placed = [0] * n_shards, []
    for p in parts:
        shard = shard_of[p["_pack_unit"]]
        placed.append((p["_pack_part"], shard, filled[shard]))
        filled[shard] += p["rows"]
    placed = spark.createDataFrame(placed, "_pack_part long, _pack_shard int, _pack_first long")
    if "_pack_place" in measured.columns:
        rows = number_in_order(rows.join(F.broadcast(placed), "_pack_part"))
    else:
        nth = F.row_number().over(Window.partitionBy("_pack_part").orderBy("_pack_id", "_pack_text")) - 1
        rows = (rows.withColumn("_pack_nth", nth).join(F.broadcast(placed), "_pack_part")
                .withColumn("_pack_slot", F.col("_pack_first") + F.col("_pack_nth")))
    columns = [c for c in measured.columns if not c.startswith("_pack_") and c.lower() not in ("shard", "slot")]
    return rows.select(*[F.col(f"`{c}`") for c in columns], F.col("_pack_shard").alias("shard"), F.col("_pack_slot").alias("slot"))
