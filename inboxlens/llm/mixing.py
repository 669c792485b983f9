"""Mixing sources to target weights along a training curriculum.

Each source has a schedule: its weight in each of several equally long phases
of training. The mean weight sets how many words the source contributes in
all; the schedule's running integral says when. A document's place in the
running word count of its source is looked up in the inverse of that integral,
which gives its position in training between 0 and 1, and sorting by position
interleaves all sources as scheduled.

Everything is built from DataFrame functions. A source is never gathered in
one task: its documents are dealt into buckets of about ``BUCKET_ROWS`` rows,
summed up within the bucket, and shifted by the total of the buckets before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import look_up, word_count

BUCKET_ROWS = 4096
RESULT = ("size", "source_size", "target", "taken", "position", "copies")


def source_key(source: Column) -> Column:
    """A never-null join key: null sources form one source of their own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def ranked_schedules(docs: DataFrame, weights: list[float], shapes: list[list[float]],
                     source_col: str = "source") -> DataFrame:
    """Schedules for sources known only from the data: sources in code point order
    (null last) take ``weights`` in turn, and ``shapes`` in turn; a shape holds one
    factor per phase and averages 1, so it moves a source in time without changing
    its total. Returns ``source`` and ``weights`` (one per phase)."""
    if any(abs(sum(s) / len(s) - 1) > 1e-9 for s in shapes):
        raise ValueError("each shape must average 1")
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    shape = F.element_at(F.array(*[F.array(*map(F.lit, map(float, s))) for s in shapes]),
                         (turn % len(shapes) + 1).cast("int"))
    return sources.select("source", F.transform(shape, lambda x: x * weight).alias("weights"))


def source_targets(sizes: DataFrame, schedules: DataFrame, max_repeats: int) -> DataFrame:
    """Words each source contributes. ``sizes`` has ``key``, ``source_size`` and ``docs``.

    All sizes together are shared out by mean weight. A source gives at most
    ``max_repeats`` times its size; what it can't give is shared among the others by
    weight, until none is above. With sources ordered by the share at which they
    reach that limit, this takes one pass: a source is at its limit exactly if the
    share left after filling all earlier ones still exceeds its own limit. There is
    one row per source here, so one ordered window is enough.
    """
    mean = F.aggregate("weights", F.lit(0.0), lambda a, x: a + x) / F.size("weights")
    per = (sizes.join(schedules.select(source_key(F.col("source")).alias("key"), "weights",
                                       mean.alias("weight")), "key", "left")
           .withColumn("weight", F.coalesce("weight", F.lit(0.0)))
           .withColumn("most", F.col("source_size") * F.lit(float(max_repeats))))
    order = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), "key")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    # Summed from the far end, so the last weights don't suffer from cancellation.
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    per = per.withColumn("share", F.try_divide(left, open_weight))
    full = F.col("share") * F.col("weight") >= F.col("most")
    per = per.withColumn("full", F.coalesce(full, F.lit(False)) & (F.col("weight") > 0))
    share = F.min(F.when(~F.col("full") & (F.col("weight") > 0), F.struct(
        F.try_divide("most", "weight").alias("at"), "key", "share"))).over(whole)["share"]
    return per.select("key", "source_size", "docs", "weights",
                      F.when(F.col("full"), F.col("most")).when(F.col("weight") > 0, share * F.col("weight"))
                      .otherwise(0.0).alias("target"))


def position_of(part: Column, cumulative: Column, phases: int) -> Column:
    """Training time (0 to 1) by which a source has given the fraction ``part`` of its
    words; ``cumulative`` holds that fraction at the end of each phase."""
    time, start = F.lit(1.0), F.lit(0.0)
    steps = []
    for p in range(phases):
        end = cumulative[p]
        steps.append((part < end, (F.lit(float(p)) + F.try_divide(part - start, end - start)) / phases))
        start = end
    for reached, at in reversed(steps):
        time = F.when(reached, at).otherwise(time)
    return time


def mix_sources(docs: DataFrame, schedules: DataFrame, *, phases: int, carry: list[str] | None = None,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Every document with the share the mix takes of it.

    Returns the columns in ``carry`` (default: all) with ``size`` (words), ``source_size``,
    ``target`` (words its source contributes), ``taken`` (words of this document in the
    mix, repeats counted), ``position`` (of its first copy, null if not taken) and
    ``copies``, an array of (position, words), one per pass over the source. The copy at
    the end of a source's budget counts with the words that still fit.

    Documents without words have size 0 and are not taken. A null source is a source.
    Sources without a schedule get weight 0. Repeated rows and repeated ids are separate
    documents. The order within a source follows a hash of id and text, so reruns agree;
    rows equal in both are interchangeable. An empty table gives an empty result. Input
    columns named like result columns are replaced.
    """
    kept = [c for c in (carry or docs.columns) if c.lower() not in RESULT]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], source_key(F.col(source_col)).alias("_mix_key"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_mix_hash"),
                       word_count(F.col(text_col)).alias("_mix_size"))
    sizes = (rows.groupBy(F.col("_mix_key").alias("key"))
             .agg(F.sum("_mix_size").alias("source_size"), F.count(F.lit(1)).alias("docs")))
    total = F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)
    cumulative = F.transform(F.sequence(F.lit(1), F.lit(phases)), lambda p: F.try_divide(
        F.aggregate(F.slice("weights", F.lit(1), p), F.lit(0.0), lambda a, x: a + x), total))
    targets = source_targets(sizes, schedules, max_repeats).select(
        F.col("key").alias("_mix_key"), F.col("source_size").alias("_mix_source_size"),
        F.ceil(F.col("docs") / BUCKET_ROWS).alias("_mix_buckets"), F.col("target").alias("_mix_target"),
        cumulative.alias("_mix_cumulative"))
    rows = look_up(rows, targets, "_mix_key").withColumn("_mix_bucket", F.pmod("_mix_hash", "_mix_buckets"))

    bucket = ["_mix_key", "_mix_bucket"]
    before = (rows.groupBy(*bucket).agg(F.sum("_mix_size").alias("_n"))
              .select(*bucket, (F.sum("_n").over(Window.partitionBy("_mix_key").orderBy("_mix_bucket"))
                                - F.col("_n")).alias("_mix_before")))
    in_bucket = (Window.partitionBy(*bucket).orderBy("_mix_hash", "_mix_size")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_mix_start", F.sum("_mix_size").over(in_bucket) - F.col("_mix_size")).join(before, bucket)

    budget = F.round("_mix_target").cast("long")
    copies = []
    for k in range(max_repeats):
        start = F.col("_mix_source_size") * k + F.col("_mix_before") + F.col("_mix_start")
        words = F.least(F.greatest(budget - start, F.lit(0)), F.col("_mix_size"))
        at = position_of(start / F.col("_mix_target"), F.col("_mix_cumulative"), phases)
        copies.append(F.when(words > 0, F.struct(at.alias("position"), words.alias("words"))))
    copies = F.filter(F.array(*copies), lambda c: c.isNotNull())
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"])
    return (rows.select(*[F.col(f"`{c}`") for c in kept], F.col("_mix_size").alias("size"),
                        F.col("_mix_source_size").alias("source_size"), F.col("_mix_target").alias("target"),
                        copies.alias("copies"))
            .withColumns({"taken": taken, "position": F.get("copies", F.lit(0))["position"]}))


def by_position(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What :func:`mix_sources` returns, sorted by the position of each document's first
    copy. Those not taken come last; sorting them by id spreads them over many tasks."""
    return mixed.orderBy(F.col("position").asc_nulls_last(), id_col)


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy of a document in the mix, sorted by training position. A copy is
    whole or absent: the one cut by its source's budget stays if at least half fits."""
    columns = [c for c in mixed.columns if c not in RESULT]
    return (mixed.select(*columns, "size", F.explode("copies").alias("_mix_copy"))
            .where(F.col("_mix_copy.words") * 2 >= F.col("size"))
            .orderBy("_mix_copy.position").select(*columns))
