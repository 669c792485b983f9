"""Groups of documents that share nearly all of their word n-grams.

Two documents link when the Jaccard similarity of their sets of shingles (n words in a row)
reaches a percentage. Each set is put in order, shingles that many documents have last. Two
sets that link then share one of the first few, and if these prefixes are longer by k - 1,
at least k of them. Each document picks the k, and so the length, that promises it the least
work: one where its prefix holds rare shingles only, more where common ones would bring
many candidates, of which few share k.

Very many near copies would still all meet each other. So each shingle's documents are first
compared with just one of them, the one with the fewest rare shingles, which is near the
middle of its group. That joins most groups. Afterwards only pairs that are still apart and
share enough of their prefixes are compared. Pairs are always compared by their whole sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField, StructType)

from inboxlens.llm.common import as_bytes
from inboxlens.operators.links import components, with_group_values
from inboxlens.sources.store import cut_lineage

COMMON_FROM = 32        # documents from which on a shingle counts as common
COMMON_MOST = 1_000_000  # common shingles that are told apart; the others pass for rare
MOST_MATCHES = 16
COMPARISON = 20         # work of comparing two sets, in visits of a list entry
TOKENS_AT_ONCE = 1 << 22
PARITY_BITS = 1024
SMALL_BYTES = 1 << 20     # up to which a table is sent to all tasks
LIST_ROWS = 1 << 16     # documents of one shingle that a task compares at once
PAIRS_AT_ONCE = 1 << 20


def _shingles(text: bytes, n: int) -> np.ndarray:
    """Distinct hashes of the shingles, ascending; the whole sequence if it is shorter than one."""
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(line)]
    of = xxhash.xxh64_intdigest
    return np.unique(np.array([of(line[a:b]) for a, b in zip(starts, ends[n - 1:])] or [of(line)], dtype=np.uint64))


def shingle_set(text_col: str, n: int) -> Column:
    """The set of shingles as an array of longs."""
    @F.arrow_udf("array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_shingles(t.as_py(), n).view(np.int64) for t in texts], pa.list_(pa.int64()))
    return of(as_bytes(text_col))


def common_shingles(docs: DataFrame, text_col: str, n: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The shingles that most documents have: (bits, their first bits in order, documents).

    All documents count. Hashes are sent with at most four bytes each, in one block per task and
    part of their range; a part holds a bounded number of them.
    """
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    part_bits = max(6, int(np.ceil(np.log2(chars / 2**26 + 1))))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[np.ndarray]) -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(held))
            part = (hashes >> np.uint64(64 - part_bits)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else part
            rest = (hashes >> np.uint64(32 - part_bits)).astype(np.uint32)
            # Steps from one to the next are small numbers, which compress well.
            steps = [zlib.compress(np.diff(r, prepend=np.uint32(0)).tobytes(), 1) for r in np.split(rest, first[1:])][:len(first)]
            return pa.record_batch([pa.array(part[first]), pa.array(steps, pa.binary())], names=["part", "steps"])
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(_shingles(text.as_py(), n))
                size += len(held[-1])
                if size > TOKENS_AT_ONCE:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    def count(part: pa.Table) -> pa.Table:
        blocks = [np.cumsum(np.frombuffer(zlib.decompress(b), dtype=np.uint32), dtype=np.uint32) for b in part.column("steps").to_pylist()]
        hashes, documents = np.unique(np.concatenate(blocks), return_counts=True)
        often = documents >= COMMON_FROM
        first = np.int64(part.column("part")[0].as_py() << 32)
        return pa.table({"first_bits": first | hashes[often].astype(np.int64), "documents": documents[often]})

    counted = (docs.select(as_bytes(text_col).alias("text")).mapInArrow(blocks, "part long, steps binary")
               .groupBy("part").applyInArrow(count, "first_bits long, documents long"))
    found = counted.orderBy(F.desc("documents"), "first_bits").limit(COMMON_MOST).toPandas().sort_values("first_bits")
    return 32 + part_bits, found["first_bits"].to_numpy(dtype=np.uint64), found["documents"].to_numpy(dtype=np.int64)


_PREFIX = StructType([StructField("size", LongType()), StructField("key", BinaryType()), StructField("rare", IntegerType()),
                      StructField("matches", IntegerType()), StructField("parity", ArrayType(LongType())), StructField("prefix", ArrayType(LongType()))])


def prefixes(text_col: str, n: int, percent: int, common: tuple[int, np.ndarray, np.ndarray]) -> Column:
    """Per text: size of its set, a key that equal sets share, how many of its shingles are
    rare, the number of matches it asks for, whether the shingles that belong to each of 1,024
    bits are odd in number, and the prefix in order."""
    bits, known, documents = common

    def prefix(text: bytes) -> tuple:
        shingles = _shingles(text, n)
        size = len(shingles)
        others = np.zeros(size, dtype=np.int64)  # documents that share each shingle, as far as known
        if size and len(known):
            first = shingles >> np.uint64(64 - bits)
            at = np.minimum(np.searchsorted(known, first), len(known) - 1)
            others = np.where(known[at] == first, documents[at], 0)
        order = np.argsort(others, kind="stable")
        may_miss = size * (100 - percent) // 100
        matches = np.arange(1, max(1, min(MOST_MATCHES, size - may_miss)) + 1)
        visits = np.cumsum(others[order])[may_miss + matches - 1] if size else np.zeros(1)
        best = int(np.argmin(visits + COMPARISON * visits / matches)) + 1
        parity = np.packbits(np.bincount(shingles.astype(np.int64) & (PARITY_BITS - 1), minlength=PARITY_BITS).astype(np.uint8) & 1)
        return (size, xxhash.xxh128_digest(shingles.tobytes()), int((others == 0).sum()), best, parity.view(np.int64),
                shingles[order[:may_miss + best]].view(np.int64))

    @F.arrow_udf(_PREFIX)
    def of(texts: pa.Array) -> pa.Array:
        rows = list(zip(*[prefix(t.as_py()) for t in texts])) or [()] * 6
        kinds = (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(rows, kinds)], names=_PREFIX.names)
    return of(as_bytes(text_col))


def _pairs_apart(percent: int):
    """For lists of documents sorted by ``root``, the pairs with different roots where both
    have the shingle early enough."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("matches", pa.int32())])

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        column = lambda name: rows.column(name).combine_chunks()
        one_list = np.stack([column(c).to_numpy() for c in ("shingle", "cell")], axis=1)
        root, key = (np.array(column(c).to_pylist(), dtype="S16") for c in ("root", "key"))
        size, matches, place, part = (column(c).to_numpy() for c in ("size", "matches", "place", "part"))
        odd = [column(c).to_numpy().view(np.uint64) for c in ("odd_a", "odd_b")]
        own = column("own").to_numpy(zero_copy_only=False)  # lists of one part compare all rows, others those of both
        n = len(key)
        new_list = np.r_[True, (one_list[1:] != one_list[:-1]).any(axis=1)]
        new_root = new_list | np.r_[True, root[1:] != root[:-1]]
        end_of = lambda new: np.r_[np.flatnonzero(new)[1:], n][np.cumsum(new) - 1]
        after, end = end_of(new_root), end_of(new_list)  # partners are the rows of later roots
        total = np.cumsum(end - after)
        start = 0
        while start < n:
            stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS_AT_ONCE, side="right")))
            partners = (end - after)[start:stop]
            x = np.repeat(np.arange(start, stop), partners)
            y = np.arange(len(x)) - np.repeat(np.cumsum(partners) - partners, partners) + after[x]
            least = -(-percent * (size[x] + size[y]) // (100 + percent))  # shingles that they must share
            need = np.minimum(matches[x], matches[y])
            ok = ((least <= np.minimum(size[x], size[y])) & (place[x] < size[x] - least + need) & (place[y] < size[y] - least + need)
                  & (own[x] | (part[x] != part[y])))
            x, y, need, least = x[ok], y[ok], need[ok], least[ok]
            # Parities of 128 bits already tell most pairs apart (see may_be_similar).
            ok = sum(np.bitwise_count(o[x] ^ o[y]).astype(np.int64) for o in odd) <= size[x] + size[y] - 2 * least
            x, y, need = x[ok], y[ok], need[ok]
            swap = key[x] > key[y]
            x, y = np.where(swap, y, x), np.where(swap, x, y)
            yield pa.record_batch([column("key").take(pa.array(x)), column("key").take(pa.array(y)), pa.array(need, pa.int32())], schema=schema)
            start = stop

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the list that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*held, batch])
            lists = np.stack([rows.column(c).to_numpy() for c in ("shingle", "cell")], axis=1)
            changes = np.flatnonzero((lists[1:] != lists[:-1]).any(axis=1))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            if cut:
                yield from pairs(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
        if held:
            yield from pairs(pa.Table.from_batches(held))
    return of


def _by_size(rows: DataFrame) -> DataFrame:
    """The rows for a join that sends them to all tasks if they are small, and else sorts
    both sides. Spark itself judges by compressed bytes, which take many times the memory."""
    numbers = [F.lit(16 * len(rows.columns))] + [8 * F.size(f.name) for f in rows.schema if isinstance(f.dataType, ArrayType)]
    return F.broadcast(rows) if (rows.agg(F.sum(reduce(Column.__add__, numbers))).first()[0] or 0) <= SMALL_BYTES else rows.hint("merge")


def _of_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with the columns of each side's row, found by its ``key``."""
    # Few documents can be in that many pairs, so theirs may be sent to all tasks.
    busy = {side: pairs.groupBy(side).count().where(F.col("count") > LIST_ROWS).select(side) for side in ("a", "b")}
    for side, often in busy.items():
        found = rows.select(F.col("key").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "key"])
        pairs = (pairs.join(F.broadcast(often), side, "left_anti").join(_by_size(found), side)
                 .unionByName(pairs.join(F.broadcast(found.join(F.broadcast(often), side, "left_semi")), side)))
    return pairs


def may_be_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Leaves out pairs whose sets must differ too much: each shingle that only one of them
    has changes at most one bit of their parities."""
    bits = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    both = F.col("size_a") + F.col("size_b")
    return (_of_both(pairs, sets.select("key", "size", "parity"))
            .where(bits <= both - 2 * F.ceil(both * percent / (100 + percent))).select("a", "b"))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose ``sets`` (``key``, ``shingles``) reach the percentage."""
    a, b = F.col("shingles_a"), F.col("shingles_b")
    return (_of_both(pairs, sets).where(F.size(F.array_intersect(a, b)) * (100 + percent) >= percent * (F.size(a) + F.size(b)))
            .select("a", "b"))


def jaccard_groups(docs: DataFrame, n: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest id it can reach through links, its own included.

    Letters A to Z count as lower case. Equal sets link; null texts and texts without words
    have an empty set and link with nothing. A null id is the smallest only in a group
    without others. Repeated rows stay. An empty table gives an empty result.
    """
    common = common_shingles(docs, text_col, n)
    document = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    found = cut_lineage(docs.select(document.alias("document"), prefixes(text_col, n, percent, common).alias("p")).select("document", "p.*"))
    first = F.min_by(F.struct("rare", "matches", "parity", "prefix"), "document")
    sets = cut_lineage(found.where("size > 0").groupBy("key", "size").agg(F.min("document").alias("least"), first.alias("p"))
                       .select("key", "size", "least", "p.*"))

    halves = [F.aggregate(F.slice("parity", start, PARITY_BITS // 128), F.lit(0).cast("long"), lambda s, x: s.bitwiseXOR(x)).alias(name)
              for start, name in ((1, "odd_a"), (PARITY_BITS // 128 + 1, "odd_b"))]
    lists = cut_lineage(_repeated(sets.select("key", F.posexplode("prefix").alias("place", "shingle")))
                        .join(_by_size(sets.select("key", "size", "rare", "matches", *halves)), "key"))
    lists = cut_lineage(with_group_values(lists, "shingle", middle=F.min(F.struct("rare", "key", "size", "matches", "place"))))
    both, need = F.col("size") + F.col("middle.size"), F.least("matches", "middle.matches")
    least = F.ceil(both * percent / (100 + percent))  # shingles that they must share
    early = [place < size - least + need for place, size in ((F.col("place"), F.col("size")), (F.col("middle.place"), F.col("middle.size")))]
    fits = (least <= F.least("size", "middle.size")) & early[0] & early[1] & (F.col("key") != F.col("middle.key"))
    stars = cut_lineage(lists.where(fits).select(F.least("key", "middle.key").alias("a"), F.greatest("key", "middle.key").alias("b")).distinct())

    def sets_of(pairs: DataFrame) -> DataFrame:
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        wanted = sets.join(keys, "key", "left_semi").select("key", F.col("least").alias("document"))
        texts = docs.select(document.alias("document"), F.col(text_col).alias("text")).join(_by_size(wanted), "document")
        return cut_lineage(texts.select("key", shingle_set("text", n).alias("shingles")).dropDuplicates(["key"]))

    near = cut_lineage(may_be_similar(stars, sets, percent))
    links = cut_lineage(similar(near, sets_of(near), percent))
    roots = cut_lineage(components(links))
    apart = cut_lineage(_apart(lists, roots, percent).join(stars, ["a", "b"], "left_anti"))
    apart = cut_lineage(may_be_similar(apart, sets, percent))
    links = links.unionByName(similar(apart, sets_of(apart), percent))
    roots = components(links).withColumnRenamed("node", "key")

    rooted = cut_lineage(sets.select("key", "least").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    groups = with_group_values(rooted, "root", component=F.min("least")).select("key", "component")
    return (found.join(groups, "key", "left")
            .select(F.col("document.id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "document")["id"].alias("component_id")))


def _repeated(lists: DataFrame) -> DataFrame:
    """The rows whose shingle more than one document has, with the number of ``documents``."""
    counts = cut_lineage(lists.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1"))
    often, seldom = counts.where(F.col("documents") > LIST_ROWS), counts.where(F.col("documents") <= LIST_ROWS)
    return (lists.join(F.broadcast(often), "shingle", "left_anti").join(_by_size(seldom), "shingle")
            .unionByName(lists.join(F.broadcast(often), "shingle")))


def _apart(lists: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that no link joins yet but that share enough of their prefixes."""
    grouped = lists.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    grouped = cut_lineage(grouped.select("shingle", "key", "size", "matches", "place", "root", "documents", "odd_a", "odd_b"))
    mixed = with_group_values(grouped, "shingle", least=F.min("root"), most=F.max("root")).where("least != most")
    # A long list is cut into parts, and every two parts are a list of their own.
    parts = F.ceil(F.col("documents") * 2 / LIST_ROWS).cast("int")
    parts = F.when(F.col("documents") > LIST_ROWS, parts).otherwise(1)
    part = F.pmod(F.xxhash64("key"), parts).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.least(p, part) * parts + F.greatest(p, part))
    cell = F.explode(cells).alias("cell")
    found = (mixed.select("shingle", "key", "size", "matches", "place", "root", "odd_a", "odd_b", part.alias("part"), parts.alias("parts"), cell)
             .withColumn("own", F.expr("cell % parts = cell div parts")).drop("parts").repartition("shingle", "cell")
             .sortWithinPartitions("shingle", "cell", "root").mapInArrow(_pairs_apart(percent), "a binary, b binary, matches int"))
    return found.groupBy("a", "b", "matches").count().where("count >= matches").select("a", "b")
