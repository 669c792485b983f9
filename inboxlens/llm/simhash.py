"""SimHash near-duplicate groups through a hierarchical index in Gray order.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles; texts that differ little differ in few bits. The index that
finds fingerprints within ``max_bits`` of each other has two layers:

* Upper nodes are masked bit patterns. The bits are cut into ``max_bits`` + 1
  blocks, so two such fingerprints agree on all bits of at least one block and
  share the node for it. Nodes are what Spark spreads over the cluster.
* Within a node, fingerprints are sorted by Gray rank, which puts codes that
  differ in few bits next to each other. Runs of 16 are factored into the bits
  they share, runs of runs likewise. The search starts at the top and drops a
  pair of runs once the bits shared within each already differ in too many
  places; runs already linked as a whole are skipped.

Only links that join something are emitted (at most one per fingerprint and
node), never all pairs of a group. Groups that reach across nodes are joined
by star contraction on those links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import as_bytes
from inboxlens.operators.links import components
from inboxlens.sources.store import cut_lineage

SEED = 42
NODE_ROWS = 1 << 20
FAN_OUT = 16
PAIRS_AT_ONCE = 1 << 20
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACE = (np.arange(8) * 256).astype(np.int64)


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(line)]
    of = xxhash.xxh64_intdigest
    hashes = [of(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:])] or [of(line, SEED)]
    # How often each byte value occurs in each of the eight places gives the count of every bit.
    places = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8) + _PLACE
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text_col: str, shingle: int) -> Column:
    """The 64-bit fingerprint as a signed long; 0 for texts without words."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
    return of(as_bytes(text_col))


def gray_rank(code: Column) -> Column:
    """Place of a code in the reflected Gray sequence (as a signed long)."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a label is the first row of its group."""
    while True:
        x, y = label[a], label[b]
        if not (differ := x != y).any():
            return label
        np.minimum.at(label, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
        while not np.array_equal(label, up := label[label]):
            label = up


def _expand(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of a[i] and a child of b[i]; each pair once where a[i] is b[i]."""
    na, nb = first[a + 1] - first[a], first[b + 1] - first[b]
    which = np.repeat(np.arange(len(a)), na * nb)
    k = np.arange(len(which)) - np.repeat(np.cumsum(na * nb) - na * nb, na * nb)
    x, y = first[a][which] + k // nb[which], first[b][which] + k % nb[which]
    once = (a != b)[which] | (x <= y)
    return x[once], y[once]


def near_groups(codes: np.ndarray, node: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the first row of its group: codes of one node, linked directly or in
    steps of at most ``max_bits`` bits. Rows are sorted by node and Gray rank."""
    label = np.arange(len(codes))
    near = np.flatnonzero((node[1:] == node[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits))
    label = _merge(label, near, near + 1)
    # levels[l]: node of each run, and the first run of the level below in each run.
    levels, of, every, any_ = [(node, None)], node, [codes], [codes]
    while len(of) and (of[1:] == of[:-1]).any():
        start = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        nth = np.arange(len(of)) - np.repeat(start, np.diff(np.r_[start, len(of)]))
        first = np.flatnonzero(nth % FAN_OUT == 0)
        every.append(np.bitwise_and.reduceat(every[-1], first))
        any_.append(np.bitwise_or.reduceat(any_[-1], first))
        of = of[first]
        levels.append((of, np.r_[first, nth.size]))
    shared = [~(x ^ y) for x, y in zip(every, any_)]

    def spans(label: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        low, high = [label], [label]
        for _, first in levels[1:]:
            low.append(np.minimum.reduceat(low[-1], first[:-1]))
            high.append(np.maximum.reduceat(high[-1], first[:-1]))
        return list(zip(low, high))

    top = np.arange(len(of))
    todo, groups = ([(len(levels) - 1, top, top)] if len(levels) > 1 else []), spans(label)
    while todo:
        level, a, b = todo.pop()
        if len(a) > (most := max(1, PAIRS_AT_ONCE // FAN_OUT ** 2)):
            todo += [(level, a[i:i + most], b[i:i + most]) for i in range(0, len(a), most)]
            continue
        a, b = _expand(levels[level][1], a, b)
        level -= 1
        low, high = groups[level]
        linked = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        apart = np.bitwise_count((every[level][a] ^ every[level][b]) & shared[level][a] & shared[level][b])
        ok = ~linked & (apart <= max_bits)
        a, b = a[ok], b[ok]
        if level and len(a):
            todo.append((level, a, b))
        elif len(a):
            label = _merge(label, a, b)
            groups = spans(label)
    return label


def _links(max_bits: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(codes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
            node = np.cumsum(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            first = near_groups(codes.view(np.uint64), node, max_bits)
            to = np.flatnonzero(first != np.arange(len(first)))
            return pa.record_batch([pa.array(codes[to]), pa.array(codes[first[to]])], schema=schema)

        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the node that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = batch.column("code").to_numpy()
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("block", "pattern", "cell")], axis=1)
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            if held and (held[-1][1][-1] != keys[0]).any():
                yield linked(*map(np.concatenate, zip(*held)))
                held = []
            if len(changes):
                cut = changes[-1] + 1
                yield linked(*map(np.concatenate, zip(*held, (codes[:cut], keys[:cut]))))
                held, codes, keys = [], codes[cut:], keys[cut:]
            held.append((codes, keys))
        if held:
            yield linked(*map(np.concatenate, zip(*held)))
    return of


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct values of ``code`` within ``max_bits`` bits."""
    cuts = np.linspace(0, 64, max_bits + 2).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    nodes = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m).cast("long")) for m in signed]))
                         .alias("block", "pattern"))
    # A node above NODE_ROWS is cut into parts, and every pair of parts is a cell of its own:
    # all its fingerprints still meet, in tasks of bounded size. There are few such nodes.
    large = (nodes.groupBy("block", "pattern").count().where(F.col("count") > NODE_ROWS)
             .select("block", "pattern", F.ceil(F.col("count") * 2 / NODE_ROWS).cast("int").alias("parts")))
    parts, part = F.coalesce("parts", F.lit(1)), F.pmod(F.xxhash64("code"), F.coalesce("parts", F.lit(1))).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.least(p, part) * parts + F.greatest(p, part))
    return (nodes.join(F.broadcast(large), ["block", "pattern"], "left")
            .select("block", "pattern", "code", F.explode(cells).alias("cell"))
            .repartition("block", "pattern", "cell")
            .sortWithinPartitions("block", "pattern", "cell", gray_rank(F.col("code")))
            .mapInArrow(_links(max_bits), "a bigint, b bigint").distinct())


def near_duplicates(prints: DataFrame, max_bits: int, id_col: str = "doc_id") -> DataFrame:
    """Adds ``component_id``, the smallest id reachable through links, to rows that hold
    an id and a ``fingerprint``.

    Equal fingerprints always link, those of texts without words included. A null id is
    never the smallest unless all ids of a group are null. Repeated rows stay. An empty
    table gives an empty result. Store ``prints`` first: it is read several times.
    """
    codes = cut_lineage(prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min(id_col).alias("least")))
    roots = components(near_links(codes.select("code"), max_bits)).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    # Codes without links, nearly all of them, need no second look.
    groups = rooted.join(roots.select("root").distinct(), "root", "left_semi").groupBy("root").agg(F.min("least").alias("group_least"))
    found = rooted.join(groups, "root", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("group_least", "least").alias("component_id"))
    return prints.drop("component_id").join(found, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each group: the one with the smallest id (then text hash; a null
    id only if there is no other). Rows equal in id and text count as one document."""
    document = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    prints = cut_lineage(docs.select(document.alias("document"), fingerprint(text_col, shingle).alias("fingerprint")))
    first = near_duplicates(prints, max_bits, "document").select(F.col("component_id").alias("_first")).distinct()
    # Struct keys compare equal where both hold a null.
    return (docs.withColumn("_first", document).join(first, "_first", "left_semi")
            .dropDuplicates(["_first"]).select(*docs.columns))
