"""Operators that compare documents with each other, against plain Python on small rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlens.llm import line_dedup, mixing, sharding, simhash


def clusters(codes: list[int], max_bits: int) -> dict[int, int]:
    """Smallest code reachable from each."""
    least = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if bin(a ^ b).count("1") <= max_bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_index_loses_no_link(spark, monkeypatch):
    rng = random.Random(5)
    codes = {0, 2**63 - 1}
    for _ in range(12):
        at = rng.getrandbits(63)
        for _ in range(12):  # chains of close codes, next to one another in 3 or 4 bits
            codes.add(at)
            for bit in rng.sample(range(63), rng.choice([3, 4, 5])):
                at ^= 1 << bit
    codes = sorted(codes)
    expected = clusters(codes, 4)
    frame = spark.createDataFrame([(c, c) for c in codes], "doc_id long, fingerprint long")
    for rows in (simhash.NODE_ROWS, 8):  # the second cuts nearly every node into cells
        monkeypatch.setattr(simhash, "NODE_ROWS", rows)
        found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(frame, 4).collect()}
        assert found == expected


def test_dense_node_is_joined_without_all_pairs():
    rng = np.random.default_rng(1)
    codes = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 51, (20_000, 4), dtype=np.uint64), axis=1))
    gray = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> np.uint64(shift)
    label = simhash.near_groups(codes[np.argsort(gray)], np.zeros(len(codes), dtype=int), 4)
    assert len(set(label.tolist())) == 1


def test_near_duplicates_with_odd_rows(spark):
    rows = [(5, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (9, None), (7, ""), (None, "x"), (None, "y"), (1, "one two"), (1, "one two")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, component_id string")
    kept = sorted(((r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(docs, 4, 0).collect()), key=str)
    assert kept == sorted([(3, "a b c d e f"), (7, ""), (None, "x"), (None, "y"), (1, "one two")], key=str)
    assert simhash.drop_near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_fingerprint_is_a_majority_vote(spark):
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    for text in ("A b C", "the quick brown fox jumps over", long):
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashed = [r["h"] for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))
        got = spark.createDataFrame([(text,)], "text string").select(simhash.fingerprint("text", 4)).first()[0]
        assert got % 2**64 == expected


LONG = "This line is shared by quite a few documents"


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_shared_lines_stay_in_one_document(spark, partitions):
    """With one line in most documents and many partitions, it spans several of them."""
    rng = random.Random(3)
    lines = [f"{LONG}, number {i}" for i in range(12)] + ["short", "", "  "]
    docs = [(i, "\n".join([f" {LONG.upper()}\t"] * (i % 5 > 0) + rng.choices(lines, k=6))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "ß" * 39), (203, f"{LONG}\n" * 2000)]
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == i
    frame = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, keep string").repartition(7)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = line_dedup.apply_bitmaps(frame, line_dedup.keep_bitmaps(frame)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len(docs)
    for row in found:
        text = dict(docs)[row["doc_id"]]
        kept = [x for x in (text or "").split("\n") if stays(row["doc_id"], x)]
        assert row["text"] == (None if text is None else "\n".join(kept))
        assert row["n_dropped"] == len((text or "").split("\n")) - len(kept)


def test_rows_equal_in_id_and_text_are_one_document(spark):
    docs = spark.createDataFrame([(1, LONG)] * 9 + [(2, LONG), (None, LONG)], "doc_id long, text string")
    assert line_dedup.keep_bitmaps(docs).count() == 0
    assert line_dedup.keep_bitmaps(docs.limit(0)).count() == 0


def test_line_dedup_keeps_other_columns(spark):
    line = "a line of more than forty characters that many share"
    docs = spark.createDataFrame([(n, line, f"d{n}", n, 7) for n in range(5)],
                                 "doc_id long, text string, document string, keep long, n_dropped long")
    found = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    assert sorted(map(tuple, found.select("doc_id", "text", "document", "keep", "n_dropped").collect())) == [
        (n, line if n == 4 else "", f"d{n}", n, int(n < 4)) for n in range(5)]


def mix(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    schedules = mixing.ranked_schedules(docs, [5.0, 2.0, 1.0], [[1.5, 0.5], [0.5, 1.5]])
    return mixing.mix_sources(docs, schedules, phases=2, **options)


def test_targets_are_met_and_reshared(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 16)
    rng = random.Random(2)
    # The heaviest source is small, so it reaches its limit and the others share the rest.
    rows = [(i, "w " * rng.randint(0, 60), s, "old") for i, s in enumerate(["a"] * 10 + ["b"] * 300 + ["c"] * 200 + [None] * 50)]
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    total = sum(sizes.values())
    rest = (total - 3 * sizes["a"]) / (2 + 1 + 5)
    expected = {"a": 3 * sizes["a"], "b": 2 * rest, "c": rest, None: 5 * rest}
    if expected[None] > 3 * sizes[None]:
        rest = (total - 3 * sizes["a"] - 3 * sizes[None]) / 3
        expected = {"a": 3 * sizes["a"], "b": 2 * rest, "c": rest, None: 3 * sizes[None]}
    mixed = mix(spark, rows).collect()
    taken = Counter()
    for r in mixed:
        assert r["target"] == pytest.approx(expected[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert r["taken"] <= 3 * r["size"] and r["taken"] == sum(c["words"] for c in r["copies"])
        taken[r["source"]] += r["taken"]
    assert len(mixed) == len(rows) and all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert sorted(map(str, mixed)) == sorted(map(str, mix(spark, rows).collect()))
    # Source b has its weight late in training: 3/4 of its words come in the second half.
    late = sum(c["words"] for r in mixed if r["source"] == "b" for c in r["copies"] if c["position"] >= 0.5)
    assert late / taken["b"] == pytest.approx(0.75, abs=0.02)


def test_training_order_with_odd_rows(spark):
    mixed = mix(spark, [(None, None, None, None), (1, "", "a", None), (2, "x y", "a", None), (2, "x y", "a", None)])
    assert mixed.count() == 4 and mixed.where("taken = 0").count() == 2
    assert mixing.training_order(mixed).count() == 2
    assert mix(spark, []).count() == 0


def test_shards_are_balanced_and_gapless(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["word"] * rng.randint(0, 80)) + str(i % 700)) for i in range(1500)]
    rows += [(i, "copy of one text") for i in range(2000, 3000)] + [(None, None), (5000, ""), (1, "word"), (1, "word")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, shard string")
    placed = sharding.assign_shards(sharding.measure(docs), 4).collect()
    slots, size, where = defaultdict(list), Counter(), defaultdict(set)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += len(r["text"] or "") + 1
        where[r["text"]].add(r["shard"])
    assert len(placed) == len(rows) and set(slots) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.03 * min(size.values()) and max(map(len, slots.values())) < 1.15 * min(map(len, slots.values()))
    assert [t for t, shards in where.items() if len(shards) > 1] == ["copy of one text"]
    assert sharding.assign_shards(sharding.measure(docs.limit(0)), 4).count() == 0


def test_groups_are_cut_only_if_no_shard_can_hold_them(spark):
    """Made-up texts: groups of a quarter of a shard, of nearly a whole one, and of two."""
    sizes = {"quarter": 25, None: 25, "whole": 95, "double": 200}
    rows = [(text,) for text, n in sizes.items() for _ in range(n)] + [(f"other {i}",) for i in range(1600 - sum(sizes.values()))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string")
    placed = sharding.assign_shards(sharding.measure(docs)).groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").collect()
    assert [r["text"] for r in placed] == ["double"]
