"""The pipeline's stages on the documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from inboxlens.llm import sharding
from inboxlens.llm.common import read_table
from inboxlens.sources.store import cut_lineage


def test_stages_keep_rows_whole(spark, data_root):
    folder = f"{data_root}/odd"
    docs = read_table(spark, folder, "documents")
    known = {(r["doc_id"], r["text"], r["source"]) for r in docs.collect()}
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = cut_lineage(stage(spark, docs, folder))
        assert out.columns[:len(docs.columns)] == docs.columns, name
        assert {(r["doc_id"], r["text"], r["source"]) for r in out.collect()} <= known, name
        assert 0 < out.count() and (name == "source mix" or out.count() <= before), name
        docs, before = out, out.count()


def test_stages_take_empty_tables(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, sf0001))
        assert docs.count() == 0


def test_shards_keep_the_training_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 16)
    # Larger files are read first, so the order of reading is not that of writing.
    rows = spark.range(3000).selectExpr("id AS doc_id", "concat(id % 700, repeat(' w', int(id / 100))) AS text", "'a' AS source", "1 AS _metadata")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "170")
    try:
        stored = cut_lineage(rows.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    shards = {}
    for r in corpus_pipeline.shard(spark, stored, "").collect():
        shards.setdefault(r["shard"], []).append((r["slot"], r["doc_id"]))
    assert len(shards) == 16 and sum(map(len, shards.values())) == 3000
    for found in shards.values():
        slots, ids = zip(*sorted(found))
        assert slots == tuple(range(len(found))) and ids == tuple(sorted(ids))
