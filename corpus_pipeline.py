"""From raw documents to shards for training, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame; :func:`run`
stores what a stage keeps and hands the stored copy to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import decontamination, jobs, mixing, quality_rules, sharding, simhash
from inboxlens.llm.common import read_table
from inboxlens.sources.store import cut_lineage, stored_place


def packed(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, so that no column of theirs meets one that an operator
    adds; beside it the columns that operators read."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("_row"), "doc_id", "text", "source")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.judge(quality_rules.count_votes(packed(docs))).where("kept").select("_row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no noticeable part of the benchmark."""
    blocks = decontamination.share_test_set(read_table(spark, folder, "benchmark"), jobs.WINDOW_WORDS)
    index = decontamination.index_documents(packed(docs), blocks, carry=["_row"])
    return decontamination.match_documents(index, blocks).where("not contaminated").select("_row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them."""
    return mixing.training_order(jobs.mix_documents(packed(docs), ["_row"])).select("_row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their place in it. ``docs`` is the stored mix: each
    shard keeps its training order."""
    return sharding.assign_shards(sharding.measure(docs, place=stored_place(docs)))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
