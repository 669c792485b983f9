"""One job per operator over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import (decontamination, jaccard_join, line_dedup, mixing, prefix_trie, pseudonyms, quality_rules, quality_vote,
                           secret_scan, sharding, simhash, token_alignment, url_filter)
from inboxlens.llm.common import read_table
from inboxlens.sources.store import cut_lineage

MIX_WEIGHTS = [5.0, 2.0, 1.0]
# Half of the sources fade out over the four phases of training, the others fade in.
MIX_SHAPES = [[1.6, 1.2, 0.8, 0.4], [0.4, 0.8, 1.2, 1.6]]
SHINGLE_WORDS, MAX_BITS = 4, 4
JOIN_WORDS, JOIN_PERCENT = 3, 90
WINDOW_WORDS = 13
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def mix_documents(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    schedules = mixing.ranked_schedules(docs, MIX_WEIGHTS, MIX_SHAPES)
    return mixing.mix_sources(docs, schedules, phases=len(MIX_SHAPES[0]), carry=carry)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, in training order."""
    return mixing.by_position(mix_documents(read_table(spark, folder, "documents"), ["doc_id"]))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind the verdict."""
    counted = quality_rules.count_votes(read_table(spark, folder, "documents"))
    return quality_rules.judge(cut_lineage(counted.select("doc_id", *quality_rules.COUNTS, "votes")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    prints = cut_lineage(docs.select("doc_id", simhash.fingerprint("text", SHINGLE_WORDS).alias("fingerprint")))
    return simhash.near_duplicates(prints, MAX_BITS).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the three base kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = cut_lineage(secret_scan.scan_unseen(docs))
    found = secret_scan.findings_by_path(docs, ledger)
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in base],
                        F.sha2(_joined(F.filter("findings", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        _joined(F.col("findings")).alias("spans"))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document, and whether it is contaminated."""
    blocks = decontamination.share_test_set(read_table(spark, folder, "benchmark"), WINDOW_WORDS)
    index = cut_lineage(decontamination.index_documents(read_table(spark, folder, "documents"), blocks, carry=["doc_id"]))
    found = decontamination.match_documents(index, blocks)
    near = F.array_except(F.array_distinct(F.transform("matches", lambda m: m["item"])), F.col("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size(near).cast("long").alias("n_near_items"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document before and after dropping those that many documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    lines = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
    kept = line_dedup.apply_bitmaps(docs.withColumn("n_lines", lines), line_dedup.keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def run_quality_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels of two thirds of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_vote.fit(docs, read_table(spark, folder, "labels").where(~held_out), "quality")
    return quality_vote.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                                  F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the allow and block list on each page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in the shard of each document, 16 shards balanced by size."""
    docs = read_table(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    measured = sharding.measure(docs, ["doc_id", "text_crc32"]).withColumn("size", F.col("_pack_bytes"))
    return sharding.assign_shards(cut_lineage(measured)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_pseudonyms(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Each document's text with personal numbers, dates and addresses replaced. Whoever has
    the key can undo it."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), key)


def run_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of two tokenizers lie over each other, and how well that
    agrees with the whole corpus. ``tokenizers`` is the folder of the vocabulary files."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(tokenizers, "piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), "doc_id", "text",
                                           os.path.join(tokenizers, "byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = cut_lineage(aligned.withColumn("groups_sha256", digest).drop("groups"))
    counts = cut_lineage(token_alignment.pair_counts(aligned, token_alignment.vocabulary_size(pieces)))
    support = token_alignment.link_support(aligned, counts, "doc_id")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    counted = aligned.withColumn("n_links", F.size("links").cast("long")).drop("links")
    return counted.join(support, "doc_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def describe_prefixes(sequences: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of conversations, with a digest of those that end at each."""
    sequences = cut_lineage(sequences)
    digests = prefix_trie.end_digests(prefix_trie.end_nodes(sequences))
    nobody = F.sha2(F.lit(""), 256)
    return (prefix_trie.prefix_trie(sequences).join(digests, "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))


def run_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return jaccard_join.jaccard_groups(read_table(spark, folder, "documents"), JOIN_WORDS, JOIN_PERCENT)
