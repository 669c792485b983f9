"""Scanning texts for secrets with a ledger of what was scanned before.

Every version of a text is addressed by its content, so a blob that occurs in
many paths or versions is scanned once. The ledger records which rules, in
which version, each blob was scanned with. A run scans only pairs of blob and
rule that the ledger lacks: new texts with all rules, old texts with new or
changed rules. Findings are joined back to every path that holds the blob.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER = "blob string, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"

# Kind, pattern, and the group and length a match needs to count. Patterns see ASCII classes only.
# None rereads a long run of characters from each of its places, so time grows with the text's length;
# patterns that start with fixed characters are much faster.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("hosting_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    ("web_token", r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    ("login_in_url", r"://[^\s:/@]+:[^\s:/@]+@", 0, 1),
)


def rule_version(rule: tuple) -> str:
    """Kind and a digest of all that defines the rule; it changes when the rule does."""
    return f"{rule[0]}:{hashlib.sha256(repr(rule).encode()).hexdigest()[:12]}"


def blob_id(text_col: str) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple = RULES,
                text_col: str = "text") -> DataFrame:
    """New ledger rows for the texts in ``versions``: append them to the ledger. Nothing
    in the ledger is scanned again, so a rerun after a stop adds what is missing.

    Matches are the leftmost non-overlapping ones of each rule; start and end count code
    points, end exclusive. An empty table gives no rows.
    """
    compiled = {rule_version(r): (re.compile(r[1], re.ASCII), r[2], r[3]) for r in rules}

    @F.arrow_udf("array<struct<rule:string,start:int,end:int>>")
    def scan(texts: pa.Array, missing: pa.Array) -> pa.Array:
        return pa.array([[{"rule": v, "start": m.start(), "end": m.end()}
                          for v in todo.as_py() for pattern, group, least in (compiled[v],)
                          for m in pattern.finditer(text) if len(m[group]) >= least]
                         for text, todo in ((t.as_py(), v) for t, v in zip(texts, missing))],
                        pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Copies collapse within each task before the shuffle.
    blobs = versions.select(blob_id(text_col).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    every = F.array(*map(F.lit, compiled))
    if ledger is None:
        todo = blobs.withColumn("rules", every)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        todo = (blobs.join(seen, "blob", "left")
                .withColumn("rules", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))))
                .where(F.size("rules") > 0))
    return todo.select("blob", "rules", scan("text", "rules").alias("findings"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple = RULES, text_col: str = "text") -> DataFrame:
    """``versions`` with ``findings``: kind, start and end of every secret that the given
    rules found, by start, then in the order of the rules.

    Null and empty texts have none. Repeated rows stay, and an input column named
    ``findings`` is replaced. The text is read for its address only.
    """
    current = F.array(*[F.lit(rule_version(r)) for r in rules])
    found = (ledger.where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), F.explode("findings").alias("f"))
             .withColumn("order", F.array_position(current, F.col("f.rule"))).where("order > 0").distinct()
             .groupBy("_blob").agg(F.array_sort(F.collect_list(F.struct("f.start", "order", "f.end", "f.rule"))).alias("f"))
             .select("_blob", F.transform("f", lambda x: F.struct(
                 F.substring_index(x["rule"], ":", 1).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("findings")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return (versions.drop("findings").withColumn("_blob", blob_id(text_col)).join(found, "_blob", "left").drop("_blob")
            .withColumn("findings", F.coalesce("findings", none)))
