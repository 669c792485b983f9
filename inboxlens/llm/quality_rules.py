"""Quality rules as weak supervision.

Each rule looks at counts of a text and votes good (1), bad (-1) or abstains
(0). No rule is trusted in advance: expectation-maximisation over the votes of
all documents estimates how often each rule is right, and with that the
probability that a document is good. A document is
judged by that probability rather than by having to pass every rule.

Documents with the same votes are alike to the estimate, so it runs on the
number of documents per vote pattern, of which there are at most
3 ** (number of rules).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from inboxlens.llm.common import as_bytes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_ended_lines", "n_upper", "n_lower", "n_marks", "n_distinct")
RESULT = (*COUNTS, "base_failed", "votes", "p_good", "kept")
_SYMBOLS = b"#*$%&|<>"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
# Spaces, and the bytes that continue a UTF-8 character: without them, one byte per character is left.
_NOT_WORD_CHARS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
# Marks that end a sentence, and quotes and brackets that close one, in Latin and other scripts.
_ENDS = tuple(c.encode() for c in ".!?:;\"')…‥‽⁇⁈⁉”’“‘»«›‹。．｡！？：；」』｣）】》〉〕〗］〞〟﹂﹄।॥؟؛۔։׃܀܁܂።፧፨፣။၊។៕៖།༎᠃᠉෴꓿꘎꘏꛳꛷꡶꡷꧈꧉꩝꩞꩟꫰꫱꯫᱾᱿᭚᭛᭞᭟᜵᜶᙮;·")


def _counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    first: dict = {}
    repeated = bytearray(len(words))
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        j = first.setdefault(window, i)
        if j != i:
            repeated[i:i + 3] = repeated[j:j + 3] = b"\1\1\1"
    lines = [line for line in text.split(b"\n") if line.strip()]
    found = lambda chars: len(text) - len(text.translate(None, chars))
    return (len(words), len(text.translate(None, _NOT_WORD_CHARS)), found(_SYMBOLS), len(lines) - len(set(lines)),
            sum(repeated), len(lines), sum(line.rstrip().endswith(_ENDS) for line in lines),
            found(_UPPER), found(_LOWER), found(b"!?"), len(set(words)))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    rows = np.array([_counts(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(COUNTS))


def rule_votes(c: dict[str, Column]) -> dict[str, Column]:
    """Each rule's vote. A rule abstains between its limits and where a text has too
    little of what it looks at. Verse, lists and some scripts end lines without a mark, so
    the rule on sentence ends calls a text bad only if another rule does too."""
    def vote(ratio: Column, good: float, bad: float, enough: Column) -> Column:
        low_is_good = good < bad
        is_good = ratio <= good if low_is_good else ratio >= good
        is_bad = ratio >= bad if low_is_good else ratio <= bad
        return F.when(enough & is_good, 1).when(enough & is_bad, -1).otherwise(0)

    of = lambda part, whole: F.coalesce(F.try_divide(c[part], c[whole]), F.lit(0.0))
    some, letters = c["n_words"] >= 20, c["n_upper"] + c["n_lower"] >= 50
    votes = {
        "symbols": vote(of("n_symbols", "n_words"), 0.05, 0.2, some),
        "repeated_lines": vote(of("n_dup_lines", "n_lines"), 0.1, 0.3, c["n_lines"] >= 4),
        "repeated_words": vote(of("n_repeat_words", "n_words"), 0.15, 0.3, some),
        "capitals": vote(F.coalesce(F.try_divide(c["n_upper"], c["n_upper"] + c["n_lower"]), F.lit(0.0)), 0.12, 0.4, letters),
        "shouting": vote(of("n_marks", "n_words"), 0.15, 0.4, some),
        "sentence_ends": vote(of("n_ended_lines", "n_lines"), 0.7, 0.2, c["n_lines"] >= 3),
        "word_length": F.when(some & of("word_chars", "n_words").between(3.5, 8.5), 1)
                        .when(some & ~of("word_chars", "n_words").between(2.5, 14), -1).otherwise(0),
        "variety": vote(F.least(F.lit(1.0), of("n_distinct", "n_words") * F.sqrt(c["n_words"] / 50)), 0.5, 0.25, some),
    }
    ends = votes["sentence_ends"]
    others = F.least(*[v for name, v in votes.items() if name != "sentence_ends"])
    return votes | {"sentence_ends": F.when((ends < 0) & (others >= 0), 0).otherwise(ends)}


def count_votes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the text counts and ``votes``, one letter per rule: + good, - bad, 0 abstains."""
    counted = docs.withColumn("_rule_counts", text_counts(as_bytes(text_col)))
    counted = counted.withColumns({c: F.col("_rule_counts")[c] for c in COUNTS}).drop("_rule_counts")
    votes = rule_votes({c: F.col(c) for c in COUNTS})
    return counted.withColumn("votes", F.concat(*[F.when(v > 0, "+").when(v < 0, "-").otherwise("0") for v in votes.values()]))


FALSE_ALARM = 0.005   # expected share of good texts that a rule wrongly calls bad
TRUST, TIE = 1.0, 0.01  # how firmly that, and the likeness of good and bad texts elsewhere, are believed


def estimate(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of being good for each vote pattern, given the number of documents
    that show it.

    Bad texts are bad in different ways, so there is a class of good texts and, for each
    rule, a class of texts bad in the way it looks for. Expectation-maximisation finds the
    size of each class and how often each rule votes each way in it, rules taken as
    independent within a class. Prior beliefs count in proportion to the number of
    documents: rules seldom call a good text bad, and a bad text resembles a good one to
    all rules but its own unless the votes say otherwise.
    """
    if not patterns:
        return {}
    names = list(patterns)
    n = np.array([patterns[p] for p in names], dtype=float)
    votes = np.array([["-0+".index(v) for v in p] for p in names])
    shown, rules = np.eye(3)[votes], np.arange(votes.shape[1])            # pattern x rule x vote

    def like_good(good: np.ndarray) -> np.ndarray:
        kinds = np.tile(good, (len(rules), 1, 1))
        kinds[rules, rules] = [0.9, 0.08, 0.02]
        return kinds

    good = np.tile([FALSE_ALARM, 0.3, 0.7 - FALSE_ALARM], (len(rules), 1))  # rule x vote
    kinds, share = like_good(good), np.r_[0.8, np.full(len(rules), 0.2 / len(rules))]
    for _ in range(rounds):
        logs = np.log(share)[:, None] + np.einsum("prv,crv->cp", shown, np.log(np.concatenate([good[None], kinds])))
        chance = np.exp(logs - logs.max(axis=0))
        chance /= chance.sum(axis=0)
        weight = chance * n
        counts = np.einsum("cp,prv->crv", weight, shown)
        alarm = (counts[0, :, 0] + TRUST * n.sum() * FALSE_ALARM) / (weight[0].sum() + TRUST * n.sum())
        rest = counts[0, :, 1:] + 1
        good = np.c_[alarm, (1 - alarm)[:, None] * rest / rest.sum(axis=1, keepdims=True)]
        kinds = counts[1:] + like_good(good) * TIE * n.sum()
        kinds /= kinds.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + 1) / (n.sum() + len(share))
    return dict(zip(names, chance[0].tolist()))


def judge(counted: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
          threshold: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, ``p_good`` and ``kept`` to what :func:`count_votes` returns.

    ``base_failed`` marks texts too short to judge or mostly repetition; they are never
    kept. Others are kept if they are good with a probability of ``threshold`` or more.
    Null and empty texts have no words and fail. Equal texts get equal verdicts, repeated
    rows stay, and an empty table gives an empty result.
    """
    # One row per vote pattern, so a bounded number whatever the number of documents.
    patterns = {r["votes"]: r["count"] for r in counted.groupBy("votes").count().collect()}
    p_good = counted.sparkSession.createDataFrame(list(estimate(patterns).items()), "votes string, p_good double")
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    return (counted.drop("p_good").join(F.broadcast(p_good), "votes", "left").withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)))
