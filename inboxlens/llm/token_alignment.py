"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

One side is a byte-level BPE, the other a SentencePiece model. Both encode a blank and the
text, so their tokens lie over the same bytes. Within a batch, pandas ``merge_asof`` finds
for each token start the other side's token that covers it; both directions together are all
pairs of tokens that overlap. Places where tokens of both end cut a text into groups.

Neither tokenizer joins a word with the blank after it, so texts are cut there into stretches:
a very long text needs no more memory at a time than a short one.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import look_up

STRETCH = 1 << 15  # characters encoded at once
BLOCK = 1 << 20    # bytes aligned at once
PIECE_SPACE = "▁"
_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
# How the byte-level vocabulary splits a text before it looks for pairs to join.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RESULT = "n_a long, n_b long, n_groups long, groups string, links array<bigint>"


def _printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can
    be printed, else the next one from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def _byte_level(path: str):
    """Encoder of a byte-level BPE file, and the bytes of each id. Such a vocabulary numbers
    its tokens in the order in which they were joined, which is all the encoder needs."""
    import tiktoken
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special, of = {t["content"] for t in model["added_tokens"]}, _printed_bytes()
    ranks = {bytes(map(of.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return encoding.encode_ordinary, tokens


@functools.cache
def _pieces(path: str):
    """Encoder of a SentencePiece model, and the bytes of each id."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(PIECE_SPACE, " ").encode()
              for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return functools.partial(model.encode, num_threads=1), tokens


def vocabulary_size(pieces_path: str) -> int:
    return len(_pieces(pieces_path)[1])


def _stretches(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > STRETCH and (cut := _BETWEEN_WORDS.search(text, start + STRETCH)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def overlaps(a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all overlapping tokens, given where the tokens of two sides start.
    Both sides cover the same bytes without gaps."""
    a = pd.DataFrame({"at": a_start, "a": np.arange(len(a_start))})
    b = pd.DataFrame({"at": b_start, "b": np.arange(len(b_start))})
    at_a, at_b = pd.merge_asof(a, b, on="at"), pd.merge_asof(b, a, on="at")
    # Tokens that start together are found from both sides.
    only = a_start[at_b["a"]] != b_start
    return np.r_[at_a["a"], at_b["a"][only]], np.r_[at_a["b"], at_b["b"][only]]


class _Aligner:
    def __init__(self, bytes_path: str, pieces_path: str):
        self.encode_a, self.bytes_a = _byte_level(bytes_path)
        self.encode_b, self.bytes_b = _pieces(pieces_path)
        self.length_a, self.length_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # How an id is written within and at the end of its part of a group.
        self.written = np.array([str(i) + mark for n, last in ((len(self.bytes_a), "|"), (len(self.bytes_b), ";"))
                                 for mark in (",", last) for i in range(n)], dtype=object)

    def encode(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        """Ids of both sides for each stretch; nothing if either side loses a byte."""
        found = []
        for stretch in _stretches(text or ""):
            a, b, whole = self.encode_a(" " + stretch), self.encode_b(stretch), b" " + stretch.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                return []
            found.append((a, b))
        return found if text else []

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        encoded = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([sum(len(s[side]) for s in e) for e in encoded], dtype=np.int64) for side in (0, 1))
        a, b = (np.array([i for e in encoded for s in e for i in s[side]], dtype=np.int64) for side in (0, 1))
        a_end, b_end = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        i, j = overlaps(a_end - self.length_a[a], b_end - self.length_b[b])
        a_doc, b_doc = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        order = np.argsort(a_doc[i], kind="stable")
        links = (a[i] * len(self.bytes_b) + b[j])[order]
        n_links = np.bincount(a_doc[i], minlength=len(texts))

        # Tokens of both sides in the order in which groups are written: all of a group's a, then its b.
        a_last, b_last = np.isin(a_end, b_end), np.isin(b_end, a_end)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_of, b_of = np.bincount(a_group), np.bincount(b_group)
        place_a = np.arange(len(a)) + (np.cumsum(b_of) - b_of)[a_group] if len(a) else a
        place_b = np.arange(len(b)) + np.cumsum(a_of)[b_group] if len(b) else b
        written = np.empty(len(a) + len(b), dtype=object)
        written[place_a] = self.written[a + a_last * len(self.bytes_a)]
        written[place_b] = self.written[2 * len(self.bytes_a) + b + b_last * len(self.bytes_b)]
        ends = np.cumsum(n_a + n_b)
        groups = ["".join(written[s:e])[:-1] for s, e in zip(ends - n_a - n_b, ends)]
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_links)], pa.int32()), pa.array(links, pa.int64()))
        return pa.record_batch([pa.array(n_a), pa.array(n_b), pa.array(np.bincount(a_doc[a_last], minlength=len(texts))),
                                pa.array(groups, pa.string()), lists], names=["n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(docs: DataFrame, id_col: str, text_col: str, bytes_path: str, pieces_path: str) -> DataFrame:
    """Per row of ``docs`` its id and

    * ``n_a``, ``n_b``, ``n_groups``: tokens of the byte-level and of the SentencePiece side, and groups;
    * ``groups``: the ids of both sides by group, as in ``a1,a2|b1;a3|b2,b3``;
    * ``links``: each overlapping pair as id of a x size of b's vocabulary + id of b.

    Null and empty texts, and texts of which a side changes a byte, have no tokens. Repeated
    rows stay. The files must lie at the same path on all executors.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(bytes_path, pieces_path)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(sizes // BLOCK, prepend=0)) + 1
            for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
                if start < end:
                    part = batch.slice(start, end - start)
                    aligned = aligner.align(part.column(1).to_pylist())
                    yield pa.record_batch([part.column(0), *aligned.columns], names=["id", *aligned.schema.names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """How often each pair of ids (``link``) overlaps in all texts, and whether no other id
    overlaps its SentencePiece id more often (``best``)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("piece", F.col("link") % n_pieces)
    most = counts.groupBy("piece").agg(F.max("count").alias("most"))
    return counts.join(most, "piece").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame, id_col: str) -> DataFrame:
    """Per id the sum of its links' counts (``count_sum``), and how many of them are the best
    of their SentencePiece id (``n_best``). Ids without links have no row. Repeated ids count
    together. Pass stored ``counts``: they are measured, then broadcast if small enough."""
    links = aligned.select(id_col, F.explode("links").alias("link"))
    return (look_up(links, counts, "link").groupBy(id_col)
            .agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")))
