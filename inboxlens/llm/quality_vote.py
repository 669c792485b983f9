"""Quality scores by nearest-neighbour voting in a latent semantic space.

A bounded sample of labelled documents is turned into weighted term vectors,
whose leading singular directions span the latent space. The sample's vectors
in that space go to every executor, and each document is compared with all of
them exactly, in blocks of matrix products. The most similar neighbours vote
with their labels, weighted by similarity.

Terms are words and runs of punctuation, and one marker for a word that
repeats the one before it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from inboxlens.llm.common import as_bytes

SAMPLE_ROWS = 4000
TERMS = 4000
DIMENSIONS = 64
NEIGHBOURS = 25
_BLOCK = 512
_TERM = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+")
_REPEATED = b" again"


def _term_counts(text: bytes) -> Counter:
    terms = _TERM.findall(text)
    counts = Counter(terms)
    if again := sum(map(eq, terms, terms[1:])):
        counts[_REPEATED] = again
    return counts


@F.arrow_udf(ArrayType(BinaryType()))
def _distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array([list(_term_counts(t.as_py())) for t in texts], pa.list_(pa.binary()))


@dataclass(frozen=True)
class Neighbours:
    """Terms with their columns, weights and latent directions; the labelled vectors and their labels."""
    terms: dict[bytes, int]
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _weighted(texts: list[bytes], terms: dict[bytes, int], weights: np.ndarray) -> np.ndarray:
    """Term vectors of length 1 (or 0): square roots of shares times term weights."""
    out = np.zeros((len(texts), len(terms)), dtype=np.float32)
    for row, text in zip(out, texts):
        counts = _term_counts(text)
        known = [(terms[t], n) for t, n in counts.items() if t in terms]
        if known:
            at, n = np.array(known).T
            row[at] = np.sqrt(n / counts.total()) * weights[at]
    return _unit(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        sample_rows: int = SAMPLE_ROWS, n_terms: int = TERMS, dimensions: int = DIMENSIONS) -> Neighbours:
    """Learns from at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    Labels are 0 or 1; rows with other labels, null ids or no document are left out, and
    an id with several labels counts with the largest. Without any labelled document every
    score will be 0.5.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col)
              .agg(F.max(label_col).alias("_label")).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    sample = docs.select(id_col, as_bytes(text_col).alias("_text")).join(F.broadcast(chosen), id_col).dropDuplicates([id_col])
    sample = sample.select("_text", "_label", F.col(id_col).alias("_id")).persist()
    try:
        n = max(1, sample.count())
        common = (sample.select(F.explode(_distinct_terms("_text")).alias("term")).groupBy("term").count()
                  .orderBy(F.desc("count"), "term").limit(n_terms).collect())
        terms = {bytes(r["term"]): i for i, r in enumerate(common)}
        weights = np.log((1 + n) / np.array([r["count"] for r in common], dtype=np.float32)) if common else np.zeros(0, np.float32)

        @F.arrow_udf("binary")
        def vector(texts: pa.Array) -> pa.Array:
            return pa.array([_weighted([t.as_py()], terms, weights)[0].astype(np.float16).tobytes() for t in texts], pa.binary())

        rows = sample.select(vector("_text").alias("v"), "_label").orderBy(F.xxhash64("_id"), "_id").collect()
    finally:
        sample.unpersist()
    matrix = np.frombuffer(b"".join(r["v"] for r in rows), dtype=np.float16).astype(np.float32).reshape(len(rows), len(terms))
    # Leading right singular vectors, by a few rounds of subspace iteration from a fixed start.
    basis = np.random.default_rng(7).standard_normal((len(terms), min(dimensions, len(terms)))).astype(np.float32)
    for _ in range(8):
        basis, _r = np.linalg.qr(matrix.T @ (matrix @ basis))
    return Neighbours(terms, weights, basis, _unit(matrix @ basis), np.array([r["_label"] for r in rows], dtype=np.float32))


def vote(model: Neighbours, texts: list[bytes], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Similarity-weighted share of label 1 among the nearest labelled documents."""
    if not len(model.labels):
        return np.full(len(texts), 0.5)
    k = min(neighbours, len(model.labels))
    latent = _unit(_weighted(texts, model.terms, model.weights) @ model.directions)
    cosine = latent @ model.vectors.T
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** 4
    total = weight.sum(axis=1)
    share = (weight * model.labels[near]).sum(axis=1) / np.where(total > 0, total, 1)
    return np.where(total > 0, np.clip(share, 0, 1), float(model.labels.mean()))


def score(docs: DataFrame, model: Neighbours, text_col: str = "text", neighbours: int = NEIGHBOURS) -> DataFrame:
    """Adds ``score``, from 0 to 1, higher where label 1 is likelier. Texts without known
    terms, null and empty ones included, get the share of label 1 in the sample. Equal
    texts get equal scores, repeated rows stay, and an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        blocks = [vote(shared.value, texts.slice(i, _BLOCK).to_pylist(), neighbours) for i in range(0, len(texts), _BLOCK)]
        return pa.array(np.concatenate([np.zeros(0), *blocks]))

    return docs.withColumn("score", of(as_bytes(text_col)))
