"""Dropping lines that many documents share.

Each document gives one row per distinct long line: a 128-bit hash and where
the line stands. Rows are range-partitioned by hash, and sorted by document
within a hash, so one pass over a partition sees all holders of a line in a
row, the one that keeps it first. Only hashes and positions move, never text;
the result per document is a compressed bitmap of the lines to keep.

A line in a third of all documents spans many partitions. The pass decides
every line that lies within its partition. For the first and last line of a
partition it passes on what it saw, and a small table of at most two lines per
partition settles those.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from inboxlens.llm.common import as_bytes
from inboxlens.sources.store import cut_lineage

_SPACES = b" \t\n\r\x0b\x0c"
_CONTINUED = bytes(range(0x80, 0xC0))


def line_rows(text_col: str, least_chars: int) -> Column:
    """Hash (two longs) and line numbers of each distinct line of at least ``least_chars``
    code points, without spaces at its ends and with A-Z as a-z."""
    @F.arrow_udf("array<struct<h1:bigint,h2:bigint,lines:array<int>>>")
    def of(texts: pa.Array) -> pa.Array:
        counts, hashes, sizes, lines = [0], [], [], []
        for text in texts:
            at: dict[bytes, list[int]] = {}
            for i, line in enumerate(text.as_py().split(b"\n")):
                if len(line) >= least_chars and len(key := line.strip(_SPACES).lower()) >= least_chars \
                        and len(key.translate(None, _CONTINUED)) >= least_chars:
                    at.setdefault(key, []).append(i)
            hashes += [xxhash.xxh3_128_digest(k) for k in at]
            for where in at.values():
                sizes.append(len(where))
                lines += where
            counts.append(len(hashes))
        halves = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
        where = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(lines, pa.int32()))
        rows = pa.StructArray.from_arrays([pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), where], names=["h1", "h2", "lines"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows)
    return of(as_bytes(text_col))


def _repeats(least_docs: int):
    """One pass over a sorted partition. It passes on rows that lose their lines
    (``holders`` 0) and rows of lines at the partition's ends, to be settled later:
    ``holders`` says for how many documents such a row stands."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def mark(rows: pa.RecordBatch, holders: int, only_counts: bool = False) -> pa.RecordBatch:
            lines = rows.column("lines")
            return pa.record_batch([rows.column("h1"), rows.column("h2"), rows.column("document"),
                                    pa.nulls(rows.num_rows, lines.type) if only_counts else lines,
                                    pa.array(np.full(rows.num_rows, holders, dtype=np.int64))],
                                   names=["h1", "h2", "document", "lines", "holders"])

        # Of the line seen last: its hash, whether it is the partition's first, its documents so
        # far, the row of the first one, and the others while they are fewer than least_docs.
        last, is_first, seen, top, others = None, True, 0, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            h1, h2 = batch.column("h1").to_numpy(), batch.column("h2").to_numpy()
            starts = np.flatnonzero(np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
            sizes = np.diff(np.r_[starts, len(h1)])
            # Lines within the batch, away from its ends, are decided at once.
            common = sizes >= least_docs
            common[[0, -1]] = False
            lost = np.repeat(common, sizes)
            lost[starts] = False
            if lost.any():
                yield mark(batch.take(pa.array(np.flatnonzero(lost))), 0)
            for run in dict.fromkeys((0, len(starts) - 1)):
                rows = batch.slice(starts[run], sizes[run])
                if last != (key := (h1[starts[run]], h2[starts[run]])):
                    last, is_first, seen, top, others = key, last is None, 0, None, []
                if is_first:
                    yield mark(rows, 1)
                    continue
                seen += rows.num_rows
                if top is None:
                    top, rows = rows.slice(0, 1), rows.slice(1)
                others.append(rows)
                if seen >= least_docs:
                    yield from (mark(r, 0) for r in others)
                    others = []
        if top is not None:
            yield mark(top, max(1, seen - sum(r.num_rows for r in others)), only_counts=seen >= least_docs)
            yield from (mark(r, 1) for r in others)
    return of


def document_key(id_col: str, text_col: str) -> Column:
    """Identifies a document by id and text. Struct keys compare equal where both hold a null."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


@F.arrow_udf(BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    def of(numbers: np.ndarray) -> bytes:
        keep = np.ones(int(numbers.max()) // 8 * 8 + 8, dtype=bool)  # whole bytes
        keep[numbers] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pa.array([of(np.array(x.as_py())) for x in lines], pa.binary())


def keep_bitmaps(docs: DataFrame, least_docs: int = 5, least_chars: int = 40, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row for each document that loses lines: ``document`` (see :func:`document_key`),
    ``keep`` and ``n_dropped``. ``keep`` is a compressed bitmap, one bit per line up to about
    the last dropped one; all lines after it stay.

    A line of at least ``least_chars`` characters that occurs in at least ``least_docs``
    documents is dropped from all but the one with the largest id (then text hash; null ids
    come last). Rows equal in id and text are one document. Null texts are one empty line.
    An empty table gives no rows.
    """
    rows = (docs.select(document_key(id_col, text_col).alias("document"), F.explode(line_rows(text_col, least_chars)).alias("r"))
            .select("r.h1", "r.h2", "document", "r.lines").dropDuplicates(["h1", "h2", "document"]))
    order = ["h1", "h2", F.col("document").desc()]
    schema = StructType([*rows.schema.fields, StructField("holders", LongType())])
    found = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_repeats(least_docs), schema))
    # The first and last line of each partition, so at most two rows per partition.
    ends = (found.where("holders > 0").groupBy("h1", "h2").agg(F.sum("holders").alias("n"), F.max("document").alias("top"))
            .where(F.col("n") >= least_docs).select("h1", "h2", "top"))
    late = (found.where("holders > 0 and lines is not null").join(F.broadcast(ends), ["h1", "h2"])
            .where(F.col("document") != F.col("top")))
    lost = found.where("holders = 0").select("document", "lines").union(late.select("document", "lines"))
    return (lost.groupBy("document").agg(F.flatten(F.collect_list("lines")).alias("lines"))
            .select("document", _bitmap("lines").alias("keep"), F.size("lines").alias("n_dropped")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the dropped lines taken out of the text and ``n_dropped`` added. A
    document that loses nothing keeps its text as it is, null included. An input column
    named ``n_dropped`` is replaced; all others stay."""
    @F.arrow_udf("string")
    def kept(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        def of(text: str, keep: bytes) -> str:
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).tolist()
            return "\n".join(x for i, x in enumerate(lines) if i >= len(bits) or bits[i])
        return pa.array([t if k is None else of(t, k) for t, k in zip(texts.to_pylist(), keeps.to_pylist())], pa.string())

    found = bitmaps.select(F.col("document").alias("_document"), F.col("keep").alias("_keep"), "n_dropped")
    shortened = kept(F.when(F.col("_keep").isNotNull(), F.col(text_col)), F.col("_keep"))
    joined = (docs.drop("n_dropped").withColumn("_document", document_key(id_col, text_col))
              .join(found, "_document", "left").withColumn("_kept", shortened))
    return (joined.withColumns({text_col: F.when(F.col("_keep").isNull(), F.col(text_col)).otherwise(F.col("_kept")),
                                "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long")})
            .drop("_document", "_keep", "_kept"))
