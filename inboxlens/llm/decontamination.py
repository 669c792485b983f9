"""Finding test items in training texts with a positional inverted index.

:func:`index_postings` stores, for each document, where the terms of the test
set occur: term ids in order, and the positions of each. The text itself is
not needed again. :func:`find_items` merges the postings of many documents
into one list per term and looks up every window of consecutive test words:
it takes the list of the window's rarest term, shifts it to where the window
would start, and intersects it with the next rarest until nothing or a match
is left; many windows are looked up together. First it allows every term a few words of play, which finds passages
with small edits; those without any play are exact.

The test set is a stated query set. It goes to the executors in blocks of
bounded size, so a larger one means more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import as_bytes

BLOCK_BYTES = 16 << 20
SEGMENT_POSTINGS = 4 << 20
STARTS_AT_ONCE = 1 << 20
RESULT = ("n_words", "matches", "n_hit", "items", "contaminated")
MATCH = "array<struct<item:string,first:int,last:int,exact:boolean>>"
# Words are runs of digits, letters and bytes beyond ASCII; A-Z count as a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class TestSet:
    """Terms with their ids, and one row per window: its terms (-1 beyond its end) and its item."""
    terms: dict[bytes, int]
    windows: np.ndarray
    item: np.ndarray
    names: list[str]


def build_test_set(items: list[tuple[str, str | None]], width: int) -> TestSet:
    """Windows of ``width`` consecutive words; a shorter item is one window, an item without words none."""
    terms: dict[bytes, int] = {}
    rows, owner = [], []
    for n, (_, text) in enumerate(items):
        ids = [terms.setdefault(w, len(terms)) for w in (text or "").encode().translate(_FOLD).split()]
        for i in range(max(1, len(ids) - width + 1) if ids else 0):
            rows.append((ids[i:i + width] + [-1] * width)[:width])
            owner.append(n)
    return TestSet(terms, np.array(rows, dtype=np.int64).reshape(-1, width), np.array(owner, dtype=np.int64), [str(i) for i, _ in items])


def test_blocks(benchmark: DataFrame, width: int, item_col: str = "item_id", text_col: str = "text") -> Iterator[TestSet]:
    """The test set in blocks of about ``BLOCK_BYTES`` of text, one at a time."""
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64(F.col(text_col)), F.lit(n))
    for i in range(n):
        rows = benchmark.where(block == i).select(F.col(item_col).cast("string"), text_col).collect()
        yield build_test_set(sorted((r[0] or "", r[1] or "") for r in rows), width)


def index_postings(text_col: str, shared) -> Column:
    """Postings of the test terms in a text, as a column. ``shared``: a broadcast :class:`TestSet`."""
    @F.arrow_udf("struct<n_words:int,terms:binary,positions:binary>")
    def of(texts: pa.Array) -> pa.Array:
        get, n_words, terms, positions = shared.value.terms.get, [], [], []
        for text in texts:
            words = text.as_py().translate(_FOLD).split()
            ids = np.fromiter(map(get, words, repeat(-1)), dtype=np.int32, count=len(words))
            at = np.flatnonzero(ids >= 0).astype(np.int32)
            at = at[np.argsort(ids[at], kind="stable")]
            n_words.append(len(words))
            terms.append(ids[at].tobytes())
            positions.append(at.tobytes())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int32()), pa.array(terms, pa.binary()), pa.array(positions, pa.binary())],
                                          names=["n_words", "terms", "positions"])
    return of(as_bytes(text_col))


def _occurrences(test: TestSet, terms: np.ndarray, places: np.ndarray, play: int) -> tuple[np.ndarray, ...]:
    """Window, start and exactness of all matches in one segment of postings."""
    order = np.argsort(terms, kind="stable")
    terms, places = terms[order].astype(np.int64), places[order]
    bounds = np.searchsorted(terms, np.arange(len(test.terms) + 1))
    count = np.append(np.diff(bounds), np.iinfo(np.int64).max)  # the last, for -1: no term
    frequency, width = count[test.windows], test.windows.shape[1]
    # Term and place as one number, so that one sorted array holds the lists of all terms.
    span = int(places.max(initial=0)) + width + play + 1
    postings = terms * span + places

    def holds(term: np.ndarray, place: np.ndarray, play: int) -> np.ndarray:
        """Whether each term stands at most ``play`` words from its place; no term always does."""
        i = np.searchsorted(postings, term * span + place - play)
        near = postings[np.minimum(i, len(postings) - 1)] <= term * span + place + play
        return (term < 0) | ((i < len(postings)) & near)

    rarest = np.argsort(frequency, axis=1, kind="stable")
    windows = np.flatnonzero(frequency.min(axis=1, initial=np.iinfo(np.int64).max) > 0) if len(postings) else np.zeros(0, int)
    starts = frequency[windows].min(axis=1, initial=np.iinfo(np.int64).max)
    cuts = np.flatnonzero(np.diff(np.cumsum(starts) // STARTS_AT_ONCE)) + 1
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))]
    for some, n in zip(np.split(windows, cuts), np.split(starts, cuts)):
        window = np.repeat(some, n)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
        at = rarest[window, 0]
        start = places[bounds[test.windows[window, at]] + nth] - at
        for k in range(1, width):
            at = rarest[window, k]
            left = holds(test.windows[window, at], start + at, play)
            window, start = window[left], start[left]
        exact = np.ones(len(start), dtype=bool)
        for k in range(width if play else 0):
            exact &= holds(test.windows[window, k], start + k, 0)
        found.append((window, start, exact))
    return tuple(map(np.concatenate, zip(*found)))


def _search(test: TestSet, sizes: np.ndarray, terms: list[bytes], positions: list[bytes], play: int) -> list[list[dict]]:
    """Matches of each document; windows of one item that overlap are one match."""
    width = test.windows.shape[1]
    base = np.cumsum(sizes + width + play + 1) - sizes  # the gap keeps matches within a document
    counts = np.array([len(t) // 4 for t in terms])
    places = np.frombuffer(b"".join(positions), dtype=np.int32).astype(np.int64) + np.repeat(base, counts)
    window, start, exact = _occurrences(test, np.frombuffer(b"".join(terms), dtype=np.int32), places, play)
    doc = np.searchsorted(base, start + play, side="right") - 1
    first = np.maximum(start - base[doc], 0)
    last = np.minimum(start - base[doc] + (test.windows >= 0).sum(axis=1)[window], sizes[doc])
    item = test.item[window]
    order = np.lexsort((first, exact, item, doc))
    doc, item, first, last, exact = (x[order] for x in (doc, item, first, last, exact))
    out: list[list[dict]] = [[] for _ in sizes]
    if len(doc):
        new = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (first[1:] > last[:-1])]
        at = np.flatnonzero(new)
        for d, i, a, b, e in zip(doc[at], item[at], first[at], np.maximum.reduceat(last, at), exact[at]):
            out[d].append({"item": test.names[i], "first": int(a), "last": int(b), "exact": bool(e)})
    return out


def find_items(postings: str, shared, play: int) -> Column:
    """Matches of all test windows in the postings column, exact and with ``play`` words of play."""
    @F.arrow_udf(MATCH)
    def of(index: pa.Array) -> pa.Array:
        sizes = index.field("n_words").to_numpy(zero_copy_only=False).astype(np.int64)
        terms, positions = index.field("terms").to_pylist(), index.field("positions").to_pylist()
        out, start, held = [], 0, 0
        for i, t in enumerate(terms):  # segments of bounded size, whole documents each
            held += len(t) // 4
            if held >= SEGMENT_POSTINGS or i == len(terms) - 1:
                part = slice(start, i + 1)
                out += _search(shared.value, sizes[part], terms[part], positions[part], play)
                start, held = i + 1, 0
        return pa.array(out, pa.list_(pa.struct([("item", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("exact", pa.bool_())])))
    return of(postings)


def index_documents(docs: DataFrame, blocks: list, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns in ``carry`` (default: all) with one postings column per block."""
    return docs.select(*[F.col(f"`{c}`") for c in (carry or docs.columns)],
                       *[index_postings(text_col, b).alias(f"_postings{i}") for i, b in enumerate(blocks)])


def match_documents(index: DataFrame, blocks: list, play: int = 2, least_percent: int = 5) -> DataFrame:
    """Adds to indexed documents ``n_words``, ``matches`` (item, first and last word, end
    exclusive, and whether exact), ``n_hit`` (words inside exact matches), ``items`` (with
    exact matches, sorted) and ``contaminated``: at least ``least_percent`` of the words are hit.

    Null and empty texts have no words and are never contaminated. Equal texts get equal
    results, repeated rows stay, an empty table gives an empty result. Items without words
    match nothing. Input columns named like result columns are replaced.
    """
    found = F.concat(*[find_items(f"_postings{i}", b, play) for i, b in enumerate(blocks)])
    out = index.withColumns({"n_words": F.col("_postings0.n_words").cast("long"), "matches": found})
    exact = F.array_sort(F.transform(F.filter("matches", lambda m: m["exact"]),
                                     lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    union = F.aggregate(exact, start, lambda a, m: F.struct(
        (a["n"] + F.greatest(m["last"] - F.greatest(a["upto"], m["first"]), F.lit(0))).alias("n"),
        F.greatest(a["upto"], m["last"]).alias("upto")))["n"]
    items = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["item"])))
    out = out.withColumns({"n_hit": union.cast("long"), "items": items})
    hit = (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * least_percent)
    return out.withColumn("contaminated", hit).drop(*[f"_postings{i}" for i in range(len(blocks))])


def share_test_set(benchmark: DataFrame, width: int = 13, item_col: str = "item_id", text_col: str = "text") -> list:
    """Broadcast blocks of the test set, for the functions above."""
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(b) for b in test_blocks(benchmark, width, item_col, text_col)]
