"""Prefix trie of conversations: where they share their first turns, and what sharing saves.

A turn's id is a hash of its role and text, and a conversation is the sequence of its ids.
Sequences are sorted into ranges, one per task, so that each task holds whole subtrees. It lays
the ids out as a padded matrix and sorts its rows with numpy; column after column, changes
from one row to the next are OR-ed together and mark where a node of that depth starts, and
``reduceat`` sums up each node. Long conversations take several matrices, of the rows that go on.

Only nodes on the way to the first and last sequence of a range can go on in another range.
Their parts are added up afterwards: one path at each end of a range, however many rows it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import look_up
from inboxlens.sources.store import cut_lineage

TURNS_PER_RANGE = 250_000
COLUMNS = 8     # of a matrix
ID_BYTES = 16
_NODE = ("node binary, parent binary, edge boolean, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, chars long")
RESULT = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of (id, chars), from rows of
    (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first; ties go by role and the start of the text,
    then by id. A null role or text counts as empty, repeated rows as further turns. Rows
    without a conv_id are left out. The texts themselves stay where they are.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct(F.col("turn"), role.alias("role"), F.left(text, F.lit(64)).alias("start"), turn_id.alias("id"),
                    F.length(text).alias("chars"))
    ordered = F.sort_array(F.collect_list(turn))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars")))))


def _levels(paths: list[bytes], conv: np.ndarray, chars: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Nodes of each depth, in order. ``row`` is one of a node's conversations, ``parent`` the
    node's place in the level above, ``edge`` says that it may go on in another range."""
    size = np.array([len(p) // ID_BYTES for p in paths])
    start_of = np.cumsum(size) - size
    turn = np.unique(np.frombuffer(b"".join(paths), dtype=f"S{ID_BYTES}"), return_inverse=True)[1]
    rows, node = np.arange(len(paths)), np.zeros(len(paths), dtype=np.int64)
    ends = [min(rows, key=paths.__getitem__), max(rows, key=paths.__getitem__)]
    levels = [{"row": rows[:1], "parent": node[:1], "edge": np.array([True]), "n_convs": np.array([len(rows)]),
               "conv_id": conv.min(keepdims=True), "chars": np.array([0])}]
    for start in range(0, size.max(), COLUMNS):
        go_on = size[rows] > start
        rows, node, column = rows[go_on], node[go_on], start + np.arange(COLUMNS)
        inside = column < size[rows][:, None]
        matrix = np.where(inside, turn[np.minimum(start_of[rows][:, None] + column, len(turn) - 1)], -1)
        order = np.lexsort((*matrix.T[::-1], node))
        rows, node, inside, matrix = rows[order], node[order], inside[order], matrix[order]
        changed = np.r_[True, node[1:] != node[:-1]]
        for k in range(min(COLUMNS, size.max() - start)):
            changed[1:] |= matrix[1:, k] != matrix[:-1, k]
            first = np.flatnonzero(changed)
            real = inside[first, k]  # the others are conversations that have ended
            length, parent = np.diff(np.r_[first, len(rows)]), node[first][real]
            node = np.repeat(np.where(real, np.cumsum(real) - 1, -1), length)
            edge = np.zeros(real.sum(), dtype=bool)
            edge[node[np.isin(rows, ends) & inside[:, k]]] = True
            row = rows[first][real]
            levels.append({"row": row, "parent": parent, "edge": edge, "n_convs": length[real],
                           "conv_id": np.minimum.reduceat(conv[rows], first)[real], "chars": chars[start_of[row] + start + k]})
    return levels


def _add_up(level: dict[str, np.ndarray], above: dict[str, np.ndarray] | None, which: np.ndarray) -> None:
    """Completes the sums of the nodes ``which`` and adds them to those of their parents."""
    level["n_leaves"][which] = np.where(level["n_children"], level["n_leaves"], 1)[which]
    level["saved_tokens"][which] += ((level["n_convs"] - 1) * level["chars"])[which]
    if above is not None:
        to = level["parent"][which]
        np.add.at(above["n_children"], to, 1)
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(above[name], to, level[name][which])


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    paths, conv = table.column("path").to_pylist(), table.column("conv_id").to_numpy()
    levels = _levels(paths, conv, table.column("chars").combine_chunks().flatten().to_numpy())
    for level in levels:
        level |= {name: np.zeros(len(level["row"]), dtype=np.int64) for name in ("n_children", "n_leaves", "saved_tokens")}
    for depth in range(len(levels) - 1, -1, -1):
        _add_up(levels[depth], levels[depth - 1] if depth else None, np.flatnonzero(~levels[depth]["edge"]))
    schema = pa.schema([(name, {"binary": pa.binary(), "boolean": pa.bool_(), "long": pa.int64()}[kind])
                        for name, kind in (column.split() for column in _NODE.split(", "))])
    above = {"node": np.array([None]), "conv_id": np.zeros(1, dtype=np.int64), "edge": np.array([False])}
    for depth, level in enumerate(levels):
        level["node"] = np.array([hashlib.md5(paths[r][:depth * ID_BYTES]).digest() for r in level["row"]], dtype=object)
        level["depth"] = np.full(len(level["row"]), depth)
        up = level["parent"]
        open_above = above["edge"][up]
        columns = {name: pa.array(level[name]) for name in schema.names if name in level}
        columns["parent"] = pa.array(above["node"][up], pa.binary(), mask=~open_above)
        columns["parent_conv_id"] = pa.array(above["conv_id"][up], mask=open_above | (depth == 0))
        yield pa.record_batch([columns[f.name].cast(f.type) for f in schema], schema=schema)
        above = level


def _join_edges(parts: pd.DataFrame) -> pd.DataFrame:
    """Complete sums of the nodes that span ranges, from the deepest up."""
    nodes = {name: parts[name].to_numpy() for name in parts.columns if name != "parent"}
    place = pd.Series(np.arange(len(parts)), index=parts["node"])
    nodes["parent"] = parts["parent"].map(place).fillna(-1).to_numpy(dtype=np.int64)
    nodes |= {name: nodes[name].copy() for name in ("n_children", "n_leaves", "saved_tokens")}
    for depth in range(nodes["depth"].max(), -1, -1):
        _add_up(nodes, nodes if depth else None, np.flatnonzero(nodes["depth"] == depth))
    above = pd.Series(nodes["conv_id"][nodes["parent"]], dtype="Int64").mask(nodes["parent"] < 0)
    return pd.DataFrame({name: above if name == "parent_conv_id" else nodes[name] for name in RESULT})


def prefix_trie(sequences: DataFrame, turns_per_range: int = TURNS_PER_RANGE) -> DataFrame:
    """Each distinct sequence of first turns with the conversations that start with it.

    ``sequences`` is the result of :func:`turn_sequences`, or rows like it; conversations
    without turns count. Per ``node`` (see :func:`end_nodes`): ``conv_id``, its smallest
    conversation; ``depth``, its number of turns; ``parent_conv_id``, null for the root;
    ``n_convs``, ``n_children``; ``n_leaves``, the nodes without children in its subtree,
    itself included; ``saved_tokens``, the characters that its subtree stores once instead
    of once per conversation. An empty table has no nodes.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    rows = cut_lineage(sequences.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path"),
                                        F.col("turns.chars").alias("chars")))
    turns = rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = max(sequences.sparkSession.sparkContext.defaultParallelism, turns // turns_per_range)
    # Equal sequences are told apart by conv_id, so that very many of them spread over several ranges.
    parts = cut_lineage(rows.repartitionByRange(ranges, "path", "conv_id").mapInArrow(_range_nodes, _NODE))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edges = parts.where("edge").groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), *sums)
    kinds = dict(column.split() for column in _NODE.split(", "))
    # At most two paths per range.
    joined = cut_lineage(edges.groupBy().applyInPandas(_join_edges, ", ".join(f"{c} {kinds[c]}" for c in RESULT)))
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    inner = (look_up(parts.where("not edge"), above, "parent")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")))
    return inner.select(*RESULT).unionByName(joined)


def end_nodes(sequences: DataFrame) -> DataFrame:
    """The ``node`` at which each conversation ends."""
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    return sequences.select("conv_id", F.unhex(F.md5(path)).alias("node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the ids of the conversations that end there, in ascending
    order and joined by commas. Ids pass through one at a time, however many a node has."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for at, rows in groupby(zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()), itemgetter(0)):
                ids = ",".join(str(i) for _, i in rows).encode()
                if at == node:
                    digest.update(b"," + ids)
                    continue
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids)
            yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                  names=["node", "ends_sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(of, "node binary, ends_sha256 string"))
