"""Shared beginnings of conversations, as a trie over many tasks.

Distinct conversations are sorted by their turns and cut into ranges, so all conversations with a common beginning stand
together. Each range is packed into a double-array trie. Only the nodes on the border of two ranges are in
more than one trie; their sums are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .arrays import runs
from .tables import broadcast_if_small, stored

_TURN = 16
_WINDOW, _TRIES = 256, 8
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class DoubleArray:
    """A trie in two arrays: the child of node ``s`` for turn ``c`` is ``t = base[s] + c`` if ``check[t] == s``. Node 0 is the root."""

    def __init__(self, size: int = 1024):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self.low = 1

    def add(self, node: int, turns: np.ndarray) -> None:
        """Give ``node`` a child for each of ``turns``, which are ascending, in the first part of the arrays with room for all."""
        offsets = turns - turns[0]
        start = self.low
        while True:
            while start + _WINDOW + offsets[-1] >= len(self.check):
                self.base = np.concatenate([self.base, np.zeros_like(self.base)])
                self.check = np.concatenate([self.check, np.full_like(self.check, -1)])
            holes = start + np.flatnonzero(self.check[start : start + _WINDOW] < 0)
            if len(holes) < _TRIES and start == self.low:
                self.low += _WINDOW
            for hole in holes[:_TRIES].tolist():
                if (self.check[hole + offsets] < 0).all():
                    self.base[node] = hole - turns[0]
                    self.check[hole + offsets] = node
                    return
            start += _WINDOW

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` for ``turns``; -1 where there is none."""
        slots = self.base[nodes] + turns
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def dense_turns(paths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns numbered from 0 in the order of their depth, so that the children of a node mostly have numbers in a row."""
    first = np.cumsum(lengths) - lengths
    depth = np.arange(len(paths)) - np.repeat(first, lengths)
    order = np.argsort(depth, kind="stable")
    _, where, number = np.unique(paths[order], return_index=True, return_inverse=True)
    dense = np.empty(len(where), np.int64)
    dense[np.argsort(where, kind="stable")] = np.arange(len(where))
    codes = np.empty(len(paths), np.int64)
    codes[order] = dense[number]
    return codes


class Sequences(NamedTuple):
    """Distinct conversations in the order of their ``paths`` (16 bytes a turn), with their sizes and members."""

    paths: list[bytes]
    sizes: np.ndarray
    convs: np.ndarray
    least: np.ndarray
    ends: list[str]


def _shared_turns(a: bytes, b: bytes | None) -> int:
    """How many turns two paths have in common from the start; -1 without a second path."""
    if b is None:
        return -1
    most = min(len(a), len(b)) // _TURN
    same = np.frombuffer(a, np.uint8, most * _TURN) == np.frombuffer(b, np.uint8, most * _TURN)
    return int(np.argmin(np.append(same.reshape(-1, _TURN).all(1), False)))


def _packed(codes: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, list[np.ndarray], list[np.ndarray]]:
    """The trie of some sequences; for each depth the sequences that reach it, and the nodes where they then are."""
    trie, nodes, members = DoubleArray(), [np.zeros(len(lengths), np.int64)], [np.arange(len(lengths))]
    while True:
        depth = len(nodes) - 1
        longer = lengths[members[-1]] > depth
        at, reached = members[-1][longer], nodes[-1][longer]
        if not len(at):
            return trie, nodes, members
        turns = codes[first[at] + depth]
        bounds = runs(reached)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            trie.add(int(reached[a]), np.unique(turns[a:b]))
        nodes.append(trie.step(reached, turns))
        members.append(at)


def trie_nodes(rows: Sequences, before: bytes | None, after: bytes | None) -> Iterator[dict]:
    """The nodes of one range of conversations, a depth at a time, with sums over their part of the tree.

    ``before`` and ``after`` are the nearest paths of the neighbouring ranges. A node that other ranges have too gets a
    ``node`` key to merge it by, and counts as one only in the first of them. Nodes below it name it as ``parent``.
    """
    lengths = np.array([len(path) // _TURN for path in rows.paths])
    first = np.cumsum(lengths) - lengths
    codes = dense_turns(np.frombuffer(b"".join(rows.paths), f"V{_TURN}"), lengths)
    trie, levels, members = _packed(codes, first, lengths)
    known, continued = _shared_turns(rows.paths[0], before), _shared_turns(rows.paths[-1], after)
    convs, least, children, leaves, saved = np.zeros((5, len(trie.check)), np.int64)
    whole = np.ones(len(trie.check), bool)
    for depth in range(len(levels) - 1, -1, -1):
        bounds = runs(levels[depth])
        node, head, tail = levels[depth][bounds[:-1]], members[depth][bounds[:-1]], members[depth][bounds[1:] - 1]
        new = (head > 0) | (depth > known)
        closed = (tail < len(lengths) - 1) | (depth > continued)
        whole[node] = new & closed
        convs[node] = np.add.reduceat(rows.convs[members[depth]], bounds[:-1])
        least[node] = np.minimum.reduceat(rows.least[members[depth]], bounds[:-1])
        leaves[node] += (lengths[tail] == depth) & closed
        if depth:
            saved[node] += (convs[node] - new) * rows.sizes[first[head] + depth - 1]
            for total, value in ((children, new), (leaves, leaves[node]), (saved, saved[node])):
                np.add.at(total, trie.check[node], value)

    def keys(heads: np.ndarray, depth: int, wanted: np.ndarray) -> list[bytes | None]:
        return [hashlib.md5(rows.paths[i][: depth * _TURN]).digest() if w else None for i, w in zip(heads.tolist(), wanted.tolist())]

    for depth, nodes in enumerate(levels):
        bounds = runs(nodes)
        node, head = nodes[bounds[:-1]], members[depth][bounds[:-1]]
        parent = trie.check[node]
        inner = whole[parent] & (depth > 0)
        yield {
            "node": pa.array(keys(head, depth, ~whole[node]), pa.binary()),
            "parent": pa.array(keys(head, depth - 1, ~inner & (depth > 0)), pa.binary()),
            "conv_id": pa.array(least[node]),
            "depth": pa.array(np.full(len(node), depth)),
            "parent_conv_id": pa.array(least[parent], mask=~inner),
            "n_convs": pa.array(convs[node]),
            "n_children": pa.array(children[node]),
            "n_leaves": pa.array(leaves[node]),
            "saved_tokens": pa.array(saved[node]),
            "ends_sha256": pa.array([rows.ends[i] if lengths[i] == depth else None for i in head.tolist()], pa.string()),
        }


def conversation_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Every conversation in one row: ``turns`` are its ``role`` and ``text`` in the order of ``turn``, null first.

    A null role or text is empty. A conversation must fit in a row.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")])
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(key).agg(turns.alias("turns"))


def _member_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of equal conversations, in order. The ids pass by one at a time and are never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done: dict[str, list] = {"same": [], "ends_sha256": []}
            same, ids = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
            bounds = runs(same.indices.to_numpy())
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                text = ",".join(map(str, ids[a:b].tolist()))
                if same[a].as_py() == current:
                    text = "," + text
                else:
                    if current is not None:
                        done["same"].append(current)
                        done["ends_sha256"].append(state.hexdigest())
                    current, state = same[a].as_py(), hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.string()) for name, values in done.items()})
        if current is not None:
            yield pa.RecordBatch.from_pydict({"same": [current], "ends_sha256": [state.hexdigest()]})

    return rows.repartition("same").sortWithinPartitions("same", "id").mapInArrow(digest, "same string, ends_sha256 string")


def conversation_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Every distinct beginning of the conversations, with what its subtree holds and what sharing it saves.

    ``conversations`` has an integer ``key`` and an array of ``role`` and ``text`` per row; nulls in it count as empty, and rows
    without a key take no part. A node of depth d stands for a distinct sequence of d first turns; its members are the
    conversations that start with it, and ``conv_id`` is the least of them. The root has depth 0. Without conversations there
    are no nodes.

    Returns ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included), ``saved_tokens`` (over the subtree: UTF-8 bytes of the node's last text for every member but one) and
    ``ends_sha256`` (of the keys of the members that end here, ascending and joined by commas).
    """
    spark = conversations.sparkSession
    turn = F.coalesce(F.col(turns), F.array())
    part = {name: lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text")}
    digest = F.transform(turn, lambda t: F.md5(F.concat(F.octet_length(part["role"](t)).cast("string"), F.lit(":"), part["role"](t), part["text"](t))))
    paths = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"),
        F.unhex(F.array_join(digest, "")).alias("path"),
        F.transform(turn, lambda t: F.octet_length(part["text"](t)).cast("long")).alias("sizes"),
    )
    paths = stored(paths.withColumn("same", F.md5("path")), "trie-paths")
    distinct = paths.groupBy("path", "same").agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("convs"), F.min("id").alias("least")
    )
    checkpoint_dir(spark)
    rows = distinct.join(_member_digests(paths.select("same", "id")), "same").drop("same")
    ranges = rows.repartitionByRange("path").withColumn("range", F.spark_partition_id()).checkpoint()
    borders = ranges.groupBy("range").agg(F.min("path"), F.max("path")).orderBy("range").collect()
    beside = {
        row[0]: (bytes(borders[i - 1][2]) if i else None, bytes(borders[i + 1][1]) if i + 1 < len(borders) else None)
        for i, row in enumerate(borders)
    }

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := [batch for batch in batches if batch.num_rows]) else None
        if table is not None:
            path, sizes, convs, least, ends, number = (column.combine_chunks() for column in table.columns)
            rows = Sequences(path.to_pylist(), sizes.flatten().to_numpy(), convs.to_numpy(), least.to_numpy(), ends.to_pylist())
            for level in trie_nodes(rows, *beside[number[0].as_py()]):
                yield pa.RecordBatch.from_pydict(level)

    numbers = ", ".join(f"{name} long" for name in NODE_COLUMNS[:-1])
    nodes = stored(ranges.sortWithinPartitions("path").mapInArrow(build, f"node binary, parent binary, {numbers}, ends_sha256 string"), "trie-nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums,
        F.max("ends_sha256").alias("ends_sha256"),
    )
    merged = stored(merged.withColumn("parent_conv_id", F.lit(None).cast("long")), "trie-borders")
    above = broadcast_if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    found = nodes.where("node IS NULL").unionByName(merged).join(above, "parent", "left")
    return found.withColumns(
        {
            "parent_conv_id": F.coalesce("parent_conv_id", "_above"),
            "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)),
        }
    ).select(NODE_COLUMNS)
