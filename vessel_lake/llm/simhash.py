"""SimHash near duplicates: fingerprints of word shingles, linked at a small bit distance."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import connected_components
from .tables import stored
from .texts import NUL, blocks, whitespace_table, word_bounds

HASH_SEED = 42
PIVOTS = 8
_SLICE = 1 << 17
_SMALL_GROUP = 32


def _lower_case_table() -> np.ndarray:
    table = whitespace_table()
    table[65:91] = np.arange(97, 123)
    return table


def text_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int, folds: np.ndarray) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if it is in more than half of the shingle hashes."""
    import xxhash

    folded = folds[data]
    starts, ends, bounds = word_bounds(folded, offsets)
    texts = len(offsets) - 1
    words = np.diff(bounds)
    shingles = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    # One blank after each word: a shingle is then a slice of the joined words.
    lengths = ends - starts
    at = np.concatenate([[0], np.cumsum(lengths + 1)])
    joined = _joined_words(folded, starts, ends, at)
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(shingles)[:-1]]), shingles) + np.arange(shingles.sum())
    last = np.minimum(first + shingle, np.repeat(bounds[1:], shingles)) - 1
    digest, view = xxhash.xxh64_intdigest, joined.tobytes()
    spans = zip(at[first].tolist(), (at[last] + lengths[last]).tolist())
    hashes = np.fromiter((digest(view[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first))
    owner = np.concatenate([[0], np.cumsum(shingles)])
    counts = np.zeros((texts, 64), np.int64)
    for begin in range(0, len(hashes), _SLICE):
        part = hashes[begin : begin + _SLICE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        lo = int(np.searchsorted(owner, begin, "right")) - 1
        hi = int(np.searchsorted(owner, begin + len(part), "left"))
        edges = np.clip(owner[lo:hi], begin, None) - begin
        some = np.flatnonzero(np.diff(np.append(edges, len(part))) > 0)
        counts[lo + some] += np.add.reduceat(bits, edges[some], axis=0, dtype=np.int32)
    return np.packbits(counts * 2 > shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _joined_words(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    joined = np.full(at[-1], 32, np.uint8)
    inside = folded != 0
    shift = np.zeros(len(folded) + 1, np.int64)
    moves = at[:-1] - starts
    shift[starts] = np.diff(moves, prepend=0)
    joined[(np.flatnonzero(inside) + np.cumsum(shift)[:-1][inside])] = folded[inside]
    joined[joined == NUL] = 0
    return joined


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (a signed long) of every whole text. Texts without words have 0."""
    schema = T.StructType([docs.schema[key], T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = _lower_case_table()
        for batch in batches:
            parts = [text_fingerprints(b.data, b.offsets, shingle, folds) for b in blocks(batch.column(1))]
            values = np.concatenate(parts).view(np.int64) if parts else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=schema.names)

    return docs.select(key, text).mapInArrow(compute, schema)


def band_scheme(rows: int, distance: int, group: int = 64) -> tuple[list[tuple[int, int]], int]:
    """Bands of the 64 bits (shift and width), and how many of them two close fingerprints share.

    Fingerprints that differ in ``distance`` bits agree on all but as many bands. More bands make longer
    shared keys: enough are taken for a key of random fingerprints to have about ``group`` of them.
    """
    for bands in range(distance + 2, 65):
        if rows / 2 ** (64 * (bands - distance) // bands) <= group:
            break
    edges = [64 * i // bands for i in range(bands + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])], bands - distance


def pivot_distances(prints: np.ndarray) -> np.ndarray:
    """Hamming distance of every fingerprint to each reference fingerprint."""
    pivots = np.random.default_rng(2027).integers(0, 1 << 64, PIVOTS, np.uint64)
    return np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)


def _near(prints: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which of the pairs are close. A pivot's distances to two close fingerprints differ by no more."""
    rest = np.arange(len(a))
    for pivot in range(table.shape[1]):
        column = table[:, pivot]
        rest = rest[np.abs(column[a[rest]] - column[b[rest]]) <= distance]
    return rest[np.bitwise_count(prints[a[rest]] ^ prints[b[rest]]) <= distance]


def _search(prints: np.ndarray, table: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect a large group: each fingerprint is compared only with those not yet reached."""
    left = np.arange(len(prints))
    reached: list[int] = []
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            left = left[1:]
        one = reached.pop()
        found = _near(prints, table, np.full(len(left), one), left, distance)
        yield from ((one, other) for other in left[found].tolist())
        reached += left[found].tolist()
        left = np.delete(left, found)


def group_links(keys: np.ndarray, prints: np.ndarray, table: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of close rows with equal keys that connect all such rows; ``keys`` are sorted."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    left, right = [], []
    end = np.repeat(edges[1:], sizes)
    rows = np.flatnonzero(np.repeat(sizes <= _SMALL_GROUP, sizes))
    for step in range(1, _SMALL_GROUP):
        rows = rows[rows + step < end[rows]]
        if not len(rows):
            break
        found = rows[_near(prints, table, rows, rows + step, distance)]
        left.append(found)
        right.append(found + step)
    for g in np.flatnonzero(sizes > _SMALL_GROUP).tolist():
        a, b = edges[g], edges[g + 1]
        pairs = np.array(list(_search(prints[a:b], table[a:b], distance)), np.int64).reshape(-1, 2) + a
        left.append(pairs[:, 0])
        right.append(pairs[:, 1])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``node`` rows whose ``fingerprint`` differs in few bits.

    ``prints`` has each fingerprint once. Every fingerprint is sent to one key for each choice of
    bands that a close one must share. Within a key, a table of distances to reference
    fingerprints discards pairs, and the bits of the rest are compared. No pair is missed. A key's rows
    are distinct fingerprints of 24 bytes, so even a third of them all fits in a task.
    """
    bands, shared = band_scheme(prints.count(), distance)
    keys = []
    for number, chosen in enumerate(itertools.combinations(bands, shared)):
        parts = [F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << width) - 1)) for at, width in chosen]
        keys.append(F.xxhash64(F.lit(number), *parts))
    schema = "a long, b long"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            values = rows[1].view(np.uint64)
            a, b = group_links(rows[0], values, pivot_distances(values), distance)
            return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], names=["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            done = int(np.searchsorted(held[0], held[0][-1])) if held.shape[1] else 0
            if done:
                yield links(np.ascontiguousarray(held[:, :done]))
                held = held[:, done:]
        if held.shape[1]:
            yield links(np.ascontiguousarray(held))

    spread = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "node")
    return spread.repartition("key").sortWithinPartitions("key").mapInArrow(link, schema).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Component of every document among texts whose SimHashes differ in at most ``distance`` bits.

    Returns ``key``, ``fingerprint`` (signed long) and ``component_id``, the smallest key reachable over
    such links. Words are lower-cased and split at ASCII white space; shorter texts are one shingle, and
    null, empty and blank texts have the fingerprint 0 and are linked like any other.
    """
    prints = stored(fingerprints(docs, shingle, key, text), "simhash-prints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "simhash-nodes")
    roots = connected_components(close_links(nodes.where("node IS NOT NULL"), distance), "a", "b")
    placed = nodes.withColumnRenamed("node", "_least").join(roots, F.col("_least") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "_least").alias("component_id")
    )
    return prints.join(placed, "fingerprint", "left").select(key, "fingerprint", "component_id")
