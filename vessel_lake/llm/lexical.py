"""Ranked full-text search over an index whose strata are documents of about the same length.

Documents with an equal length normaliser ``m`` form a stratum. Within it a term's weight in a document depends on its
frequency alone, so it is computed once for each frequency and not for each document, and the greatest frequency of each
term bounds the score that any document of the stratum can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import runs, spans
from .tables import broadcast_if_small, first_rows, stored
from .texts import blocks, letters_table, range_hashes, word_bounds

BLOCK_TERMS = 1 << 18
ITEMS_AT_ONCE = 512
_ENTRIES_AT_ONCE = 1 << 20
_HELD = 1 << 16


class Index(NamedTuple):
    """Blocks of posting lists in the shared folder, and the numbers of documents and terms behind them."""

    lists: DataFrame
    documents: int
    terms: int


def _terms(column: pa.Array, folds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of whole texts: the first text's number, the terms of each text, and all terms as 64-bit hashes."""
    for block in blocks(column):
        folded = folds[block.data]
        starts, ends, bounds = word_bounds(folded, block.offsets)
        yield block.first, np.diff(bounds), range_hashes(folded, starts, ends).view(np.int64)


def _lengths(rows: DataFrame) -> DataFrame:
    """How many documents have each number of terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = letters_table()
        for batch in batches:
            for _, sizes, _ in _terms(batch.column(1), folds):
                size, documents = np.unique(sizes[sizes > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(size), pa.array(documents)], names=["size", "documents"])

    return rows.mapInArrow(count, "size long, documents long").groupBy("size").agg(F.sum("documents").alias("documents"))


def _frequencies(rows: DataFrame) -> DataFrame:
    """Distinct terms of every document with their frequencies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = letters_table()
        for batch in batches:
            for first, sizes, terms in _terms(batch.column(1), folds):
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((terms, owner))
                owner, terms = owner[order], terms[order]
                new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])])) if len(terms) else order
                often = np.diff(np.append(new, len(terms))).astype(np.int32)
                edges = pa.array(np.searchsorted(owner[new], np.arange(len(sizes) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(values)) for values in (terms[new], often)]
                ids = batch.column(0).slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), *lists], names=["id", "size", "terms", "often"])

    return rows.mapInArrow(count, "id long, size long, terms array<long>, often array<int>").where("size > 0")


def _posting_lists(rows: DataFrame) -> DataFrame:
    """One row for each block of a stratum: its documents, and for each term and frequency the documents' numbers."""

    def lists(m: int, parts: list[list[pa.Array]]) -> list:
        ids, terms, often = (pa.concat_arrays(arrays) for arrays in zip(*parts))
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), terms.value_lengths().to_numpy())
        terms, often = terms.flatten().to_numpy(), often.flatten().to_numpy()
        order = np.lexsort((often, terms))
        terms, often = terms[order], often[order]
        first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (often[1:] != often[:-1])]))
        sizes = np.diff(np.append(first, len(terms))).astype(np.int32)
        return [m, ids.to_numpy(), terms[first], often[first], sizes, owner[order]]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([value]) for value in lists(key[0], held)], names=names)

        names = ["m", "ids", "terms", "often", "sizes", "owners"]
        key, held = None, []
        for batch in batches:
            m, part = (batch.column(i).to_numpy() for i in (0, 1))
            edges = np.union1d(runs(m), runs(part)).tolist() if len(m) else [0]
            for a, b in zip(edges, edges[1:]):
                if held and key != (m[a], part[a]):
                    yield block()
                    held = []
                key = (m[a], part[a])
                held.append([batch.column(i).slice(a, b - a) for i in (2, 3, 4)])
        if held:
            yield block()

    schema = "m long, ids array<long>, terms array<long>, often array<int>, sizes array<int>, owners array<int>"
    return rows.select("m", "part", "id", "terms", "often").repartition("m", "part").sortWithinPartitions("m", "part").mapInArrow(pack, schema)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Index:
    """Index every whole text of ``docs`` for ``search``.

    Terms are runs of letters and digits, A-Z in lower case; every character beyond ASCII counts as a letter. Terms are
    known by 64-bit hashes. A document of n terms is in the stratum m = 50 + 50 n / the mean length, rounded down. Strata with many
    terms are dealt out over several blocks. Documents without a term or an integer key are not in the index.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    lengths = stored(_lengths(rows), "lexical-lengths")
    documents, terms = (int(n or 0) for n in lengths.agg(F.sum("documents"), F.sum(F.col("documents") * F.col("size"))).first())
    m = F.lit(50) + F.expr(f"(50 * size * {documents}L) div {max(terms, 1)}L")
    by_stratum = lengths.select("size", m.alias("m"), (F.col("size") * F.col("documents")).alias("held"))
    parts = by_stratum.groupBy("m").agg(F.ceil(F.sum("held") / BLOCK_TERMS).alias("parts"))
    strata = broadcast_if_small(stored(by_stratum.join(parts, "m").select("size", "m", "parts"), "lexical-strata"))
    placed = _frequencies(rows).join(strata, "size").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    return Index(stored(_posting_lists(placed), "lexical-index"), documents, terms)


class _Queries(NamedTuple):
    """Items to search for: sorted distinct terms, the items that hold each of them, and the terms' weights."""

    items: pa.Array
    terms: np.ndarray
    first: np.ndarray
    holders: np.ndarray
    weights: np.ndarray


def _item_terms(items: DataFrame, item_key: str, text: str) -> DataFrame:
    kind = items.schema[item_key].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = letters_table()
        for batch in batches:
            for first, sizes, terms in _terms(batch.column(1), folds):
                owners = batch.column(0).take(pa.array(first + np.repeat(np.arange(len(sizes)), sizes)))
                yield pa.RecordBatch.from_arrays([owners, pa.array(terms)], names=["item", "term"])

    rows = items.select(F.col(item_key).alias("item"), F.col(text).alias("text")).where("item IS NOT NULL")
    return rows.mapInArrow(split, f"item {kind}, term long").distinct()


def _hits(batch: pa.RecordBatch, row: int, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """The posting lists of one block that belong to ``terms``: term number, frequency, size and start."""
    lists = [batch.column(i)[row].values.to_numpy() for i in (2, 3, 4)]
    at = np.minimum(np.searchsorted(terms, lists[0]), len(terms) - 1)
    found = np.flatnonzero(terms[at] == lists[0])
    starts = np.cumsum(lists[2], dtype=np.int64) - lists[2]
    return at[found], lists[1][found].astype(np.int64), lists[2][found].astype(np.int64), starts[found]


def _document_frequencies(lists: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                at, _, sizes, _ = _hits(batch, row, terms)
                np.add.at(total, at, sizes)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "documents"])

    found = np.zeros(len(terms), np.int64)
    for term, documents in lists.mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        found[term] = documents
    return found


class _Best:
    """The best documents of every item so far, and the score that a further one must reach."""

    def __init__(self, items: int, most: int):
        self.most, self.floor = most, np.ones(items, np.int64)
        self.held: list[np.ndarray] = [np.zeros((3, 0), np.int64)]

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the scores of all documents of a block for some items (one row each)."""
        floor = self.floor[items]
        if scores.shape[1] > self.most:
            floor = np.maximum(floor, np.partition(scores, -self.most, axis=1)[:, -self.most])
        item, document = np.nonzero(scores >= floor[:, None])
        self.held.append(np.stack([items[item], scores[item, document], ids[document]]))
        if sum(part.shape[1] for part in self.held) > _HELD + self.most * len(self.floor):
            self.settle()

    def settle(self) -> np.ndarray:
        item, score, document = np.concatenate(self.held, axis=1)
        order = np.lexsort((document, -score, item))
        bounds = runs(item[order])
        rank = np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds))
        last = order[rank == self.most - 1]
        self.floor[item[last]] = score[last]
        kept = order[rank < self.most]
        self.held = [np.stack([item[kept], score[kept], document[kept]])]
        return self.held[0]


def _visit(batch: pa.RecordBatch, queries: _Queries, best: _Best) -> None:
    """Score the blocks of a batch, those with the greatest bounds first; a block is read only for items it can serve."""
    ready = []
    for row in range(batch.num_rows):
        m = batch.column(0)[row].as_py()
        at, often, sizes, starts = _hits(batch, row, queries.terms)
        if len(at):
            frequency, place = np.unique(often, return_inverse=True)
            impacts = 1_000_000_000 * frequency // (1000 * frequency + 20 * m)
            values = queries.weights[at] * impacts[place]
            # Lists are sorted by term and frequency, so the last of each term has its greatest value.
            last = runs(at)[1:] - 1
            held = np.diff(queries.first)[at[last]]
            bound = np.zeros(len(queries.items), np.int64)
            np.add.at(bound, queries.holders[spans(queries.first[at[last]], held)], np.repeat(values[last], held))
            ready.append((bound, row, at, values, sizes, starts))
    for bound, row, at, values, sizes, starts in sorted(ready, key=lambda block: -block[0].max()):
        ids, owners = batch.column(1)[row].values.to_numpy(), batch.column(5)[row].values.to_numpy()
        held = np.diff(queries.first)[at]
        item, source = queries.holders[spans(queries.first[at], held)], np.repeat(np.arange(len(at)), held)
        live = bound[item] >= best.floor[item]
        item, source = item[live], source[live]
        order = np.argsort(item, kind="stable")
        item, source = item[order], source[order]
        bounds = runs(item)
        work = np.cumsum(np.maximum(np.add.reduceat(sizes[source], bounds[:-1]), len(ids))) if len(item) else np.zeros(0, np.int64)
        for group in np.split(np.arange(len(work)), np.flatnonzero(np.diff(work // _ENTRIES_AT_ONCE)) + 1):
            if len(group):
                part = slice(bounds[group[0]], bounds[group[-1] + 1])
                lists, number = source[part], np.repeat(np.arange(len(group)), np.diff(bounds)[group])
                cells = np.repeat(number * len(ids), sizes[lists]) + owners[spans(starts[lists], sizes[lists])]
                scores = np.zeros(len(group) * len(ids), np.int64)
                np.add.at(scores, cells, np.repeat(values[lists], sizes[lists]))
                best.add(item[bounds[group]], scores.reshape(len(group), -1), ids)


def search(index: Index, items: DataFrame, most: int = 50, item_key: str = "item_id", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The ``most`` highest-scoring documents of every item; equal scores by ascending key.

    A term that df of N documents hold weighs w = floor(1000 ln((2 N + 2) / (2 df + 1))). A document in which it occurs tf times gets
    w * (10**9 tf div (1000 tf + 20 m)) for it, once for each distinct term of the item. Documents without any of the terms are not returned.
    Returns ``item_key``, ``rank`` (from 1), ``key`` and ``score``. Items with the same key count as one; those without a key or a term
    find nothing. The index is read twice for every 512 items, which stay in memory together.
    """
    terms = stored(_item_terms(items, item_key, text), "lexical-items")
    parts = max(1, math.ceil(terms.select("item").distinct().count() / ITEMS_AT_ONCE))
    kind, found = terms.schema["item"].dataType.simpleString(), None
    for part in range(parts):
        chosen = terms.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).orderBy("term", "item").toArrow()
        keys = chosen["item"].combine_chunks().dictionary_encode()
        held = chosen["term"].to_numpy()
        first = runs(held)
        distinct = held[first[:-1]]
        documents = _document_frequencies(index.lists, distinct) if len(distinct) else distinct
        weights = [math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1))) for df in documents.tolist()]
        queries = _Queries(keys.dictionary, distinct, first, keys.indices.to_numpy().astype(np.int64), np.array(weights, np.int64))

        def rank(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            best = _Best(len(queries.items), most)
            for batch in batches:
                if len(queries.terms):
                    _visit(batch, queries, best)
            item, score, document = best.settle()
            columns = [queries.items.take(pa.array(item)), pa.array(document), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "document", "score"])

        ranked = index.lists.mapInArrow(rank, f"item {kind}, document long, score long")
        found = ranked if found is None else found.unionByName(ranked)
    top = first_rows(found, "item", [F.desc("score"), "document"], most)
    return top.select(F.col("item").alias(item_key), "rank", F.col("document").alias(key), "score")
