"""Benchmark items inside documents, also with edits: exact pieces, word counts, exact edit distance.

An item that may have e edits is cut into e + 1 pieces. An edit changes one piece at most, so every
occurrence holds one piece unchanged, and looking up all pieces at every word of a text misses none.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .texts import blocks, letters_table, mix, range_hashes, word_bounds

SIMILARITY = 0.8
ITEM_BYTES = 32_000_000
_FILTER_BITS = 22
_SLICE = 1 << 14


class Leak(NamedTuple):
    """An item found at words ``start`` to ``end`` of text number ``text``, ``edits`` words away."""

    text: int
    item: int
    edits: int
    start: int
    end: int


def allowed_edits(words: int) -> int:
    """How many words of an item may differ."""
    return math.floor(words * (1 - SIMILARITY) + 1e-9)


def nearest_part(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Smallest edit distance in words between an item and any part of a text, and where that part ends.

    The columns of the distance table are held as bits of two integers.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (~(level | up) & full), up & level
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, (distance, end))
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (~(level | rise) & full), rise & level
    return best


class ItemIndex:
    """The pieces of all benchmark items, and the words of each."""

    def __init__(self, texts: list[str]):
        folds = letters_table()
        self.items: list[list[int]] = []
        pieces, members = [np.zeros((3, 0), np.uint64)], [np.zeros(0, np.uint64)]
        self.lengths: set[int] = set()
        for number, text in enumerate(texts):
            data = folds[np.frombuffer(text.encode(), np.uint8)]
            starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
            words = range_hashes(data, starts, ends)
            self.items.append(words.tolist())
            if len(words):
                count = allowed_edits(len(words)) + 1
                cuts = np.arange(count + 1) * len(words) // count
                self.lengths.update(np.diff(cuts).tolist())
                keys = range_hashes(words, cuts[:-1], cuts[1:])
                pieces.append(np.stack([keys, np.full(count, number, np.uint64), cuts[:-1].astype(np.uint64)]))
                members.append(self._member_keys(words, np.full(len(words), number, np.uint64)))
        table = np.concatenate(pieces, axis=1)
        table = table[:, np.argsort(table[0], kind="stable")]
        self.keys, self.numbers, self.offsets = table[0], table[1].astype(np.int64), table[2].astype(np.int64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        own = np.concatenate(members)
        self._member_shift = np.uint64(64 - max(_FILTER_BITS, len(own).bit_length() + 3))
        self.members = np.zeros(1 << (64 - int(self._member_shift)), bool)
        self.members[own >> self._member_shift] = True
        self.sizes = np.array([len(item) for item in self.items], np.int64)
        self.allowed = np.array([allowed_edits(len(item)) for item in self.items], np.int64)

    @staticmethod
    def _member_keys(words: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return mix(words ^ mix(numbers + np.uint64(1)))

    def _places(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct rows of a text, an item, and the words between which the item would be."""
        found = [np.zeros((4, 0), np.int64)]
        for length in self.lengths:
            starts = np.arange(max(0, len(words) - length + 1))
            keys = range_hashes(words, starts, starts + length)
            some = np.flatnonzero(self.filter[keys >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(self.keys, keys[some], "left"), np.searchsorted(self.keys, keys[some], "right")
            count = high - low
            entry = np.repeat(high - np.cumsum(count), count) + np.arange(count.sum())
            at, item = np.repeat(some, count), self.numbers[entry]
            text = np.searchsorted(bounds, at, "right") - 1
            begin = at - self.offsets[entry]
            first = np.maximum(begin - self.allowed[item], bounds[text])
            last = np.minimum(begin + self.sizes[item] + self.allowed[item], bounds[text + 1])
            found.append(np.stack([text, item, first, last]))
        places = np.concatenate(found, axis=1)
        likely = [self._enough_words(words, places[:, i : i + _SLICE]) for i in range(0, places.shape[1], _SLICE)]
        return np.unique(np.concatenate([found[0], *likely], axis=1), axis=1)

    def _enough_words(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The places that hold as many words of their item as an occurrence must."""
        _, item, first, last = places
        sizes = last - first
        edges = np.cumsum(sizes) - sizes
        at = np.repeat(first - edges, sizes) + np.arange(sizes.sum())
        keys = self._member_keys(words[at], np.repeat(item, sizes).astype(np.uint64))
        known = np.add.reduceat(self.members[keys >> self._member_shift], edges, dtype=np.int64)
        return places[:, known >= self.sizes[item] - self.allowed[item]]

    def search(self, data: np.ndarray, offsets: np.ndarray, folds: np.ndarray) -> list[Leak]:
        """The nearest occurrence of every item in each text that is close enough."""
        folded = folds[data]
        starts, ends, bounds = word_bounds(folded, offsets)
        words = range_hashes(folded, starts, ends)
        best: dict[tuple[int, int], Leak] = {}
        for text, number, low, high in self._places(words, bounds).T.tolist():
            known = best.get((text, number))
            if known is not None and known.edits == 0:
                continue
            item = self.items[number]
            edits, end = nearest_part(item, words[low:high].tolist())
            if edits <= self.allowed[number] and (known is None or edits < known.edits):
                length = nearest_part(item[::-1], words[low : low + end][::-1].tolist())[1]
                first = int(bounds[text])
                best[text, number] = Leak(text, number, edits, low + end - length - first, low + end - first)
        return list(best.values())


def _item_blocks(items: DataFrame, text: str) -> Iterator[list[str]]:
    """Distinct item texts in blocks of bounded size, so that any number of items can be searched for."""
    texts = stored(items.select(F.col(text).alias("text")).where("text IS NOT NULL").distinct(), "leak-items")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / ITEM_BYTES))
    for part in range(parts):
        yield [r["text"] for r in texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("text").collect()]


def find_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Every benchmark item that a document holds with at most a fifth of its words edited.

    Returns ``key``, ``item_key``, ``edits`` and the words ``start_word`` to ``end_word`` of the nearest occurrence.
    No such item is missed, whatever its length; one of fewer than five words must occur unchanged. Case and
    punctuation don't count. Items without words are in no text. Items with the same text are all reported.
    Texts are read whole, once per 32 MB of items, and are never shuffled.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = None
    for texts in _item_blocks(items, text):
        index = docs.sparkSession.sparkContext.broadcast(texts)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            folds, lookup = letters_table(), ItemIndex(index.value)
            for batch in batches:
                for block in blocks(batch.column(1)):
                    leaks = lookup.search(block.data, block.offsets, folds)
                    owners = batch.column(0).take(pa.array([block.first + leak.text for leak in leaks], pa.int64()))
                    columns = [pa.array([index.value[leak.item] for leak in leaks], pa.string())]
                    columns += [pa.array([leak[i] for leak in leaks], pa.int64()) for i in (2, 3, 4)]
                    yield pa.RecordBatch.from_arrays([owners, *columns], names=["key", "item", "edits", "start_word", "end_word"])

        schema = f"key {rows.schema['key'].dataType.simpleString()}, item string, edits long, start_word long, end_word long"
        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    named = items.select(F.col(item_key).alias("item_key"), F.col(text).alias("item"))
    return found.join(named, "item").select(
        F.col("key").alias(key), F.col("item_key").alias(item_key), "edits", "start_word", "end_word"
    )


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; the others go. Texts are neither joined nor shuffled."""
    place = docs.columns.index(text)
    for texts in _item_blocks(items, item_text):
        index = docs.sparkSession.sparkContext.broadcast(texts)

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            folds, lookup = letters_table(), ItemIndex(index.value)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for block in blocks(batch.column(place)):
                    keep[[block.first + leak.text for leak in lookup.search(block.data, block.offsets, folds)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
