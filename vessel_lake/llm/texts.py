"""Whole texts of an Arrow column as byte arrays: word bounds and word hashes for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
NUL = 255
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_SPACES = [9, 10, 11, 12, 13, 32]


class Block(NamedTuple):
    """Some consecutive texts of a batch: rows ``first`` to ``last``, their UTF-8 bytes and bounds."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``max_bytes``; nulls are empty texts.

    A text longer than ``max_bytes`` is a block of its own, so working memory follows the
    longest text and not the batch.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, bounds, values = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def whitespace_table() -> np.ndarray:
    """Marks ASCII white space as the only separators; every other byte belongs to a word as it is.

    Zero stands for a separator, so a NUL character becomes ``NUL``, a byte that no UTF-8 text holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = NUL
    table[_SPACES] = 0
    return table


def letters_table() -> np.ndarray:
    """Folds A-Z to lower case and separates at every ASCII character that is no letter or digit."""
    table = np.zeros(256, np.uint8)
    for low, high in ((48, 58), (97, 123), (128, 256)):
        table[low:high] = np.arange(low, high)
    table[65:91] = np.arange(97, 123)
    return table


def word_bounds(folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text.

    ``folded`` holds zero at separators. Words end at the end of their text.
    """
    inside = folded != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(folded))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, grown to the longest block seen."""
    if len(_powers.get("up", ())) < size:
        length = 1 << max(size, 1 << 16).bit_length()
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            table = np.full(length, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each range of ``items``; equal ranges hash alike wherever they stand."""
    up, down = _power_tables(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum((items.astype(np.uint64) + np.uint64(1)) * up[: len(items)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])
