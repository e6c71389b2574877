"""Token counts of whole texts by a byte-level BPE tokenizer compiled to a finite-state transducer.

The transducer reads bytes. Each transition carries how much the number of tokens of the text
read so far changes, so the tokens of a piece are the sum along its path. This works because the
encoding of a text's prefix always ends in one definite token, and which token follows depends
only on the last few bytes and on the tokens that ended there. That context is a state. States
are built when a text first needs them and kept while there is room. When the room is used up, even
in the middle of a text, only the states that its pieces are in at that moment stay.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import blocks

MAX_STATES = 300_000
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Endings that the tokenizer's split pattern keeps whole after an apostrophe.
_SHORT_ENDINGS, _LONG_ENDINGS = "stmd", ("re", "ve", "ll")
_BIAS = 64
_START = 1 << 40 | _BIAS
_STATE_BITS, _SLOT_BITS, _SCATTER, _MASK_64 = 20, 21, 0x9E3779B97F4A7C15, (1 << 64) - 1


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    import regex

    table = np.zeros(0x110000, np.uint8)
    points = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, points):
            table[found.start() : found.end()] = kind
    return table


def piece_starts(points: np.ndarray, kinds: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Mark the characters where the tokenizer's split pattern begins a new piece.

    ``edges`` marks the first character of every segment; no piece crosses it. The pattern takes
    runs of letters, of numbers or of other signs, each with one blank before it, apostrophe
    endings, and white space without the last character before a word.
    """
    n = len(points)
    last = np.ones(n, bool)
    last[:-1] = edges[1:]
    changed = edges.copy()
    changed[1:] |= kinds[1:] != kinds[:-1]
    space, blank = kinds == _SPACE, points == 32
    starts = changed.copy()
    before_word = np.zeros(n, bool)
    before_word[:-1] = space[:-1] & ~space[1:] & ~last[:-1]
    starts |= before_word
    starts[1:] &= ~(before_word[:-1] & blank[:-1])
    quotes = np.flatnonzero((points == 39) & starts)
    if len(quotes):
        padded = np.zeros(n + 3, np.uint32)
        padded[:n] = points
        wall = np.ones(n + 3, bool)
        wall[:n] = edges
        after, next_ = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(after, [ord(c) for c in _SHORT_ENDINGS]) & ~wall[quotes + 1]
        long = np.zeros(len(quotes), bool)
        for a, b in _LONG_ENDINGS:
            long |= (after == ord(a)) & (next_ == ord(b))
        long &= ~wall[quotes + 1] & ~wall[quotes + 2]
        starts[quotes[short | long] + 1] = False
        for found, length in ((short, 2), (long, 3)):
            resume = quotes[found] + length
            starts[resume[resume < n]] = True
    return starts


class Transducer:
    """Deterministic transducer over bytes whose transitions emit changes of the token count."""

    def __init__(self, tokenizer_json: str, max_states: int = MAX_STATES):
        from tokenizers import Tokenizer

        if not 3 <= max_states <= 1 << _STATE_BITS:
            raise ValueError(f"max_states must be from 3 to {1 << _STATE_BITS}")
        spec = json.loads(tokenizer_json)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            raise ValueError("only byte-level BPE tokenizers with the standard split pattern are supported")
        if spec["normalizer"] or splitter.get("add_prefix_space") or model.get("ignore_merges"):
            raise ValueError("normalizers, prefix spaces and ignored merges are not supported")
        self.specials = [t["content"].encode() for t in spec["added_tokens"] or []]
        self._model = Tokenizer.from_str(tokenizer_json).model
        self._letters = byte_letters()
        numbers = {c: b for b, c in enumerate(self._letters)}
        self._vocab = {bytes(numbers[c] for c in word): i for word, i in model["vocab"].items()}
        self._words = {i: word for word, i in self._vocab.items()}
        self._prefixes = {word[:n] for word in self._vocab for n in range(len(word))}
        self._pairs: dict[int, bool] = {}
        self._kinds = character_classes()
        self._max_states = max_states
        self._clear()

    def _clear(self) -> None:
        self._contexts: list[tuple[bytes, tuple[int, ...]]] = [(b"", (_START,))]
        self._numbers = {self._contexts[0]: 0}
        self._slots = np.full(1 << _SLOT_BITS, -1, np.int64)
        self._filled = 0

    def _has_room(self, new: int) -> bool:
        """Whether ``new`` more transitions, each to a new state, fit in the tables."""
        return len(self._contexts) + new <= self._max_states and self._filled + new <= len(self._slots) // 2

    def _keep_only(self, states: np.ndarray) -> np.ndarray:
        """Empty the tables but for the contexts of ``states``, and return their new numbers."""
        live, at = np.unique(states, return_inverse=True)
        contexts = [self._contexts[state] for state in live.tolist()]
        self._clear()
        for context in contexts:
            if self._numbers.setdefault(context, len(self._contexts)) == len(self._contexts):
                self._contexts.append(context)
        return np.array([self._numbers[context] for context in contexts], np.int64)[at]

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side in an encoding."""
        known = self._pairs.get(left << 32 | right)
        if known is None:
            text = "".join(self._letters[b] for b in self._words[left] + self._words[right])
            known = [t.id for t in self._model.tokenize(text)] == [left, right]
            if len(self._pairs) >= 500_000:
                self._pairs.clear()
            self._pairs[left << 32 | right] = known
        return known

    def _step(self, state: int, byte: int) -> tuple[tuple[bytes, tuple[int, ...]], int]:
        """The context after one more byte, and the change of the token count.

        A context holds the last bytes that may begin a token still under way and, for each place
        where such a token may start, the token that ended there and the count up to it.
        """
        tail, ends = self._contexts[state]
        tail += bytes([byte])
        for length in range(len(tail), 0, -1):
            token = self._vocab.get(tail[-length:])
            if token is not None:
                before = ends[length - 1] >> 8
                if before == _START >> 8 or self._adjacent(before, token):
                    break
        else:
            raise ValueError(f"no token ends at {tail!r}")
        change = (ends[length - 1] & 255) - _BIAS + 1
        under_way = [tail[len(tail) - n :] in self._prefixes for n in range(len(tail) + 1)]
        keep = max(n for n, yes in enumerate(under_way) if yes)
        older = (end - change if yes else -1 for end, yes in zip(ends[:keep], under_way[1:]))
        return (tail[len(tail) - keep :], (token << 8 | _BIAS, *older)), change

    def _extend(self, state: int, byte: int) -> None:
        """Add the transition for one more byte after a state."""
        context, change = self._step(state, byte)
        number = self._numbers.setdefault(context, len(self._contexts))
        if number == len(self._contexts):
            self._contexts.append(context)
        key = state << 8 | byte
        slot = (key * _SCATTER & _MASK_64) >> (64 - _SLOT_BITS)
        while self._slots[slot] >= 0:
            slot = (slot + 1) % len(self._slots)
        self._slots[slot] = key << 28 | number << 8 | (change + _BIAS)
        self._filled += 1

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Packed next state and count change for packed states and bytes; -1 where not built yet."""
        slots = ((keys.astype(np.uint64) * np.uint64(_SCATTER)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        found = self._slots[slots]
        astray = np.flatnonzero((found >> 28 != keys) & (found >= 0))
        while len(astray):
            slots[astray] = (slots[astray] + 1) % len(self._slots)
            found[astray] = again = self._slots[slots[astray]]
            astray = astray[(again >> 28 != keys[astray]) & (again >= 0)]
        return np.where(found < 0, -1, found & 0xFFFFFFF)

    def piece_tokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece of ``data``.

        Pieces advance one byte at a time together, in groups so small that their states and the next
        ones always fit in the tables.
        """
        counts = np.zeros(len(starts), np.int64)
        order = np.argsort(starts - ends, kind="stable")
        size = min(self._max_states - 1, len(self._slots) // 2) // 2
        for first in range(0, len(order), size):
            group = order[first : first + size]
            counts[group] = self._group_tokens(data, starts[group], (ends - starts)[group])
        return counts

    def _group_tokens(self, data: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Number of tokens of the pieces that begin at ``at``; their lengths ``left`` descend."""
        state, total = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        alive, step = len(at), 0
        while alive:
            keys = state[:alive] << 8 | data[at[:alive] + step]
            got = self._transitions(keys)
            if len(new := np.flatnonzero(got < 0)):
                missing = np.unique(keys[new]).tolist()
                if not self._has_room(len(missing)):
                    state[:alive] = self._keep_only(state[:alive])
                    continue
                for key in missing:
                    self._extend(key >> 8, key & 255)
                got[new] = self._transitions(keys[new])
            state[:alive] = got >> 8
            total[:alive] += (got & 255) - _BIAS
            step += 1
            alive = int(np.searchsorted(-left, -step, "left"))
        return total

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the texts cut around special tokens, and which of the segments are such tokens."""
        raw, found = data.tobytes(), []
        for special in self.specials:
            at = raw.find(special)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right"))
                inside = at + len(special) <= offsets[text]
                if inside:
                    found.append((at, at + len(special)))
                at = raw.find(special, at + (len(special) if inside else 1))
        marks = np.array(found, np.int64).reshape(-1, 2)
        bounds = np.unique(np.concatenate([offsets, marks.ravel()]))
        return bounds, np.isin(bounds[:-1], marks[:, 0])

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text in ``data``, cut at ``offsets``."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        bounds, special = self._segments(data, offsets)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        edges = np.zeros(len(points), bool)
        edges[np.searchsorted(at, bounds[:-1])] = True
        starts = at[piece_starts(points, self._kinds[points], edges)]
        ends = np.append(starts[1:], len(data))
        in_special = special[np.searchsorted(bounds, starts, "right") - 1]
        tokens = np.zeros(len(starts), np.int64)
        tokens[~in_special] = self.piece_tokens(data, starts[~in_special], ends[~in_special])
        tokens[in_special] = np.isin(starts[in_special], bounds)
        # The state map of a piece does not depend on what came before it, so maps compose by adding.
        scan = np.concatenate([[0], np.cumsum(tokens)])
        return np.diff(scan[np.searchsorted(starts, offsets)])


_compiled: dict[str, Transducer] = {}


def _transducer(tokenizer_json: str) -> Transducer:
    """The worker's transducer, kept between tasks so that its states are built once."""
    if tokenizer_json not in _compiled:
        _compiled.clear()
        _compiled[tokenizer_json] = Transducer(tokenizer_json)
    return _compiled[tokenizer_json]


def count_tokens(docs: DataFrame, tokenizer_json: str, keep: list[str], text: str = "text") -> DataFrame:
    """Token count of every whole text, beside the columns named in ``keep``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Adds ``n_bytes`` (UTF-8
    length) and ``n_tokens``, with no begin or end tokens; a special token's string inside a text
    counts as that one token. A null text counts as empty and has no tokens. One narrow pass: no shuffle.
    """
    fields = [docs.schema[name] for name in keep]
    schema = T.StructType([*fields, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(tokenizer_json)
        for batch in batches:
            texts = batch.column(len(keep))
            parts = [(np.diff(b.offsets), transducer.count(b.data, b.offsets)) for b in blocks(texts)]
            sizes, tokens = (np.concatenate(x) for x in zip(*parts)) if parts else ([], [])
            columns = [*batch.columns[: len(keep)], pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(count, schema)
