"""Toxic passages: maximal scoring segments over word log-odds, calibrated as extreme values."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import stored
from .texts import blocks, letters_table, range_hashes, word_bounds

SAMPLE_DOCUMENTS = 20_000
MODEL_WORDS = 50_000
PRIOR_DOCUMENTS = 20.0
STEM_BYTES = 7
# Log-odds that every word costs, so that a passage ends where nothing toxic follows.
DRIFT = 0.05
_WORDS_PER_DOCUMENT = 300
# Standard errors by which a word's use must differ: chance gives less than one such word in a million.
_SURPRISE = 5.0


class Passage(NamedTuple):
    """Words ``start`` to ``end`` of a text and the sum of their scores."""

    start: int
    end: int
    score: float


class Model(NamedTuple):
    """Word hashes in order with their scores, extreme-value parameters, and the final calibration."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    slope: float
    intercept: float
    drift: float = DRIFT


def maximal_segments(scores: np.ndarray) -> list[Passage]:
    """All maximal scoring segments of a sequence in one linear scan.

    Each is a stretch whose score no extension or part of it beats, and they don't overlap. Only
    positive scores can start or end one; what lies between enters by its sum.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum at end, earlier lower one
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, float(sums[at]), float(sums[at + 1])
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                found.append((start, end, low, high, lower))
                break
            start, low = found[lower][0], found[lower][2]
            del found[lower:]
    return [Passage(start, end, high - low) for start, end, low, high, _ in found]


def text_words(data: np.ndarray, offsets: np.ndarray, folds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word and of its stem, and the number of words before each text.

    Words are lower-cased and without punctuation. The stem is a word's first bytes, so that an insult is
    known in forms that were never labelled; a short word is its own stem.
    """
    folded = folds[data]
    starts, ends, bounds = word_bounds(folded, offsets)
    return range_hashes(folded, starts, ends), range_hashes(folded, starts, np.minimum(ends, starts + STEM_BYTES)), bounds


def _known_scores(words: np.ndarray, model: Model) -> np.ndarray:
    at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
    return np.where(model.words[at] == words, model.scores[at], 0.0)


def word_scores(words: np.ndarray, stems: np.ndarray, model: Model) -> np.ndarray:
    """Score of each word: its own or its stem's, whichever says more, less the drift."""
    if not len(model.words):
        return np.full(len(words), -model.drift)
    own, stem = _known_scores(words, model), _known_scores(stems, model)
    return np.where(np.abs(own) >= np.abs(stem), own, stem) - model.drift


def evidence(segments: list[Passage], words: int, decay: float) -> tuple[float, list[Passage]]:
    """How far the segments of a text exceed what chance gives in a text of its length, and those that do.

    The best segment of a random text of n words follows an extreme-value law around log(n) / decay.
    Scores beyond that add up over all segments; a text without one has what its best segment lacks.
    """
    chance = math.log(words + 1)
    significant = [s for s in segments if decay * s.score > chance]
    if significant:
        return sum(decay * s.score - chance for s in significant), significant
    return max((decay * s.score for s in segments), default=0.0) - chance, []


def _evidences(batch_texts: pa.Array, model: Model, folds: np.ndarray) -> list[tuple[float, list[Passage]]]:
    out = []
    for block in blocks(batch_texts):
        words, stems, bounds = text_words(block.data, block.offsets, folds)
        scores = word_scores(words, stems, model)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            out.append(evidence(maximal_segments(scores[a:b]), b - a, model.decay))
    return out


def _document_counts(docs: DataFrame, classes: DataFrame | None, only: np.ndarray | None) -> DataFrame:
    """Number of documents with each word: ``word``, ``toxic`` and ``clean`` (all in ``clean`` without classes)."""
    rows = docs if classes is None else docs.join(F.broadcast(classes), "key")
    rows = rows.select("text", (F.lit(0) if classes is None else F.col("class")).alias("class"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = letters_table()
        for batch in batches:
            kinds = batch.column(1).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(0)):
                words, stems, bounds = text_words(block.data, block.offsets, folds)
                owner = np.tile(np.repeat(np.arange(block.first, block.last), np.diff(bounds)), 2)
                words = np.concatenate([words, stems])
                if only is not None:
                    known = only[np.minimum(np.searchsorted(only, words), len(only) - 1)] == words
                    words, owner = words[known], owner[known]
                order = np.lexsort((owner, words))
                words, owner = words[order], owner[order]
                once = np.ones(len(words), bool)
                once[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
                distinct, at = np.unique(words[once], return_inverse=True)
                toxic = np.bincount(at, kinds[owner[once]], len(distinct)).astype(np.int64)
                clean = np.bincount(at, minlength=len(distinct)) - toxic
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), pa.array(toxic), pa.array(clean)], names=["word", "toxic", "clean"]
                )

    counted = rows.mapInArrow(count, "word long, toxic long, clean long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _decay(scores: np.ndarray, share: np.ndarray, drift: float) -> float:
    """The positive root of the equation that sets how fast chance scores thin out."""
    def excess(rate: float) -> float:
        rest = max(0.0, 1 - share.sum()) * math.exp(-drift * rate)
        return float((share * np.exp(np.minimum(rate * (scores - drift), 700))).sum()) + rest - 1

    low, high = 0.0, 1e-3
    while excess(high) < 0 and high < 100:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression, by Newton steps."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-3 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        weights = weights + np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn word scores and their calibration.

    Classes come from at most ``SAMPLE_DOCUMENTS`` labelled documents, chosen by the hash of their key; a document
    with both labels is toxic. The prior
    of each word is its share of all documents, so a word must be more frequent in toxic texts than
    its use in the corpus explains. The model keeps the ``MODEL_WORDS`` words whose log-odds stand out most.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    chosen = usable.groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("class"))
    classes = stored(chosen.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_DOCUMENTS), "toxic-sample")
    sizes = {r["class"]: r["count"] for r in classes.groupBy("class").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    empty = Model(np.zeros(0, np.uint64), np.zeros(0), 1.0, 0.0, math.log((toxic + 0.5) / (clean + 0.5)))
    if not toxic or not clean:
        return empty
    log_odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    leading = _document_counts(rows, classes, None).orderBy(F.abs(log_odds / spread).desc(), "word").limit(MODEL_WORDS)
    known = np.array([tuple(r) for r in leading.collect()], np.int64).reshape(-1, 3)
    known = known[np.argsort(known[:, 0].astype(np.uint64))]
    words = known[:, 0].astype(np.uint64)
    if not len(words):
        return empty
    everywhere = {r["word"]: r["clean"] for r in _document_counts(rows, None, words).collect()}
    share = np.array([everywhere.get(w, 0) for w in known[:, 0].tolist()]) / max(1, rows.count())
    in_toxic, in_clean = known[:, 1] + PRIOR_DOCUMENTS * share + 1e-2, known[:, 2] + PRIOR_DOCUMENTS * share + 1e-2
    odds = np.log(in_toxic / (toxic + PRIOR_DOCUMENTS)) - np.log(in_clean / (clean + PRIOR_DOCUMENTS))
    seen = known[:, 1:] + 0.0
    expected = seen.sum(axis=1, keepdims=True) * np.array([toxic, clean]) / (toxic + clean)
    ratio = 2 * (seen * np.log(np.maximum(seen, 1e-9) / expected)).sum(axis=1)
    scores, kept = odds, ratio > _SURPRISE**2
    words, scores, share = words[kept], scores[kept], share[kept]
    share = share / _WORDS_PER_DOCUMENT
    # Chance segments only thin out if the average word costs more than it gains.
    drift = max(DRIFT, 2 * float((share * scores).sum()))
    model = Model(words, scores, _decay(scores, share, drift), 1.0, 0.0, drift)
    pairs = _scored(rows.join(F.broadcast(classes), "key"), model, ["class"]).select("class", "evidence").collect()
    x, y = np.array([p["evidence"] for p in pairs]), np.array([p["class"] for p in pairs], float)
    slope, intercept = _logistic(x, y)
    return model._replace(slope=slope, intercept=intercept)


def _scored(rows: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    added = T.StructType.fromDDL("evidence double, passages array<struct<start: int, end: int, score: double>>")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    schema = T.StructType([*(rows.schema[name] for name in keep), *added.fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = letters_table()
        for batch in batches:
            found = _evidences(batch.column(len(keep)), model, folds)
            passages = [[p._asdict() for p in f[1]] for f in found]
            columns = [pa.array([f[0] for f in found], pa.float64()), pa.array(passages, spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], names=schema.names)

    return rows.select(*keep, "text").mapInArrow(score, schema)


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that each whole text is toxic, from all its passages: ``key``, ``score``, ``passages``.

    ``passages`` lists the segments that score more than chance gives in a text of that length: words ``start`` up to
    but not including ``end``, counted from 0 over runs of letters and digits, and their ``score``.
    Texts that are null or have no words get the score of a text without evidence.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    scored = _scored(rows, model, ["key"])
    chance = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("evidence") + F.lit(model.intercept))))
    return scored.select(F.col("key").alias(key), chance.alias("score"), "passages")
