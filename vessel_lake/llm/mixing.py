"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordering import with_row_number
from .tables import broadcast_if_small, stored
from .texts import blocks, whitespace_table, word_bounds

MAX_REPEATS = 3
_DRAWS = 4096


def with_word_counts(docs: DataFrame, text: str) -> DataFrame:
    """Every document as a struct ``doc``, beside the number of words in its whole text.

    Words are split at ASCII white space; a null text has none. The struct keeps any column name of
    the documents apart from computed ones.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    schema = T.StructType([*whole.schema.fields, T.StructField("size", T.LongType())])
    place = docs.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = whitespace_table()
        for batch in batches:
            texts = blocks(batch.column(0).field(place))
            sizes = [np.diff(word_bounds(folds[b.data], b.offsets)[2]) for b in texts]
            column = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=schema.names)

    return whole.mapInArrow(count, schema)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give to the mix.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources in order of their names,
    null last, take the ``weights`` in turn and share the sum of all sizes by them. A source gives at
    most ``max_repeats`` times its size; what is over goes to the others by weight until none is above.
    """
    named = sizes.withColumn("_last", F.col("source").isNull())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_at") % len(weights) + 1).cast("int"))
    ranked = with_row_number(named, ["_last", "source"], "_at").select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).cast("double").alias("most")
    )
    ranked = stored(ranked, "mix-sources")
    total, level, full = float(ranked.agg(F.sum("source_size")).first()[0] or 0), 0.0, None
    while True:
        capped = F.col("most") <= F.col("weight") * level
        row = ranked.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0.0)) / row[2]
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How often each document enters a mix whose sources follow ``weights``.

    A source's rate is its target over its size. Each document is taken floor(rate) times, plus once
    more if a draw from a hash of its key is below the source's bound. The bound lies near the fraction of the rate, where
    the extra copies have the number of words that the target still lacks; so a source misses its target by about
    a document or a few thousandths at most. Reruns agree, and no document is taken more than ``max_repeats`` times. Returns
    each document as a struct ``doc`` with ``size`` (words), ``source_size``, ``target`` and ``copies``. A document without
    words has size 0, and a source without words the rate 0.
    """
    draw = F.pmod(F.xxhash64(F.col("doc")[key], F.lit(seed)), F.lit(_DRAWS))
    sized = with_word_counts(docs.select(key, text, source), text).select(F.col("doc")[source].alias("source"), draw.alias("draw"), "size")
    draws = stored(sized.groupBy("source", "draw").agg(F.sum("size").alias("words")), "mix-sizes")
    sizes = draws.groupBy("source").agg(F.sum("words").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, max_repeats).withColumn("times", F.floor(rate))
    bounds = draws.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source")))
    lacking = F.col("target") - F.col("times") * F.col("source_size")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("draw")) - F.col("words") / 2
    bounds = bounds.withColumn("fits", (lacking > 0) & (before <= lacking)).groupBy("source", "source_size", "target", "times").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("draw"))), F.lit(-1)).alias("bound")
    )
    targets = broadcast_if_small(stored(bounds, "mix-targets"), 100_000)
    joined = with_word_counts(docs, text).join(targets, F.col("doc")[source].eqNullSafe(F.col("source")), "left")
    copies = F.least(F.col("times") + (draw <= F.col("bound")).cast("long"), F.lit(max_repeats)).cast("long")
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as ``copies`` says."""
    taken = mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return taken.select("doc.*")
