"""Language identification by compression with one raw-content dictionary per language."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
SAMPLE_TEXTS, SAMPLE_CHARS = 300, 1000
LEVEL = 6
_MIN_BYTES = 64
_BYTES_OF_DOUBT = 3.0
_ONLY_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


class Guess(NamedTuple):
    language: str
    score: float
    rejected: bool


def letters_only(text: str) -> bytes:
    """Lower-cased text in UTF-8 with one blank for everything in ASCII that is no letter."""
    return b" ".join(text.lower().encode().translate(_ONLY_LETTERS).split())


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Dictionary content for each value of ``lang``, from a bounded sample of the labelled texts.

    The sample is the first ``SAMPLE_CHARS`` characters of ``SAMPLE_TEXTS`` texts per language, chosen by
    their hash: at most 300 kB a language, however large the table. Rows with a null are left out.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = rows.select(F.col(lang).alias("lang"), F.substring(text, 1, SAMPLE_CHARS).alias("text")).withColumn(
        "_order", F.xxhash64("text")
    )
    first = F.row_number().over(Window.partitionBy("lang").orderBy("_order", "text"))
    texts: dict[str, list[bytes]] = {}
    for row in rows.withColumn("_at", first).where(F.col("_at") <= SAMPLE_TEXTS).orderBy("lang", "_at").collect():
        texts.setdefault(row["lang"], []).append(letters_only(row["text"]))
    return {language: b" ".join([b"", *dict.fromkeys(parts), b""]) for language, parts in texts.items()}


class Classifier:
    """Compresses a text with each language's dictionary; the smallest result names the language."""

    def __init__(self, dictionaries: dict[str, bytes], margin: int = 1):
        import zstandard

        self._margin = margin
        self._compressors = []
        for language, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self._compressors.append((language, zstandard.ZstdCompressor(level=LEVEL, dict_data=data, **options)))

    def guess(self, text: str | None) -> Guess:
        if not text or not self._compressors:
            return Guess(UNDETERMINED, 0.0, True)
        letters = letters_only(text)
        if not letters or not (letters.isascii() or any(map(str.isalpha, text))):
            return Guess(UNDETERMINED, 0.0, True)
        data = b" " + letters + b" "
        if len(data) < _MIN_BYTES:  # too short to be compressed at all
            data *= _MIN_BYTES // len(data) + 1
        sizes = sorted((len(compressor.compress(data)), language) for language, compressor in self._compressors)
        best, language = sizes[0]
        score = 1 / sum(math.exp((best - size) / _BYTES_OF_DOUBT) for size, _ in sizes)
        return Guess(language, score, len(sizes) > 1 and sizes[1][0] - best < self._margin)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: int = 1) -> DataFrame:
    """Language of every whole text: each document as a struct ``doc``, with ``language``, ``score``, ``rejected``.

    Upper case, digits and punctuation don't count. ``score`` runs from 0 to 1. A text is rejected if the
    best language saves less than ``margin`` bytes over the next. Texts that are null or hold no letter
    are rejected as "und", as is every text if nothing was learned. One narrow pass: no shuffle.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    added = T._parse_datatype_string("language string, score double, rejected boolean")
    schema = T.StructType([*whole.schema.fields, *added.fields])
    place = docs.columns.index(text)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries, margin)
        for batch in batches:
            guesses = [classifier.guess(value.as_py()) for value in batch.column(0).field(place)]
            columns = [pa.array([g[i] for g in guesses], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    return whole.mapInArrow(classify, schema)
