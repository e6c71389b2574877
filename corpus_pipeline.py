"""Corpus preparation: from collected documents to a clean training mix.

Each stage works on all documents that the one before it kept, and is written as Parquet before
the next one reads it, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vessel_lake.llm import exact, languages, leaks, mixing, simhash
from vessel_lake.llm.jobs import HASH_DISTANCE, SHINGLE_WORDS, SOURCE_WEIGHTS
from vessel_lake.llm.tables import stored, without


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language could be told; those without a letter go too."""
    found = languages.identify(docs, languages.learn_dictionaries(docs))
    return found.where(~F.col("rejected")).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return without(docs, exact.exact_duplicates(docs).where(~F.col("kept")), "doc_id")


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, HASH_DISTANCE)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")), "doc_id")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that their sources follow the target weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs, SOURCE_WEIGHTS))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark leaks", without_benchmarks),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the training mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
