"""Ready-to-run corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact, languages, leaks, lexical, mixing, neighbours, passages, simhash, tokens, toxicity, urls

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.7
SHINGLE_WORDS, HASH_DISTANCE = 4, 4
BEST_DOCUMENTS, NEAREST_VECTORS = 50, 10
URL_POLICY = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays for its text."""
    return exact.exact_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix whose sources weigh 5, 2 and 1 in turn."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    taken = F.col("copies") * F.col("size")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL and its aliases."""
    pages = _table(spark, tables_dir, "pages")
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, URL_POLICY)) + " AS rules(host, path, verdict)")
    return urls.judge_urls(pages, rules, urls.alias_links(pages))


def token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context window.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file; by default ``byte_bpe_50k.json`` in
    the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counted = tokens.count_tokens(_table(spark, tables_dir, "documents"), file.read(), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash and the group of near duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), SHINGLE_WORDS, HASH_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one in five is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.identify(docs.select("doc_id", "text"), languages.learn_dictionaries(docs.where(~held_out)))
    return found.select("doc.doc_id", "language", "score", "rejected").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; one in three is held out from learning."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("passages").alias("passages"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.shared_passages(_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see where its text or topic turns up."""
    index = lexical.build_index(_table(spark, tables_dir, "documents"))
    return lexical.search(index, _table(spark, tables_dir, "benchmark"), BEST_DOCUMENTS)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one, to judge how an embedding places its neighbours."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), NEAREST_VECTORS)
