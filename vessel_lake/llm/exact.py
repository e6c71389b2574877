"""Exact duplicates by an extendible-hash index kept in shared files."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import broadcast_if_small, stored

BUCKET_HASHES = 1_000_000
MAX_DEPTH = 16


def _slot(depth: int) -> Column:
    """The first ``depth`` bits of the hash."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def directory(heads: DataFrame, bucket_hashes: int = BUCKET_HASHES) -> tuple[DataFrame, int]:
    """Directory of an extendible-hash index over ``heads``: the bucket of every hash prefix.

    Starting from one bucket, a bucket that holds more than ``bucket_hashes`` hashes is split in
    two by the next bit of the hash, and the directory doubles whenever its deepest bucket splits.
    Returns ``slot``, ``depth`` and ``bucket`` for each prefix in use, and the directory's depth,
    which is at most 16 bits; so it has at most 65,536 rows.
    """
    total = heads.count()
    top = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, total) / bucket_hashes)) + 2)) if total > bucket_hashes else 0
    slots = heads.groupBy(_slot(top).alias("slot")).agg(F.count(F.lit(1)).alias("hashes"))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(top)))).withColumn(
        "prefix", F.expr(f"shiftright(slot, {top} - depth)")
    )
    sizes = levels.groupBy("depth", "prefix").agg(F.sum("hashes").alias("size"))
    fits = levels.join(sizes, ["depth", "prefix"]).where((F.col("size") <= bucket_hashes) | (F.col("depth") == top))
    leaves = fits.groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("leaf"))
    bucket = F.shiftleft("leaf.prefix", MAX_DEPTH) + F.col("leaf.depth")
    return leaves.select("slot", F.col("leaf.depth").alias("depth"), bucket.alias("bucket")), top


def _in_bucket(rows: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    """Look up the bucket that owns each row's hash in the directory."""
    return rows.withColumn("slot", _slot(depth)).join(F.broadcast(slots.select("slot", "bucket")), "slot").drop("slot")


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    hash_of: Callable[[Column], Column] = F.xxhash64,
    bucket_hashes: int = BUCKET_HASHES,
) -> DataFrame:
    """Groups of identical whole texts, one row for every document.

    The index holds one entry per hash, whatever the number of copies, in the shared folder; each
    task owns a range of buckets. Texts find their bucket through the directory. Where its index names a hash
    more than once, its texts are compared byte by byte, so different texts with the same hash stay apart as links
    of one chain. Copies of a text
    are counted before they are shuffled, so a huge group costs one row per task.

    Returns ``key``, ``keep_id`` (the largest key of the group, whose row stays), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty. Rows with a null key belong to their
    group and are kept only where no row of it has a key.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), hash_of(body).alias("hash"), F.sha2(body, 256).alias("text_sha256"))
    entries = stored(rows, "exact-entries")
    heads = entries.groupBy("hash").agg(F.count(F.lit(1)).alias("rows"))
    slots, depth = directory(heads, bucket_hashes)
    slots = stored(slots, "exact-directory")
    index = stored(_in_bucket(heads, slots, depth).repartitionByRange("bucket", "hash"), "exact-index")
    repeated = broadcast_if_small(index.where("rows > 1").select("bucket", "hash"))
    texts = docs.select(F.col(key).alias("id"), hash_of(body).alias("hash"), body.alias("body"))
    chains = (
        _in_bucket(texts, slots, depth).join(repeated, ["bucket", "hash"])
        .groupBy("bucket", "hash", "body")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    chains = broadcast_if_small(stored(chains, "exact-chains"))
    found = _in_bucket(entries, slots, depth).join(chains, ["bucket", "hash", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(key),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
