"""Silver maintained incrementally: batches of reports merged by report key.

The silver store is partitioned by report hour. A merge writes only the reports that are new to silver, in files of their own,
so its work grows with the batch and not with the hours that late reports name. An hour that has gathered many files is written anew.

Every report key has a ``movement_id`` that it keeps for good, so that tables built from silver need not number
reports themselves. Where a batch has a better duplicate of a stored report, the new row is added with the same
``movement_id`` and the next ``revision``; ``stored_reports`` leaves out the rows that such revisions replace.

Which duplicate survives is decided on bronze values, but silver holds normalized labels,
so the store also keeps each survivor's raw labels. Merging is the survivor rule over the
stored survivor and the new rows, which is idempotent: a replayed batch changes nothing.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import normalize_label, parse_eta
from ..operators import keep_first_per_key
from ..schemas import LABEL_COLUMNS, REPORT_COLUMNS, REPORT_KEY, SILVER_COLUMNS, SURVIVOR_ORDER
from ..session import use_utc
from ..sources import broadcast_if_small, existing_table, finish_replacement, read_table, replace_table, stored
from .layers import bronze, require

PARTITION = "report_hour"
MOVEMENT_ID = "movement_id"
REVISION = "revision"
RAW_PREFIX = "_raw_"
_PART = "_part"
_NEW = "_new"
# An hour of a batch with more reports than this is split over several tasks and files.
_REPORTS_PER_TASK = 100_000
# An hour that has this many files more than its reports need is written anew.
_FILES_PER_HOUR = 12
_IDS_PER_HOUR_BITS = 40


def report_hour(time: Column | str) -> Column:
    """Hours since 1970 of a report time: the partition that the report is stored in."""
    return F.floor(F.unix_seconds(time) / 3600).cast("int")


def replace_hours(rows: DataFrame, path: str) -> None:
    """Replace the hours that ``rows`` name, with one file for each hour unless it is large."""
    replace_table(rows.hint("rebalance", PARTITION), path, partition_by=[PARTITION], only_given_partitions=True)


def _store_form(survivors: DataFrame) -> DataFrame:
    """Bronze-form survivors to stored silver: silver columns, raw labels, movement id, revision, report hour."""
    normalized = [normalize_label(F.col(c)).alias(c) if c in LABEL_COLUMNS else F.col(c) for c in REPORT_COLUMNS]
    raw = [F.col(c).alias(RAW_PREFIX + c) for c in LABEL_COLUMNS]
    return survivors.select(*normalized, parse_eta(F.col("eta")).alias("eta_ts"), *raw, MOVEMENT_ID, REVISION, PARTITION)


def _bronze_form(stored_rows: DataFrame) -> DataFrame:
    """Stored silver back to the bronze values the survivor rule compares."""
    values = [F.col(RAW_PREFIX + c).alias(c) if c in LABEL_COLUMNS else F.col(c) for c in REPORT_COLUMNS]
    return stored_rows.select(*values, MOVEMENT_ID, REVISION, PARTITION)


def _new_survivors(fresh: DataFrame, rivals: DataFrame | None, large_hours: list, parts: int, used: int) -> DataFrame:
    """The ``fresh`` rows that silver is to gain: one for each report key that has no better row among its stored ``rivals``.

    A new key's id is the report's hour since 1970 followed by a 40-bit number above ``used``. One shuffle by hour and part
    serves the survivor rule, the numbers and the files.
    """
    nothing = {MOVEMENT_ID: F.lit(None).cast("long"), REVISION: F.lit(None).cast("int"), _NEW: F.lit(True)}
    candidates = fresh.withColumns(nothing)
    if rivals is not None:
        candidates = candidates.unionByName(rivals.withColumn(_NEW, F.lit(False)))
    part = F.pmod(F.xxhash64("mmsi", "timestamp"), F.when(F.col(PARTITION).isin(large_hours), parts).otherwise(1))
    spread = candidates.withColumn(_PART, part).repartition(PARTITION, _PART)
    order = [*SURVIVOR_ORDER, _NEW]
    # In the survivor rule's own order, so that rows are sorted once.
    same_key = Window.partitionBy(PARTITION, _PART, *REPORT_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    same_key = same_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = {MOVEMENT_ID: F.max(MOVEMENT_ID).over(same_key), REVISION: F.coalesce(F.max(REVISION).over(same_key) + 1, F.lit(0))}
    kept = keep_first_per_key(spread.withColumns(known), [PARTITION, _PART, *REPORT_KEY], order)
    place = F.row_number().over(Window.partitionBy(PARTITION, _PART).orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_KEY]))
    new = F.shiftleft(F.col(PARTITION).cast("long"), _IDS_PER_HOUR_BITS) + F.lit(used) + place * F.lit(parts) + F.col(_PART)
    return kept.withColumn(MOVEMENT_ID, F.coalesce(MOVEMENT_ID, new)).where(_NEW).drop(_PART, _NEW)


def _crowded_hours(table: DataFrame, rows: dict) -> list:
    """Those hours of ``rows``, which counts the reports of each, that have gathered more files than they should have."""
    folders = Counter(file.rsplit("/", 2)[-2] for file in table.inputFiles())
    return [hour for hour, count in rows.items() if folders[f"{PARTITION}={hour}"] > _FILES_PER_HOUR + count // _REPORTS_PER_TASK]


def merge_batch(batch_bronze: DataFrame, store_path: str) -> list:
    """Merge one batch of bronze rows into the silver store; return the report hours touched."""
    spark = batch_bronze.sparkSession
    use_utc(spark)
    fresh = require(batch_bronze).select(*REPORT_COLUMNS, report_hour("timestamp").alias(PARTITION))
    keys = stored(fresh.select(*REPORT_KEY, PARTITION), "batch-keys")
    # The hours a batch touches are few: reports arrive within days of their time.
    sizes = {hour: rows for hour, rows in keys.groupBy(PARTITION).count().collect()}
    if not sizes:
        return []
    finish_replacement(spark, store_path)
    rivals, used, held = None, 0, {}
    if existing_table(spark, store_path) is not None:
        current = stored_reports(spark, store_path, list(sizes))
        number = F.max(F.col(MOVEMENT_ID).bitwiseAND(F.lit((1 << _IDS_PER_HOUR_BITS) - 1)))
        last = current.groupBy(PARTITION).agg(F.count(F.lit(1)), number).collect()
        held, used = {hour: rows for hour, rows, _ in last}, max((top for *_, top in last), default=0)
        # Of most stored hours a batch has only some late reports. Where it has more than is stored, all stored ones are compared.
        begun = [hour for hour, rows in held.items() if rows <= sizes[hour]]
        late = keys.where(F.col(PARTITION).isin([hour for hour in held if hour not in begun])).distinct()
        late = late.select(*[F.col(c).alias(f"_late_{c}") for c in late.columns])
        late = broadcast_if_small(stored(late, "late-keys"))
        same = [F.col(c).eqNullSafe(F.col(f"_late_{c}")) for c in [*REPORT_KEY, PARTITION]]
        repeated = current.where(~F.col(PARTITION).isin(begun)).join(late, same, "left_semi")
        rivals = _bronze_form(current.where(F.col(PARTITION).isin(begun)).unionByName(repeated))
    large = [hour for hour, rows in sizes.items() if rows > _REPORTS_PER_TASK]
    parts = -(-max(sizes.values()) // _REPORTS_PER_TASK)
    added = _store_form(_new_survivors(fresh, rivals, large, parts, used))
    replace_table(added, store_path, partition_by=[PARTITION], keep_rows=True)
    crowded = _crowded_hours(read_table(spark, store_path), {hour: rows + held.get(hour, 0) for hour, rows in sizes.items()})
    if crowded:
        replace_hours(stored_reports(spark, store_path, crowded).withColumn(REVISION, F.lit(0)), store_path)
    return list(sizes)


def stored_reports(spark: SparkSession, store_path: str, hours: list | None = None) -> DataFrame:
    """The store's rows, of all or the given report hours, without those that a later revision replaces."""
    table = read_table(spark, store_path)
    if hours is not None:
        table = table.where(F.col(PARTITION).isin(hours))
    revised = table.where(F.col(REVISION) > 0).groupBy(F.col(MOVEMENT_ID).alias("_revised")).agg(F.max(REVISION).alias("_last"))
    revised = broadcast_if_small(stored(revised, "revised-reports"))
    replaced = (F.col(MOVEMENT_ID) == F.col("_revised")) & (F.col(REVISION) < F.col("_last"))
    return table.join(revised, replaced, "left_anti")


def read_silver_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The silver columns of the store."""
    return stored_reports(spark, store_path).select(*SILVER_COLUMNS)


def arrival_dates(reports: DataFrame) -> list:
    """UTC arrival dates present in a report feed, in order (one entry per day)."""
    return sorted(r[0] for r in reports.select(F.to_date("received_at")).distinct().collect())


def arrival_day(reports: DataFrame, day) -> DataFrame:
    """Reports received on one UTC day, as a range on ``received_at`` that reaches the scan."""
    start = F.to_timestamp(F.lit(day.isoformat()))
    return reports.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 1 DAY")))


def upsert_daily_batches(reports: DataFrame, store_path: str) -> DataFrame:
    """Merge the feed into the silver store one arrival day at a time, in date order."""
    use_utc(reports.sparkSession)
    for day in arrival_dates(reports):
        merge_batch(bronze(arrival_day(reports, day)), store_path)
    return read_silver_store(reports.sparkSession, store_path)
