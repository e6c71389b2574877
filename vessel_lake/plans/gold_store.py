"""Gold tables kept current from batches of reports, without rebuilding them in full.

After a batch is merged into the silver store, only the report hours it touched are rebuilt. The fact and
the time dimension are partitioned by hour. The other dimensions are distinct values over a small table of the
vessel and ship type descriptions of each hour, so a description that silver no longer has goes.
Every step replaces what it writes, so a repeated or restarted batch leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FACT_MEASURES, GOLD_TABLES
from ..sources import existing_table, read_table, replace_table, stored
from . import gold
from .incremental import MOVEMENT_ID, PARTITION, arrival_dates, arrival_day, merge_batch, replace_hours, report_hour, stored_reports
from .layers import bronze


def merge_gold(spark: SparkSession, silver_path: str, gold_root: str, hours: list) -> None:
    """Bring the five gold tables up to date with the silver store for the report ``hours`` given."""
    if not hours:
        return
    silver = stored_reports(spark, silver_path, hours)
    # Silver's files have few hours each, so the fact is written from them without a shuffle.
    fact = silver.select(MOVEMENT_ID, *FACT_MEASURES, PARTITION)
    replace_table(fact, f"{gold_root}/fact_ship_movements", partition_by=[PARTITION], only_given_partitions=True)
    instants = silver.select("timestamp", PARTITION).distinct()
    times = gold.dim_time(instants).withColumn(PARTITION, report_hour("base_date_time"))
    replace_hours(times, f"{gold_root}/dim_time")
    described = silver.select(*gold.VESSEL_COLUMNS, "ship_type", PARTITION).distinct()
    replace_hours(described, f"{gold_root}/_descriptions")
    members = stored(read_table(spark, f"{gold_root}/_descriptions").drop(PARTITION).distinct(), "gold-members")
    for build in (gold.dim_ship_type_category, gold.dim_ship_type, gold.dim_vessel):
        replace_table(build(members), f"{gold_root}/{build.__name__}")


def read_gold(spark: SparkSession, gold_root: str, table: str) -> DataFrame | None:
    """A gold table as a full rebuild would hold it, or None before the first batch."""
    current = existing_table(spark, f"{gold_root}/{table}")
    if current is None:
        return None
    return current.select(MOVEMENT_ID, *FACT_MEASURES) if table == "fact_ship_movements" else current.drop(PARTITION)


def refresh_daily(reports: DataFrame, root: str) -> DataFrame:
    """Apply the feed one arrival day at a time to silver and gold; return every table's size after each day."""
    spark = reports.sparkSession
    sizes = []
    for day in arrival_dates(reports):
        hours = merge_batch(bronze(arrival_day(reports, day)), f"{root}/silver")
        merge_gold(spark, f"{root}/silver", f"{root}/gold", hours)
        for table in GOLD_TABLES:
            rows = read_gold(spark, f"{root}/gold", table)
            sizes.append((day, table, rows.count() if rows is not None else 0))
    return spark.createDataFrame(sizes, "batch_date date, table_name string, rows bigint")
