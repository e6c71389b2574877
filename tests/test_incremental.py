"""Daily merges into the silver store end equal to a full rebuild, and replays change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import report, reports

from vessel_lake.plans import incremental, layers
from vessel_lake.sources import position_reports


def test_daily_merges_equal_full_silver(spark, sf_small, workdir):
    feed = position_reports(spark, sf_small)
    store = f"{workdir}/silver"
    merged = incremental.upsert_daily_batches(feed, store)
    full = layers.silver_from_reports(feed)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    last = incremental.arrival_dates(feed)[-1]
    incremental.merge_batch(layers.bronze(feed.where(F.to_date("received_at") == F.lit(last))), store)
    again = incremental.read_silver_store(spark, store)
    assert again.count() == full.count() and again.exceptAll(full).count() == 0


def test_a_merge_shuffles_the_batch_once_and_not_the_store(spark, workdir, monkeypatch):
    plans, write = [], incremental.replace_table

    def watch(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(incremental, "replace_table", watch)
    store = f"{workdir}/silver"
    incremental.merge_batch(layers.bronze(reports(spark, [report(), report(mmsi=2)])), store)
    incremental.merge_batch(layers.bronze(reports(spark, [report(mmsi=2), report(mmsi=3)])), store)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]
    assert {r.mmsi for r in incremental.read_silver_store(spark, store).collect()} == {report()["mmsi"], 2, 3}


def test_an_hour_does_not_gather_files_without_end(spark, workdir):
    store = f"{workdir}/silver"
    for mmsi in range(1, 17):
        incremental.merge_batch(layers.bronze(reports(spark, [report(mmsi=mmsi)])), store)
    table = spark.read.parquet(store)
    assert table.count() == table.select("movement_id").distinct().count() == 16
    assert len(table.inputFiles()) <= 13


def test_a_better_duplicate_replaces_a_stored_report_without_rewriting_its_hour(spark, workdir):
    store = f"{workdir}/silver"
    first = [report(name="M"), *(report(mmsi=mmsi) for mmsi in range(2, 6))]
    # Made-up receptions of one report: survivors are the least by their columns, so Z loses and B, then A, wins.
    for batch in (first, [report(name="Z")], [report(name="B")], [report(name="A")], [report(name="A")]):
        files = set(spark.read.parquet(store).inputFiles()) if batch is not first else set()
        incremental.merge_batch(layers.bronze(reports(spark, batch)), store)
        assert files <= set(spark.read.parquet(store).inputFiles())
    rows = incremental.stored_reports(spark, store).where(F.col("mmsi") == report()["mmsi"]).collect()
    assert [(r.name, r.revision) for r in rows] == [("A", 2)] and incremental.read_silver_store(spark, store).count() == 5
    assert spark.read.parquet(store).count() == 7 and spark.read.parquet(store).select("movement_id").distinct().count() == 5
