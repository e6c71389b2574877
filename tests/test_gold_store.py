"""Gold kept current by batches equals a full rebuild, and known reports keep their ids."""

from __future__ import annotations

from rows import report, reports

from vessel_lake.plans import gold, gold_store, layers
from vessel_lake.plans.incremental import merge_batch
from vessel_lake.schemas import FACT_MEASURES


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batches_equal_a_full_rebuild(spark, workdir):
    # Made-up reports: the second batch replaces a survivor, so its vessel and ship type must go.
    first = [report(ship_type="80", name="OLD NAME", type_of_mobile="Class B"), report(mmsi=2, timestamp="05/03/2026 09:00:00", latitude=None)]
    second = [report(ship_type="70"), report(mmsi=3, timestamp="05/03/2026 09:30:00")]
    silver_path, root = f"{workdir}/silver", f"{workdir}/gold"
    seen, ids = [], {}
    for batch in (first, second, second):
        hours = merge_batch(layers.bronze(reports(spark, batch)), silver_path)
        gold_store.merge_gold(spark, silver_path, root, hours)
        seen += batch
        silver = layers.silver_from_reports(reports(spark, seen)).cache()
        for build in (gold.dim_ship_type_category, gold.dim_ship_type, gold.dim_vessel, gold.dim_time):
            assert _same(gold_store.read_gold(spark, root, build.__name__), build(silver)), build.__name__
        fact = gold_store.read_gold(spark, root, "fact_ship_movements")
        assert _same(fact.select(FACT_MEASURES), silver.select(FACT_MEASURES))
        now = {(r["timestamp"], r["latitude"]): r["movement_id"] for r in fact.collect()}
        assert len(set(now.values())) == len(now) and ids.items() <= now.items()
        ids = now
    assert len(ids) == 3


def test_a_small_batch_leaves_other_hours_alone(spark, workdir):
    path = f"{workdir}/silver"
    merge_batch(layers.bronze(reports(spark, [report(), report(timestamp="05/03/2026 09:00:00")])), path)
    before = {r[0] for r in spark.read.parquet(path).selectExpr("_metadata.file_path").collect()}
    merge_batch(layers.bronze(reports(spark, [report(mmsi=5)])), path)
    after = {r[0] for r in spark.read.parquet(path).selectExpr("_metadata.file_path").collect()}
    assert len(before) == 2 and before < after and len(after) == 3


def test_the_fact_takes_its_ids_from_silver(spark, workdir):
    path, root = f"{workdir}/silver", f"{workdir}/gold"
    for batch in ([report(), report(mmsi=2)], [report(), report(mmsi=3)]):
        hours = merge_batch(layers.bronze(reports(spark, batch)), path)
        gold_store.merge_gold(spark, path, root, hours)
    fact = gold_store.read_gold(spark, root, "fact_ship_movements")
    assert _same(fact.select("movement_id"), spark.read.parquet(path).select("movement_id")) and fact.count() == 3
