"""Gold dimensions, fact ids and the snowflake report on made-up and delivered reports."""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import report, reports

from vessel_lake.plans import gold, layers, quality
from vessel_lake.sources import position_reports

OTHER_KEY = "f97e9da0e3b879f0a9df979ae260a5f7e1371edb127c1862d4f861981166cdc1"


def test_null_ship_type_gives_all_null_row_and_other_category(spark):
    silver = layers.silver_from_reports(reports(spark, [report(mmsi=1, ship_type=None), report(mmsi=2, ship_type="70")]))
    types = {r.ship_type_code: r for r in gold.dim_ship_type(silver).collect()}
    assert types[None].ship_type_id is None and types[None].ship_type_category_id is None
    assert types["70"].ship_type_category_id is not None
    cats = {r.ship_type_category: r.ship_type_category_id for r in gold.dim_ship_type_category(silver).collect()}
    assert cats == {"Other": OTHER_KEY, "Cargo": cats["Cargo"]}


def test_vessel_with_two_call_signs_counts_once(spark):
    feed = reports(
        spark,
        [
            report(callsign="A1", timestamp="05/03/2026 07:00:00"),
            report(callsign="B2", timestamp="05/03/2026 08:00:00"),
            report(mmsi=219000002, timestamp="05/03/2026 08:00:00", name="OTHER", imo=None),
        ],
    )
    silver = layers.silver_from_reports(feed)
    vessels = gold.dim_vessel(silver)
    assert vessels.count() == 3 and vessels.select("vessel_id").distinct().count() == 2
    report_rows = gold.snowflake_daily_report(
        gold.fact_movements(silver, with_keys=True, with_id=False),
        vessels,
        gold.dim_ship_type(silver),
        gold.dim_ship_type_category(silver),
        gold.dim_time(silver),
    ).collect()
    assert [(r.ship_type_category, r.reports, r.vessels) for r in report_rows] == [("Cargo", 3, 2)]


def test_time_dimension_parts(spark):
    silver = layers.silver_from_reports(reports(spark, [report(timestamp="05/03/2024 07:08:09")]))
    row = gold.dim_time(silver).first()
    assert (row.date_id, row.year, row.month, row.day, row.hour, row.minute, row.second, row.date, row.time) == (
        "20240305070809", 2024, 3, 5, 7, 8, 9, "2024-03-05", "07:08:09",
    )


def test_movement_ids_are_dense_and_partition_independent(spark, sf_small):
    silver = layers.silver_from_reports(position_reports(spark, sf_small))
    one = gold.fact_movements(silver.repartition(1))
    seven = gold.fact_movements(silver.repartition(7), with_keys=True)
    n = silver.count()
    ids = sorted(r.movement_id for r in one.select("movement_id").collect())
    assert ids == list(range(n))
    assert one.exceptAll(seven.drop("vessel_id", "ship_type_id", "date_id")).count() == 0
    first = one.orderBy("movement_id").first()
    least = silver.orderBy(*[F.col(c).asc_nulls_first() for c in ["timestamp", "mmsi", "latitude", "longitude"]]).first()
    assert (first.timestamp, first.latitude, first.longitude) == (least.timestamp, least.latitude, least.longitude)


def test_every_fact_key_is_in_its_dimension(spark, sf_small):
    silver = layers.silver_from_reports(position_reports(spark, sf_small))
    fact = gold.fact_movements(silver, with_keys=True, with_id=False)
    rows = quality.gold_referential_integrity(fact, gold.dim_vessel(silver), gold.dim_ship_type(silver), gold.dim_time(silver))
    assert {r.key_name: r.missing for r in rows.collect()} == {"vessel_id": 0, "ship_type_id": 0, "date_id": 0}
    assert fact.count() == silver.count()


def test_keys_without_a_dimension_row_are_counted(spark):
    times = [f"05/03/2026 0{hour}:00:00" for hour in (7, 8, 8)]
    feed = [report(mmsi=219000001 + i, timestamp=t, ship_type=s) for i, (t, s) in enumerate(zip(times, ["70", "80", None]))]
    silver = layers.silver_from_reports(reports(spark, feed))
    fact = gold.fact_movements(silver, with_keys=True, with_id=False)
    rows = quality.gold_referential_integrity(
        fact,
        gold.dim_vessel(silver).where("mmsi <> 219000003"),
        gold.dim_ship_type(silver).where("ship_type_code <> '80'"),
        gold.dim_time(silver).where("hour <> 8"),
    )
    found = {r.key_name: (r.fact_rows, r.missing, r.null_keys) for r in rows.collect()}
    assert found == {"vessel_id": (3, 1, 0), "ship_type_id": (2, 1, 1), "date_id": (3, 2, 0)}
