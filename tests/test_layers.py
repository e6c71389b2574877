"""Bronze and silver on made-up reports."""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import report, reports

from vessel_lake.plans import layers
from vessel_lake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA


def _names_types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_bronze_keeps_every_row_and_parses_time(spark):
    feed = reports(spark, [report(), report(), report(timestamp="junk"), report(timestamp=None, mmsi=None)])
    b = layers.bronze(feed)
    assert _names_types(b.schema) == _names_types(BRONZE_SCHEMA)
    assert b.count() == 4
    assert b.where(F.col("timestamp").isNull()).count() == 2


def test_silver_filters_required_only(spark):
    feed = reports(
        spark,
        [
            report(mmsi=None),
            report(timestamp="31/02/2026 00:00:00"),
            report(latitude=None, mmsi=1),
            report(latitude=91.0, mmsi=2),
            report(longitude=500.0, mmsi=3),
        ],
    )
    s = layers.silver_from_reports(feed)
    assert _names_types(s.schema) == _names_types(SILVER_SCHEMA)
    assert sorted(r.mmsi for r in s.collect()) == [1, 2, 3]


def test_survivor_is_first_by_other_columns_in_either_order(spark):
    for order in ([5.0, 6.0], [6.0, 5.0]):
        feed = reports(spark, [report(sog=s, cog=10 * s) for s in order], partitions=2)
        rows = layers.silver_from_reports(feed).collect()
        assert len(rows) == 1 and rows[0].sog == 5.0 and rows[0].cog == 50.0


def test_survivor_uses_raw_labels_and_nulls_first(spark):
    feed = reports(
        spark,
        [report(navigational_status="moored"), report(navigational_status=" MOORED"), report(navigational_status=None)],
    )
    rows = layers.silver_from_reports(feed).collect()
    assert len(rows) == 1 and rows[0].navigational_status is None
    feed = reports(spark, [report(navigational_status="moored"), report(navigational_status=" MOORED")])
    rows = layers.silver_from_reports(feed).collect()
    assert rows[0].navigational_status == "moored"


def test_same_vessel_and_second_different_positions_kept(spark):
    feed = reports(spark, [report(latitude=55.0), report(latitude=55.1), report(latitude=None), report(latitude=None)])
    assert layers.silver_from_reports(feed).count() == 3


def test_labels_and_eta(spark):
    feed = reports(
        spark,
        [
            report(mmsi=1, navigational_status=" Under Way ", ship_type=" 70 ", cargo_type="\tX", eta="05/03/2024 07:08"),
            report(mmsi=2, eta="05/03/2024 07:08:00"),
        ],
    )
    rows = {r.mmsi: r for r in layers.silver_from_reports(feed).collect()}
    assert rows[1].navigational_status == "under way" and rows[1].ship_type == "70" and rows[1].cargo_type == "\tx"
    assert rows[1].eta_ts is not None and rows[1].eta == "05/03/2024 07:08"
    assert rows[2].eta_ts is None


def test_cleaning_is_idempotent_and_partition_independent(spark, sf_small):
    from vessel_lake.sources import position_reports

    feed = position_reports(spark, sf_small)
    once = layers.silver_from_reports(feed)
    again = layers.silver(once.drop("eta_ts"))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    spread = layers.silver_from_reports(feed.repartition(7))
    assert once.exceptAll(spread).count() == 0 and spread.count() == once.count()


def test_drifted_feed(spark):
    from rows import FEED_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("imo", T.StringType()) if f.name == "imo" else f for f in FEED_SCHEMA.fields if f.name != "received_at"]
        + [T.StructField("message_type", T.IntegerType()), T.StructField("received_at", T.TimestampType())]
    )
    base = report()
    rows = []
    for imo in ["9074729", "Unknown", "", None, "12a"]:
        r = dict(base, imo=imo, message_type=1)
        rows.append(tuple(r[f.name] for f in schema.fields))
    out = layers.align_drifted(spark.createDataFrame(rows, schema))
    assert _names_types(out.schema) == _names_types(BRONZE_SCHEMA)
    assert [r.imo for r in out.collect()] == [9074729, None, None, None, None]


def test_part_of_silver_equals_whole_silver(spark):
    base = {"type_of_mobile": "Class A", "eta": "01/02 10:00"}
    feed = reports(
        spark,
        [
            report(**base, navigational_status=" Moored", sog=0.1, draught=7.0),
            report(**base, navigational_status="At anchor", sog=0.9, draught=3.0),
            report(**base, navigational_status="At anchor", sog=0.9, draught=2.0, destination=None),
            report(**base, latitude=None, sog=None),
            report(**base, latitude=None, sog=0.3),
            report(**base, mmsi=None),
        ],
        partitions=3,
    )
    bronze = layers.bronze(feed)
    whole = layers.silver(bronze)
    for columns in (["mmsi"], ["mmsi", "sog"], ["latitude", "navigational_status"], ["draught", "sog"], ["eta_ts", "destination"], whole.columns):
        part = layers.silver_part(bronze, columns)
        assert part.schema == whole.select(columns).schema
        assert sorted(map(str, part.collect())) == sorted(map(str, whole.select(columns).collect()))


def test_reports_of_a_vessel_are_shuffled_next_to_each_other(spark):
    plan = layers.silver_from_reports(reports(spark, [report()]))._jdf.queryExecution().executedPlan().toString()
    below = plan.split("Exchange ")
    assert len(below) == 2 and below[1].startswith("hashpartitioning(mmsi")
    assert below[1].split("Sort [", 1)[1].startswith("mmsi")
