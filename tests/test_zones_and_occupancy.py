"""Zone borders and port occupancy on made-up tracks and calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vessel_lake.plans import port_calls, zones


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 5, hour)


def test_borders_and_notches_of_a_zone(spark):
    zone = [(0, 0), (4, 0), (2, 2), (4, 4), (0, 4)]
    places = {
        (1.0, 1.0): True, (0.0, 2.0): True, (3.0, 1.0): True, (2.0, 2.0): True, (4.0, 4.0): True, (0.0, 0.0): True,
        (3.0, 2.0): False, (2.000001, 2.0): False, (0.0, 4.000001): False, (4.0, 2.0): False, (2.0, -1.0): False, (0.0, -1.0): False,
    }
    rows = spark.createDataFrame(list(places), "lat double, lon double")
    found = rows.select("lat", "lon", zones.in_zone(F.col("lat"), F.col("lon"), zone)).collect()
    assert {(lat, lon): inside for lat, lon, inside in found} == places


def test_each_zone_gives_its_own_events(spark):
    square = {7: [(0, 0), (0, 2), (2, 2), (2, 0)], 9: [(0, 1), (0, 3), (2, 3), (2, 1)]}
    track = [(1, at(hour), 1.0, lon) for hour, lon in enumerate([-1.0, 0.5, 1.5, 2.5, 9.0])]
    # One vessel starts inside, and one has an unusable position on its way.
    track += [(2, at(1), 1.0, 0.5), (2, at(2), 91.0, 181.0), (2, at(3), 1.0, 0.6), (3, at(1), None, None)]
    silver = spark.createDataFrame(track, "mmsi long, timestamp timestamp, latitude double, longitude double")
    found = {(r.mmsi, r.zone, r.timestamp.hour, r.event) for r in zones.area_entry_exit_events(silver, square).collect()}
    assert found == {(1, 7, 1, "enter"), (1, 9, 2, "enter"), (1, 7, 3, "leave"), (1, 9, 4, "leave")}


def test_changes_at_the_same_instant_are_taken_together(spark):
    stays = [
        (1, at(1), at(5)), (1, at(3), at(6)), (1, at(5), at(8)), (1, at(7), at(7)),
        (2, at(4), None), (3, at(2), at(2)),
    ]
    calls = spark.createDataFrame(stays, "port_id long, arrived_at timestamp, departed_at timestamp")
    found = port_calls.port_occupancy(calls).orderBy("port_id", "from_time").collect()
    assert [(r.port_id, r.from_time.hour, r.to_time and r.to_time.hour, r.vessels) for r in found] == [
        (1, 1, 3, 1), (1, 3, 6, 2), (1, 6, 8, 1), (1, 8, None, 0), (2, 4, None, 1),
    ]


def test_finding_the_nearest_port_shuffles_no_reports(spark):
    track = [(1, dt.datetime(2026, 3, 5, 8), 55.0, 10.0, "moored"), (1, dt.datetime(2026, 3, 5, 9), 56.0, 10.0, None)]
    silver = spark.createDataFrame(track, "mmsi long, timestamp timestamp, latitude double, longitude double, navigational_status string")
    ports = spark.createDataFrame([(7, 55.01, 10.0), (8, 55.01, 10.0), (9, 55.03, 10.0)], "port_id long, latitude double, longitude double")
    found = port_calls.reports_at_ports(silver, ports)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.latitude, r.port_id, r.stopped) for r in found.collect()) == [(55.0, 7, True), (56.0, None, False)]
