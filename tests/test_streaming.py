"""Streaming jobs on made-up landed files: restarts, late arrivals and quarantine."""

from __future__ import annotations

import datetime as dt

from rows import report, reports

from vessel_lake import streaming
from vessel_lake.plans import incremental, layers
from vessel_lake.sources import read_table


def land(spark, rows, landing):
    reports(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_bronze_stream_restarts_without_loss_or_repeats(spark, workdir):
    landing, out, ckpt = f"{workdir}/in", f"{workdir}/bronze", f"{workdir}/ckpt"
    first = [report(mmsi=1), report(mmsi=1), report(mmsi=2, timestamp="junk")]
    second = [report(mmsi=3), report(mmsi=None)]
    land(spark, first, landing)
    streaming.start_bronze_ingest(streaming.report_stream(spark, landing), out, ckpt).awaitTermination()
    streaming.start_bronze_ingest(streaming.report_stream(spark, landing), out, ckpt).awaitTermination()
    land(spark, second, landing)
    streaming.start_bronze_ingest(streaming.report_stream(spark, landing), out, ckpt).awaitTermination()
    got = read_table(spark, out)
    want = layers.bronze(reports(spark, first + second))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_rows_go_to_quarantine(spark, workdir):
    landing = f"{workdir}/in"
    sent = dt.datetime(2026, 3, 5, 7, 8, 9)
    rows = [
        report(mmsi=1, received_at=sent + dt.timedelta(seconds=3)),
        report(mmsi=2, received_at=sent + dt.timedelta(hours=30)),
        report(mmsi=3, received_at=sent - dt.timedelta(minutes=5)),
        report(mmsi=4, received_at=sent + dt.timedelta(hours=24)),
    ]
    land(spark, rows, landing)
    q = streaming.start_silver_with_late_cutoff(
        streaming.report_stream(spark, landing), f"{workdir}/silver", f"{workdir}/late", f"{workdir}/ckpt"
    )
    q.awaitTermination()
    silver = incremental.read_silver_store(spark, f"{workdir}/silver")
    assert sorted(r.mmsi for r in silver.collect()) == [1, 3, 4]
    late = streaming.read_quarantine(spark, f"{workdir}/late")
    assert [r.mmsi for r in late.collect()] == [2] and "received_at" in late.columns


def test_late_arrival_never_replaces_newer_position(spark, workdir):
    landing, ckpt = f"{workdir}/in", f"{workdir}/ckpt"
    newer = report(mmsi=1, timestamp="05/03/2026 09:00:00", latitude=56.0, received_at=dt.datetime(2026, 3, 5, 9, 0, 5))
    older = report(mmsi=1, timestamp="05/03/2026 08:00:00", latitude=55.0, received_at=dt.datetime(2026, 3, 5, 12, 0, 0))
    same_key = dict(newer, sog=1.0, received_at=dt.datetime(2026, 3, 5, 13, 0, 0))

    def run():
        streaming.start_latest_position(
            streaming.report_stream(spark, landing), f"{workdir}/silver", f"{workdir}/latest", ckpt
        ).awaitTermination()

    land(spark, [newer], landing)
    run()
    land(spark, [older], landing)
    run()
    row = streaming.read_latest_positions(spark, f"{workdir}/latest").collect()
    assert len(row) == 1 and row[0].latitude == 56.0 and row[0].sog == 5.0
    land(spark, [same_key], landing)
    run()
    row = streaming.read_latest_positions(spark, f"{workdir}/latest").collect()
    assert row[0].latitude == 56.0 and row[0].sog == 1.0


def test_hourly_counts_count_repeats_once(spark, workdir):
    landing = f"{workdir}/in"
    rows = [report(mmsi=1), report(mmsi=1), report(mmsi=2, ship_type="80"), report(mmsi=3, timestamp="05/03/2026 09:00:00")]
    land(spark, rows, landing)
    streaming.start_hourly_category_counts(
        streaming.report_stream(spark, landing), f"{workdir}/silver", f"{workdir}/counts", f"{workdir}/ckpt"
    ).awaitTermination()
    got = {(r.hour.hour, r.category): (r.reports, r.vessels) for r in streaming.read_hourly_category_counts(spark, f"{workdir}/counts").collect()}
    assert got == {(7, "Cargo"): (1, 1), (7, "Tanker"): (1, 1), (9, "Cargo"): (1, 1)}


def test_trips_are_written_once_when_they_end(spark, workdir):
    landing = f"{workdir}/in"

    def sent(mmsi, day, hour, minute=0, delay_hours=0.0, **changes):
        time = dt.datetime(2026, 3, day, hour, minute)
        received = time + dt.timedelta(hours=delay_hours)
        return report(mmsi=mmsi, timestamp=time.strftime("%d/%m/%Y %H:%M:%S"), received_at=received, **changes)

    def arrive(*rows):
        land(spark, rows, landing)
        streaming.start_trip_sessions(
            streaming.report_stream(spark, landing), f"{workdir}/trips", f"{workdir}/open", f"{workdir}/ckpt"
        ).awaitTermination()
        found = streaming.read_ended_trips(spark, f"{workdir}/trips").collect()
        return sorted((r.mmsi, r.start_time.day, r.start_time.hour, r.end_time.hour, r.reports) for r in found)

    # A silence of exactly an hour does not split a trip; 61 minutes do.
    assert arrive(sent(1, 5, 8), sent(1, 5, 9), sent(1, 5, 10, 1), sent(2, 5, 9)) == []
    # A repeated reception counts once, another position at the same time counts, and a late report takes no part.
    repeated = [sent(1, 5, 9, delay_hours=23), sent(1, 5, 9, delay_hours=23, latitude=1.0), sent(2, 5, 8, 30, delay_hours=24.1)]
    assert arrive(*repeated) == []
    # 25 hours after its last report a trip may still be extended; a moment later it may not.
    assert arrive(sent(3, 6, 10)) == []
    first = [(1, 5, 8, 9, 3), (2, 5, 9, 9, 1)]
    assert arrive(report(mmsi=None, received_at=dt.datetime(2026, 3, 6, 10, 0, 1))) == first
    # A trip that never falls silent stays open, whatever its length.
    assert arrive(*[sent(3, 6 + h // 24, h % 24) for h in range(11, 60)]) == sorted([*first, (1, 5, 10, 10, 1)])
    assert arrive(sent(4, 9, 13)) == sorted([*first, (1, 5, 10, 10, 1), (3, 6, 10, 11, 50)])
