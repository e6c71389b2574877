"""Ready-to-run jobs over a folder of delivered tables.

Each job takes a SparkSession and the folder holding ``position_reports.parquet``,
``reports_v2.parquet``, ``feed_lines.parquet`` and ``ports.parquet``, sets the session zone to UTC and returns
the job's result as a DataFrame. Jobs that write tables write them under a fresh folder
inside the shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import fleet, gold, gold_store, incremental, layers, lines, pipeline, port_calls, quality, tracks, traffic, zones
from .session import scratch_dir, use_utc
from .sources import SchemaMismatchError, ports, position_reports, read_table, reports_v2, stored, write_table
from .sources import feed_lines as read_feed_lines


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return position_reports(spark, tables_dir)


def _silver(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Silver from the feed, or only some of its columns, which moves less data."""
    reports = _reports(spark, tables_dir)
    return layers.silver_part(layers.bronze(reports), columns) if columns else layers.silver_from_reports(reports)


def _silver_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the key columns of silver, for jobs that read nothing else."""
    return layers.silver_keys(layers.bronze(_reports(spark, tables_dir)))


def _stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key columns of silver written once, for jobs that read them several times."""
    return stored(_silver_keys(spark, tables_dir), "silver-keys")


def _stored_silver(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Silver, or some of its columns, written once for jobs that read it several times."""
    return stored(_silver(spark, tables_dir, *columns), "silver-once")


# Ingest and cleaning -------------------------------------------------------------


def reports_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze from the typed feed and return the stored table."""
    return pipeline.ingest_reports(_reports(spark, tables_dir), scratch_dir(spark, "bronze"))


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze, then silver from it, and return the stored silver."""
    root = scratch_dir(spark, "silver")
    pipeline.ingest_reports(_reports(spark, tables_dir), f"{root}/bronze")
    return pipeline.clean(spark, f"{root}/bronze", f"{root}/silver")


def drifted_feed_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changed-format feed in the declared bronze form."""
    use_utc(spark)
    return layers.align_drifted(reports_v2(spark, tables_dir))


def combined_feed_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds cleaned together into one silver."""
    return layers.combined_silver(_reports(spark, tables_dir), reports_v2(spark, tables_dir))


def silver_incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a silver store one arrival day at a time; return the final silver."""
    return incremental.upsert_daily_batches(_reports(spark, tables_dir), scratch_dir(spark, "silver-store"))


def report_time_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.report_time_parsing(_reports(spark, tables_dir))


def eta_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.eta_parsing(_reports(spark, tables_dir))


def label_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_normalization(_reports(spark, tables_dir))


def ship_type_categorization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ship_type_categorization(_silver(spark, tables_dir))


# Gold model -----------------------------------------------------------------------


def dim_ship_type_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_ship_type_category(_silver(spark, tables_dir))


def dim_ship_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_ship_type(_silver(spark, tables_dir))


def dim_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_vessel(_silver(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_time(_silver_keys(spark, tables_dir))


def fact_with_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.fact_movements(_silver(spark, tables_dir), with_keys=True)


def snowflake_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the gold tables from the feed and report through them."""
    silver = _stored_silver(spark, tables_dir)
    return gold.snowflake_daily_report(
        gold.fact_movements(silver, with_keys=True, with_id=False),
        gold.dim_vessel(silver),
        gold.dim_ship_type(silver),
        gold.dim_ship_type_category(silver),
        gold.dim_time(silver),
    )


def silver_to_gold_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "gold")
    paths = pipeline.layout(root)
    pipeline.ingest_reports(_reports(spark, tables_dir), paths["bronze"])
    pipeline.clean(spark, paths["bronze"], paths["silver"])
    return pipeline.counts_frame(spark, pipeline.build_dimensions(spark, paths["silver"], paths))


def silver_to_gold_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "gold")
    paths = pipeline.layout(root)
    pipeline.ingest_reports(_reports(spark, tables_dir), paths["bronze"])
    pipeline.clean(spark, paths["bronze"], paths["silver"])
    return pipeline.build_fact(spark, paths["silver"], paths["fact_ship_movements"])


def gold_parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "export")
    paths = pipeline.layout(root)
    pipeline.ingest_reports(_reports(spark, tables_dir), paths["bronze"])
    pipeline.clean(spark, paths["bronze"], paths["silver"])
    pipeline.build_dimensions(spark, paths["silver"], paths)
    pipeline.build_fact(spark, paths["silver"], paths["fact_ship_movements"])
    return pipeline.counts_frame(spark, pipeline.export_gold(spark, paths))


def daily_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = pipeline.refresh(spark, _reports(spark, tables_dir), scratch_dir(spark, "refresh"))
    return pipeline.counts_frame(spark, counts)


def schema_enforced_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze, try to overwrite it with the changed-format feed as is, return what survives."""
    path = scratch_dir(spark, "bronze")
    pipeline.ingest_reports(_reports(spark, tables_dir), path)
    try:
        write_table(reports_v2(spark, tables_dir), path)
    except SchemaMismatchError:
        pass
    return read_table(spark, path)


# Checks ---------------------------------------------------------------------------


def report_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.report_quality_daily(_reports(spark, tables_dir))


def report_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "validation")
    valid, quarantined = quality.split_valid_quarantined(_reports(spark, tables_dir))
    return pipeline.write_split(valid, quarantined, f"{root}/valid", f"{root}/quarantine")


def duplicate_reception_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_reception_daily(layers.bronze(_reports(spark, tables_dir)))


def arrival_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.arrival_latency_hourly(_reports(spark, tables_dir))


def arrival_latency_by_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.arrival_latency_by_vessel(_reports(spark, tables_dir))


def imo_check_digit_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.imo_check_digit_validation(_silver(spark, tables_dir))


def vessel_dimension_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.vessel_dimension_consistency(_silver(spark, tables_dir))


def gold_referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _stored_silver(spark, tables_dir)
    return quality.gold_referential_integrity(
        gold.fact_movements(silver, with_keys=True, with_id=False),
        gold.dim_vessel(silver),
        gold.dim_ship_type(silver),
        gold.dim_time(silver),
    )


def feed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.feed_line_quarantine(read_feed_lines(spark, tables_dir))


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return lines.feed_file_summary(read_feed_lines(spark, tables_dir))


# Traffic --------------------------------------------------------------------------


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic(_silver(spark, tables_dir))


def vessel_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.vessel_daily_activity(_silver(spark, tables_dir))


def status_profile_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_profile_daily(_silver(spark, tables_dir))


def grid_density_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.grid_density_daily(_silver_keys(spark, tables_dir))


def destination_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.destination_summary_daily(_silver(spark, tables_dir))


def fleet_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.fleet_profile(_silver(spark, tables_dir))


def category_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.category_share_trend(_silver(spark, tables_dir))


def top_vessels_by_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_vessels_by_reports(_silver(spark, tables_dir))


def area_time_window_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.area_time_window_reports(_silver(spark, tables_dir))


def latest_position_per_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.latest_position_per_vessel(_silver(spark, tables_dir))


def speed_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.speed_percentiles_by_category(_silver(spark, tables_dir))


def approx_sog_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_sog_quantiles_by_category(_silver(spark, tables_dir))


def approx_daily_distinct_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_daily_distinct_vessels(_silver(spark, tables_dir))


def approx_heavy_hitter_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_heavy_hitter_vessels(_silver(spark, tables_dir))


# Tracks and fleet -----------------------------------------------------------------


def vessel_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.vessel_daily_distance(_stored_keys(spark, tables_dir))


def implied_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.implied_speed_outliers(_stored_keys(spark, tables_dir))


def speed_report_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.speed_report_consistency(
        _stored_silver(spark, tables_dir, "mmsi", "timestamp", "latitude", "longitude", "sog")
    )


def track_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.track_gaps(_stored_keys(spark, tables_dir))


def trip_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.trip_segmentation(_stored_keys(spark, tables_dir))


def draught_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.draught_change_events(_stored_silver(spark, tables_dir, "mmsi", "timestamp", "draught"))


def destination_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.destination_change_events(
        _stored_silver(spark, tables_dir, "mmsi", "timestamp", "destination", "eta")
    )


def reporting_interval_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.reporting_interval_stats(_silver_keys(spark, tables_dir))


def vessel_static_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.vessel_static_history(_silver(spark, tables_dir))


def vessel_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.vessel_identity_conflicts(_silver(spark, tables_dir))


def vessel_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.vessel_identity_components(_silver(spark, tables_dir))


def vessel_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.vessel_encounters(_silver_keys(spark, tables_dir))


def anchorage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.anchorage_clusters(_silver(spark, tables_dir))


def anchorage_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.anchorage_areas(_silver(spark, tables_dir, "mmsi", "latitude", "longitude", "sog"))


def ship_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.ship_category_classifier(_silver(spark, tables_dir))


def ship_category_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.ship_category_accuracy(_silver(spark, tables_dir))


def track_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.track_resampling(_stored_keys(spark, tables_dir))


# Ports and voyages ------------------------------------------------------------------

_TRACK = ["mmsi", "timestamp", "latitude", "longitude"]


def port_call_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return port_calls.port_call_events(_silver(spark, tables_dir, *_TRACK, "navigational_status"), ports(spark, tables_dir))


def port_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the port calls, then count the vessels in each port at any moment, for berth planning."""
    calls = port_calls.port_call_events(_silver(spark, tables_dir, *_TRACK, "navigational_status"), ports(spark, tables_dir))
    return port_calls.port_occupancy(stored(calls, "port-calls"))


def area_entry_exit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vessel enters or leaves the watched sea zones, for alerts and zone statistics."""
    return zones.area_entry_exit_events(_silver_keys(spark, tables_dir))


def port_to_port_voyages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the port calls, then the voyages between them."""
    silver = _stored_silver(spark, tables_dir, *_TRACK, "navigational_status")
    calls = stored(port_calls.port_call_events(silver, ports(spark, tables_dir)), "port-calls")
    return port_calls.port_to_port_voyages(silver, calls)


def destination_port_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return port_calls.destination_port_matching(_silver(spark, tables_dir), ports(spark, tables_dir))


def eta_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find port calls and named ports, then follow each voyage's stated ETA and destination."""
    silver = _stored_silver(spark, tables_dir, *_TRACK, "navigational_status", "destination", "eta_ts")
    harbours = ports(spark, tables_dir)
    calls = stored(port_calls.port_call_events(silver, harbours), "port-calls")
    named = stored(port_calls.destination_port_matching(silver, harbours), "named-ports")
    return port_calls.eta_revision_history(silver, calls, named)


# Refreshes in other forms -------------------------------------------------------------


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep silver and gold current one arrival day at a time; report table sizes after each day."""
    return gold_store.refresh_daily(_reports(spark, tables_dir), scratch_dir(spark, "gold-store"))


def refresh_in_table_format(
    spark: SparkSession, tables_dir: str, formats: tuple[str, ...] = ("parquet", "orc")
) -> DataFrame:
    """Run the full refresh once for each table format and report the tables' sizes."""
    reports, root = _reports(spark, tables_dir), scratch_dir(spark, "refresh-formats")
    counts = [(fmt, *count) for fmt in formats for count in pipeline.refresh(spark, reports, f"{root}/{fmt}", fmt=fmt)]
    return spark.createDataFrame(counts, "table_format string, table_name string, rows bigint")
