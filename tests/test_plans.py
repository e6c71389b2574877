"""Physical plans: no Python evaluation, filters and column pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from vessel_lake import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["bronze_to_silver", "dim_ship_type", "hourly_traffic", "vessel_daily_distance", "snowflake_daily_report", "fleet_profile"],
)
def test_no_python_in_plans(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["track_gaps", "vessel_daily_distance", "grid_density_daily", "vessel_encounters"])
def test_key_only_jobs_read_only_key_columns(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    schemas = [part.split(">")[0] for part in text.split("ReadSchema: struct<")[1:]]
    assert schemas
    for schema in schemas:
        assert {c.split(":")[0] for c in schema.split(",")} <= {"timestamp", "mmsi", "latitude", "longitude"}


def test_part_of_silver_reads_no_later_columns(spark, sf_small):
    text = plan(jobs._silver(spark, sf_small, "mmsi", "latitude", "longitude", "sog"))
    (schema,) = [part.split(">")[0] for part in text.split("ReadSchema: struct<")[1:]]
    assert "sog" in schema and not {"cog", "name", "destination"} & {c.split(":")[0] for c in schema.split(",")}


def test_required_filter_reaches_the_scan(spark, sf_small):
    text = plan(jobs.hourly_traffic(spark, sf_small))
    assert "PushedFilters: [IsNotNull(mmsi)" in text


def test_area_filter_reaches_the_scan(spark, sf_small):
    text = plan(jobs.area_time_window_reports(spark, sf_small))
    assert "GreaterThanOrEqual(latitude,55.0)" in text and "LessThanOrEqual(longitude,12.0)" in text


@pytest.mark.parametrize("name", ["track_gaps", "trip_segmentation", "vessel_daily_distance", "category_share_trend"])
def test_the_feed_is_read_once(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    assert text.count("position_reports.parquet") <= 1
