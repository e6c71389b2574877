"""The delivered report tables, read from a folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSITION_REPORTS = "position_reports"
REPORTS_V2 = "reports_v2"
FEED_LINES = "feed_lines"
PORTS = "ports"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed bulk feed: the 26 declared fields, then ``received_at``."""
    return read_input(spark, tables_dir, POSITION_REPORTS)


def reports_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed after the provider's format change (imo as text, a message type column)."""
    return read_input(spark, tables_dir, REPORTS_V2)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivery files as one row per physical line."""
    return read_input(spark, tables_dir, FEED_LINES)


def ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port reference: ``port_id``, name, country, position and other spellings of the name."""
    return read_input(spark, tables_dir, PORTS)
