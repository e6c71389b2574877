"""Structured Streaming jobs over landed report files.

Every job keeps its progress in a checkpoint folder, so stopping and restarting resumes
where it left off. Bronze ingest uses the Parquet file sink, whose commit log writes each
micro-batch exactly once. The silver-side jobs merge each micro-batch into keyed tables
inside ``foreachBatch``; those merges are idempotent, so a micro-batch replayed after a
failure leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import categorize, parse_report_time
from ..plans import incremental, layers
from ..schemas import RAW_SCHEMA
from ..session import use_utc
from ..sources import finish_replacement, read_feed_csv, read_table, replace_table, table_schema

# The delivered feed: the 26 declared fields, then the arrival time.
FEED_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("received_at", T.TimestampType(), True)])

AVAILABLE_NOW = {"availableNow": True}


def report_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, schema: T.StructType = FEED_SCHEMA
) -> DataFrame:
    """Landed Parquet report files as a stream, oldest file first."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def feed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed comma-separated delivery files as a stream, read under the declared schema."""
    use_utc(spark)
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    return read_feed_csv(spark, landing_dir, stream=True, **limit)


def _start(writer, trigger: dict) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def start_bronze_ingest(
    stream: DataFrame, bronze_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each micro-batch of reports to bronze exactly once (Parquet file sink)."""
    writer = (
        layers.bronze(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", bronze_path)
    )
    return _start(writer.outputMode("append"), trigger)


def _foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def late_flag(received_at, report_time, max_delay_hours: float) -> F.Column:
    """Received more than ``max_delay_hours`` after its report time (early arrivals are not late)."""
    delay = F.unix_micros(received_at) - F.unix_micros(report_time)
    return F.coalesce(delay > F.lit(int(max_delay_hours * 3_600_000_000)), F.lit(False))


def start_silver_with_late_cutoff(
    stream: DataFrame,
    silver_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_delay_hours: float = 24.0,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert on-time reports into silver by report key; route late ones to a quarantine table.

    A report with mmsi and time is late when it arrives more than ``max_delay_hours`` after
    its report time. Late rows are written unchanged, one folder per micro-batch, so a
    replayed micro-batch overwrites its own output instead of adding to it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        report_time = parse_report_time(F.col("timestamp"))
        late = (
            F.col("mmsi").isNotNull()
            & report_time.isNotNull()
            & late_flag(F.col("received_at"), report_time, max_delay_hours)
        )
        flagged = batch.withColumn("_late", late).cache()
        flagged.where("_late").drop("_late").write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        incremental.merge_batch(layers.bronze(flagged.where(~F.col("_late"))), silver_path)
        flagged.unpersist()

    return _foreach_batch(stream, handle, checkpoint, trigger)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """All late reports routed to quarantine, without the micro-batch folder column."""
    if table_schema(spark, quarantine_path) is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return read_table(spark, quarantine_path).drop("batch_id")


LATEST_COLUMNS = ["mmsi", "timestamp", "latitude", "longitude", "sog", "cog", "heading", "navigational_status"]


def start_latest_position(
    stream: DataFrame, silver_path: str, latest_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep a table of each vessel's latest silver report, updated every micro-batch.

    Each micro-batch is merged into silver first; then, for every vessel in the batch, the
    stored survivor of the batch's greatest report key competes with the vessel's current
    latest row, and the greater key wins. A late arrival with an older key never replaces
    a newer position.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = layers.require(layers.bronze(batch)).cache()
        hours = incremental.merge_batch(fresh, silver_path)
        if not hours:
            fresh.unpersist()
            return
        key = F.struct("timestamp", "latitude", "longitude")
        best = fresh.groupBy("mmsi").agg(F.max(key).alias("_k")).select(
            "mmsi", F.col("_k.timestamp").alias("timestamp"), F.col("_k.latitude").alias("latitude"),
            F.col("_k.longitude").alias("longitude"),
        )
        silver = incremental.stored_reports(spark, silver_path, hours)
        cond = [best[c].eqNullSafe(silver[c]) for c in ["mmsi", "timestamp", "latitude", "longitude"]]
        candidates = best.join(silver, cond).select(*[silver[c] for c in LATEST_COLUMNS])
        candidates = candidates.withColumn("_fresh", F.lit(1))
        finish_replacement(spark, latest_path)
        if table_schema(spark, latest_path) is not None:
            current = read_table(spark, latest_path).select(*LATEST_COLUMNS).withColumn("_fresh", F.lit(0))
            candidates = candidates.unionByName(current)
        # The greater key wins; for an equal key the freshly merged survivor wins.
        ranked = F.struct(key.alias("k"), F.col("_fresh").alias("f"), F.struct(*LATEST_COLUMNS).alias("row"))
        latest = (
            candidates.groupBy("mmsi")
            .agg(F.max(ranked).alias("_w"))
            .select(*[F.col("_w.row")[c].alias(c) for c in LATEST_COLUMNS])
        )
        replace_table(latest, latest_path)
        fresh.unpersist()

    return _foreach_batch(stream, handle, checkpoint, trigger)


def start_hourly_category_counts(
    stream: DataFrame, silver_path: str, counts_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain report and vessel counts per report hour and ship type category.

    Each micro-batch is merged into silver, then the counts of every report hour the batch
    touched are recomputed from silver and replace those hours only, so late rows of any
    age update their hour and repeated receptions count once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hours = incremental.merge_batch(layers.bronze(batch), silver_path)
        if not hours:
            return
        silver = incremental.stored_reports(spark, silver_path, hours)
        per_vessel = silver.groupBy(
            incremental.PARTITION, F.date_trunc("hour", "timestamp").alias("hour"), categorize(F.col("ship_type")).alias("category"), "mmsi"
        ).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_vessel.groupBy(incremental.PARTITION, "hour", "category").agg(
            F.sum("_n").cast("long").alias("reports"), F.count("mmsi").alias("vessels")
        ).select("hour", "category", "reports", "vessels", incremental.PARTITION)
        incremental.replace_hours(counts, counts_path)

    return _foreach_batch(stream, handle, checkpoint, trigger)


TRIP_COLUMNS = ["mmsi", "start_time", "end_time", "reports"]
_OPEN_TRIPS = "mmsi long, start_time timestamp, end_time timestamp, reports long, latitude double, longitude double"


def start_trip_sessions(
    stream: DataFrame,
    trips_path: str,
    open_path: str,
    checkpoint: str,
    max_silence_minutes: int = 60,
    max_delay_hours: int = 24,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write each trip once, as soon as no report can extend it.

    Trips are split by silences of more than ``max_silence_minutes``, and reports that arrive more than
    ``max_delay_hours`` after their time take no part. So a trip has ended when a report of any vessel arrives later than
    both together after the trip's last report. Reports must arrive in order of ``received_at``.

    Between micro-batches, ``open_path`` keeps the report keys that a repeated reception can still name, and one
    row for the older part of each open trip. It holds two states in turn: a replayed micro-batch
    reads the state before it again and replaces its own output, so nothing is lost or repeated.
    """
    delay = max_delay_hours * 3_600_000_000
    silence = max_silence_minutes * 60_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("timestamp", parse_report_time(F.col("timestamp")))
        on_time = layers.require(rows.where(~late_flag(F.col("received_at"), F.col("timestamp"), max_delay_hours)))
        pieces = on_time.select(
            "mmsi", F.col("timestamp").alias("start_time"), F.col("timestamp").alias("end_time"),
            F.lit(1).cast("long").alias("reports"), "latitude", "longitude",
        )
        if batch_id:
            pieces = pieces.union(spark.read.schema(_OPEN_TRIPS).parquet(f"{open_path}/state={(batch_id - 1) % 2}"))
        now = batch.agg(F.unix_micros(F.max("received_at"))).first()[0] or 0
        pieces = pieces.distinct().cache()
        settled = F.unix_micros("end_time") < now - delay
        # Rows of one vessel and minute are joined first, so a busy radio id is reduced before the shuffle.
        minutes = pieces.where(settled).groupBy("mmsi", F.date_trunc("minute", "start_time").alias("_minute")).agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("reports").alias("reports")
        )
        reach = (F.unix_micros("end_time") - F.unix_micros("start_time") + silence + 1).cast("decimal(18, 0)") / 1_000_000
        session = F.session_window("start_time", F.make_interval(secs=reach.cast("decimal(18, 6)")))
        trips = minutes.groupBy("mmsi", session).agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("reports").alias("reports")
        ).select(*TRIP_COLUMNS).cache()
        ended = F.unix_micros("end_time") < now - delay - silence
        trips.where(ended).write.mode("overwrite").parquet(f"{trips_path}/batch_id={batch_id}")
        older = trips.where(~ended).select("*", F.lit(None).cast("double"), F.lit(None).cast("double"))
        pieces.where(~settled).union(older).write.mode("overwrite").parquet(f"{open_path}/state={batch_id % 2}")
        trips.unpersist()
        pieces.unpersist()

    # A micro-batch is read in full by each step that uses it, so it is given only the columns that count.
    needed = stream.select("received_at", "timestamp", "mmsi", "latitude", "longitude")
    return _foreach_batch(needed, handle, checkpoint, trigger)


def read_ended_trips(spark: SparkSession, trips_path: str) -> DataFrame:
    """All trips that have ended so far."""
    if table_schema(spark, trips_path) is None:
        return spark.createDataFrame([], _OPEN_TRIPS).select(*TRIP_COLUMNS)
    return read_table(spark, trips_path).select(*TRIP_COLUMNS)


def read_hourly_category_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return read_table(spark, counts_path).select("hour", "category", "reports", "vessels")


def read_latest_positions(spark: SparkSession, latest_path: str) -> DataFrame:
    return read_table(spark, latest_path).select(*LATEST_COLUMNS)


__all__ = [
    "FEED_SCHEMA",
    "feed_file_stream",
    "read_ended_trips",
    "read_hourly_category_counts",
    "read_latest_positions",
    "read_quarantine",
    "report_stream",
    "start_bronze_ingest",
    "start_hourly_category_counts",
    "start_latest_position",
    "start_silver_with_late_cutoff",
    "start_trip_sessions",
]
