"""Structured Streaming versions of ingestion, staging and the daily mart.

Trip record files arrive in a folder; every job reads them with a declared
schema and keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.

* Ingestion appends to a day-partitioned Parquet table through the file
  sink, whose commit log makes the output exactly-once across restarts.
* Staging, the fact and the marts stay correct under late and out-of-order
  records: each micro-batch is a *delivery* (``plans.deliveries``) stored under
  its batch id, and the days it touches are computed anew from all rows delivered
  for them.  Both are published in one step, so a stop half-way changes nothing,
  and a batch that is replayed replaces itself.
* Arrival monitoring is a stateful streaming aggregation whose updated
  groups are logged per batch; the latest entry per group is the answer.
* Hourly counts use an event-time watermark: an hour is emitted once the
  watermark passes its end, and records arriving later are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.plans import models
from tripmart.plans.deliveries import DayTables, fact_tables
from tripmart.plans.warehouse import warehouse_for
from tripmart.session import configure
from tripmart.schemas import RAW_TRIP_COLUMNS, SOURCE_TRIPS_SCHEMA, STAGED_TRIP_COLUMNS
from tripmart.sources.store import TableStore, new_run_id

DAY = "pickup_date"


def trip_file_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Trip records in ``folder`` as a stream of the 19 loaded columns.

    What matches ``pattern`` may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(SOURCE_TRIPS_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}").select(*RAW_TRIP_COLUMNS)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- ingestion -----------------------------------------------------------------


def ingest_stream(stream: DataFrame, dest: str, checkpoint: str) -> None:
    """Append streamed raw rows to a day-partitioned table, exactly once across restarts.

    Each batch is dealt out by day, so that a task sorts and writes the rows of few days.
    """
    out = stream.withColumn(DAY, F.to_date("pickup_datetime")).repartition(DAY)
    _run(out.writeStream.format("parquet").option("path", dest).partitionBy(DAY), checkpoint)


def read_ingested(spark: SparkSession, dest: str) -> DataFrame:
    """The ingested raw table (only files committed by the stream), 19 loaded columns."""
    return spark.read.parquet(dest).select(*RAW_TRIP_COLUMNS)


# -- tables that follow the stream ---------------------------------------------------


def _staged_days(raw: DataFrame) -> DataFrame:
    return models.stage_trips(raw).withColumn(DAY, F.to_date("pickup_datetime"))


def staged_tables(spark: SparkSession, path: str) -> DayTables:
    """The staged trips in the table folder ``path``, kept by pickup day."""
    return DayTables(TableStore(spark, path), {"stage_trips": _staged_days})


def deliver_stream(stream: DataFrame, deliver: Callable[[DataFrame, str], set[str]], checkpoint: str) -> list[set[str]]:
    """Hand each micro-batch over as a delivery; returns the days that each one touched.

    A delivery is named after the stream's checkpoint and the batch, so a replayed batch has
    the same name, and several streams can feed one table.
    """
    touched = []
    stream_name = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        touched.append(deliver(batch, f"{stream_name}-{batch_id}"))

    _run(stream.writeStream.foreachBatch(batch_fn), checkpoint)
    return touched


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """The staged trips that ``stage_stream`` keeps in this folder."""
    return staged_tables(spark, staged_path).read("stage_trips").select(*STAGED_TRIP_COLUMNS)


def stage_stream(stream: DataFrame, staged_path: str, checkpoint: str) -> None:
    """Keep a staged trip table current: cheapest record per trip, whatever the arrival order."""
    deliver_stream(stream, staged_tables(stream.sparkSession, staged_path).deliver, checkpoint)


def daily_metrics_stream(stream: DataFrame, zones: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Keep a trip fact and its daily mart current in the table folder ``path``; returns the mart."""
    tables = fact_tables(TableStore(stream.sparkSession, path), zones, daily=True)
    deliver_stream(stream, tables.deliver, checkpoint)
    return tables.read("daily_metrics")


# -- monitoring --------------------------------------------------------------------


ARRIVALS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("pickup_location_id", T.StringType()),
        T.StructField("data_file_month", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("last_pickup", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def arrivals_stream(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Running record counts and latest pickup per (pickup zone, file month).

    A stateful streaming aggregation in update mode; each batch's updated
    groups are written to a log partitioned by batch id (a replayed batch
    rewrites its own folder).
    """
    counts = stream.groupBy("pickup_location_id", "data_file_month").agg(
        F.count(F.lit(1)).alias("records"), F.max("pickup_datetime").alias("last_pickup")
    )

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    _run(counts.writeStream.outputMode("update").foreachBatch(batch_fn), checkpoint)


def latest_arrivals(spark: SparkSession, log_path: str) -> DataFrame:
    """The current count per group: its entry of the latest batch that updated it."""
    log = spark.read.schema(ARRIVALS_LOG_SCHEMA).parquet(log_path)
    latest = log.groupBy("pickup_location_id", "data_file_month").agg(
        F.max_by(F.struct("records", "last_pickup"), "batch_id").alias("s")
    )
    return latest.select("pickup_location_id", "data_file_month", "s.records", "s.last_pickup")


def hourly_counts_stream(stream: DataFrame, dest: str, checkpoint: str, lateness: str = "2 hours") -> None:
    """Pickups per event-time hour, each hour emitted once the watermark passes it.

    Records older than the watermark when they arrive are dropped.  The
    output is append-only (file sink), one row per closed hour.
    """
    # Watermarks need a zoned timestamp; the session works in UTC, so the
    # wall-clock values are unchanged by the casts.
    events = stream.withColumn("__event_time", F.col("pickup_datetime").cast("timestamp"))
    hourly = (
        events.withWatermark("__event_time", lateness)
        .groupBy(F.window("__event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
            "trips",
        )
    )
    _run(hourly.writeStream.format("parquet").outputMode("append").option("path", dest), checkpoint)


# -- jobs over a source folder -------------------------------------------------------


def _stream_dirs(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    configure(spark)
    base = f"{warehouse_for(spark, source_dir).root}/streams/{name}/{new_run_id()}"
    return f"{base}/out", f"{base}/checkpoint"


def _source_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_file_stream(spark, source_dir, "yellow_trips_2023*.parquet")


def streaming_ingest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the 2023 trip files into a day-partitioned raw table; read it back."""
    out, ckpt = _stream_dirs(spark, source_dir, "ingest")
    ingest_stream(_source_stream(spark, source_dir), out, ckpt)
    return read_ingested(spark, out)


def streaming_stage_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the 2023 trips as they stream in; read the staged table back."""
    out, ckpt = _stream_dirs(spark, source_dir, "stage")
    stage_stream(_source_stream(spark, source_dir), out, ckpt)
    return read_staged(spark, out)


def streaming_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the daily mart current while the 2023 trips stream in; read it back by date."""
    out, ckpt = _stream_dirs(spark, source_dir, "daily")
    zones = warehouse_for(spark, source_dir).staged_zones()
    return daily_metrics_stream(_source_stream(spark, source_dir), zones, out, ckpt).orderBy(DAY)


def streaming_arrivals_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw record arrivals per pickup zone and file month, from the stream."""
    out, ckpt = _stream_dirs(spark, source_dir, "arrivals")
    arrivals_stream(_source_stream(spark, source_dir), out, ckpt)
    return latest_arrivals(spark, out)


def streaming_hourly_counts_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed event-time hours of pickups from the stream, with a two-hour lateness allowance."""
    out, ckpt = _stream_dirs(spark, source_dir, "hourly")
    hourly_counts_stream(_source_stream(spark, source_dir), out, ckpt)
    return spark.read.parquet(out)


# -- expected-result SQL (DuckDB) --------------------------------------------------------

STREAMING_ARRIVALS_BY_ZONE_SQL = """
SELECT pickup_location_id, data_file_month, count(*) AS records, max(pickup_datetime) AS last_pickup
FROM yellow_trips_2023 GROUP BY ALL
"""
