"""Streaming jobs: exactly-once ingestion across restarts, late cheaper records, watermarks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import golden
from tripmart.plans import models
from tripmart.schemas import RAW_TRIP_COLUMNS, SOURCE_TRIPS_SCHEMA
from tripmart.sources.raw import raw_trips
from tripmart.streaming import jobs


def _write_file(df, folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file named ``name`` in ``folder`` (an arriving data file)."""
    tmp = f"{folder}/_tmp_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def _as_source(df):
    return df.withColumn("airport_fee", F.lit(None).cast("decimal(38,9)")).select(*SOURCE_TRIPS_SCHEMA.fieldNames())


def test_ingestion_is_exactly_once_across_restarts(spark, sf_small, scratch):
    src = raw_trips(spark, sf_small, 2023)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    months = [r[0] for r in src.select("data_file_month").distinct().collect()]
    first, rest = months[: len(months) // 2], months[len(months) // 2 :]
    for m in first:
        _write_file(_as_source(src.where(F.col("data_file_month") == m)), landing, f"trips_{m:02d}.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.ingest_stream(jobs.trip_file_stream(spark, landing), out, ckpt)
    jobs.ingest_stream(jobs.trip_file_stream(spark, landing), out, ckpt)
    for m in rest:
        _write_file(_as_source(src.where(F.col("data_file_month") == m)), landing, f"trips_{m:02d}.parquet")
    jobs.ingest_stream(jobs.trip_file_stream(spark, landing), out, ckpt)
    got = jobs.read_ingested(spark, out)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_a_batch_of_many_files_adds_one_file_to_each_day(spark, sf_small, scratch):
    days = raw_trips(spark, sf_small, 2023).where("pickup_datetime >= '2023-03-01' AND pickup_datetime < '2023-03-08'")
    _as_source(days).repartition(6).write.parquet(f"{scratch}/landing")
    jobs.ingest_stream(jobs.trip_file_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt")
    files = [len([f for f in os.listdir(f"{scratch}/out/{d}") if f.endswith(".parquet")]) for d in os.listdir(f"{scratch}/out") if d.startswith("pickup_date=")]
    assert files and set(files) == {1}


def test_cheaper_record_arriving_later_replaces_the_trip(spark, scratch):
    raw = golden.raw_trips(spark)
    dearer = raw.where(F.col("fare_amount") == 55)
    rest = raw.where(F.col("fare_amount") != 55)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    staged_path, ckpt = f"{scratch}/staged", f"{scratch}/ckpt"
    _write_file(_as_source(dearer), landing, "a.parquet")
    jobs.stage_stream(jobs.trip_file_stream(spark, landing), staged_path, ckpt)
    assert jobs.read_staged(spark, staged_path).first()["fare_amount"] == 55.0
    _write_file(_as_source(rest), landing, "b.parquet")
    jobs.stage_stream(jobs.trip_file_stream(spark, landing), staged_path, ckpt)
    got = jobs.read_staged(spark, staged_path)
    want = models.stage_trips(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermark_drops_records_that_arrive_too_late(spark, scratch):
    base = golden.raw_trips(spark).where(F.col("fare_amount") == 50).select(*RAW_TRIP_COLUMNS)

    def at(ts):
        return base.withColumn("pickup_datetime", F.lit(ts).cast("timestamp_ntz"))

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out, ckpt = f"{scratch}/hours", f"{scratch}/ckpt"
    _write_file(_as_source(at(dt.datetime(2023, 1, 1, 10, 5)).unionByName(at(dt.datetime(2023, 1, 1, 15, 0)))), landing, "a.parquet")
    jobs.hourly_counts_stream(jobs.trip_file_stream(spark, landing), out, ckpt)
    # Made-up late record for the 10:00 hour, arriving after the watermark passed it.
    _write_file(_as_source(at(dt.datetime(2023, 1, 1, 10, 30)).unionByName(at(dt.datetime(2023, 1, 1, 20, 0)))), landing, "b.parquet")
    jobs.hourly_counts_stream(jobs.trip_file_stream(spark, landing), out, ckpt)
    hours = {r["hour_start"]: r["trips"] for r in spark.read.parquet(out).collect()}
    assert hours[dt.datetime(2023, 1, 1, 10, 0)] == 1
    assert hours[dt.datetime(2023, 1, 1, 15, 0)] == 1


def test_daily_mart_absorbs_late_records_from_later_files(spark, sf_small, scratch):
    src = raw_trips(spark, sf_small, 2023)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    zones = models.stage_zones(
        spark.read.parquet(f"{sf_small}/zone_geom.parquet").select("zone_id", "zone_name", "borough")
    )
    for low, high in ((1, 5), (6, 9), (10, 12)):
        _write_file(_as_source(src.where(F.col("data_file_month").between(low, high))), landing, f"trips_{low:02d}.parquet")
        got = jobs.daily_metrics_stream(jobs.trip_file_stream(spark, landing), zones, f"{scratch}/tables", f"{scratch}/ckpt")
    want = models.daily_metrics(models.enrich_trips(models.stage_trips(src), zones))
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_that_was_half_written_is_replayed_whole(spark, scratch):
    raw = golden.raw_trips(spark)
    landing, staged_path, ckpt = f"{scratch}/landing", f"{scratch}/staged", f"{scratch}/ckpt"
    os.makedirs(landing)
    _write_file(_as_source(raw.where("fare_amount = 55")), landing, "a.parquet")
    jobs.stage_stream(jobs.trip_file_stream(spark, landing), staged_path, ckpt)
    _write_file(_as_source(raw.where("fare_amount <> 55")), landing, "b.parquet")
    tables = jobs.staged_tables(spark, staged_path)

    def stopped(batch, name):
        def stop():
            raise RuntimeError("stopped")

        return tables.deliver(batch, name, before_publishing=stop)

    with pytest.raises(StreamingQueryException):
        jobs.deliver_stream(jobs.trip_file_stream(spark, landing), stopped, ckpt)
    assert [r["fare_amount"] for r in jobs.read_staged(spark, staged_path).collect()] == [55.0]
    jobs.stage_stream(jobs.trip_file_stream(spark, landing), staged_path, ckpt)
    got, want = jobs.read_staged(spark, staged_path), models.stage_trips(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_folder_of_part_files_gives_the_same_rows(spark, sf_small, scratch):
    one = spark.read.parquet(f"{sf_small}/yellow_trips_2023.parquet")
    one.repartition(3).write.parquet(f"{scratch}/in/yellow_trips_2023.parquet")
    stream = jobs.trip_file_stream(spark, f"{scratch}/in", "yellow_trips_2023*.parquet")
    jobs.ingest_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    assert jobs.read_ingested(spark, f"{scratch}/out").count() == one.count()
