"""Loading jobs: raw ingestion, multi-year backfill, incremental fact builds, day reads.

Raw loads copy source rows unchanged (no filter, cast or trim) into tables
partitioned by the calendar day of the pickup.  Whole-table replacement goes
through the versioned store, so a reader never sees half a load; partial
replacement (backfill, incremental builds) uses Spark's dynamic partition
overwrite, which swaps in only the day folders present in the new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.plans import models
from tripmart.plans.layers_sql import TRIP_LAYERS_SQL
from tripmart.plans.warehouse import FACT_CLUSTER, FACT_SCHEMA, TripWarehouse, day_filter, warehouse_for
from tripmart.schemas import FACT_COLUMNS, RAW_TRIP_COLUMNS, RAW_TRIPS_SCHEMA
from tripmart.sources.raw import raw_trips, raw_zones
from tripmart.sources.store import exists, new_run_id, write_day_partitioned, write_partitioned_clustered

RAW_DAY = "pickup_date"
RAW_TRIPS_STORED_SCHEMA = T.StructType([*RAW_TRIPS_SCHEMA.fields, T.StructField(RAW_DAY, T.DateType())])
# Landing table of the incremental build: partitioned by file month, then pickup day.
LANDING_SCHEMA = T.StructType(
    [f for f in RAW_TRIPS_SCHEMA.fields if f.name != "data_file_month"]
    + [T.StructField("data_file_month", T.LongType()), T.StructField(RAW_DAY, T.DateType())]
)


def ensure_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the catalog namespace ``name`` at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def register_table(df: DataFrame, name: str, path: str) -> None:
    """Give a stored version a name in the catalog; a table of that name moves to it in one step."""
    catalog = df.sparkSession.catalog
    if catalog.tableExists(name):
        df.sparkSession.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        catalog.refreshTable(name)
    else:
        catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """A day-partitioned raw trip table, its 19 loaded columns in load order."""
    return spark.read.schema(RAW_TRIPS_STORED_SCHEMA).parquet(path).select(*RAW_TRIP_COLUMNS)


def ingest_trips_year_in(wh: TripWarehouse, year: int) -> DataFrame:
    """Copy the year's trip source into the raw trips table, replacing it whole.

    The rows are written as a new version partitioned by pickup day and
    published in one step, so the previous load (of any year) disappears at
    once and a rerun of the same year gives the same table.
    """
    ensure_namespace(wh.spark, "tripmart_raw", f"{wh.root}/raw")
    run_id = new_run_id()
    path = wh.store.version_path("raw_trips", run_id)
    write_day_partitioned(raw_trips(wh.spark, wh.source_dir, year), path, "pickup_datetime", RAW_DAY, mode="errorifexists")
    wh.store.publish({"raw_trips": path}, run_id)
    register_table(wh.spark.read.schema(RAW_TRIPS_STORED_SCHEMA).parquet(path), "tripmart_raw.trips", path)
    return read_raw_trips(wh.spark, path)


def ingest_trips_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the 2023 trip records into the raw trips table, partitioned by pickup day."""
    return ingest_trips_year_in(warehouse_for(spark, source_dir), 2023)


def ingest_zones_in(wh: TripWarehouse) -> DataFrame:
    """Copy the zone lookup, duplicates kept, into the raw zones table, replacing it whole."""
    ensure_namespace(wh.spark, "tripmart_raw", f"{wh.root}/raw")
    zones = wh.replace_table(raw_zones(wh.spark, wh.source_dir), "raw_zones")
    register_table(zones, "tripmart_raw.taxi_zones", wh.store.current_path("raw_zones"))
    return zones


def ingest_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy zone id, name and borough into the raw zones table, duplicates kept, replaced whole."""
    return ingest_zones_in(warehouse_for(spark, source_dir))


def load_days(spark: SparkSession, source: DataFrame, dest: str) -> None:
    """Write raw rows into ``dest``, replacing only the pickup days present in ``source``."""
    write_day_partitioned(source, dest, "pickup_datetime", RAW_DAY, mode="overwrite", dynamic=True)


def backfill(spark: SparkSession, source_dir: str, years: Sequence[int], dest: str) -> DataFrame:
    """Load each year in order into one day-partitioned raw table at ``dest``.

    Each load replaces only the day partitions its own rows touch, so a day
    present in two years' sources keeps the rows of the later load.
    Rerunning gives the same table.  Returns rows per (file year, day).
    """
    for year in years:
        load_days(spark, raw_trips(spark, source_dir, year), dest)
    stored = spark.read.schema(RAW_TRIPS_STORED_SCHEMA).parquet(dest)
    return stored.groupBy("data_file_year", RAW_DAY).agg(F.count(F.lit(1)).alias("trips"))


def backfill_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill 2022 then 2023 into one raw table; trips per (file year, pickup day)."""
    wh = warehouse_for(spark, source_dir)
    dest = f"{wh.root}/backfill/{new_run_id()}/raw_trips"
    return backfill(spark, source_dir, [2022, 2023], dest)


# -- incremental fact ----------------------------------------------------------


def _done_months(spark: SparkSession, progress: str) -> set[int]:
    if not exists(spark, progress):
        return set()
    rows = spark.read.parquet(progress).select("data_file_month").distinct().collect()
    return {r["data_file_month"] for r in rows}


def incremental_fact(
    wh: TripWarehouse, workdir: str, months: Sequence[int] | None = None
) -> DataFrame:
    """Build the fact one monthly data file at a time; the result equals a full rebuild.

    For each month in ascending order: the month's raw rows are landed
    (partitioned by file month and pickup day, replacing that month's
    folders, so a rerun is idempotent); every pickup day the month touches
    is recomputed from all rows landed so far with the staging and
    enrichment rules, and those days replace theirs in the fact (dynamic
    partition overwrite).  A trip's key contains its pickup time, so a day
    holds all records of its trips and per-day recomputation is exact.
    Finished months are logged in ``workdir``; a restart skips them.
    """
    spark = wh.spark
    landing = f"{workdir}/landing"
    fact_path = f"{workdir}/fact_trips"
    progress = f"{workdir}/progress"
    raw = wh.raw_trips()
    if months is None:
        months = [r[0] for r in raw.select("data_file_month").distinct().orderBy("data_file_month").collect()]
    zones, small = wh.staged_zones(), wh.zones_small()
    done = _done_months(spark, progress)
    for month in sorted(months):
        if month in done:
            continue
        batch = raw.where(F.col("data_file_month") == F.lit(month)).withColumn(
            RAW_DAY, F.to_date("pickup_datetime")
        )
        (
            batch.hint("rebalance", "data_file_month", RAW_DAY)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("data_file_month", RAW_DAY)
            .parquet(landing)
        )
        landed = spark.read.schema(LANDING_SCHEMA).parquet(landing)
        touched = landed.where(F.col("data_file_month") == F.lit(month)).select(RAW_DAY).distinct()
        affected = landed.join(F.broadcast(touched), RAW_DAY, "left_semi").select(*RAW_TRIP_COLUMNS)
        rebuilt = models.enrich_trips(models.stage_trips(affected, ordered=small), zones, small)
        write_partitioned_clustered(
            rebuilt,
            fact_path,
            "pickup_date",
            FACT_CLUSTER,
            mode="overwrite",
            dynamic=True,
            dealt=small,
        )
        spark.createDataFrame([(int(month),)], "data_file_month bigint").write.mode("append").parquet(progress)
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path).select(*FACT_COLUMNS)


def incremental_fact_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the 2023 fact month by month, merging late records; equals the full fact."""
    wh = warehouse_for(spark, source_dir)
    return incremental_fact(wh, f"{wh.root}/incremental/{new_run_id()}")


def trips_for_day_in(wh: TripWarehouse, day) -> DataFrame:
    """Fact rows of one pickup day, read from that day's partition only."""
    return wh.fact().where(day_filter(day))


TRIPS_FOR_DAY = "2023-07-04"


def trips_for_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact trips picked up on 2023-07-04, pruned to that day's partition."""
    return trips_for_day_in(warehouse_for(spark, source_dir), TRIPS_FOR_DAY)


# -- expected-result SQL (DuckDB) ------------------------------------------------------

INGEST_TRIPS_YEAR_SQL = """
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code,
       store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       imp_surcharge, total_amount, pickup_location_id, dropoff_location_id, data_file_year, data_file_month
FROM yellow_trips_2023
"""

INGEST_ZONES_SQL = "SELECT zone_id, zone_name, borough FROM zone_geom"

BACKFILL_YEARS_SQL = """
WITH y23 AS (SELECT data_file_year, CAST(pickup_datetime AS DATE) AS pickup_date FROM yellow_trips_2023),
y22 AS (
    SELECT data_file_year, CAST(pickup_datetime AS DATE) AS pickup_date FROM yellow_trips_2022
    WHERE CAST(pickup_datetime AS DATE) NOT IN (SELECT pickup_date FROM y23)
)
SELECT data_file_year, pickup_date, count(*) AS trips FROM (SELECT * FROM y22 UNION ALL SELECT * FROM y23)
GROUP BY ALL
"""

INCREMENTAL_FACT_BY_MONTH_SQL = TRIP_LAYERS_SQL + "\nSELECT * FROM fact_trips"

TRIPS_FOR_DAY_SQL = TRIP_LAYERS_SQL + "\nSELECT * FROM fact_trips WHERE pickup_date = DATE '2023-07-04'"
