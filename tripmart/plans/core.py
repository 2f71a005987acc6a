"""Jobs of the core pipeline, each a function of (spark, source folder).

Each returns a DataFrame.  Stored models (fact, dimension, marts) are written
as a new table version, published, and returned as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import models
from tripmart.plans.layers_sql import TRIP_LAYERS_SQL, mean_r, speed_r1, sum_r2
from tripmart.plans.warehouse import fact_of, warehouse_for
from tripmart.sources.store import new_run_id


def stage_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned 2023 trips: one cheapest valid record per trip key."""
    return warehouse_for(spark, source_dir).staged_trips()


def stage_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """One zone row per zone id, the first by name."""
    return warehouse_for(spark, source_dir).staged_zones()


def enrich_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips with surrogate key, zone and code labels, speed, tip percentage and date parts."""
    return warehouse_for(spark, source_dir).enriched_trips()


def fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored trip fact (day partitions, clustered), publish it, read it back."""
    wh = warehouse_for(spark, source_dir)
    run_id = new_run_id()
    path = wh.write_fact(run_id)
    wh.store.publish({"fact_trips": path}, run_id)
    return wh.read_fact(path)


def dim_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored zone dimension with its airport flag (type 1: replaced in full)."""
    wh = warehouse_for(spark, source_dir)
    return wh.replace_table(models.dim_zones(wh.staged_zones()), "dim_zones")


def daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the daily mart over the stored fact; ordered by date."""
    wh = warehouse_for(spark, source_dir)
    stored = wh.replace_table(models.daily_metrics(wh.fact()), "daily_metrics")
    return stored.orderBy("pickup_date")


def zone_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the per-pickup-zone mart; highest revenue first."""
    wh = warehouse_for(spark, source_dir)
    stored = wh.replace_table(models.zone_performance(wh.fact()), "zone_performance")
    return stored.orderBy(stored["total_revenue"].desc(), stored["zone_id"])


def dropoff_zone_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone measures on the dropoff role, over the stored fact."""
    return models.dropoff_zone_performance(fact_of(spark, source_dir))


# Expected-result SQL (DuckDB) of the jobs above, over source views named
# yellow_trips_2023 and zone_geom.
STAGE_TRIPS_SQL = TRIP_LAYERS_SQL + "\nSELECT * FROM stage_trips"
STAGE_ZONES_SQL = TRIP_LAYERS_SQL + "\nSELECT * FROM stage_zones"
ENRICH_TRIPS_SQL = TRIP_LAYERS_SQL + "\nSELECT * FROM enrich_trips"
FACT_TRIPS_SQL = TRIP_LAYERS_SQL + "\nSELECT * FROM fact_trips"
DIM_ZONES_SQL = TRIP_LAYERS_SQL + "\nSELECT * FROM dim_zones"

DAILY_METRICS_SQL = (
    TRIP_LAYERS_SQL
    + f"""
SELECT pickup_date, pickup_year, pickup_month,
       count(*) AS total_trips,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       {sum_r2("trip_distance")} AS total_miles,
       {mean_r("trip_distance", 2)} AS avg_trip_distance_miles,
       {mean_r("trip_duration_minutes", 1, hundredths=False)} AS avg_trip_duration_minutes,
       {speed_r1("avg_speed_mph")} AS avg_speed_mph,
       {sum_r2("total_amount")} AS total_revenue,
       {mean_r("total_amount", 2)} AS avg_fare_per_trip,
       {sum_r2("tip_amount")} AS total_tips,
       {mean_r("tip_pct", 2)} AS avg_tip_pct,
       count(*) FILTER (WHERE payment_type_name = 'Credit card') AS credit_card_trips,
       count(*) FILTER (WHERE payment_type_name = 'Cash') AS cash_trips
FROM fact_trips
GROUP BY pickup_date, pickup_year, pickup_month
ORDER BY pickup_date
"""
)


def _location_performance_sql(role: str, other: str, top_col: str) -> str:
    from tripmart.plans.layers_sql import cents, div_round

    return (
        TRIP_LAYERS_SQL
        + f""",
counts AS (
    SELECT {role}_location_id AS zone_id, {other}_borough AS b, count(*) AS n
    FROM fact_trips GROUP BY ALL
),
top AS (
    SELECT zone_id, b AS top_b FROM counts
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY n DESC, b IS NULL, b) = 1
)
SELECT f.{role}_location_id AS zone_id, f.{role}_zone_name AS zone_name, f.{role}_borough AS borough,
       count(*) AS total_trips,
       {sum_r2("total_amount")} AS total_revenue,
       {mean_r("total_amount", 2)} AS avg_revenue_per_trip,
       {div_round(f"sum({cents('total_amount')})", f"sum({cents('trip_distance')})", 2)} AS revenue_per_mile,
       {mean_r("trip_distance", 2)} AS avg_trip_distance_miles,
       {mean_r("trip_duration_minutes", 1, hundredths=False)} AS avg_trip_duration_minutes,
       {speed_r1("avg_speed_mph")} AS avg_speed_mph,
       {mean_r("tip_pct", 2)} AS avg_tip_pct,
       any_value(t.top_b) AS {top_col}
FROM fact_trips f LEFT JOIN top t ON f.{role}_location_id IS NOT DISTINCT FROM t.zone_id
GROUP BY f.{role}_location_id, f.{role}_zone_name, f.{role}_borough
ORDER BY total_revenue DESC, zone_id
"""
    )


ZONE_PERFORMANCE_SQL = _location_performance_sql("pickup", "dropoff", "top_dropoff_borough")
DROPOFF_ZONE_PERFORMANCE_SQL = _location_performance_sql("dropoff", "pickup", "top_pickup_borough")
