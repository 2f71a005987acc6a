"""Fleet planning and meter review over the stored trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import exact_decimal, sum_exact, sum_rounded
from tripmart.plans.layers_sql import TRIP_LAYERS_SQL
from tripmart.plans.warehouse import fact_of, warehouse_for

#: Dollars that a total may exceed its listed parts by: a charge without a column of its own.
CONGESTION_CHARGE = 2.5
#: A trip is believed up to this many times the median speed of its hour of the day.
BELIEVED_SPEED = 5
_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "imp_surcharge"]


def fare_component_gaps_of(fact: DataFrame) -> DataFrame:
    """Per month and vendor, trips whose total is further from the sum of its parts than the congestion charge."""
    gap = exact_decimal("total_amount")
    for part in _PARTS:
        gap = gap - F.coalesce(exact_decimal(part), F.lit(0))
    gaps = fact.select("pickup_year", "pickup_month", "vendor_id", gap.alias("gap"))
    return (
        gaps.where(F.abs("gap") > F.lit(CONGESTION_CHARGE).cast("decimal(9, 2)"))
        .groupBy("pickup_year", "pickup_month", "vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"), sum_rounded("gap", 2).alias("total_gap"))
    )


def _second(c: str) -> "F.Column":
    return F.unix_seconds(F.col(c).cast("timestamp"))


def next_pickup_wait_of(fact: DataFrame) -> DataFrame:
    """Per dropoff zone and hour, the median wait until the next pickup in that zone.

    Pickups and dropoffs meet within a zone's day, so a busy zone is spread over many tasks.
    A dropoff after the last pickup of its day waits for the first one of the zone's next day
    that has any. Trips without a dropoff zone wait for nobody.
    """
    pickups = fact.where("pickup_location_id IS NOT NULL").select(
        F.col("pickup_location_id").alias("zone"), F.col("pickup_datetime").alias("at"), F.lit(0).alias("dropoff")
    )
    dropoffs = fact.select(F.col("dropoff_location_id").alias("zone"), F.col("dropoff_datetime").alias("at"), F.lit(1).alias("dropoff"))
    moments = (
        pickups.unionByName(dropoffs)
        .groupBy("zone", F.to_date("at").alias("day"), F.hour("at").alias("hour"), _second("at").alias("at"))
        .agg(F.sum("dropoff").alias("dropoffs"), F.min(F.when(F.col("dropoff") == 0, _second("at"))).alias("pickup"))
    )
    days = moments.groupBy("zone", "day").agg(F.min("pickup").alias("first"))
    later_days = Window.partitionBy("zone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("zone").alias("z"), F.col("day").alias("d"), F.min("first").over(later_days).alias("later"))
    rest_of_day = Window.partitionBy("zone", "day").orderBy(F.desc("at"))
    waits = (
        moments.withColumn("next", F.min("pickup").over(rest_of_day))
        .where("dropoffs > 0")
        .join(days, F.col("zone").eqNullSafe(F.col("z")) & (F.col("day") == F.col("d")))
        .withColumn("wait", F.coalesce("next", "later") - F.col("at"))
    )
    return waits.groupBy(F.col("zone").alias("dropoff_location_id"), F.col("hour").cast("bigint").alias("dropoff_hour")).agg(
        F.sum("dropoffs").alias("dropoffs"),
        F.sum(F.when(F.col("wait").isNull(), F.col("dropoffs")).otherwise(0)).alias("unserved"),
        (F.percentile("wait", F.lit(0.5), F.col("dropoffs")) / 60).alias("median_wait_minutes"),
    )


def peak_trips_in_progress_of(fact: DataFrame) -> DataFrame:
    """Per day, the most trips under way at one moment, and the earliest such moment.

    A trip counts from its pickup to just before its dropoff, on each day that it touches. Days
    are independent of each other, and each has at most one row per second.
    """
    last_day = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 SECOND"))
    trips = fact.select(
        "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(F.to_date("pickup_datetime"), last_day)).alias("day")
    )
    start = F.greatest("pickup_datetime", F.col("day").cast("timestamp_ntz"))
    ends = F.when(F.to_date("dropoff_datetime") == F.col("day"), F.col("dropoff_datetime"))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("by"))
    changes = trips.select("day", F.explode(F.array(change(start, 1), change(ends, -1))).alias("c")).select("day", "c.*")
    steps = changes.where("at IS NOT NULL").groupBy("day", "at").agg(F.sum("by").alias("by"))
    under_way = steps.select("day", "at", F.sum("by").over(Window.partitionBy("day").orderBy("at")).alias("trips"))
    return under_way.groupBy("day").agg(
        F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at")
    )


def fare_component_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose total isn't explained by its parts, per month and vendor."""
    return fare_component_gaps_of(fact_of(spark, source_dir))


def next_pickup_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long a driver waits for the next passenger where a trip ended, per zone and hour."""
    return next_pickup_wait_of(fact_of(spark, source_dir))


def peak_trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many cars each day needed at once, and when."""
    return peak_trips_in_progress_of(fact_of(spark, source_dir))


# -- expected-result SQL (DuckDB) ------------------------------------------------------

FARE_COMPONENT_GAPS_SQL = TRIP_LAYERS_SQL + """,
gaps AS (
    SELECT pickup_year, pickup_month, vendor_id,
           CAST(round(100 * total_amount) AS BIGINT) - CAST(round(100 * coalesce(fare_amount, 0)) AS BIGINT)
           - CAST(round(100 * coalesce(extra, 0)) AS BIGINT) - CAST(round(100 * coalesce(mta_tax, 0)) AS BIGINT)
           - CAST(round(100 * coalesce(tip_amount, 0)) AS BIGINT) - CAST(round(100 * coalesce(tolls_amount, 0)) AS BIGINT)
           - CAST(round(100 * coalesce(imp_surcharge, 0)) AS BIGINT) AS gap
    FROM fact_trips
)
SELECT pickup_year, pickup_month, vendor_id, count(*) AS trips, CAST(sum(gap) AS DOUBLE) / 100 AS total_gap
FROM gaps WHERE abs(gap) > 250 GROUP BY ALL
"""

NEXT_PICKUP_WAIT_SQL = TRIP_LAYERS_SQL + """,
pickups AS (SELECT DISTINCT pickup_location_id AS zone, pickup_datetime AS at FROM fact_trips)
SELECT f.dropoff_location_id, CAST(hour(f.dropoff_datetime) AS BIGINT) AS dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (WHERE p.at IS NULL) AS unserved,
       median(date_diff('second', f.dropoff_datetime, p.at)) / 60 AS median_wait_minutes
FROM fact_trips f ASOF LEFT JOIN pickups p ON f.dropoff_location_id = p.zone AND f.dropoff_datetime <= p.at
GROUP BY ALL
"""

PEAK_TRIPS_IN_PROGRESS_SQL = TRIP_LAYERS_SQL + """,
moments AS (SELECT pickup_datetime AS moment FROM fact_trips UNION SELECT date_trunc('day', dropoff_datetime) FROM fact_trips),
under_way AS (
    SELECT m.moment, count(*) AS trips FROM moments m
    JOIN fact_trips f ON f.pickup_datetime <= m.moment AND f.dropoff_datetime > m.moment GROUP BY m.moment
)
SELECT CAST(moment AS DATE) AS day, trips AS peak_trips, CAST(moment AS TIMESTAMP) AS peak_at FROM under_way
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY trips DESC, moment) = 1
"""


def hourly_median_speeds(fact: DataFrame) -> DataFrame:
    """The exact median speed of all trips picked up in each hour of the day, from counts of equal speeds."""
    speeds = fact.where("avg_speed_mph IS NOT NULL").groupBy("pickup_hour", "avg_speed_mph").agg(F.count(F.lit(1)).alias("n"))
    slower = Window.partitionBy("pickup_hour").orderBy("avg_speed_mph")
    totals = speeds.groupBy("pickup_hour").agg(F.sum("n").alias("total"))
    ranked = speeds.withColumn("upto", F.sum("n").over(slower)).join(totals, "pickup_hour")
    reached = lambda place: F.min(F.when(F.col("upto") >= F.expr(place), F.col("avg_speed_mph")))
    middle = (reached("(total + 1) div 2") + reached("total div 2 + 1")) / 2
    return ranked.groupBy("pickup_hour").agg(middle.alias("median_speed"))


def judged_trips(fact: DataFrame) -> DataFrame:
    """The trips with a column ``implausible``: whether they were faster than is believed."""
    # One row for each hour of the day.
    medians = F.broadcast(hourly_median_speeds(fact))
    too_fast = F.coalesce(F.col("avg_speed_mph") > BELIEVED_SPEED * F.col("median_speed"), F.lit(False))
    return fact.join(medians, "pickup_hour", "left").select(*fact.columns, too_fast.alias("implausible"))


def implausible_days_of(judged: DataFrame) -> DataFrame:
    """Per day, miles and mean speed of all trips and of the plausible ones."""
    plausible = lambda c: F.when(~F.col("implausible"), F.col(c))
    return judged.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if("implausible").alias("implausible_trips"),
        sum_exact("trip_distance").cast("double").alias("total_miles"),
        F.coalesce(sum_exact(plausible("trip_distance")).cast("double"), F.lit(0.0)).alias("plausible_miles"),
        F.avg("avg_speed_mph").alias("avg_speed_mph"),
        F.avg(plausible("avg_speed_mph")).alias("plausible_speed_mph"),
    )


def implausible_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put trips faster than any cab drives into a table of their own, and show what they do to each day."""
    wh = warehouse_for(spark, source_dir)
    judged = judged_trips(wh.fact())
    wh.replace_table(judged.where("implausible").drop("implausible"), "implausible_trips")
    return implausible_days_of(judged)


IMPLAUSIBLE_TRIPS_SQL = (
    TRIP_LAYERS_SQL
    + f"""
, judged AS (
    SELECT *, avg_speed_mph > {BELIEVED_SPEED} * median(avg_speed_mph) OVER (PARTITION BY pickup_hour) AS implausible FROM fact_trips
)
SELECT pickup_date, count(*) AS trips, count(*) FILTER (implausible) AS implausible_trips, sum(trip_distance) AS total_miles,
       coalesce(sum(trip_distance) FILTER (NOT implausible), 0) AS plausible_miles, avg(avg_speed_mph) AS avg_speed_mph,
       avg(avg_speed_mph) FILTER (NOT implausible) AS plausible_speed_mph
FROM judged GROUP BY pickup_date
"""
)
