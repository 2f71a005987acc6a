"""Small daily summaries of the fact, from which any period's figures follow without reading trips.

A day has one row: its number of trips, a HyperLogLog sketch of its routes, the number of trips of
each duration (whole minutes below 300, so this stays small and exact), and a sketch of its
most frequent dropoff zones. Summaries of days combine to those of any set of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans.warehouse import TripWarehouse, warehouse_for

#: 2 to the power of this many registers: a standard error of 0.8 % of the distinct routes.
ROUTE_BITS = 14
#: Zones that a sketch tracks. With fewer zones its counts are exact; with more, they
#: are off by a few ten-thousandths of all trips at most.
TRACKED_ZONES = 10_000


def day_summaries(fact: DataFrame) -> DataFrame:
    """(pickup_date, trips, routes, durations, dropoffs): one row for each pickup day."""
    route = F.concat_ws("\x1f", F.coalesce("pickup_location_id", F.lit("")), F.coalesce("dropoff_location_id", F.lit("")))
    sketches = fact.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(route, F.lit(ROUTE_BITS)).alias("routes"),
        F.expr(f"approx_top_k_accumulate(dropoff_location_id, {TRACKED_ZONES})").alias("dropoffs"),
    )
    durations = (
        fact.groupBy("pickup_date", F.col("trip_duration_minutes").alias("minutes"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("pickup_date")
        .agg(F.collect_list(F.struct("minutes", "n")).alias("durations"))
    )
    return sketches.join(durations, "pickup_date").select("pickup_date", "trips", "routes", "durations", "dropoffs")


def calendar_periods() -> Column:
    """The month, quarter and year of a pickup day, one row each."""
    names = ("month", "quarter", "year")
    return F.inline(F.array(*(F.struct(F.lit(x).alias("period"), F.trunc("pickup_date", x).alias("period_start")) for x in names)))


def period_metrics(summaries: DataFrame, periods: Column) -> DataFrame:
    """Trips, distinct routes, median duration and busiest dropoff zone of each period.

    ``periods`` gives the (period, period_start) rows that a day counts for. The median is the
    lower one of the two middle durations.
    """
    keys = ["period", "period_start"]
    days = summaries.select("*", periods)
    best = F.expr(f"approx_top_k_estimate(approx_top_k_combine(dropoffs, {TRACKED_ZONES}), 1)")
    totals = days.groupBy(*keys).agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("double").alias("distinct_routes"),
        best.alias("best"),
    )
    counts = days.select(*keys, F.inline("durations")).groupBy(*keys, "minutes").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*keys)
    up_to = F.sum("n").over(whole.orderBy("minutes"))
    counts = counts.select(*keys, "minutes", up_to.alias("up_to"), F.sum("n").over(whole).alias("all"))
    median = counts.where("2 * up_to >= all").groupBy(*keys).agg(F.min("minutes").alias("median_duration_minutes"))
    return totals.join(median, keys).select(
        *keys,
        "trips",
        "distinct_routes",
        "median_duration_minutes",
        F.col("best")[0]["item"].alias("top_dropoff_location_id"),
        F.col("best")[0]["count"].alias("top_dropoff_trips"),
    )


def any_period_metrics_in(wh: TripWarehouse) -> DataFrame:
    return period_metrics(wh.replace_table(day_summaries(wh.fact()), "day_summaries"), calendar_periods())


def any_period_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily summaries of the 2023 fact, and answer every month, quarter and year from them."""
    return any_period_metrics_in(warehouse_for(spark, source_dir))
