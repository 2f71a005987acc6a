"""Analytics marts over the stored trip fact.

Each model is a function of the fact (and, where needed, the zone
dimension); each job of the same name takes (spark, source folder) and reads
the stored fact.  All are single aggregations with map-side partial
aggregation; shares use scalar subqueries or small per-group totals, and
top-k uses window limits that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import (
    approx_top_count,
    avg_rounded,
    div_round_half_away,
    exact_decimal,
    first_item_field,
    round_half_away,
    sum_exact,
    sum_rounded,
)
from tripmart.operators.relational import sized_broadcast, top_n_per_group
from tripmart.operators.timeseries import previous_present, trailing_window
from tripmart.plans import models
from tripmart.plans.layers_sql import TRIP_LAYERS_SQL, cents, div_round, mean_r, speed_r1, sum_r2
from tripmart.plans.layers_sql import stage_trips_sql_for as _stage_trips_sql_for
from tripmart.plans.warehouse import fact_of, warehouse_for




def _trips() -> "F.Column":
    return F.count(F.lit(1)).alias("trips")


def _share(part: str, whole: "F.Column", digits: int = 4) -> "F.Column":
    return div_round_half_away(F.col(part), whole, digits)


# -- demand and speed profiles ---------------------------------------------


def hourly_demand_by_zone_of(fact: DataFrame) -> DataFrame:
    per_hour = fact.groupBy("pickup_location_id", "pickup_hour").agg(
        _trips(), avg_rounded("total_amount", 2).alias("avg_total_amount")
    )
    zone = Window.partitionBy("pickup_location_id")
    return per_hour.withColumn("share_of_zone", _share("trips", F.sum("trips").over(zone)))


def weekday_hour_profile_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_day_of_week", "pickup_hour").agg(
        _trips(),
        round_half_away(F.avg("avg_speed_mph"), 1).alias("avg_speed_mph"),
        avg_rounded("trip_duration_minutes", 1).alias("avg_duration_minutes"),
    )


def hourly_speed_by_borough_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_borough", "pickup_hour").agg(
        _trips(),
        round_half_away(F.avg("avg_speed_mph"), 1).alias("avg_speed_mph"),
        sum_rounded("trip_distance", 2).alias("total_miles"),
        F.sum("trip_duration_minutes").cast("bigint").alias("total_minutes"),
    )


# -- calendar roll-ups -----------------------------------------------------


def monthly_metrics_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("total_trips"),
        sum_rounded("total_amount", 2).alias("total_revenue"),
        sum_rounded("tip_amount", 2).alias("total_tips"),
        avg_rounded("total_amount", 2).alias("avg_fare_per_trip"),
        F.count_if(F.col("payment_type_name") == "Credit card").cast("bigint").alias("credit_card_trips"),
        F.count_if(F.col("payment_type_name") == "Cash").cast("bigint").alias("cash_trips"),
    )


def _daily_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_date").agg(_trips(), sum_exact("total_amount").alias("revenue"))


def rolling_7day_trips_of(fact: DataFrame) -> DataFrame:
    daily = _daily_totals(fact)
    window = trailing_window(
        daily,
        "pickup_date",
        0,
        6,
        [
            F.sum("trips").alias("__trips"),
            F.sum("revenue").alias("__revenue"),
            F.count(F.lit(1)).alias("days_in_window"),
        ],
    )
    return daily.select("pickup_date", "trips").join(window, "pickup_date").select(
        "pickup_date",
        "trips",
        div_round_half_away(F.col("__trips"), F.col("days_in_window"), 2).alias("trips_7d_avg"),
        F.round(F.col("__revenue"), 2).cast("double").alias("revenue_7d"),
        F.col("days_in_window").cast("bigint"),
    )


def day_over_day_revenue_change_of(daily_metrics: DataFrame) -> DataFrame:
    base = daily_metrics.select("pickup_date", "total_revenue")
    with_prev = previous_present(base, "pickup_date", ["total_revenue"])
    change = round_half_away(exact_decimal("total_revenue") - exact_decimal("prev_total_revenue"), 2)
    return with_prev.select(
        "pickup_date",
        "total_revenue",
        F.col("prev_pickup_date").alias("prev_date"),
        F.col("prev_total_revenue").alias("prev_revenue"),
        change.alias("change"),
    ).withColumn(
        "change_pct",
        div_round_half_away(exact_decimal("change") * F.lit(100), F.col("prev_revenue"), 2),
    )


def peak_hour_per_day_of(fact: DataFrame) -> DataFrame:
    per_hour = fact.groupBy("pickup_date", "pickup_hour").agg(_trips())
    day = Window.partitionBy("pickup_date")
    ranked = per_hour.withColumn("day_trips", F.sum("trips").over(day).cast("bigint"))
    top = top_n_per_group(
        ranked, ["pickup_date"], [F.col("trips").desc(), F.col("pickup_hour").asc()], 1, "__rank"
    )
    return top.select(
        "pickup_date",
        F.col("pickup_hour").alias("peak_hour"),
        F.col("trips").alias("peak_trips"),
        "day_trips",
    )


def cumulative_monthly_revenue_of(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy("pickup_borough", "pickup_year", "pickup_month").agg(
        sum_exact("total_amount").alias("__revenue")
    )
    w = (
        Window.partitionBy("pickup_borough")
        .orderBy("pickup_year", "pickup_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "pickup_borough",
        "pickup_year",
        "pickup_month",
        F.round(F.col("__revenue"), 2).cast("double").alias("month_revenue"),
        F.round(F.sum("__revenue").over(w), 2).cast("double").alias("cumulative_revenue"),
    )


def anomalous_days_of(fact: DataFrame, threshold: float = 3.0, min_days: int = 7) -> DataFrame:
    daily = fact.groupBy("pickup_date").agg(_trips())
    baseline = trailing_window(
        daily,
        "pickup_date",
        1,
        28,
        [
            F.count(F.lit(1)).alias("__n"),
            F.avg(F.col("trips").cast("double")).alias("baseline_mean"),
            F.stddev_pop(F.col("trips").cast("double")).alias("baseline_sd"),
        ],
    )
    scored = daily.join(baseline, "pickup_date").withColumn(
        "z", F.try_divide(F.col("trips") - F.col("baseline_mean"), F.col("baseline_sd"))
    )
    return scored.where(
        (F.col("__n") >= min_days)
        & (F.col("baseline_sd") > 0)
        & (F.abs(F.col("trips") - F.col("baseline_mean")) > F.lit(threshold) * F.col("baseline_sd"))
    ).select("pickup_date", "trips", "baseline_mean", "baseline_sd", "z")


def zone_daily_metrics_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_date", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        sum_rounded("total_amount", 2).alias("total_revenue"),
        sum_rounded("trip_distance", 2).alias("total_miles"),
        avg_rounded("trip_duration_minutes", 1).alias("avg_trip_duration_minutes"),
        avg_rounded("tip_pct", 2).alias("avg_tip_pct"),
    )


def vendor_daily_share_of(fact: DataFrame) -> DataFrame:
    per_vendor = fact.groupBy("pickup_date", "vendor_id").agg(_trips())
    day = Window.partitionBy("pickup_date")
    return per_vendor.withColumn("share", _share("trips", F.sum("trips").over(day)))


# -- flows and routes ------------------------------------------------------


def borough_flow_matrix_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_borough", "dropoff_borough").agg(
        _trips(),
        sum_rounded("total_amount", 2).alias("total_revenue"),
        avg_rounded("trip_distance", 2).alias("avg_trip_distance_miles"),
    )


def top_routes_per_month_of(fact: DataFrame, n: int = 10) -> DataFrame:
    routes = fact.groupBy("pickup_year", "pickup_month", "pickup_location_id", "dropoff_location_id").agg(
        _trips(), avg_rounded("trip_duration_minutes", 1).alias("avg_duration_minutes")
    )
    ranked = top_n_per_group(
        routes,
        ["pickup_year", "pickup_month"],
        [F.col("trips").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()],
        n,
    )
    return ranked.select(
        "pickup_year",
        "pickup_month",
        "rank",
        "pickup_location_id",
        "dropoff_location_id",
        "trips",
        "avg_duration_minutes",
    )


def route_travel_times_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips(),
        _percentile_disc("trip_duration_minutes", 0.5).cast("bigint").alias("median_duration_minutes"),
        avg_rounded("trip_duration_minutes", 1).alias("avg_duration_minutes"),
        avg_rounded("trip_distance", 2).alias("avg_distance_miles"),
    )


def _percentile_disc(col: str, p: float) -> "F.Column":
    """Nearest-rank percentile: the value at position ceil(p * n) of the ascending order."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def duration_percentiles_by_borough_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_borough").agg(
        _trips(),
        _percentile_disc("trip_duration_minutes", 0.5).cast("bigint").alias("p50_duration_minutes"),
        _percentile_disc("trip_duration_minutes", 0.9).cast("bigint").alias("p90_duration_minutes"),
        _percentile_disc("total_amount", 0.5).cast("double").alias("p50_total_amount"),
        _percentile_disc("total_amount", 0.9).cast("double").alias("p90_total_amount"),
    )


def approx_duration_quantiles_by_borough_of(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles (bounded memory per group); rank error at most n / accuracy."""
    dur = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy)
    amt = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return fact.groupBy("pickup_borough").agg(_trips(), dur.alias("__d"), amt.alias("__a")).select(
        "pickup_borough",
        "trips",
        F.col("__d")[0].cast("bigint").alias("p50_duration_minutes"),
        F.col("__d")[1].cast("bigint").alias("p90_duration_minutes"),
        F.col("__a")[0].cast("double").alias("p50_total_amount"),
        F.col("__a")[1].cast("double").alias("p90_total_amount"),
    )


def highest_fares_per_day_of(fact: DataFrame, n: int = 3) -> DataFrame:
    order = [
        F.col("total_amount").desc_nulls_last(),
        F.col("trip_distance").desc_nulls_last(),
        F.col("pickup_datetime").asc_nulls_first(),
        F.col("pickup_location_id").asc_nulls_first(),
        F.col("dropoff_location_id").asc_nulls_first(),
        F.col("vendor_id").asc_nulls_first(),
    ]
    return top_n_per_group(fact, ["pickup_date"], order, n).select(
        "pickup_date",
        "rank",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "total_amount",
        "trip_distance",
    )


def approx_distinct_routes_per_day_of(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    route = F.struct("pickup_location_id", "dropoff_location_id")
    return fact.groupBy("pickup_date").agg(
        _trips(), F.approx_count_distinct(route, rsd).cast("double").alias("approx_routes")
    )


def approx_top_dropoff_borough_of(fact: DataFrame) -> DataFrame:
    top = approx_top_count("dropoff_borough", 1)
    return fact.groupBy("pickup_location_id").agg(top.alias("__top")).select(
        "pickup_location_id",
        first_item_field("__top", "item").alias("top_dropoff_borough"),
        first_item_field("__top", "count").cast("bigint").alias("approx_count"),
    )


# -- zones, payments and codes ---------------------------------------------


def top_pickup_zones_per_borough_of(zone_performance: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n_per_group(
        zone_performance, ["borough"], [F.col("total_revenue").desc(), F.col("zone_id").asc()], n
    )
    return ranked.select("borough", "rank", "zone_id", "zone_name", "total_revenue", "total_trips")


def zone_revenue_rank_by_month_of(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy("pickup_year", "pickup_month", "pickup_location_id").agg(
        sum_rounded("total_amount", 2).alias("revenue")
    )
    month = Window.partitionBy("pickup_year", "pickup_month").orderBy(F.col("revenue").desc())
    ranked = monthly.withColumn("revenue_rank", F.dense_rank().over(month).cast("bigint"))
    month_index = F.col("pickup_year") * 12 + F.col("pickup_month")
    previous = ranked.select(
        (month_index + 1).alias("__next_index"),
        F.col("pickup_location_id").alias("__zone"),
        F.col("revenue_rank").alias("prev_rank"),
    )
    cond = (month_index == F.col("__next_index")) & F.col("pickup_location_id").eqNullSafe(F.col("__zone"))
    return ranked.join(previous, cond, "left").select(
        "pickup_year", "pickup_month", "pickup_location_id", "revenue", "revenue_rank", "prev_rank"
    )


def payment_mix_by_borough_of(fact: DataFrame) -> DataFrame:
    mix = fact.groupBy("pickup_borough", "payment_type_name").agg(
        _trips(), avg_rounded("total_amount", 2).alias("avg_total_amount")
    )
    borough = Window.partitionBy("pickup_borough")
    return mix.withColumn("share", _share("trips", F.sum("trips").over(borough))).select(
        "pickup_borough", "payment_type_name", "trips", "share", "avg_total_amount"
    )


def rate_code_summary_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("rate_code_id", "rate_code_name").agg(
        _trips(),
        sum_rounded("total_amount", 2).alias("total_revenue"),
        avg_rounded("trip_distance", 2).alias("avg_trip_distance_miles"),
        avg_rounded("fare_amount", 2).alias("avg_fare"),
    )


def tip_pct_buckets_of(fact: DataFrame, width: int = 5, cap: int = 50) -> DataFrame:
    bucket = F.floor(exact_decimal("tip_pct") / F.lit(width)).cast("bigint") * F.lit(width)
    capped = F.least(bucket, F.lit(cap).cast("bigint"))
    return (
        fact.where(F.col("tip_pct").isNotNull())
        .groupBy("pickup_borough", capped.alias("bucket_low"))
        .agg(_trips(), avg_rounded("tip_amount", 2).alias("avg_tip_amount"))
    )


def passenger_count_distribution_of(fact: DataFrame) -> DataFrame:
    total = fact.select(F.count(F.lit(1))).scalar()
    return (
        fact.groupBy("passenger_count")
        .agg(_trips(), avg_rounded("total_amount", 2).alias("avg_total_amount"))
        .withColumn("share", _share("trips", total))
        .select("passenger_count", "trips", "share", "avg_total_amount")
    )


def unlabeled_codes_of(fact: DataFrame) -> DataFrame:
    def unlabeled(code_type: str, code: str, name: str) -> DataFrame:
        return (
            fact.where(F.col(name).isNull())
            .groupBy(F.col(code).alias("code"))
            .agg(_trips())
            .select(F.lit(code_type).alias("code_type"), "code", "trips")
        )

    return unlabeled("payment_type", "payment_type_id", "payment_type_name").unionByName(
        unlabeled("rate_code", "rate_code_id", "rate_code_name")
    )


def _with_airport_flags(fact: DataFrame, dim: DataFrame) -> DataFrame:
    flags = sized_broadcast(dim.select("zone_id", "zone_name", "is_airport"))
    pu = flags.select(
        F.col("zone_id").alias("__pu"),
        F.col("is_airport").alias("pickup_is_airport"),
        F.col("zone_name").alias("__pu_name"),
    )
    do = flags.select(F.col("zone_id").alias("__do"), F.col("is_airport").alias("dropoff_is_airport"))
    return fact.join(pu, F.col("pickup_location_id") == F.col("__pu"), "left").join(
        do, F.col("dropoff_location_id") == F.col("__do"), "left"
    )


def airport_trip_breakdown_of(fact: DataFrame, dim: DataFrame) -> DataFrame:
    return (
        _with_airport_flags(fact, dim)
        .groupBy("pickup_is_airport", "dropoff_is_airport")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            sum_rounded("total_amount", 2).alias("total_revenue"),
            avg_rounded("trip_distance", 2).alias("avg_trip_distance_miles"),
            avg_rounded("tip_pct", 2).alias("avg_tip_pct"),
        )
    )


def airport_daily_trips_of(fact: DataFrame, dim: DataFrame) -> DataFrame:
    day_totals = fact.groupBy(F.col("pickup_date").alias("__day")).agg(F.count(F.lit(1)).alias("__day_trips"))
    airport = (
        _with_airport_flags(fact, dim)
        .where(F.col("pickup_is_airport"))
        .groupBy("pickup_date", F.col("__pu_name").alias("zone_name"))
        .agg(_trips(), avg_rounded("total_amount", 2).alias("avg_total_amount"))
    )
    return airport.join(day_totals, F.col("pickup_date") == F.col("__day")).select(
        "pickup_date",
        "zone_name",
        "trips",
        "avg_total_amount",
        _share("trips", F.col("__day_trips")).alias("share_of_day"),
    )


# -- jobs --------------------------------------------------------------------


def hourly_demand_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of day, with mean charge and the hour's share of the zone."""
    return hourly_demand_by_zone_of(fact_of(spark, source_dir))


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean speed and mean duration per weekday and hour (the weekly heat map)."""
    return weekday_hour_profile_of(fact_of(spark, source_dir))


def hourly_speed_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Congestion profile: mean speed, miles and minutes per pickup borough and hour."""
    return hourly_speed_by_borough_of(fact_of(spark, source_dir))


def monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trips, revenue, tips and payment mix, from trip values."""
    return monthly_metrics_of(fact_of(spark, source_dir))


def rolling_7day_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-calendar-day moving average of daily trips and revenue."""
    return rolling_7day_trips_of(fact_of(spark, source_dir))


def day_over_day_revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's revenue against the previous day that had trips."""
    return day_over_day_revenue_change_of(models.daily_metrics(fact_of(spark, source_dir)))


def peak_hour_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest pickup hour of each day (earliest on ties)."""
    return peak_hour_per_day_of(fact_of(spark, source_dir))


def cumulative_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running revenue total through the months, per pickup borough."""
    return cumulative_monthly_revenue_of(fact_of(spark, source_dir))


def anomalous_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose trip count is more than 3 standard deviations off the trailing 28 days."""
    return anomalous_days_of(fact_of(spark, source_dir))


def zone_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily metrics per pickup zone."""
    return zone_daily_metrics_of(fact_of(spark, source_dir))


def vendor_daily_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each meter vendor's share of the day's trips."""
    return vendor_daily_share_of(fact_of(spark, source_dir))


def borough_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin-destination matrix between pickup and dropoff boroughs."""
    return borough_flow_matrix_of(fact_of(spark, source_dir))


def top_routes_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most travelled zone-to-zone routes of each month."""
    return top_routes_per_month_of(fact_of(spark, source_dir))


def route_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel-time matrix: lower median and mean duration and mean distance per route."""
    return route_travel_times_of(fact_of(spark, source_dir))


def duration_percentiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p90 of duration and charge per pickup borough."""
    return duration_percentiles_by_borough_of(fact_of(spark, source_dir))


def approx_duration_quantiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based p50/p90 of duration and charge per pickup borough."""
    return approx_duration_quantiles_by_borough_of(fact_of(spark, source_dir))


def highest_fares_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three highest-charged trips of every day."""
    return highest_fares_per_day_of(fact_of(spark, source_dir))


def approx_distinct_routes_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct routes per day, with the exact trip count."""
    return approx_distinct_routes_per_day_of(fact_of(spark, source_dir))


def approx_top_dropoff_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent-items sketch of the commonest dropoff borough per pickup zone."""
    return approx_top_dropoff_borough_of(fact_of(spark, source_dir))


def top_pickup_zones_per_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-revenue pickup zones of each borough."""
    return top_pickup_zones_per_borough_of(models.zone_performance(fact_of(spark, source_dir)))


def zone_revenue_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue rank of each pickup zone with its rank in the previous month."""
    return zone_revenue_rank_by_month_of(fact_of(spark, source_dir))


def payment_mix_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of trips by payment label within each pickup borough."""
    return payment_mix_by_borough_of(fact_of(spark, source_dir))


def rate_code_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue, distance and fare per rate code as stored."""
    return rate_code_summary_of(fact_of(spark, source_dir))


def tip_pct_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card tip percentages in five-point buckets per pickup borough."""
    return tip_pct_buckets_of(fact_of(spark, source_dir))


def passenger_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, share and mean charge per passenger count."""
    return passenger_count_distribution_of(fact_of(spark, source_dir))


def unlabeled_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment and rate codes without a label, with trip counts."""
    return unlabeled_codes_of(fact_of(spark, source_dir))


def airport_trip_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue by whether pickup and dropoff zones are airports."""
    wh = warehouse_for(spark, source_dir)
    return airport_trip_breakdown_of(wh.fact(), wh.dim())


def airport_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily pickups per airport zone with mean charge and share of the day."""
    wh = warehouse_for(spark, source_dir)
    return airport_daily_trips_of(wh.fact(), wh.dim())


# -- expected-result SQL (DuckDB), over source views yellow_trips_2023 and zone_geom --

HOURLY_DEMAND_BY_ZONE_SQL = TRIP_LAYERS_SQL + f""",
h AS (
    SELECT pickup_location_id, pickup_hour, count(*) AS trips,
           {mean_r("total_amount", 2)} AS avg_total_amount
    FROM fact_trips GROUP BY ALL
)
SELECT pickup_location_id, pickup_hour, trips, avg_total_amount,
       {div_round("trips", "sum(trips) OVER (PARTITION BY pickup_location_id)", 4)} AS share_of_zone
FROM h
"""

WEEKDAY_HOUR_PROFILE_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_day_of_week, pickup_hour, count(*) AS trips,
       {speed_r1("avg_speed_mph")} AS avg_speed_mph,
       {mean_r("trip_duration_minutes", 1, hundredths=False)} AS avg_duration_minutes
FROM fact_trips GROUP BY ALL
"""

HOURLY_SPEED_BY_BOROUGH_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_borough, pickup_hour, count(*) AS trips,
       {speed_r1("avg_speed_mph")} AS avg_speed_mph,
       {sum_r2("trip_distance")} AS total_miles,
       CAST(sum(trip_duration_minutes) AS BIGINT) AS total_minutes
FROM fact_trips GROUP BY ALL
"""

MONTHLY_METRICS_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_year, pickup_month, count(*) AS total_trips,
       {sum_r2("total_amount")} AS total_revenue,
       {sum_r2("tip_amount")} AS total_tips,
       {mean_r("total_amount", 2)} AS avg_fare_per_trip,
       count(*) FILTER (WHERE payment_type_name = 'Credit card') AS credit_card_trips,
       count(*) FILTER (WHERE payment_type_name = 'Cash') AS cash_trips
FROM fact_trips GROUP BY ALL
"""

ROLLING_7DAY_TRIPS_SQL = TRIP_LAYERS_SQL + f""",
d AS (
    SELECT pickup_date, count(*) AS trips, sum({cents("total_amount")}) AS rev_c
    FROM fact_trips GROUP BY ALL
),
w AS (
    SELECT a.pickup_date, sum(b.trips) AS t, sum(b.rev_c) AS r, count(*) AS n
    FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
    GROUP BY a.pickup_date
)
SELECT d.pickup_date, d.trips, {div_round("w.t", "w.n", 2)} AS trips_7d_avg,
       w.r / CAST(100 AS DOUBLE) AS revenue_7d, CAST(w.n AS BIGINT) AS days_in_window
FROM d JOIN w USING (pickup_date)
"""

_DAILY_REVENUE_CTE = f""",
dm AS (
    SELECT pickup_date, sum({cents("total_amount")}) AS rev_c FROM fact_trips GROUP BY ALL
),
prev AS (
    SELECT pickup_date, rev_c, lag(pickup_date) OVER (ORDER BY pickup_date) AS prev_date,
           lag(rev_c) OVER (ORDER BY pickup_date) AS prev_c
    FROM dm
)"""

DAY_OVER_DAY_REVENUE_CHANGE_SQL = TRIP_LAYERS_SQL + _DAILY_REVENUE_CTE + f"""
SELECT pickup_date, rev_c / CAST(100 AS DOUBLE) AS total_revenue, prev_date,
       prev_c / CAST(100 AS DOUBLE) AS prev_revenue,
       (rev_c - prev_c) / CAST(100 AS DOUBLE) AS change,
       {div_round("100 * (rev_c - prev_c)", "prev_c", 2)} AS change_pct
FROM prev
"""

PEAK_HOUR_PER_DAY_SQL = TRIP_LAYERS_SQL + """,
h AS (SELECT pickup_date, pickup_hour, count(*) AS trips FROM fact_trips GROUP BY ALL)
SELECT pickup_date, pickup_hour AS peak_hour, trips AS peak_trips,
       CAST(sum(trips) OVER (PARTITION BY pickup_date) AS BIGINT) AS day_trips
FROM h
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pickup_hour) = 1
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = TRIP_LAYERS_SQL + f""",
m AS (
    SELECT pickup_borough, pickup_year, pickup_month, sum({cents("total_amount")}) AS rev_c
    FROM fact_trips GROUP BY ALL
)
SELECT pickup_borough, pickup_year, pickup_month, rev_c / CAST(100 AS DOUBLE) AS month_revenue,
       sum(rev_c) OVER (PARTITION BY pickup_borough ORDER BY pickup_year, pickup_month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / CAST(100 AS DOUBLE)
           AS cumulative_revenue
FROM m
"""

ANOMALOUS_DAYS_SQL = TRIP_LAYERS_SQL + """,
d AS (SELECT pickup_date, count(*) AS trips FROM fact_trips GROUP BY ALL),
b AS (
    SELECT a.pickup_date, a.trips, count(*) AS n, avg(CAST(b.trips AS DOUBLE)) AS baseline_mean,
           stddev_pop(CAST(b.trips AS DOUBLE)) AS baseline_sd
    FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 28 DAY AND a.pickup_date - INTERVAL 1 DAY
    GROUP BY a.pickup_date, a.trips
)
SELECT pickup_date, trips, baseline_mean, baseline_sd, (trips - baseline_mean) / baseline_sd AS z
FROM b WHERE n >= 7 AND baseline_sd > 0 AND abs(trips - baseline_mean) > 3 * baseline_sd
"""

ZONE_DAILY_METRICS_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_date, pickup_location_id, count(*) AS total_trips,
       {sum_r2("total_amount")} AS total_revenue, {sum_r2("trip_distance")} AS total_miles,
       {mean_r("trip_duration_minutes", 1, hundredths=False)} AS avg_trip_duration_minutes,
       {mean_r("tip_pct", 2)} AS avg_tip_pct
FROM fact_trips GROUP BY ALL
"""

VENDOR_DAILY_SHARE_SQL = TRIP_LAYERS_SQL + f""",
v AS (SELECT pickup_date, vendor_id, count(*) AS trips FROM fact_trips GROUP BY ALL)
SELECT pickup_date, vendor_id, trips,
       {div_round("trips", "sum(trips) OVER (PARTITION BY pickup_date)", 4)} AS share
FROM v
"""

BOROUGH_FLOW_MATRIX_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_borough, dropoff_borough, count(*) AS trips, {sum_r2("total_amount")} AS total_revenue,
       {mean_r("trip_distance", 2)} AS avg_trip_distance_miles
FROM fact_trips GROUP BY ALL
"""

TOP_ROUTES_PER_MONTH_SQL = TRIP_LAYERS_SQL + f""",
r AS (
    SELECT pickup_year, pickup_month, pickup_location_id, dropoff_location_id, count(*) AS trips,
           {mean_r("trip_duration_minutes", 1, hundredths=False)} AS avg_duration_minutes
    FROM fact_trips GROUP BY ALL
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_year, pickup_month
                                 ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS rank
    FROM r
)
SELECT pickup_year, pickup_month, CAST(rank AS BIGINT) AS rank, pickup_location_id, dropoff_location_id,
       trips, avg_duration_minutes
FROM k WHERE rank <= 10
"""

ROUTE_TRAVEL_TIMES_SQL = TRIP_LAYERS_SQL + f""",
o AS (
    SELECT pickup_location_id, dropoff_location_id, trip_duration_minutes,
           row_number() OVER (PARTITION BY pickup_location_id, dropoff_location_id
                              ORDER BY trip_duration_minutes) AS pos,
           count(*) OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS n
    FROM fact_trips
),
med AS (
    SELECT pickup_location_id, dropoff_location_id, any_value(trip_duration_minutes) AS median_duration_minutes
    FROM o WHERE pos = CAST(ceil(n * 0.5) AS BIGINT) GROUP BY ALL
)
SELECT f.pickup_location_id, f.dropoff_location_id, count(*) AS trips,
       any_value(med.median_duration_minutes) AS median_duration_minutes,
       {mean_r("f.trip_duration_minutes", 1, hundredths=False)} AS avg_duration_minutes,
       {mean_r("f.trip_distance", 2)} AS avg_distance_miles
FROM fact_trips f JOIN med USING (pickup_location_id, dropoff_location_id)
GROUP BY f.pickup_location_id, f.dropoff_location_id
"""


def _nearest_rank_sql(col: str, p: float, alias: str) -> str:
    return f"""{alias} AS (
    SELECT pickup_borough, {col} AS v FROM (
        SELECT pickup_borough, {col},
               row_number() OVER (PARTITION BY pickup_borough ORDER BY {col}) AS pos,
               count(*) OVER (PARTITION BY pickup_borough) AS n
        FROM fact_trips
    ) WHERE pos = CAST(ceil(n * {p}) AS BIGINT)
)"""


DURATION_PERCENTILES_BY_BOROUGH_SQL = TRIP_LAYERS_SQL + f""",
{_nearest_rank_sql("trip_duration_minutes", 0.5, "d50")},
{_nearest_rank_sql("trip_duration_minutes", 0.9, "d90")},
{_nearest_rank_sql("total_amount", 0.5, "a50")},
{_nearest_rank_sql("total_amount", 0.9, "a90")},
n AS (SELECT pickup_borough, count(*) AS trips FROM fact_trips GROUP BY ALL)
SELECT n.pickup_borough, n.trips, d50.v AS p50_duration_minutes, d90.v AS p90_duration_minutes,
       a50.v AS p50_total_amount, a90.v AS p90_total_amount
FROM n
JOIN d50 ON n.pickup_borough IS NOT DISTINCT FROM d50.pickup_borough
JOIN d90 ON n.pickup_borough IS NOT DISTINCT FROM d90.pickup_borough
JOIN a50 ON n.pickup_borough IS NOT DISTINCT FROM a50.pickup_borough
JOIN a90 ON n.pickup_borough IS NOT DISTINCT FROM a90.pickup_borough
"""

HIGHEST_FARES_PER_DAY_SQL = TRIP_LAYERS_SQL + """,
k AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_date
        ORDER BY total_amount DESC, trip_distance DESC, pickup_datetime ASC NULLS FIRST,
                 pickup_location_id ASC NULLS FIRST, dropoff_location_id ASC NULLS FIRST,
                 vendor_id ASC NULLS FIRST) AS rank
    FROM fact_trips
)
SELECT pickup_date, CAST(rank AS BIGINT) AS rank, vendor_id, pickup_datetime, dropoff_datetime,
       pickup_location_id, dropoff_location_id, total_amount, trip_distance
FROM k WHERE rank <= 3
"""

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = TRIP_LAYERS_SQL + f""",
z AS (
    SELECT pickup_location_id AS zone_id, pickup_zone_name AS zone_name, pickup_borough AS borough,
           count(*) AS total_trips, {sum_r2("total_amount")} AS total_revenue
    FROM fact_trips GROUP BY ALL
),
k AS (SELECT *, row_number() OVER (PARTITION BY borough ORDER BY total_revenue DESC, zone_id) AS rank FROM z)
SELECT borough, CAST(rank AS BIGINT) AS rank, zone_id, zone_name, total_revenue, total_trips
FROM k WHERE rank <= 5
"""

ZONE_REVENUE_RANK_BY_MONTH_SQL = TRIP_LAYERS_SQL + f""",
m AS (
    SELECT pickup_year, pickup_month, pickup_location_id, {sum_r2("total_amount")} AS revenue
    FROM fact_trips GROUP BY ALL
),
r AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY pickup_year, pickup_month ORDER BY revenue DESC) AS BIGINT)
              AS revenue_rank
    FROM m
)
SELECT a.pickup_year, a.pickup_month, a.pickup_location_id, a.revenue, a.revenue_rank, b.revenue_rank AS prev_rank
FROM r a LEFT JOIN r b
  ON b.pickup_year * 12 + b.pickup_month + 1 = a.pickup_year * 12 + a.pickup_month
 AND a.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
"""

PAYMENT_MIX_BY_BOROUGH_SQL = TRIP_LAYERS_SQL + f""",
p AS (
    SELECT pickup_borough, payment_type_name, count(*) AS trips,
           {mean_r("total_amount", 2)} AS avg_total_amount
    FROM fact_trips GROUP BY ALL
)
SELECT pickup_borough, payment_type_name, trips,
       {div_round("trips", "sum(trips) OVER (PARTITION BY pickup_borough)", 4)} AS share, avg_total_amount
FROM p
"""

RATE_CODE_SUMMARY_SQL = TRIP_LAYERS_SQL + f"""
SELECT rate_code_id, rate_code_name, count(*) AS trips, {sum_r2("total_amount")} AS total_revenue,
       {mean_r("trip_distance", 2)} AS avg_trip_distance_miles, {mean_r("fare_amount", 2)} AS avg_fare
FROM fact_trips GROUP BY ALL
"""

TIP_PCT_BUCKETS_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_borough, CAST(least(5 * floor({cents("tip_pct")} / 500), 50) AS BIGINT) AS bucket_low,
       count(*) AS trips, {mean_r("tip_amount", 2)} AS avg_tip_amount
FROM fact_trips WHERE tip_pct IS NOT NULL GROUP BY ALL
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = TRIP_LAYERS_SQL + f""",
p AS (SELECT passenger_count, count(*) AS trips, {mean_r("total_amount", 2)} AS avg_total_amount
      FROM fact_trips GROUP BY ALL)
SELECT passenger_count, trips, {div_round("trips", "sum(trips) OVER ()", 4)} AS share, avg_total_amount FROM p
"""

UNLABELED_CODES_SQL = TRIP_LAYERS_SQL + """
SELECT 'payment_type' AS code_type, payment_type_id AS code, count(*) AS trips
FROM fact_trips WHERE payment_type_name IS NULL GROUP BY ALL
UNION ALL
SELECT 'rate_code' AS code_type, rate_code_id AS code, count(*) AS trips
FROM fact_trips WHERE rate_code_name IS NULL GROUP BY ALL
"""

AIRPORT_TRIP_BREAKDOWN_SQL = TRIP_LAYERS_SQL + f"""
SELECT p.is_airport AS pickup_is_airport, d.is_airport AS dropoff_is_airport, count(*) AS total_trips,
       {sum_r2("f.total_amount")} AS total_revenue, {mean_r("f.trip_distance", 2)} AS avg_trip_distance_miles,
       {mean_r("f.tip_pct", 2)} AS avg_tip_pct
FROM fact_trips f
LEFT JOIN dim_zones p ON f.pickup_location_id = p.zone_id
LEFT JOIN dim_zones d ON f.dropoff_location_id = d.zone_id
GROUP BY ALL
"""

AIRPORT_DAILY_TRIPS_SQL = TRIP_LAYERS_SQL + f""",
t AS (SELECT pickup_date, count(*) AS day_trips FROM fact_trips GROUP BY ALL),
a AS (
    SELECT f.pickup_date, z.zone_name, count(*) AS trips, {mean_r("f.total_amount", 2)} AS avg_total_amount
    FROM fact_trips f JOIN dim_zones z ON f.pickup_location_id = z.zone_id
    WHERE z.is_airport GROUP BY ALL
)
SELECT a.pickup_date, a.zone_name, a.trips, a.avg_total_amount,
       {div_round("a.trips", "t.day_trips", 4)} AS share_of_day
FROM a JOIN t USING (pickup_date)
"""


# -- year over year ------------------------------------------------------------------


def _monthly_in_year(staged: DataFrame, year: int) -> DataFrame:
    return (
        staged.where(F.year("pickup_datetime") == F.lit(year))
        .groupBy(F.month("pickup_datetime").cast("bigint").alias("month"))
        .agg(F.count(F.lit(1)).alias(f"trips_{year}"), sum_exact("total_amount").alias(f"__rev_{year}"))
    )


def year_over_year_monthly_of(staged_prev: DataFrame, staged_cur: DataFrame, prev: int, cur: int) -> DataFrame:
    """Monthly trips and revenue of two staged years side by side, every calendar month present."""
    spark = staged_cur.sparkSession
    months = spark.range(1, 13).select(F.col("id").cast("bigint").alias("month"))
    joined = months.join(_monthly_in_year(staged_prev, prev), "month", "left").join(
        _monthly_in_year(staged_cur, cur), "month", "left"
    )
    t_prev = F.coalesce(F.col(f"trips_{prev}"), F.lit(0)).cast("bigint")
    t_cur = F.coalesce(F.col(f"trips_{cur}"), F.lit(0)).cast("bigint")
    return joined.select(
        "month",
        t_prev.alias(f"trips_{prev}"),
        t_cur.alias(f"trips_{cur}"),
        F.coalesce(F.round(F.col(f"__rev_{prev}"), 2).cast("double"), F.lit(0.0)).alias(f"revenue_{prev}"),
        F.coalesce(F.round(F.col(f"__rev_{cur}"), 2).cast("double"), F.lit(0.0)).alias(f"revenue_{cur}"),
        div_round_half_away((t_cur - t_prev) * F.lit(100), t_prev, 2).alias("trips_change_pct"),
    ).orderBy("month")


def year_over_year_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trips and revenue of 2023 against 2022, each year cleaned by the staging rules."""
    wh = warehouse_for(spark, source_dir)
    staged_2022 = models.stage_trips(wh.raw_trips(2022))
    staged_2023 = models.stage_trips(wh.raw_trips(2023))
    return year_over_year_monthly_of(staged_2022, staged_2023, 2022, 2023)


YEAR_OVER_YEAR_MONTHLY_SQL = (
    TRIP_LAYERS_SQL
    + ","
    + _stage_trips_sql_for("yellow_trips_2022")
    + f""",
m AS (SELECT CAST(range AS BIGINT) AS month FROM range(1, 13)),
a AS (
    SELECT CAST(month(pickup_datetime) AS BIGINT) AS month, count(*) AS t, sum({cents("total_amount")}) AS r
    FROM stage_yellow_trips_2022 WHERE year(pickup_datetime) = 2022 GROUP BY 1
),
b AS (
    SELECT CAST(month(pickup_datetime) AS BIGINT) AS month, count(*) AS t, sum({cents("total_amount")}) AS r
    FROM stage_yellow_trips_2023 WHERE year(pickup_datetime) = 2023 GROUP BY 1
)
SELECT m.month, coalesce(a.t, 0) AS trips_2022, coalesce(b.t, 0) AS trips_2023,
       coalesce(a.r, 0) / CAST(100 AS DOUBLE) AS revenue_2022, coalesce(b.r, 0) / CAST(100 AS DOUBLE) AS revenue_2023,
       {div_round("100 * (coalesce(b.t, 0) - coalesce(a.t, 0))", "coalesce(a.t, 0)", 2)} AS trips_change_pct
FROM m LEFT JOIN a USING (month) LEFT JOIN b USING (month)
ORDER BY m.month
"""
)
