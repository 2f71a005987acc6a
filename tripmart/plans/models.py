"""The trip pipeline as DataFrame -> DataFrame models.

::

    raw trips -> stage_trips ---+-> enrich_trips -> fact_trips -+-> daily_metrics
    raw zones -> stage_zones ---+                               +-> zone_performance
                           \\--> dim_zones

Each function is lazy; composing them gives one plan that Catalyst optimises
as a whole (filters reach the Parquet scan, unused columns are never read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import (
    avg_rounded,
    date_parts,
    day_of_week,
    div_round_half_away,
    flag_in_list,
    minutes_between,
    round_half_away,
    speed_mph,
    sum_exact,
    sum_rounded,
    surrogate_key,
    timestamp_text,
    tip_pct,
)
from tripmart.operators.relational import (
    cast_columns,
    decode,
    filter_not_null,
    filter_open_range,
    filter_positive,
    join_dimension_roles,
    keep_first,
    select_rename,
)
from tripmart.schemas import (
    AIRPORT_ZONE_NAMES,
    AMOUNT_COLUMNS,
    FACT_COLUMNS,
    PAYMENT_TYPE_LABELS,
    RATE_CODE_LABELS,
    STAGED_TRIP_COLUMNS,
    TRIP_KEY,
)

# Duration bounds of a valid trip, in whole minutes, both excluded.
MIN_DURATION_MINUTES = 0
MAX_DURATION_MINUTES = 300

# Trips that one task sorts and stores.
ROWS_PER_TASK = 250_000

# Columns that must be strictly positive for a trip to be kept.
POSITIVE_COLUMNS = ["trip_distance", "fare_amount", "total_amount", "passenger_count"]

_RAW_TO_STAGED = [
    ("vendor_id", "vendor_id"),
    ("pickup_location_id", "pickup_location_id"),
    ("dropoff_location_id", "dropoff_location_id"),
    ("pickup_datetime", "pickup_datetime"),
    ("dropoff_datetime", "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("rate_code", "rate_code_id"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("payment_type", "payment_type_id"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("imp_surcharge", "imp_surcharge"),
    ("total_amount", "total_amount"),
    ("data_file_year", "data_file_year"),
    ("data_file_month", "data_file_month"),
]


def typed_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Renamed and cast raw trips with the derived duration, before any filter.

    ``keep`` names extra input columns passed through after the staged ones.
    """
    df = select_rename(raw, [*_RAW_TO_STAGED, *[(c, c) for c in keep]])
    df = cast_columns(df, {"passenger_count": "bigint", **{c: "double" for c in AMOUNT_COLUMNS}})
    df = df.withColumn(
        "trip_duration_minutes", minutes_between("pickup_datetime", "dropoff_datetime")
    )
    return df.select(*STAGED_TRIP_COLUMNS, *keep)


def valid_trips(typed: DataFrame) -> DataFrame:
    """Rows passing every row test of staging (before duplicate removal)."""
    df = filter_positive(typed, POSITIVE_COLUMNS)
    df = filter_not_null(df, ["pickup_location_id", "dropoff_location_id"])
    return filter_open_range(df, "trip_duration_minutes", MIN_DURATION_MINUTES, MAX_DURATION_MINUTES)


def trip_preference():
    """Order deciding which record of a trip survives: cheapest fare, then every
    other staged column ascending with NULLs first."""
    rest = [c for c in STAGED_TRIP_COLUMNS if c not in TRIP_KEY and c != "fare_amount"]
    return [F.col("fare_amount").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in rest]]


def in_time_order(trips: DataFrame, rows: int) -> DataFrame:
    """Trips dealt out by ranges of their pickup time, all records of a trip to one task.

    ``rows`` is their number, or a bound for it. A task gets ``ROWS_PER_TASK`` of them or less, which
    it can sort in memory, and few days, so it can choose among the records of a trip and store
    the trips by day without another shuffle.
    """
    return trips.repartitionByRange(tasks_for(trips.sparkSession, rows), "pickup_datetime", *[c for c in TRIP_KEY if c != "pickup_datetime"])


def dedup_trips(valid: DataFrame) -> DataFrame:
    """One record per trip key (NULL equals NULL): the cheapest, ties by ``trip_preference``.

    Columns beyond the staged ones are carried along and break no ties.
    """
    return keep_first(valid, TRIP_KEY, trip_preference())


def stage_trips(raw: DataFrame, ordered: bool = False, tasks: int | None = None) -> DataFrame:
    """Clean raw trips: rename, cast, derive duration, drop invalid rows, keep one record per trip.

    With ``ordered``, which counts the rows first, they come ``in_time_order``, to be stored by day.
    With ``tasks``, they are dealt out to that many by their pickup time. Versions that are dealt out
    alike can be compared without another shuffle.
    """
    valid = valid_trips(typed_trips(raw))
    if tasks is not None:
        return dedup_trips(valid.repartition(tasks, "pickup_datetime"))
    return dedup_trips(in_time_order(valid, raw.count()) if ordered else valid)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks that get ``ROWS_PER_TASK`` of the rows or less, if these are dealt out evenly."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def stage_whole_days(raw: DataFrame) -> DataFrame:
    """Staged trips (``stage_trips``), each pickup day in one task.

    They can be stored with one file for each day, or part of a day, without another shuffle.
    """
    valid = valid_trips(typed_trips(raw)).withColumn("pickup_date", F.to_date("pickup_datetime"))
    dealt = valid.repartitionByRange(tasks_for(raw.sparkSession, raw.count()), "pickup_date")
    return keep_first(dealt, ["pickup_date", *TRIP_KEY], trip_preference()).select(*STAGED_TRIP_COLUMNS)


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """One row per zone id, the row with the smallest name (NULL first) kept whole."""
    df = raw_zones.select("zone_id", "zone_name", "borough")
    return keep_first(
        df, ["zone_id"], [F.col("zone_name").asc_nulls_first(), F.col("borough").asc_nulls_first()]
    )


def trip_id() -> "F.Column":
    """Surrogate key of a trip, from its five key columns."""
    return surrogate_key(
        [
            F.col("vendor_id"),
            timestamp_text("pickup_datetime"),
            timestamp_text("dropoff_datetime"),
            F.col("pickup_location_id"),
            F.col("dropoff_location_id"),
        ]
    )


def enrich_trips(staged: DataFrame, zones: DataFrame, zones_small: bool | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Add key, zone and code labels, speed, tip percentage and date parts; same row count.

    ``zones_small`` says whether the zones may be broadcast; when None
    their rows are counted first. ``keep`` names staged columns passed through after the fact's.
    """
    df = join_dimension_roles(
        staged,
        zones,
        key="zone_id",
        roles={"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
        attributes={"zone_name": "zone_name", "borough": "borough"},
        broadcast=zones_small,
    )
    df = decode(df, "payment_type_id", PAYMENT_TYPE_LABELS, "payment_type_name")
    df = decode(df, "rate_code_id", RATE_CODE_LABELS, "rate_code_name")
    parts = date_parts("pickup_datetime")
    df = df.withColumns(
        {
            "trip_id": trip_id(),
            "avg_speed_mph": speed_mph("trip_distance", "trip_duration_minutes"),
            "tip_pct": tip_pct("payment_type_id", "tip_amount", "fare_amount"),
            "pickup_date": parts["date"],
            "pickup_year": parts["year"],
            "pickup_month": parts["month"],
            "pickup_hour": parts["hour"],
            "pickup_day_of_week": day_of_week("pickup_datetime"),
        }
    )
    return df.select(*FACT_COLUMNS, *keep)


def fact_trips(enriched: DataFrame) -> DataFrame:
    """The fact's columns in their stored order."""
    return enriched.select(*FACT_COLUMNS)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Staged zones with ``is_airport`` (exact name match; false for NULL)."""
    return zones.select(
        "zone_id", "zone_name", "borough", flag_in_list("zone_name", AIRPORT_ZONE_NAMES).alias("is_airport")
    )


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Trips, passengers, distance, duration, speed, revenue, tips and payment mix per pickup day."""
    return (
        fact.groupBy("pickup_date", "pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("passenger_count").cast("bigint").alias("total_passengers"),
            sum_rounded("trip_distance", 2).alias("total_miles"),
            avg_rounded("trip_distance", 2).alias("avg_trip_distance_miles"),
            avg_rounded("trip_duration_minutes", 1).alias("avg_trip_duration_minutes"),
            round_half_away(F.avg("avg_speed_mph"), 1).alias("avg_speed_mph"),
            sum_rounded("total_amount", 2).alias("total_revenue"),
            avg_rounded("total_amount", 2).alias("avg_fare_per_trip"),
            sum_rounded("tip_amount", 2).alias("total_tips"),
            avg_rounded("tip_pct", 2).alias("avg_tip_pct"),
            F.count_if(F.col("payment_type_name") == "Credit card").cast("bigint").alias("credit_card_trips"),
            F.count_if(F.col("payment_type_name") == "Cash").cast("bigint").alias("cash_trips"),
        )
        .orderBy("pickup_date")
    )


def _location_performance(fact: DataFrame, role: str, other: str, top_col: str) -> DataFrame:
    """Zone measures on one role, in one scan of the fact.

    The fact is first aggregated per (zone, borough of the other role): a
    small table of exact partial sums and counts, pre-aggregated on the map
    side.  Rolling that up per zone gives every measure, and the same
    rows give the commonest other-role borough (most trips; ties to the
    smallest name, NULL last) without a second pass.
    """
    key = f"{role}_location_id"
    zone_cols = [
        F.col(key).alias("zone_id"),
        F.col(f"{role}_zone_name").alias("zone_name"),
        F.col(f"{role}_borough").alias("borough"),
    ]
    partial = fact.groupBy(*zone_cols, F.col(f"{other}_borough").alias("__other")).agg(
        F.count(F.lit(1)).alias("__n"),
        sum_exact("total_amount").alias("__rev"),
        F.count("total_amount").alias("__n_rev"),
        sum_exact("trip_distance").alias("__dist"),
        F.count("trip_distance").alias("__n_dist"),
        F.sum("trip_duration_minutes").alias("__dur"),
        F.count("trip_duration_minutes").alias("__n_dur"),
        F.sum("avg_speed_mph").alias("__speed"),
        F.count("avg_speed_mph").alias("__n_speed"),
        sum_exact("tip_pct").alias("__tip"),
        F.count("tip_pct").alias("__n_tip"),
    )
    top_order = F.struct(-F.col("__n"), F.col("__other").isNull(), F.col("__other"))
    return (
        partial.groupBy("zone_id", "zone_name", "borough")
        .agg(
            F.sum("__n").cast("bigint").alias("total_trips"),
            F.round(F.sum("__rev"), 2).cast("double").alias("total_revenue"),
            div_round_half_away(F.sum("__rev"), F.sum("__n_rev"), 2).alias("avg_revenue_per_trip"),
            div_round_half_away(F.sum("__rev"), F.sum("__dist"), 2).alias("revenue_per_mile"),
            div_round_half_away(F.sum("__dist"), F.sum("__n_dist"), 2).alias("avg_trip_distance_miles"),
            div_round_half_away(F.sum("__dur"), F.sum("__n_dur"), 1).alias("avg_trip_duration_minutes"),
            round_half_away(F.try_divide(F.sum("__speed"), F.sum("__n_speed")), 1).alias("avg_speed_mph"),
            div_round_half_away(F.sum("__tip"), F.sum("__n_tip"), 2).alias("avg_tip_pct"),
            F.min_by("__other", top_order).alias(top_col),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("zone_id"))
    )


def zone_performance(fact: DataFrame) -> DataFrame:
    """All-time measures per pickup zone, highest revenue first."""
    return _location_performance(fact, "pickup", "dropoff", "top_dropoff_borough")


def dropoff_zone_performance(fact: DataFrame) -> DataFrame:
    """The zone measures on the dropoff role, with the commonest pickup borough."""
    return _location_performance(fact, "dropoff", "pickup", "top_pickup_borough")
