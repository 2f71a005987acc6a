"""Expected-result SQL of the trip layers, for checking the Spark jobs.

``TRIP_LAYERS_SQL`` is a ``WITH`` list (DuckDB dialect) that defines
``stage_trips``, ``stage_zones``, ``enrich_trips``, ``fact_trips`` and
``dim_zones`` over source views named ``yellow_trips_2023`` and
``zone_geom``.  Query SQL appends more common table expressions or a final
``SELECT``.  Money, miles and percentages carry whole hundredths, so exact
sums and half-away-from-zero means are taken on integer hundredths.
"""

from __future__ import annotations


def cents(col: str) -> str:
    """A 2-decimal number as an exact integer of hundredths."""
    return f"CAST(round(({col}) * 100) AS HUGEINT)"


def div_round(num: str, den: str, digits: int) -> str:
    """``num / den`` (integers) rounded half away from zero to ``digits`` digits, as a double."""
    scale = 10**digits
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"sign({num}) * sign({den}) * ((2 * {scale} * abs({num}) + abs({den})) // (2 * abs({den}))) "
        f"/ CAST({scale} AS DOUBLE) END)"
    )


def mean_r(col: str, digits: int, hundredths: bool = True) -> str:
    """Mean of the non-NULL values, rounded half away from zero to ``digits``."""
    if hundredths:
        total = f"sum({cents(col)})"
        return div_round(total, f"(100 * count({col}))", digits)
    return div_round(f"sum(CAST({col} AS HUGEINT))", f"count({col})", digits)


def sum_r2(col: str) -> str:
    """Exact sum of a 2-decimal column, as a double."""
    return f"(sum({cents(col)}) / CAST(100 AS DOUBLE))"


def speed_r1(col: str) -> str:
    """Mean of a double, rounded half away from zero to one digit."""
    return f"CAST(round(CAST(avg({col}) AS DECIMAL(38, 9)), 1) AS DOUBLE)"


def _stage_trips_sql(source: str) -> str:
    return f"""
typed_{source} AS (
    SELECT vendor_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
           CAST(passenger_count AS BIGINT) AS passenger_count,
           CAST(trip_distance AS DOUBLE) AS trip_distance,
           rate_code AS rate_code_id, store_and_fwd_flag, payment_type AS payment_type_id,
           CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(extra AS DOUBLE) AS extra,
           CAST(mta_tax AS DOUBLE) AS mta_tax, CAST(tip_amount AS DOUBLE) AS tip_amount,
           CAST(tolls_amount AS DOUBLE) AS tolls_amount, CAST(imp_surcharge AS DOUBLE) AS imp_surcharge,
           CAST(total_amount AS DOUBLE) AS total_amount,
           CAST(date_sub('minute', pickup_datetime, dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
           data_file_year, data_file_month
    FROM {source}
),
valid_{source} AS (
    SELECT * FROM typed_{source}
    WHERE trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 AND passenger_count > 0
      AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
      AND trip_duration_minutes > 0 AND trip_duration_minutes < 300
),
stage_{source} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
            ORDER BY fare_amount ASC NULLS FIRST, passenger_count ASC NULLS FIRST,
                     trip_distance ASC NULLS FIRST, rate_code_id ASC NULLS FIRST,
                     store_and_fwd_flag ASC NULLS FIRST, payment_type_id ASC NULLS FIRST,
                     extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST, tip_amount ASC NULLS FIRST,
                     tolls_amount ASC NULLS FIRST, imp_surcharge ASC NULLS FIRST,
                     total_amount ASC NULLS FIRST, trip_duration_minutes ASC NULLS FIRST,
                     data_file_year ASC NULLS FIRST, data_file_month ASC NULLS FIRST) AS rn
        FROM valid_{source}
    ) WHERE rn = 1
)"""


TRIP_LAYERS_SQL = (
    "WITH"
    + _stage_trips_sql("yellow_trips_2023")
    + """,
stage_trips AS (SELECT * FROM stage_yellow_trips_2023),
stage_zones AS (
    SELECT zone_id, zone_name, borough FROM (
        SELECT zone_id, zone_name, borough,
               row_number() OVER (PARTITION BY zone_id
                                  ORDER BY zone_name ASC NULLS FIRST, borough ASC NULLS FIRST) AS rn
        FROM zone_geom
    ) WHERE rn = 1
),
enrich_trips AS (
    SELECT
        md5(coalesce(length(t.vendor_id) || ':' || t.vendor_id, '-')
            || '26:' || strftime(t.pickup_datetime, '%Y-%m-%d %H:%M:%S.%f')
            || '26:' || strftime(t.dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f')
            || coalesce(length(t.pickup_location_id) || ':' || t.pickup_location_id, '-')
            || coalesce(length(t.dropoff_location_id) || ':' || t.dropoff_location_id, '-')) AS trip_id,
        t.pickup_location_id, t.dropoff_location_id, t.payment_type_id, t.rate_code_id, t.vendor_id,
        CAST(t.pickup_datetime AS DATE) AS pickup_date, t.pickup_datetime, t.dropoff_datetime,
        pz.zone_name AS pickup_zone_name, pz.borough AS pickup_borough,
        dz.zone_name AS dropoff_zone_name, dz.borough AS dropoff_borough,
        CASE t.payment_type_id WHEN '1' THEN 'Credit card' WHEN '2' THEN 'Cash' WHEN '3' THEN 'No charge'
             WHEN '4' THEN 'Dispute' WHEN '5' THEN 'Unknown' WHEN '6' THEN 'Voided trip' END AS payment_type_name,
        CASE t.rate_code_id WHEN '1' THEN 'Standard rate' WHEN '2' THEN 'JFK' WHEN '3' THEN 'Newark'
             WHEN '4' THEN 'Nassau or Westchester' WHEN '5' THEN 'Negotiated fare' WHEN '6' THEN 'Group ride'
             END AS rate_code_name,
        CAST(year(t.pickup_datetime) AS BIGINT) AS pickup_year,
        CAST(month(t.pickup_datetime) AS BIGINT) AS pickup_month,
        CAST(hour(t.pickup_datetime) AS BIGINT) AS pickup_hour,
        CAST(dayofweek(t.pickup_datetime) + 1 AS BIGINT) AS pickup_day_of_week,
        t.passenger_count, t.trip_distance, t.trip_duration_minutes,
        t.trip_distance / (CAST(t.trip_duration_minutes AS DOUBLE) / CAST(60 AS DOUBLE)) AS avg_speed_mph,
        t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
        CASE WHEN t.payment_type_id = '1' AND t.fare_amount > 0
             THEN """
    + div_round(f"100 * {cents('t.tip_amount')}", cents("t.fare_amount"), 2)
    + """ END AS tip_pct,
        t.tolls_amount, t.imp_surcharge, t.total_amount
    FROM stage_trips t
    LEFT JOIN stage_zones pz ON t.pickup_location_id = pz.zone_id
    LEFT JOIN stage_zones dz ON t.dropoff_location_id = dz.zone_id
),
fact_trips AS (SELECT * FROM enrich_trips),
dim_zones AS (
    SELECT zone_id, zone_name, borough,
           coalesce(zone_name IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport'), false) AS is_airport
    FROM stage_zones
)"""
)


def stage_trips_sql_for(source: str) -> str:
    """Common table expressions staging another trip source; defines ``stage_<source>``."""
    return _stage_trips_sql(source)


def trip_layers_sql_for(source: str) -> str:
    """The same common table expressions, without ``WITH``, over another trip source."""
    return TRIP_LAYERS_SQL.removeprefix("WITH").replace("yellow_trips_2023", source)
