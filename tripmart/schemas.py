"""Schemas, code tables and fixed value lists of the trip warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

# The 19 columns the raw load copies from a yearly trip source, in load order.
RAW_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", MONEY),
        T.StructField("rate_code", T.StringType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", MONEY),
        T.StructField("extra", MONEY),
        T.StructField("mta_tax", MONEY),
        T.StructField("tip_amount", MONEY),
        T.StructField("tolls_amount", MONEY),
        T.StructField("imp_surcharge", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("pickup_location_id", T.StringType()),
        T.StructField("dropoff_location_id", T.StringType()),
        T.StructField("data_file_year", T.LongType()),
        T.StructField("data_file_month", T.LongType()),
    ]
)
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIPS_SCHEMA.fields]

# The yearly source has one more column, the airport fee, which the load skips.
SOURCE_TRIPS_SCHEMA = T.StructType(
    RAW_TRIPS_SCHEMA.fields[:14]
    + [T.StructField("airport_fee", MONEY)]
    + RAW_TRIPS_SCHEMA.fields[14:]
)

ZONE_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_geom", T.StringType()),
    ]
)
RAW_ZONE_COLUMNS = ["zone_id", "zone_name", "borough"]

# Business key of a trip: two records with equal values here are the same trip.
TRIP_KEY = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
]

# Staged trip columns, in output order.
STAGED_TRIP_COLUMNS = [
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "payment_type_id",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "imp_surcharge",
    "total_amount",
    "trip_duration_minutes",
    "data_file_year",
    "data_file_month",
]

# Raw amount columns cast to double by staging.
AMOUNT_COLUMNS = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "imp_surcharge",
    "total_amount",
]

# Fact (and enriched trip) columns, in output order.
FACT_COLUMNS = [
    "trip_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "rate_code_id",
    "vendor_id",
    "pickup_date",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone_name",
    "pickup_borough",
    "dropoff_zone_name",
    "dropoff_borough",
    "payment_type_name",
    "rate_code_name",
    "pickup_year",
    "pickup_month",
    "pickup_hour",
    "pickup_day_of_week",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "avg_speed_mph",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tip_pct",
    "tolls_amount",
    "imp_surcharge",
    "total_amount",
]

# Payment type codes and their labels; other codes have no label.
PAYMENT_TYPE_LABELS = [
    ("1", "Credit card"),
    ("2", "Cash"),
    ("3", "No charge"),
    ("4", "Dispute"),
    ("5", "Unknown"),
    ("6", "Voided trip"),
]

# Rate codes and their labels; matching is on the exact string, so '1.0' has none.
RATE_CODE_LABELS = [
    ("1", "Standard rate"),
    ("2", "JFK"),
    ("3", "Newark"),
    ("4", "Nassau or Westchester"),
    ("5", "Negotiated fare"),
    ("6", "Group ride"),
]

# Zone names that mark an airport zone, matched exactly.
AIRPORT_ZONE_NAMES = ["JFK Airport", "LaGuardia Airport", "Newark Airport"]

# The accepted borough names of the zone dimension.
ACCEPTED_BOROUGHS = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR"]
