"""Data-quality jobs and the nightly refresh with its declared checks.

Checks return the violating rows (none means pass) or, for the refresh
report, one row per declared check with its failure count.  Counts are
computed by Spark aggregations; only the small report reaches the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.quality import (
    check_accepted_values,
    check_non_negative,
    check_relationships,
    freshness_status,
    not_null_failures,
)
from tripmart.plans import models
from tripmart.plans.layers_sql import TRIP_LAYERS_SQL
from tripmart.plans.warehouse import RefreshStopped, TripWarehouse, fact_of, warehouse_for
from tripmart.schemas import ACCEPTED_BOROUGHS, RAW_TRIP_COLUMNS, TRIP_KEY
from tripmart.sources.raw import source_scan
from tripmart.sources.store import Measures

# Declared checks: (model, check, column).  The amount check lists its three columns.
NOT_NULL_CHECKS = {
    "stage_trips": [
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "pickup_location_id",
        "dropoff_location_id",
    ],
    "stage_zones": ["zone_id", "zone_name", "borough"],
    "enrich_trips": ["trip_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount"],
    "fact_trips": [
        "trip_id",
        "pickup_date",
        "trip_distance",
        "total_amount",
        "pickup_location_id",
        "dropoff_location_id",
    ],
    "dim_zones": ["zone_id", "borough", "is_airport"],
    "daily_metrics": ["pickup_date", "total_trips", "total_revenue"],
    "zone_performance": ["zone_id"],
}
UNIQUE_CHECKS = {
    "stage_zones": "zone_id",
    "enrich_trips": "trip_id",
    "fact_trips": "trip_id",
    "dim_zones": "zone_id",
    "daily_metrics": "pickup_date",
    "zone_performance": "zone_id",
}
AMOUNT_COLUMNS_CHECKED = ["total_amount", "fare_amount", "tip_amount"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _spec_rows(specs: Sequence[tuple[str, str, str, Column]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(model).alias("model"),
                F.lit(check).alias("check"),
                F.lit(col).alias("column_name"),
                fail.cast("bigint").alias("failures"),
            )
            for model, check, col, fail in specs
        ]
    )


def aggregate_report(df: DataFrame, specs: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """Report rows (model, check, column, failures) from aggregate expressions, in one scan of ``df``."""
    return df.agg(_spec_rows(specs).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def not_null_specs(model: str, columns: Sequence[str]) -> list[tuple[str, str, str, Column]]:
    return [(model, "not_null", c, not_null_failures(c)) for c in columns]


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Number of non-NULL values of ``column`` occurring more than once (one row, ``failures``)."""
    dupes = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return dupes.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def unique_report(df: DataFrame, models_: Sequence[str], column: str) -> DataFrame:
    """Uniqueness of ``column``, reported once per model sharing these rows."""
    rows = [
        F.struct(F.lit(m).alias("model"), F.lit("unique").alias("check"), F.lit(column).alias("column_name"))
        for m in models_
    ]
    return (
        duplicate_values(df, column)
        .select(F.explode(F.array(*rows)).alias("r"), "failures")
        .select("r.*", "failures")
    )


def non_negative_failures() -> Column:
    """Rows with a negative total, fare or tip (NULL amounts do not count)."""
    cond = None
    for c in AMOUNT_COLUMNS_CHECKED:
        cond = (F.col(c) < 0) if cond is None else (cond | (F.col(c) < 0))
    return F.count_if(F.coalesce(cond, F.lit(False)))


Spec = tuple[str, str, str, Column]


def counted_specs(model: str) -> list[Spec]:
    """The checks of a model that count failing rows one by one."""
    specs = not_null_specs(model, NOT_NULL_CHECKS.get(model, []))
    if model == "fact_trips":
        specs.append((model, "non_negative", ",".join(AMOUNT_COLUMNS_CHECKED), non_negative_failures()))
    return specs


def spec_measures(specs: Sequence[Spec]) -> Measures:
    """The failure counts of checks, to be taken while the checked rows are written."""
    return Measures({f"{model}:{check}:{column}": failures for model, check, column, failures in specs})


def measured_report(spark: SparkSession, measures: Measures) -> DataFrame:
    """Report rows (model, check, column, failures) of the checks measured during a write."""
    rows = [(*name.split(":"), int(n)) for name, n in measures.values().items()]
    return spark.createDataFrame(rows, T.StructType(REPORT_SCHEMA.fields[:4]))


def with_status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def boroughs_report(dim: DataFrame) -> DataFrame:
    """The accepted-values check of the zone dimension."""
    bad_boroughs = check_accepted_values(dim, "borough", ACCEPTED_BOROUGHS)
    return aggregate_report(bad_boroughs, [("dim_zones", "accepted_values", "borough", F.count(F.lit(1)))])


def model_checks(model: str, rows: DataFrame, measures: Measures | None = None) -> DataFrame:
    """All declared checks of one model; ``measures`` holds those already taken while it was written."""
    counted = aggregate_report(rows, counted_specs(model)) if measures is None else measured_report(rows.sparkSession, measures)
    parts = [counted]
    if model in UNIQUE_CHECKS:
        parts.append(unique_report(rows, [model], UNIQUE_CHECKS[model]))
    if model == "dim_zones":
        parts.append(boroughs_report(rows))
    return with_status(reduce(DataFrame.unionByName, parts))


def declared_checks(
    relations: dict[str, DataFrame], fact_models: Sequence[str] = (), measures: Measures | None = None
) -> DataFrame:
    """The 36 declared checks over the given relations, as one report.

    Models listed in ``fact_models`` hold exactly the rows of
    ``relations["fact_trips"]``; their checks share the fact's scans: one
    aggregate for every NULL count and the amount check, one grouping for
    ``trip_id`` uniqueness.  If ``measures`` were taken of these rows while the fact
    was written, they replace the aggregate.
    """
    counted = ["fact_trips", *fact_models]
    parts = [aggregate_report(relations[m], counted_specs(m)) for m in NOT_NULL_CHECKS if m not in counted]
    if measures is None:
        parts.insert(0, aggregate_report(relations["fact_trips"], [spec for m in counted for spec in counted_specs(m)]))
    else:
        parts.insert(0, measured_report(relations["fact_trips"].sparkSession, measures))
    shared = [m for m, c in UNIQUE_CHECKS.items() if c == "trip_id" and (m == "fact_trips" or m in fact_models)]
    if shared:
        parts.append(unique_report(relations["fact_trips"], shared, "trip_id"))
    for model, col in UNIQUE_CHECKS.items():
        if model not in shared:
            parts.append(unique_report(relations[model], [model], col))
    parts.append(boroughs_report(relations["dim_zones"]))
    return with_status(reduce(DataFrame.unionByName, parts))


def refresh_and_check_in(
    wh: TripWarehouse, after_write: Callable[[str, str], None] | None = None
) -> DataFrame:
    """Rebuild and publish the stored models of ``wh``, then report every declared check.

    The staged and enriched views hold exactly the rows of the new fact
    (enrichment keeps one row per staged trip, and the fact stores the
    enriched rows), so their checks are evaluated on the stored fact rather
    than by recomputing the deduplication.  What can be counted row by row is
    measured while the fact is written.
    """
    same_rows = ["stage_trips", "enrich_trips"]
    measures = spec_measures([spec for m in ["fact_trips", *same_rows] for spec in counted_specs(m)])
    paths = wh.refresh(after_write=after_write, measures=measures)
    spark = wh.spark
    relations = {
        "fact_trips": wh.read_fact(paths["fact_trips"]),
        "stage_zones": wh.staged_zones(),
        "dim_zones": wh.read_stored("dim_zones", paths["dim_zones"]),
        "daily_metrics": wh.read_stored("daily_metrics", paths["daily_metrics"]),
        "zone_performance": wh.read_stored("zone_performance", paths["zone_performance"]),
    }
    report = declared_checks(relations, fact_models=same_rows, measures=measures)
    rows = report.collect()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def refresh_and_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly job: rebuild fact, dimension and marts, publish them together, report the 36 checks."""
    return refresh_and_check_in(warehouse_for(spark, source_dir))


def refresh_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a refresh right after its first table is written, then run it again.

    The stopped run publishes nothing, so readers keep the previous tables;
    the second run writes fresh versions and publishes them together.
    Returns the second run's check report.
    """
    wh = warehouse_for(spark, source_dir)

    def stop(name: str, path: str) -> None:
        raise RefreshStopped(f"stopped after writing {name}")

    try:
        refresh_and_check_in(wh, after_write=stop)
    except RefreshStopped:
        pass
    return refresh_and_check_in(wh)


# -- quality checks over single relations --------------------------------------


def duplicate_zone_ids_of(raw_zones: DataFrame) -> DataFrame:
    """Zone ids occurring in more than one raw row, with row count and distinct names."""
    return (
        raw_zones.where(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("zone_name").alias("distinct_names"))
        .where(F.col("row_count") > 1)
    )


def unaccepted_boroughs_of(dim: DataFrame) -> DataFrame:
    """Non-NULL boroughs of the dimension outside the accepted names, with zone counts."""
    return check_accepted_values(dim, "borough", ACCEPTED_BOROUGHS).withColumnRenamed("n", "zones")


def negative_amount_trips_of(fact: DataFrame) -> DataFrame:
    return check_non_negative(fact, AMOUNT_COLUMNS_CHECKED, ["trip_id"])


def orphan_location_trips_of(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """(trip, role) pairs whose location id matches no dimension row."""
    zones = dim.select("zone_id")

    def orphans(role: str) -> DataFrame:
        col = f"{role}_location_id"
        return check_relationships(fact.select("trip_id", col), col, zones, "zone_id").select(
            "trip_id", F.lit(role).alias("role"), F.col(col).alias("location_id")
        )

    return orphans("pickup").unionByName(orphans("dropoff"))


def duplicate_trip_groups_of(raw: DataFrame) -> DataFrame:
    """Trip keys held by two or more rows passing the staging row tests."""
    valid = models.valid_trips(models.typed_trips(raw))
    return (
        valid.groupBy(*TRIP_KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("fare_amount").alias("min_fare"),
            F.max("fare_amount").alias("max_fare"),
        )
        .where(F.col("records") >= 2)
    )


def out_of_year_trips_of(raw: DataFrame) -> DataFrame:
    year = F.year("pickup_datetime").cast("bigint")
    return (
        raw.where(year != F.col("data_file_year"))
        .groupBy(year.alias("pickup_year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def late_file_records_of(raw: DataFrame) -> DataFrame:
    month = F.month("pickup_datetime").cast("bigint")
    return (
        raw.where(F.year("pickup_datetime") == F.col("data_file_year"))
        .groupBy(month.alias("pickup_month"), F.col("data_file_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("months_late", F.col("data_file_month") - F.col("pickup_month"))
    )


def raw_null_profile_of(source: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values.

    Every column is unpivoted to (column, canonical text) pairs; the
    (column, value) pairs are deduplicated with map-side partial
    aggregation, so only distinct values cross the network.  Decimals and
    timestamps render to canonical text, so equal values compare equal.
    Rows are first dealt out to tasks that can hold all their values.
    """
    tasks = max(source.sparkSession.sparkContext.defaultParallelism, -(-source.count() // models.ROWS_PER_TASK))
    stacked = source.repartition(tasks, *source.columns).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in source.columns
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )
    return profile


def source_freshness_of(raw: DataFrame, as_of, warn_after: float = 24, error_after: float = 48) -> DataFrame:
    """Newest pickup time against warn and error thresholds, as of a given time."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    newest = raw.agg(F.max("pickup_datetime").alias("max_pickup_datetime"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_pickup_datetime"), as_of_ts) / F.lit(3_600_000_000.0)
    return newest.select("max_pickup_datetime", age.alias("age_hours")).withColumn(
        "status", freshness_status(F.col("age_hours"), warn_after, error_after)
    )


def staging_rejects_of(raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops, each with the first rule it breaks.

    Rules, in order: distance, fare, total and passengers NULL or not
    positive; duration in whole minutes NULL or outside (0, 300); missing
    pickup or dropoff zone; finally 'duplicate' for a row passing every rule
    that loses the per-trip choice of staging.  Kept rows plus these rows
    give back the raw table.
    """
    typed = models.typed_trips(raw.withColumn("__raw", F.struct(*RAW_TRIP_COLUMNS)), keep=["__raw"])

    def not_positive(name: str) -> Column:
        c = F.col(name)
        return c.isNull() | ~(c > 0) | F.isnan(c.cast("double"))

    minutes = F.col("trip_duration_minutes")
    reason = (
        F.when(not_positive("trip_distance"), F.lit("trip_distance"))
        .when(not_positive("fare_amount"), F.lit("fare_amount"))
        .when(not_positive("total_amount"), F.lit("total_amount"))
        .when(not_positive("passenger_count"), F.lit("passenger_count"))
        .when(minutes.isNull() | (minutes <= 0) | (minutes >= 300), F.lit("duration"))
        .when(F.col("pickup_location_id").isNull(), F.lit("pickup_location_id"))
        .when(F.col("dropoff_location_id").isNull(), F.lit("dropoff_location_id"))
    )
    with_reason = typed.withColumn("reason", reason)
    rule_rejects = with_reason.where(F.col("reason").isNotNull()).select("__raw", "reason")
    passing = with_reason.where(F.col("reason").isNull()).drop("reason")
    # Losers of the per-trip choice. Only the raw columns are shuffled; the typed ones come again from them.
    ordered = models.in_time_order(passing.select("__raw.*"), raw.count())
    typed = models.typed_trips(ordered.withColumn("__raw", F.struct(*RAW_TRIP_COLUMNS)), keep=["__raw"])
    choice = Window.partitionBy(*TRIP_KEY).orderBy(*models.trip_preference())
    losers = typed.withColumn("choice", F.row_number().over(choice)).where("choice > 1").select("__raw", F.lit("duplicate").alias("reason"))
    return rule_rejects.unionByName(losers).select("__raw.*", "reason")


# -- jobs ------------------------------------------------------------------------


def duplicate_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness check on the raw zone lookup: repeated zone ids with row and name counts."""
    return duplicate_zone_ids_of(warehouse_for(spark, source_dir).raw_zones())


def unaccepted_boroughs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted-values check: dimension boroughs outside the six names, with zone counts."""
    return unaccepted_boroughs_of(warehouse_for(spark, source_dir).dim())


def negative_amount_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips with a negative total, fare or tip."""
    return negative_amount_trips_of(fact_of(spark, source_dir))


def orphan_location_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relationship check: fact trips whose pickup or dropoff zone is not in the dimension."""
    wh = warehouse_for(spark, source_dir)
    return orphan_location_trips_of(wh.fact(), wh.dim())


def duplicate_trip_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips recorded more than once among rows passing the staging tests, with fare spread."""
    return duplicate_trip_groups_of(warehouse_for(spark, source_dir).raw_trips())


def out_of_year_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records whose pickup year differs from their data file's year, by pickup year."""
    return out_of_year_trips_of(warehouse_for(spark, source_dir).raw_trips())


def late_file_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records by pickup month against the month of the file they arrived in."""
    return late_file_records_of(warehouse_for(spark, source_dir).raw_trips())


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and distinct-value counts of every column of the 2023 trip source."""
    return raw_null_profile_of(source_scan(spark, source_dir, "yellow_trips_2023"))


FRESHNESS_AS_OF = _dt.datetime(2024, 1, 2, 0, 0, 0)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staleness of the raw trips as of 2024-01-02 00:00: newest pickup, age in hours, status."""
    return source_freshness_of(warehouse_for(spark, source_dir).raw_trips(), FRESHNESS_AS_OF)


def staging_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the raw rows staging drops, with the first rule each breaks; stored and read back."""
    wh = warehouse_for(spark, source_dir)
    return wh.replace_table(staging_rejects_of(wh.raw_trips()), "staging_rejects")


def mart_reconciliation_of(wh: TripWarehouse) -> DataFrame:
    """Row counts of every layer, and whether both stored marts account for every fact row."""
    fact = wh.fact()

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("relation"), "rows", F.lit(None).cast("bigint").alias("trips_covered")
        )

    def mart(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"), F.sum("total_trips").cast("bigint").alias("trips_covered")
        ).select(F.lit(name).alias("relation"), "rows", "trips_covered")

    parts = [
        count_of("raw_trips", wh.raw_trips()),
        count_of("stage_trips", wh.staged_trips()),
        count_of("enrich_trips", wh.enriched_trips()),
        count_of("fact_trips", fact),
        mart("daily_metrics", wh.mart("daily_metrics")),
        mart("zone_performance", wh.mart("zone_performance")),
        count_of("raw_zones", wh.raw_zones()),
        count_of("stage_zones", wh.staged_zones()),
        count_of("dim_zones", wh.dim()),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    fact_rows = fact.select(F.count(F.lit(1))).scalar()
    return counts.withColumn(
        "consistent",
        F.col("trips_covered").isNull() | (F.col("trips_covered") == fact_rows),
    )


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the layers: row counts and whether the marts add up to the fact."""
    return mart_reconciliation_of(warehouse_for(spark, source_dir))


# -- expected-result SQL (DuckDB), over source views yellow_trips_2023 and zone_geom --


def _not_null_sql(model: str, relation: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, 'not_null' AS \"check\", '{column}' AS column_name, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {relation}"
    )


def _unique_sql(model: str, relation: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, 'unique' AS \"check\", '{column}' AS column_name, count(*) AS failures "
        f"FROM (SELECT {column} FROM {relation} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    )


_MARTS_SQL = """,
daily_metrics AS (
    SELECT pickup_date, count(*) AS total_trips, sum(total_amount) AS total_revenue
    FROM fact_trips GROUP BY pickup_date
),
zone_performance AS (SELECT pickup_location_id AS zone_id, count(*) AS total_trips FROM fact_trips GROUP BY 1),
checks AS (
"""

REFRESH_AND_CHECK_SQL = (
    TRIP_LAYERS_SQL
    + _MARTS_SQL
    + "\nUNION ALL\n".join(
        [_not_null_sql(m, m, c) for m, cols in NOT_NULL_CHECKS.items() for c in cols]
        + [_unique_sql(m, m, c) for m, c in UNIQUE_CHECKS.items()]
        + [
            "SELECT 'dim_zones', 'accepted_values', 'borough', count(DISTINCT borough) FROM dim_zones "
            "WHERE borough IS NOT NULL AND borough NOT IN "
            "('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR')",
            "SELECT 'fact_trips', 'non_negative', 'total_amount,fare_amount,tip_amount', count(*) "
            "FROM fact_trips WHERE total_amount < 0 OR fare_amount < 0 OR tip_amount < 0",
        ]
    )
    + """
)
SELECT model, "check", column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
"""
)

REFRESH_RESTART_AFTER_STOP_SQL = REFRESH_AND_CHECK_SQL

DUPLICATE_ZONE_IDS_SQL = """
SELECT zone_id, count(*) AS row_count, count(DISTINCT zone_name) AS distinct_names
FROM zone_geom WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1
"""

UNACCEPTED_BOROUGHS_SQL = TRIP_LAYERS_SQL + """
SELECT borough, count(*) AS zones FROM dim_zones
WHERE borough IS NOT NULL AND borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR')
GROUP BY borough
"""

NEGATIVE_AMOUNT_TRIPS_SQL = TRIP_LAYERS_SQL + """
SELECT trip_id, total_amount, fare_amount, tip_amount FROM fact_trips
WHERE total_amount < 0 OR fare_amount < 0 OR tip_amount < 0
"""

ORPHAN_LOCATION_TRIPS_SQL = TRIP_LAYERS_SQL + """
SELECT trip_id, 'pickup' AS role, pickup_location_id AS location_id FROM fact_trips
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT zone_id FROM dim_zones WHERE zone_id IS NOT NULL)
UNION ALL
SELECT trip_id, 'dropoff' AS role, dropoff_location_id AS location_id FROM fact_trips
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT zone_id FROM dim_zones WHERE zone_id IS NOT NULL)
"""

DUPLICATE_TRIP_GROUPS_SQL = TRIP_LAYERS_SQL + """
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       count(*) AS records, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM valid_yellow_trips_2023 GROUP BY ALL HAVING count(*) >= 2
"""

OUT_OF_YEAR_TRIPS_SQL = """
SELECT CAST(year(pickup_datetime) AS BIGINT) AS pickup_year, count(*) AS rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM yellow_trips_2023 WHERE year(pickup_datetime) <> data_file_year GROUP BY 1
"""

LATE_FILE_RECORDS_SQL = """
SELECT CAST(month(pickup_datetime) AS BIGINT) AS pickup_month, data_file_month, count(*) AS rows,
       data_file_month - CAST(month(pickup_datetime) AS BIGINT) AS months_late
FROM yellow_trips_2023 WHERE year(pickup_datetime) = data_file_year GROUP BY 1, 2
"""

_SOURCE_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "rate_code",
    "store_and_fwd_flag", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "imp_surcharge", "airport_fee", "total_amount", "pickup_location_id", "dropoff_location_id",
    "data_file_year", "data_file_month",
]

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM yellow_trips_2023"
    for c in _SOURCE_COLUMNS
)

SOURCE_FRESHNESS_SQL = """
SELECT max(pickup_datetime) AS max_pickup_datetime,
       (epoch_us(TIMESTAMP '2024-01-02 00:00:00') - epoch_us(max(pickup_datetime))) / 3600000000.0 AS age_hours,
       CASE WHEN max(pickup_datetime) IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2024-01-02 00:00:00') - epoch_us(max(pickup_datetime))) / 3600000000.0 > 48 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2024-01-02 00:00:00') - epoch_us(max(pickup_datetime))) / 3600000000.0 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM yellow_trips_2023
"""

STAGING_REJECTS_SQL = """
WITH r AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code,
           store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           imp_surcharge, total_amount, pickup_location_id, dropoff_location_id, data_file_year, data_file_month,
           date_sub('minute', pickup_datetime, dropoff_datetime) AS mins
    FROM yellow_trips_2023
),
t AS (
    SELECT *, CASE
        WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'trip_distance'
        WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'fare_amount'
        WHEN total_amount IS NULL OR total_amount <= 0 THEN 'total_amount'
        WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 'passenger_count'
        WHEN mins IS NULL OR mins <= 0 OR mins >= 300 THEN 'duration'
        WHEN pickup_location_id IS NULL THEN 'pickup_location_id'
        WHEN dropoff_location_id IS NULL THEN 'dropoff_location_id'
    END AS reason FROM r
),
k AS (
    SELECT *, row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        ORDER BY CAST(fare_amount AS DOUBLE) NULLS FIRST, passenger_count NULLS FIRST,
                 CAST(trip_distance AS DOUBLE) NULLS FIRST, rate_code NULLS FIRST, store_and_fwd_flag NULLS FIRST,
                 payment_type NULLS FIRST, CAST(extra AS DOUBLE) NULLS FIRST, CAST(mta_tax AS DOUBLE) NULLS FIRST,
                 CAST(tip_amount AS DOUBLE) NULLS FIRST, CAST(tolls_amount AS DOUBLE) NULLS FIRST,
                 CAST(imp_surcharge AS DOUBLE) NULLS FIRST, CAST(total_amount AS DOUBLE) NULLS FIRST,
                 mins NULLS FIRST, data_file_year NULLS FIRST, data_file_month NULLS FIRST) AS rn
    FROM t WHERE reason IS NULL
)
SELECT * EXCLUDE (mins) FROM t WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (mins, rn, reason), 'duplicate' AS reason FROM k WHERE rn > 1
"""

MART_RECONCILIATION_SQL = TRIP_LAYERS_SQL + """,
c AS (
    SELECT 'raw_trips' AS relation, count(*) AS rows, CAST(NULL AS BIGINT) AS trips_covered FROM yellow_trips_2023
    UNION ALL SELECT 'stage_trips', count(*), NULL FROM stage_trips
    UNION ALL SELECT 'enrich_trips', count(*), NULL FROM enrich_trips
    UNION ALL SELECT 'fact_trips', count(*), NULL FROM fact_trips
    UNION ALL SELECT 'daily_metrics', count(DISTINCT pickup_date), count(*) FROM fact_trips
    UNION ALL SELECT 'zone_performance', count(DISTINCT pickup_location_id), count(*) FROM fact_trips
    UNION ALL SELECT 'raw_zones', count(*), NULL FROM zone_geom
    UNION ALL SELECT 'stage_zones', count(*), NULL FROM stage_zones
    UNION ALL SELECT 'dim_zones', count(*), NULL FROM dim_zones
)
SELECT relation, rows, trips_covered,
       trips_covered IS NULL OR trips_covered = (SELECT count(*) FROM fact_trips) AS consistent
FROM c
"""


# -- reversals -----------------------------------------------------------------------


def reversal_matches_of(raw: DataFrame) -> DataFrame:
    """Per pickup day: reversal records, how many cancel a recorded trip, and the revenue they cancel.

    A reversal is a raw record with payment type '3' and a negative total.
    It matches when a record with the same trip key (NULL equals NULL) and
    exactly the opposite total and fare exists.  The match is a semi-join,
    so an original recorded twice still counts one match per reversal.
    """
    keyed = raw.select(*TRIP_KEY, "payment_type", "total_amount", "fare_amount")
    reversals = keyed.where((F.col("payment_type") == "3") & (F.col("total_amount") < 0))
    originals = keyed.where(F.col("total_amount") > 0).select(
        *[F.col(k).alias(f"__o_{k}") for k in TRIP_KEY],
        (-F.col("total_amount")).alias("__o_total"),
        (-F.col("fare_amount")).alias("__o_fare"),
    )
    cond = F.lit(True)
    for k in TRIP_KEY:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__o_{k}"))
    cond = cond & (F.col("total_amount") == F.col("__o_total")) & F.col("fare_amount").eqNullSafe(F.col("__o_fare"))
    matched = reversals.join(originals, cond, "left_semi").select(
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.lit(1).alias("__matched"),
        F.col("total_amount"),
    )
    all_reversals = reversals.select(
        F.to_date("pickup_datetime").alias("pickup_date"), F.lit(0).alias("__matched"), F.col("total_amount")
    )
    return (
        all_reversals.unionByName(matched)
        .groupBy("pickup_date")
        .agg(
            F.count_if(F.col("__matched") == 0).cast("bigint").alias("reversals"),
            F.count_if(F.col("__matched") == 1).cast("bigint").alias("matched_reversals"),
            F.coalesce(
                F.round(-F.sum(F.when(F.col("__matched") == 1, F.col("total_amount"))), 2),
                F.lit(0).cast("decimal(38,2)"),
            ).cast("double").alias("reversed_revenue"),
        )
    )


def reversal_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversal records of the 2023 trips per pickup day, matched against the trips they cancel."""
    return reversal_matches_of(warehouse_for(spark, source_dir).raw_trips())


REVERSAL_MATCHES_SQL = """
WITH r AS (
    SELECT * FROM yellow_trips_2023 WHERE payment_type = '3' AND total_amount < 0
),
o AS (SELECT * FROM yellow_trips_2023 WHERE total_amount > 0),
m AS (
    SELECT r.* FROM r WHERE EXISTS (
        SELECT 1 FROM o
        WHERE o.vendor_id IS NOT DISTINCT FROM r.vendor_id
          AND o.pickup_datetime IS NOT DISTINCT FROM r.pickup_datetime
          AND o.dropoff_datetime IS NOT DISTINCT FROM r.dropoff_datetime
          AND o.pickup_location_id IS NOT DISTINCT FROM r.pickup_location_id
          AND o.dropoff_location_id IS NOT DISTINCT FROM r.dropoff_location_id
          AND o.total_amount = -r.total_amount
          AND o.fare_amount IS NOT DISTINCT FROM -r.fare_amount
    )
),
a AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS reversals FROM r GROUP BY 1),
b AS (
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS matched_reversals,
           CAST(-sum(total_amount) AS DOUBLE) AS reversed_revenue
    FROM m GROUP BY 1
)
SELECT a.pickup_date, a.reversals, coalesce(b.matched_reversals, 0) AS matched_reversals,
       coalesce(b.reversed_revenue, 0.0) AS reversed_revenue
FROM a LEFT JOIN b USING (pickup_date)
"""
