"""Builds that test each model before anything is made from it, and the named relations of the warehouse.

A gated build goes through the models in order. Once a model is built, its declared checks
run; if one fails, the models that depend on it, directly or through others, are left out and
the rest carries on. Tables are published together, and only if every check has passed.

A named load puts the raw tables, the staged views and the marts into the session's catalog, one
namespace for each layer. Everything after the raw tables is built from these.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import sum_exact
from tripmart.operators.relational import BROADCAST_ROW_LIMIT
from tripmart.plans import models
from tripmart.plans.checks import REPORT_SCHEMA, UNIQUE_CHECKS, counted_specs, model_checks, spec_measures
from tripmart.plans.layers_sql import trip_layers_sql_for
from tripmart.plans.loads import ensure_namespace, ingest_trips_year_in, ingest_zones_in, register_table
from tripmart.plans.warehouse import FACT_CLUSTER, FACT_PARTITION, TripWarehouse, warehouse_for
from tripmart.schemas import RAW_TRIP_COLUMNS
from tripmart.sources.store import TableStore, new_run_id

#: What each model is built from, in build order.
INPUTS = {
    "stage_trips": [],
    "stage_zones": [],
    "enrich_trips": ["stage_trips", "stage_zones"],
    "fact_trips": ["enrich_trips"],
    "dim_zones": ["stage_zones"],
    "daily_metrics": ["fact_trips"],
    "zone_performance": ["fact_trips"],
}
#: Tables that readers see; the other models only serve the build.
PUBLISHED = ["fact_trips", "dim_zones", "daily_metrics", "zone_performance"]


def builders(raw_trips: DataFrame, raw_zones: DataFrame) -> dict[str, Callable[..., DataFrame]]:
    """How each model comes from its inputs."""

    def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
        return models.enrich_trips(trips, zones, zones.count() <= BROADCAST_ROW_LIMIT)

    return {
        "stage_trips": lambda: models.stage_trips(raw_trips),
        "stage_zones": lambda: models.stage_zones(raw_zones),
        "enrich_trips": enrich,
        "fact_trips": models.fact_trips,
        "dim_zones": models.dim_zones,
        "daily_metrics": models.daily_metrics,
        "zone_performance": models.zone_performance,
    }


def stored_model(build: dict[str, Callable[..., DataFrame]], model: str, built: dict[str, DataFrame]) -> tuple[DataFrame, dict]:
    """The rows of a model made from those already built, and the layout it is stored in.

    For the fact, staged trips are dealt out by pickup time before they are enriched: without labels
    and keys they are half as large. If there are too many zones for a broadcast, enriched trips are.
    """
    if model != "fact_trips":
        return build[model](*(built[name] for name in INPUTS[model])), {}
    staged, zones = built["stage_trips"], built["stage_zones"]
    small, enriched = zones.count() <= BROADCAST_ROW_LIMIT, built["enrich_trips"]
    if small:
        enriched = build["enrich_trips"](models.in_time_order(staged, staged.count()), zones)
    return build[model](enriched), {"partition_by": FACT_PARTITION, "cluster_by": FACT_CLUSTER, "dealt": small}


def skipped_checks(spark: SparkSession, model: str) -> DataFrame:
    """The checks of a model that wasn't built, without failure counts."""
    declared = [(m, check, column) for m, check, column, _ in counted_specs(model)]
    declared += [(model, "unique", UNIQUE_CHECKS[model])] if model in UNIQUE_CHECKS else []
    declared += [(model, "accepted_values", "borough")] if model == "dim_zones" else []
    return spark.createDataFrame([(*names, None, "skipped") for names in declared], REPORT_SCHEMA)


def checked_build(store: TableStore, raw_trips: DataFrame, raw_zones: DataFrame) -> DataFrame:
    """Build all models behind their checks, publish if all pass, and report each declared check.

    Enriched trips are a view over the stored staged trips. All other models are stored
    before they are checked, and what can be counted row by row is measured meanwhile.
    """
    spark, run_id = store.spark, new_run_id()
    build, passed, paths, report = builders(raw_trips, raw_zones), {}, {}, []
    for model, inputs in INPUTS.items():
        if any(name not in passed for name in inputs):
            report += skipped_checks(spark, model).collect()
            continue
        rows, layout = stored_model(build, model, passed)
        measures = None
        if model != "enrich_trips":
            measures = spec_measures(counted_specs(model))
            paths[model] = store.write(rows, model, run_id, measures=measures, **layout)
            rows = spark.read.schema(rows.schema).parquet(paths[model]).select(*rows.columns)
        found = model_checks(model, rows, measures).collect()
        report += found
        if all(r["status"] == "pass" for r in found):
            passed[model] = rows
    if len(passed) == len(INPUTS):
        store.publish({name: paths[name] for name in PUBLISHED}, run_id)
    return spark.createDataFrame(report, REPORT_SCHEMA)


# -- named relations ---------------------------------------------------------------

#: The namespace and relations of each layer.
LAYERS = {
    "raw": ["trips", "taxi_zones"],
    "staging": ["stage_trips", "stage_zones"],
    "intermediate": ["enrich_trips"],
    "marts": ["fact_trips", "dim_zones", "daily_metrics", "zone_performance"],
}


def named_build(wh: TripWarehouse, year: int) -> None:
    """Load a year's trips and the zones, build every model from these tables, and name all relations.

    Staged trips are stored once; the view over them and that over the enriched trips, whose
    rows the fact holds, read the stored versions. Names move to a new version only when all
    tables of the run are published, so a stopped run leaves them where they were.
    """
    spark, store, run_id = wh.spark, wh.store, new_run_id()
    ingest_trips_year_in(wh, year)
    ingest_zones_in(wh)
    build = builders(spark.table("tripmart_raw.trips").select(*RAW_TRIP_COLUMNS), spark.table("tripmart_raw.taxi_zones"))
    built, paths = {}, {}
    for model in INPUTS:
        rows, layout = stored_model(build, model, built)
        built[model] = rows
        if model != "enrich_trips":
            paths[model] = store.write(rows, model, run_id, **layout)
            built[model] = spark.read.schema(rows.schema).parquet(paths[model]).select(*rows.columns)
    store.publish(paths, run_id)
    for layer in ("staging", "intermediate", "marts"):
        ensure_namespace(spark, f"tripmart_{layer}", f"{wh.root}/{layer}")
        for model in LAYERS[layer]:
            name, path = f"tripmart_{layer}.{model}", paths.get(model, paths["fact_trips"])
            if layer == "marts":
                register_table(built[model], name, path)
            else:
                columns = ", ".join(built[model].columns)
                spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")


def relations_report(spark: SparkSession) -> DataFrame:
    """What the catalog has under each relation's name: layer, relation, kind, row_count and revenue."""
    report = []
    for layer, names in LAYERS.items():
        for name in names:
            rows = spark.table(f"tripmart_{layer}.{name}")
            amount = next((c for c in ("total_amount", "total_revenue") if c in rows.columns), None)
            revenue = sum_exact(amount).cast("double") if amount else F.lit(None).cast("double")
            kind = "view" if spark.catalog.getTable(f"tripmart_{layer}.{name}").tableType == "VIEW" else "table"
            told = [F.lit(x).alias(c) for x, c in ((layer, "layer"), (name, "relation"), (kind, "kind"))]
            report.append(rows.agg(F.count(F.lit(1)).alias("row_count"), revenue.alias("revenue")).select(*told, "row_count", "revenue"))
    return reduce(DataFrame.unionByName, report)


def load_and_build_year(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    """Load 2022 into named raw tables, build and name all models from them, and report each relation."""
    wh = TripWarehouse(spark, source_dir, f"{warehouse_for(spark, source_dir).root}/named", year)
    named_build(wh, year)
    return relations_report(spark)


# -- retention -----------------------------------------------------------------------


def readable_versions(wh: TripWarehouse) -> DataFrame:
    """Each version that can still be read: version, is_current, trips, days and zones."""
    counted = lambda table, column: [
        wh.spark.read.parquet(path).agg(F.count(F.lit(1)).alias(column)).withColumn("version", F.lit(n).cast("bigint"))
        for n, _, path in wh.store.versions(table)
    ]
    trips, days, zones = (
        reduce(DataFrame.unionByName, counted(*x))
        for x in (("fact_trips", "trips"), ("daily_metrics", "days"), ("zone_performance", "zones"))
    )
    newest = wh.store.versions("fact_trips")[-1][0]
    found = trips.join(days, "version").join(zones, "version")
    return found.select("version", (F.col("version") == newest).alias("is_current"), "trips", "days", "zones")


def keep_newest_versions(spark: SparkSession, source_dir: str, keep: int = 2) -> DataFrame:
    """Publish refreshes of 2022, 2023 and 2024 one after another, then remove all but the newest two."""
    wh = TripWarehouse(spark, source_dir, f"{warehouse_for(spark, source_dir).root}/retention/{new_run_id()}")
    for wh.year in (2022, 2023, 2024):
        wh.refresh(views=False)
    wh.store.keep_newest("fact_trips", keep)
    return readable_versions(wh)


# -- expected-result SQL (DuckDB) ------------------------------------------------------

_REVENUE = "CAST(sum(CAST({} AS DECIMAL(38, 9))) AS DOUBLE)"
LOAD_AND_BUILD_YEAR_SQL = (
    "WITH"
    + trip_layers_sql_for("yellow_trips_2022")
    + f"""
SELECT 'raw' AS layer, 'trips' AS relation, 'table' AS kind, count(*) AS row_count,
       {_REVENUE.format("total_amount")} AS revenue FROM yellow_trips_2022
UNION ALL SELECT 'raw', 'taxi_zones', 'table', count(*), NULL FROM zone_geom
UNION ALL SELECT 'staging', 'stage_trips', 'view', count(*), {_REVENUE.format("total_amount")} FROM stage_trips
UNION ALL SELECT 'staging', 'stage_zones', 'view', count(*), NULL FROM stage_zones
UNION ALL SELECT 'intermediate', 'enrich_trips', 'view', count(*), {_REVENUE.format("total_amount")} FROM enrich_trips
UNION ALL SELECT 'marts', 'fact_trips', 'table', count(*), {_REVENUE.format("total_amount")} FROM fact_trips
UNION ALL SELECT 'marts', 'dim_zones', 'table', count(*), NULL FROM dim_zones
UNION ALL SELECT 'marts', 'daily_metrics', 'table', count(DISTINCT pickup_date), {_REVENUE.format("total_amount")} FROM fact_trips
UNION ALL SELECT 'marts', 'zone_performance', 'table', count(DISTINCT pickup_location_id),
       {_REVENUE.format("total_amount")} FROM fact_trips
"""
)

_VERSION_SQL = """
SELECT {version} AS version, {current} AS is_current, * FROM (
    WITH {layers}
    SELECT count(*) AS trips, count(DISTINCT pickup_date) AS days, count(DISTINCT pickup_location_id) AS zones FROM fact_trips
)"""
KEEP_NEWEST_VERSIONS_SQL = " UNION ALL ".join(
    _VERSION_SQL.format(version=n, current=n == 3, layers=trip_layers_sql_for(f"yellow_trips_{year}")) for n, year in ((2, 2023), (3, 2024))
)
