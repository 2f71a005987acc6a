"""The history of the zone dimension: every state of a zone, with the days it was valid on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.store import TableStore, new_run_id

TABLE = "zone_history"
STATE = ["zone_name", "borough", "is_airport"]
SCHEMA = "zone_id string, valid_from date, valid_to date, zone_name string, borough string, is_airport boolean"


def next_states(history: DataFrame, zones: DataFrame, day: dt.date) -> DataFrame:
    """The history after ``zones``, one row per zone, became the valid dimension on ``day``.

    States that differ from it or miss in it end on that day, which they no longer include. Each new
    or changed zone begins one. NULL equals NULL. Deliveries come in the order of their days.
    """
    current = history.where("valid_to IS NULL").alias("old")
    zones = zones.select("zone_id", *STATE, F.lit(True).alias("delivered")).alias("new")
    both = current.join(zones, F.col("old.zone_id").eqNullSafe(F.col("new.zone_id")), "full_outer")
    state = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in STATE))
    stays = F.col("old.valid_from").isNotNull() & F.col("delivered").isNotNull() & state("old").eqNullSafe(state("new"))
    row = lambda side, begin, end: F.struct(F.col(f"{side}.zone_id"), begin.alias("valid_from"), end.cast("date").alias("valid_to"), *(F.col(f"{side}.{c}") for c in STATE))
    today, open_end = F.lit(day), F.lit(None)
    old = F.when(F.col("old.valid_from").isNotNull(), row("old", F.col("old.valid_from"), F.when(~stays, today)))
    new = F.when(F.col("delivered").isNotNull() & ~stays, row("new", today, open_end))
    changed = both.select(F.explode(F.array(old, new)).alias("s")).where("s IS NOT NULL").select("s.*")
    return history.where("valid_to IS NOT NULL").union(changed)


def deliver_zones(store: TableStore, zones: DataFrame, day: dt.date) -> DataFrame:
    """Take in a zone dimension and publish the history with it, which is returned."""
    spark, run_id = store.spark, new_run_id()
    history = store.read(TABLE, spark.createDataFrame([], SCHEMA).schema)
    history = spark.createDataFrame([], SCHEMA) if history is None else history
    path = store.write(next_states(history, zones, day).coalesce(1), TABLE, run_id)
    store.publish({TABLE: path}, run_id)
    return spark.read.schema(SCHEMA).parquet(path)


def trips_by_state(history: DataFrame, fact: DataFrame) -> DataFrame:
    """The history with the trips that were picked up in each zone while the state was valid."""
    days = fact.groupBy("pickup_location_id", "pickup_date").agg(F.count(F.lit(1)).alias("n"))
    inside = (
        (F.col("zone_id") == F.col("pickup_location_id"))
        & (F.col("pickup_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("pickup_date") < F.col("valid_to")))
    )
    return history.join(days, inside, "left").groupBy(*history.columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("trips"))
