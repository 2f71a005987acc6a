"""Changes between versions of the fact, the history of zones, and trips that are too fast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests import golden
from tripmart.plans import models
from tripmart.plans.comparison import trip_changes, version_changes
from tripmart.plans.fleet import judged_trips
from tripmart.plans.zone_states import deliver_zones, trips_by_state
from tripmart.sources.store import TableStore

ZONE = "zone_id string, zone_name string, borough string, is_airport boolean"


def test_changes_between_versions(spark, scratch):
    day, store = dt.date(2023, 1, 1), TableStore(spark, scratch)
    schema = "trip_id string, pickup_date date, total_amount double, note string"
    old = spark.createDataFrame([("a", day, 1.0, None), ("b", day, 2.5, None), ("c", day, 4.0, "x")], schema)
    new = spark.createDataFrame([("a", day, 1.0, None), ("b", day, 2.5, "y"), ("d", day, 8.0, None)], schema)
    found = sorted(tuple(r)[1:] for r in version_changes(store, old, new).collect())
    assert found == [("added", 1, 0.0, 8.0), ("changed", 1, 2.5, 2.5), ("removed", 1, 4.0, 0.0)]
    stored = {r["trip_id"]: (r["old"], r["new"]) for r in store.read("trip_changes").collect()}
    assert stored.keys() == {"b", "c", "d"} and stored["b"][1]["note"] == "y" and stored["d"][0] is None
    assert version_changes(store, new, new).count() == 0


def test_versions_dealt_out_alike_are_compared_without_a_shuffle(spark):
    raw, zones = golden.raw_trips(spark), models.stage_zones(golden.raw_zones(spark))
    fact = lambda rows: models.enrich_trips(models.stage_trips(rows, tasks=3), zones, True)
    old, new = fact(raw.where("fare_amount < 12")), fact(raw)
    changes = trip_changes(old, new, ["pickup_datetime"])
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(pickup_datetime") == 2 and "Exchange hashpartitioning(trip_id" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 2
    key = lambda df: sorted((r["trip_id"], r["change"]) for r in df.collect())
    assert key(changes) == key(trip_changes(old, new)) and not changes.isEmpty()


def test_zone_states(spark, scratch):
    store, days = TableStore(spark, scratch), [dt.date(2023, m, 1) for m in range(1, 6)]
    first = [("1", "A", None, False), ("2", "B", "Queens", False), (None, None, None, False)]
    second = [("1", "A", None, False), ("2", "B", "Bronx", False), ("3", "C", "Bronx", True)]
    for day, rows in zip(days, (first, first, second, second, first)):
        history = deliver_zones(store, spark.createDataFrame(rows, ZONE), day)
    found = {(r["zone_id"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month, r["borough"]) for r in history.collect()}
    assert found == {
        ("1", 1, None, None), ("2", 1, 3, "Queens"), ("2", 3, 5, "Bronx"), ("2", 5, None, "Queens"),
        ("3", 3, 5, "Bronx"), (None, 1, 3, None), (None, 5, None, None),
    }
    assert history.count() == len(found)
    fact = spark.createDataFrame([("2", days[2]), ("2", days[2]), ("2", days[1]), ("9", days[0])], "pickup_location_id string, pickup_date date")
    trips = {(r["zone_id"], r["valid_from"].month): r["trips"] for r in trips_by_state(history, fact).where("trips > 0").collect()}
    assert trips == {("2", 3): 2, ("2", 1): 1}


def test_five_times_the_median_is_still_believed(spark):
    # Medians are 10 in hour 1, and 15 (of 10 and 20) in hour 2.
    speeds = [(1, 10.0), (1, 10.0), (1, 50.0), (1, 8.0), (1, 50.5), (2, 10.0), (2, 20.0), (3, None)]
    judged = judged_trips(spark.createDataFrame(speeds, "pickup_hour bigint, avg_speed_mph double"))
    assert [r["avg_speed_mph"] for r in judged.where("implausible").collect()] == [50.5]
    assert judged.count() == len(speeds) and judged.where(F.col("implausible").isNull()).isEmpty()
