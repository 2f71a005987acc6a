"""Figures of periods from stored daily summaries, against exact ones from the trips."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tripmart.plans.summaries import any_period_metrics_in, day_summaries, period_metrics
from tripmart.plans.warehouse import TripWarehouse


def test_periods_match_the_trips(spark, sf_mid, scratch):
    wh = TripWarehouse(spark, sf_mid, scratch)
    found = any_period_metrics_in(wh)
    trips = defaultdict(list)
    for day, *trip in wh.fact().select("pickup_date", "pickup_location_id", "dropoff_location_id", "trip_duration_minutes").collect():
        for period, start in (("month", day.replace(day=1)), ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)), ("year", day.replace(month=1, day=1))):
            trips[period, start].append(trip)
    rows = {(r["period"], r["period_start"]): r for r in found.collect()}
    assert rows.keys() == trips.keys()
    for key, own in trips.items():
        r, zones = rows[key], Counter(t[1] for t in own)
        routes = len({(a, b) for a, b, _ in own})
        assert r["trips"] == len(own) and abs(r["distinct_routes"] - routes) <= 0.04 * routes
        assert r["median_duration_minutes"] == statistics.median_low(t[2] for t in own)
        assert r["top_dropoff_trips"] == max(zones.values()) == zones[r["top_dropoff_location_id"]]
    assert "fact_trips" not in found._jdf.queryExecution().executedPlan().toString()


def test_any_set_of_days_and_no_days(spark, scratch):
    fact = spark.createDataFrame(
        [("2023-01-01", "1", "2", 5), ("2023-01-09", "1", "2", 7), ("2023-01-09", "2", None, 9)],
        "pickup_date string, pickup_location_id string, dropoff_location_id string, trip_duration_minutes bigint",
    ).withColumn("pickup_date", F.to_date("pickup_date"))
    everything = F.inline(F.array(F.struct(F.lit("all").alias("period"), F.lit("2023-01-01").cast("date").alias("period_start"))))
    found = [tuple(r)[2:] for r in period_metrics(day_summaries(fact), everything).collect()]
    assert found == [(3, 2.0, 7, "2", 2)]
    assert period_metrics(day_summaries(fact.limit(0)), everything).count() == 0
