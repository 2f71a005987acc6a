"""Sketch-based queries stay within their error bounds against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripmart.plans import analytics
from tripmart.plans.warehouse import fact_of


def test_top_dropoff_borough_within_one_percent(spark, sf_mid):
    fact = fact_of(spark, sf_mid)
    counts = {}
    for r in fact.groupBy("pickup_location_id", "dropoff_borough").count().collect():
        counts.setdefault(r[0], {})[r[1]] = r[2]
    for r in analytics.approx_top_dropoff_borough_of(fact).collect():
        c = counts[r["pickup_location_id"]]
        n = sum(c.values())
        exact = c.get(r["top_dropoff_borough"], 0)
        assert abs(r["approx_count"] - exact) <= 0.01 * n
        assert exact >= max(c.values()) - 0.01 * n


def test_distinct_routes_within_five_percent(spark, sf_mid):
    fact = fact_of(spark, sf_mid)
    exact = {
        r[0]: r[1]
        for r in fact.groupBy("pickup_date")
        .agg(F.countDistinct("pickup_location_id", "dropoff_location_id"))
        .collect()
    }
    for r in analytics.approx_distinct_routes_per_day_of(fact).collect():
        assert abs(r["approx_routes"] - exact[r["pickup_date"]]) <= 0.05 * exact[r["pickup_date"]]


def test_quantiles_rank_within_one_percent(spark, sf_mid):
    fact = fact_of(spark, sf_mid)
    values = {}
    for b, d, a in fact.select("pickup_borough", "trip_duration_minutes", "total_amount").collect():
        values.setdefault(b, ([], []))
        values[b][0].append(d)
        values[b][1].append(a)
    for r in analytics.approx_duration_quantiles_by_borough_of(fact).collect():
        durations, amounts = (sorted(v) for v in values[r["pickup_borough"]])
        n = len(durations)
        assert r["trips"] == n
        slack = math.ceil(0.01 * n)
        for p, got, ordered in [
            (0.5, r["p50_duration_minutes"], durations),
            (0.9, r["p90_duration_minutes"], durations),
            (0.5, r["p50_total_amount"], amounts),
            (0.9, r["p90_total_amount"], amounts),
        ]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
