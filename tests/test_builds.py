"""Builds behind checks, on the hand-checked case with a damaged and a repaired zone lookup."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import golden
from tripmart.plans import checks, models
from tripmart.plans.builds import PUBLISHED, checked_build
from tripmart.sources.store import TableStore


def _statuses(report):
    rows = report.collect()
    assert len(rows) == 36 and len({(r["model"], r["check"], r["column_name"]) for r in rows}) == 36
    return {(r["model"], r["check"], r["column_name"]): (r["failures"], r["status"]) for r in rows}


def test_a_failed_check_stops_only_what_depends_on_it(spark, scratch):
    store = TableStore(spark, scratch)
    trips = golden.raw_trips(spark).where("tip_amount >= 0 and total_amount >= 0")
    zones = golden.raw_zones(spark)
    good = _statuses(checked_build(store, trips, zones))
    assert set(good.values()) == {(0, "pass")}
    before = {name: store.current_path(name) for name in PUBLISHED}
    assert None not in before.values()

    # A zone without a name, made up for the test.
    damaged = zones.withColumn("zone_name", F.when(F.col("zone_id") != "4", F.col("zone_name")))
    found = _statuses(checked_build(store, trips, damaged))
    failed = {k for k, (_, status) in found.items() if status == "fail"}
    assert failed == {("stage_zones", "not_null", "zone_name")} and found[failed.pop()][0] == 1
    skipped = {k[0] for k, v in found.items() if v == (None, "skipped")}
    assert skipped == {"enrich_trips", "fact_trips", "dim_zones", "daily_metrics", "zone_performance"}
    assert {k[0] for k, v in found.items() if v == (0, "pass")} == {"stage_trips", "stage_zones"}
    assert {name: store.current_path(name) for name in PUBLISHED} == before

    # One negative tip fails the fact; the zone dimension doesn't depend on it.
    found = _statuses(checked_build(store, golden.raw_trips(spark), zones))
    assert found["fact_trips", "non_negative", "total_amount,fare_amount,tip_amount"] == (1, "fail")
    assert {k[0] for k, v in found.items() if v[1] == "skipped"} == {"daily_metrics", "zone_performance"}
    assert {v[1] for k, v in found.items() if k[0] == "dim_zones"} == {"pass"}
    assert {name: store.current_path(name) for name in PUBLISHED} == before


def test_checks_measured_during_the_write_equal_a_separate_scan(spark, scratch):
    fact = models.enrich_trips(models.stage_trips(golden.raw_trips(spark)), models.stage_zones(golden.raw_zones(spark)))
    fact = fact.withColumn("pickup_location_id", F.when(F.col("fare_amount") > 12, F.col("pickup_location_id")))
    measures = checks.spec_measures(checks.counted_specs("fact_trips"))
    path = TableStore(spark, scratch).write(fact, "fact_trips", "1", "pickup_date", ["pickup_borough"], measures)
    found = sorted(map(tuple, checks.model_checks("fact_trips", spark.read.parquet(path), measures).collect()))
    assert found == sorted(map(tuple, checks.model_checks("fact_trips", fact).collect()))
    assert sum(r[3] for r in found) > 1


def test_the_fact_is_dealt_out_before_it_is_enriched(spark, scratch, monkeypatch):
    store, stored = TableStore(spark, scratch), {}
    write = store.write
    monkeypatch.setattr(store, "write", lambda df, name, *a, **k: stored.setdefault(name, df) and write(df, name, *a, **k))
    checked_build(store, golden.raw_trips(spark).where("tip_amount >= 0 and total_amount >= 0"), golden.raw_zones(spark))
    plan = stored["fact_trips"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "RebalancePartitions" not in plan
    assert plan.index("md5(") < plan.index("RepartitionByExpression")
