"""The pipeline on the hand-checked case: filters, both dedups, labels, marts and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests import golden
from tripmart.plans import checks, models
from tripmart.schemas import FACT_COLUMNS, STAGED_TRIP_COLUMNS


def _fact(spark):
    staged = models.stage_trips(golden.raw_trips(spark))
    zones = models.stage_zones(golden.raw_zones(spark))
    return models.enrich_trips(staged, zones)


def test_staging_keeps_five_trips_in_column_order(spark):
    staged = models.stage_trips(golden.raw_trips(spark))
    assert staged.columns == STAGED_TRIP_COLUMNS
    rows = staged.orderBy("pickup_datetime", "vendor_id").collect()
    assert len(rows) == 5
    first = [r for r in rows if r["pickup_datetime"] == dt.datetime(2023, 1, 1, 10, 0)][0]
    assert first["fare_amount"] == 50.0 and first["trip_duration_minutes"] == 30
    null_vendor = [r for r in rows if r["vendor_id"] is None][0]
    assert null_vendor["tip_amount"] == 0.0


def test_zone_dedup_keeps_first_name(spark):
    zones = {r["zone_id"]: r["zone_name"] for r in models.stage_zones(golden.raw_zones(spark)).collect()}
    assert len(zones) == 6 and zones["103"] == "Ellis Island"


def test_enrichment_labels_speed_and_keys(spark):
    fact = _fact(spark)
    assert fact.columns == FACT_COLUMNS
    rows = {(r["pickup_datetime"], r["vendor_id"]): r for r in fact.collect()}
    assert len(rows) == 5
    r1 = rows[(dt.datetime(2023, 1, 1, 10, 0), "1")]
    assert (r1["avg_speed_mph"], r1["tip_pct"], r1["pickup_day_of_week"]) == (30.0, 20.0, 1)
    assert r1["pickup_zone_name"] == "JFK Airport" and r1["payment_type_name"] == "Credit card"
    assert r1["rate_code_name"] == "JFK"
    assert None not in {r["trip_id"] for r in rows.values()} and len({r["trip_id"] for r in rows.values()}) == 5
    r6 = rows[(dt.datetime(2023, 1, 2, 9, 0), None)]
    assert r6["pickup_zone_name"] is None and r6["payment_type_name"] is None and r6["rate_code_name"] is None
    r5 = rows[(dt.datetime(2023, 1, 1, 23, 50), "2")]
    assert (r5["trip_duration_minutes"], r5["avg_speed_mph"], r5["tip_pct"]) == (299, 6.0, 0.0)
    assert r5["pickup_date"] == dt.date(2023, 1, 1)


def test_daily_metrics(spark):
    got = [tuple(r) for r in models.daily_metrics(_fact(spark)).collect()]
    assert got == golden.EXPECTED_DAILY


def test_zone_performance(spark):
    got = [tuple(r) for r in models.zone_performance(_fact(spark)).collect()]
    assert got == golden.EXPECTED_ZONES


def test_checks_fire_on_the_dirty_rows(spark):
    fact = _fact(spark)
    zones = models.dim_zones(models.stage_zones(golden.raw_zones(spark)))
    negative = checks.negative_amount_trips_of(fact).collect()
    assert [(r["fare_amount"], r["tip_amount"]) for r in negative] == [(12.0, -3.0)]
    orphans = sorted((r["role"], r["location_id"]) for r in checks.orphan_location_trips_of(fact, zones).collect())
    assert orphans == [("dropoff", "999"), ("pickup", "999")]
    assert checks.unaccepted_boroughs_of(zones).count() == 0


def test_freshness_thresholds(spark):
    raw = golden.raw_trips(spark)
    status = {
        as_of: checks.source_freshness_of(raw, dt.datetime(*as_of)).first()["status"]
        for as_of in [(2023, 1, 3, 12), (2023, 1, 3, 13), (2023, 1, 4, 13)]
    }
    assert list(status.values()) == ["pass", "warn", "error"]
    empty = raw.where(F.lit(False))
    row = checks.source_freshness_of(empty, dt.datetime(2023, 1, 3)).first()
    assert row["max_pickup_datetime"] is None and row["status"] == "error"


def test_declared_checks_report_36_rows(spark):
    fact = _fact(spark)
    zones = models.stage_zones(golden.raw_zones(spark))
    relations = {
        "fact_trips": fact,
        "stage_zones": zones,
        "dim_zones": models.dim_zones(zones),
        "daily_metrics": models.daily_metrics(fact),
        "zone_performance": models.zone_performance(fact),
    }
    report = checks.declared_checks(relations, fact_models=["stage_trips", "enrich_trips"]).collect()
    assert len(report) == 36
    failing = [(r["model"], r["check"]) for r in report if r["status"] == "fail"]
    assert failing == [("fact_trips", "non_negative")]
