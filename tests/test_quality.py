"""Quality checks fire on dirty tables; quarantined rows plus kept rows give back the source."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.plans import checks, models
from tripmart.sources.raw import raw_trips, raw_zones


def test_rejects_and_kept_rows_rebuild_the_raw_table(spark, odd_dir):
    raw = raw_trips(spark, odd_dir, 2023)
    rejects = checks.staging_rejects_of(raw)
    valid = models.valid_trips(models.typed_trips(raw.withColumn("__raw", F.struct(*raw.columns)), keep=["__raw"]))
    kept = models.dedup_trips(valid.drop("__raw"))
    assert rejects.count() + kept.count() == raw.count()
    reasons = {r[0] for r in rejects.select("reason").distinct().collect()}
    assert {"duplicate", "duration", "trip_distance"} <= reasons


def test_duplicate_zone_ids_fire_on_dirty_lookup(spark, odd_dir):
    dupes = {r["zone_id"]: r for r in checks.duplicate_zone_ids_of(raw_zones(spark, odd_dir)).collect()}
    assert dupes
    assert all(r["row_count"] > 1 for r in dupes.values())


def test_null_profile_counts_every_column(spark, odd_dir):
    from tripmart.sources.raw import source_scan

    src = source_scan(spark, odd_dir, "yellow_trips_2023")
    profile = {r["column_name"]: r for r in checks.raw_null_profile_of(src).collect()}
    assert set(profile) == set(src.columns)
    total = src.count()
    for name, r in profile.items():
        assert r["rows"] == total
        assert r["nulls"] == src.where(F.col(name).isNull()).count()


def test_null_profile_deals_rows_out_before_it_counts_values(spark, odd_dir):
    from tripmart.sources.raw import source_scan

    profile = checks.raw_null_profile_of(source_scan(spark, odd_dir, "yellow_trips_2023"))
    assert "REPARTITION_BY_NUM" in profile._jdf.queryExecution().executedPlan().toString()


def test_rejects_take_one_shuffle_of_raw_rows(spark, odd_dir):
    plan = checks.staging_rejects_of(raw_trips(spark, odd_dir, 2023))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(pickup_datetime") == 1 and "hashpartitioning" not in plan
