"""Physical plans and stored layout: pruning, pushdown, pre-shuffle dedup, atomic publication."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.plans import checks, loads, models
from tripmart.plans.warehouse import RefreshStopped, TripWarehouse
from tripmart.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def warehouse(spark, sf_small, scratch):
    return TripWarehouse(spark, sf_small, scratch)


def test_dedup_limits_each_key_before_the_shuffle(spark, sf_small):
    raw = loads.raw_trips(spark, sf_small, 2023)
    plan = _plan(models.stage_trips(raw))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    raw = loads.raw_trips(spark, sf_small, 2023)
    plan = models.stage_trips(raw)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trip_distance)" in plan
    assert "airport_fee" not in plan


def test_zone_lookups_are_broadcast(spark, sf_small, warehouse):
    plan = _plan(warehouse.enriched_trips())
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_trips_are_dealt_out_by_day_before_they_are_enriched(warehouse, monkeypatch):
    stored, write = [], warehouse.store.write
    monkeypatch.setattr(warehouse.store, "write", lambda df, *a, **k: stored.append(df) or write(df, *a, **k))
    fact = warehouse.fact()
    plan = stored[0]._jdf.queryExecution().optimizedPlan().toString()
    # One shuffle of trips serves the choice among their records and the storage by day.
    assert plan.count("RepartitionByExpression") == 1 and "RebalancePartitions" not in plan
    assert plan.index("md5(") < plan.index("row_number()") < plan.index("RepartitionByExpression")
    assert fact.count() == warehouse.enriched_trips().count()
    physical = _plan(stored[0])
    assert physical.count("rangepartitioning(pickup_datetime") == 1 and "hashpartitioning(vendor_id" not in physical


def test_day_read_prunes_partitions(warehouse):
    day = loads.trips_for_day_in(warehouse, "2023-07-04")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert day.select(F.countDistinct("pickup_date")).first()[0] <= 1


def test_fact_files_are_sorted_by_borough_and_payment(spark, warehouse):
    warehouse.fact()
    path = warehouse.store.current_path("fact_trips")
    files = glob.glob(os.path.join(path, "pickup_date=*", "*.parquet"))
    assert files
    checked = 0
    for f in files[:40]:
        t = pq.read_table(f, columns=["pickup_borough", "payment_type_name"]).to_pylist()
        keys = [((r["pickup_borough"] is not None, r["pickup_borough"] or ""), (r["payment_type_name"] is not None, r["payment_type_name"] or "")) for r in t]
        assert keys == sorted(keys)
        checked += 1
    assert checked


def test_stopped_refresh_publishes_nothing_and_rerun_matches(spark, warehouse):
    first = checks.refresh_and_check_in(warehouse).collect()
    before = {n: warehouse.store.current_path(n) for n in ["fact_trips", "dim_zones", "daily_metrics", "zone_performance"]}

    def stop(name, path):
        raise RefreshStopped(name)

    with pytest.raises(RefreshStopped):
        checks.refresh_and_check_in(warehouse, after_write=stop)
    after_stop = {n: warehouse.store.current_path(n) for n in before}
    assert after_stop == before
    second = checks.refresh_and_check_in(warehouse).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    published = warehouse.read_fact(warehouse.store.current_path("fact_trips"))
    original = warehouse.read_fact(before["fact_trips"])
    assert published.exceptAll(original).count() == 0 and original.exceptAll(published).count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, sf_small):
    raw = loads.raw_trips(spark, sf_small, 2023)
    a = models.stage_trips(raw)
    b = models.stage_trips(raw.repartition(7, "pickup_location_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changed_source_gives_a_new_fact(spark, sf_small, scratch):
    from tripmart.plans.warehouse import fact_of, warehouse_for

    rows = spark.read.parquet(f"{sf_small}/yellow_trips_2023.parquet")
    spark.read.parquet(f"{sf_small}/zone_geom.parquet").write.parquet(f"{scratch}/zone_geom.parquet")
    rows.limit(800).write.parquet(f"{scratch}/yellow_trips_2023.parquet")
    before, root = fact_of(spark, scratch).count(), warehouse_for(spark, scratch).root
    assert warehouse_for(spark, scratch).root == root
    rows.limit(200).write.mode("overwrite").parquet(f"{scratch}/yellow_trips_2023.parquet")
    assert 0 < fact_of(spark, scratch).count() < before


def test_stored_tables_are_compressed_with_zstd(spark, scratch):
    store, rows = TableStore(spark, scratch), spark.range(9).withColumn("day", F.col("id") % 2)
    store.write(rows, "whole", "1")
    store.write(rows, "by_day", "1", partition_by="day")
    store.write_parts(rows, "parts", "1", ["day"])
    files = glob.glob(f"{scratch}/**/*.parquet", recursive=True)
    assert len(files) >= 5
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
