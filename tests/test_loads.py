"""Raw ingestion, multi-year backfill and the month-by-month fact build."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.plans import loads
from tripmart.plans.warehouse import TripWarehouse


def test_ingest_replaces_the_whole_table(spark, sf_small, scratch):
    wh = TripWarehouse(spark, sf_small, scratch)
    loads.ingest_trips_year_in(wh, 2022)
    loaded = loads.ingest_trips_year_in(wh, 2023)
    current = loads.read_raw_trips(spark, wh.store.current_path("raw_trips"))
    assert current.where(F.col("data_file_year") == 2022).count() == 0
    assert current.count() == loaded.count() == loads.raw_trips(spark, sf_small, 2023).count()
    again = loads.ingest_trips_year_in(wh, 2023)
    assert again.exceptAll(loaded).count() == 0 and loaded.exceptAll(again).count() == 0


def test_backfill_later_load_wins_and_rerun_is_idempotent(spark, sf_small, scratch):
    dest = f"{scratch}/raw"
    first = loads.backfill(spark, sf_small, [2022, 2023], dest).collect()
    second = loads.backfill(spark, sf_small, [2022, 2023], dest).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    days_2023 = {
        r[0]
        for r in loads.raw_trips(spark, sf_small, 2023).select(F.to_date("pickup_datetime")).distinct().collect()
    }
    for year, day, _ in first:
        if year == 2022:
            assert day not in days_2023
    total = sum(r[2] for r in first)
    assert total >= loads.raw_trips(spark, sf_small, 2023).count()


def test_incremental_build_equals_full_fact_and_restarts(spark, sf_small, scratch):
    wh = TripWarehouse(spark, sf_small, scratch)
    work = f"{scratch}/incremental"
    loads.incremental_fact(wh, work, months=[1, 2, 3])
    built = loads.incremental_fact(wh, work)
    full = wh.enriched_trips()
    assert built.exceptAll(full).count() == 0 and full.exceptAll(built).count() == 0
    rerun = loads.incremental_fact(wh, work)
    assert rerun.count() == built.count()
