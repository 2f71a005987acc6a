"""Deliveries that are replaced, sent again and stopped; files of untouched days stay as they are."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from tripmart.plans import models
from tripmart.plans.deliveries import CurrentWarehouse, fact_tables, reissue_file
from tripmart.sources.store import TableStore, new_run_id


def _zones(spark):
    return models.stage_zones(golden.raw_zones(spark))


def _full_fact(spark, raw):
    return models.enrich_trips(models.stage_trips(raw), _zones(spark))


def _same(a, b) -> bool:
    a = a.select(*b.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _files(tables) -> dict[str, list]:
    """Names and change times of the current fact files of each day."""
    found = {}
    for day, path in tables.store.current_parts("fact_trips").items():
        files = glob.glob(os.path.join(path.removeprefix("file:"), "*.parquet"))
        found[day] = sorted((f, os.stat(f).st_mtime_ns) for f in files)
    return found


def test_a_reissued_file_rebuilds_only_its_days(spark, scratch):
    raw = golden.raw_trips(spark)
    # Records of one trip lie in different files; file 2 has rows of the second day only.
    second = (F.to_date("pickup_datetime") == dt.date(2023, 1, 2)) & F.col("vendor_id").isNull()
    raw = raw.withColumn("data_file_month", F.when(second, 2).otherwise(1).cast("bigint"))
    tables = fact_tables(TableStore(spark, scratch), _zones(spark))
    tables.deliver(raw, F.col("data_file_month"))
    assert _same(tables.read("fact_trips"), _full_fact(spark, raw))
    before = _files(tables)
    corrected = raw.where("data_file_month = 2").withColumn("fare_amount", (F.col("fare_amount") + 1).cast("decimal(38,9)"))
    wanted = _full_fact(spark, raw.where("data_file_month = 1").union(corrected))
    for _ in range(2):
        report = {r["pickup_date"]: r["rebuilt"] for r in reissue_file(tables, "2", corrected).collect()}
        assert report == {dt.date(2023, 1, 1): False, dt.date(2023, 1, 2): True}
        assert _same(tables.read("fact_trips"), wanted)
        after = _files(tables)
        assert after["pickup_date=2023-01-01"] == before["pickup_date=2023-01-01"]
        assert after["pickup_date=2023-01-02"] != before["pickup_date=2023-01-02"]


def test_days_that_a_reissue_empties_disappear(spark, scratch):
    raw = golden.raw_trips(spark)
    tables = fact_tables(TableStore(spark, scratch), _zones(spark))
    tables.deliver(raw, F.dayofmonth("pickup_datetime"))
    assert tables.deliver(raw.limit(0), "2", replaced=["2"]) == {"2023-01-02"}
    assert _same(tables.read("fact_trips"), _full_fact(spark, raw.where(F.dayofmonth("pickup_datetime") == 1)))
    assert tables.deliver(raw.limit(0), "3", replaced=["3"]) == set()
    assert _same(tables.delivered(), raw.where(F.dayofmonth("pickup_datetime") == 1))


def test_a_stopped_delivery_changes_nothing_until_it_is_sent_again(spark, scratch):
    raw = golden.raw_trips(spark)
    first, rest = raw.where("fare_amount = 55"), raw.where("fare_amount <> 55")
    warehouse = CurrentWarehouse(TableStore(spark, scratch), _zones(spark))
    warehouse.deliver(first, "a")
    before = warehouse.state().first()

    def stop():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        warehouse.deliver(rest, "b", before_publishing=stop)
    assert warehouse.state().first() == before and before["trips"] == 1
    for _ in range(2):
        warehouse.deliver(rest, "b")
        fact = _full_fact(spark, raw)
        assert _same(warehouse.tables.read("fact_trips"), fact)
        assert _same(warehouse.tables.read("daily_metrics"), models.daily_metrics(fact))
        assert _same(warehouse.store.read("zone_performance"), models.zone_performance(fact))
        assert warehouse.state().first()["raw_records"] == raw.count()


def test_old_versions_go_and_foreign_files_stay(spark, scratch):
    store = TableStore(spark, scratch)
    paths = []
    for k in range(4):
        run = new_run_id()
        paths.append({name: store.write(spark.range(k), name, run) for name in ("a", "b")})
        store.publish(paths[-1], run)
    unpublished = store.write(spark.range(9), "a", new_run_id())
    foreign = f"{scratch}/tables/a/notes.txt"
    with open(foreign, "w") as file:
        file.write("made up for the test")
    with pytest.raises(ValueError):
        store.keep_newest("a", 0)
    assert store.keep_newest("a", 4) == []
    assert store.keep_newest("a", 2) == []
    assert [(n, spark.read.parquet(path).count()) for n, _, path in store.versions("a")] == [(3, 2), (4, 3)]
    assert [os.path.exists(p) for version in paths for p in version.values()] == [False] * 4 + [True] * 4
    assert os.path.exists(unpublished) and os.path.exists(foreign)
    assert store.read("b").count() == 3
    # Another run made the files, so they are only listed.
    other = TableStore(spark, scratch)
    assert sorted(other.keep_newest("a", 1)) == sorted(paths[2].values())
    assert all(os.path.exists(p) for p in paths[2].values())
    assert [n for n, *_ in other.versions("a")] == [4]
