"""Compaction keeps all rows, rewrites only days with too many files, and clusters across a day's files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tripmart.plans.compaction import LoadedDays, compacted
from tripmart.sources.store import TableStore

SCHEMA = "trip_id string, pickup_date date, pickup_borough string, payment_type_name string, total_amount double"


def _files(table):
    return {part: sorted(glob.glob(path.removeprefix("file:") + "/*.parquet")) for part, path in table.store.current_parts(table.name).items()}


def test_compaction(spark, scratch):
    # Made-up trips: five loads for the first day, one for the second.
    borough = F.when(F.col("id") % 3 == 0, "Queens").when(F.col("id") % 3 == 1, "Bronx")
    rows = spark.range(1000).select(
        F.col("id").cast("string").alias("trip_id"),
        F.when(F.col("id") < 900, "2023-01-01").otherwise("2023-01-02").cast("date").alias("pickup_date"),
        borough.alias("pickup_borough"),
        F.when(F.col("id") % 2 == 0, "Cash").otherwise("Credit card").alias("payment_type_name"),
        (F.col("id") / 4).alias("total_amount"),
        F.when(F.col("id") < 900, F.col("id") % 5).otherwise(0).alias("month"),
    )
    schema = rows.drop("month").schema
    table = LoadedDays(TableStore(spark, scratch), "fact", schema)
    table.add(rows, F.col("month"))
    loaded = _files(table)
    assert sorted(map(len, loaded.values())) == [1] * 6

    report = [tuple(r)[1:] for r in compacted(table, rows_per_file=300).orderBy("pickup_date").collect()]
    assert report == [(900, 899 * 900 / 8, 5, 3), (100, sum(range(900, 1000)) / 4, 1, 1)]
    assert table.read().exceptAll(rows.drop("month")).isEmpty() and table.read().count() == 1000
    after = _files(table)
    assert after["load=0/pickup_date=2023-01-02"] == loaded["load=0/pickup_date=2023-01-02"]
    gone = [f for part, files in loaded.items() if part not in after for f in files]
    assert len(gone) == 5 and not any(map(os.path.exists, gone))

    # 300 rows in each file, in order of borough and payment, also across files.
    merged = [spark.read.parquet(f[0]).select("pickup_borough", "payment_type_name").collect() for p, f in sorted(after.items()) if "merged" in p]
    assert [len(m) for m in merged] == [300] * 3
    order = [(r[0] or "", r[1]) for m in merged for r in m]
    assert order == sorted(order)

    assert table.compact(300) == [] and _files(table) == after


def test_an_empty_table(spark, scratch):
    table = LoadedDays(TableStore(spark, scratch))
    table.add(spark.createDataFrame([], table.schema), "1")
    assert compacted(table).count() == 0


def test_small_days_are_shuffled_once(spark, scratch, monkeypatch):
    # Made-up trips: three loads for each of two days.
    rows = spark.range(60).selectExpr(
        "cast(id as string) trip_id", "date_add(date'2023-01-01', cast(id % 2 as int)) pickup_date",
        "'Queens' pickup_borough", "'Cash' payment_type_name", "1.0D total_amount", "id % 3 month",
    )
    table = LoadedDays(TableStore(spark, scratch), "fact", rows.drop("month").schema)
    table.add(rows.repartitionByRange(2, "pickup_date"), F.col("month"), whole_days=True)
    assert sorted(map(len, _files(table).values())) == [1] * 6

    stored, write = [], table.store.write_parts
    monkeypatch.setattr(table.store, "write_parts", lambda df, *a, **k: stored.append(df) or write(df, *a, **k))
    table.compact()
    assert sorted(map(len, _files(table).values())) == [1] * 2 and table.read().exceptAll(rows.drop("month")).isEmpty()
    assert "Exchange" not in stored[0]._jdf.queryExecution().executedPlan().toString()
