"""Tables that loads add small files to, day by day, and their compaction into few clustered ones.

Each load writes files of its own for every day it has rows for, so a day that many loads
touch ends up in many small files. Compaction rewrites such days only. A day's new files
become current, and its old ones stop being so, in one publication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import sum_exact
from tripmart.plans.models import tasks_for
from tripmart.plans.warehouse import FACT_CLUSTER, FACT_SCHEMA
from tripmart.sources.store import TableStore, new_run_id

LOAD, DAY = "load", "pickup_date"
ROWS_PER_FILE = 1_000_000
#: Parts that rows with equal clustering columns are numbered in, so that no task holds all of them.
LOTS = 64


def file_numbers(rows: DataFrame, files: DataFrame, cluster: Sequence[str], key: str) -> DataFrame:
    """Adds ``file``: deals each day's rows, in the order of ``cluster``, evenly to its number of files.

    ``files`` has the ``trips`` and ``wanted`` files of each day. Positions come from the counts of
    lots of rows and the order within a lot, so a day is never sorted as a whole. ``key``
    tells a day's rows apart, which makes a repeated task number them alike.
    """
    # One column for the whole lot, in which null equals null: the join and the window share a shuffle by it.
    rows = rows.withColumn("lot", F.struct(DAY, *cluster, F.pmod(F.xxhash64(key), F.lit(LOTS)).alias("number")))
    before = Window.partitionBy(f"lot.{DAY}").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = rows.groupBy("lot").agg(F.count(F.lit(1)).alias("n")).withColumn("skipped", F.coalesce(F.sum("n").over(before), F.lit(0)))
    lots = lots.join(files, F.col(f"lot.{DAY}") == files[DAY]).select("lot", "skipped", "trips", "wanted")
    place = F.col("skipped") + F.row_number().over(Window.partitionBy("lot").orderBy(key)) - 1
    return rows.join(lots, "lot").withColumn("place", place).withColumn("file", F.expr("place * wanted div trips"))


class LoadedDays:
    """A table stored by load and day, in one store.

    ``cluster`` are the columns that files are sorted by, ``key`` one that tells rows apart.
    A load that is sent again replaces itself, until it has been compacted.
    """

    def __init__(
        self,
        store: TableStore,
        name: str = "fact_trips",
        schema: T.StructType = FACT_SCHEMA,
        cluster: Sequence[str] = tuple(FACT_CLUSTER),
        key: str = "trip_id",
    ):
        self.store, self.name, self.schema, self.cluster, self.key = store, name, schema, list(cluster), key

    def add(self, rows: DataFrame, load: str | Column, whole_days: bool = False) -> None:
        """Add rows as one file for each load and day; ``load`` is its name, or a column of names.

        ``whole_days`` says that no day's rows are in more than one task, so they needn't be shuffled.
        """
        run_id = new_run_id()
        named = rows.withColumn(LOAD, F.lit(load) if isinstance(load, str) else load.cast("string"))
        parts = self.store.write_parts(named, self.name, run_id, [LOAD, DAY], self.cluster, whole=True, dealt=whole_days)
        self.store.publish({}, run_id, {self.name: parts})

    def read(self) -> DataFrame:
        """The current rows."""
        return self.store.read_parts(self.name, self.schema, self.store.current_parts(self.name).values())

    def days(self, total: str = "total_amount") -> DataFrame:
        """Trips, revenue (the sum of ``total``) and data files of each day."""
        rows = self.read().select(DAY, total, F.input_file_name().alias("file"))
        files = rows.groupBy(DAY, "file").agg(F.count(F.lit(1)).alias("trips"), sum_exact(total).alias("revenue"))
        revenue = F.sum("revenue").cast("double").alias("revenue")
        return files.groupBy(DAY).agg(F.sum("trips").alias("trips"), revenue, F.count(F.lit(1)).alias("files"))

    def compact(self, rows_per_file: int = ROWS_PER_FILE, days: DataFrame | None = None) -> list[str]:
        """Rewrite days with more than one file for each started ``rows_per_file`` rows to that number.

        Only days that need several files have their rows numbered; the others are shuffled once.

        Then deletes the replaced folders that this store object wrote itself, and returns
        the others, for whoever runs the warehouse to delete. ``days`` can hold what ``days()``
        has just returned, to save that scan.
        """
        wanted = F.ceil(F.col("trips") / rows_per_file)
        # One small row for each day.
        days = self.days() if days is None else days
        many = days.withColumn("wanted", wanted).where("files > wanted").select(DAY, "trips", "wanted").toPandas()
        if not len(many):
            return []
        spark, run_id = self.store.spark, new_run_id()
        parts = self.store.current_parts(self.name)
        of_days = lambda days: {part: path for part, path in parts.items() if part.split("/")[-1] in {f"{DAY}={day}" for day in days}}
        read = lambda old: self.store.read_parts(self.name, self.schema, old.values())
        old, several = of_days(many[DAY]), many[many["wanted"] > 1]
        rows = read(of_days(many[many["wanted"] == 1][DAY])).withColumn("file", F.lit(0).cast("bigint"))
        if len(several):
            files = spark.createDataFrame(several, f"{DAY} date, trips bigint, wanted bigint")
            numbered = file_numbers(read(of_days(several[DAY])), files, self.cluster, self.key)
            rows = rows.union(numbered.select(*rows.columns))
        named = rows.select(*self.schema.names, F.format_string(f"merged-{run_id}-%05d", "file").alias(LOAD))
        tasks = tasks_for(spark, int(many["trips"].sum()))
        new = self.store.write_parts(named, self.name, run_id, [LOAD, DAY], self.cluster, whole=True, tasks=tasks)
        self.store.publish({}, run_id, {self.name: dict.fromkeys(old) | new})
        return self.store.delete_own(old.values())


def compacted(table: LoadedDays, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact the fact and report each day's trips, revenue, and files before and after."""
    spark, schema = table.store.spark, f"{DAY} date, trips bigint, revenue double, files bigint"
    before = spark.createDataFrame(table.days().toPandas(), schema)
    table.compact(rows_per_file, before)
    before = before.select(DAY, F.col("files").alias("files_before"))
    after = table.days().withColumnRenamed("files", "files_after")
    return after.join(before, DAY).select(DAY, "trips", "revenue", "files_before", "files_after")
