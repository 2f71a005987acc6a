"""Tables kept current, day by day, as trip files are delivered, replaced and delivered again.

A *delivery* is a set of raw trip rows that comes, and is replaced, as a whole: a
monthly data file, or a batch of a stream. Its rows are stored by pickup day. A
trip's key contains its pickup time, so a delivery can only change trips of the days that
it, or its former version, has rows for. These days are computed anew from all rows
delivered for them, and published together with the delivery. Other days keep their files.

A job that is stopped before that publication leaves the tables as they were. When the
delivery is sent again, it is handled as if for the first time; sent once more after
that, it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import sum_exact
from tripmart.operators.relational import BROADCAST_ROW_LIMIT
from tripmart.plans import models
from tripmart.plans.warehouse import FACT_CLUSTER
from tripmart.schemas import RAW_TRIP_COLUMNS, RAW_TRIPS_SCHEMA
from tripmart.sources.store import TableStore, new_run_id

DAY, DELIVERY = "pickup_date", "delivery"
RAW = "delivered_trips"
DELIVERED_SCHEMA = T.StructType([*RAW_TRIPS_SCHEMA.fields, T.StructField(DELIVERY, T.StringType()), T.StructField(DAY, T.DateType())])

Build = Callable[[DataFrame], DataFrame]
Parts = Mapping[str, str | None]


def day_of(part: str) -> str:
    """The day part (``pickup_date=...``) that a part of the delivered rows belongs to."""
    return part.split("/")[-1]


class DayTables:
    """Raw deliveries and the tables that are built from them, in one store.

    ``builds`` names the tables in order. The first is built from the raw rows of whole days,
    each other one from the rows that the table before it has for these days. All of them have a
    column ``pickup_date``. ``sort_by`` lists the columns that a table's files are sorted by, and
    ``ordered`` the tables whose rows are built in the order of their days already.
    """

    def __init__(
        self, store: TableStore, builds: Mapping[str, Build], sort_by: Mapping[str, list[str]] | None = None, ordered: Iterable[str] = ()
    ):
        self.store = store
        self.builds = dict(builds)
        self.sort_by = dict(sort_by or {})
        self.ordered = set(ordered)
        self.schemas = {RAW: DELIVERED_SCHEMA}
        rows = store.spark.createDataFrame([], RAW_TRIPS_SCHEMA)
        for name, build in self.builds.items():
            rows = build(rows)
            self.schemas[name] = rows.schema

    def deliver(
        self,
        rows: DataFrame,
        delivery: str | Column,
        replaced: Iterable[str] = (),
        also: Callable[[str, Mapping[str, Parts]], Mapping[str, str]] | None = None,
        before_publishing: Callable[[], None] | None = None,
    ) -> set[str]:
        """Take in raw rows and publish the days they touch; returns these days as text.

        ``delivery`` is the name of the rows' delivery, or a column with it if there are several.
        All earlier rows of the same deliveries are replaced, and those of the ones in
        ``replaced``, which may have no rows any more. ``also`` gets the run and the new parts
        of each table; it can write whole tables from them, whose folders it returns, to
        be published at the same moment. ``before_publishing`` is called last; if it
        raises, nothing changes.
        """
        run_id = new_run_id()
        name = F.lit(delivery) if isinstance(delivery, str) else delivery
        named = rows.select(*RAW_TRIP_COLUMNS, name.cast("string").alias(DELIVERY), F.to_date("pickup_datetime").alias(DAY))
        fresh = self.store.write_parts(named, RAW, run_id, [DELIVERY, DAY])
        names = {part.split("/")[0] for part in fresh} | {f"{DELIVERY}={x}" for x in replaced}
        stored = self.store.current_parts(RAW)
        former = {part for part in stored if part.split("/")[0] in names}
        touched = {day_of(part) for part in fresh.keys() | former}
        if not touched:
            return set()
        changes: dict[str, Parts] = {RAW: dict.fromkeys(former) | fresh}
        kept = [path for part, path in stored.items() if part not in former and day_of(part) in touched]
        rows = self.store.read_parts(RAW, DELIVERED_SCHEMA, [*kept, *fresh.values()]).select(*RAW_TRIP_COLUMNS)
        for table, build in self.builds.items():
            built = self.store.write_parts(build(rows), table, run_id, [DAY], self.sort_by.get(table, []), dealt=table in self.ordered)
            changes[table] = dict.fromkeys(touched) | built
            rows = self.store.read_parts(table, self.schemas[table], built.values())
        paths = also(run_id, changes) if also else {}
        if before_publishing:
            before_publishing()
        self.store.publish(paths, run_id, changes)
        return {day.split("=")[1] for day in touched}

    def read(self, table: str, changes: Parts | None = None) -> DataFrame:
        """The published days of a table, or what they are with unpublished ``changes``."""
        parts = self.store.current_parts(table) | dict(changes or {})
        return self.store.read_parts(table, self.schemas[table], (path for path in parts.values() if path))

    def delivered(self) -> DataFrame:
        """All raw rows of the current deliveries."""
        return self.read(RAW).select(*RAW_TRIP_COLUMNS)


def fact_tables(store: TableStore, zones: DataFrame, zones_small: bool | None = None, daily: bool = False) -> DayTables:
    """The trip fact, and with ``daily`` the daily mart, kept current as files are delivered."""
    small = zones.count() <= BROADCAST_ROW_LIMIT if zones_small is None else zones_small
    builds: dict[str, Build] = {
        "fact_trips": lambda raw: models.fact_trips(models.enrich_trips(models.stage_trips(raw, ordered=small), zones, small))
    }
    if daily:
        builds["daily_metrics"] = models.daily_metrics
    return DayTables(store, builds, {"fact_trips": FACT_CLUSTER}, ["fact_trips"] if small else [])


def reissue_file(tables: DayTables, delivery: str, rows: DataFrame) -> DataFrame:
    """Replace a data file by its corrected reissue.

    Returns trips and revenue of each day of the fact, and whether the day was ``rebuilt``.
    """
    days = tables.deliver(rows, delivery, replaced=[delivery])
    return (
        tables.read("fact_trips")
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("trips"), sum_exact("total_amount").cast("double").alias("revenue"))
        .withColumn("rebuilt", F.col(DAY).cast("string").isin(sorted(days)))
    )


class CurrentWarehouse:
    """Fact and both metric marts, published together after each delivery."""

    def __init__(self, store: TableStore, zones: DataFrame, zones_small: bool | None = None):
        self.tables = fact_tables(store, zones, zones_small, daily=True)
        self.store = store

    def deliver(self, rows: DataFrame, delivery: str, before_publishing: Callable[[], None] | None = None) -> set[str]:
        """Take in a delivery, or take it in again; returns the days it touched."""

        def zone_mart(run_id: str, changes: Mapping[str, Parts]) -> dict[str, str]:
            fact = self.tables.read("fact_trips", changes["fact_trips"])
            return {"zone_performance": self.store.write(models.zone_performance(fact), "zone_performance", run_id)}

        return self.tables.deliver(rows, delivery, [delivery], zone_mart, before_publishing)

    def state(self) -> DataFrame:
        """One row on what readers find now: raw_records, trips, revenue, days and zones."""
        fact = self.tables.read("fact_trips")
        zones = self.store.read("zone_performance")
        counted = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
        revenue = sum_exact("total_amount").cast("double").alias("revenue")
        found = counted(self.tables.delivered(), "raw_records").join(fact.agg(F.count(F.lit(1)).alias("trips"), revenue))
        found = found.join(counted(self.tables.read("daily_metrics"), "days"))
        return found.join(counted(zones, "zones")) if zones is not None else found.withColumn("zones", F.lit(0).cast("bigint"))
