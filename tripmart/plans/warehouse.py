"""The trip warehouse: sources, stored models and their publication.

:class:`TripWarehouse` ties a source folder to a warehouse folder.  Staged
and enriched trips are lazy plans over the sources; the fact, the zone
dimension and the two marts are stored tables written through a
:class:`~tripmart.sources.store.TableStore`, so a refresh becomes visible
all at once.  Marts and analytics read the stored fact rather than
recomputing the deduplication.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.relational import BROADCAST_ROW_LIMIT
from tripmart.plans import models
from tripmart.schemas import FACT_COLUMNS
from tripmart.session import configure, shared_dir
from tripmart.sources.raw import raw_trips, raw_zones
from tripmart.sources.store import Measures, TableStore, new_run_id

_STRING = T.StringType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_TYPES = {
    "pickup_date": T.DateType(),
    "pickup_datetime": T.TimestampNTZType(),
    "dropoff_datetime": T.TimestampNTZType(),
    "pickup_year": _LONG,
    "pickup_month": _LONG,
    "pickup_hour": _LONG,
    "pickup_day_of_week": _LONG,
    "passenger_count": _LONG,
    "trip_duration_minutes": _LONG,
}
_DOUBLES = {
    "trip_distance",
    "avg_speed_mph",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tip_pct",
    "tolls_amount",
    "imp_surcharge",
    "total_amount",
}
FACT_SCHEMA = T.StructType(
    [
        T.StructField(c, _TYPES.get(c, _DOUBLE if c in _DOUBLES else _STRING))
        for c in FACT_COLUMNS
    ]
)

# Stored tables of one refresh, in build order.
STORED_MODELS = ["fact_trips", "dim_zones", "daily_metrics", "zone_performance"]

# Layout of the stored fact: day partitions, sorted inside by these columns.
FACT_PARTITION = "pickup_date"
FACT_CLUSTER = ["pickup_borough", "payment_type_name"]


# DataFrames over immutable stored versions, by (application, folder).
_VERSION_FRAMES: dict[tuple[str, str], DataFrame] = {}


class RefreshStopped(RuntimeError):
    """Raised by a progress callback to stop a refresh part-way."""


class TripWarehouse:
    """One warehouse over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, year: int = 2023):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self.year = year
        self.store = TableStore(spark, self.root)
        self._zones_small: bool | None = None
        self.schemas: dict[str, T.StructType] = {}

    # -- lazy models over the sources -------------------------------------
    def raw_trips(self, year: int | None = None) -> DataFrame:
        return raw_trips(self.spark, self.source_dir, self.year if year is None else year)

    def raw_zones(self) -> DataFrame:
        return raw_zones(self.spark, self.source_dir)

    def staged_trips(self) -> DataFrame:
        return models.stage_trips(self.raw_trips())

    def staged_zones(self) -> DataFrame:
        return models.stage_zones(self.raw_zones())

    def zones_small(self) -> bool:
        """Whether the staged zones fit the broadcast limit (counted once per warehouse)."""
        if self._zones_small is None:
            self._zones_small = self.staged_zones().count() <= BROADCAST_ROW_LIMIT
        return self._zones_small

    def enriched_trips(self) -> DataFrame:
        return models.enrich_trips(self.staged_trips(), self.staged_zones(), self.zones_small())

    # -- stored models -----------------------------------------------------
    def read_fact(self, path: str) -> DataFrame:
        """A stored fact version, columns in fact order.

        A version folder never changes once written, so its DataFrame (with
        the file listing of every day partition) is kept and reused.
        """
        key = (self.spark.sparkContext.applicationId, path)
        df = _VERSION_FRAMES.get(key)
        if df is None:
            df = self.spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
            _VERSION_FRAMES[key] = df
        return df

    def write_fact(self, run_id: str, measures: Measures | None = None) -> str:
        """Build the fact from the sources and store it as an unpublished version; returns its folder.

        Trips are dealt out once, by pickup time, before one record of each is chosen, enriched and
        stored. Zones too many for a broadcast are joined by a shuffle, after which the enriched
        trips are dealt out by day.
        """
        small = self.zones_small()
        staged = models.stage_trips(self.raw_trips(), ordered=small)
        return self.store.write(
            models.fact_trips(models.enrich_trips(staged, self.staged_zones(), small)),
            "fact_trips",
            run_id,
            partition_by=FACT_PARTITION,
            cluster_by=FACT_CLUSTER,
            measures=measures,
            dealt=small,
        )

    def refresh(
        self,
        after_write: Callable[[str, str], None] | None = None,
        views: bool = True,
        measures: Measures | None = None,
    ) -> dict[str, str]:
        """Rebuild fact, dimension and both marts, then publish them together.

        ``after_write(name, path)`` is called after each table is written
        (progress reporting); if it raises, nothing of this run is published.
        Staged and enriched trips are exposed as temporary views.  ``measures``
        are taken of the fact's rows while they are written.
        """
        run_id = new_run_id()
        zones = self.staged_zones()
        if views:
            self.staged_trips().createOrReplaceTempView("stage_trips")
            zones.createOrReplaceTempView("stage_zones")
            self.enriched_trips().createOrReplaceTempView("enrich_trips")
        paths: dict[str, str] = {}

        def done(name: str, path: str) -> None:
            paths[name] = path
            if after_write is not None:
                after_write(name, path)

        done("fact_trips", self.write_fact(run_id, measures))
        dim = models.dim_zones(zones)
        done("dim_zones", self.store.write(dim, "dim_zones", run_id))
        fact = self.read_fact(paths["fact_trips"])
        daily = models.daily_metrics(fact)
        done("daily_metrics", self.store.write(daily, "daily_metrics", run_id))
        zone = models.zone_performance(fact)
        done("zone_performance", self.store.write(zone, "zone_performance", run_id))
        self.store.publish(paths, run_id)
        self.schemas = {"dim_zones": dim.schema, "daily_metrics": daily.schema, "zone_performance": zone.schema}
        return paths

    def read_stored(self, name: str, path: str) -> DataFrame:
        """A stored version, read with the schema it was written with when known."""
        schema = self.schemas.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def published(self, name: str) -> str | None:
        return self.store.current_path(name)

    def fact(self) -> DataFrame:
        """The published fact; built and published first if there is none."""
        path = self.published("fact_trips")
        if path is None:
            run_id = new_run_id()
            path = self.write_fact(run_id)
            self.store.publish({"fact_trips": path}, run_id)
        return self.read_fact(path)

    def dim(self) -> DataFrame:
        """The published zone dimension; built and published first if there is none."""
        path = self.published("dim_zones")
        if path is None:
            run_id = new_run_id()
            path = self.store.write(models.dim_zones(self.staged_zones()), "dim_zones", run_id)
            self.store.publish({"dim_zones": path}, run_id)
        return self.spark.read.parquet(path)

    def mart(self, name: str) -> DataFrame:
        """The published mart `name`; built from the published fact first if there is none."""
        path = self.published(name)
        if path is None:
            build = {"daily_metrics": models.daily_metrics, "zone_performance": models.zone_performance}[name]
            return self.replace_table(build(self.fact()), name)
        return self.spark.read.parquet(path)

    def replace_table(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as a new version of ``name``, publish it and read it back."""
        run_id = new_run_id()
        path = self.store.write(df, name, run_id)
        self.store.publish({name: path}, run_id)
        return self.spark.read.schema(df.schema).parquet(path)


def source_state(spark: SparkSession, source_dir: str) -> str:
    """Names, sizes and change times of all files below the source folder's tables."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(source_dir)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found, tables = [], store.globStatus(hadoop.Path(folder, "{yellow_trips_*,zone_geom}.parquet")) or []
    for table in tables:
        files = store.listFiles(table.getPath(), True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join(sorted(found))


def warehouse_for(spark: SparkSession, source_dir: str, year: int = 2023) -> TripWarehouse:
    """The warehouse of ``source_dir`` for this Spark application.

    It lives under the shared folder (``spark.checkpoint.dir``), keyed by
    the source folder, the state of its files and the application. So every
    query of one application reuses one stored fact until the source
    changes, and separate applications never see each other's tables.
    """
    app = spark.sparkContext.applicationId
    tag = hashlib.sha1(f"{source_dir.rstrip('/')}|{source_state(spark, source_dir)}|{app}".encode()).hexdigest()[:16]
    return TripWarehouse(spark, source_dir, f"{shared_dir(spark)}/tripmart/{tag}", year)


def fact_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored trip fact of ``source_dir`` (built on first use)."""
    return warehouse_for(spark, source_dir).fact()


def day_filter(day) -> "F.Column":
    """Predicate on the fact's partition column for one pickup day."""
    return F.col(FACT_PARTITION) == F.lit(day).cast("date")
