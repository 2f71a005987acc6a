"""Parquet tables with atomic publication, plus partitioned writers.

A table written through :class:`TableStore` lands in a fresh version folder
(``<root>/tables/<name>/v<run_id>``).  Nothing reads a version until it is
*published*: one small append to the store's publication log names the new
version of every table of a refresh at once.  A job stopped part-way leaves
only an unpublished folder behind, so readers keep seeing the complete
previous tables (or none), never a partial write, and a rerun simply writes
new versions.

A table can also be kept in *parts*, its partition folders, each with a version
of its own.  A publication then replaces just the parts it names, and the files of
all others stay as they are.

Older versions stay until :meth:`TableStore.keep_newest` retires them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("part", T.StringType()),
    ]
)
_RETIRED_SCHEMA = "run_id string"
#: Codec of stored tables. It also shortens what has few kinds of letters, such as hexadecimal keys.
COMPRESSION = "zstd"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as it takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; other failures are raised."""
    store, hadoop_path = file_system(spark, path)
    return store.exists(hadoop_path)


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Measures:
    """Aggregates that are taken of a table's rows while these are written."""

    def __init__(self, columns: Mapping[str, Column]):
        self.columns = dict(columns)
        self.observation = Observation()

    def values(self) -> dict[str, int]:
        """The aggregates by name, once the table is written."""
        return self.observation.get


def measured(df: DataFrame, measures: Measures | None) -> DataFrame:
    if measures is None or not measures.columns:
        return df
    return df.observe(measures.observation, *(c.alias(name) for name, c in measures.columns.items()))


def write_day_partitioned(
    df: DataFrame,
    path: str,
    ts_col: str,
    day_col: str = "pickup_date",
    mode: str = "errorifexists",
    dynamic: bool = False,
) -> None:
    """Store rows partitioned by the calendar day of ``ts_col``, time-sorted within files.

    Rows are rebalanced by day: adaptive execution hashes them by day,
    splits a day too large for one task into several and merges small days,
    so each task writes few files and no task holds an oversized day.
    Sorting by time inside each file keeps Parquet min/max statistics
    selective for time filters.  By default the destination must not exist;
    with ``mode="overwrite", dynamic=True`` only the days present in ``df``
    are replaced.
    """
    out = df.withColumn(day_col, F.to_date(F.col(ts_col)))
    out = out.hint("rebalance", day_col).sortWithinPartitions(F.col(day_col), F.col(ts_col))
    writer = out.write.mode(mode).partitionBy(day_col)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows dealt out by the partition column; large partitions are split over tasks, small ones merged."""
    return df.hint("rebalance", partition_col)


def write_partitioned_clustered(
    df: DataFrame,
    path: str,
    partition_col: str,
    cluster_cols: Sequence[str],
    mode: str = "errorifexists",
    dynamic: bool = False,
    measures: Measures | None = None,
    dealt: bool = False,
) -> None:
    """Store rows partitioned by ``partition_col`` and sorted by ``cluster_cols`` inside.

    Rows are rebalanced by the partition column (adaptive execution splits
    oversized partitions over several tasks and coalesces small ones) and
    sorted within each task, so every file is ordered by the clustering
    columns and readers filtering on them skip row groups by statistics.
    With ``dealt``, each task already has the rows of few partitions, and few enough to sort.
    """
    # Measured after the shuffle, in the tasks that write, so that rows of tasks that run again count once.
    out = measured(df if dealt else by_partition(df, partition_col), measures).sortWithinPartitions(
        F.col(partition_col), *[F.col(c) for c in cluster_cols]
    )
    writer = out.write.mode(mode).partitionBy(partition_col).option("compression", COMPRESSION)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


class TableStore:
    """Versioned Parquet tables under one root folder, published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders that this object has written; it deletes no others.
        self._made: set[str] = set()

    @property
    def log_path(self) -> str:
        return f"{self.root}/published"

    def version_path(self, name: str, run_id: str) -> str:
        """Folder of one version of a table."""
        return f"{self.root}/tables/{name}/v{run_id}"

    def write(
        self,
        df: DataFrame,
        name: str,
        run_id: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        measures: Measures | None = None,
        dealt: bool = False,
    ) -> str:
        """Write ``df`` as a new, unpublished version of table ``name``; returns its folder."""
        path = self.version_path(name, run_id)
        if partition_by is None:
            measured(df, measures).write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        else:
            write_partitioned_clustered(df, path, partition_by, cluster_by, measures=measures, dealt=dealt)
        self._made.add(path)
        return path

    def publish(
        self,
        paths: Mapping[str, str],
        run_id: str,
        parts: Mapping[str, Mapping[str, str | None]] | None = None,
    ) -> None:
        """Make the given versions current, all in one append to the publication log.

        ``parts`` names, for tables kept in parts, the new folder of each changed
        part, or None for a part that is gone.
        """
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(name, path, run_id, now, None) for name, path in paths.items()]
        for name, folders in (parts or {}).items():
            rows += [(name, path, run_id, now, part) for part, path in folders.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def _log(self) -> DataFrame | None:
        """The publications that haven't been retired; None if there never was one."""
        if not exists(self.spark, self.log_path):
            return None
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        retired = f"{self.root}/retired"
        if exists(self.spark, retired):
            log = log.join(self.spark.read.schema(_RETIRED_SCHEMA).parquet(retired), "run_id", "left_anti")
        return log

    def current_path(self, name: str) -> str | None:
        """Folder of the published version of ``name``, or None if never published."""
        log = self._log()
        if log is None:
            return None
        row = (
            log.where((F.col("table_name") == name) & F.col("part").isNull())
            .orderBy(F.col("published_at").desc(), F.col("run_id").desc())
            .select("path")
            .limit(1)
            .collect()
        )
        return row[0]["path"] if row else None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The published version of ``name`` (None if never published)."""
        path = self.current_path(name)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    # -- tables in parts ---------------------------------------------------------

    def write_parts(
        self,
        df: DataFrame,
        name: str,
        run_id: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        whole: bool = False,
        dealt: bool = False,
        tasks: int | None = None,
    ) -> dict[str, str]:
        """Write the partitions in ``df`` as unpublished versions of parts of ``name``.

        Returns each part (such as ``pickup_date=2023-01-31``) with its folder. Large parts are
        split over several tasks and files; with ``whole``, each part is one file, and ``tasks`` can say how
        many tasks write them. With ``dealt``, each task already has the rows of few parts, and few enough to sort.
        """
        path = f"{self.root}/parts/{name}/version={run_id}"
        if not dealt:
            numbers = [] if tasks is None else [tasks]
            df = df.repartition(*numbers, *partition_by) if whole else df.hint("rebalance", *partition_by)
        rows = df.sortWithinPartitions(*partition_by, *sort_by)
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
        store, folder = file_system(self.spark, "/".join([path, *["*=*"] * len(partition_by)]))
        found = (str(x.getPath().toString()) for x in store.globStatus(folder) or [])
        depth = len(partition_by)
        parts = {"/".join(x.split("/")[-depth:]): x for x in found}
        self._made.update(parts.values())
        return parts

    def current_parts(self, name: str) -> dict[str, str]:
        """Each published part of ``name`` with its folder."""
        log = self._log()
        if log is None:
            return {}
        newest = F.max_by("path", F.struct("published_at", "run_id")).alias("path")
        rows = log.where((F.col("table_name") == name) & F.col("part").isNotNull()).groupBy("part").agg(newest)
        return {r["part"]: r["path"] for r in rows.where("path is not null").collect()}

    def read_parts(self, name: str, schema: T.StructType, folders: Iterable[str]) -> DataFrame:
        """The rows in the given folders of parts of ``name``, in one scan."""
        folders = sorted(folders)
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
        return reader.option("basePath", f"{self.root}/parts/{name}").parquet(*folders).select(*schema.names)

    # -- retention -----------------------------------------------------------------

    def versions(self, name: str) -> list[tuple[int, str, str]]:
        """(number, run, folder) of each readable version of ``name``, oldest first.

        Versions are numbered from 1 in order of publication and keep their numbers.
        """
        if not exists(self.spark, self.log_path):
            return []
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        rows = log.where((F.col("table_name") == name) & F.col("part").isNull()).orderBy("published_at", "run_id").collect()
        readable = {r["run_id"] for r in self._log().select("run_id").distinct().collect()}
        return [(k, r["run_id"], r["path"]) for k, r in enumerate(rows, 1) if r["run_id"] in readable]

    def keep_newest(self, name: str, keep: int) -> list[str]:
        """Retire all but the newest ``keep`` publications that hold ``name``, with all their tables.

        First they stop being readable, then their folders are deleted. Only folders that
        this object has written itself are; the others are returned, for whoever runs the
        warehouse to delete. Unpublished folders, foreign files and parts stay.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        old = [run for _, run, _ in self.versions(name)[:-keep]]
        if not old:
            return []
        log = self._log()
        rows = log.where(F.col("part").isNull()).select("run_id", "path").collect()
        retired = {r["path"] for r in rows if r["run_id"] in old} - {r["path"] for r in rows if r["run_id"] not in old}
        self.spark.createDataFrame([(run,) for run in old], _RETIRED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/retired")
        return self.delete_own(retired)

    def delete_own(self, paths: Iterable[str]) -> list[str]:
        """Delete those of the given folders that this object has written; returns the others."""
        paths = set(paths)
        for path in paths & self._made:
            store, folder = file_system(self.spark, path)
            store.delete(folder, True)
        return sorted(paths - self._made)
