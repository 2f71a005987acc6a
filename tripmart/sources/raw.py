"""Source scans with declared schemas.

Sources are Parquet tables named ``yellow_trips_<year>`` and ``zone_geom``
inside a source folder.  They are always read with a declared schema, so a
file with drifted types fails loudly instead of changing the pipeline's types,
and only the columns a plan uses are read (Spark prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import RAW_TRIP_COLUMNS, RAW_ZONE_COLUMNS, SOURCE_TRIPS_SCHEMA, ZONE_SOURCE_SCHEMA


def source_path(source_dir: str, table: str) -> str:
    """Location of a source table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def trips_table_name(year: int) -> str:
    """Name of the yearly trip source."""
    return f"yellow_trips_{int(year)}"


def source_scan(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a declared source table by logical name, with its declared schema."""
    schemas = {"zone_geom": ZONE_SOURCE_SCHEMA}
    schema = schemas.get(table, SOURCE_TRIPS_SCHEMA)
    return spark.read.schema(schema).parquet(source_path(source_dir, table))


def raw_trips(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """The 19 loaded trip columns of one year's source, every row kept."""
    return source_scan(spark, source_dir, trips_table_name(year)).select(*RAW_TRIP_COLUMNS)


def raw_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone id, name and borough of the zone lookup, duplicates kept, geometry not read."""
    return source_scan(spark, source_dir, "zone_geom").select(*RAW_ZONE_COLUMNS)
