"""tripmart: a Spark-native taxi trip warehouse.

Raw yellow-taxi trip records and a zone lookup are loaded into day-partitioned
raw tables, cleaned and deduplicated, enriched with zone and code labels, and
stored as a star schema (trip fact, zone dimension) with daily and per-zone
marts, data-quality checks and analytics built on top.

Subpackages:

* ``functions`` -- Column expressions (durations, exact rounding, keys, ...).
* ``operators`` -- generic DataFrame transforms (filters, dedup, lookups,
  checks, graph and learning operators).
* ``sources``   -- reading sources with declared schemas and writing tables.
* ``plans``     -- the trip pipeline, marts, checks, loads and analytics.
* ``streaming`` -- Structured Streaming versions of ingestion and staging.
"""

__version__ = "0.1.0"
