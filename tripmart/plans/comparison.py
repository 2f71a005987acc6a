"""What one version of the fact changes against another, before it is published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import exact_decimal
from tripmart.sources.store import TableStore, new_run_id


def trip_changes(old: DataFrame, new: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """(pickup_date, trip_id, change, old, new) for each trip that isn't the same in both versions.

    ``change`` is 'added', 'removed' or 'changed'; ``old`` and ``new`` hold the whole rows. Trips are
    matched on their id, which stands for the trip key and occurs once in a version. NULL only equals NULL.
    ``dealt_by`` names columns of the trip key that both versions are dealt out by, to equally many
    tasks; then each task finds the changes among its own trips.
    """
    keys = [*dealt_by, "trip_id"]
    row, is_new = F.struct(*old.columns), F.col("is_new")
    whole = lambda df, new: df.select(*keys, row.alias("row"), F.lit(new).alias("is_new"))
    version = lambda chosen, name: F.max(F.when(chosen, F.col("row"))).alias(name)
    both = whole(old, False).union(whole(new, True)).groupBy(*keys).agg(version(~is_new, "old"), version(is_new, "new"))
    both = both.where("NOT old <=> new")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(F.coalesce("new.pickup_date", "old.pickup_date").alias("pickup_date"), "trip_id", change.alias("change"), "old", "new")


def version_changes(store: TableStore, old: DataFrame, new: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Store the differing trips (``trip_changes``) as a table of that name, and sum them up by day and kind of change."""
    run_id = new_run_id()
    changes = trip_changes(old, new, dealt_by)
    path = store.write(changes, "trip_changes", run_id)
    store.publish({"trip_changes": path}, run_id)
    revenue = lambda side: F.coalesce(F.sum(exact_decimal(f"{side}.total_amount")).cast("double"), F.lit(0.0)).alias(
        "revenue_before" if side == "old" else "revenue_after"
    )
    stored = store.spark.read.schema(changes.schema).parquet(path)
    return stored.groupBy("pickup_date", "change").agg(F.count(F.lit(1)).alias("trips"), revenue("old"), revenue("new"))
