"""Calendar-window operators over a daily series, without single-partition windows.

A trailing window ("the N calendar days before d") is computed by letting
each day contribute to the N target days it belongs to (``explode`` of the
offsets) and grouping by target day.  The work is spread by target day
instead of ordering the whole series in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_window(
    daily: DataFrame,
    date_col: str,
    first_offset: int,
    last_offset: int,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregates over the days ``date - last_offset .. date - first_offset`` of each date present.

    ``measures`` are aggregate expressions over the columns of ``daily``;
    days without rows are simply absent from the window.  Returns one row
    per date of ``daily`` (``target`` days with no contributing rows get no
    row from the aggregation and are left-joined as NULLs).
    """
    offsets = F.sequence(F.lit(first_offset), F.lit(last_offset))
    contributions = daily.withColumn("__offset", F.explode(offsets)).withColumn(
        "__target", F.date_add(F.col(date_col), F.col("__offset"))
    )
    windowed = contributions.groupBy(F.col("__target").alias(date_col)).agg(*measures)
    return daily.select(date_col).join(windowed, date_col, "left")


def previous_present(
    df: DataFrame, order_col: str, cols: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add, for each row, the ``cols`` of the row with the latest earlier ``order_col``.

    ``order_col`` must be unique.  Rows are ordered within calendar years in
    parallel; the first row of a year takes the last row of the latest
    earlier year present, found over a one-row-per-year summary.
    """
    year = F.year(F.col(order_col))
    w = Window.partitionBy(year).orderBy(F.col(order_col))
    with_lag = df.withColumn("__year", year).withColumn("__pos", F.row_number().over(w))
    for c in [order_col, *cols]:
        with_lag = with_lag.withColumn(f"{prefix}{c}", F.lag(F.col(c)).over(w))
    last_of_year = with_lag.groupBy("__year").agg(
        F.max_by(F.struct(*[F.col(c) for c in [order_col, *cols]]), F.col(order_col)).alias("__last")
    )
    years = Window.orderBy("__year")
    carry = last_of_year.select(
        F.col("__year"), F.lag("__last").over(years).alias("__carry")
    )
    out = with_lag.join(carry, "__year", "left")
    for c in [order_col, *cols]:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("__pos") == 1, F.col("__carry")[c]).otherwise(F.col(f"{prefix}{c}")),
        )
    return out.drop("__year", "__pos", "__carry")
