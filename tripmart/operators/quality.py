"""Data-quality checks.  Each returns the violating rows; none means pass.

The ``*_count`` helpers give the number of failures as one aggregate so that
many checks over one relation share a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def not_null_failures(col: str) -> Column:
    """Number of NULLs in ``col``, as an aggregate expression."""
    return F.count_if(F.col(col).isNull()).cast("bigint")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their count ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values`` (exact match), with row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_predicate(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Rows matching a violation ``predicate`` (NULL does not match), projected to ``columns``."""
    return df.where(F.coalesce(predicate, F.lit(False))).select(*columns)


def check_non_negative(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is below zero, with the id and amount columns."""
    cond = None
    for name in cols:
        c = F.col(name) < 0
        cond = c if cond is None else (cond | c)
    return check_predicate(df, cond, [*id_cols, *cols])


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.key`` (exact match)."""
    keys = parent.select(F.col(key).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti"
    )


def freshness_status(age_hours: Column, warn_after: float, error_after: float) -> Column:
    """'error' above ``error_after`` hours (or when the age is unknown), 'warn' above ``warn_after``, else 'pass'."""
    return (
        F.when(age_hours.isNull(), F.lit("error"))
        .when(age_hours > F.lit(float(error_after)), F.lit("error"))
        .when(age_hours > F.lit(float(warn_after)), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
