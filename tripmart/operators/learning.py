"""Model fitting as distributed aggregations and Spark ML estimators.

Least squares is solved from per-group moments (``covar_pop``/``var_pop``,
computed with map-side partial aggregation and numerically stable merges),
so any number of rows per group costs one pass and constant state.
Classification and clustering use Spark ML, whose optimisers aggregate
gradients and centre updates across executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cov(a: str, b: str) -> Column:
    return F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double"))


def grouped_ols2(
    df: DataFrame, keys: Sequence[str], y: str, x1: str, x2: str, rel_tol: float = 1e-12
) -> DataFrame:
    """Ordinary least squares ``y ~ 1 + x1 + x2`` per group, closed form from moments.

    Returns keys, ``n``, ``intercept``, ``b1``, ``b2`` and ``r2``.  When the
    fit is not unique (fewer than 3 rows, or x1 and x2 collinear up to
    ``rel_tol``), coefficients and ``r2`` are NULL; ``r2`` is NULL also when
    ``y`` is constant.
    """
    moments = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(y).cast("double")).alias("my"),
        F.avg(F.col(x1).cast("double")).alias("m1"),
        F.avg(F.col(x2).cast("double")).alias("m2"),
        F.var_pop(F.col(x1).cast("double")).alias("s11"),
        F.var_pop(F.col(x2).cast("double")).alias("s22"),
        F.var_pop(F.col(y).cast("double")).alias("syy"),
        _cov(x1, x2).alias("s12"),
        _cov(x1, y).alias("s1y"),
        _cov(x2, y).alias("s2y"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("n") >= 3) & (det > F.lit(rel_tol) * F.col("s11") * F.col("s22")) & (F.col("s11") > 0) & (
        F.col("s22") > 0
    )
    b1 = (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det
    b2 = (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det
    fitted = moments.select(
        *keys,
        "n",
        "my",
        "m1",
        "m2",
        "syy",
        "s1y",
        "s2y",
        F.when(unique, b1).alias("b1"),
        F.when(unique, b2).alias("b2"),
    )
    explained = F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y")
    return fitted.select(
        *keys,
        "n",
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        "b1",
        "b2",
        F.when(F.col("syy") > 0, explained / F.col("syy")).alias("r2"),
    )
