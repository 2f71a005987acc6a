"""Generic relational DataFrame transforms: projection, filters, dedup, lookups.

These know nothing about trips; the pipeline in ``tripmart.plans`` composes
them.  All are lazy and built from DataFrame operations, so Catalyst can push
filters to the scan, prune columns and fuse them into whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A dimension is broadcast to the join only when it has at most this many rows;
# above it the join falls back to a shuffle join planned by Spark.
BROADCAST_ROW_LIMIT = 1_000_000


def select_rename(df: DataFrame, mapping: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``[(source, target), ...]`` in output order."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Cast the named columns in place, keeping column order; plain casts, no fallback."""
    return df.withColumns({name: F.col(name).cast(dt) for name, dt in types.items()})


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is ``> 0``; NULL (and NaN) drops the row."""
    cond = F.lit(True)
    for name in cols:
        c = F.col(name) > 0
        if _is_floating(df, name):
            c = c & ~F.isnan(F.col(name))
        cond = cond & c
    return df.where(cond)


def filter_open_range(df: DataFrame, col: str | Column, lo, hi) -> DataFrame:
    """Keep rows with ``lo < col < hi``, both ends excluded; NULL drops the row."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where((c > F.lit(lo)) & (c < F.lit(hi)))


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is non-NULL."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return df.where(cond)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.  NULL keys match each other.

    Planned as a window ``row_number() = 1``; Spark turns it into a partial
    top-1 (``WindowGroupLimit``) on each map task before the shuffle, so a
    hot key is reduced to one row per task before it crosses the network.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    rn = "__keep_first_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def decode(df: DataFrame, key: str, mapping: Sequence[tuple[str, str]], label: str) -> DataFrame:
    """Add ``label`` looked up from a small literal code table by exact key match.

    Unknown keys and NULL give NULL.  The table is inlined as a CASE
    expression, so the lookup needs no join at all.
    """
    expr = None
    for code, text in mapping:
        cond = F.col(key) == F.lit(code)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return df.withColumn(label, expr if expr is not None else F.lit(None).cast("string"))


def lookup_table(spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """A literal lookup relation: the positional union of the given rows."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.createDataFrame(list(rows), schema)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count is one small job on the (small) side itself; a side that grows
    past the limit is joined by Spark's shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_dimension_roles(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    attributes: Mapping[str, str],
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join one dimension once per role, adding prefixed attributes.

    ``roles`` maps a role prefix to the fact column holding the key, e.g.
    ``{"pickup": "pickup_location_id"}``; ``attributes`` maps dimension
    columns to output suffixes, e.g. ``{"zone_name": "zone_name"}``.  An
    unknown or NULL key keeps its row with NULL attributes.  The dimension
    must hold one row per key, else fact rows multiply.  ``broadcast``
    states whether the dimension is known to be small; when None its rows
    are counted (``sized_broadcast``).
    """
    projected = dim.select(key, *attributes.keys())
    if broadcast is None:
        side = sized_broadcast(projected)
    else:
        side = F.broadcast(projected) if broadcast else projected
    out = fact
    for role, fk in roles.items():
        # Every role joins the same projection, so Spark broadcasts it once
        # and reuses the exchange; the attributes are renamed after the join.
        d = side.alias(f"__{role}")
        out = out.join(d, out[fk] == F.col(f"__{role}.{key}"), "left").select(
            *[out[c] for c in out.columns],
            *[F.col(f"__{role}.{a}").alias(f"{role}_{suffix}") for a, suffix in attributes.items()],
        )
    return out


def group_by_keys(df: DataFrame, keys: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Group by the keys (NULL keys form their own group) and compute the measures."""
    return df.groupBy(*keys).agg(*measures)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked ``1..n`` within each group by ``order`` (a ``rank_col`` bigint column)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= n)


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Total order of the result rows (for small, final result sets)."""
    return df.orderBy(*order)
