"""Column expressions: durations, exact rounding, keys, labels and aggregates.

Everything here returns a ``Column`` built from Spark's own functions, so the
optimizer sees through it and whole-stage code generation covers it.

Rounding is half away from zero on the exact decimal value.  Doubles holding
money or miles are first cast to ``DECIMAL(38, 9)``, which recovers the
decimal they were written from; sums and means are then taken in decimal and
rounded with an integer division, so the result does not depend on summation
order or on binary floating-point representation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 9)
_KEY_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(c: Column | str) -> Column:
    """The value as ``DECIMAL(38, 9)``; a double maps back to its shortest decimal."""
    return _col(c).cast(EXACT)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (59 s is 0)."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end)).cast("bigint")


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL instead of an error when ``den`` is zero."""
    return F.try_divide(_col(num), _col(den))


def speed_mph(miles: Column | str, minutes: Column | str) -> Column:
    """Mean speed of a trip, ``miles / (minutes / 60)``, unrounded."""
    return F.try_divide(_col(miles).cast("double"), _col(minutes).cast("double") / F.lit(60.0))


def div_round_half_away(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits``, as a double.

    Computed exactly: with ``a = |num| * 10**digits`` and ``b = |den|`` the
    rounded magnitude is ``(2a + b) div 2b``.  NULL when ``den`` is zero or
    either side is NULL.
    """
    n = exact_decimal(num)
    d = exact_decimal(den)
    scale = F.lit(10**digits).cast(T.DecimalType(19, 0))
    a = F.abs(n) * scale
    b = F.abs(d)
    magnitude = F.call_function("div", a * F.lit(2) + b, b * F.lit(2))
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    value = sign * magnitude.cast("double") / F.lit(float(10**digits))
    return F.when(d != 0, value)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a number half away from zero on its exact decimal value; a double."""
    return F.round(exact_decimal(c), digits).cast("double")


def sum_exact(c: Column | str) -> Column:
    """Exact decimal sum of a numeric column (NULLs skipped, all NULL gives NULL)."""
    return F.sum(exact_decimal(c))


def sum_rounded(c: Column | str, digits: int) -> Column:
    """Exact sum, rounded half away from zero to ``digits``, as a double."""
    return F.round(sum_exact(c), digits).cast("double")


def avg_rounded(c: Column | str, digits: int) -> Column:
    """Exact mean of the non-NULL values, rounded half away from zero; NULL if none."""
    return div_round_half_away(sum_exact(c), F.count(_col(c)), digits)


def tip_pct(payment: Column | str, tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of the fare, to 2 digits, for card trips with a positive fare."""
    fare_c = _col(fare)
    return F.when(
        (_col(payment) == F.lit("1")) & (fare_c > 0),
        div_round_half_away(exact_decimal(tip) * F.lit(100), fare_c, 2),
    )


def cents_to_dollars(c: Column | str, precision: int = 2) -> Column:
    """Integer cents as dollars, rounded half away from zero to ``precision`` digits."""
    return div_round_half_away(_col(c), F.lit(100), precision)


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar date, year, month and hour of a wall-clock timestamp."""
    t = _col(ts)
    return {
        "date": F.to_date(t),
        "year": F.year(t).cast("bigint"),
        "month": F.month(t).cast("bigint"),
        "hour": F.hour(t).cast("bigint"),
    }


def day_of_week(ts: Column | str) -> Column:
    """Day of the week, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_col(ts)).cast("bigint")


def flag_in_list(c: Column | str, values: Sequence[str]) -> Column:
    """True when the value is exactly one of ``values``; false otherwise, also for NULL."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp as text with microseconds, for building keys."""
    return F.date_format(_col(ts), _KEY_TS_FORMAT)


def surrogate_key(parts: Iterable[Column | str]) -> Column:
    """Stable MD5 hex key of text parts, NULL-safe and order-sensitive.

    Each part must already be text (see ``timestamp_text``). Its length stands
    before it and NULL has none, so different parts never make the same text.
    """
    return F.md5(F.concat(*[F.coalesce(F.concat(F.length(_col(p)), F.lit(":"), _col(p)), F.lit("-")) for p in parts]))


def approx_top_count(c: Column | str, k: int) -> Column:
    """Approximate ``k`` most frequent values with counts (a frequent-items sketch).

    Returns an array of ``struct(item, count)``, most frequent first.
    """
    return F.call_function("approx_top_k", _col(c), F.lit(k))


def first_item_field(arr: Column | str, field: str) -> Column:
    """A field of the first struct of an array (zero-based access), NULL if empty."""
    return F.get(_col(arr), 0)[field]
