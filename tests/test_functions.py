"""Column functions: exact rounding, durations, labels, keys."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from tripmart.functions import (
    cents_to_dollars,
    div_round_half_away,
    flag_in_list,
    minutes_between,
    round_half_away,
    surrogate_key,
    timestamp_text,
    tip_pct,
)


def _half_away(x: decimal.Decimal, digits: int) -> float:
    q = decimal.Decimal(1).scaleb(-digits)
    return float(x.quantize(q, rounding=decimal.ROUND_HALF_UP))


def test_div_round_half_away_matches_exact_decimal(spark):
    rng = random.Random(7)
    rows = [(rng.randint(-10**6, 10**6) / 100, rng.choice([1, 2, 3, 8, 32, 320, 12345]) * rng.choice([1, -1]) / 100) for _ in range(3000)]
    rows += [(1.005, 1.0), (-1.005, 1.0), (2.675, 1.0), (0.1, 3.2), (0.125, 1.0), (5.0, 0.0)]
    got = spark.createDataFrame(rows, "a double, b double").select(
        "a", "b", div_round_half_away("a", "b", 2).alias("r")
    ).collect()
    for a, b, r in got:
        if b == 0:
            assert r is None
        else:
            exact = decimal.Decimal(repr(a)) / decimal.Decimal(repr(b))
            assert r == _half_away(exact, 2), (a, b, r)


def test_round_half_away_uses_the_written_decimal(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.285,), (-1.005,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.01, 2.68, 0.29, -1.01]


def test_minutes_are_truncated_toward_zero(spark):
    rows = [
        (dt.datetime(2023, 1, 1, 10, 0, 59), dt.datetime(2023, 1, 1, 10, 1, 1), 0),
        (dt.datetime(2023, 1, 1, 10, 0, 0), dt.datetime(2023, 1, 1, 10, 10, 59), 10),
        (dt.datetime(2023, 1, 1, 14, 0, 0), dt.datetime(2023, 1, 1, 13, 50, 0), -10),
        (dt.datetime(2023, 1, 1, 13, 0, 0), dt.datetime(2023, 1, 1, 18, 0, 0), 300),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz, want bigint")
    for got, want in df.select(minutes_between("s", "e"), "want").collect():
        assert got == want


def test_tip_pct_only_for_card_trips_with_positive_fare(spark):
    rows = [("1", 10.0, 50.0), ("1", 0.0, 100.0), ("2", 5.0, 10.0), ("1", 1.0, 0.0), ("1", 0.1, 3.2), ("1", -3.0, 12.0)]
    df = spark.createDataFrame(rows, "p string, tip double, fare double")
    assert [r[0] for r in df.select(tip_pct("p", "tip", "fare")).collect()] == [20.0, 0.0, None, None, 3.13, -25.0]


def test_airport_flag_is_false_for_null_and_near_misses(spark):
    df = spark.createDataFrame([("JFK Airport",), ("jfk airport",), ("JFK Airport ",), (None,)], "n string")
    got = [r[0] for r in df.select(flag_in_list("n", ["JFK Airport"])).collect()]
    assert got == [True, False, False, False]


def test_surrogate_key_is_null_safe_and_order_sensitive(spark):
    rows = [("1", None), (None, "1"), ("1", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key(["a", "b"])).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1] and all(len(k) == 32 for k in keys)


def test_surrogate_keys_of_different_parts_differ(spark):
    rows = [("a-b", "c"), ("a", "b-c"), (None, "x"), ("-", "x"), ("__null__", "x"), ("", "x"), ("1:a", ""), ("1", "a")]
    df = spark.createDataFrame(rows, "a string, b string")
    assert df.select(surrogate_key(["a", "b"])).distinct().count() == len(rows)


def test_timestamp_text_has_microseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 10, 0, 0),)], "t timestamp_ntz")
    assert df.select(timestamp_text("t")).first()[0] == "2023-01-01 10:00:00.000000"


def test_cents_to_dollars_rounds_half_away(spark):
    df = spark.createDataFrame([(12345,), (-5,), (5,), (None,)], "c bigint")
    assert [r[0] for r in df.select(cents_to_dollars("c")).collect()] == [123.45, -0.05, 0.05, None]
    assert [r[0] for r in df.select(cents_to_dollars("c", 1)).collect()] == [123.5, -0.1, 0.1, None]
    assert df.select(cents_to_dollars(F.lit(250), 0)).first()[0] == 3.0
