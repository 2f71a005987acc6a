"""Generic operators: code decoding, lookups, keep-first, quality checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_predicate,
    check_relationships,
    check_unique,
)
from tripmart.operators.relational import decode, keep_first, lookup_table, sized_broadcast
from tripmart.schemas import PAYMENT_TYPE_LABELS


def test_decode_equals_a_left_join_to_the_lookup_table(spark):
    codes = spark.createDataFrame([("1",), ("2",), ("0",), ("1.0",), (None,), ("6",)], "code string")
    by_case = decode(codes, "code", PAYMENT_TYPE_LABELS, "label")
    table = lookup_table(spark, PAYMENT_TYPE_LABELS, ["k", "label"])
    by_join = codes.join(F.broadcast(table), codes["code"] == table["k"], "left").select("code", "label")
    assert sorted(map(tuple, by_case.collect()), key=str) == sorted(map(tuple, by_join.collect()), key=str)
    assert dict(map(tuple, by_case.collect()))["1.0"] is None


def test_keep_first_treats_null_keys_as_equal(spark):
    rows = [(None, 3), (None, 1), ("a", 2), ("a", 2), ("b", None), ("b", 0)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = sorted(map(tuple, keep_first(df, ["k"], [F.col("v").asc_nulls_first()]).collect()), key=str)
    assert got == sorted([(None, 1), ("a", 2), ("b", None)], key=str)


def test_sized_broadcast_respects_the_limit(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in spark.range(100).join(sized_broadcast(df, 10), "id")._jdf.queryExecution().executedPlan().toString()
    big = sized_broadcast(df, 5)
    assert big.count() == 10


def test_quality_checks_return_violations(spark):
    df = spark.createDataFrame([("1", "x"), ("1", None), ("2", "Queens"), (None, "queens")], "id string, b string")
    assert check_not_null(df, "b").count() == 1
    assert [tuple(r) for r in check_unique(df, "id").collect()] == [("1", 2)]
    bad = {r["b"] for r in check_accepted_values(df, "b", ["Queens"]).collect()}
    assert bad == {"x", "queens"}
    assert check_predicate(df, F.col("b") == "x", ["id"]).count() == 1
    parent = spark.createDataFrame([("1",)], "pk string")
    orphans = check_relationships(df, "id", parent, "pk")
    assert [r["id"] for r in orphans.collect()] == ["2"]
