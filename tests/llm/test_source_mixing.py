"""Mixes: targets against a plain water-filling, and what they take of each source."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripmart.llm import source_mixing
from tripmart.llm.source_mixing import fit, mixed, taken_words

SCHEMA = "doc_id bigint, text string, source string, size string, target string"


def plain_targets(sizes, weights, share, most):
    """Clamps the source that is furthest over its cap, one at a time."""
    budget, free, targets = share * sum(sizes.values()), dict(weights), {}
    while free:
        level = budget / sum(free.values())
        over = [s for s in free if level * free[s] > most * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in free.items()}
        worst = min(over, key=lambda s: sizes[s] / free[s])
        targets[worst] = most * sizes[worst]
        budget -= targets[worst]
        del free[worst]
    return targets


def rows():
    found, k = [], 0
    for source, n, words in (("b", 400, 7), ("a", 30, 5), (None, 60, 3), ("ä", 8, 40), ("", 3, 0)):
        for i in range(n):
            found.append((k, " \t".join(["w"] * (words + i % 3 if words else 0)), source, "x", "y"))
            k += 1
    return [*found, (k, None, "a", None, None)]


@pytest.mark.parametrize("range_rows", [10_000, 7])
def test_sources_come_near_their_targets(spark, monkeypatch, range_rows):
    monkeypatch.setattr(source_mixing, "RANGE_ROWS", range_rows)
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    found = taken_words(fit(docs, [3, 1, 2], share=1.5, seed=4)).collect()
    assert len(found) == docs.count()
    texts = {i: t for i, t, *_ in rows()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["id"]] or ""))
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    in_order = sorted(sizes, key=lambda s: (s is None, s))
    expected = plain_targets(sizes, {s: [3, 1, 2][i % 3] for i, s in enumerate(in_order)}, 1.5, 2)
    for source in sizes:
        assert targets[source] == pytest.approx(expected[source])
        assert abs(taken[source] - targets[source]) <= 21
    assert all(r["source_size"] == sizes[r["source"]] for r in found)
    again = taken_words(fit(docs.repartition(2), [3, 1, 2], share=1.5, seed=4)).collect()
    assert sorted((r["id"], r["taken"]) for r in again) == sorted((r["id"], r["taken"]) for r in found)


def test_other_seeds_take_other_documents(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", "", "") for i in range(200)], SCHEMA)
    chosen = lambda seed: {r["id"] for r in taken_words(fit(docs, {"s": 1}, share=0.5, seed=seed)).where("taken > 0").collect()}
    assert len(chosen(1)) == len(chosen(2)) == 100
    assert chosen(1) != chosen(2)


def test_mixed_rows_are_whole_documents(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    mix = fit(docs, {"a": 1, None: 1, "b": 5}, share=0.9, seed=1)
    expected = {r["id"]: r["taken"] for r in taken_words(mix).collect()}
    found = defaultdict(int)
    out = mixed(docs, mix)
    assert out.columns == docs.columns
    for r in out.withColumn("n", source_mixing.n_words(F.col("text"))).collect():
        found[r["doc_id"]] += r["n"]
    assert {i: n for i, n in found.items() if n} == {i: n for i, n in expected.items() if n}


def test_a_budget_beyond_all_caps_clamps_every_source(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "", ""), (2, "c", "y", "", "")], SCHEMA)
    assert sorted(r["taken"] for r in taken_words(fit(docs, [1, 9], share=7, most=2)).collect()) == [2, 4]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    mix = fit(docs, [1])
    assert taken_words(mix).count() == mixed(docs, mix).count() == 0
    blank = spark.createDataFrame([(1, None, None, "", ""), (1, None, None, "", "")], SCHEMA)
    assert [tuple(r) for r in taken_words(fit(blank, [1])).collect()] == [(1, None, 0, 0, 0.0, 0)] * 2
