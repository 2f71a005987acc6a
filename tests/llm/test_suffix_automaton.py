"""Benchmark passages found by the automaton, against a plain search for every window."""

import hashlib
import random
import re

from tripmart.llm.suffix_automaton import (
    SuffixAutomaton,
    benchmark_contamination,
    benchmark_hits,
    stored_automata,
    without_benchmarks,
    words_in_ranges,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        parts = words(item_text)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == parts[i : i + size]:
                    hit |= {*range(j, j + size)}
                    found.add(item)
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)


def random_rows(seed):
    rng = random.Random(seed)
    some = lambda n: " ".join(rng.choice(["a", "B", "c", "É1", "d-e"]) for _ in range(n))
    items = [(i, some(rng.randint(0, 14))) for i in range(12)] + [(12, None), (13, "a b"), (14, "a b"), (15, " - ")]
    docs = [(i, some(rng.randint(0, 60))) for i in range(80)] + [(80, None), (81, ""), (82, items[0][1]), (83, "?!")]
    return docs, items


def test_hits_equal_a_plain_search(spark):
    for window in (3, 6):
        docs, items = random_rows(window)
        result = benchmark_contamination(
            spark.createDataFrame(docs, "doc_id bigint, text string"),
            spark.createDataFrame(items, "item_id bigint, text string"),
            window,
        )
        assert {r[0]: tuple(r)[1:] for r in result.collect()} == {i: expected(t, items, window) for i, t in docs}


def test_groups_of_items_give_the_same_hits(spark):
    docs, items = random_rows(7)
    frames = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    rows = []
    for group_words in (10, 10_000):
        hits = benchmark_hits(*frames, window=4, group_words=group_words)
        rows.append({r[0]: (r[1], r[2], sorted(r[3])) for r in hits.select("doc_id", "n_words", words_in_ranges(hits["ranges"]), "items").collect()})
    assert rows[0] == rows[1]


def test_tasks_build_the_automata(spark, monkeypatch):
    def built_here(*_):
        raise AssertionError("an automaton was built outside a task")

    items = spark.createDataFrame([(i, f"a{i} b c") for i in range(40)], "item_id int, text string")
    monkeypatch.setattr(SuffixAutomaton, "__init__", built_here)
    assert 4 <= len(stored_automata(items, 3, "item_id", "text", 40)) <= 16


def test_rows_with_the_same_id_stay_apart(spark):
    items = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "a b c x"), (1, "y d e f"), (None, "a b c"), (None, "z")], "doc_id int, text string")
    rows = benchmark_hits(docs, items, window=3, group_words=2).collect()
    assert sorted((str(r[0]), r[1], [tuple(x) for x in r[2]], r[3]) for r in rows) == [
        ("1", 4, [(0, 3)], [1]), ("1", 4, [(1, 4)], [2]), ("None", 1, [], []), ("None", 3, [(0, 3)], [1])]


def test_passages_are_cut_and_clean_documents_stay(spark):
    items = spark.createDataFrame([("x", "one two three four")], "item_id string, text string")
    docs = [("p", "Say: One, two three FOUR. And the rest, which nobody has seen", 1), ("q", "one two three", 2), (None, None, 3), ("r", "one two three four", 4)]
    frame = spark.createDataFrame(docs, "name string, text string, n_words int")
    rows = {r["n_words"]: (r["name"], r["text"]) for r in without_benchmarks(frame, items, window=4).collect()}
    assert rows == {1: ("p", "Say: . And the rest, which nobody has seen"), 2: ("q", "one two three"), 3: (None, None)}


def test_groups_of_items_cut_the_same_passages(spark):
    items = spark.createDataFrame([(1, "a b c d e f"), (2, "e f g h i j"), (3, "p q r s t u")], "item_id int, text string").coalesce(1)
    mostly = "a b c d e f 1 2 3 4 5 6 7 8 p q r s t u"
    overlapping = "1 2 3 4 5 6 7 8 9 10 11 a b c d e f g h i j"
    docs = spark.createDataFrame([(1, mostly), (2, overlapping), (3, "a b")], "doc_id int, text string")
    for group_words in (5, 10_000):
        rows = without_benchmarks(docs, items, window=6, group_words=group_words).collect()
        assert {tuple(r) for r in rows} == {(2, "1 2 3 4 5 6 7 8 9 10 11 "), (3, "a b")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_contamination(docs, items).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert without_benchmarks(some, items).collect() == some.collect()
    assert tuple(benchmark_contamination(some, items).first())[:4] == (1, 2, 0, 0)
