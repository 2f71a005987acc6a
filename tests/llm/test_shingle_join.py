"""Groups of linked documents against a comparison of all pairs."""

import random
import re

import pytest

from tripmart.llm import shingle_join
from tripmart.llm.shingle_join import similar_groups, without_similar
from tripmart.operators.graph import connected_components


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent=75):
    sets = [shingle_set(text, width) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))


def made_up_rows(seed, families=12, copies=14):
    rng, rows = random.Random(seed), []
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randint(0, 30))
    stock = [word() for _ in range(40)]
    for _ in range(families):
        base = [word() for _ in range(rng.randint(3, 120))] + stock * rng.randint(0, 1)
        for _ in range(rng.randint(1, copies)):
            text = [word() if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            rows.append(" ".join(text))
    rows += [None, "", "  ", "One", "one", "ONE two", "x " * 50, "x " * 70]
    rng.shuffle(rows)
    return [(i * 3, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("region_shingles", [1_000_000, 300])
def test_groups_equal_those_of_all_pairs(spark, region_shingles):
    rows = made_up_rows(region_shingles)
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id bigint, text string, n_shingles int, region string")
    found = similar_groups(docs.repartition(5), region_shingles=region_shingles)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)


def made_up_words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randint(0, 10**6)}" for _ in range(n)]


def test_common_passages_put_no_documents_in_one_region(spark, monkeypatch):
    # Made-up texts: pairs of near copies; each pair has a passage in common with the next.
    rng, rows = random.Random(3), []
    passages = [made_up_words(rng, 30) for _ in range(21)]
    for k in range(20):
        base = passages[k] + made_up_words(rng, 240) + passages[k + 1]
        rows += [(2 * k, " ".join(base)), (2 * k + 1, " ".join([*base[:-3], *made_up_words(rng, 3)]))]
    divided = []
    whole = shingle_join.large_region_links
    monkeypatch.setattr(shingle_join, "large_region_links", lambda *a: divided.append(1) or whole(*a))
    found = similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), region_shingles=3000)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)
    assert not divided


@pytest.mark.parametrize("join", [shingle_join.block_links, shingle_join.large_region_links])
def test_a_large_region_of_alike_distances_gets_the_links_of_all_pairs(spark, join):
    # Made-up form letters: all have most of their words in common, and some have a near copy.
    rng, texts = random.Random(4), []
    form = made_up_words(rng, 90)
    for _ in range(70):
        base = form + made_up_words(rng, 35)
        texts += [" ".join(base), *[" ".join([*base[:-2], "end"])] * (rng.random() < 0.3)]
    rows = [*enumerate(texts)]
    regions = spark.createDataFrame([(1, *r) for r in rows], "region bigint, point bigint, text string")
    groups = dict(map(tuple, connected_components(join(regions, 5, 75, 3000)).collect()))
    found = {frozenset(p for p, _ in rows if groups.get(p, p) == g) for g in {groups.get(p, p) for p, _ in rows}}
    wanted = expected(rows, 5)
    assert found == {frozenset(p for p, _, g in wanted if g == k) for k in {g for *_, g in wanted}}
    assert 70 == len(found) < len(rows)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "a b c"), ("b", "a b c"), (None, "A b C"), (None, None), ("c", "")], "doc_id string, text string")
    assert sorted(map(str, similar_groups(docs).collect())) == sorted(map(str, [
        *[r for r in spark.createDataFrame([("b", 1, "b")] * 2 + [(None, 1, "b"), (None, 0, None), ("c", 0, "c")], "doc_id string, n_shingles bigint, component_id string").collect()]
    ]))
    assert similar_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows(5, 6, 6)
    groups = {g for _, n, g in expected(rows, 5) if n}
    rows += [rows[0], (None, rows[1][1]), (rows[2][0], "another text under the same id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, row int")
    kept = without_similar(docs).collect()
    empty = {r for r in rows if not shingle_set(r[1], 5)}
    assert len(kept) == len(groups) + 1 + len(empty)
    assert (rows[2][0], "another text under the same id", 1) in [tuple(r) for r in kept]
    assert not any(r["doc_id"] is None for r in kept if r["text"])
