"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripmart.llm import collocations as module
from tripmart.llm.collocations import collocations, lowest_cut

SCHEMA = "doc_id bigint, text string, lang string, n string, key string"


def plain(docs, longest, least, top, covered):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        rows = []
        for p, a in frequent.items():
            inside = (q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * frequent[q] >= covered * a for q in inside):
                continue
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def documents():
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma", "dé", "über", "x" * 70, "a'b"]
    sets = ["new york city", "ad hoc", "one two three four five six"]
    texts = []
    for _ in range(400):
        parts = [rng.choice(sets) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 12))]
        texts.append("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "!"]) for p in parts))
    langs = ["en", "fr", None, "und", ""]
    return [(i, t, langs[i % 5], "x", None) for i, t in enumerate(texts)] + [(None, None, "en", None, None), (1, "", None, None, None)] * 2


@pytest.mark.parametrize("part_phrases, top, covered", [(16_000_000, 2000, 100), (5, 7, 60)])
def test_equals_a_plain_count(spark, monkeypatch, part_phrases, top, covered):
    monkeypatch.setattr(module, "PART_PHRASES", part_phrases)
    found = collocations(spark.createDataFrame(documents(), SCHEMA).repartition(3), 5, 6, top, covered)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain(documents(), 5, 6, top, covered)
    assert len(expected) > 20 and any(len(r[2].split()) == 5 for r in expected)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 999_999_999_989, 9_999_999_999_971, 1_000_000_000_039, 3_000_000_000_013
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(n).alias("n"), F.array(F.lit(l)).alias("h"), F.array(F.lit(r)).alias("t"))
    cut = row.select(lowest_cut(*(F.col(c) for c in "anht")).alias("cut")).first()["cut"]
    assert tuple(cut) == (1000 * a * n // (l * r), 1, l, r)


def test_tables_without_frequent_phrases(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "", "")], SCHEMA)
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
