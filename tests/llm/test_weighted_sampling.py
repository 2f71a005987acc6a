"""Fingerprints: likeness against the exact generalised Jaccard similarity, and neighbours in order."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm.weighted_sampling import edited_likeness, likeness, samples


def similarity(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_collision_rate_equals_the_similarity(spark):
    rng, rows = random.Random(1), []
    for i in range(300):
        word = lambda: f"w{int(rng.paretovariate(0.5)) % 3000}"
        base = [word() for _ in range(rng.randint(150, 500))]
        share = rng.random()
        rows.append((" ".join(base), " ".join(w if rng.random() < share else word() for w in base)))
    texts = [spark.createDataFrame([(i, 1, r[k]) for i, r in enumerate(rows)], "row bigint, copies bigint, text string") for k in (0, 1)]
    pairs = samples(texts[0], "x").join(samples(texts[1], "y"), "row").select("row", likeness(F.col("x"), F.col("y")))
    found = [(*rows[i], near) for i, near in pairs.collect()]
    error = np.array([r[2] - similarity(r[0], r[1]) for r in found])
    assert abs(error.mean()) < 0.015 and error.std() < 0.06


def test_edited_texts(spark):
    rng = random.Random(2)
    rows = [(i * 7 % 101, "".join(rng.choice("ab é漢\n") for _ in range(rng.randint(0, 40)))) for i in range(60)] + [(500, None), (501, ""), (502, "same Text"), (503, "Same  text")]
    found = {r["doc_id"]: r for r in edited_likeness(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id]["n_chars"] == len(text)
        assert (found[doc_id]["fingerprint"] == found[doc_id]["edited_fingerprint"]) <= (found[doc_id]["near_edited"] == 1)
    assert found[502]["fingerprint"] == found[503]["fingerprint"] and found[503]["near_next"] == 1
    assert found[501]["fingerprint"] == "" and found[501]["near_next"] == 1


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (1, "d e f")], "doc_id bigint, text string")
    found = edited_likeness(docs).collect()
    assert len(found) == 4 and len({r["fingerprint"] for r in found}) == 2
    assert edited_likeness(docs.limit(1)).first()["near_next"] == 1
    assert edited_likeness(docs.limit(0)).count() == 0
