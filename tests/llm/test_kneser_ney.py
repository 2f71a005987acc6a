"""The language model against a plain computation, sums of probabilities, and held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from tripmart.llm import kneser_ney
from tripmart.llm.kneser_ney import discounts, document_scores, fit, score


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


def runs(text, length):
    """The runs of a text that end with each token, cut where they'd need more than one start."""
    own = ["<s>", *tokens(text)]
    return [tuple(own[max(0, i - length + 1) : i + 1]) for i in range(1, len(own))]


def plain_model(texts, order):
    words = Counter(w for t in texts for w in tokens(t))
    longest = Counter(r for t in texts for r in runs(t, order))
    counts = {order: Counter({r: n for r, n in longest.items() if len(r) == order})}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(r[1:] for r in counts[k + 1]) + Counter({r: n for r, n in longest.items() if len(r) == k})
    d = {k: [float(x) for x in discounts([sum(n == m for n in c.values()) for m in (1, 2, 3, 4)])] for k, c in counts.items()}
    total, rest = Counter(), Counter()
    for k, c in counts.items():
        for r, n in c.items():
            total[k, r[:-1]] += n
            rest[k, r[:-1]] += d[k][min(n, 3)]

    def p(*run):
        k, context = len(run), run[:-1]
        low = p(*run[1:]) if k > 1 else 1 / (len(words) + 1)
        if not total[k, context]:
            return low
        n = counts[k][run]
        return (max(n - d[k][min(n, 3)], 0) + rest[k, context] * low) / total[k, context]

    return p, words


@pytest.mark.parametrize("order, part_tokens", [(2, 4_000_000), (2, 40), (3, 4_000_000), (3, 40), (4, 40)])
def test_scores_equal_a_plain_computation(spark, monkeypatch, order, part_tokens):
    monkeypatch.setattr(kneser_ney, "PART_TOKENS", part_tokens)
    rng = random.Random(3)
    texts = [" ".join(rng.choice("aBcdefghij") * rng.randint(1, 2) for _ in range(rng.randint(0, 30))) for _ in range(90)] + [None, ""]
    rows = [(i, t, 0.0) for i, t in enumerate(texts)]
    found = document_scores(spark.createDataFrame(rows, "doc_id bigint, text string, score double").repartition(3), order).collect()
    train = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    p, words = plain_model(train, order)
    n, v = sum(words.values()), len(words)
    for context in (["a"], ["<s>"], ["a", "b"], ["<s>", "a"]):
        assert abs(sum(p(*context[-order + 1 :], w) for w in [*words, "unknown"]) - 1) < 1e-9
    assert len(found) == len(rows)
    for row in found:
        own = tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in words for w in own), n)
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2)
        assert math.isclose(row["base_score"], sum(math.log10((words[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert math.isclose(row["score"], sum(math.log10(p(*r)) for r in runs(texts[row["doc_id"]], order)), rel_tol=1e-9)


def test_words_before_the_last_one_count(spark):
    docs = spark.createDataFrame([("a x b",), ("c x d",)] * 20, "text string")
    asked = spark.createDataFrame([(1, "a x b"), (2, "a x d")], "doc_id int, text string")
    found = {r["doc_id"]: r["score"] for r in score(asked, fit(docs)).collect()}
    assert found[1] > found[2] + 0.5


def test_held_out_documents_are_likelier_than_by_their_words_alone(spark, sf_mid):
    found = document_scores(spark.read.parquet(f"{sf_mid}/documents.parquet")).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert found[0] > found[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id bigint, text string")
    assert score(docs.limit(0), fit(docs)).count() == 0
    assert sorted(r["score"] for r in score(docs, fit(docs.limit(0))).collect()) == [0.0, 0.0]
