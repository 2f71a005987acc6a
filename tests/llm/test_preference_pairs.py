"""Preference pairs of made-up conversations."""

import random

from tripmart.llm.preference_pairs import preference_pairs

SCHEMA = "conv_id bigint, turn int, role string, text string, a int"


def rendered(turns):
    return "".join(f"<|turn|>{role or ''}\n{text or ''}<|end|>\n" for role, text in turns)


def test_random_conversations(spark):
    rng, sides = random.Random(2), ([], [])
    some = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "yes"]))
    for i in range(60):
        common = [some() for _ in range(rng.randint(0, 4))]
        for side in sides:
            side.append(common + [some() for _ in range(rng.randint(0, 3))])
    frames = [spark.createDataFrame([(i, k, *t, 0) for i, turns in enumerate(side) for k, t in enumerate(turns)] * 2, SCHEMA) for side in sides]
    found = {r["conv_id"]: r for r in preference_pairs(*frames).collect()}
    plain = [[[(a or "", b or "") for a, b in turns] for turns in side] for side in sides]
    for i, (a, b) in enumerate(zip(*plain)):
        if not a and not b:
            assert i not in found
            continue
        n = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        row = found[i]
        assert (row["n_common"], row["prompt"]) == (n, rendered(a[:n]))
        for turns, pieces in ((a, row["chosen"]), (b, row["rejected"])):
            assert "".join(p["text"] for p in pieces) == rendered(turns[n:])
            assert [p["text"] for p in pieces if p["trained"]] == [t + "<|end|>\n" for r, t in turns[n:] if r == "assistant"]


def test_missing_sides_and_ids(spark):
    rows = spark.createDataFrame([(1, 0, "user", "q", 0), (None, 1, "user", "q", 0)], SCHEMA)
    assert [tuple(r) for r in preference_pairs(rows, rows.limit(0)).select("conv_id", "n_common", "prompt", "rejected").collect()] == [(1, 0, "", [])]
    assert preference_pairs(rows.limit(0), rows.limit(0)).count() == 0
