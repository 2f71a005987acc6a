"""Content-defined chunks: the same cuts everywhere, and repeated passages removed once."""

import random

import numpy as np
import pyarrow as pa

from tripmart.llm.chunk_dedup import MIN_CHUNK, chunk_ends, each_chunks, rolling_hash, without_repeats
from tripmart.llm.words import text_bytes


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéfgh") for _ in range(rng.randint(1, 9))) for _ in range(n))


def test_rolling_hash_equals_the_recurrence():
    from tripmart.llm.chunk_dedup import _GEAR

    data = np.frombuffer(prose(1, 50).encode(), np.uint8)
    h = 0
    for byte, found in zip(data.tolist(), rolling_hash(data).tolist()):
        h = (2 * h + int(_GEAR[byte])) % 65536
        assert h == found


def test_chunks_cover_texts_and_dont_depend_on_neighbours():
    texts = [prose(i, n) for i, n in enumerate((40, 1, 300, 5))] + ["", None, "漢字かな交じり文" * 40, " ", prose(2, 300)]
    alone = {}
    for i, text in enumerate(texts):
        for _, _, _, ends, digest in each_chunks(pa.array([text], pa.string())):
            alone[i] = digest.tolist()
            assert ends[-1] == len(text.encode()) and (np.diff(ends[:-1]) >= MIN_CHUNK).all()
    ((_, _, first, _, digest),) = each_chunks(pa.array(texts, pa.string()))
    assert [digest[a:b].tolist() for a, b in zip(first, first[1:])] == [alone.get(i, []) for i in range(len(texts))]
    assert len(alone[6]) > 3 and alone[2] == alone[8]


def test_cuts_resist_insertions():
    text = prose(5, 400)
    data, offsets = text_bytes(pa.array([text, "new words here " + text]))
    ends = [set((offsets[i + 1] - offsets[i] - chunk_ends(data[a:b], np.array([0, b - a]))).tolist()) for i, (a, b) in enumerate(zip(offsets, offsets[1:]))]
    assert len(ends[0] & ends[1]) > 0.9 * len(ends[0])


def test_repeated_passages_stay_once(spark):
    passage, own = prose(9, 60), [prose(20 + i, 80) for i in range(6)]
    rows = [(i, f"{text} {passage} {text[::-1]}", "x") for i, text in enumerate(own)]
    rows += [(10, own[5], "x"), (11, prose(30, 50), "y"), (12, None, None), (13, "", "z"), (14, "short text", "z"), (15, "short text", "z"), (None, rows[0][1], "n")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, digest string")
    kept = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    before = {r[0]: r[1] for r in rows}
    middle = " ".join(passage.split()[18:42])
    assert kept[0] == before[0]
    for i in range(1, 6):
        assert middle not in kept[i] and own[i][:350] in kept[i] and len(kept[i]) < len(before[i]) - 150
    assert 10 not in kept or len(kept[10]) < 60
    assert None not in kept
    assert {i: kept[i] for i in range(11, 16)} == {i: before[i] for i in range(11, 16)}


def test_repeated_ids_and_empty_tables(spark):
    text = prose(3, 100)
    rows = [(1, text), (1, text), (1, prose(4, 90)), (2, text + " " + prose(5, 50))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = without_repeats(docs)
    assert kept.where("doc_id = 1").count() == 3 and len(kept.where("doc_id = 2").first()["text"]) < 450
    assert without_repeats(docs.limit(0)).collect() == []
