"""Stored ids against the tokenizer itself, and grammars against their input."""

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np

from tripmart.llm import repair_shards
from tripmart.llm.repair_shards import LEAST, block_ids, expanded, read_shards, replaced_pairs, rule_sizes, write_shards


def test_grammars_expand_to_their_input():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(5000), np.zeros(0), np.ones(1), rng.integers(0, 4, 20_000), rng.zipf(1.3, 50_000) % 49_000, np.tile(np.arange(7), 900)):
        ids = ids.astype(np.uint32)
        left, right, symbols, starts = replaced_pairs(ids)
        assert (expanded(symbols, left, right, starts) == ids).all()
        packed = {"left": left, "right": right, "sizes": rule_sizes(left, right, starts), "rounds": np.array(starts), "symbols": symbols}
        block = {k: v.astype("<u4").tobytes() for k, v in packed.items()}
        for _ in range(20 if len(ids) else 0):
            a, b = sorted(random.Random(len(ids)).choices(range(len(ids) + 1), k=2))
            assert (block_ids(block, a, b) == ids[a:b]).all()
    assert len(symbols) < len(ids) / 8


def test_no_frequent_pair_is_left():
    ids = np.tile(np.random.default_rng(2).integers(0, 40_000, 500), 200).astype(np.uint32)
    left, right, symbols, starts = replaced_pairs(ids)
    assert max(Counter(zip(symbols.tolist(), symbols[1:].tolist())).values(), default=0) < LEAST
    assert rule_sizes(left, right, starts).max() > 16
    assert (expanded(symbols, left, right, starts) == ids).all()


def expected(rows, model):
    found, start = [], 0
    for doc_id, text in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        found.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return found


def test_stored_ids_equal_the_tokenizers(spark, sf_small, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = open(path).read()
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    odd = [None, "", " \n", "a b　c é ́x", "<|endoftext|> x<|startoftext|>y", "It's 12 o'CLOCK\x85now\x1c!", "ΑΣ ΑΣ. 漢字", "\u0000 a"]
    docs = docs.union(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string"))
    write_shards(docs, f"{scratch}/shards", text, 2)
    found = sorted(map(tuple, read_shards(spark, f"{scratch}/shards").collect()))
    assert found == expected(sorted(map(tuple, docs.collect())), Tokenizer.from_str(text))
    write_shards(docs.limit(0), f"{scratch}/empty", text, 2)
    assert read_shards(spark, f"{scratch}/empty").count() == 0


def test_later_rounds_only_look_at_pairs_with_new_symbols(monkeypatch):
    looked, places = [], repair_shards.places
    monkeypatch.setattr(repair_shards, "places", lambda chosen, pairs: looked.append(len(pairs)) or places(chosen, pairs))
    # Made-up ids: few that are frequent among many that are rare.
    rng = np.random.default_rng(3)
    ids = np.where(rng.random(60_000) < 0.3, rng.integers(0, 4, 60_000), rng.integers(4, 49_000, 60_000)).astype(np.uint32)
    left, right, symbols, starts = replaced_pairs(ids)
    assert len(looked) > 1 and max(looked[1:]) < len(ids) / 5
    assert (expanded(symbols, left, right, starts) == ids).all()


def test_chosen_pairs_are_found_when_buckets_are_full():
    rng = np.random.default_rng(4)
    chosen = np.unique(rng.integers(0, 1 << 60, 400_000, np.uint64))
    pairs = np.concatenate((chosen[::3], rng.integers(0, 1 << 60, 50_000, np.uint64)))
    place = {p: k for k, p in enumerate(chosen.tolist())}
    assert repair_shards.places(chosen, pairs).tolist() == [place.get(p, -1) for p in pairs.tolist()]
