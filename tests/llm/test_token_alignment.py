"""Token alignment against the tokenizers themselves and a plain search for overlaps."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripmart.llm import token_alignment
from tripmart.llm.token_alignment import aligned, alignment

SCHEMA = "doc_id bigint, text string, a string, id string"
FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_tokens(text):
    """(id, bytes) of each token, by the libraries on the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = {}
    for b in range(256):
        shown = chr(b) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b else chr(0x100 + sum(not (0x21 <= k <= 0x7E or 0xA1 <= k <= 0xAC or 0xAE <= k) for k in range(b)))
        letters[shown] = b
    found = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    return a, b


def plain(rows):
    """The expected columns of each document, by comparing all byte ranges."""
    spans, docs = {}, defaultdict(set)
    for k, (_, text, *_) in enumerate(rows):
        whole = (" " + text).encode() if text else b""
        a, b = plain_tokens(text) if text else ([], [])
        if any(b"".join(t for _, t in x) != whole for x in (a, b)):
            a, b = [], []
        ranges = []
        for x in (a, b):
            ends = np.cumsum([len(t) for _, t in x]).tolist()
            ranges.append([(i, e - len(t), e) for (i, t), e in zip(x, ends)])
        links = [(i, j) for i, s, e in ranges[0] for j, u, v in ranges[1] if s < v and u < e]
        spans[k] = (*ranges, links)
        for pair in set(links):
            docs[pair].add(k)
    best = Counter()
    for (i, j), found in docs.items():
        best[i] = max(best[i], len(found))
    result = []
    for k, (a, b, links) in spans.items():
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in x if low < e <= high) for x in (a, b)] for low, high in zip([0, *cuts], cuts)]
        counts = [len(docs[p]) for p in links]
        text = ";".join("|".join(g) for g in groups)
        result.append((rows[k][0], len(a), len(b), len(groups), len(links), sum(n == best[i] for n, (i, _) in zip(counts, links)), sum(counts), text))
    return sorted(result, key=str)


def documents():
    rng = random.Random(2)
    parts = ["the", "Übermut", "naïveté", "don't", "12345", "日本語の文", "x y", " ", "\t", "\n\n", " ", "   ", "<|endoftext|>", "</s>", "é", "​", "🙂", "'s", "_" * 20, "\x1c", "\r\n"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "", "  "]) for _ in range(rng.randint(1, 25))) for _ in range(60)]
    texts += ["a▁b c", " ", "  lead", "trail ", "a", "", None, "the the the", "the the the", "wordwithoutanyend" * 40]
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "no id", "x", "y"), (1, "again", "", "")]


@pytest.mark.parametrize("slice_bytes, part_pairs, joined_words", [(1 << 22, 16_000_000, 500), (300, 50, 3)])
def test_equals_the_tokenizers_on_whole_texts(spark, monkeypatch, slice_bytes, part_pairs, joined_words):
    monkeypatch.setattr(token_alignment, "PART_PAIRS", part_pairs)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(token_alignment, "JOINED_WORDS", joined_words)
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(2)
    expected = plain(documents())
    found = alignment(docs, *FILES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected
    assert sum(r[1] == 0 for r in expected) == 3


def test_digests_of_groups(spark):
    docs = spark.createDataFrame([(1, "two words", "", ""), (2, None, "", "")], SCHEMA)
    text = {r["doc_id"]: r["groups"] for r in alignment(docs, *FILES).collect()}
    found = {r["doc_id"]: r["groups_sha256"] for r in alignment(docs, *FILES, hashed=True).collect()}
    assert found == {1: hashlib.sha256(text[1].encode()).hexdigest(), 2: ""}


def test_long_chains_are_one_group():
    # Tokens of 2 bytes that lie across each other, but for the first and the last.
    a, b = np.full(5000, 2), np.array([1, *[2] * 4999, 1])
    found = aligned(a, b)
    assert set(found.group_a) == set(found.group_b) == {0}
    assert len(found.left) == 10_000


def test_empty_tables(spark):
    assert alignment(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
