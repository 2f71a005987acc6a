"""Ids against the model's own encoder and a plain Viterbi search, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tripmart.llm.piece_viterbi import decode, encode, load_pieces, with_decoded, with_piece_ids

TEXTS = ["", " ", "Hello world", "  two  blanks ", "a\n\tb\r\n", "é漢字 naïve 🎉🎉", "a▁b", "x" * 300, "The theatre, there.", None, "hello Hello", "漢" * 500, "\u0000 nul"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain(text, pieces):
    """Highest sum of scores over all segmentations, with pieces of these scores."""
    data = text.encode()
    best = [0.0] + [-1e300] * len(data)
    for end in range(1, len(data) + 1):
        best[end] = max([best[end - 1] - 1e7, *(best[a] + pieces[data[a:end]] for a in range(max(0, end - 48), end) if data[a:end] in pieces)])
    return best[-1]


def made_up_texts(seed, longest):
    """Random texts over small alphabets, where many merges compete."""
    rng = random.Random(seed)
    for alphabet in ("ab", "aeth ", "x ", "=-_ *#\n\t", "abcdefghijklmnopqrstuvwxyz", "éèλμ в漢字🎉 "):
        for _ in range(100):
            yield "".join(rng.choice(alphabet) for _ in range(rng.randint(1, longest)))


def test_ids_equal_the_encoder_of_the_model(model):
    from sentencepiece import SentencePieceProcessor

    sp, pieces = SentencePieceProcessor(model_file=model), load_pieces(model)
    texts = TEXTS + list(made_up_texts(1, 50))
    ids = encode(pa.array(texts), pieces)
    assert decode(ids, pieces).to_pylist() == texts
    # The encoder takes a blank sign in the text for a space, which would lose it.
    found = [own for own, t in zip(ids.to_pylist(), texts) if "▁" not in (t or "")]
    assert found == [None if t is None else sp.encode(t) for t in texts if "▁" not in (t or "")]


def test_long_words_are_joined_from_windows(model):
    from sentencepiece import SentencePieceProcessor

    sp, pieces = SentencePieceProcessor(model_file=model), load_pieces(model)
    rng = random.Random(2)
    texts = ["".join(rng.choice(letters) for _ in range(n)) for n in (385, 1000, 5000) for letters in ("etaoin", "ab", "漢字的一é", "x")]
    texts += ["x" * 200_000, "=-" * 3000, " " * 3000 + "b", "one word " + "y" * 5000 + " and more", "🎉" * 3000]
    assert encode(pa.array(texts), pieces).to_pylist() == [sp.encode(t) for t in texts]


def test_scores_that_are_log_probabilities(model):
    """The best sum counts where scores aren't ranks of merges; the scores are made up for the test."""
    pieces = load_pieces(model)
    scores = -np.random.default_rng(3).uniform(1, 20, len(pieces.scores))
    data = pieces.data.tobytes()
    texts = {data[pieces.offsets[i] : pieces.offsets[i + 1]]: s for i, s in zip(pieces.ids, scores)}
    by_id = dict(zip(pieces.ids.tolist(), scores))
    found = [t for t in [*TEXTS, *made_up_texts(4, 30)] if t]
    for text, own in zip(found, encode(pa.array(found), pieces._replace(scores=scores, merges=None)).to_pylist()):
        assert sum(by_id.get(i, -1e7) for i in own) == pytest.approx(plain(" " + text, texts))


def test_documents(spark, sf_small, model):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumnRenamed("lang", "piece_ids")
    rows = with_decoded(with_piece_ids(docs, model), model)
    assert rows.columns == ["doc_id", "text", "source", "n_chars", "piece_ids", "decoded"]
    assert rows.where("decoded <=> text").count() == docs.count()
    assert with_piece_ids(docs.limit(0), model).count() == 0


def test_exact_column(spark, model):
    # Made-up texts, odd ones included.
    docs = spark.createDataFrame([(1, "plain words"), (2, ""), (3, None), (4, " \n\t x\u0000 \U0001f600")], "doc_id int, text string")
    rows = with_piece_ids(docs, model, exact_col="exact")
    assert rows.columns == ["doc_id", "text", "piece_ids", "exact"]
    assert rows.where("exact").count() == 4
