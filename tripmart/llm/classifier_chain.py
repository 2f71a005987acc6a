"""Toxicity by a chain of linear models over labelled categories.

The categories are predicted in a fixed order. Each logistic model sees the text's
features and the probabilities of all categories before its own. While fitting, those
probabilities are out-of-fold predictions, so a later model meets them as they will be
on new texts.

Features are word and word-beginning counts over the root of the text's length, and a
few shares that describe its shape. Words are read in lower case (A-Z). The words that
count are those whose presence differs most between the values of a category.

The models are fitted on at most `SAMPLE_ROWS` labelled documents, those with the
smallest hash of their id. Documents without a text or without a value for every
category don't take part in fitting; of repeated labels the largest counts. Every
document is scored over its whole text, null as empty. Without labelled documents, or
where a category has one value only, its probability is the mean of what there is (0 if
nothing).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import FOLDED, alphanumeric, mixed, slices, span_hashes, text_bytes, hashed_words

#: Labelled documents that the models are fitted on at most.
SAMPLE_ROWS = 10_000
#: Word features chosen for each category.
WORD_FEATURES = 150
#: Bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 6, 8)
FOLDS = 5
#: Strength of the ridge penalty for standardised features.
PENALTY = 1.0

_SHAPE = 5


class Model(NamedTuple):
    mean: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((x - self.mean) @ self.weights + self.bias, -30, 30)))


class Chain(NamedTuple):
    """One model per category, in order, over counts of the chosen word features."""

    features: np.ndarray
    models: list[Model]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        found = np.zeros((len(x), 0))
        for model in self.models:
            found = np.column_stack((found, model.probability(np.column_stack((x, found)))))
        return found


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature hash) for each word and word beginning, and the number of words of each text."""
    words, low = hashed_words(data, offsets, alphanumeric()), offsets[0]
    begin, end = words.begin - low, words.end - low
    ends = np.concatenate([np.minimum(end, begin + size) for size in BEGINNINGS])
    beginnings = span_hashes(data[low : offsets[-1]], np.tile(begin, len(BEGINNINGS)), ends, FOLDED)
    kinds = np.repeat(np.arange(1, len(BEGINNINGS) + 1, dtype=np.uint64), len(begin))
    counts = np.diff(words.first)
    text = np.tile(np.repeat(np.arange(len(counts)), counts), len(BEGINNINGS) + 1)
    return text, np.concatenate((words.hashes, mixed(beginnings + kinds))), counts


def matrix(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    """A row for each text: its scaled counts of `features` (sorted), then its shape."""
    data, offsets = text_bytes(texts)
    rows = [np.zeros((0, len(features) + _SHAPE))]
    letters = alphanumeric() & ~np.isin(np.arange(256), np.arange(0x30, 0x3A))
    for start, stop in slices(offsets):
        own, n = offsets[start : stop + 1], stop - start
        text, hashes, counts = word_features(data, own)
        part = np.zeros((n, len(features) + _SHAPE))
        if len(features) and len(hashes):
            at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
            known = features[at] == hashes
            cells = text[known] * len(features) + at[known]
            part[:, : len(features)] = np.bincount(cells, minlength=n * len(features)).reshape(n, -1)
            part[:, : len(features)] /= np.sqrt(np.maximum(counts, 1))[:, None]
        bytes_ = data[own[0] : own[-1]]
        size = np.maximum(np.diff(own), 1)
        upper = (bytes_ >= 0x41) & (bytes_ <= 0x5A)
        for k, kind in enumerate((letters[bytes_], upper, (bytes_ >= 0x30) & (bytes_ <= 0x39))):
            sums = np.concatenate(([0], np.cumsum(kind)))
            part[:, len(features) + k] = np.diff(sums[own - own[0]]) / size
        part[:, -2] = np.log1p(counts)
        part[:, -1] = np.diff(own) / np.maximum(counts, 1) / 100
        rows.append(part)
    return np.concatenate(rows)


def fitted(x: np.ndarray, y: np.ndarray) -> Model:
    """Ridge-penalised logistic regression by Newton's method."""
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(x.shape[1]), np.zeros(x.shape[1]), 30.0 if len(y) and y[0] else -30.0)
    mean, spread = x.mean(0), x.std(0)
    spread[spread < 1e-9] = 1
    z = np.column_stack(((x - mean) / spread, np.ones(len(x))))
    w = np.zeros(z.shape[1])
    w[-1] = np.log(y.mean() / (1 - y.mean()))
    penalty = np.full(len(w), PENALTY)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (p - y) + penalty * w
        curve = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return Model(mean, w[:-1] / spread, float(w[-1]))


def fitted_chain(x: np.ndarray, labels: np.ndarray, features: np.ndarray) -> Chain:
    """Fits each category's model on x and out-of-fold probabilities of those before it."""
    fold, models = np.arange(len(x)) % FOLDS, []
    for k in range(labels.shape[1]):
        models.append(fitted(x, labels[:, k]))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(x))
            for f in range(FOLDS):
                unseen[fold == f] = fitted(x[fold != f], labels[fold != f, k]).probability(x[fold == f])
            x = np.column_stack((x, unseen))
    return Chain(features, models)


def chosen_features(sample: DataFrame, categories: Sequence[str], each: int = WORD_FEATURES) -> np.ndarray:
    """Word features whose presence differs most between documents with and without a category."""
    names = [f"with_{k}" for k in range(len(categories))]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            labels = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            for start, stop in slices(offsets):
                text, hashes, _ = word_features(data, offsets[start : stop + 1])
                order = np.lexsort((text, hashes))
                text, hashes = text[order], hashes[order]
                once = np.ones(len(text), bool)
                once[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                text, hashes = text[once], hashes[once]
                first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                if len(first):
                    sums = np.add.reduceat(np.column_stack((np.ones(len(text), np.int64), labels[start:stop][text])), first)
                    yield pa.record_batch([pa.array(hashes[first].view(np.int64)), *map(pa.array, sums.T)], names=["feature", "n", *names])

    schema = "feature bigint, n bigint, " + ", ".join(f"{name} bigint" for name in names)
    counts = sample.select("text", *(F.col(f"labels.`{c}`").cast("bigint").alias(n) for c, n in zip(categories, names))).mapInArrow(counted, schema)
    counts = counts.groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("n", *names))).where("n >= 5")
    total = sample.agg(F.count("*"), *(F.sum(f"labels.`{c}`") for c in categories)).first()
    found: set[int] = set()
    for name, positive in zip(names, total[1:]):
        if positive and positive < total[0]:
            rate, share = F.col("n") / total[0], positive / total[0]
            gap = F.abs(F.col(name) - F.col("n") * share) / F.sqrt(total[0] * share * (1 - share) * rate * (1 - rate) + 1)
            found |= {row[0] for row in counts.orderBy(gap.desc(), "feature").limit(each).select("feature").collect()}
    return np.sort(np.array(sorted(found), np.int64).view(np.uint64))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> Chain:
    """Fits the chain on labelled documents, `labels` having the id and a 0 or 1 for each category."""
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.struct(*(F.max(c).alias(c) for c in categories)).alias("labels"))
    for category in categories:
        known = known.where(F.col(f"labels.`{category}`").isNotNull())
    known = known.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text is not null")
    sample = texts.join(known, "id").select("text", "labels", F.xxhash64("id", "text").alias("order"))
    features = chosen_features(sample, categories)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for row in matrix(batch.column(0), features).astype(np.float32)]
            yield pa.record_batch([pa.array(packed, pa.binary()), batch.column(1), batch.column(2)], names=["x", "labels", "order"])

    kind = ", ".join(f"`{c}`: int" for c in categories)
    ints = F.struct(*(F.col(f"labels.`{c}`").cast("int").alias(c) for c in categories)).alias("labels")
    found = sample.select("text", ints, "order").mapInArrow(rows, f"x binary, labels struct<{kind}>, order bigint")
    found = sorted(found.limit(sample_rows).collect(), key=lambda row: (row["order"], bytes(row["x"])))
    x = np.frombuffer(b"".join(bytes(row["x"]) for row in found), np.float32).reshape(-1, len(features) + _SHAPE).astype(float)
    y = np.array([tuple(row["labels"]) for row in found], float).reshape(len(found), len(categories))
    return fitted_chain(x, y, features)


def with_probabilities(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """Rows (doc, probabilities): each document as a struct, and its categories' probabilities in order."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.probabilities(matrix(batch.column(0).field(at), shared.value.features))
            yield pa.record_batch([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], names=["doc", "probabilities"])

    at = docs.columns.index(text_col)
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return whole.mapInArrow(scored, f"doc {whole.schema['doc'].dataType.simpleString()}, probabilities array<double>")


def toxicity(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), threshold: float = 0.5
) -> DataFrame:
    """Each document's id with the probability of every category, and whether the last one reaches the threshold."""
    chain = fit_chain(docs, labels, categories)
    found = with_probabilities(docs.select("doc_id", "text"), chain)
    each = [F.col("probabilities")[k].alias(f"p_{c}") for k, c in enumerate(categories)]
    return found.select("doc.doc_id", *each, (F.element_at("probabilities", -1) >= threshold).alias(f"is_{categories[-1]}"))


def without_toxic(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), threshold: float = 0.5
) -> DataFrame:
    """The documents whose probability of the last category stays below the threshold, unchanged."""
    found = with_probabilities(docs, fit_chain(docs, labels, categories))
    return found.where(F.element_at("probabilities", -1) < threshold).select("doc.*")
