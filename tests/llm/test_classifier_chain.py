"""The chain learns planted categories, uses earlier ones, and copes with odd rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripmart.llm.classifier_chain import fit_chain, fitted_chain, toxicity, without_toxic


def test_later_models_use_earlier_categories():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    first = (x[:, 0] + 0.3 * rng.normal(size=3000) > 0).astype(float)
    second = np.where(rng.random(3000) < 0.95, first, 1 - first)
    chain = fitted_chain(x, np.column_stack((first, second)), np.zeros(0, np.uint64))
    p = chain.probabilities(x)
    assert ((p[:, 0] > 0.5) == first).mean() > 0.85 and ((p[:, 1] > 0.5) == second).mean() > 0.8
    assert chain.models[1].weights[-1] > 0.5


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = toxicity(docs, labels.withColumn("toxic", F.when(~held_out, F.col("toxic"))))
    rows = found.join(labels.where(held_out), "doc_id").select("is_toxic", "toxic").collect()
    positive = [r[0] for r in rows if r[1] == 1]
    negative = [r[0] for r in rows if r[1] == 0]
    print(len(positive), np.mean(positive), np.mean(negative))
    assert np.mean(positive) > 0.85 and np.mean(negative) < 0.01


def test_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice("abcdefgh") * 5 for _ in range(20)) + (" horrid" * 2 if i % 3 == 0 else "")) for i in range(90)]
    rows += [(90, None), (91, ""), (None, "horrid horrid aaaaa"), (3, rows[3][1]), (93, "?!")]
    docs = spark.createDataFrame([(*row, 1.0, "x") for row in rows], "doc_id bigint, text string, probabilities double, doc string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(80)] + [(81, None, 1), (None, 1, 1), (3, 0, 1), (91, 1, 0)], "doc_id bigint, quality int, toxic int")
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, _ in rows if i is not None and i % 3 or i == 90 or i == 93)
    assert toxicity(docs, labels).count() == len(rows)
    assert without_toxic(docs, labels.limit(0)).count() == len(rows)
    assert without_toxic(docs.limit(0), labels).count() == 0
    assert fit_chain(docs, labels.where("toxic = 0"), ["toxic"]).probabilities(np.zeros((1, 5)))[0, 0] < 0.01
