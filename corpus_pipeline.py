"""Prepares documents for language-model training.

Each stage takes the session, the documents that the stage before it kept and the source
folder, and returns documents. The last one adds their piece ids.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.chunk_dedup import without_repeats
from tripmart.llm.classifier_chain import without_toxic
from tripmart.llm.jobs import read, tokenizer
from tripmart.llm.piece_viterbi import with_piece_ids
from tripmart.llm.shingle_join import without_similar
from tripmart.llm.suffix_automaton import without_benchmarks
from tripmart.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that the classifier chain finds toxic."""
    return without_toxic(docs, read(spark, source, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cuts passages that an earlier document has too."""
    return without_repeats(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cuts benchmark passages, and drops documents that mostly consist of them."""
    return without_benchmarks(docs, read(spark, source, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Adds the ids of each text's vocabulary pieces."""
    return with_piece_ids(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmarks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the documents table; each result is stored in the shared folder."""
    docs, folder = read(spark, source, "documents"), f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
