"""Corpus jobs: each applies one operator to whole tables of a source folder."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    chunk_dedup,
    classifier_chain,
    collocations,
    kneser_ney,
    main_text,
    piece_viterbi,
    repair_shards,
    shingle_join,
    source_mixing,
    suffix_automaton,
    token_alignment,
    weighted_sampling,
)
from tripmart.llm.words import limit_batches
from tripmart.session import shared_dir


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    """A table of the source folder; its rows may hold long texts."""
    limit_batches(spark)
    return spark.read.parquet(f"{source}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words they cover."""
    return suffix_automaton.benchmark_contamination(read(spark, source, "documents"), read(spark, source, "benchmark"))


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return chunk_dedup.without_repeats(read(spark, source, "documents"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Probability of quality and of toxicity for each document, learned from the labelled ones."""
    return classifier_chain.toxicity(read(spark, source, "documents"), read(spark, source, "labels"))


def piece_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its exact text."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    encoded = piece_viterbi.with_piece_ids(docs, tokenizer("piece_bpe_32k.model"), exact_col="exact")
    return encoded.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("bigint").alias("n_pieces"), "piece_ids", "exact")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """For each document the smallest id in its group of near duplicates."""
    return shingle_join.similar_groups(read(spark, source, "documents"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """How likely each document is to a language model of the documents that aren't held out."""
    return kneser_ney.document_scores(read(spark, source, "documents"))


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they and the next document's are."""
    return weighted_sampling.edited_likeness(read(spark, source, "documents"))


def token_shards(spark: SparkSession, source: str) -> DataFrame:
    """Stores the token ids of all documents in compressed shards, and gives each document's place and checksum."""
    path = f"{shared_dir(spark)}/token-shards-{uuid4().hex}"
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        repair_shards.write_shards(read(spark, source, "documents"), path, file.read(), end_id=2)
    return repair_shards.read_shards(spark, path).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of each web page."""
    pages = main_text.with_main_text(read(spark, source, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def token_groups(spark: SparkSession, source: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common its overlaps are in the corpus."""
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    return token_alignment.alignment(read(spark, source, "documents"), *files, hashed=True)


def phrases_per_language(spark: SparkSession, source: str) -> DataFrame:
    """The phrases of each language whose words most often occur together."""
    return collocations.collocations(read(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document a mix takes: 1.5 times the corpus, with sources weighing 3, 1, 2 in turn."""
    mix = source_mixing.fit(read(spark, source, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return source_mixing.taken_words(mix).select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken")
