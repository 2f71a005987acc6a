"""Phrases whose words occur together far more often than apart, per language.

Texts are cut into pieces at punctuation and line breaks, and pieces into words. Phrases are
counted by length, shortest first: a phrase can only be frequent if the phrases without its
first and without its last word are, so each pass counts what two frequent phrases form. These
are sorted hashes in the session's shared folder, which workers map into memory.

What is frequent forms one stream of counts for each length. In prefix order (by the phrase
without its last word) a stream merges with that of the next shorter phrases, which gives the
counts of all its beginnings; in suffix order (without its first word), those of all its ends.
In the other direction the same merges tell a phrase how often its commonest extension occurs.
These are sort-merge joins of Spark: no side is held in a hash table, and both can spill.

A phrase's score is floor(1000 * a * n / (l * r)) at the cut between two of its words where this
is lowest: a counts the phrase, l and r its parts, n all words of the language. Phrases that
hardly occur outside a longer one are left out.

A-Z count as a-z. Null and empty texts have no words; texts without a language are `und`. Repeated
rows count as often as they occur. Only the text and language columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.mapped_arrays import SortedParts, save_sorted
from tripmart.llm.words import hashed_words, mixed, ragged, slices, span_hashes, text_bytes
from tripmart.session import shared_dir

#: Frequent phrases for each stored array.
PART_PHRASES = 16_000_000
_BREAKS = [*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_COUNTS = "prefix bigint, suffix bigint, n bigint"
_RESULT = "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"


def joined_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those without the last and without the first word."""
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + second)


def word_keys(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, piece, begin and end of each word in the texts; equal words of two languages differ."""
    inside, breaks = np.ones(256, bool), np.zeros(256, bool)
    breaks[_BREAKS] = True
    inside[[0x20, 0x09, *_BREAKS]] = False
    words = hashed_words(data, offsets, inside)
    owner = np.repeat(np.arange(len(langs)), np.diff(words.first))
    # Grows at each break and with each text, so equal values mean the same piece.
    piece = np.cumsum(breaks[data[offsets[0] : offsets[-1]]])[words.begin - offsets[0]] + owner
    return joined_keys(words.hashes, langs[owner]), piece, words.begin, words.end


def lang_keys(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    return span_hashes(data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]) if len(column) else np.zeros(0, np.uint64)


def tallied(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct key, and how often it occurs."""
    order = np.argsort(keys)
    heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order[heads], np.diff(np.append(heads, len(keys)))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, key, n) for the distinct words of each slice of a batch."""
    for batch in batches:
        langs, (data, offsets) = lang_keys(batch.column(1)), text_bytes(batch.column(0))
        for start, stop in slices(offsets):
            own = offsets[start : stop + 1]
            keys, _, begin, end = word_keys(data, own, langs[start:stop])
            at, n = tallied(keys)
            size = (end - begin)[at]
            letters = _LOWER[data[ragged(begin[at], size)]]
            words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int64)), pa.py_buffer(letters))
            lang = batch.column(1).take(pa.array(start + np.searchsorted(own, begin[at], side="right") - 1))
            yield pa.record_batch([lang, words.cast(pa.string()), pa.array(keys[at].view(np.int64)), pa.array(n)], names=["lang", "word", "key", "n"])


def count_phrases(length: int, folder: str, parts: int):
    """Counts the phrases of this length whose two shorter phrases are stored."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = SortedParts(folder, str(length - 1), parts)
        for batch in batches:
            langs, (data, offsets) = lang_keys(batch.column(1)), text_bytes(batch.column(0))
            for start, stop in slices(offsets):
                keys, piece, *_ = word_keys(data, offsets[start : stop + 1], langs[start:stop])
                for _ in range(length - 2):
                    keys = joined_keys(keys[:-1], keys[1:])
                there = np.zeros(len(keys), bool)
                for known, _ in stored.rows(keys):
                    there[known] = True
                first = np.flatnonzero(there[:-1] & there[1:] & (piece[length - 1 :] == piece[: max(len(piece) - length + 1, 0)]))
                at, n = tallied(joined_keys(keys[first], keys[first + 1]))
                columns = (keys[first[at]].view(np.int64), keys[first[at] + 1].view(np.int64), n)
                yield pa.record_batch([*map(pa.array, columns)], names=["prefix", "suffix", "n"])

    return counted


def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix, suffix = (batch.column(k).to_numpy(zero_copy_only=False).view(np.uint64) for k in (0, 1))
        yield pa.record_batch([*batch.columns, pa.array(joined_keys(prefix, suffix).view(np.int64))], names=["prefix", "suffix", "n", "key"])


def frequent_phrases(docs: DataFrame, longest: int, least: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, list[DataFrame]]:
    """(lang, n) with all words of each language, and for each length the phrases that occur `least` times.

    Phrases have columns lang, phrase, last (word), n, key, and the counts of their beginnings
    (`heads`, shortest first) and ends (`tails`, longest first). All are stored in the shared folder.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/phrases-{uuid4().hex}"
    texts = docs.select(F.col(f"`{text_col}`").alias("text"), F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = texts.mapInArrow(count_words, "lang string, word string, key bigint, n bigint")
    words = stored(words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
    none = F.array().cast("array<bigint>")
    of_length = [words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", "key", none.alias("heads"), none.alias("tails"))]
    for length in range(2, longest + 1):
        shorter = of_length[-1]
        parts = save_sorted(shorter.select("key"), folder, str(length - 1), PART_PHRASES)
        if not parts:
            break
        counts = texts.mapInArrow(count_phrases(length, folder, parts), _COUNTS).groupBy("prefix", "suffix").agg(F.sum("n").alias("n"))
        counts = stored(counts.where(F.col("n") >= least).mapInArrow(with_keys, f"{_COUNTS}, key bigint"), f"counts-{length}")
        of_length.append(stored(merged(counts, shorter), f"phrases-{length}"))
    return words.groupBy("lang").agg(F.sum("n").alias("n")), of_length


def merged(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Merges a stream of counts, in prefix and in suffix order, with that of the phrases one word shorter."""
    begin = shorter.select(F.col("key").alias("prefix"), "lang", F.col("phrase").alias("begin"), F.array_append("heads", F.col("n")).alias("heads"))
    end = shorter.select(F.col("key").alias("suffix"), "last", F.array_prepend("tails", F.col("n")).alias("tails"))
    both = counts.join(begin.hint("merge"), "prefix").join(end.hint("merge"), "suffix")
    return both.select("lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "n", "key", "heads", "tails", "prefix", "suffix")


def with_extensions(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Adds how often the commonest phrase occurs that has one word more, before or after; null if none is frequent."""
    after = longer.groupBy(F.col("prefix").alias("key")).agg(F.max("n").alias("after"))
    before = longer.groupBy(F.col("suffix").alias("key")).agg(F.max("n").alias("before"))
    both = phrases.join(after.hint("merge"), "key", "left").join(before.hint("merge"), "key", "left")
    return both.withColumn("extended", F.greatest("after", "before"))


def lowest_cut(a: Column, n: Column, heads: Column, tails: Column) -> Column:
    """(score, k, l, r) of the cut with the lowest score, after k words; exact beyond 64 bits."""
    exact = lambda x: x.cast("decimal(38,0)")

    def scored(l: Column, k: Column) -> Column:
        r = F.element_at(tails, k + 1)
        times = exact(F.lit(1000)) * exact(a) * exact(n)
        product = exact(l) * exact(r)
        score = ((times - times % product) / product).cast("bigint")
        return F.struct(score.alias("score"), (k + 1).alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(heads, scored))


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, covered: int = 100, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best `top` phrases of 2 to `longest` words in each language.

    A phrase needs `least` occurrences. It goes if `covered` percent of them lie in one longer phrase.
    """
    totals, of_length = frequent_phrases(docs, longest, least, text_col, lang_col)
    kept = []
    for k, phrases in enumerate(of_length[1:], 1):
        if k + 1 < len(of_length):
            # The commonest longer phrase around this one has just one word more, or is as common as one that has.
            phrases = with_extensions(phrases, of_length[k + 1]).where(f"extended is null or 100 * extended < {int(covered)} * n")
        kept.append(phrases.select("lang", "phrase", F.col("n").alias("a"), "heads", "tails"))
    if not kept:
        return docs.sparkSession.createDataFrame([], _RESULT)
    found = reduce(DataFrame.unionByName, kept).join(totals, "lang").withColumn("cut", lowest_cut(F.col("a"), F.col("n"), F.col("heads"), F.col("tails")))
    found = found.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
