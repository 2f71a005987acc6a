"""Token ids of a corpus, compressed by Re-Pair grammars that allow random access.

Documents are laid out in the order of their ids, each followed by an end id, and cut into
blocks. In each block, frequent pairs of neighbouring ids are replaced by new symbols, over
and over; a block stores these rules with the number of ids that each stands for, and what
is left of the sequence. A part of a block is decoded without the rest.

A tokenizer that ignores white space encodes each word alike everywhere. So each different
word of the corpus is encoded once, in Spark, and the words' ids are stored as sorted arrays
that workers map into memory.

A file row has: partition and start (ids before the block in its partition), doc_ids,
doc_sizes, left, right and sizes of the rules, rounds (rules before each round), symbols. All numbers but
the first two and doc_ids are packed little-endian 32-bit integers.

Null counts as an empty text, which has its end id. Rows that repeat an id stand in the order
of their texts; rows without an id come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.mapped_arrays import map_array, save_array
from tripmart.llm.words import EXACT, hashed_words, ragged, slices, spaced, span_hashes, text_bytes
from tripmart.session import shared_dir

#: Symbols from here on stand for pairs.
FIRST_RULE = 1 << 20
#: New symbols in each round of replacement at most, and how often a pair must occur for one.
ROUND_RULES, LEAST = 1 << 15, 8
#: Distinct words of one stored part, roughly.
PART_BYTES = 64_000_000


def places(chosen: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Where each pair stands among the chosen ones, which are sorted; -1 if it doesn't."""
    bucket = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    table, own = np.full(1 << 20, -1, np.int32), np.arange(len(chosen), dtype=np.int32)
    table[bucket(chosen)] = own
    found = table[bucket(pairs)]
    wrong = np.flatnonzero((found >= 0) & (chosen[found] != pairs))
    found[wrong] = -1
    # Chosen pairs whose bucket went to another one.
    rest = own[table[bucket(chosen)] != own]
    if len(rest):
        at = np.minimum(np.searchsorted(chosen[rest], pairs[wrong]), len(rest) - 1)
        found[wrong] = np.where(chosen[rest][at] == pairs[wrong], rest[at], -1)
    return found


def replaced_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The left and right symbols of the rules, the remaining symbols, and the rules before each round.

    Rounds go on until no pair occurs `LEAST` times.
    """
    symbols, left, right, starts, fresh = ids.astype(np.uint32), [], [], [0], 0
    while True:
        # Once all frequent pairs are replaced, only pairs with a new symbol can be frequent.
        at = np.flatnonzero((symbols[:-1] >= fresh) | (symbols[1:] >= fresh))
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        ordered = np.sort(pairs)
        heads = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        counts = np.diff(np.append(heads, len(ordered)))
        heads, counts = heads[counts >= LEAST], counts[counts >= LEAST]
        if not len(heads):
            break
        fresh = FIRST_RULE + starts[-1]
        if len(heads) > ROUND_RULES:
            heads, fresh = np.sort(heads[np.argsort(-counts, kind="stable")[:ROUND_RULES]]), 0
        chosen = ordered[heads]
        rule = places(chosen, pairs)
        at, rule = at[rule >= 0], rule[rule >= 0]
        # Of pairs that overlap, every other one is replaced, from the left.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        first = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
        at, rule = at[first], rule[first]
        symbols[at] = FIRST_RULE + starts[-1] + rule
        symbols = np.delete(symbols, at + 1)
        left.append((chosen >> np.uint64(32)).astype(np.uint32))
        right.append(chosen.astype(np.uint32))
        starts.append(starts[-1] + len(chosen))
    none = [np.zeros(0, np.uint32)]
    return np.concatenate(left or none), np.concatenate(right or none), symbols, starts


def rule_sizes(left: np.ndarray, right: np.ndarray, starts: list[int]) -> np.ndarray:
    """Ids that each rule stands for."""
    sizes = np.zeros(len(left), np.uint32)
    size = lambda s: np.where(s >= FIRST_RULE, sizes[np.maximum(s, FIRST_RULE) - FIRST_RULE], 1)
    for a, b in zip(starts, starts[1:]):
        sizes[a:b] = size(left[a:b]) + size(right[a:b])
    return sizes


def expanded(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, starts: list[int]) -> np.ndarray:
    """The ids that the symbols stand for."""
    for start in reversed(starts[:-1]):
        pair = symbols >= FIRST_RULE + start
        at = np.arange(len(symbols))[pair] + np.arange(pair.sum())
        rule = symbols[pair] - FIRST_RULE
        symbols = np.repeat(symbols, 1 + pair)
        symbols[at], symbols[at + 1] = left[rule], right[rule]
    return symbols


def block_ids(block: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids `start` to `stop` of a file row; only the symbols that cover them are expanded."""
    left, right, sizes, starts, symbols = (np.frombuffer(block[c], "<u4") for c in ("left", "right", "sizes", "rounds", "symbols"))
    if start == 0 and stop is None:
        return expanded(symbols, left, right, starts.tolist())
    own = np.ones(len(symbols), np.int64)
    own[symbols >= FIRST_RULE] = sizes[symbols[symbols >= FIRST_RULE] - FIRST_RULE]
    ends = np.cumsum(own)
    stop = int(ends[-1]) if stop is None else stop
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    skipped = int(ends[a - 1]) if a else 0
    return expanded(symbols[a:b], left, right, starts.tolist())[start - skipped : stop - skipped]


@lru_cache(maxsize=1)
def loaded(tokenizer: str):
    """The tokenizer, once for all tasks of a worker, since its memory isn't given back."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer)


def store_word_ids(texts: DataFrame, tokenizer: str) -> tuple[str, int]:
    """Encodes each distinct word of the texts; returns the arrays' folder and number of parts."""
    folder = f"{shared_dir(texts.sparkSession)}/word-ids-{uuid4().hex}"
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for start, stop in slices(offsets, 1 << 23):
                hashes, begin, end = word_spans(data, offsets[start : stop + 1])
                hashes, first = np.unique(hashes, return_index=True)
                part = hashes % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                filled, starts = np.unique(part[order], return_index=True)
                rows = np.split(order, starts[1:])[: len(filled)]
                size = (end - begin)[first]
                words = [data[ragged(begin[first[r]], size[r])].tobytes() for r in rows]
                sizes = [size[r].astype(np.uint32).tobytes() for r in rows]
                yield pa.record_batch([pa.array(filled.astype(np.int64)), pa.array(sizes, pa.binary()), pa.array(words, pa.binary())], names=["part", "sizes", "words"])

    def stored(table: pa.Table) -> pa.Table:
        sizes, data = np.frombuffer(b"".join(table.column("sizes").to_pylist()), np.uint32), b"".join(table.column("words").to_pylist())
        at = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        hashes, first = np.unique(each_hash(np.frombuffer(data, np.uint8), at), return_index=True)
        model, ids, counts = loaded(shared.value), [], []
        for some in np.split(first, range(20_000, len(first), 20_000)):
            words = [data[a:b].decode() for a, b in zip(at[some].tolist(), at[some + 1].tolist())]
            found = [x.ids for x in model.encode_batch_fast(words, add_special_tokens=False)]
            counts += map(len, found)
            ids.append(np.fromiter((i for own in found for i in own), np.uint32))
        part = table.column("part")[0].as_py()
        save_array(folder, f"words-{part}", hashes)
        save_array(folder, f"ends-{part}", np.cumsum([0, *counts]))
        save_array(folder, f"ids-{part}", np.concatenate(ids))
        return pa.table({"words": [len(hashes)]})

    rows = texts.mapInArrow(distinct, "part bigint, sizes binary, words binary")
    rows.groupBy("part").applyInArrow(stored, "words bigint").agg(F.sum("words")).collect()
    return folder, parts


def each_hash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of words that follow each other without white space."""
    cut = ((offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]]) for a, b in slices(offsets))
    return np.concatenate([span_hashes(words, ends[:-1], ends[1:]) for ends, words in cut])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' words as they are written, and where these begin and end."""
    found = [hashed_words(data, offsets[start : stop + 1], spaced(), EXACT) for start, stop in slices(offsets)]
    return tuple(np.concatenate(x) for x in zip(*((words.hashes, words.begin, words.end) for words in found)))


def encoded(data: np.ndarray, offsets: np.ndarray, folder: str, parts: int, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts, each followed by the end id, and how many each has."""
    hashes, begin, _ = word_spans(data, offsets)
    kinds, code = np.unique(hashes, return_inverse=True)
    part = kinds % np.uint64(parts)
    starts, counts, ids, total = np.zeros(len(kinds) + 1, np.int64), np.ones(len(kinds) + 1, np.int64), [], 0
    for k in np.unique(part).tolist():
        own = np.flatnonzero(part == k)
        ends = map_array(folder, f"ends-{k}")
        at = np.searchsorted(map_array(folder, f"words-{k}"), kinds[own])
        counts[own] = ends[at + 1] - ends[at]
        ids.append(map_array(folder, f"ids-{k}")[ragged(ends[at], counts[own])])
        starts[own] = total + np.cumsum(counts[own]) - counts[own]
        total += len(ids[-1])
    starts[-1] = total
    words = np.searchsorted(begin, offsets)
    with_ends = np.insert(code, words[1:], len(kinds))
    sums = np.concatenate(([0], np.cumsum(counts[with_ends])))
    flat = np.concatenate([*ids, np.array([end_id], np.uint32)])[ragged(starts[with_ends], counts[with_ends])]
    return flat, np.diff(sums[words + np.arange(len(offsets))])


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes the documents with a tokenizer (its JSON text) that ignores white space, and stores their ids."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), text)
    folder, parts = store_word_ids(docs.select("text"), tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for start, stop in slices(offsets, 1 << 22):
                ids, counts = encoded(data, offsets[start : stop + 1], folder, parts, end_id)
                left, right, symbols, rounds = replaced_pairs(ids)
                numbers = (counts, left, right, rule_sizes(left, right, rounds), np.array(rounds), symbols)
                doc_ids = pa.ListArray.from_arrays(pa.array([0, stop - start], pa.int32()), batch.column(0).slice(start, stop - start))
                packed = [pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in numbers]
                yield pa.record_batch([pa.array([partition]), pa.array([total]), doc_ids, *packed], names=names)
                total += len(ids)

    names = ["partition", "start", "doc_ids", "doc_sizes", "left", "right", "sizes", "rounds", "symbols"]
    schema = f"partition bigint, start bigint, doc_ids array<{docs.schema['id'].dataType.simpleString()}>, "
    ordered = docs.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(blocks, schema + ", ".join(f"{c} binary" for c in names[3:])).write.parquet(path, compression="zstd")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) for each stored document, from its decoded ids."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("partition", "start", "doc_sizes").mapInArrow(_block_ends, "partition bigint, size bigint")
    before, total = {}, 0
    for partition, size in sorted(map(tuple, sizes.groupBy("partition").agg(F.max("size")).collect())):
        before[partition], total = total, total + size

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch.drop_columns(["doc_ids"]).to_pylist()):
                ids, counts = block_ids(block).astype("<u4"), np.frombuffer(block["doc_sizes"], "<u4").astype(np.int64)
                ends = np.cumsum(counts)
                sums = [crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                start = before[block["partition"]] + block["start"] + ends - counts
                yield pa.record_batch([batch.column("doc_ids").slice(k, 1).flatten(), *map(pa.array, (start, counts, sums))], names=["id", "start", "n_tokens", "ids_crc32"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(documents, f"id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [int(np.frombuffer(x, "<u4").sum()) for x in batch.column(2).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(np.array(sizes, np.int64) + batch.column(1).to_numpy())], names=["partition", "size"])
