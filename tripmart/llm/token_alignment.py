"""Aligns the tokens that two tokenizers make of the same texts.

Each text, after a space, is cut into tokens by both. Where tokens of both end at the same
byte, a group ends: the shortest stretches that both spell with whole tokens. Tokens of a
group are found by pointer jumping. Every token points to the farthest-right token that
overlaps it, the last one of a group to itself; doubling all pointers at once, until none
changes, leads each token to the last one of its group.

Both tokenizers treat a word with the space before it alike everywhere, so each different word
of a slice of texts is encoded and aligned once. The words' tokens are stored, and two
passes read them: one counts in how many documents each pair of ids overlaps, one looks these
counts up in arrays that workers map into memory.

Null and empty texts have no tokens. Nor have texts that a tokenizer doesn't reproduce byte by
byte. Rows that repeat an id are documents of their own. Only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.mapped_arrays import SortedParts, save_sorted
from tripmart.llm.piece_viterbi import load_pieces
from tripmart.llm.words import limit_batches, ragged, slices, span_hashes, text_bytes
from tripmart.session import shared_dir

#: Id pairs of one stored array, roughly.
PART_PAIRS = 16_000_000
#: Bytes of text whose words are encoded together.
SLICE_BYTES = 1 << 20
#: Words that a tokenizer gets in one text, and texts that it gets at once.
JOINED_WORDS, TEXTS = 500, 16
_BLOBS = ["words", "n_words", "a", "n_a", "b", "n_b"]

# First bytes of characters that are no white space for any tokenizer.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:] = True


class Vocabulary(NamedTuple):
    """The bytes of every token id: id i has `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    def spelled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the size of each."""
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        return self.data[ragged(self.offsets[ids], sizes)], sizes


class Words(NamedTuple):
    """Words of consecutive texts, by number, and the tokens `a` and `b` of each different word."""

    words: np.ndarray
    n_words: np.ndarray
    a: np.ndarray
    n_a: np.ndarray
    b: np.ndarray
    n_b: np.ndarray


class Alignment(NamedTuple):
    """The group of each token, and all overlapping pairs of tokens by their positions."""

    group_a: np.ndarray
    group_b: np.ndarray
    left: np.ndarray
    right: np.ndarray


def byte_level_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Tokens of a byte-level vocabulary, whose letters stand for one byte each."""
    from tokenizers import Tokenizer

    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    model = Tokenizer.from_str(tokenizer_json)
    special = {i for i, t in model.get_added_tokens_decoder().items() if t.special}
    texts = [b""] * model.get_vocab_size()
    for token, i in model.get_vocab().items():
        texts[i] = token.encode() if i in special else bytes(letters[c] for c in token)
    return Vocabulary(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


@lru_cache(maxsize=1)
def tokenizers(tokenizer_json: str, model: bytes) -> tuple:
    """Both tokenizers, once for all tasks of a worker, since their memory isn't given back."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(tokenizer_json)
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_proto=model)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and which are clean: a space, then no white space at either end.

    A word begins at a text's start and at each single space with solid characters around it.
    """
    n = len(data)
    solid, continued = _SOLID[data], (data & 0xC0) == 0x80
    lead = np.maximum.accumulate(np.where(continued, 0, np.arange(n)))
    starts = np.zeros(n, bool)
    starts[1:-1] = (data[1:-1] == 0x20) & solid[lead[:-2]] & solid[2:]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    begin = np.flatnonzero(starts)
    end = np.append(begin[1:], n)[: len(begin)]
    return begin, end, solid[np.minimum(begin + 1, end - 1)] & solid[lead[end - 1]]


def encoded(
    encode: Callable[[list[str]], Iterable[list[int]]], vocabulary: Vocabulary, data: np.ndarray, sizes: np.ndarray, clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words that fill `data`, and how many each has: 0 if they don't spell it.

    The first `clean` words are encoded many at once, the others alone.
    """
    cuts = np.array([*range(0, clean, JOINED_WORDS), *range(clean, len(sizes) + 1)])
    ends = np.concatenate(([0], np.cumsum(sizes)))
    parts = [data[i:j] for i, j in zip(ends[cuts], ends[cuts[1:]])]
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for part, i, j, found in zip(parts, cuts, cuts[1:], encode([p.tobytes().decode(errors="replace") for p in parts])):
        found = np.array(found, np.int32)
        spelled, lengths = vocabulary.spelled(found)
        if np.array_equal(spelled, part):
            counts.append(np.diff(np.searchsorted(np.cumsum(lengths), np.cumsum(sizes[i:j]), side="right"), prepend=0))
        elif j - i == 1:
            found, _ = found[:0], counts.append(np.zeros(1, np.int64))
        else:
            found, own = encoded(encode, vocabulary, part, sizes[i:j], 0)
            counts.append(own)
        ids.append(found)
    return np.concatenate(ids), np.concatenate(counts)


def aligned(a: np.ndarray, b: np.ndarray) -> Alignment:
    """Aligns two rows of tokens, given by their sizes, that fill the same bytes."""
    end_a, end_b = np.cumsum(a), np.cumsum(b)
    # The token of the other kind that has a token's last byte reaches farthest right of those that overlap it.
    last_b, last_a = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
    own = len(a) + np.arange(len(b))
    to = np.concatenate((len(a) + last_b, np.where(end_a[last_a] == end_b, own, last_a)))
    while not np.array_equal(further := to[to], to):
        to = further
    group = np.unique(to, return_inverse=True)[1]
    first_b = np.searchsorted(end_b, end_a - a, side="right")
    overlaps = last_b - first_b + 1
    return Alignment(group[: len(a)], group[len(a) :], np.repeat(np.arange(len(a)), overlaps), ragged(first_b, overlaps))


def _small(array: np.ndarray) -> bytes:
    """The same numbers in the fewest bytes that hold all of them."""
    return array.astype(np.min_scalar_type(array.max(initial=0))).tobytes()


def stored_words(docs: DataFrame, tokenizer_json: str, model_file: str, id_col: str, text_col: str) -> DataFrame:
    """Encodes all texts; each row holds the ids and the packed `Words` of a slice, and is stored in the shared folder."""
    spark = docs.sparkSession
    limit_batches(spark)
    with open(model_file, "rb") as file:
        model = file.read()
    pieces = load_pieces(model_file)
    shared = spark.sparkContext.broadcast((tokenizer_json, byte_level_vocabulary(tokenizer_json), model, Vocabulary(pieces.data, pieces.offsets)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        json, of_a, proto, of_b = shared.value
        first, second = tokenizers(json, proto)
        some = lambda texts: (texts[k : k + TEXTS] for k in range(0, len(texts), TEXTS))
        encode_a = lambda texts: (x.ids for part in some(texts) for x in first.encode_batch_fast(part, add_special_tokens=False))
        # The second tokenizer puts a space before each text itself.
        encode_b = lambda texts: (x for part in some(texts) for x in second.encode([t[1:] for t in part], num_threads=1))
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            space = pa.array(["", " "], pa.large_string()).take(pc.greater(pc.binary_length(texts), 0).cast(pa.int8()))
            data, offsets = text_bytes(pc.binary_join_element_wise(space, texts, pa.scalar("", pa.large_string())))
            for start, stop in slices(offsets, SLICE_BYTES):
                own = offsets[start : stop + 1] - offsets[start]
                part = data[offsets[start] : offsets[stop]]
                begin, end, clean = words_of(part, own)
                keys = span_hashes(part, begin, end)
                _, at, kinds = np.unique(keys, return_index=True, return_inverse=True)
                order = np.argsort(~clean[at], kind="stable")
                at, sizes, kinds = at[order], (end - begin)[at[order]], np.argsort(order)[kinds]
                spelled, n_clean = part[ragged(begin[at], sizes)], int(clean[at].sum())
                (a, n_a), (b, n_b) = (encoded(*x, spelled, sizes, n_clean) for x in ((encode_a, of_a), (encode_b, of_b)))
                both = (n_a > 0) & (n_b > 0)
                a, b, n_a, n_b = a[np.repeat(both, n_a)], b[np.repeat(both, n_b)], n_a * both, n_b * both
                first_word = np.searchsorted(begin, own)
                failed = np.diff(np.concatenate(([0], np.cumsum(~both[kinds])))[first_word]) > 0
                kept = ~np.repeat(failed, np.diff(first_word))
                blobs = (kinds[kept], np.where(failed, 0, np.diff(first_word)), a, n_a, b, n_b)
                ids = pa.ListArray.from_arrays([0, stop - start], batch.column(0).slice(start, stop - start))
                yield pa.record_batch([ids, *(pa.array([_small(x)], pa.binary()) for x in blobs), pa.array([[len(x) for x in blobs]])], names=["ids", *_BLOBS, "lengths"])

    path, kind = f"{shared_dir(spark)}/aligned-words-{uuid4().hex}", docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{c} binary" for c in _BLOBS)
    docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(packed, f"ids array<{kind}>, {columns}, lengths array<bigint>").write.parquet(path)
    return spark.read.parquet(path)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """The ids and words of each stored slice."""
    for batch in batches:
        for k in range(len(batch)):
            lengths = batch.column("lengths")[k].as_py()
            blobs = [batch.column(c)[k].as_buffer() for c in _BLOBS]
            numbers = (np.frombuffer(x, f"u{x.size // n}").astype(np.int64) if n else np.zeros(0, np.int64) for x, n in zip(blobs, lengths))
            yield batch.column("ids").slice(k, 1).flatten(), Words(*numbers)


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


def starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def linked_pairs(stored: DataFrame, size_a: np.ndarray, size_b: np.ndarray) -> DataFrame:
    """(a, b, docs): in how many documents a token of the one id overlaps one of the other."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in unpacked(batches):
            links = aligned(size_a[x.a], size_b[x.b])
            pairs, code = np.unique(pair_keys(x.a[links.left], x.b[links.right]), return_inverse=True)
            # Each different word of a document once, then each different pair of these.
            n_links = np.bincount(np.repeat(np.arange(len(x.n_a)), x.n_a)[links.left], minlength=len(x.n_a))
            owner = np.repeat(np.arange(len(x.n_words)), x.n_words)
            doc, word = np.divmod(np.unique(owner * max(len(x.n_a), 1) + x.words), max(len(x.n_a), 1))
            found = np.repeat(doc, n_links[word]) * max(len(pairs), 1) + code[ragged(starts(n_links)[word], n_links[word])]
            docs = np.bincount(np.unique(found) % max(len(pairs), 1), minlength=len(pairs))
            # Words of texts that weren't spelled right are in no document.
            pairs, docs = pairs[docs > 0], docs[docs > 0]
            columns = [(pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), docs]
            yield pa.record_batch([*map(pa.array, columns)], names=["a", "b", "docs"])

    return stored.mapInArrow(counted, "a bigint, b bigint, docs bigint").groupBy("a", "b").agg(F.sum("docs").alias("docs"))


def alignment(
    docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text", hashed: bool = False
) -> DataFrame:
    """Aligns a byte-level tokenizer's tokens (a) of each text with those of a SentencePiece model (b).

    Gives the id, n_a and n_b (tokens), n_groups, n_links (overlapping pairs of tokens), n_best (links
    to the b id, or one of these, that most documents link with the a id), count_sum (over
    the links, the documents that have such a link) and groups: the ids of each group, as in
    `a1,a2|b1;a3|b2,b3`. With `hashed`, groups_sha256 has the digest of that text instead.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    size_a = np.diff(byte_level_vocabulary(tokenizer_json).offsets)
    size_b = np.diff(load_pieces(model_file).offsets)
    stored = stored_words(docs, tokenizer_json, model_file, id_col, text_col)
    folder = f"{shared_dir(spark)}/linked-ids-{uuid4().hex}"
    linked_pairs(stored, size_a, size_b).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    most = pairs.groupBy("a").agg(F.max("docs").alias("most"))
    key = F.shiftleft("a", 32).bitwiseOR(F.col("b"))
    rows = pairs.join(most, "a").select(key.alias("key"), "docs", (F.col("docs") == F.col("most")).cast("int").alias("best"))
    parts = save_sorted(rows, folder, "pairs", PART_PAIRS)
    last = "groups_sha256" if hashed else "groups"
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", last]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SortedParts(folder, "pairs", parts, ("docs", "best"))
        for ids, x in unpacked(batches):
            links = aligned(size_a[x.a], size_b[x.b])
            pairs, code = np.unique(pair_keys(x.a[links.left], x.b[links.right]), return_inverse=True)
            counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
            for at, values in known.rows(pairs):
                counts[at], best[at] = values
            word = np.repeat(np.arange(len(x.n_a)), x.n_a)
            ends = np.diff(links.group_a, append=-1) != 0
            of_word = lambda at, values: np.bincount(word[at], values, minlength=len(x.n_a)).astype(np.int64)
            n_groups = of_word(ends, None)
            totals = [x.n_a, x.n_b, n_groups, of_word(links.left, None), of_word(links.left, best[code]), of_word(links.left, counts[code])]
            texts = joined(words_as_text(x, links, n_groups), x.words, x.n_words, ";")
            if hashed:
                texts = pa.array([hashlib.sha256(t.as_buffer()).hexdigest() if n else "" for t, n in zip(texts, x.n_words)], pa.string())
            sums = (pa.array(np.diff(starts(t[x.words])[starts(x.n_words)])) for t in totals)
            yield pa.record_batch([ids, *sums, texts.cast(pa.string())], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    found = stored.mapInArrow(described, f"id {kind}, {', '.join(f'{c} bigint' for c in names[1:-1])}, {last} string")
    return found.withColumnRenamed("id", id_col)


def joined(texts: pa.Array, at: np.ndarray, counts: np.ndarray, separator: str) -> pa.Array:
    """The texts at these places, joined in runs of `counts`."""
    lists = pa.LargeListArray.from_arrays(pa.array(starts(counts)), texts.take(pa.array(at)))
    return pc.binary_join(lists, pa.scalar(separator, pa.large_string()))


def words_as_text(x: Words, links: Alignment, n_groups: np.ndarray) -> pa.Array:
    """The groups of each different word as text."""
    sides = []
    for ids, group in ((x.a, links.group_a), (x.b, links.group_b)):
        texts = pa.array(ids).cast(pa.large_string())
        sides.append(joined(texts, np.arange(len(ids)), np.bincount(group, minlength=n_groups.sum()), ","))
    groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    return joined(groups, np.arange(len(groups)), n_groups, ";")
