"""Finding and removing benchmark passages with a generalised suffix automaton.

The automaton holds every run of words of the test items. Documents stream through
it word by word; it keeps the length of the longest item passage that ends at each
word. A word is hit when it lies in an occurrence of a window: `window` consecutive
words of an item, or a whole item that has fewer words.

Words are read in lower case (A-Z) and consist of ASCII letters, digits and all
characters beyond ASCII. Null and empty texts have no words and stay as they are;
items without words match nothing; repeated items all count. Only the id and text
columns are read, so other columns may have any name.

Items are handled in groups of at most `GROUP_WORDS` words, each with an automaton of its
own in the shared folder. A worker holds one at a time against the texts at hand and unites
what they find, so the groups don't show in the result; more groups take more time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.words import alphanumeric, each_words, hashed_words, text_bytes
from tripmart.session import shared_dir

#: Item words in one automaton; a worker needs roughly 1 KB for each.
GROUP_WORDS = 200_000
#: Bytes of documents that a worker gathers before it goes through several automata.
GATHERED_BYTES = 1 << 26


class SuffixAutomaton:
    """All passages of some items; `longest_matches` streams words through it."""

    def __init__(self, items: list[tuple[object, np.ndarray]], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.size = [0]
        self.shortest = min([window, *(len(words) for _, words in items if len(words))])
        coded = [(item, np.searchsorted(self.vocabulary, words).tolist()) for item, words in items if len(words)]
        whole: dict[int, set] = {}
        for item, words in coded:
            state = 0
            for word in words:
                state = self._extend(state, word)
            if len(words) < window:
                whole.setdefault(state, set()).add(item)
        self.items: list[set] = [set() for _ in self.next]
        for item, words in coded:
            state = 0
            for word in words:
                state = at = self.next[state][word]
                while at > 0 and self.size[at] >= window and item not in self.items[at]:
                    self.items[at].add(item)
                    at = self.link[at]
        # Short items that end wherever a state's passages end, by way of its suffixes.
        self.short: list[tuple[int, ...]] = [()] * len(self.next)
        self.whole = whole
        for state in sorted(range(1, len(self.next)), key=self.size.__getitem__):
            self.short[state] = self.short[self.link[state]] + ((state,) if state in whole else ())

    def _add(self, size: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """State of the passage at `last` followed by `word`, added if it is new."""
        following = self.next[last].get(word)
        if following is not None:
            return following if self.size[following] == self.size[last] + 1 else self._split(last, word, following)
        state = self._add(self.size[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            fits = self.size[target] == self.size[at] + 1
            self.link[state] = target if fits else self._split(at, word, target)
        return state

    def _split(self, at: int, word: int, target: int) -> int:
        """Separates the shorter passages of `target` into a state of their own."""
        clone = self._add(self.size[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def longest_matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length of the longest item passage that ends there) for each word."""
        state = length = 0
        following, link, size = self.next, self.link, self.size
        for i, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                length = size[state]
            if word in following[state]:
                state = following[state][word]
                length += 1
            yield i, state, length

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Which words of a text lie in occurring windows, and the items these belong to."""
        hit, items = np.zeros(len(hashes), bool), set()
        if not len(self.vocabulary) or not len(hashes):
            return hit, items
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate(([False], self.vocabulary[codes] == hashes, [False]))
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        # A word that no item has ends every match, so only runs of item words are streamed.
        for start, stop in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            for i, state, length in self.longest_matches(codes[start:stop].tolist()):
                if length >= self.window:
                    while self.size[self.link[state]] >= self.window:
                        state = self.link[state]
                    items |= self.items[state]
                    hit[start + i - self.window + 1 : start + i + 1] = True
                for short in self.short[state]:
                    if self.size[short] <= length:
                        items |= self.whole[short]
                        hit[start + i - self.size[short] + 1 : start + i + 1] = True
        return hit, items


def save_automaton(automaton: SuffixAutomaton, folder: str) -> str:
    """Stores the automaton under a new name in the folder; returns its place."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(pickle.dumps(automaton, pickle.HIGHEST_PROTOCOL))
    return f"{folder}/{name}"


def stored_automata(items: DataFrame, window: int, id_col: str, text_col: str, group_words: int) -> list[str]:
    """Places of automata that together hold all items, each with at most `group_words` words or one item.

    Tasks build and store them; only their places come back.
    """
    folder = f"{shared_dir(items.sparkSession)}/benchmark-{uuid4().hex}"
    texts = items.select(id_col, text_col).where(F.col(text_col).isNotNull())
    size = texts.agg(F.coalesce(F.sum(F.length(text_col).cast("bigint")), F.lit(0)) / 2 + F.count("*")).first()[0]

    def built(group: list[tuple[object, str]]) -> pa.RecordBatch:
        texts = pa.array([text for _, text in group], pa.string())
        words = [w.hashes[a:b] for _, _, w in each_words(texts, alphanumeric()) for a, b in zip(w.first, w.first[1:])]
        automaton = SuffixAutomaton([(item, found) for (item, _), found in zip(group, words)], window)
        return pa.record_batch([pa.array([save_automaton(automaton, folder)])], names=["place"])

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                more = len(text) // 2 + 1
                if group and size + more > group_words:
                    yield built(group)
                    group, size = [], 0
                group.append((item, text))
                size += more
        if group:
            yield built(group)

    # Tasks get a fifth less than fits on average, so that few of them need a second automaton.
    tasks = 1 + int(size / (0.8 * group_words))
    places = [row["place"] for row in texts.repartition(tasks).mapInArrow(stored, "place string").collect()]
    return places or [save_automaton(SuffixAutomaton([], window), folder)]


_held: dict[str, SuffixAutomaton] = {}


def held_automaton(place: str) -> SuffixAutomaton:
    """The stored automaton; a worker keeps the last one it used."""
    if place not in _held:
        _held.clear()
        store, path = fs.FileSystem.from_uri(place)
        with store.open_input_stream(path) as source:
            _held[place] = pickle.loads(source.read())
    return _held[place]


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """The batches in lists of at least `size` bytes."""
    some, held = [], 0
    for batch in batches:
        some.append(batch)
        held += batch.nbytes
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def all_hits(
    batches: Iterator[pa.RecordBatch], at: int, places: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict[int, tuple[np.ndarray, set]]]]:
    """Each batch, the number of words of its texts, and the hit words and items of those with any.

    The texts are in column `at`; the hits of all stored automata are united.
    """
    for some in gathered(batches, GATHERED_BYTES if len(places) > 1 else 0):
        sizes = [np.zeros(len(batch), np.int64) for batch in some]
        found: list[dict[int, tuple[np.ndarray, set]]] = [{} for _ in some]
        for place in places:
            for batch, n_words, hits in zip(some, sizes, found):
                for start, stop, words in each_words(batch.column(at), alphanumeric()):
                    n_words[start:stop] = np.diff(words.first)
                    for i, (a, b) in enumerate(zip(words.first, words.first[1:]), start):
                        hit, items = held_automaton(place).hits(words.hashes[a:b])
                        if items:
                            hits[i] = (hits[i][0] | hit, hits[i][1] | items) if i in hits else (hit, items)
        yield from zip(some, sizes, found)


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """For each row of documents: id, n_words, hit word ranges (first, past the last) and matching items."""
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = items.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_words bigint, ranges array<struct<first: bigint, past: bigint>>, items array<{item_type}>"
    items_type = _arrow_type(docs.sparkSession, items, item_col)
    places = stored_automata(items, window, item_col, item_text_col, group_words)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, n_words, hits in all_hits(batches, 1, places):
            ranges, matched = [[] for _ in n_words], [[] for _ in n_words]
            for i, (hit, own) in hits.items():
                edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
                ranges[i] = [{"first": x, "past": y} for x, y in edges.tolist()]
                matched[i] = sorted(own, key=str)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(n_words),
                    pa.array(ranges, pa.list_(pa.struct({"first": pa.int64(), "past": pa.int64()}))),
                    pa.array(matched, pa.list_(items_type)),
                ],
                names=[id_col, "n_words", "ranges", "items"],
            )

    return docs.select(id_col, text_col).mapInArrow(found, schema)


def _arrow_type(spark: SparkSession, frame: DataFrame, column: str) -> pa.DataType:
    return frame.select(column).limit(0).toArrow().schema.field(0).type


def words_in_ranges(ranges: F.Column) -> F.Column:
    """Number of words that lie in any of the ranges, which may overlap."""
    start = F.struct(F.lit(0).cast("bigint").alias("past"), F.lit(0).cast("bigint").alias("total"))

    def add(seen: F.Column, each: F.Column) -> F.Column:
        new = F.greatest(F.lit(0).cast("bigint"), each["past"] - F.greatest(each["first"], seen["past"]))
        return F.struct(F.greatest(seen["past"], each["past"]).alias("past"), (seen["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(ranges), start, add, lambda seen: seen["total"])


def benchmark_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, how many of them are hit, and a digest of the items found.

    items_sha256 is the digest of the item ids, sorted as strings and joined by commas.
    """
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    hit = words_in_ranges(F.col("ranges"))
    return benchmark_hits(docs, items, window).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def without_benchmarks(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """The documents without the passages they share with items, in their own columns.

    Hit passages are cut from the text, with the characters between their words. A
    document goes entirely when more than `max_coverage` of its words are hit.
    Documents without hits stay exactly as they are.
    """
    at = docs.columns.index(text_col)
    places = stored_automata(items, window, item_col, item_text_col, group_words)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, hits in all_hits(batches, at, places):
            if not hits:
                yield batch
                continue
            data, offsets = text_bytes(batch.column(at))
            keep, texts = np.ones(len(batch), bool), batch.column(at).to_pylist()
            for i, (hit, _) in hits.items():
                keep[i] = hit.mean() <= max_coverage
                words = hashed_words(data, offsets[i : i + 2], alphanumeric())
                edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
                cuts = [offsets[i], *(x for p, q in edges for x in (words.begin[p], words.end[q - 1])), offsets[i + 1]]
                texts[i] = b"".join(data[p:q].tobytes() for p, q in zip(cuts[::2], cuts[1::2])).decode()
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch if keep.all() else batch.filter(pa.array(keep))

    return docs.mapInArrow(cleaned, docs.schema)
