"""An interpolated modified Kneser-Ney language model of runs of up to `order` words.

Texts are read as words in lower case (A-Z) without white space, followed by one end
token. Spark counts all runs of `order` neighbouring tokens, and from these the shorter
ones. Each part of the runs of one length is stored as arrays sorted by 64-bit hash; runs
with the same context, which is all but the last token, share a part. Workers map the arrays
into memory to score texts, so nobody holds the whole model, and it grows with the corpus.

The probability of a token w after the context u is

    max(c(u w) - D(c(u w)), 0) / c(u) + g(u) * P(w after u without its first token),

where c counts texts' runs for the longest ones and those at the start of a text, and the
different tokens before a run for all others. c(u) is the sum of c(u w) over all w. What the
single tokens leave goes to all tokens and one unknown in equal parts. D has a value each for
the counts 1, 2 and more, and for each length.

Null counts as an empty text, which still has its end token. A model of no texts gives each
token the probability 1. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.mapped_arrays import map_array, save_array
from tripmart.llm.words import hashed_words, mixed, slices, spaced, text_bytes
from tripmart.session import shared_dir

#: Tokens of the corpus for each stored part of the runs of one length.
PART_TOKENS = 4_000_000
_END, _START = np.uint64(0x1D8E4E27C47D124F), np.uint64(0x632BE59BD9B4E019)
_ROWS = "part bigint, size bigint, vocabulary binary, codes binary, n binary, count binary, of_counts array<bigint>"


class Model(NamedTuple):
    """Where the model's arrays are, and its discounts and totals."""

    folder: str
    parts: int
    order: int
    discounts: dict[int, np.ndarray]
    token_discounts: np.ndarray
    pairs: int
    rest: float
    vocabulary: int
    tokens: int


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Discounts for the counts 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(n) for n in of_counts)
    if not n1 or not n2:
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.9]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of the texts, each followed by its end, and the first token of each text."""
    words = hashed_words(data, offsets, spaced())
    n = len(offsets) - 1
    first = words.first + np.arange(n + 1)
    found = np.full(first[-1], _END, np.uint64)
    inner = np.ones(len(found), bool)
    inner[first[1:] - 1] = False
    found[inner] = words.hashes
    return found, first


def before(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    previous = np.roll(found, 1)
    previous[first[:-1]] = _START
    return previous


def runs_before(token: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """The tokens, those before them, and so on: `order` arrays."""
    found = [token]
    while len(found) < order:
        found.append(before(found[-1], first))
    return found


def pair_keys(previous: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mixed(previous * np.uint64(0x9E3779B97F4A7C15) + token)


def summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, sorted, with the sums of the columns."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[heads], *(np.add.reduceat(c[order], heads) if len(heads) else c for c in columns)


class Runs(NamedTuple):
    """Distinct runs of tokens; `tokens` has the last token of each, then the one before, and so on."""

    tokens: list[np.ndarray]
    n: np.ndarray
    count: np.ndarray


def run_keys(run: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the contexts and of the whole runs; a single token stands for both."""
    context = run[-1]
    for token in run[-2:0:-1]:
        context = pair_keys(context, token)
    return context, pair_keys(context, run[0]) if len(run) > 1 else context


def distinct(runs: Runs) -> Runs:
    """Each run once, in the order of the hashes, with the sums of its counts."""
    keys = run_keys(runs.tokens)[1]
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sums = (np.add.reduceat(x[order], heads) for x in (runs.n, runs.count))
    return Runs([x[order[heads]] for x in runs.tokens], *sums)


def _small(array: np.ndarray) -> np.ndarray:
    """The same numbers in the fewest bytes that hold all of them."""
    return array.astype(np.min_scalar_type(array.max(initial=0)))


def _packed(parts: int, runs: Runs, of_counts: list[int]) -> list[pa.Array]:
    """A row for each part, with its tokens as codes of a vocabulary of its own."""
    part = run_keys(runs.tokens)[0] % np.uint64(parts)
    order = np.argsort(part.astype(np.uint16) if parts < 65536 else part, kind="stable")
    filled, starts = np.unique(part[order], return_index=True)
    rows = []
    for at in np.split(order, starts[1:]):
        vocabulary, codes = np.unique(np.concatenate([x[at] for x in runs.tokens]), return_inverse=True)
        rows.append([x.tobytes() for x in (vocabulary, _small(codes), _small(runs.n[at]), _small(runs.count[at]))])
    sizes = np.diff(np.append(starts, len(order)))
    of_counts = [of_counts] + [[0] * len(of_counts)] * (len(filled) - 1)
    blobs = [pa.array(x, pa.binary()) for x in zip(*rows)]
    return [pa.array(filled.astype(np.int64)), pa.array(sizes), *blobs, pa.array(of_counts, pa.list_(pa.int64()))]


def _unpacked(table: pa.Table, length: int) -> tuple[Runs, list[int]]:
    """The distinct runs of a part's rows, and the sums of their `of_counts`."""
    numbers = lambda blob, size: np.frombuffer(blob, f"u{len(blob) // size}")
    tokens, n, count = [], [], []
    for batch in table.to_batches():
        for size, vocabulary, codes, *counts in zip(*(batch.column(k).to_pylist() for k in range(1, 6))):
            tokens.append(np.frombuffer(vocabulary, np.uint64)[numbers(codes, size * length)].reshape(length, size))
            n.append(numbers(counts[0], size).astype(np.int64))
            count.append(numbers(counts[1], size).astype(np.int64))
    runs = Runs(list(np.concatenate(tokens, axis=1)), np.concatenate(n), np.concatenate(count))
    return distinct(runs), np.sum(table.column("of_counts").to_pylist(), axis=0, dtype=np.int64).tolist()


def _save_counts(folder: str, kind: str, part: int, keys: np.ndarray, counts: np.ndarray) -> None:
    """Stores sorted keys with their rows of counts; those that were seen once need no counts."""
    once = counts[:, 0] == 1
    save_array(folder, f"{kind}-once-{part}", keys[once])
    save_array(folder, f"{kind}-{part}", keys[~once])
    save_array(folder, f"{kind}-counts-{part}", _small(counts[~once]))


def fit(texts: DataFrame, text_col: str = "text", order: int = 3) -> Model:
    """Counts runs of up to `order` tokens, at least 2, and stores the model in the session's shared folder."""
    if order < 2:
        raise ValueError("order must be at least 2")
    folder = f"{shared_dir(texts.sparkSession)}/language-model-{uuid4().hex}"
    texts = texts.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // 6 // PART_TOKENS
    names = [column.split()[0] for column in _ROWS.split(", ")]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for start, stop in slices(offsets, 1 << 23):
                token, first = tokens(data, offsets[start : stop + 1])
                one = np.ones(len(token), np.int64)
                yield pa.record_batch(_packed(parts, distinct(Runs(runs_before(token, first, order), one, one)), []), names=names)

    def stored_runs(length: int):
        def stored(table: pa.Table) -> pa.Table:
            """Stores the part's runs and contexts, and gives the runs without their first tokens."""
            part, (runs, of_counts) = table.column("part")[0].as_py(), _unpacked(table, length)
            # A text has one start; what would need more of them is a shorter run.
            whole = runs.tokens[length - 2] != _START
            context, keys = (x[whole] for x in run_keys(runs.tokens))
            n = runs.n[whole]
            _save_counts(folder, f"runs-{length}", part, keys, n[:, None])
            context, *sums = summed(context, n, *((n == k).astype(np.int64) for k in (1, 2)), (n > 2).astype(np.int64))
            _save_counts(folder, f"contexts-{length}", part, context, np.column_stack(sums))
            of_counts += np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()
            shorter = distinct(Runs(runs.tokens[:-1], np.where(whole, 1, runs.n), runs.count))
            return pa.table(_packed(parts, shorter, of_counts), names=names)

        return stored

    def stored_tokens(table: pa.Table) -> pa.Table:
        part, (runs, of_counts) = table.column("part")[0].as_py(), _unpacked(table, 1)
        save_array(folder, f"tokens-{part}", runs.tokens[0])
        save_array(folder, f"tokens-counts-{part}", np.column_stack([runs.n, runs.count]))
        sizes = np.bincount(np.minimum(runs.n, 5), minlength=6)[1:].tolist()
        return pa.table({"sums": [[*sizes, int(runs.n.sum()), len(runs.n), int(runs.count.sum()), *of_counts]]})

    rows = texts.mapInArrow(counted, _ROWS)
    for length in range(order, 1, -1):
        rows = rows.groupBy("part").applyInArrow(stored_runs(length), _ROWS)
    sums = rows.groupBy("part").applyInArrow(stored_tokens, "sums array<bigint>")
    total = sums.select(*(F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(8 + 4 * (order - 1)))).first()
    n1, n2, n3, n4, n5, pairs, vocabulary, count = total[:8]
    own = discounts(np.array([n1, n2, n3, n4]))
    rest = (own[1] * n1 + own[2] * n2 + own[3] * (n3 + n4 + n5)) / pairs if pairs else 1.0
    of_runs = {length: discounts(np.array(total[8 + 4 * k : 12 + 4 * k])) for k, length in enumerate(range(order, 1, -1))}
    return Model(folder, parts, order, of_runs, own, pairs, rest, vocabulary, count)


class Reader:
    """Looks tokens, runs and contexts up in the mapped arrays."""

    def __init__(self, model: Model):
        self.model, self.arrays = model, {}

    def _array(self, name: str) -> np.ndarray:
        if name not in self.arrays:
            try:
                self.arrays[name] = map_array(self.model.folder, name)
            except FileNotFoundError:
                # No run of the corpus belongs to this part.
                self.arrays[name] = np.zeros(0, np.uint64)
        return self.arrays[name]

    def _rows(self, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys the array has, and where."""
        known = self._array(name)
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        return hit, at[hit]

    def counts(self, kind: str, context: np.ndarray, keys: np.ndarray, once: list[int] | None, width: int) -> np.ndarray:
        """Counts stored for the keys in their contexts' parts; `once` for those without, 0 for unknown ones."""
        found = np.zeros((len(keys), width), np.int64)
        if not self.model.tokens:
            return found
        part = context % np.uint64(self.model.parts)
        order = np.lexsort((keys, part))
        filled, starts = np.unique(part[order], return_index=True)
        for k, rows in zip(filled.tolist(), np.split(order, starts[1:])):
            hit, at = self._rows(f"{kind}-{k}", keys[rows])
            if len(at):
                found[rows[hit]] = self._array(f"{kind}-counts-{k}")[at]
            if once:
                found[rows[self._rows(f"{kind}-once-{k}", keys[rows])[0]]] = once
        return found

    def scores(self, token: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: known tokens, log10 of its add-one unigram probability, and of the model's."""
        model, runs = self.model, runs_before(token, first, self.model.order)
        kinds, code = np.unique(token, return_inverse=True)
        kinds_before, seen = self.counts("tokens", kinds, kinds, None, 2)[code].T
        p = np.maximum(kinds_before - model.token_discounts[np.minimum(kinds_before, 3)], 0) / max(model.pairs, 1)
        p += model.rest / (model.vocabulary + 1)
        for length in range(2, model.order + 1):
            (context, keys), discount = run_keys(runs[:length]), model.discounts[length]
            n = self.counts(f"runs-{length}", context, keys, [1], 1)[:, 0]
            sums = self.counts(f"contexts-{length}", context, context, [1, 1, 0, 0], 4)
            total = np.maximum(sums[:, 0], 1)
            rest = np.where(sums[:, 0] > 0, sums[:, 1:] @ discount[1:] / total, 1.0)
            p = np.maximum(n - discount[np.minimum(n, 3)], 0) / total + rest * p
        base = np.log10((seen + 1) / (model.tokens + model.vocabulary + 1))
        sums = lambda x: np.add.reduceat(x, first[:-1]) if len(x) else x
        return sums((seen > 0).astype(np.int64)), sums(base), sums(np.log10(p))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for each document; scores are log10 probabilities."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for start, stop in slices(offsets, 1 << 22):
                token, first = tokens(data, offsets[start : stop + 1])
                known, base, own = reader.scores(token, first)
                columns = [batch.column(0).slice(start, stop - start), *map(pa.array, (np.diff(first), known, base, own))]
                yield pa.record_batch(columns, names=["id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, text_col).mapInArrow(scored, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return rows.withColumnRenamed("id", id_col)


def held_out(id_col: str) -> Column:
    """True for about one in seven ids, by their hash."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(False))


def document_scores(docs: DataFrame, order: int = 3) -> DataFrame:
    """Scores all documents by a model of those that aren't held out."""
    model = fit(docs.where(~held_out("doc_id")), order=order)
    return score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
