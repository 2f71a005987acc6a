"""SentencePiece vocabularies: encoding by a batched Viterbi search, and decoding.

A text is split into words that begin with their white space. Each different word of a
batch is segmented once, and words of equal length advance together: the hashes of all
their substrings probe the sorted piece keys, and at each byte vectorised maxima keep
the best score and the length of the piece that reaches it. The result is the
segmentation with the highest sum of piece scores; of equal ones, the one that ends with
the longer piece. Characters without a piece become byte pieces.

In a vocabulary learned by merging pairs, scores only rank the merges. There the search
takes a piece only where the merge order keeps it apart from the piece before it. One
segmentation is left then: the one that merging gives, and the model's own encoder. Only
a blank sign (U+2581) in a text differs: it becomes byte pieces here, so that it isn't lost.

Long words without white space are cut into overlapping windows, which advance together
like other words. Windows that have a piece in common, at the same place, are joined there.

The model must not normalise texts and must put a blank before each, as byte-fallback
models do. Decoding then gives back every text exactly. Empty texts have no ids; null
stays null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import EXACT, limit_batches, mixed, powers_to, ragged, slices, span_hashes, text_bytes

_BLANK = "▁"
#: Cost of a byte piece, beyond that of any usual piece.
_BYTE_SCORE = -1e7
_FILTER_BITS = 20
#: Bytes from one window of a long word to the next, and bytes that two windows share.
_WINDOW, _SHARED = 256, 128


class Merges(NamedTuple):
    """How a vocabulary's pieces come from merging pairs.

    `rank`, `left` and `right` hold each id's last merge; the rank is -1 for what isn't merged.
    `pairs` are the sorted keys of pairs of ids that can merge, and `pair_ranks` their ranks.
    """

    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray


class Pieces(NamedTuple):
    """Sorted keys of all pieces with their ids and scores, and the bytes that each id stands for."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    maybe: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    merges: Merges | None


def last_merge(text: str, ranks: dict[str, float]) -> list[str]:
    """The two parts that merging pairs joins last to make the text; others if it can't be made."""
    parts = list(text)
    while len(parts) > 2:
        found = [ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        k = found.index(min(found))
        if found[k] == np.inf:
            break
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts


def load_merges(texts: dict[str, int], scores: dict[str, float], size: int) -> Merges:
    """Merges of a vocabulary whose pieces have these ids and scores; `size` counts all ids."""
    ranks = {text: -score for text, score in scores.items() if len(text) > 1}
    rank, left, right = np.full(size, -1, np.int64), np.arange(size), np.arange(size)
    pairs = {}
    for text, order in ranks.items():
        i, parts = texts[text], last_merge(text, ranks)
        if len(parts) == 2 and parts[0] in texts and parts[1] in texts:
            rank[i], left[i], right[i] = order, texts[parts[0]], texts[parts[1]]
        for k in range(1, len(text)):
            if text[:k] in texts and text[k:] in texts:
                pairs[texts[text[:k]] << 32 | texts[text[k:]]] = order
    keys = np.array(sorted(pairs), np.int64)
    return Merges(rank, left, right, keys, np.array([pairs[k] for k in keys.tolist()], np.int64))


def stay_apart(before: np.ndarray, after: np.ndarray, merges: Merges) -> np.ndarray:
    """Whether merging leaves each piece `before` and the piece `after` it as they are.

    Merges are undone from the last one back. If what then meets could have merged before
    the merge that was undone, the two pieces wouldn't have come about. Of equal merges, the
    one further left comes first.
    """
    apart, at = np.ones(len(before), bool), np.arange(len(before))
    limit = np.full(len(before), np.iinfo(np.int64).max)
    while len(at):
        key = before.astype(np.int64) << 32 | after
        found = np.minimum(np.searchsorted(merges.pairs, key), len(merges.pairs) - 1)
        crossed = (merges.pairs[found] == key) & (merges.pair_ranks[found] < limit)
        apart[at[crossed]] = False
        first, second = merges.rank[before], merges.rank[after]
        undo_first = first > second
        limit = np.where(undo_first, first, second + 1)
        before, after = np.where(undo_first, merges.right[before], before), np.where(undo_first, after, merges.left[after])
        going = ~crossed & (np.maximum(first, second) >= 0)
        at, before, after, limit = at[going], before[going], after[going], limit[going]
    return apart


def load_pieces(model_file: str) -> Pieces:
    """Reads a SentencePiece model; its blank sign counts as a space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, usual, byte_ids = [], [], np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(_BLANK, " ").encode())
            usual.append(i)
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    ids = np.array(usual, np.int32)
    keys = span_hashes(data, offsets[ids], offsets[ids + 1])
    order = np.argsort(keys)
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[keys >> np.uint64(64 - _FILTER_BITS)] = True
    scores = np.array([model.get_score(i) for i in usual])
    merges = None
    if np.array_equal(scores, np.round(scores)):  # Ranks of merges; log probabilities aren't whole numbers.
        names = [texts[i].decode() for i in usual]
        merges = load_merges(dict(zip(names, usual)), dict(zip(names, scores.tolist())), len(texts))
        scores = np.zeros(len(scores))
    lengths = np.unique(np.diff(offsets)[ids])[::-1]
    return Pieces(keys[order], ids[order], scores[order], maybe, lengths, byte_ids, data, offsets, merges)


def best_segmentation(words: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of equally long words (one row of bytes each): flattened, and how many each word has."""
    n, size = words.shape
    powers, inverses = powers_to(size + 1)
    sums = np.zeros((n, size + 1), np.uint64)
    np.cumsum(EXACT[words] * powers[:size], axis=1, out=sums[:, 1:])
    lengths = [int(x) for x in pieces.lengths if x <= size]
    # Score and id of the piece of each length that ends at each byte.
    scores = np.full((len(lengths) + 1, n, size + 1), -np.inf)
    ids = np.zeros((len(lengths) + 1, n, size + 1), np.int32)
    for k, length in enumerate(lengths):
        keys = mixed((sums[:, length:] - sums[:, :-length]) * inverses[: size + 1 - length])
        row, column = np.nonzero(pieces.maybe[keys >> np.uint64(64 - _FILTER_BITS)])
        found = keys[row, column]
        at = np.minimum(np.searchsorted(pieces.keys, found), len(pieces.keys) - 1)
        hit = pieces.keys[at] == found
        row, column, at = row[hit], column[hit] + length, at[hit]
        scores[k, row, column], ids[k, row, column] = pieces.scores[at], pieces.ids[at]
    scores[-1, :, 1:], ids[-1, :, 1:] = _BYTE_SCORE, pieces.byte_ids[words]
    steps = np.array([*lengths, 1])
    best, back = np.zeros((size + 1, n)), np.zeros((size + 1, n), np.int64)
    last, every = np.full((size + 1, n), -1), np.arange(n)
    for end in range(1, size + 1):
        usable = np.flatnonzero(steps <= end)
        totals = best[end - steps[usable]] + scores[usable, :, end]
        if pieces.merges is not None:
            kind, row = np.nonzero(scores[usable, :, end] > _BYTE_SCORE)
            before = last[end - steps[usable[kind]], row]
            # Merging gives some piece here, so one without a rival needs no look.
            unsure = (before >= 0) & (np.bincount(row, minlength=n)[row] > 1)
            kind, row, before = kind[unsure], row[unsure], before[unsure]
            apart = stay_apart(before, ids[usable[kind], row, end], pieces.merges)
            totals[kind[~apart], row[~apart]] = -np.inf
        back[end] = usable[totals.argmax(0)]
        best[end] = totals.max(0)
        last[end] = ids[back[end], every, end]
    chosen = np.full((n, size), -1, np.int32)
    at, rows = np.full(n, size), np.arange(n)
    while len(rows):
        kind = back[at, rows]
        chosen[rows, at - 1] = ids[kind, rows, at]
        at = at - steps[kind]
        rows, at = rows[at > 0], at[at > 0]
    used = chosen >= 0
    return chosen[used], used.sum(1)


def long_segmentation(word: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Ids of one long word, from overlapping windows that are joined at a piece they have in common.

    Pieces that merging keeps apart in a window do so in the whole word, so the joined ids
    are those of the whole word. Without a common piece, as in a repeated character, the next
    window starts where a piece of this one ends.
    """
    size, text, known = _WINDOW + _SHARED, word.tobytes(), {}
    inner = (word & 0xC0) == 0x80  # Bytes within a character.
    grid = np.arange(0, len(word), _WINDOW)
    for _ in range(3):
        grid = grid + inner[np.minimum(grid, len(word) - 1)]
    full = grid[grid + size <= len(word)]
    for some in np.split(full, range(most := 100_000 // size, len(full), most)):
        ids, n = best_segmentation(word[some[:, None] + np.arange(size)], pieces)
        known.update(zip((text[a : a + size] for a in some.tolist()), np.split(ids, np.cumsum(n)[:-1])))

    def window(start: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of the window at `start` begin, and their ids."""
        own = text[start : start + size]
        if own not in known:
            known[own] = best_segmentation(np.frombuffer(own, np.uint8)[None], pieces)[0]
        ids = known[own]
        lengths = pieces.offsets[ids + 1] - pieces.offsets[ids]
        return start + np.cumsum(lengths) - lengths, ids

    found, start, (begins, ids) = [], 0, window(0)
    while start + size < len(word):
        after = int(grid[np.searchsorted(grid, start + _SHARED, side="right")])
        for start in (after, *begins[begins > after].tolist()):
            next_begins, next_ids = window(start)
            common = np.intersect1d(begins << 32 | ids, next_begins << 32 | next_ids)
            if len(common):
                break
        else:
            return best_segmentation(word[None], pieces)[0]
        at = common[0] >> 32
        found.append(ids[begins < at])
        begins, ids = next_begins[next_begins >= at], next_ids[next_begins >= at]
    return np.concatenate([*found, ids])


def encode(texts: pa.Array, pieces: Pieces) -> pa.Array:
    """Lists of piece ids, one for each text."""
    texts = texts.cast(pa.large_string())
    blank = pa.array(["", " "], pa.large_string()).take(pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0).cast(pa.int8()))
    data, offsets = text_bytes(pc.binary_join_element_wise(blank, pc.fill_null(texts, ""), pa.scalar("", pa.large_string())))
    flat, sizes = [], []
    for start, stop in slices(offsets):
        own = offsets[start : stop + 1] - offsets[start]
        part = data[offsets[start] : offsets[stop]]
        space = part == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[own[:-1][np.diff(own) > 0]] = True
        begin = np.flatnonzero(begins)
        end = np.append(begin[1:], len(part))[: len(begin)]
        hashes = span_hashes(part, begin, end)
        order = np.argsort(hashes)
        fresh = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(fresh) - 1
        first = order[fresh]
        length = (end - begin)[first]
        ids, starts, counts, total = [], np.zeros(len(first), np.int64), np.zeros(len(first), np.int64), 0
        by_length = np.argsort(length, kind="stable")
        for group in np.split(by_length, np.flatnonzero(np.diff(length[by_length])) + 1) if len(first) else []:
            size = int(length[group[0]])
            long = pieces.merges is not None and size > 2 * _WINDOW
            for some in np.split(group, range(most := 1 if long else max(1, 100_000 // size), len(group), most)):
                words = part[begin[first[some]][:, None] + np.arange(size)]
                if long:
                    found = long_segmentation(words[0], pieces)
                    n = np.array([len(found)])
                else:
                    found, n = best_segmentation(words, pieces)
                ids.append(found)
                starts[some], counts[some] = total + np.cumsum(n) - n, n
                total += len(found)
        if len(first):
            flat.append(np.concatenate(ids)[ragged(starts[kind], counts[kind])])
        sums = np.concatenate(([0], np.cumsum(counts[kind])))
        sizes.append(np.diff(sums[np.searchsorted(begin, own)]))
    ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes)) if sizes else []))
    values = pa.array(np.concatenate(flat) if flat else np.zeros(0, np.int32))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=texts.is_null() if texts.null_count else None)


def decode(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The texts that lists of piece ids stand for."""
    offsets = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))))
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(pieces.offsets)[flat]
    data = pieces.data[ragged(pieces.offsets[flat], sizes)].tobytes()
    ends = np.concatenate(([0], np.cumsum(sizes)))[offsets].tolist()
    texts = [data[a + 1 : b].decode(errors="replace") for a, b in zip(ends, ends[1:])]
    return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def with_piece_ids(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids", exact_col: str | None = None) -> DataFrame:
    """The documents with a column of their piece ids, which replaces one of that name.

    With `exact_col`, the ids are decoded in the same pass, and that column says whether they
    give back the text.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    names = [c for c in docs.columns if c not in (ids_col, exact_col)]
    at = names.index(text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(at)
            ids = encode(texts, shared.value)
            exact = None if exact_col is None else same(decode(ids, shared.value), texts)
            yield pa.record_batch([batch.column(0), ids, pa.nulls(len(ids), pa.bool_()) if exact is None else exact], names=["doc", "ids", "exact"])

    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc"))
    rows = whole.mapInArrow(encoded, f"doc {whole.schema['doc'].dataType.simpleString()}, ids array<int>, exact boolean")
    return rows.select("doc.*", F.col("ids").alias(ids_col), *([] if exact_col is None else [F.col("exact").alias(exact_col)]))


def same(a: pa.Array, b: pa.Array) -> pa.Array:
    """Where both have the same value, or both have none."""
    return pc.or_(pc.fill_null(pc.equal(a, b.cast(a.type)), False), pc.and_(a.is_null(), b.is_null()))


def with_decoded(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """The rows with a column of the texts that their piece ids stand for, which replaces one of that name."""
    limit_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    names = [c for c in encoded.columns if c != text_col]
    at = names.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), decode(batch.column(0).field(at), shared.value)], names=["doc", "text"])

    whole = encoded.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc"))
    rows = whole.mapInArrow(decoded, f"doc {whole.schema['doc'].dataType.simpleString()}, text string")
    return rows.select("doc.*", F.col("text").alias(text_col))
