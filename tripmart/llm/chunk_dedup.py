"""Removing passages that repeat across documents, by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where a text is cut, so the same
passage is cut alike wherever it stands and an insertion moves only the cuts beside
it. Cuts follow white space, or stand between characters of three or more bytes for
scripts that don't separate words. Chunks are compared by their 64-bit digests.

A passage stays in the document with the smallest id. Elsewhere it is removed where
neighbouring repeated chunks together cover at least `min_bytes`, so stock phrases
and short headers stay. Repetition within one document is left alone.

Null and empty texts have no chunks and stay as they are. Rows that share an id count
as one document, and so do rows without an id, which give way to all others. Only the
id and text columns are read; other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import mixed, slices, span_hashes, text_bytes

#: Bytes that a chunk has at least, but for the last of a text.
MIN_CHUNK = 16
#: Repeated bytes in a row, about 20 words, that count as a passage.
MIN_BYTES = 120

_GEAR = mixed(np.arange(1000, 1256, dtype=np.uint64)).astype(np.uint16)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash at each byte: h = 2 * h + gear[byte], in 16 bits, hence of the last 16 bytes."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        longer = h.copy()
        longer[step:] += h[:-step] << np.uint16(step)
        h = longer
    return h


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of consecutive texts end; `offsets` start at 0."""
    h = rolling_hash(data)
    after = _SPACE[data] & (h >> np.uint16(14) == 0)
    after[:-1] |= (data[1:] >= 0xE0) & (h[:-1] >> np.uint16(12) == 0)
    starts = offsets[:-1][np.diff(offsets) > 0]
    stops = np.unique(np.concatenate((np.flatnonzero(after) + 1, offsets)))
    last = np.searchsorted(stops, offsets)
    text_end = last[np.searchsorted(offsets, stops, side="right").clip(max=len(offsets) - 1)]
    following = np.minimum(np.searchsorted(stops, stops + MIN_CHUNK), text_end).tolist()
    chosen, ends = [], set(last.tolist())
    for at in np.searchsorted(stops, starts).tolist():
        at = following[at]
        chosen.append(at)
        while at not in ends:
            at = following[at]
            chosen.append(at)
    return stops[chosen]


def each_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, last text + 1, first chunk of each text, chunk ends, digests) for slices of a batch."""
    data, offsets = text_bytes(column)
    for start, stop in slices(offsets):
        own = offsets[start : stop + 1] - offsets[start]
        part = data[offsets[start] : offsets[stop]]
        if not len(part):
            continue
        ends = chunk_ends(part, own)
        begins = np.concatenate(([0], ends[:-1]))
        yield start, stop, np.searchsorted(begins, own), ends, span_hashes(part, begins, ends).view(np.int64)


def chunk_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (digest, id) for each distinct chunk of each document."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, first, _, digest in each_chunks(batch.column(1)):
                owner = np.repeat(np.arange(start, stop), np.diff(first))
                yield pa.record_batch([pa.array(digest), batch.column(0).take(pa.array(owner))], names=["digest", "id"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(digests, f"digest bigint, id {id_type}")


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the digests of chunks that a document with a smaller id has too."""
    chunks = chunk_digests(docs, id_col, text_col)
    shared = (
        chunks.groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max(F.col("id").isNull()).alias("without_id"))
        .where((F.col("first") != F.col("last")) | (F.col("without_id") & F.col("first").isNotNull()))
        .select("digest", "first")
    )
    later = chunks.join(shared, "digest").where(~F.col("id").eqNullSafe(F.col("first")))
    return later.groupBy("id").agg(F.collect_set("digest").alias("digests"))


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES
) -> DataFrame:
    """The documents without passages that stand in an earlier document, in their own columns.

    A document of which nothing but white space is left goes. Documents without
    repeated passages stay exactly as they are.
    """
    repeated = repeated_chunks(docs, id_col, text_col).select(F.struct("id", "digests").alias("repeated"))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    joined = whole.join(repeated, F.col(f"doc.`{id_col}`").eqNullSafe(F.col("repeated.id")), "left")
    at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, names = batch.column(0).flatten(), batch.schema.field(0).type.names
            texts, keep = columns[at], np.ones(len(batch), bool)
            some = np.flatnonzero(batch.column(1).is_valid().to_numpy(zero_copy_only=False))
            if len(some):
                digests, changed = batch.column(1).to_pylist(), {}
                own, data_of = texts.take(pa.array(some)), text_bytes(texts.take(pa.array(some)))
                for start, _, first, ends, digest in each_chunks(own):
                    base = data_of[1][start]
                    for i, (a, b) in enumerate(zip(first, first[1:]), start):
                        known = np.isin(digest[a:b], np.array(digests[some[i]], np.int64))
                        if not known.any():
                            continue
                        edge = np.concatenate(([data_of[1][i] - base], ends[a:b]))
                        runs = edge[np.flatnonzero(np.diff(known, prepend=False, append=False))].reshape(-1, 2)
                        runs = runs[runs[:, 1] - runs[:, 0] >= min_bytes]
                        if len(runs):
                            cuts = [edge[0], *runs.ravel(), edge[-1]]
                            kept = b"".join(data_of[0][base + p : base + q].tobytes() for p, q in zip(cuts[::2], cuts[1::2]))
                            changed[int(some[i])] = kept.decode()
                if changed:
                    kind, texts = texts.type, texts.to_pylist()
                    for i, text in changed.items():
                        texts[i] = text
                        keep[i] = not not text.strip()
                    columns[at] = pa.array(texts, kind)
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep))

    return joined.select("doc", "repeated.digests").mapInArrow(cut, docs.schema)
