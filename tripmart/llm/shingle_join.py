"""Exact similarity join of documents by Jaccard distance, and the groups that its links form.

A document's set holds the hashes of its runs of five words. Two documents link when
their sets' intersection has at least `percent` % of their union's size. Documents with
equal sets are one point; their distance is 1 minus that share, which is a metric.

1. A set's shingles are hashes, so their order is random. Of sets that link, few shingles
   differ, so among all that either has, in order, several runs of neighbours (of three
   for 75 %) are in both. Passages that otherwise different documents have in common
   scatter between their other shingles and seldom make such a run. Documents of which too
   few runs occur elsewhere can't link and go.
2. Regions: documents that share a run, directly or through others.
3. A region too large for a task is divided: some of its points become pivots and every
   point is measured against them. Each belongs to the Voronoi region of its nearest
   pivot. By the triangle inequality, only points in a window around that region can link
   into it, so these are added, and the region is joined in the same way. Pivots are done
   by then. A region whose points are connected already needs no further comparison. Where
   most distances are alike, windows hold nearly everything; such a region is dealt into
   blocks instead, and each two blocks are joined.
4. Other regions are joined in one task each, again pivot by pivot, until what is left
   is connected.

No step is approximate. Documents without words have an empty set and link with nothing;
null counts as empty. Rows may repeat ids. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.words import Words, hashed_words, mixed, ragged, shingles, slices, spaced, text_bytes
from tripmart.operators.graph import connected_components
from tripmart.session import ensure_checkpoint_dir

WIDTH = 5
PERCENT = 75
#: Shingles that a region may have to be joined in one task.
REGION_SHINGLES = 8_000_000
#: Runs of shingles that meet in one task.
PART_SHINGLES = 4_000_000
#: Size of the table that tells which rows an exact join needs; it holds 4 MB at most.
MARK_BITS = 24
#: Copies of a region's points that windows may make before blocks are joined instead.
WINDOW_COPIES = 3


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin."""
    found, first = shingles(words, width)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint32), np.diff(first))
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[fresh], np.searchsorted(text[fresh], np.arange(len(first)))


def points(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(sets ^ np.uint64(0x5851F42D4C957F2D)))))
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def each_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for start, stop in slices(offsets):
        yield start, stop, *shingle_sets(hashed_words(data, offsets[start : stop + 1], spaced()), width)


def document_points(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, n_shingles, point) for each document; the point is null for an empty set."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, sets, first in each_sets(batch.column(1), width):
                n = np.diff(first)
                point = pa.array(points(sets, first).view(np.int64), mask=n == 0)
                yield pa.record_batch([batch.column(0).slice(start, stop - start), pa.array(n), point], names=["id", "n_shingles", "point"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measured, f"id {kind}, n_shingles bigint, point bigint")


def run_length(percent: int) -> int:
    """The longest run of neighbours that sets which link are sure to have in common."""
    return min(8, -(-100 // max(1, 100 - percent)) - 1)


def shared_runs(n: Column, percent: int) -> Column:
    """Runs that a set of n has in common with any other set it links with, at least.

    Each shingle that only one of the two has spoils as many runs as a run has shingles.
    """
    return F.ceil(n * (100 - run_length(percent) * (100 - percent)) / 100)


def runs(sets: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct points whose sets are long enough for a run, the number of their runs, and a key for each run.

    The first shingle follows the last, so a set has as many runs as shingles.
    """
    length, point = run_length(percent), points(sets, first)
    _, once = np.unique(point, return_index=True)
    once = once[np.diff(first)[once] >= length]
    n = np.diff(first)[once]
    start, size = np.repeat(first[once], n), np.repeat(n, n)
    at = ragged(np.zeros(len(n), np.int64), n)
    keys = np.zeros(len(at), np.uint64)
    for k in range(length):
        keys = mixed(keys + sets[start + (at + k) % size])
    return point[once], n, keys


def by_part(part: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The parts that occur, and for each column the packed values of each of these."""
    order = np.argsort(part, kind="stable")
    filled, starts = np.unique(part[order], return_index=True)
    rows = np.split(order, starts[1:])[: len(filled)]
    return filled.astype(np.int64), [pa.array([c[r].tobytes() for r in rows], pa.binary()) for c in columns]


def unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def points_with_shared_runs(texts: DataFrame, parts: int, width: int, percent: int) -> DataFrame:
    """(point, shared): how many of a point's runs other points have, too."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets, first in each_sets(batch.column(0), width):
                point, n, keys = runs(sets, first, percent)
                place = (keys >> np.uint64(32)) % np.uint64(parts) * np.uint64(len(n)) + np.repeat(np.arange(len(n), dtype=np.uint64), n)
                order = np.argsort(place, kind="stable")
                places, counts = np.unique(place[order], return_counts=True)
                part, owner = np.divmod(places, np.uint64(max(1, len(n))))
                filled, columns = by_part(part, counts.astype(np.uint32), point[owner.astype(np.int64)])
                _, packed = by_part(np.repeat(part, counts), keys[order].astype(np.uint32))
                yield pa.record_batch([pa.array(filled), *packed, *columns], names=["part", "keys", "counts", "points"])

    def counted(table: pa.Table) -> pa.Table:
        names, code = np.unique(unpacked(table, "points", np.uint64), return_inverse=True)
        owner = np.repeat(code.astype(np.uint64), unpacked(table, "counts", np.uint32))
        pairs = np.sort(unpacked(table, "keys", np.uint32).astype(np.uint64) << np.uint64(32) | owner)
        pairs = pairs[np.diff(pairs, prepend=~pairs[:1]) != 0]
        same = np.diff(pairs >> np.uint64(32)) == 0
        shared = np.append(same, False) | np.append(False, same) if len(pairs) else np.zeros(0, bool)
        counts = np.bincount((pairs[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(names))
        return pa.table({"point": names.view(np.int64)[counts > 0], "shared": counts[counts > 0]})

    rows = texts.mapInArrow(dealt, "part bigint, keys binary, counts binary, points binary")
    found = rows.groupBy("part").applyInArrow(counted, "point bigint, shared bigint")
    return found.groupBy("point").agg(F.sum("shared").alias("shared"))


def point_texts(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(point, text) for the wanted points."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, sets, first in each_sets(batch.column(0), width):
                point, once = np.unique(points(sets, first), return_index=True)
                yield pa.record_batch([pa.array(point.view(np.int64)), batch.column(0).take(pa.array(start + once))], names=["point", "text"])

    some = marked(texts.mapInArrow(named, "point bigint, text string"), "point", wanted, "point").where("marked").drop("marked")
    return some.join(wanted, "point", "left_semi").groupBy("point").agg(F.first("text").alias("text"))


def marked(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows with a column `marked`: false only where `column` (64-bit hashes) is none of the keys.

    A table of 2 ** MARK_BITS bits tells them apart, so that rows which an exact join would
    drop, or keep, anyway needn't be shuffled for it.
    """
    word = lambda c: F.pmod(F.shiftright(F.col(c), 6), F.lit(1 << (MARK_BITS - 6)))
    bit = lambda c: F.expr(f"shiftleft(1L, cast(`{c}` & 63 as int))")
    table = keys.groupBy(word(key).alias("mark_word")).agg(F.bit_or(bit(key)).alias("mark_bits"))
    found = rows.join(F.broadcast(table), word(column) == table["mark_word"], "left")
    hit = F.coalesce(F.col("mark_bits").bitwiseAND(bit(column)), F.lit(0)) != 0
    return found.withColumn("marked", hit).drop("mark_word", "mark_bits")


def first_links(texts: DataFrame, parts: int, width: int, percent: int) -> DataFrame:
    """Links (src, dst) that connect all points sharing a run."""

    def stars(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, the smallest owner of each, and links from there to the key's other owners."""
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        heads = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        head = np.repeat(owners[heads], np.diff(np.append(heads, len(keys))))
        links = np.column_stack((head, owners))[head != owners]
        return keys[heads], owners[heads], np.unique(links, axis=0) if len(links) else links

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets, first in each_sets(batch.column(0), width):
                point, n, keys = runs(sets, first, percent)
                keys, heads, links = stars(keys, np.repeat(point, n))
                filled, columns = by_part((keys & np.uint64(0xFFFFFFFF)) % np.uint64(parts), keys, heads)
                if len(filled):
                    pairs = [x.tobytes() for x in np.array_split(links, len(filled))]
                    yield pa.record_batch([pa.array(filled), *columns, pa.array(pairs, pa.binary())], names=["part", "keys", "owners", "links"])

    def joined(table: pa.Table) -> pa.Table:
        *_, found = stars(unpacked(table, "keys", np.uint64), unpacked(table, "owners", np.uint64))
        links = np.concatenate((found.reshape(-1, 2), unpacked(table, "links", np.uint64).reshape(-1, 2)))
        links = np.unique(links, axis=0).view(np.int64)
        return pa.table({"src": links[:, 0], "dst": links[:, 1]})

    rows = texts.mapInArrow(dealt, "part bigint, keys binary, owners binary, links binary")
    return rows.groupBy("part").applyInArrow(joined, "src bigint, dst bigint")


def all_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [x for chunk in texts.chunks for x in each_sets(chunk, width)]
    sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(first) for *_, first in parts)])
    return np.concatenate([np.zeros(0, np.uint64), *(sets for _, _, sets, _ in parts)]), np.cumsum(sizes)


def overlaps(pivot: np.ndarray, sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shingles that each set shares with the pivot's sorted set."""
    at = np.minimum(np.searchsorted(pivot, sets), len(pivot) - 1)
    sums = np.concatenate(([0], np.cumsum(pivot[at] == sets)))
    return sums[first[1:]] - sums[first[:-1]]


def joined_region(sets: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of its group, after comparing all that could change the groups.

    Pivots are taken outside the largest group only: any link between two groups has an
    end outside it.
    """
    m, n = len(first) - 1, np.diff(first)
    order = np.argsort(sets, kind="stable")
    owner = np.repeat(np.arange(m, dtype=np.int32), n)[order]
    heads = np.flatnonzero(np.diff(sets[order], prepend=~sets[order[:1]]))
    counts = np.diff(np.append(heads, len(sets)))
    start, count = np.empty(len(sets), np.int32), np.empty(len(sets), np.int32)
    start[order], count[order] = np.repeat(heads, counts), np.repeat(counts, counts)
    group, waiting = np.arange(m), np.ones(m, bool)
    while True:
        left = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(left):
            return group
        pivot = left[0]
        own = slice(first[pivot], first[pivot + 1])
        common = np.bincount(owner[ragged(start[own], count[own])], minlength=m)
        linked = 100 * common >= percent * (n + n[pivot] - common)
        group[np.isin(group, group[linked])] = group[pivot]
        waiting[pivot] = False


def region_links(regions: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (src, dst) that connect the groups of each region, joined in one task each."""

    def links(table: pa.Table) -> pa.Table:
        sets, first = all_sets(table.column("text"), width)
        point, group = table.column("point").to_numpy(), joined_region(sets, first, percent)
        heads = np.zeros(len(group), np.int64)
        heads[group[::-1]] = point[::-1]
        return pa.table({"src": heads[group], "dst": point})

    return regions.select("region", "point", "text").groupBy("region").applyInArrow(links, "src bigint, dst bigint")


def divided(regions: DataFrame, sizes: DataFrame, pivots: int, seed: int, width: int, percent: int, most: int) -> DataFrame:
    """Measures each region's points against pivots of it: (region, point, text, pivot, distances to all pivots)."""
    choice = Window.partitionBy("region").orderBy(F.xxhash64("point", F.lit(seed)), "point")
    chosen = regions.select("region", "point").distinct().withColumn("k", F.row_number().over(choice)).where(F.col("k") <= pivots)
    chunks = sizes.select("region", F.ceil(F.col("shingles") / most).alias("chunks"))
    pivot_texts = regions.join(chosen, ["region", "point"]).dropDuplicates(["region", "point"]).join(chunks, "region")
    chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    pivot_texts = pivot_texts.select(*(F.col(c).alias(c) for c in ("region", "point", "text")), chunk)
    spread = regions.join(chunks, "region").withColumn("chunk", F.pmod(F.xxhash64("point"), F.col("chunks"))).drop("chunks")

    def measured(rows: pa.Table, own: pa.Table) -> pa.Table:
        sets, first = all_sets(rows.column("text"), width)
        pivot_sets, pivot_first = all_sets(own.column("text"), width)
        n, names, found = np.diff(first), own.column("point").to_numpy(), []
        for k in range(own.num_rows if rows.num_rows else 0):
            pivot = pivot_sets[pivot_first[k] : pivot_first[k + 1]]
            common = overlaps(pivot, sets, first)
            union = n + len(pivot) - common
            found.append((1 - common / union, 100 * common >= percent * union))
        distance = np.array([d for d, _ in found]).reshape(len(found), rows.num_rows).T
        linked = np.array([x for _, x in found], bool).reshape(len(found), rows.num_rows).T
        return pa.table({
            "region": rows.column("region"), "point": rows.column("point"), "text": rows.column("text"),
            "is_pivot": np.isin(rows.column("point").to_numpy(), names),
            "pivots": pa.array([names] * rows.num_rows, pa.list_(pa.int64())),
            "distances": pa.array(list(distance), pa.list_(pa.float64())),
            "linked": pa.array([names[x] for x in linked], pa.list_(pa.int64())),
        })

    schema = "region bigint, point bigint, text string, is_pivot boolean, pivots array<bigint>, distances array<double>, linked array<bigint>"
    return spread.groupBy("region", "chunk").cogroup(pivot_texts.groupBy("region", "chunk")).applyInArrow(measured, schema)


def block_links(regions: DataFrame, width: int, percent: int, most: int) -> DataFrame:
    """Links (src, dst) that connect the groups of regions dealt into blocks, each two of them joined in one task."""
    size = F.sum(F.size(F.split("text", r"[\x20\x09-\x0D]+")))
    blocks = regions.groupBy("region").agg(F.greatest(F.lit(2), F.ceil(2 * size / most)).alias("blocks"))
    own = F.pmod(F.xxhash64("point"), F.col("blocks")).alias("own")
    dealt = regions.join(blocks, "region").select("region", "point", "text", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).where("own != other")
    pair = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region")
    return region_links(dealt.select(pair, "point", "text"), width, percent)


def large_region_links(regions: DataFrame, width: int, percent: int, most: int) -> DataFrame:
    """Links (src, dst) that connect the groups of regions too large for a task."""
    reach, links, pivots = 1 - percent / 100 + 1e-9, [], 16
    size = F.sum(F.size(F.split("text", r"[\x20\x09-\x0D]+")))
    for seed in range(1 << 30):
        sizes = regions.groupBy("region").agg(size.alias("shingles")).checkpoint()
        large = sizes.where(F.col("shingles") > most)
        small = regions.join(sizes.where(F.col("shingles") <= most), "region").drop("shingles")
        links.append(region_links(small, width, percent))
        if large.isEmpty():
            return reduce(DataFrame.union, links)
        measured = divided(regions, large, pivots, seed, width, percent, most).checkpoint()
        found = measured.select(F.col("point").alias("src"), F.explode("linked").alias("dst"))
        links.append(found)
        groups = connected_components(found)
        near = F.array_min("distances")
        cells = measured.where("not is_pivot").select(
            "region", "point", near.alias("near"), F.posexplode(F.arrays_zip("pivots", "distances")).alias("k", "cell"),
            (F.array_position("distances", near) - 1).alias("home"),
        ).select("region", "point", "near", F.col("cell.pivots").alias("pivot"), F.col("cell.distances").alias("distance"), (F.col("k") == F.col("home")).alias("at_home"))
        radius = cells.where("at_home").groupBy("region", "pivot").agg(F.max("distance").alias("radius"))
        cells = cells.join(radius, ["region", "pivot"]).where(
            (F.col("distance") <= F.col("near") + 2 * reach) & (F.col("distance") <= F.col("radius") + reach)
        )
        cells = cells.join(groups.withColumnRenamed("node", "point"), "point", "left")
        group = F.coalesce("component", "point")
        open_cells = cells.groupBy("region", "pivot").agg(F.min(group).alias("low"), F.max(group).alias("high")).where("low != high")
        members = cells.join(open_cells, ["region", "pivot"]).select("region", "point", F.xxhash64("region", "pivot").alias("cell"))
        members = members.checkpoint()
        if members.count() > WINDOW_COPIES * measured.count():
            still_open = open_cells.select("region").distinct()
            rest = measured.where("not is_pivot").join(still_open, "region", "left_semi").select("region", "point", "text")
            return reduce(DataFrame.union, [*links, block_links(rest, width, percent, most)])
        regions = measured.select("region", "point", "text").join(members, ["region", "point"])
        regions = regions.select(F.col("cell").alias("region"), "point", "text").checkpoint()
        pivots *= 2


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = WIDTH,
    percent: int = PERCENT,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """(id, n_shingles, component_id): the smallest id that links lead to from each document, itself included."""
    ensure_checkpoint_dir(docs.sparkSession)
    members = document_points(docs, id_col, text_col, width).checkpoint()
    total = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text is not null")
    sizes = members.where("point is not null").groupBy("point").agg(F.max("n_shingles").alias("n"))
    shared = points_with_shared_runs(texts, 1 + total // PART_SHINGLES, width, percent)
    able = shared.join(sizes, "point").where(F.col("shared") >= shared_runs(F.col("n"), percent)).select("point", "n").checkpoint()
    rest = point_texts(texts, able, width).checkpoint()
    parts = 1 + able.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // PART_SHINGLES
    near = connected_components(first_links(rest.select("text"), parts, width, percent))
    regions = near.select(F.col("node").alias("point"), F.col("component").alias("region")).join(able, "point").checkpoint()
    large = regions.groupBy("region").agg(F.sum("n").alias("n")).where(F.col("n") > region_shingles).select("region").checkpoint()
    rows = rest.join(regions, "point").select("region", "point", "text")
    links = [region_links(rows.join(large, "region", "left_anti"), width, percent)]
    if not large.isEmpty():
        links.append(large_region_links(rows.join(large, "region").checkpoint(), width, percent, region_shingles))
    links = reduce(DataFrame.union, links)
    groups = connected_components(links).withColumnRenamed("node", "point")
    grouped = members.join(groups, "point", "left").withColumn("component", F.coalesce("component", "point")).checkpoint()
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def without_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of linked documents: the one with the smallest id.

    A row without an id goes before one with an id. Of rows that repeat id and text one
    stays. Documents without words all stay, apart from such repeats.
    """
    row = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    order = F.struct(F.col(f"`{id_col}`").isNull().alias("missing"), F.col(f"`{id_col}`").alias("id"), row.alias("row"))
    groups = similar_groups(docs.select(order.alias("id"), F.col(f"`{text_col}`").alias("text")), "id", "text").checkpoint()
    # Rows that repeat id and text share their hash; they are reduced to one where it is kept.
    fate = groups.groupBy(F.col("id.row").alias("fate_row")).agg(F.count("*").alias("n"), F.max(F.col("id") == F.col("component_id")).alias("kept"))
    changed = fate.where("n > 1 or not kept").checkpoint()
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row.alias("row"))
    whole = marked(whole, "row", changed, "fate_row")
    unsure = whole.where("marked").join(changed, F.col("row") == F.col("fate_row"), "left").where("n is null or kept")
    numbered = unsure.withColumn("k", F.row_number().over(Window.partitionBy("row").orderBy("row")))
    return whole.where("not marked").select("doc.*").union(numbered.where("n is null or k = 1").select("doc.*"))
