"""Mixing the documents of several sources to target weights.

A mix has a budget of words, given as a share of all words. Each source gets a part of it in
proportion to its weight, but no more than `most` times its own words (capped water-filling:
sources over their cap are clamped, and what they can't take goes to the others by weight,
until nobody is over). A target of 1.3 times a source's words takes each of its documents
once, and a seeded sample of 0.3 of its words once more.

The sample is exact, not one coin for each document: documents stand in the order of a
seeded hash, and those before the point where the words are reached are taken. That point
is found from the sums of hash ranges and the documents of one range, so no source, however
large, is sorted or shuffled as a whole. A source misses its target by half a document at most.

The documents of one source are taken in the same way wherever they are stored, so reruns
agree. Words are runs of anything but spaces and the control characters from tab to carriage
return. Null and empty texts have none and cost nothing. Null is a source of its own, the last
in order. Rows that repeat both id and text are drawn together. Other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import shared_dir

#: Documents in a hash range, on average; one range of each source is sorted.
RANGE_ROWS = 10_000
_DRAW_BITS = 63


class Mix(NamedTuple):
    """`sources`: source, source_size, target, whole repetitions and cutoff of the sample.

    `sizes`: id, source, size and draw of each document.
    """

    sources: DataFrame
    sizes: DataFrame
    seed: int


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def draw(seed: int, *columns: Column) -> Column:
    """A number of 63 bits that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def weighed(sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]) -> DataFrame:
    """Adds a weight to each source: by its name (0 if it isn't listed), or from a list that repeats in order of names."""
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
        return sources.withColumn("weight", weight)
    in_order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(listed, (in_order - 1) % len(weights)))


def water_level(sources: DataFrame, budget: float, most: float) -> float:
    """Words for each unit of weight, so that sources clamped at `most` times their size use up the budget together."""
    cap, clamped, level = F.col("source_size") * most, -1, 0.0
    while True:
        over = F.col("weight") * level > cap
        n, full, free = sources.agg(
            F.count(F.when(over, 1)), F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))
        ).first()
        if n == clamped or not free:
            return level if free else float("inf")
        clamped, level = n, max(level, (budget - full) / free)


def fit(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """How often the mix takes the documents of each source; `share` is the mix's size in parts of all words.

    The sizes of documents and sources are stored in the session's shared folder.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/source-mix-{uuid4().hex}"
    own, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    docs.select(
        own.alias("id"), F.col(f"`{source_col}`").alias("source"), n_words(text).alias("size"), draw(seed, own, text).alias("draw")
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    weighed(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights).write.parquet(f"{folder}/weights")
    sources = spark.read.parquet(f"{folder}/weights")
    words, rows = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0], sizes.count()
    level = water_level(sources, share * words, most)
    cap = F.col("source_size") * float(most)
    target = F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * level)).otherwise(0.0)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("target", target).withColumn("whole", F.floor(epochs))
    sources = sources.withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")).drop("weight")

    shift = _DRAW_BITS - (rows // RANGE_ROWS).bit_length()
    cuts = cutoffs(sizes.withColumn("range", F.shiftright("draw", shift)), sources.select("source", "wanted"), shift)
    joined = sources.join(cuts, sources["source"].eqNullSafe(cuts["cut_source"]), "left").drop("cut_source", "wanted")
    joined.withColumn("cutoff", F.coalesce("cutoff", F.lit(-1))).write.parquet(f"{folder}/sources")
    return Mix(spark.read.parquet(f"{folder}/sources"), sizes, seed)


def cutoffs(sizes: DataFrame, wanted: DataFrame, shift: int) -> DataFrame:
    """(cut_source, cutoff): the highest draw of each source's sample, where it has one."""
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ranges = ranges.withColumn("before", before).withColumnRenamed("source", "range_source")
    last = ranges.join(wanted, F.col("range_source").eqNullSafe(F.col("source"))).where("before < wanted and wanted <= before + words")
    last = last.select(F.col("source").alias("cut_source"), F.col("range").alias("last"), (F.col("wanted") - F.col("before")).alias("missing"))
    # One range of each source is left here.
    near = sizes.join(last, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("range") == F.col("last")))
    near = near.groupBy("cut_source", "last", "missing", "draw").agg(F.sum("size").alias("words"))
    middle = F.sum("words").over(Window.partitionBy("cut_source").orderBy("draw")) - F.col("words") / 2
    taken = F.max(F.when(F.col("middle") <= F.col("missing"), F.col("draw")))
    below = F.shiftleft(F.col("last"), shift) - 1
    return near.withColumn("middle", middle).groupBy("cut_source", "last").agg(taken.alias("cutoff")).select("cut_source", F.coalesce("cutoff", below).alias("cutoff"))


def repeats(drawn: Column, whole: Column, cutoff: Column) -> Column:
    """How often a document with this draw is taken, by its source's repetitions and cutoff."""
    return whole + F.when(drawn <= cutoff, 1).otherwise(0)


def taken_words(mix: Mix) -> DataFrame:
    """(id, source, size, source_size, target, taken): the words that the mix takes of each document."""
    of = mix.sources.withColumnRenamed("source", "of_source")
    joined = mix.sizes.join(of, F.col("source").eqNullSafe(F.col("of_source")))
    taken = F.col("size") * repeats(F.col("draw"), F.col("whole"), F.col("cutoff"))
    return joined.select("id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed(docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    of = mix.sources.select(F.struct(*mix.sources.columns).alias("_of"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"))
    joined = rows.join(of, F.col(f"_doc.`{source_col}`").eqNullSafe(F.col("_of.source")))
    drawn = draw(mix.seed, F.col(f"_doc.`{id_col}`"), F.col(f"_doc.`{text_col}`"))
    times = repeats(drawn, F.col("_of.whole"), F.col("_of.cutoff"))
    return joined.select("_doc", F.explode(F.array_repeat(F.lit(True), times.cast("int")))).select("_doc.*")
