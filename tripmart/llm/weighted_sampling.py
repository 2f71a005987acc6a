"""Document fingerprints by consistent weighted sampling, in DataFrame expressions only.

A document's terms are its words in lower case, weighted by how often they occur. Each term
draws two gamma values and a uniform one from its hash, which set at which level below its
weight it is sampled, and how early. The earliest sample of each of BINS bins of terms goes
into the fingerprint. Two documents have the same sample in a bin as often as their
generalised Jaccard similarity says: the sum of the smaller weights over the sum of the
greater ones.

A weight beyond STEP is split into terms of STEP at most, step by step. This leaves the
similarity as it is and keeps frequent words from filling a bin alone.

Null counts as an empty text. Empty texts have an empty fingerprint, and are like each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import ensure_checkpoint_dir

BINS = 64
STEP = 2

_SAMPLE_BITS = 24
_BIN_AT = 55


def _sample(term: Column, weight: Column) -> Column:
    """Bin, earliness (smaller is earlier) and identity of a term's sample, packed into one number."""
    low = lambda x: (x.bitwiseAND(F.lit(0xFFFFFFFF)) + 0.5) / 2.0**32
    high = lambda x: (F.shiftrightunsigned(x, 32) + 0.5) / 2.0**32
    first, second = F.xxhash64(term, F.lit(1)), F.xxhash64(term, F.lit(2))
    r, log_c, b = -F.ln(low(first) * high(first)), F.ln(-F.ln(low(second) * high(second))), high(term)
    level = F.floor(F.ln(weight) / r + b)
    # Between -70 and 4, here mapped to 31 bits.
    order = F.floor((log_c - r * (level - b + 1) + 128) * 2.0**23)
    bin_ = F.shiftleft(term.bitwiseAND(F.lit(BINS - 1)), _BIN_AT)
    identity = F.shiftright(term, 8).bitwiseXOR(level.bitwiseAND(F.lit(0xFFFF)) * 2654435761)
    return bin_ + F.shiftleft(order, _SAMPLE_BITS) + identity.bitwiseAND(F.lit((1 << _SAMPLE_BITS) - 1))


def samples(rows: DataFrame, name: str) -> DataFrame:
    """(row, samples) of (row, copies, text): one sample for each bin that has terms, bin and identity.

    Texts without words are missing. Where rows are dealt by `row`, nothing is shuffled.
    """
    word = F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")
    words = rows.select("row", "copies", word).where("word != ''").select("row", "copies", F.xxhash64("word").alias("word"))
    terms = words.groupBy("row", "copies", "word").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.expr("n div copies"))
    step = F.explode(F.sequence(F.lit(0), F.expr(f"cast((n - 1) div {STEP} as int)"))).alias("step")
    steps = terms.select("row", F.col("n"), "word", step)
    steps = steps.select("row", F.xxhash64("word", "step").alias("term"), F.least(F.lit(STEP), F.col("n") - F.col("step") * STEP).alias("weight"))
    drawn = steps.select("row", _sample(F.col("term"), F.col("weight")).alias("sample"))
    first = drawn.groupBy("row", F.shiftright("sample", _BIN_AT).alias("bin")).agg(F.min("sample").alias("sample"))
    identity = F.col("sample").bitwiseAND(F.lit((1 << _SAMPLE_BITS) - 1))
    kept = (F.shiftleft("bin", _SAMPLE_BITS) + identity).cast("int")
    return first.groupBy("row").agg(F.sort_array(F.collect_list(kept)).alias(name))


def fingerprint(samples: Column) -> Column:
    """The samples as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins filled in either document where both have the same sample; 1 if all are empty."""
    bins = lambda x: F.transform(x, lambda s: F.shiftright(s, _SAMPLE_BITS))
    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def neighbours(docs: DataFrame) -> DataFrame:
    """(row, next_row, id, n_chars, copies) of each distinct (id, row, n_chars) by descending id; the first follows the last."""
    order = [F.desc_nulls_last("id"), F.desc("row")]
    docs = docs.groupBy("id", "row", "n_chars").agg(F.count(F.lit(1)).alias("copies"))
    dealt = docs.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("part").orderBy(*order)
    rows = dealt.select("part", "row", "n_chars", "copies", F.lead("row").over(inside).alias("next_row"), "id", F.row_number().over(inside).alias("k"))
    # One row for each part: where it begins, and where the next one does.
    heads = rows.where("k = 1").select("part", F.col("row").alias("head"))
    every = Window.orderBy("part")
    following = heads.select("part", F.coalesce(F.lead("head").over(every), F.first("head").over(every)).alias("next_head"))
    return rows.join(following, "part").select("row", F.coalesce("next_row", "next_head").alias("next_row"), "id", "n_chars", "copies")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Compares each document's fingerprint with that of an edited text, and of the next document.

    The next document is that with the next smaller id, after the last the first. In the
    edited text, its beginning replaces the last third. Rows that repeat id and text are
    followed by the same document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    order = neighbours(docs.select(F.col("doc_id").alias("id"), "row", F.length("text").cast("bigint").alias("n_chars"))).checkpoint()
    # All that follows reads the same two columns, dealt by row, so texts are shuffled once.
    texts = docs.select("row", "text").repartition("row").join(order.drop("next_row"), "row")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    wanted = order.select(F.col("next_row").alias("row"), F.col("row").alias("for_row"), third.alias("third"))
    own = texts.join(wanted, "row").join(samples(texts, "samples"), "row", "left")
    # Each document sends its beginning and samples to the one before it, and its samples to itself.
    before = F.struct(F.col("for_row").alias("row"), F.substring("text", F.lit(1), F.col("third")).alias("beginning"), F.col("samples").alias("next_samples"), F.lit(None).cast("array<int>").alias("samples"))
    itself = F.struct("row", F.lit(None).cast("string").alias("beginning"), F.lit(None).cast("array<int>").alias("next_samples"), "samples")
    sent = own.select(F.explode(F.array(before, itself)).alias("sent")).select("sent.*")
    sent = sent.groupBy("row").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("beginning", "next_samples", "samples")))
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third)
    edited = texts.join(sent, "row").withColumn("text", F.concat(kept, "beginning"))
    both = edited.join(samples(edited, "edited_samples"), "row", "left").withColumnsRenamed({"text": "edited", "id": "doc_id"})
    none = F.array().cast("array<int>")
    both = both.withColumns({c: F.coalesce(c, none) for c in ("samples", "edited_samples", "next_samples")})
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("samples")).alias("fingerprint"),
        fingerprint(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"),
    )
