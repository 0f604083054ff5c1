"""Mix sources of text to target weights.

Each source's words form one long run, cut into blocks of fixed length. The
mix is a row of shards with a fixed number of slots. Every shard draws how
many of its slots each source gets; a source's slots are numbered through
all shards and mapped to its blocks by a pseudorandom permutation, a new one
for every pass over the source. All draws follow from a seed, so reruns
agree, and every shard can be drawn on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import saved, sized, table

ship_by_value(__name__)

WORD = r"[^\x20\x09-\x0D]+"
# A word with the white space before it; the last one takes what follows, too.
SPACED_WORD = rf"[\x20\x09-\x0D]*+{WORD}(?:[\x20\x09-\x0D]++\z)?"
WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 8192
RUN_ROWS = 20_000
SEED = 20240229


def target_sizes(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``most`` times its size.

    What a full source cannot take is shared again among the others.
    """
    targets = [0.0] * len(sizes)
    left, open_ones = float(sum(sizes)), list(range(len(sizes)))
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if weights[i] * unit > most * sizes[i]]
        for i in full or open_ones:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
            left -= targets[i]
        open_ones = [i for i in open_ones if i not in full] if full else []
    return targets


def _seeded(*parts: int) -> np.random.Generator:
    return np.random.default_rng([SEED, *parts])


def draw(slots: np.ndarray, taken: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``taken`` slots, drawn from all ``slots``, fall to each source.

    The generator draws from fewer than a billion slots at once. Of more, each
    is taken by a chance of its own, and what that takes too many or leaves
    open, about the root of the number, is drawn from the taken or the others.
    """
    total = int(slots.sum())
    if total < 1_000_000_000:
        return rng.multivariate_hypergeometric(slots, taken, method="marginals")
    out = rng.binomial(slots, taken / total)
    excess = int(out.sum()) - taken
    if excess > 0:
        return out - draw(out, excess, rng)
    return out + draw(slots - out, -excess, rng) if excess else out


def shard_counts(slots: np.ndarray, shard: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's slots per source, and each source's slots in earlier shards.

    Halving the shards again and again gives every shard the multinomial
    draw it would have under the condition that the totals are ``slots``.
    """
    low, high = 0, -(-int(slots.sum()) // SHARD_SLOTS)
    before = np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        left = draw(slots, (middle - low) * SHARD_SLOTS, _seeded(low, high))
        if shard < middle:
            slots, high = left, middle
        else:
            before, slots, low = before + left, slots - left, middle
    return slots, before


def permuted(places: np.ndarray, size: int, source: int, turn: int) -> np.ndarray:
    """Map places below ``size`` to each other, one to one, in pseudorandom order.

    A Feistel network over the next even power of two; values beyond
    ``size`` go through it again until they fall inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = _seeded(source, turn, 7).integers(1, 1 << 62, 4, dtype=np.uint64)
    out = places.astype(np.uint64)
    wild = np.ones(len(out), bool)
    while wild.any():
        x = out[wild]
        left, right = x >> np.uint64(half), x & mask
        for key in keys:
            hashed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((hashed >> np.uint64(40)) & mask)
        out[wild] = (left << np.uint64(half)) | right
        wild = out >= size
    return out.astype(np.int64)


def _drawn_slots(slots: np.ndarray, blocks: np.ndarray):
    def run(frames):
        for frame in frames:
            for shard in frame["id"]:
                counts, before = shard_counts(slots, int(shard))
                order = _seeded(int(shard), 11).permutation(int(counts.sum()))
                at = 0
                for source in np.flatnonzero(counts):
                    number = before[source] + np.arange(counts[source])
                    turns, places = np.divmod(number, blocks[source])
                    drawn = np.concatenate([permuted(places[turns == t], int(blocks[source]), int(source), int(t)) for t in np.unique(turns)])
                    yield pd.DataFrame({"shard": shard, "slot": order[at : at + len(number)], "source_no": source, "block": drawn})
                    at += len(number)

    return run


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs (doc_id, text, source)`` with weights 1, 2, 3 repeating by source name.

    Returns two tables. Documents: ``doc_id, text_hash, size`` (words),
    ``source, source_no, source_size, target, first_word`` (place in its
    source's run). Slots: ``shard, slot, source_no, block``, the mix itself.
    Sources sort by code point, a null source last; null texts have no words.
    Repeated rows are documents of their own. An empty table gives two empty
    ones. One row per source reaches the driver.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = saved(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = target_sizes(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(totals))])
    blocks = [-(-x // BLOCK_WORDS) for x in sizes]
    slots = [min(round(t * b / x), MOST_PASSES * b) if x else 0 for t, b, x in zip(targets, blocks, sizes, strict=True)]

    layout = "source string, source_no int, source_size long, target double"
    named = [(r["source"], i, x, t) for i, (r, x, t) in enumerate(zip(totals, sizes, targets, strict=True))]
    sources = sized(spark.createDataFrame(named, layout).withColumnRenamed("source", "name"))

    # Runs of a few thousand documents get their places first, so that no
    # source is ordered in one task.
    runs = max(1, sum(r["n"] for r in totals) // RUN_ROWS)
    held = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(runs)))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy("source", "run").agg(F.sum("size").alias("words"))
    starts = starts.select(F.col("source").alias("name"), F.col("run").alias("of_run"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "run").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = held.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("run") == F.col("of_run")))
    placed = placed.select("doc_id", "text_hash", "size", "source", (F.col("start") + F.col("inside")).alias("first_word"))
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    shards = -(-sum(slots) // SHARD_SLOTS)
    drawn = spark.range(shards, numPartitions=max(1, min(shards, 2000))).mapInPandas(
        _drawn_slots(np.array(slots, np.int64), np.array(blocks, np.int64)), "shard long, slot long, source_no int, block long"
    )
    return saved(placed, "places"), drawn


def taken_blocks(placed: DataFrame, drawn: DataFrame) -> DataFrame:
    """How often the mix takes each part of each document.

    One row per document and block of its source: ``begin`` and ``end`` (the
    part's words, counted in the document from 0) and ``times``.
    """
    block = F.explode(F.expr(f"sequence(first_word div {BLOCK_WORDS}, (first_word + size - 1) div {BLOCK_WORDS})"))
    parts = placed.where("size > 0").select("doc_id", "text_hash", "source_no", "first_word", "size", block.alias("block"))
    times = drawn.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    start = F.col("block") * BLOCK_WORDS - F.col("first_word")
    # Drawn blocks grow with the input, so they are never broadcast.
    return parts.join(times.hint("merge"), ["source_no", "block"]).select(
        "doc_id", "text_hash", "source_no", "first_word", F.greatest(start, F.lit(0)).alias("begin"),
        F.least(start + BLOCK_WORDS, F.col("size")).alias("end"), "times",
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """How many words of each document a mix of its sources takes.

    One row per document: ``doc_id, size, source_size, target, taken``; see
    ``mix_sources`` for what counts as what.
    """
    placed, drawn = mix_sources(docs)
    taken = taken_blocks(placed, drawn).groupBy("source_no", "first_word").agg(F.sum((F.col("end") - F.col("begin")) * F.col("times")).alias("taken"))
    filled = placed.where("size > 0").join(taken, ["source_no", "first_word"], "left").unionByName(placed.where("size = 0"), allowMissingColumns=True)
    return filled.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document taken in full keeps its text, once for each time it is taken.
    Where the mix takes only some of its blocks, every run of adjacent blocks
    gets a row of its own, a passage of the text as it stands. Documents that
    the mix leaves out have no row.
    """
    placed, drawn = mix_sources(docs)
    copy = F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy")
    parts = taken_blocks(placed, drawn).select("*", copy)
    copies = parts.groupBy("source_no", "first_word", "doc_id", "text_hash", "copy").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"), F.sum(F.col("end") - F.col("begin")).alias("words")
    )
    copies = copies.join(placed.where("size > 0").select("source_no", "first_word", "size"), ["source_no", "first_word"])
    # A run begins where no other block ends, and ends where none begins.
    runs = F.arrays_zip(F.array_sort(F.array_except("begins", "ends")).alias("begin"), F.array_sort(F.array_except("ends", "begins")).alias("end"))
    copies = copies.select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), F.when(F.col("words") < F.col("size"), runs).alias("runs"))

    repeated = placed.groupBy("doc_id", "text_hash").count().where("count > 1").limit(1).count()
    own = docs.dropDuplicates(["doc_id", "text"]) if repeated else docs
    found = own.join(copies, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_hash")))

    def passages(words):
        return F.transform("runs", lambda x: F.array_join(F.slice(words, (x["begin"] + 1).cast("int"), (x["end"] - x["begin"]).cast("int")), ""))

    # The outer array holds one entry, so that a text is taken apart once for all its runs.
    words = F.array(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)))
    taken = F.when(F.col("runs").isNull(), F.array("text")).otherwise(F.flatten(F.transform(words, passages)))
    return found.withColumn("passage", F.explode(taken)).select(*(F.col("passage").alias("text") if x == "text" else found[x] for x in docs.columns))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a weighted mix takes of every document."""
    return words_taken(table(spark, base_dir, "documents"))
