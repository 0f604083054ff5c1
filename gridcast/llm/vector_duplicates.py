"""Near-duplicate vectors through an inverted multi-index.

The two halves of a vector have codebooks of their own; a vector's cell is
its nearest entry in each. Where a vector can have neighbours is decided on
both halves: every entry has a least distance at which its cells begin, and
the pairs of entries are visited from the nearest on, up to the distance
that reaches the target recall for neighbours that are only just near
enough. Cells visited by a vector are then compared with it in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import components, saved, sized, table
from gridcast.llm.vectors import matrix, usable_vectors

ship_by_value(__name__)

COSINE = 0.95
RECALL = 0.9995
LINKS = 20_000
SAMPLE_ROWS = 20_000
CELL_ROWS = 64
MOST_ENTRIES = 1024
BLOCK_ROWS = 2048
# Vectors whose links among all others are measured, the fewest links to go by, and rows handled at a time.
ASKED_ROWS = 8192
LEAST_LINKS = 2000
STEP_ROWS = 512
# The squared distance at which links end: with this reach none can be lost.
MOST_REACH = 2 - 2 * COSINE + 1e-9


def directions(column) -> np.ndarray:
    rows = matrix(column)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(axis=1)[:, None] - 2 * rows @ entries.T + (entries**2).sum(axis=1), 0)


def fit_codebook(rows: np.ndarray, entries: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from spread-out starts on the sample."""
    rng = np.random.default_rng(17)
    rows = np.unique(rows, axis=0)
    book = rows[rng.choice(len(rows), min(entries, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(rows, book).argmin(axis=1)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(book))[:, None]
        book = np.where(counts > 0, sums / np.maximum(counts, 1), book)
    return np.unique(book, axis=0)


def least_distances(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row, and the squared distance at which every entry's cells begin at least."""
    squares = squared_distances(rows, book)
    nearest = squares.argmin(axis=1)
    apart = np.sqrt(squared_distances(book, book))[nearest]
    beyond = (squares - squares[np.arange(len(rows)), nearest][:, None]) / np.maximum(2 * apart, 1e-12)
    beyond[np.arange(len(rows)), nearest] = 0
    return nearest, np.maximum(beyond, 0) ** 2


def visited_cells(first: np.ndarray, second: np.ndarray, reach: float) -> np.ndarray:
    """Cells as ``i * len(second) + j``, nearest first, as long as they begin within ``reach``."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[rows], second[columns]
    ends = np.searchsorted(b, reach - a[a <= reach], side="right")
    i = np.repeat(np.arange(len(ends)), ends)
    j = np.arange(len(i)) - np.repeat(np.cumsum(ends) - ends, ends)
    order = np.argsort(a[i] + b[j], kind="stable")
    return (rows[i] * len(second) + columns[j])[order]


def reach_for(unit: np.ndarray, first: np.ndarray, second: np.ndarray) -> float:
    """How far away the cells of neighbours begin, for the share RECALL of neighbours.

    Measured on the true links of the sample, found by comparing all of it in
    blocks. Where it has fewer than LINKS, the reach is the distance at
    which links end, so that none can be lost.
    """
    most, half, found = 2 - 2 * COSINE, unit.shape[1] // 2, []
    (i, a), (j, b) = least_distances(unit[:, :half], first), least_distances(unit[:, half:], second)
    for start in range(0, len(unit), STEP_ROWS):
        own, other = np.nonzero(unit[start : start + STEP_ROWS] @ unit.T >= COSINE)
        own += start
        apart = own != other
        found.append((a[own, i[other]] + b[own, j[other]])[apart])
    begins = np.concatenate(found) if found else np.zeros(0)
    return float(min(np.quantile(begins, RECALL, method="higher"), most) if len(begins) >= LINKS else most) + 1e-9


def _by_size(batches):
    """Rows with vectors of one length, a bounded number at a time."""
    for batch in batches:
        for size in batch.column("size").unique().to_pylist():
            own = batch.filter(pc.equal(batch.column("size"), size))
            for start in range(0, len(own), STEP_ROWS):
                yield size, own.slice(start, STEP_ROWS)


def _begins(asked):
    """For every link from a row to a vector asked for: where that vector's cell begins, seen from the row."""

    def run(batches):
        for size, own in _by_size(batches):
            if size not in asked.value:
                continue
            rows, unit, first, second = asked.value[size]
            vectors, half = directions(own.column("embedding")), size // 2
            near = vectors @ unit.T >= COSINE
            near &= own.column("row").to_numpy()[:, None] != rows
            linked = np.flatnonzero(near.any(axis=1))
            if len(linked):
                i, j = (squared_distances(unit[:, part], book).argmin(axis=1) for part, book in ((slice(half), first), (slice(half, None), second)))
                a, b = least_distances(vectors[linked, :half], first)[1], least_distances(vectors[linked, half:], second)[1]
                row, other = np.nonzero(near[linked])
                begins = a[row, i[other]] + b[row, j[other]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(begins), size, np.int32)), pa.array(begins)], ["size", "begins"])

    return run


def _placed(books):
    def run(batches):
        for size, own in _by_size(batches):
            unit, half = directions(own.column("embedding")), size // 2
            first, second, reach = books.value[size]
            (i, a), (j, b) = least_distances(unit[:, :half], first), least_distances(unit[:, half:], second)
            visits = [visited_cells(x, y, reach) for x, y in zip(a, b, strict=True)]
            yield own.append_column("cell", pa.array(i * len(second) + j, pa.int64())).append_column("visits", pa.array(visits, pa.list_(pa.int64())))

    return run


LINKED = pa.schema([("row", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])


def linked_in_block(visitors: pa.Table, members: pa.Table) -> pa.Table:
    """Count each visitor's links to members, and join all that links connect to one of them."""
    if not len(visitors) or not len(members):
        return LINKED.empty_table()
    near = directions(visitors["embedding"]) @ directions(members["embedding"]).T >= COSINE
    visitor, member = visitors["row"].to_numpy(), members["row"].to_numpy()
    near &= visitor[:, None] != member
    links = near @ members["copies"].to_numpy()
    roots, others = visitor.copy(), member.copy()
    while True:
        before = others.copy()
        roots = np.minimum(roots, np.where(near, others, np.iinfo(np.int64).max).min(axis=1))
        others = np.minimum(others, np.where(near, roots[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (before == others).all():
            break
    joined = others != member
    columns = [np.concatenate(x) for x in ((visitor, member[joined]), (roots, others[joined]), (links, np.zeros(int(joined.sum()), np.int64)))]
    return pa.table(columns, schema=LINKED)


def _codebooks(texts: DataFrame, rows: int) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """Codebooks and reach for each vector length, from a sample of at most about SAMPLE_ROWS rows.

    The more rows there are, the fewer of a vector's neighbours are in the
    sample with it. Where the sample's own links are too few to go by, those
    between ASKED_ROWS of it and all rows are measured.
    """
    share = max(1, rows // SAMPLE_ROWS)
    sample = texts.where(F.pmod(F.xxhash64("row"), F.lit(share)) == 0).select("row", "embedding").toArrow()
    vectors, numbers = sample["embedding"].combine_chunks(), sample["row"].to_numpy()
    entries = int(min(MOST_ENTRIES, max(4, (rows / CELL_ROWS) ** 0.5)))
    lengths = np.diff(vectors.offsets.to_numpy())
    books, asked = {}, {}
    for (size,) in texts.select(F.size("embedding")).distinct().collect():
        own = np.flatnonzero(lengths == size)
        unit = directions(vectors.take(pa.array(own))) if len(own) else np.ones((1, size)) / size**0.5
        first, second = fit_codebook(unit[:, : size // 2], entries), fit_codebook(unit[:, size // 2 :], entries)
        books[size] = first, second, reach_for(unit, first, second)
        if share > 1 and len(own) and books[size][2] >= MOST_REACH:
            some = np.random.default_rng(17).permutation(len(own))[:ASKED_ROWS]
            asked[size] = numbers[own[some]], unit[some], first, second
    if asked:
        shipped = texts.sparkSession.sparkContext.broadcast(asked)
        begins = texts.select("row", F.size("embedding").alias("size"), "embedding").mapInArrow(_begins(shipped), "size int, begins double")
        measured = begins.groupBy("size").agg(F.count("*").alias("links"), F.percentile_approx("begins", RECALL, 100_000).alias("reach"))
        for size, links, reach in measured.where(F.col("links") >= LEAST_LINKS).collect():
            books[size] = *books[size][:2], min(reach + 1e-9, MOST_REACH)
    return books


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """Link ``vectors (vec_id, embedding)`` with a cosine of 0.95 or more.

    As many links are found as reach the share RECALL of those measured; all
    of them if too few could be measured to go by.

    One row per vector: ``vec_id, n_links`` (others linked directly),
    ``component_id`` (smallest vec_id that links reach, its own included) and
    ``kept`` (vec_id = component_id). Equal vectors are compared once and
    counted as often as they occur, so repeated rows link with each other.
    Vectors that are null, empty, zero or not finite link with nothing; so do
    vectors of different lengths. Other columns are left out.
    """
    spark = vectors.sparkSession
    every = saved(vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("print"), F.hash("embedding").alias("second")), "vectors")
    usable = usable_vectors(every)
    same = usable.groupBy(F.xxhash64("embedding").alias("print"), F.hash("embedding").alias("second"))
    distinct = same.agg(F.min("row").alias("row"), F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    distinct = saved(distinct, "distinct-vectors")

    rows = distinct.count()
    books = spark.sparkContext.broadcast(_codebooks(distinct, rows))
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    own = distinct.select("row", "copies", F.size("embedding").alias("size"), "embedding")
    layout = f"row long, copies long, size int, embedding array<{kind}>, cell long, visits array<long>"
    placed = own.mapInArrow(_placed(books), layout)
    placed = saved(placed, "cells")

    # Large cells are dealt into blocks, and so are their visitors.
    visits = placed.select("size", "row", "embedding", F.explode("visits").alias("cell"))
    counts = placed.groupBy("size", "cell").agg((F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    comers = visits.groupBy("size", "cell").agg((F.count("*") / BLOCK_ROWS).cast("int").alias("hands"))
    dealt = sized(saved(counts.join(comers, ["size", "cell"]), "cell-sizes"))
    block, hand = (F.pmod(F.xxhash64("row", F.lit(1)), F.col(x) + 1).cast("int") for x in ("blocks", "hands"))
    all_blocks, all_hands = (F.explode(F.sequence(F.lit(0), F.col(x))) for x in ("blocks", "hands"))
    key = ["size", "cell", "block", "hand"]
    members = placed.drop("visits").join(dealt, ["size", "cell"]).select("*", block.alias("block"), all_hands.alias("hand")).select(*key, "row", "copies", "embedding").toDF(*key, "row", "copies", "embedding")
    visitors = visits.join(dealt, ["size", "cell"]).select("*", hand.alias("hand"), all_blocks.alias("block")).select(*key, "row", "embedding").toDF(*key, "row", "embedding")
    found = visitors.groupBy(*key).cogroup(members.groupBy(*key)).applyInArrow(linked_in_block, "row long, root long, links long")
    found = saved(found, "vector-links")

    roots = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    joined = distinct.join(links, "row", "left").join(roots, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row"))
    joined = saved(joined.select("print", "second", "root", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "roots")
    first = joined.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    classes = joined.drop("vec_id").join(first, "root").drop("root")
    out = every.join(classes, ["print", "second"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links among all embeddings."""
    return linked_vectors(table(spark, base_dir, "embeddings"))
