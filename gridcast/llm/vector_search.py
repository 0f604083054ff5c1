"""Nearest vectors by inner product, from randomly rotated one-bit codes.

Every vector is rotated at random and kept as the signs of its coordinates,
with its length and how well the signs stand for it. A query's inner product
with the signs, corrected by these two numbers, estimates the true one, and
the correction also bounds the error. Only vectors whose upper bound reaches
the k-th largest lower bound are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import saved, table
from gridcast.llm.vectors import matrix, usable_vectors

ship_by_value(__name__)

NEAREST = 20
QUERY_STEP = 20
BLOCK_ROWS = 16384
QUERY_ROWS = 16384
ERRORS = 3.5
FOUND = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the inner product of each direction with its signs'."""
    largest = np.abs(vectors).max(axis=1)
    turned = vectors / largest[:, None] @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]) / length
    return np.packbits(turned > 0, axis=1), length * largest, np.minimum(fit, 1.0)


def _coded(batches):
    for batch in batches:
        sizes = np.diff(batch.column("embedding").offsets.to_numpy())
        codes, lengths, fits = np.empty(len(batch), object), np.empty(len(batch)), np.empty(len(batch))
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            bits, lengths[own], fits[own] = encode(matrix(batch.column("embedding").take(pa.array(own))))
            codes[own] = [x.tobytes() for x in bits]
        for name, column in (("code", pa.array(codes, pa.binary())), ("length", pa.array(lengths)), ("fit", pa.array(fits)), ("size", pa.array(sizes, pa.int32()))):
            batch = batch.append_column(name, column)
        yield batch


def nearest_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of a block for each query: no row with a better bound is left out."""
    if not len(queries) or not len(rows):
        return FOUND.empty_table()
    wanted, vectors = matrix(queries["embedding"]), matrix(rows["embedding"])
    size = vectors.shape[1]
    packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
    signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
    # Bounds are in single precision, so they are relative to the longest row and to each query.
    length, fit = rows["length"].to_numpy(), rows["fit"].to_numpy()
    length = length / length.max()
    scale = (length / fit / np.sqrt(size)).astype(np.float32)
    error = (ERRORS * length * np.sqrt(1 - fit**2) / fit / np.sqrt(max(size - 1, 1))).astype(np.float32)
    turned = (wanted / np.abs(wanted).max(axis=1, keepdims=True) @ rotation(size)).astype(np.float32)
    norms = np.linalg.norm(turned, axis=1)
    ids, row_ids = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
    query_rows, query_ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
    found = []
    for begin in range(0, len(wanted), 256):
        some = slice(begin, begin + 256)
        estimates = turned[some] @ signs.T * scale
        errors = norms[some, None] * error
        lower = estimates - errors
        # One more than k, as the query itself may be among them.
        limit = np.partition(lower, -min(k + 1, len(rows)), axis=1)[:, -min(k + 1, len(rows))]
        near = estimates + errors >= limit[:, None]
        for i, q in enumerate(range(begin, min(begin + 256, len(wanted)))):
            close = np.flatnonzero(near[i])
            close = close[row_ids[close] != query_rows[q]]
            scores = (vectors[close] * wanted[q]).sum(axis=1)
            best = np.lexsort((ids[close], -scores))[:k]
            found.append((np.full(len(best), query_rows[q]), np.full(len(best), query_ids[q]), ids[close][best], scores[best]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], schema=FOUND)


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = NEAREST) -> DataFrame:
    """The k nearest of all ``vectors (vec_id, embedding)`` for each row that ``is_query`` holds for.

    One row per query and neighbour: ``query_id, rank, vec_id, score``, the
    largest inner product first and ties by smaller ``vec_id``. A query never
    finds its own row, but repeated rows find each other. Vectors that are
    null, empty, zero or not finite, and rows without a vec_id, take no part;
    vectors of different lengths are not compared. Queries meet all other
    rows block by block; other columns are left out.
    """
    layout = "row long, vec_id long, embedding array<{}>, code binary, length double, fit double, size int"
    usable = usable_vectors(vectors).where("vec_id is not null").withColumn("vec_id", F.col("vec_id").cast("long"))
    coded = usable.mapInArrow(_coded, layout.format(vectors.schema["embedding"].dataType.elementType.simpleString()))
    coded = saved(coded, "codes")
    queries = coded.where(is_query)
    blocks = -(-coded.count() // BLOCK_ROWS) or 1
    hands = -(-queries.count() // QUERY_ROWS) or 1
    spread = F.xxhash64("row", F.lit(1))
    rows = coded.withColumn("block", F.pmod(spread, F.lit(blocks))).withColumn("hand", F.explode(F.sequence(F.lit(0), F.lit(hands - 1))))
    asked = queries.withColumn("hand", F.pmod(spread, F.lit(hands)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    key = ["size", "block", "hand"]
    asked = asked.select(*key, "row", "vec_id", "embedding")
    found = asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(
        lambda q, r: nearest_in_block(q, r, k), "query_row long, query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each vector whose id is divisible by 20."""
    return nearest_vectors(table(spark, base_dir, "embeddings"), f"vec_id % {QUERY_STEP} = 0")
