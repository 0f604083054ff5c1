"""Helpers shared by the corpus operators: tables, written intermediates, links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.joins import bounded
from gridcast.session import work_dir

BATCH_BYTES = 8 << 20
SMALL_BATCH_BYTES = 2 << 20


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def texts_for_python(docs: DataFrame, *columns: str | Column, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Columns of ``docs`` for a Python stage, sent in batches of a few megabytes.

    The session's limit of bytes in a batch is lowered, since long texts
    would otherwise fill a worker's memory by their number of rows alone. A worker keeps
    what its largest batches took, so steps that remember much take small ones.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes)
    return docs.select(*columns)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later stages read the files, so a lost executor costs only its own tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame) -> DataFrame:
    """A written table as a join side: broadcast if its count is small enough, else shuffled."""
    return bounded(df, df.count())


def components(links: DataFrame, max_rounds: int = 40) -> DataFrame:
    """Connected components of undirected links ``(a, b)``.

    Returns ``(node, root)`` for every node of a link; the root is the
    smallest node of its component. Each round hangs every node's larger
    neighbours, then its smaller ones, under its smallest neighbour, until
    only stars are left. A hub's links are aggregated before they are
    shuffled and never gathered in one group.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = saved(edges, "links")
    state = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.col("n")).alias("low"))
        large = both.where("b > a").join(low, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        hung = large.join(low, F.col("a") == F.col("n"))
        small = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("n", "low"))
        edges = saved(small.where("a <> b").distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
