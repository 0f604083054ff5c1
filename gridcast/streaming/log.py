"""Parquet logs that streams append to, and that can be rewritten smaller.

A log's readers and its stream keep one path. A rewrite goes to a folder of
its own; once that is complete, one small file names it, and readers and
later appends move there. A rewrite that fails midway is never seen. Rewrite
a log between two runs of its stream, not during one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.store import ROWS_PER_FILE
from gridcast.streaming.common import read_log


class CompactableLog:
    """An append-only log at ``path``, rewritten now and then."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def folders(self) -> list[str]:
        """Where the log has been kept, oldest first. Only the last is in use; the owner may clear the others."""
        named = read_log(self.spark, f"{self.path}-rewritten/named")
        # One row per rewrite.
        later = [] if named is None else [r["folder"] for r in named.orderBy("rewrite").collect()]
        return [self.path, *(f"{self.path}-rewritten/{folder}" for folder in later)]

    def read(self) -> DataFrame | None:
        return read_log(self.spark, self.folders()[-1])

    def append(self, rows: DataFrame, partition_by: list[str] | None = None) -> None:
        rows.write.mode("append").partitionBy(*partition_by or []).parquet(self.folders()[-1])

    def files(self) -> int:
        """Data files that a reader opens."""
        rows = self.read()
        return 0 if rows is None else len(rows.inputFiles())

    def rewrite(self, rows: DataFrame, part: Column | None = None, partition_by: list[str] | None = None) -> None:
        """Replace the log by ``rows``, which were reduced from it.

        They go to as few files as ``ROWS_PER_FILE`` allows, whatever the
        number of appends before; with ``partition_by``, that holds for each
        partition, and ``part`` is what spreads a partition's rows over files.
        """
        keys = partition_by or []
        part = F.xxhash64(*rows.columns) if part is None else part
        sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("wanted"))
        sizes = sizes.select(*[F.col(k).alias(f"of_{k}") for k in keys], "wanted")
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
        # One row per partition of the log.
        dealt = rows.join(F.broadcast(sizes), same).withColumn("file", F.pmod(part, F.greatest("wanted", F.lit(1))))
        folder, number = uuid.uuid4().hex, len(self.folders())
        dealt.repartition(*keys, "file").select(*rows.columns).write.partitionBy(*keys).parquet(f"{self.path}-rewritten/{folder}")
        named = self.spark.range(1).select(F.lit(number).alias("rewrite"), F.lit(folder).alias("folder"))
        named.coalesce(1).write.mode("append").parquet(f"{self.path}-rewritten/named")
