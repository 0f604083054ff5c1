"""Streaming ingest of landed archives into a keyed target.

Each micro-batch of landed archive files is parsed, snapped and enriched as
in batch ingest and reduced to one candidate per key, carrying the file path
and line it came from. The target is a merge-on-read table: candidates are
appended (partitioned by month) only when they beat the key's current
winner, and the table's rows are the winning candidate per key -- smallest
path, then earliest line -- which does not depend on the order files arrive
in, and is unchanged by a micro-batch being replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import STORED_COLUMNS, instant
from gridcast.operators.stats import static_per_cell
from gridcast.sources.store import FILES_PER_MONTH, KEY, MONTH, in_months, utc_month
from gridcast.streaming.common import run_available
from gridcast.streaming.log import CompactableLog


class ArchiveTarget:
    """Winning candidate per key over an append-only candidate log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CompactableLog(spark, path)

    def candidates(self) -> DataFrame | None:
        return self.log.read()

    def read(self, with_run: bool = False) -> DataFrame:
        """One row per key; ``with_run`` adds the run that took in the row's file."""
        columns = STORED_COLUMNS + ["run"] * with_run
        log = self.candidates()
        if log is None:
            schema = (
                "valid_time timestamp, latitude double, longitude double, u10 double, v10 double, "
                "t2m double, d2m double, msl double, sp double, z double, lsm double, run int"
            )
            return self.spark.createDataFrame([], schema).select(*columns)
        rank = F.struct("path", "line_no", *[c for c in STORED_COLUMNS if c not in KEY], "run")
        best = log.groupBy(*KEY).agg(F.min(rank).alias("r"))
        return best.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in columns if c not in KEY]).select(*columns)

    def upsert(self, batch: DataFrame, batch_id: int, run: int = 1) -> None:
        """Append the batch's candidates that beat the stored winner of their key."""
        cands = batch.persist()
        span = cands.agg(F.min("valid_time").alias("lo"), F.max("valid_time").alias("hi")).first()
        if span["lo"] is None:
            cands.unpersist()
            return
        log = self.candidates()
        if log is not None:
            current = (
                log.where(in_months(span["lo"], span["hi"]))
                .where(F.col("valid_time").between(instant(span["lo"]), instant(span["hi"])))
                .groupBy(*KEY).agg(F.min(F.struct("path", "line_no")).alias("w"))
            )
            joined = cands.join(current, KEY, "left")
            cands_new = joined.where(
                F.col("w").isNull() | (F.struct("path", "line_no") < F.col("w"))
            ).drop("w")
        else:
            cands_new = cands
        out = cands_new.select(
            *STORED_COLUMNS, "path", "line_no",
            utc_month(self.spark, F.col("valid_time")).alias(MONTH),
            F.lit(int(batch_id)).alias("batch_id"), F.lit(run).alias("run"),
        )
        out = out.repartition(MONTH, F.pmod(F.hash("latitude", "longitude"), F.lit(FILES_PER_MONTH)))
        self.log.append(out, [MONTH])
        cands.unpersist()

    def winners(self) -> DataFrame:
        """The log's rows without the candidates that others have replaced."""
        log = self.candidates()
        others = [c for c in log.columns if c not in KEY and c not in ("path", "line_no")]
        best = log.groupBy(*KEY).agg(F.min(F.struct("path", "line_no", *others)).alias("r")).select(*KEY, "r.*")
        return best.withColumn(MONTH, F.col(MONTH).cast("string"))

    def compact(self) -> None:
        """Merge the target's files and leave replaced candidates behind; its rows stay the same.

        Run it between two runs of the stream, which then goes on from its
        checkpoint. A compaction that fails midway changes nothing.
        """
        if self.candidates() is not None:
            self.log.rewrite(self.winners(), F.xxhash64(*KEY), [MONTH])

    def compacted_to(self, path: str) -> ArchiveTarget:
        """A copy of the target at ``path`` with the winning candidate of each key
        only. This one is left as it is."""
        best = self.winners()
        best = best.repartition(MONTH, F.pmod(F.hash("latitude", "longitude"), F.lit(FILES_PER_MONTH)))
        best.write.partitionBy(MONTH).parquet(path)
        return ArchiveTarget(self.spark, path)


def stream_ingest_archives(archive_stream: DataFrame, static: DataFrame, target: ArchiveTarget, checkpoint: str, run: int = 1) -> DataFrame:
    """Run the archive stream until all landed files are processed, upserting
    every micro-batch into ``target``; returns the target's rows. ``run`` is
    a number that the rows taken in now remember."""
    from gridcast.plans.ingest import landed_candidates

    dim = static_per_cell(static).persist()
    n_cells = dim.count()

    def handle(batch: DataFrame, batch_id: int) -> None:
        target.upsert(landed_candidates(batch, dim, n_cells), batch_id, run)

    run_available(archive_stream.writeStream.foreachBatch(handle), checkpoint)
    dim.unpersist()
    return target.read()
