"""Streaming monitors: per-cell high-water marks and running verification
of external forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import instant, snap
from gridcast.operators import external as ex
from gridcast.sources.store import MONTH, in_months
from gridcast.sources.versions import VersionedTable
from gridcast.streaming.common import run_available
from gridcast.streaming.log import CompactableLog


def _latest_per_key(log: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


def stream_cell_high_water(obs_stream: DataFrame, log_path: str, checkpoint: str) -> DataFrame:
    """Per snapped cell, the running row count and latest valid time.

    A stateful streaming aggregation (state kept per cell in the checkpoint)
    emits updated cells each micro-batch; they are appended to a log tagged
    with the batch id, and the result is each cell's latest entry.
    """
    log = CompactableLog(obs_stream.sparkSession, log_path)
    agg = obs_stream.select(
        snap("latitude").alias("latitude"), snap("longitude").alias("longitude"), "valid_time"
    ).groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.max("valid_time").alias("last_time")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.withColumn("batch_id", F.lit(int(batch_id))))

    run_available(agg.writeStream.outputMode("update").foreachBatch(handle), checkpoint)
    rows = log.read()
    if rows is None:
        return log.spark.createDataFrame([], "latitude double, longitude double, rows bigint, last_time timestamp")
    return _latest_per_key(rows, ["latitude", "longitude"], ["rows", "last_time"])


def compact_cell_high_water(spark: SparkSession, log_path: str) -> None:
    """Keep only each cell's latest entry in the log of ``stream_cell_high_water``.

    Run it between two runs of the stream. What the log says about a cell
    stays the same, and its size is bounded by the number of cells again.
    """
    log = CompactableLog(spark, log_path)
    rows = log.read()
    if rows is not None:
        log.rewrite(_latest_per_key(rows, ["latitude", "longitude"], ["rows", "last_time", "batch_id"]))


SUM_COLUMNS = ["pairs", "s_du2", "s_dv2", "s_adu", "s_adv", "s_du", "s_dv"]


def partial_wind_sums(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Additive per-key sums from which pooled wind scores are finished."""
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.sum(F.col("du") * F.col("du")).alias("s_du2"),
        F.sum(F.col("dv") * F.col("dv")).alias("s_dv2"),
        F.sum(F.abs("du")).alias("s_adu"),
        F.sum(F.abs("dv")).alias("s_adv"),
        F.sum("du").alias("s_du"),
        F.sum("dv").alias("s_dv"),
    )


def finish_wind_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Pooled scores per key, next to the sums they come from."""
    total = sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
    n = F.col("pairs")
    return total.select(
        *keys, *SUM_COLUMNS,
        F.sqrt(F.col("s_du2") / n + F.col("s_dv2") / n).alias("rmse"),
        (F.col("s_adu") / n + F.col("s_adv") / n).alias("mae"),
        (F.col("s_du") / n).alias("bias_u10"),
        (F.col("s_dv") / n).alias("bias_v10"),
    )


def stream_forecast_verification(forecast_stream: DataFrame, observed: DataFrame, summary_path: str, checkpoint: str) -> DataFrame:
    """Running pooled wind scores per model and lead as forecasts land.

    Every micro-batch replaces the summary table at ``summary_path``, which
    ``verification_summary`` reads at any time, also while the stream runs.

    ``observed`` is the fixed table of one observation per cell-hour,
    optionally partitioned by ``month``. Each micro-batch is paired with the
    observations of its valid-time range only (month partitions pruned and a
    range filter pushed into the scan), reduced to additive sums per
    model and lead, and added to those of the newest summary. So the summary
    equals the batch result whatever the arrival order or batch sizes. Its
    version is the batch id, so a replayed batch counts once.
    """
    keys = ["model", "lead_hours"]
    spark = forecast_stream.sparkSession
    summary = VersionedTable(spark, summary_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= summary.version():
            return
        f = batch.persist()
        span = f.agg(
            F.min(ex.valid_time()).alias("lo"), F.max(ex.valid_time()).alias("hi")
        ).first()
        if span["lo"] is not None:
            obs_range = observed
            if MONTH in observed.columns:
                obs_range = obs_range.where(in_months(span["lo"], span["hi"]))
            obs_range = obs_range.where(F.col("valid_time").between(instant(span["lo"]), instant(span["hi"])))
            fx = f.select(
                "model", "init_time", "lead_hours", ex.valid_time().alias("valid_time"),
                snap("latitude").alias("latitude"), snap("longitude").alias("longitude"), "u10", "v10",
            )
            aligned = fx.join(obs_range, ["valid_time", "latitude", "longitude"]).select(
                "model", "lead_hours", "u10", "v10",
                F.col("o.u10").alias("obs_u10"), F.col("o.v10").alias("obs_v10"),
            )
            sums = partial_wind_sums(ex.wind_pairs(aligned), keys)
            known = summary.read()
            if known is not None:
                sums = sums.unionByName(known.select(*keys, *SUM_COLUMNS))
            # One row per model and lead: a single small file.
            summary.write(finish_wind_sums(sums, keys).coalesce(1), batch_id)
        f.unpersist()

    run_available(forecast_stream.writeStream.foreachBatch(handle), checkpoint)
    return verification_summary(spark, summary_path)


def verification_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The newest complete summary that a verification stream has written."""
    layout = "model string, lead_hours int, pairs bigint, rmse double, mae double, bias_u10 double, bias_v10 double"
    rows = VersionedTable(spark, summary_path).read()
    empty = spark.createDataFrame([], layout)
    return empty if rows is None else rows.select(*empty.columns)
