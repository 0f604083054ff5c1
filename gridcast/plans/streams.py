"""Streaming jobs over the stored tables, run until all available input is
processed. Each run takes a fresh target and checkpoint folder under the
session's checkpoint folder; calling the streaming functions again with the
same folders resumes where the previous run stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import instant
from gridcast.operators import external as ex
from gridcast.session import work_dir
from gridcast.sources.store import MONTH, utc_month
from gridcast.sources.tables import read_table, static_fields, table_path
from gridcast.streaming import ingest as si
from gridcast.streaming import monitor as mo
from gridcast.streaming.common import file_stream, stream_source_path
from gridcast.streaming.landing import Landing


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stored table ``name`` read as a stream of its files."""
    path = table_path(base_dir, name)
    return file_stream(spark, spark.read.parquet(path).schema, stream_source_path(path))


def stream_ingest_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed archives as a stream, upserted per key into an empty target."""
    out = work_dir(spark, "archive-stream")
    target = si.ArchiveTarget(spark, f"{out}/target")
    return si.stream_ingest_archives(
        table_stream(spark, base_dir, "archives"), static_fields(spark, base_dir), target, f"{out}/checkpoint"
    )


def stream_ingest_archives_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive stream stopped halfway through its files and restarted after re-downloads landed.

    The result is the target as after one uninterrupted stream of all files;
    ``run`` tells whether a row's file was taken before the stop (1) or after (2).
    """
    out = work_dir(spark, "archive-restart")
    archives, static = read_table(spark, base_dir, "archives"), static_fields(spark, base_dir)
    landing, target = Landing(spark, f"{out}/landed"), si.ArchiveTarget(spark, f"{out}/target")
    landing.release(archives, archives.count() // 2)
    si.stream_ingest_archives(landing.stream(None), static, target, f"{out}/checkpoint")
    landing.release(archives.unionByName(read_table(spark, base_dir, "late_archives")))
    si.stream_ingest_archives(landing.stream(None), static, target, f"{out}/checkpoint", run=2)
    return target.read(with_run=True)


def compact_stream_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive stream's target compacted after its first files, and again after re-downloads landed.

    Per compaction: the archives taken so far, what readers of the target
    then see, and the data files they open before and after it.
    """
    out = work_dir(spark, "compacted-stream")
    static = static_fields(spark, base_dir)
    landing, target = Landing(spark, f"{out}/landed"), si.ArchiveTarget(spark, f"{out}/target")
    reports = []
    for run, name in enumerate(["archives", "late_archives"], 1):
        # Landed as several files, so that a run has several micro-batches.
        landing.release(read_table(spark, base_dir, name), files_written=4)
        si.stream_ingest_archives(landing.stream(), static, target, f"{out}/checkpoint", run)
        before = target.log.files()
        target.compact()
        seen = target.read().agg(F.count("*"), F.avg("t2m")).first()
        reports.append((run, spark.read.parquet(landing.path).count(), *seen, before, target.log.files()))
    return spark.createDataFrame(reports, "run int, files_taken long, rows long, t2m_mean double, files_before long, files_after long")


def stream_cell_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-cell row counts and latest times kept current over an observation stream."""
    out = work_dir(spark, "high-water-stream")
    return mo.stream_cell_high_water(table_stream(spark, base_dir, "observations"), f"{out}/log", f"{out}/checkpoint")


def stream_forecast_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running wind-error summary by model and lead as forecasts stream in.

    The observations that landed forecasts can meet, those within their valid
    times, are reduced to one row per cell-hour once and written next to the
    stream's checkpoint, so micro-batches read that table rather than
    re-aggregating the observations; it is partitioned by month so each
    micro-batch reads only the months its valid times fall in."""
    out = work_dir(spark, "verification-stream")
    observations = read_table(spark, base_dir, "observations")
    span = read_table(spark, base_dir, "model_forecasts").agg(F.min(ex.valid_time()).alias("lo"), F.max(ex.valid_time()).alias("hi")).first()
    if span["lo"] is not None:
        observations = observations.where(F.col("valid_time").between(instant(span["lo"]), instant(span["hi"])))
    observed = ex.observed_cell_hours(observations)
    observed.withColumn(MONTH, utc_month(spark, F.col("valid_time"))).write.partitionBy(MONTH).parquet(f"{out}/observed")
    observed = spark.read.parquet(f"{out}/observed")
    return mo.stream_forecast_verification(
        table_stream(spark, base_dir, "model_forecasts"), observed, f"{out}/summary", f"{out}/checkpoint"
    )


STREAM_CELL_HIGH_WATER_SQL = """
SELECT round_even(latitude, 2), round_even(longitude, 2), count(*), max(valid_time)
FROM observations GROUP BY 1, 2
"""


def _verification_sql() -> str:
    from gridcast.plans.external import MODEL_SKILL_BY_LEAD_SQL

    return MODEL_SKILL_BY_LEAD_SQL


STREAM_FORECAST_VERIFICATION_SQL = _verification_sql()
