"""Metric result sets: headered CSV folders, and the newest set of a folder.

A result set is a folder of CSV part files with a header line and no index
column, optionally split into ``key=value`` subfolders (one set per model,
or per phase, learning rate and epoch).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_metric_sets(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as headered CSV, one set per value of ``partition_by``."""
    writer = df.write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_metric_set(spark: SparkSession, path: str, schema: str, partition_by: list[str] | None = None) -> DataFrame:
    """Read a result set written by :func:`write_metric_sets`.

    ``schema`` names the data columns; partition columns are recovered from
    the folder names and put first.
    """
    keys = [f"{name} string" for name in partition_by or []]
    df = spark.read.option("header", True).schema(", ".join([schema, *keys])).csv(path)
    if partition_by:
        keys = [c for c in partition_by if c in df.columns]
        rest = [c for c in df.columns if c not in keys]
        df = df.select(*keys, *rest)
    return df


def latest_result_set(spark: SparkSession, results_dir: str) -> str | None:
    """Path of the newest result set under ``results_dir``, or None if empty.

    A result set is a top-level entry of the folder: a single CSV file or a
    folder of CSV parts. Its time is the latest modification time of its
    files, ties broken by path. Only file metadata is read (the binary file
    source prunes the content column), and one path reaches the driver.
    """
    root = results_dir.rstrip("/")
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .load(root)
            .select("path", "modificationTime")
        )
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    prefix = F.regexp_extract("path", r"^(.*?" + re.escape(root.split(":", 1)[-1]) + ")/", 1)
    rel = F.substring(F.col("path"), F.length(prefix) + F.lit(2), F.length("path"))
    sets = files.select(F.concat(prefix, F.lit("/"), F.split(rel, "/").getItem(0)).alias("set"), "modificationTime")
    newest = (
        sets.groupBy("set").agg(F.max("modificationTime").alias("t"))
        .orderBy(F.col("t").desc(), F.col("set").desc())
        .limit(1)
        .collect()
    )
    return newest[0]["set"] if newest else None


def read_latest_results(spark: SparkSession, results_dir: str, schema: str | None = None) -> DataFrame:
    """Rows of the newest result set under ``results_dir`` (none when empty).

    Partition folders inside the set (``model=...``) come back as columns.
    """
    latest = latest_result_set(spark, results_dir)
    if latest is None:
        return spark.createDataFrame([], schema or "value string")
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(latest)
