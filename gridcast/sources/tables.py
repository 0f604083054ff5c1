"""Access to the stored tables under a base directory.

Every stored table is one Parquet dataset named ``<base_dir>/<name>.parquet``.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def static_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "static_fields")


def model_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_forecasts")
