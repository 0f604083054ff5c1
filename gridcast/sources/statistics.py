"""Monthly statistics per cell, kept current from appended observations alone.

The table holds mergeable moments: the number of values, their mean and the
sum of squared deviations, with the least and greatest value. Moments of new
rows and of the stored ones combine exactly, so an append reads the new rows
and the months they fall in, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS, nan_to_null, snap
from gridcast.sources.store import utc_month
from gridcast.sources.versions import VersionedTable

GROUP = ["latitude", "longitude", "month", "variable"]
MOMENTS = ["n", "mean", "squares", "low", "high"]


def monthly_moments(obs: DataFrame, variables: list[str] = MODEL_VARS) -> DataFrame:
    """Moments per cell, UTC month and variable; null and NaN are skipped, rows without a time left out."""
    cells = obs.where(F.col("valid_time").isNotNull()).select(
        snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
        utc_month(obs.sparkSession, F.col("valid_time")).alias("month"), *[nan_to_null(v).alias(v) for v in variables],
    )
    wide = cells.groupBy("latitude", "longitude", "month").agg(*[
        F.struct(
            F.lit(v).alias("variable"), F.count(v).alias("n"), F.avg(v).alias("mean"),
            (F.var_pop(v) * F.count(v)).alias("squares"), F.min(v).alias("low"), F.max(v).alias("high"),
        ).alias(v)
        for v in variables
    ])
    return wide.select("latitude", "longitude", "month", F.explode(F.array(*variables)).alias("m")).select(*GROUP[:3], "m.*").where("n > 0")


def merged_moments(a: DataFrame, b: DataFrame) -> DataFrame:
    """Moments of the values behind ``a`` and ``b`` together; each has one row per group."""
    both = a.select(*GROUP, *[F.col(c).alias(f"a_{c}") for c in MOMENTS]).join(b.select(*GROUP, *MOMENTS), GROUP, "full")
    n = F.col("a_n") + F.col("n")
    apart = F.col("mean") - F.col("a_mean")
    merged = F.struct(
        n.alias("n"), (F.col("a_mean") + apart * F.col("n") / n).alias("mean"),
        (F.col("a_squares") + F.col("squares") + apart * apart * F.col("a_n") * F.col("n") / n).alias("squares"),
        F.least("a_low", "low").alias("low"), F.greatest("a_high", "high").alias("high"),
    )
    only_a, only_b = F.struct(*[F.col(f"a_{c}").alias(c) for c in MOMENTS]), F.struct(*MOMENTS)
    return both.select(*GROUP, F.when(F.col("n").isNull(), only_a).when(F.col("a_n").isNull(), only_b).otherwise(merged).alias("m")).select(*GROUP, "m.*")


class MonthlyStatistics:
    """The statistics table at ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.table = spark, VersionedTable(spark, path)

    def update(self, appended: DataFrame) -> None:
        """Take in observations that were appended to the record."""
        new = monthly_moments(appended).persist()
        months = [r["month"] for r in new.select("month").distinct().collect()]
        if months:
            known = self.table.read(months)
            self.table.write(new if known is None else merged_moments(known, new), self.table.version() + 1, F.col("month"))
        new.unpersist()

    def read(self) -> DataFrame:
        """Per cell, month (its first day) and variable: ``n``, ``mean`` and population deviation ``std``."""
        rows = self.table.read()
        if rows is None:
            return self.spark.createDataFrame([], "latitude double, longitude double, month date, variable string, n bigint, mean double, std double")
        same = F.col("low") == F.col("high")
        return rows.select(
            "latitude", "longitude", F.to_date(F.concat("month", F.lit("-01"))).alias("month"), "variable", "n",
            F.when(same, F.col("low")).otherwise(F.col("mean")).alias("mean"),
            F.when(same, 0.0).otherwise(F.sqrt(F.col("squares") / F.col("n"))).alias("std"),
        )
