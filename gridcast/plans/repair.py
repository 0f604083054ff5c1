"""Repair gaps in the stored series by interpolating in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS
from gridcast.operators.external import observed_cell_hours
from gridcast.operators.grid import build_grid
from gridcast.plans.sql_fragments import AXES_CTES
from gridcast.sources.tables import observations

HOUR_MICROS = 3_600_000_000


def interpolated(obs: DataFrame) -> DataFrame:
    """Values missing between two present ones of the same cell and variable.

    Each present value looks ahead to the next one; the times of the axis that
    lie between them are the gap. So only gaps are generated, never the dense
    grid, and a window holds one cell's series of distinct hours.
    """
    grid = build_grid(obs)
    present = (
        observed_cell_hours(obs).join(grid.times_b(), "valid_time")
        .select("latitude", "longitude", "pos", F.unix_micros("valid_time").alias("at"),
                F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"o.{v}").alias("value")) for v in MODEL_VARS])).alias("m"))
        .select("latitude", "longitude", "pos", "at", "m.*").where("value IS NOT NULL")
    )
    series = Window.partitionBy("latitude", "longitude", "variable").orderBy("pos")
    ahead = present.select("*", *[F.lead(c).over(series).alias(f"next_{c}") for c in ("pos", "at", "value")])
    gaps = ahead.where("next_pos > pos + 1").withColumn("pos", F.explode(F.expr("sequence(pos + 1, next_pos - 1)")))
    share = (F.unix_micros("valid_time") - F.col("at")) / (F.col("next_at") - F.col("at"))
    return gaps.join(grid.times_b(), "pos").select(
        "valid_time", "latitude", "longitude", "variable",
        (F.col("value") + (F.col("next_value") - F.col("value")) * share).alias("value"),
        ((F.col("next_at") - F.col("at")) / F.lit(HOUR_MICROS)).alias("gap_hours"),
    )


def interpolate_missing_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired values of the stored observations, one row per time, cell and variable."""
    return interpolated(observations(spark, base_dir))


INTERPOLATE_MISSING_HOURS_SQL = "WITH " + AXES_CTES + """,
v AS (SELECT lat, lon, valid_time, variable, value
      FROM (SELECT lat, lon, valid_time, t2m, u10, v10, msl FROM best) UNPIVOT (value FOR variable IN (t2m, u10, v10, msl))),
m AS (SELECT t.valid_time, c.lat, c.lon, x.variable
      FROM times t CROSS JOIN (SELECT DISTINCT lat, lon FROM obs) c CROSS JOIN (SELECT unnest(['t2m', 'u10', 'v10', 'msl']) AS variable) x
      ANTI JOIN v ON v.valid_time = t.valid_time AND v.lat = c.lat AND v.lon = c.lon AND v.variable = x.variable),
b AS (SELECT m.*, p.valid_time AS t0, p.value AS v0 FROM m ASOF JOIN v p
      ON p.lat = m.lat AND p.lon = m.lon AND p.variable = m.variable AND m.valid_time >= p.valid_time),
a AS (SELECT b.*, n.valid_time AS t1, n.value AS v1 FROM b ASOF JOIN v n
      ON n.lat = b.lat AND n.lon = b.lon AND n.variable = b.variable AND b.valid_time <= n.valid_time)
SELECT valid_time, lat, lon, variable, v0 + (v1 - v0) * date_diff('second', t0, valid_time) / date_diff('second', t0, t1),
       date_diff('second', t0, t1) / 3600
FROM a
"""
