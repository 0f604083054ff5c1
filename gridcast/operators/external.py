"""Verification of external model forecasts against stored observations.

A forecast row ``(model, init_time, lead_hours, cell)`` is valid at
``init_time + lead_hours``. Observations are reduced to one row per
cell-hour first (the greatest ``(t2m, u10, v10, msl)``, nulls lowest, NaN as
null); that aggregation leaves the rows hash-partitioned on the join key, so
only the forecast side is shuffled for the pairing join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS, best_struct, instant, nan_to_null, snap


def observed_cell_hours(obs: DataFrame) -> DataFrame:
    """One row per snapped ``(valid_time, latitude, longitude)`` with ``obs``."""
    return (
        obs.select("valid_time", snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
                   best_struct(MODEL_VARS).alias("o"))
        .groupBy("valid_time", "latitude", "longitude")
        .agg(F.max("o").alias("o"))
    )


def valid_time(init: str = "init_time", lead: str = "lead_hours") -> F.Column:
    return F.timestamp_add("HOUR", F.col(lead), F.col(init))


def align_model_forecasts(forecasts: DataFrame, obs: DataFrame) -> DataFrame:
    """Each forecast row (repeats kept) paired with the observation at its
    valid time and snapped cell; forecasts without an observation drop out.

    Only observations inside the forecasts' valid-time span are read: the
    span is two scalars from one aggregate over the forecasts, and the range
    filter is pushed into the observation scan, so a long archive is not
    scanned for a short verification window.
    """
    f = forecasts.select(
        "model", "init_time", "lead_hours", valid_time().alias("valid_time"),
        snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
        "u10", "v10", "t2m", "msl",
    )
    span = f.agg(F.min("valid_time").alias("lo"), F.max("valid_time").alias("hi")).first()
    if span["lo"] is not None:
        obs = obs.where(F.col("valid_time").between(instant(span["lo"]), instant(span["hi"])))
    o = observed_cell_hours(obs)
    return f.join(o, ["valid_time", "latitude", "longitude"], "inner").select(
        "model", "init_time", "lead_hours", "valid_time", "latitude", "longitude",
        "u10", "v10", "t2m", "msl",
        *[F.col(f"o.{v}").alias(f"obs_{v}") for v in ("u10", "v10", "t2m", "msl")],
    )


def wind_pairs(aligned: DataFrame) -> DataFrame:
    """Aligned pairs with both wind components on both sides, with ``du, dv``."""
    return aligned.where(
        F.col("u10").isNotNull() & F.col("v10").isNotNull()
        & F.col("obs_u10").isNotNull() & F.col("obs_v10").isNotNull()
    ).withColumn("du", F.col("u10") - F.col("obs_u10")).withColumn("dv", F.col("v10") - F.col("obs_v10"))


def pooled_wind_scores(pairs: DataFrame, keys: list[str], with_bias: bool = True) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.sqrt(F.avg(F.col("du") * F.col("du")) + F.avg(F.col("dv") * F.col("dv"))).alias("rmse"),
        (F.avg(F.abs("du")) + F.avg(F.abs("dv"))).alias("mae"),
    ]
    if with_bias:
        aggs += [F.avg("du").alias("bias_u10"), F.avg("dv").alias("bias_v10")]
    return pairs.groupBy(*keys).agg(*aggs)


def error_quantiles(pairs: DataFrame, keys: list[str], quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the wind vector error ``sqrt(du^2 + dv^2)``.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks; a rank error of ``1/accuracy`` of the group size.
    """
    e = F.sqrt(F.col("du") * F.col("du") + F.col("dv") * F.col("dv"))
    agg = pairs.select(*keys, e.alias("e")).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("e", quantiles, accuracy).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(*keys, "n", *[F.col("q")[k].alias(nm) for k, nm in enumerate(names)])


def strong_wind_limits(obs: DataFrame) -> DataFrame:
    """Per cell, the wind speed that 95 % of its observed hours don't exceed: ``latitude, longitude, limit``.

    With n hours, that is the exact speed at rank ``ceil(19 * n / 20)``. A
    window holds one row per hour of a cell's record, however often an hour
    was delivered.
    """
    speeds = observed_cell_hours(obs).select("latitude", "longitude", _speed("o.u10", "o.v10").alias("limit")).where("limit is not null")
    cell = Window.partitionBy("latitude", "longitude")
    ranked = speeds.withColumn("n", F.count("*").over(cell)).withColumn("rank", F.row_number().over(cell.orderBy("limit")))
    return ranked.where("rank = (19 * n + 19) div 20").select("latitude", "longitude", "limit")


def _speed(u: str, v: str) -> F.Column:
    return F.sqrt(F.col(u) * F.col(u) + F.col(v) * F.col(v))


def strong_wind_warnings(forecasts: DataFrame, obs: DataFrame) -> DataFrame:
    """Hits, misses and false alarms of strong wind per model and lead.

    Wind is strong where it exceeds the cell's own limit (``strong_wind_limits``
    over all of ``obs``), in the forecast as in the observation. Rates whose
    divisor is zero are null.
    """
    forecasts = forecasts.withColumns({c: nan_to_null(c) for c in ("u10", "v10")})
    pairs = wind_pairs(align_model_forecasts(forecasts, obs)).join(strong_wind_limits(obs), ["latitude", "longitude"])
    warned, came = _speed("u10", "v10") > F.col("limit"), _speed("obs_u10", "obs_v10") > F.col("limit")
    counts = pairs.groupBy("model", "lead_hours").agg(
        F.count("*").alias("pairs"), F.count_if(warned & came).alias("hits"),
        F.count_if(~warned & came).alias("misses"), F.count_if(warned & ~came).alias("false_alarms"),
    )
    return counts.select(
        "*",
        F.try_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
        F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")).alias("false_alarm_ratio"),
        F.try_divide("hits", F.col("hits") + F.col("misses") + F.col("false_alarms")).alias("threat_score"),
    )


def forecast_issue_coverage(forecasts: DataFrame) -> DataFrame:
    """Per model and issue time: rows, cells, leads, repeated keys and rows
    with a null measure. A first aggregation per key collapses repeats."""
    keyed = forecasts.select(
        "model", "init_time", "lead_hours",
        snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
        F.when(F.col("u10").isNull() | F.col("v10").isNull() | F.col("t2m").isNull() | F.col("msl").isNull(), 1)
        .otherwise(0).alias("has_null"),
    )
    per_key = keyed.groupBy("model", "init_time", "lead_hours", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("has_null").alias("nulls")
    )
    return per_key.groupBy("model", "init_time").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.countDistinct("latitude", "longitude").cast("long").alias("cells"),
        F.countDistinct("lead_hours").cast("long").alias("leads"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.sum("nulls").cast("long").alias("null_values"),
    )
