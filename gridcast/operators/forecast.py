"""Forecasters over sample states.

Every forecaster returns rows ``(split, sample_id, step, i, j, ...)`` with the
forecast state; built-in forecasters keep the target state on the same row,
so scoring them needs no join.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS, instant, nan_to_null, snap
from gridcast.operators.grid import Grid
from gridcast.operators.joins import bounded
from gridcast.operators.samples import STATE_TYPE, explode_steps

# A cell-wise predictor maps the state pair (prev, now) to the next state.
# Each argument is a struct column with fields t2m, u10, v10, msl.
Predictor = Callable[[Column, Column], Column]


def _vars(fields: Callable[[str], Column]) -> Column:
    return F.struct(*[fields(v).cast("double").alias(v) for v in MODEL_VARS])


def persistence(prev: Column, now: Column) -> Column:
    """The latest input state is the forecast."""
    return _vars(lambda v: now[v])


def linear_trend(prev: Column, now: Column) -> Column:
    """``next = 2*now - prev`` for every variable."""
    return _vars(lambda v: F.lit(2.0) * now[v] - prev[v])


def linear_predictor(coefs: dict[str, tuple[float, float, float]]) -> Predictor:
    """``next = a + b*now + c*prev`` per variable, from fitted coefficients."""

    def predict(prev: Column, now: Column) -> Column:
        return _vars(
            lambda v: F.lit(coefs[v][0]) + F.lit(coefs[v][1]) * now[v] + F.lit(coefs[v][2]) * prev[v]
        )

    return predict


def persistence_forecast(states: DataFrame) -> DataFrame:
    """The ``now`` state at every step, with the target kept alongside."""
    rows = explode_steps(states)
    return rows.select(
        "split", "sample_id", "step", "i", "j", "target_time",
        F.col("now").alias("forecast"), "target",
    )


def rollout(states: DataFrame, predictor: Predictor, steps: int | None = None) -> DataFrame:
    """Roll ``predictor`` forward from ``(prev, now)`` for each sample and cell.

    Step ``s`` predicts from the state, then the state becomes
    ``(now, prediction)``. The recursion runs per row inside the JVM with
    ``aggregate`` over ``sequence(1, steps)``, so it needs neither a join nor
    a Python worker, and all steps of a sample stay in one task.
    """
    seq = F.sequence(F.lit(1), F.size("targets") if steps is None else F.lit(steps))
    zero = F.struct(
        F.col("prev").cast(STATE_TYPE).alias("p"),
        F.col("now").cast(STATE_TYPE).alias("n"),
        F.array().cast(f"array<{STATE_TYPE}>").alias("out"),
    )

    def merge(acc: Column, _s: Column) -> Column:
        pred = predictor(acc["p"], acc["n"])
        return F.struct(acc["n"].alias("p"), pred.alias("n"), F.concat(acc["out"], F.array(pred)).alias("out"))

    preds = F.aggregate(seq, zero, merge, lambda acc: acc["out"])
    zipped = states.select(
        "split", "sample_id", "i", "j", "now",
        F.posexplode(F.arrays_zip(preds.alias("f"), F.col("targets").alias("t"))).alias("_s", "_z"),
    )
    return zipped.select(
        "split", "sample_id", (F.col("_s") + 1).cast("int").alias("step"), "i", "j",
        F.col("_z.t.target_time").alias("target_time"),
        F.col("_z.f").alias("forecast"),
        F.struct(*[F.col(f"_z.t.{c}").alias(c) for c in MODEL_VARS]).alias("target"),
        "now",
    )


def cell_means(obs: DataFrame, grid: Grid, split: str = "train", variables: list[str] = MODEL_VARS) -> DataFrame:
    """Per axis cell: mean and population deviation of each variable over a split.

    Rows of the split's time range only (the range is pushed into the scan);
    repeats count, nulls and NaN are skipped. Cells without values get mean
    0, and a null or zero deviation becomes 1. One aggregation with partial
    combine per cell, then a left join from the generated axis cells.
    """
    s = grid.splits[split]
    cells = grid.cells()
    if s.count == 0:
        stats = None
    else:
        rows = obs.where(F.col("valid_time").between(instant(s.first_time), instant(s.last_time)))
        rows = rows.select(
            snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
            *[nan_to_null(v).alias(v) for v in variables],
        )
        aggs = []
        for v in variables:
            aggs += [F.avg(v).alias(f"{v}_mean"), F.stddev_pop(v).alias(f"{v}_std")]
        stats = rows.groupBy("latitude", "longitude").agg(*aggs)
    out = cells if stats is None else cells.join(stats, ["latitude", "longitude"], "left")
    cols = []
    for v in variables:
        mean = F.col(f"{v}_mean") if stats is not None else F.lit(None).cast("double")
        std = F.col(f"{v}_std") if stats is not None else F.lit(None).cast("double")
        cols += [
            F.coalesce(mean, F.lit(0.0)).alias(f"{v}_mean"),
            F.coalesce(F.nullif(std, F.lit(0.0)), F.lit(1.0)).alias(f"{v}_std"),
        ]
    return out.select("i", "j", "latitude", "longitude", *cols)


def climatology_forecast(states: DataFrame, means: DataFrame, grid: Grid) -> DataFrame:
    """The cell's climatological mean of each variable at every step."""
    clim = means.select("i", "j", F.struct(*[F.col(f"{v}_mean").alias(v) for v in MODEL_VARS]).alias("clim"))
    rows = explode_steps(states.join(bounded(clim, grid.n_cells), ["i", "j"]))
    return rows.select(
        "split", "sample_id", "step", "i", "j", "target_time",
        F.col("clim").alias("forecast"), "target",
    )


def flat_forecast(rows: DataFrame) -> DataFrame:
    """Forecast rows as ``(sample_id, step, i, j, target_time, t2m, u10, v10, msl)``."""
    return rows.select(
        "sample_id", "step", "i", "j", "target_time", *[F.col(f"forecast.{v}").alias(v) for v in MODEL_VARS]
    )


# Relative tolerance below which the 2x2 covariance system counts as singular.
SINGULAR_TOLERANCE = 1e-12


def fit_linear(train_states: DataFrame, variables: list[str] = MODEL_VARS) -> DataFrame:
    """Least squares ``next = a + b*now + c*prev`` per variable.

    Triples are ``(prev, now, first target)`` of every training sample and
    cell. The fit uses the closed form on population (co)variances, which
    Spark aggregates in one pass with partial combine; a singular system
    yields the persistence coefficients ``(0, 1, 0)``.
    """
    triples = train_states.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(v).alias("variable"),
                        F.col(f"prev.{v}").alias("x_prev"),
                        F.col(f"now.{v}").alias("x_now"),
                        F.col("targets")[0][v].alias("y"),
                    )
                    for v in variables
                ]
            )
        ).alias("t")
    ).select("t.*")
    agg = triples.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("x_now").alias("mn"), F.avg("x_prev").alias("mp"),
        F.var_pop("x_now").alias("vn"), F.var_pop("x_prev").alias("vp"),
        F.covar_pop("x_now", "x_prev").alias("cnp"),
        F.covar_pop("y", "x_now").alias("cyn"), F.covar_pop("y", "x_prev").alias("cyp"),
    )
    det = F.col("vn") * F.col("vp") - F.col("cnp") * F.col("cnp")
    ok = (F.col("n") > 0) & (det > F.lit(SINGULAR_TOLERANCE) * F.col("vn") * F.col("vp")) & (det > 0)
    b = (F.col("cyn") * F.col("vp") - F.col("cyp") * F.col("cnp")) / det
    c = (F.col("cyp") * F.col("vn") - F.col("cyn") * F.col("cnp")) / det
    a = F.col("my") - b * F.col("mn") - c * F.col("mp")
    fitted = agg.select(
        "variable",
        F.when(ok, a).otherwise(F.lit(0.0)).alias("a"),
        F.when(ok, b).otherwise(F.lit(1.0)).alias("b"),
        F.when(ok, c).otherwise(F.lit(0.0)).alias("c"),
        F.col("n").cast("long").alias("n"),
    )
    # Variables without any triple still get a (persistence) row.
    names = train_states.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    return names.join(F.broadcast(fitted), "variable", "left").select(
        "variable",
        F.coalesce("a", F.lit(0.0)).alias("a"),
        F.coalesce("b", F.lit(1.0)).alias("b"),
        F.coalesce("c", F.lit(0.0)).alias("c"),
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
    )


def coefficients(fit: DataFrame) -> dict[str, tuple[float, float, float]]:
    """The fitted table (one row per variable) as a small dict for a predictor."""
    return {r["variable"]: (float(r["a"]), float(r["b"]), float(r["c"])) for r in fit.collect()}


def align_forecast(predictions: DataFrame, states: DataFrame) -> DataFrame:
    """Pair external predictions ``(model, split, sample_id, step, i, j,
    t2m, u10, v10, msl)`` with their sample targets: an inner equi-join on
    integer keys, giving rows shaped like the built-in forecasters'."""
    from gridcast.operators.samples import explode_steps

    targets = explode_steps(states).select("split", "sample_id", "step", "i", "j", "target_time", "target")
    pred = predictions.select(
        "model", "split", "sample_id", "step", "i", "j",
        F.struct(*[F.col(v).cast("double").alias(v) for v in MODEL_VARS]).alias("forecast"),
    )
    return pred.join(targets, ["split", "sample_id", "step", "i", "j"], "inner")
