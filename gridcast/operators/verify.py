"""Verification metrics: wind RMSE and MAE by batch and lead step, and more.

Means run over every sample and cell of a batch with no latitude weighting.
Wind RMSE is the vector error ``sqrt(mse(u) + mse(v))`` and wind MAE is
``mae(u) + mae(v)``: components are summed, so MAE can exceed RMSE. Lead-time
summaries average per-batch values, so they depend on the batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.samples import BATCH_SIZE

# Weights of the composite training loss: wind MSEs at 1, temperature and
# scaled pressure at 0.1, pressure divided by 500 Pa before squaring.
AUX_WEIGHT = 0.1
MSL_SCALE = 500.0


def with_batch(rows: DataFrame, batch_size: int = BATCH_SIZE, sample_col: str = "sample_id") -> DataFrame:
    return rows.withColumn("batch_idx", F.floor(F.col(sample_col) / F.lit(batch_size)).cast("long"))


def wind_errors(rows: DataFrame, model: str | None = None) -> DataFrame:
    """``du, dv`` (forecast minus target) from forecast rows."""
    out = rows.select(
        *([F.lit(model).alias("model")] if model is not None else []),
        *[c for c in rows.columns if c not in ("forecast", "target")],
        (F.col("forecast.u10") - F.col("target.u10")).alias("du"),
        (F.col("forecast.v10") - F.col("target.v10")).alias("dv"),
    )
    return out


def wind_scores(errors: DataFrame, keys: list[str]) -> DataFrame:
    """RMSE and MAE of ``du, dv`` grouped by ``keys`` (partial aggregation)."""
    return errors.groupBy(*keys).agg(
        F.sqrt(F.avg(F.col("du") * F.col("du")) + F.avg(F.col("dv") * F.col("dv"))).alias("rmse"),
        (F.avg(F.abs("du")) + F.avg(F.abs("dv"))).alias("mae"),
    )


def batch_metrics(errors: DataFrame) -> DataFrame:
    """Per model, batch and step: wind RMSE and MAE."""
    keys = (["model"] if "model" in errors.columns else []) + ["batch_idx", "step"]
    return wind_scores(errors, keys)


def lead_time_summary(batches: DataFrame) -> DataFrame:
    """Unweighted mean over batches of RMSE and MAE per (model,) step."""
    keys = (["model"] if "model" in batches.columns else []) + ["step"]
    return batches.groupBy(*keys).agg(F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"))


def skill(model_rmse: F.Column, baseline_rmse: F.Column) -> F.Column:
    """``100 * (baseline - model) / baseline``; null when the baseline is 0."""
    return F.try_divide(F.lit(100.0) * (baseline_rmse - model_rmse), F.nullif(baseline_rmse, F.lit(0.0)))


def against_persistence(errors: DataFrame, model: str) -> DataFrame:
    """Per step, scores of ``model`` next to those of the model ``persistence``."""
    return batches_against_persistence(batch_metrics(errors), model)


def batches_against_persistence(batches: DataFrame, model: str) -> DataFrame:
    """``against_persistence`` from scores per batch."""
    summary = lead_time_summary(batches)

    def pick(name: str, metric: str) -> F.Column:
        return F.max(F.when(F.col("model") == name, F.col(metric)))

    wide = summary.groupBy("step").agg(
        pick(model, "rmse").alias("rmse"), pick(model, "mae").alias("mae"), pick("persistence", "rmse").alias("persistence_rmse")
    )
    return wide.select("*", skill(F.col("rmse"), F.col("persistence_rmse")).alias("skill"))


def _step_loss() -> F.Column:
    """``mse(u) + mse(v) + 0.1*(mse(t2m) + mse(msl/500))`` of grouped forecast rows."""
    d = {v: F.col(f"forecast.{v}") - F.col(f"target.{v}") for v in ("t2m", "u10", "v10", "msl")}
    pressure = d["msl"] / F.lit(MSL_SCALE)
    return F.avg(d["u10"] * d["u10"]) + F.avg(d["v10"] * d["v10"]) + F.lit(AUX_WEIGHT) * (F.avg(d["t2m"] * d["t2m"]) + F.avg(pressure * pressure))


def step_scores(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Wind RMSE and MAE, the training loss and the number of rows by ``keys``, in one pass."""
    du, dv = (F.col(f"forecast.{c}") - F.col(f"target.{c}") for c in ("u10", "v10"))
    return rows.groupBy(*keys).agg(
        F.sqrt(F.avg(du * du) + F.avg(dv * dv)).alias("rmse"), (F.avg(F.abs(du)) + F.avg(F.abs(dv))).alias("mae"),
        _step_loss().alias("loss"), F.count("*").alias("n"),
    )


# Resamples behind an interval: its ends then lie within half a percent point of those of all resamples.
RESAMPLES = 10_000


def skill_intervals(batches: DataFrame, model: str, baselines: list[str], block: int = 2, resamples: int = RESAMPLES, seed: int = 7) -> DataFrame:
    """Skill of ``model`` against each baseline by step, with the middle 95 % of resampled skills.

    ``batches (model, batch_idx, step, rmse)`` are resampled in blocks of
    ``block`` consecutive ones, since neighbours resemble each other. A
    resample draws as many blocks as there are, the same for both models;
    draws come from hashes, so reruns agree. Each resample is a row of its
    own and sums up in its task; the blocks of one step travel as an array.
    Returns ``baseline, step, skill, low, high``.
    """
    own = batches.where(F.col("model") == model).select("batch_idx", "step", F.col("rmse").alias("f"))
    others = batches.where(F.col("model").isin(baselines)).select("batch_idx", "step", F.col("model").alias("baseline"), F.col("rmse").alias("b"))
    blocks = others.join(own, ["batch_idx", "step"]).groupBy("baseline", "step", F.floor(F.col("batch_idx") / block).alias("block")).agg(F.sum("f").alias("f"), F.sum("b").alias("b"))
    held = blocks.groupBy("baseline", "step").agg(F.array_sort(F.collect_list(F.struct("block", "f", "b"))).alias("blocks"))
    draw = F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("resample")

    def drawn(i: F.Column) -> F.Column:
        # Resample 0 is the record itself.
        random = F.pmod(F.xxhash64(F.lit(seed), "resample", i), F.size("blocks")).cast("int")
        return F.get("blocks", F.when(F.col("resample") == 0, i).otherwise(random))

    def add(total: F.Column, i: F.Column) -> F.Column:
        return F.struct((total["f"] + drawn(i)["f"]).alias("f"), (total["b"] + drawn(i)["b"]).alias("b"))

    start = F.struct(F.lit(0.0).alias("f"), F.lit(0.0).alias("b"))
    sums = held.select("baseline", "step", "blocks", draw).select("baseline", "step", "resample", F.aggregate(F.sequence(F.lit(0), F.size("blocks") - 1), start, add).alias("s"))
    skills = sums.select("baseline", "step", "resample", skill(F.col("s.f"), F.col("s.b")).alias("skill"))
    found = F.when(F.col("resample") > 0, F.col("skill"))
    return skills.groupBy("baseline", "step").agg(
        F.max(F.when(F.col("resample") == 0, F.col("skill"))).alias("skill"), F.percentile(found, F.lit(0.025)).alias("low"), F.percentile(found, F.lit(0.975)).alias("high")
    )


def composite_loss(rows: DataFrame) -> DataFrame:
    """Training loss per batch: per step ``mse(u) + mse(v) + 0.1*(mse(t2m) +
    mse(msl/500))``, summed over steps."""
    per_step = rows.groupBy("batch_idx", "step").agg(_step_loss().alias("step_loss"))
    return per_step.groupBy("batch_idx").agg(F.sum("step_loss").alias("loss"))


def error_distribution(batches: DataFrame, value: str = "mae") -> DataFrame:
    """Per step: exact quartiles (linear interpolation) and 1.5 IQR whiskers.

    The whiskers are the smallest and largest values inside
    ``[q1 - 1.5 IQR, q3 + 1.5 IQR]``. The quartiles are joined back to the
    per-batch values on ``step`` (one small row per step).
    """
    q = batches.groupBy("step").agg(F.percentile(value, [0.25, 0.5, 0.75]).alias("q"))
    q = q.select("step", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    inside = F.col(value).between(lo, hi)
    joined = batches.select("step", value).join(F.broadcast(q), "step")
    return joined.groupBy("step", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col(value))).alias("low"),
        F.max(F.when(inside, F.col(value))).alias("high"),
    ).select("step", "q1", "median", "q3", "low", "high")


def wind_mape(rows: DataFrame) -> DataFrame:
    """Per step: mean of ``100*|forecast - target|/|target|`` over u10 and v10
    values with a non-zero target; ``zero_targets`` counts the skipped ones."""
    comps = rows.select(
        "step",
        F.explode(
            F.array(
                F.struct(F.col("forecast.u10").alias("f"), F.col("target.u10").alias("t")),
                F.struct(F.col("forecast.v10").alias("f"), F.col("target.v10").alias("t")),
            )
        ).alias("c"),
    )
    t, f = F.col("c.t"), F.col("c.f")
    ape = F.when(t != 0, F.lit(100.0) * F.abs(f - t) / F.abs(t))
    return comps.groupBy("step").agg(
        F.avg(ape).alias("mape"), F.count_if(t == 0).cast("long").alias("zero_targets")
    )
