"""Correct external wind forecasts by what past issues got wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import instant
from gridcast.operators import external as ex
from gridcast.operators import verify as vf
from gridcast.operators.joins import bounded
from gridcast.plans.external import _PAIRS_SQL, align_model_forecasts
from gridcast.session import work_dir
from gridcast.sources.tables import model_forecasts

KEYS = ["model", "lead_hours"]
WIND = ["u10", "v10"]


def fit_corrections(pairs: DataFrame, cutoff: F.Column) -> DataFrame:
    """Least-squares ``observed = a + b*forecast`` per model, lead and wind
    component over pairs valid by ``cutoff``; ``a = 0, b = 1`` where the
    forecasts do not vary."""
    past = F.col("valid_time") <= cutoff
    aggs = []
    for c in WIND:
        f, o = F.when(past, F.col(c)), F.when(past, F.col(f"obs_{c}"))
        slope = F.when(F.max(f) > F.min(f), F.try_divide(F.covar_pop(f, o), F.var_pop(f)))
        aggs += [F.coalesce(F.avg(o) - slope * F.avg(f), F.lit(0.0)).alias(f"a_{c}"), F.coalesce(slope, F.lit(1.0)).alias(f"b_{c}")]
    return pairs.groupBy(*KEYS).agg(F.count_if(past).alias("train_pairs"), *aggs)


def calibrate_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind error of later issues before and after a correction learned on earlier ones.

    The issue 70 % into the record parts the two. The corrected forecasts
    are written as a table under the session's checkpoint folder and scored
    from there.
    """
    issues = model_forecasts(spark, base_dir).select("init_time").distinct()
    parting = issues.orderBy("init_time").offset(issues.count() * 7 // 10).limit(1).first()
    cutoff = instant(parting[0]) if parting else F.lit(None).cast("timestamp")
    pairs = ex.wind_pairs(align_model_forecasts(spark, base_dir))

    out = work_dir(spark, "calibration")
    fit_corrections(pairs, cutoff).write.parquet(f"{out}/coefficients")
    fitted = spark.read.parquet(f"{out}/coefficients")
    corrected = pairs.where(F.col("init_time") >= cutoff).join(bounded(fitted, fitted.count()), KEYS)
    corrected = corrected.select("*", *[(F.col(f"a_{c}") + F.col(f"b_{c}") * F.col(c)).alias(f"corrected_{c}") for c in WIND])
    corrected.write.parquet(f"{out}/forecasts")

    coefficients = ["train_pairs", *[f"{x}_{c}" for c in WIND for x in "ab"]]

    def rmse(prefix: str) -> F.Column:
        return F.sqrt(sum(F.avg(F.pow(F.col(f"{prefix}{c}") - F.col(f"obs_{c}"), F.lit(2))) for c in WIND))

    scores = spark.read.parquet(f"{out}/forecasts").groupBy(*KEYS, *coefficients).agg(
        F.count("*").alias("test_pairs"), rmse("").alias("rmse"), rmse("corrected_").alias("corrected_rmse")
    )
    return scores.select(
        *KEYS, "train_pairs", "test_pairs", *coefficients[1:], "rmse", "corrected_rmse",
        vf.skill(F.col("corrected_rmse"), F.col("rmse")).alias("gain"),
    )


CALIBRATE_FORECASTS_SQL = _PAIRS_SQL + """,
cut AS (SELECT init_time AS c FROM (SELECT init_time, row_number() OVER (ORDER BY init_time) - 1 AS pos, count(*) OVER () AS n
                                    FROM (SELECT DISTINCT init_time FROM model_forecasts)) WHERE pos = n * 7 // 10),
g AS (SELECT model, lead_hours, count(*) AS n, regr_slope(obs_u10, u10) AS bu, regr_intercept(obs_u10, u10) AS au,
             regr_slope(obs_v10, v10) AS bv, regr_intercept(obs_v10, v10) AS av
      FROM p, cut WHERE valid_time <= c GROUP BY model, lead_hours),
k AS (SELECT p.model, p.lead_hours, coalesce(n, 0) AS n, du, dv, obs_u10, obs_v10, u10, v10,
             CASE WHEN isfinite(bu) THEN au ELSE 0 END AS au, CASE WHEN isfinite(bu) THEN bu ELSE 1 END AS bu,
             CASE WHEN isfinite(bv) THEN av ELSE 0 END AS av, CASE WHEN isfinite(bv) THEN bv ELSE 1 END AS bv
      FROM p JOIN cut ON init_time >= c LEFT JOIN g ON g.model = p.model AND g.lead_hours = p.lead_hours),
s AS (SELECT model, lead_hours, n, count(*) AS m, au, bu, av, bv, sqrt(avg(du ^ 2) + avg(dv ^ 2)) AS r,
             sqrt(avg((au + bu * u10 - obs_u10) ^ 2) + avg((av + bv * v10 - obs_v10) ^ 2)) AS cr
      FROM k GROUP BY model, lead_hours, n, au, bu, av, bv)
SELECT *, 100 * (r - cr) / nullif(r, 0) FROM s
"""
