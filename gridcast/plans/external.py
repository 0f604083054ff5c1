"""Jobs verifying the external model forecasts against observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import nan_to_null, snap
from gridcast.operators import external as ex
from gridcast.sources.tables import model_forecasts, observations

_PAIRS_SQL = """
WITH o AS (
  SELECT * FROM (
    SELECT valid_time, round_even(latitude, 2) AS lat, round_even(longitude, 2) AS lon,
           CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m, CASE WHEN isnan(u10) THEN NULL ELSE u10 END AS u10,
           CASE WHEN isnan(v10) THEN NULL ELSE v10 END AS v10, CASE WHEN isnan(msl) THEN NULL ELSE msl END AS msl,
           row_number() OVER (PARTITION BY valid_time, round_even(latitude, 2), round_even(longitude, 2)
                              ORDER BY CASE WHEN isnan(t2m) THEN NULL ELSE t2m END DESC NULLS LAST,
                                       CASE WHEN isnan(u10) THEN NULL ELSE u10 END DESC NULLS LAST,
                                       CASE WHEN isnan(v10) THEN NULL ELSE v10 END DESC NULLS LAST,
                                       CASE WHEN isnan(msl) THEN NULL ELSE msl END DESC NULLS LAST) AS rn
    FROM observations) WHERE rn = 1),
a AS (
  SELECT f.model, f.init_time, f.lead_hours, f.init_time + f.lead_hours * INTERVAL 1 HOUR AS valid_time,
         round_even(f.latitude, 2) AS latitude, round_even(f.longitude, 2) AS longitude,
         f.u10, f.v10, f.t2m, f.msl, o.u10 AS obs_u10, o.v10 AS obs_v10, o.t2m AS obs_t2m, o.msl AS obs_msl
  FROM model_forecasts f JOIN o ON o.valid_time = f.init_time + f.lead_hours * INTERVAL 1 HOUR
   AND o.lat = round_even(f.latitude, 2) AND o.lon = round_even(f.longitude, 2)),
p AS (SELECT *, u10 - obs_u10 AS du, v10 - obs_v10 AS dv FROM a
      WHERE u10 IS NOT NULL AND v10 IS NOT NULL AND obs_u10 IS NOT NULL AND obs_v10 IS NOT NULL)
"""


def align_model_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """External forecasts paired with the observation at their valid time and cell."""
    return ex.align_model_forecasts(model_forecasts(spark, base_dir), observations(spark, base_dir))


ALIGN_MODEL_FORECASTS_SQL = _PAIRS_SQL + "SELECT * FROM a"


def _pairs(spark, base_dir) -> DataFrame:
    return ex.wind_pairs(align_model_forecasts(spark, base_dir))


def model_skill_by_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled wind RMSE, MAE and component bias per external model and lead."""
    return ex.pooled_wind_scores(_pairs(spark, base_dir), ["model", "lead_hours"])


MODEL_SKILL_BY_LEAD_SQL = _PAIRS_SQL + """
SELECT model, lead_hours, count(*) AS pairs, sqrt(avg(du * du) + avg(dv * dv)) AS rmse,
       avg(abs(du)) + avg(abs(dv)) AS mae, avg(du) AS bias_u10, avg(dv) AS bias_v10
FROM p GROUP BY model, lead_hours
"""


def forecast_error_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled wind error of each external model per grid cell."""
    return ex.pooled_wind_scores(_pairs(spark, base_dir), ["model", "latitude", "longitude"], with_bias=False)


FORECAST_ERROR_MAP_SQL = _PAIRS_SQL + """
SELECT model, latitude, longitude, count(*) AS pairs, sqrt(avg(du * du) + avg(dv * dv)) AS rmse,
       avg(abs(du)) + avg(abs(dv)) AS mae
FROM p GROUP BY model, latitude, longitude
"""


def approx_error_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the wind vector error per model and lead."""
    return ex.error_quantiles(_pairs(spark, base_dir), ["model", "lead_hours"], [0.5, 0.9, 0.99])


def approx_cell_wind_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of 10 m wind speed per cell."""
    obs = observations(spark, base_dir)
    u, v = nan_to_null("u10"), nan_to_null("v10")
    speeds = obs.select(
        snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
        F.sqrt(u * u + v * v).alias("speed"),
    ).where(F.col("speed").isNotNull())
    agg = speeds.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("speed", [0.5, 0.95], 10_000).alias("q"),
    )
    return agg.select("latitude", "longitude", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def forecast_issue_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and issue time: cells, leads, rows, repeats and null rows."""
    return ex.forecast_issue_coverage(model_forecasts(spark, base_dir))


FORECAST_ISSUE_COVERAGE_SQL = """
SELECT model, init_time, count(*) AS rows,
       count(DISTINCT (round_even(latitude, 2), round_even(longitude, 2))) AS cells,
       count(DISTINCT lead_hours) AS leads,
       count(*) - count(DISTINCT (lead_hours, round_even(latitude, 2), round_even(longitude, 2))) AS repeated,
       count(*) FILTER (WHERE u10 IS NULL OR v10 IS NULL OR t2m IS NULL OR msl IS NULL) AS null_values
FROM model_forecasts GROUP BY model, init_time
"""


def forecast_bias_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diurnal error of each external model: pooled wind scores and component
    bias by UTC hour of the valid time, over every issue and lead.

    The hour is taken from the instant itself (seconds since the epoch), so
    it does not depend on the session time zone.
    """
    pairs = _pairs(spark, base_dir).withColumn(
        "hour_utc", (F.pmod(F.unix_seconds("valid_time"), F.lit(86400)) / F.lit(3600)).cast("int")
    )
    return ex.pooled_wind_scores(pairs, ["model", "hour_utc"])


FORECAST_BIAS_BY_HOUR_SQL = _PAIRS_SQL + """
SELECT model, CAST(hour(valid_time) AS INTEGER) AS hour_utc, count(*) AS pairs,
       sqrt(avg(du * du) + avg(dv * dv)) AS rmse, avg(abs(du)) + avg(abs(dv)) AS mae,
       avg(du) AS bias_u10, avg(dv) AS bias_v10
FROM p GROUP BY model, hour(valid_time)
"""


def strong_wind_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the external models warn of wind that is strong for its cell."""
    return ex.strong_wind_warnings(model_forecasts(spark, base_dir), observations(spark, base_dir))


STRONG_WIND_VERIFICATION_SQL = _PAIRS_SQL + """,
speeds AS (SELECT lat, lon, sqrt(u10 * u10 + v10 * v10) AS speed FROM o WHERE u10 IS NOT NULL AND v10 IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY speed) AS r, count(*) OVER (PARTITION BY lat, lon) AS n FROM speeds),
limits AS (SELECT lat, lon, speed AS lim FROM ranked WHERE r = (19 * n + 19) // 20),
c AS (SELECT model, lead_hours, sqrt(u10 * u10 + v10 * v10) > lim AS f, sqrt(obs_u10 * obs_u10 + obs_v10 * obs_v10) > lim AS s
      FROM p JOIN limits ON lat = latitude AND lon = longitude WHERE NOT isnan(u10) AND NOT isnan(v10)),
k AS (SELECT model, lead_hours, count(*) AS pairs, count(*) FILTER (f AND s) AS hits,
             count(*) FILTER (NOT f AND s) AS misses, count(*) FILTER (f AND NOT s) AS false_alarms FROM c GROUP BY model, lead_hours)
SELECT *, hits / nullif(hits + misses, 0), false_alarms / nullif(hits + false_alarms, 0), hits / nullif(hits + misses + false_alarms, 0) FROM k
"""
