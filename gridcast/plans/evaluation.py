"""Forecast evaluation jobs on the chronological split of the stored grid.

Shared path: grid axes -> split -> dense grid of the needed split -> sample
states (one window pass per cell) -> forecasts -> per-batch metrics ->
lead-time summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS, best_struct, instant, snap
from gridcast.operators import forecast as fc
from gridcast.operators import neighbour_model as nm
from gridcast.operators import verify as vf
from gridcast.operators.grid import build_grid
from gridcast.operators.joins import bounded
from gridcast.operators.samples import BATCH_SIZE, explode_steps, sample_index, split_states
from gridcast.plans.sql_fragments import AXES_CTES, TEST_CTES
from gridcast.sources.tables import model_forecasts, observations

PERSISTENCE_LEAD_TIME_SUMMARY_SQL = "WITH " + TEST_CTES + """,
bm AS (SELECT b, s, sqrt(avg((f_u10 - o_u10) ^ 2) + avg((f_v10 - o_v10) ^ 2)) AS rmse,
              avg(abs(f_u10 - o_u10)) + avg(abs(f_v10 - o_v10)) AS mae
       FROM tpairs GROUP BY b, s)
SELECT s AS step, avg(rmse) AS rmse, avg(mae) AS mae FROM bm GROUP BY s
"""


def _test_persistence(spark: SparkSession, base_dir: str):
    obs = observations(spark, base_dir)
    grid = build_grid(obs)
    states = split_states(obs, grid, "test")
    return obs, grid, states


def persistence_lead_time_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persistence wind RMSE and MAE by lead step on the test split.

    The per-batch scores (batch = two consecutive samples) are averaged
    without weights, one row per step 1..12.
    """
    _, _, states = _test_persistence(spark, base_dir)
    rows = vf.with_batch(fc.persistence_forecast(states))
    batches = vf.batch_metrics(vf.wind_errors(rows))
    return vf.lead_time_summary(batches).select("step", "rmse", "mae")


def _flat(rows: DataFrame, with_target_time: bool = True) -> DataFrame:
    cols = ["sample_id", "step", "i", "j"] + (["target_time"] if with_target_time else [])
    return rows.select(*cols, *[F.col(f"forecast.{v}").alias(v) for v in MODEL_VARS])


def persistence_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persistence forecast of every test sample, step and cell."""
    _, _, states = _test_persistence(spark, base_dir)
    return _flat(fc.persistence_forecast(states))


PERSISTENCE_FORECAST_SQL = "WITH " + TEST_CTES + """
SELECT k AS sample_id, s AS step, i, j, target_time, f_t2m, f_u10, f_v10, f_msl FROM tpairs
"""


def climatology_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each test sample forecast by the cell's training-period mean."""
    obs, grid, states = _test_persistence(spark, base_dir)
    means = fc.cell_means(obs, grid, "train")
    return _flat(fc.climatology_forecast(states, means, grid))


CLIMATOLOGY_FORECAST_SQL = "WITH " + TEST_CTES + """,
tr AS (SELECT valid_time FROM times, sz WHERE pos < sz.n_train),
cm AS (SELECT lat, lon, avg(t2m) AS t2m, avg(u10) AS u10, avg(v10) AS v10, avg(msl) AS msl
       FROM obs WHERE valid_time IN (SELECT valid_time FROM tr) GROUP BY lat, lon),
cl AS (SELECT la.i, lo.j, coalesce(cm.t2m, 0) AS t2m, coalesce(cm.u10, 0) AS u10,
              coalesce(cm.v10, 0) AS v10, coalesce(cm.msl, 0) AS msl
       FROM lats la CROSS JOIN lons lo LEFT JOIN cm ON cm.lat = la.lat AND cm.lon = lo.lon)
SELECT k AS sample_id, s AS step, p.i, p.j, target_time, cl.t2m, cl.u10, cl.v10, cl.msl
FROM tpairs p JOIN cl ON cl.i = p.i AND cl.j = p.j
"""


def linear_rollout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-step rollout of ``next = 2*now - prev`` per test sample and cell."""
    _, _, states = _test_persistence(spark, base_dir)
    return _flat(fc.rollout(states, fc.linear_trend), with_target_time=False)


def _fit(obs, grid) -> DataFrame:
    return fc.fit_linear(split_states(obs, grid, "train"))


def fit_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares ``next = a + b*now + c*prev`` per variable on training samples."""
    obs = observations(spark, base_dir)
    return _fit(obs, build_grid(obs))


def _scores(rows: DataFrame, model: str) -> DataFrame:
    return vf.batch_metrics(vf.wind_errors(vf.with_batch(rows), model))


def tuned_errors(obs: DataFrame) -> DataFrame:
    """Wind errors on the test split of ``obs`` of the linear predictor fitted
    on its training split (``tuned``), and of persistence.

    Both forecasts come from one pass over the test samples: the rollout
    rows keep the ``now`` state, which is the persistence forecast, so each
    row yields the errors of both models.
    """
    grid = build_grid(obs)
    coefs = fc.coefficients(_fit(obs, grid))
    states = split_states(obs, grid, "test")
    rows = vf.with_batch(fc.rollout(states, fc.linear_predictor(coefs)))
    return rows.select(
        "batch_idx", "step",
        F.explode(F.array(
            F.struct(F.lit("tuned").alias("model"),
                     (F.col("forecast.u10") - F.col("target.u10")).alias("du"),
                     (F.col("forecast.v10") - F.col("target.v10")).alias("dv")),
            F.struct(F.lit("persistence").alias("model"),
                     (F.col("now.u10") - F.col("target.u10")).alias("du"),
                     (F.col("now.v10") - F.col("target.v10")).alias("dv")),
        )).alias("e"),
    ).select("batch_idx", "step", "e.*")


def tuned_rollout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted linear predictor rolled out on the test split, scored by
    lead step against persistence."""
    return vf.against_persistence(tuned_errors(observations(spark, base_dir)), "tuned")


def composite_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training loss of the persistence forecast per test batch."""
    _, _, states = _test_persistence(spark, base_dir)
    return vf.composite_loss(vf.with_batch(fc.persistence_forecast(states)))


COMPOSITE_LOSS_SQL = "WITH " + TEST_CTES + """,
st AS (SELECT b, s, avg((f_u10 - o_u10) ^ 2) + avg((f_v10 - o_v10) ^ 2)
                   + 0.1 * (avg((f_t2m - o_t2m) ^ 2) + avg(((f_msl - o_msl) / 500) ^ 2)) AS l
       FROM tpairs GROUP BY b, s)
SELECT b AS batch_idx, sum(l) AS loss FROM st GROUP BY b
"""


def _persistence_batches(spark, base_dir) -> DataFrame:
    _, _, states = _test_persistence(spark, base_dir)
    return _scores(fc.persistence_forecast(states), "persistence")


def error_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles and whiskers of the persistence per-batch wind MAE per step."""
    return vf.error_distribution(_persistence_batches(spark, base_dir), "mae")


ERROR_DISTRIBUTION_SQL = "WITH " + TEST_CTES + """,
bm AS (SELECT b, s, avg(abs(f_u10 - o_u10)) + avg(abs(f_v10 - o_v10)) AS mae FROM tpairs GROUP BY b, s),
q AS (SELECT s, quantile_cont(mae, 0.25) AS q1, quantile_cont(mae, 0.5) AS med, quantile_cont(mae, 0.75) AS q3
      FROM bm GROUP BY s)
SELECT q.s AS step, q1, med, q3,
       min(mae) FILTER (WHERE mae BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS low,
       max(mae) FILTER (WHERE mae BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS high
FROM bm JOIN q ON q.s = bm.s GROUP BY q.s, q1, med, q3
"""


def wind_mape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persistence wind MAPE per lead step, skipping and counting zero targets."""
    _, _, states = _test_persistence(spark, base_dir)
    return vf.wind_mape(fc.persistence_forecast(states)).select("step", "mape", "zero_targets")


WIND_MAPE_SQL = "WITH " + TEST_CTES + """,
c AS (SELECT s, f_u10 AS f, o_u10 AS t FROM tpairs UNION ALL SELECT s, f_v10, o_v10 FROM tpairs)
SELECT s AS step, avg(CASE WHEN t <> 0 THEN 100 * abs(f - t) / abs(t) END) AS mape,
       CAST(count(*) FILTER (WHERE t = 0) AS BIGINT) AS zero_targets
FROM c GROUP BY s
"""


# Names of the two baselines scored next to the external models.
PERSISTENCE = "persistence"
CLIMATOLOGY = "climatology"


def model_batch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch wind RMSE and MAE of persistence, climatology and every
    external model on the common test samples.

    Scored samples are the test samples whose input time is an issue time of
    every external model; they are renumbered in order and batched in twos.
    Model forecasts are reduced to one row per (model, issue, lead, cell)
    and matched to sample rows on integer cell positions; a missing or null
    forecast value counts as 0.
    """
    obs = observations(spark, base_dir)
    grid = build_grid(obs)
    all_forecasts = model_forecasts(spark, base_dir)
    models = sorted(r["model"] for r in all_forecasts.select("model").distinct().collect())
    test = grid.splits["test"]
    # Only issues inside the test period can match a scored sample; the
    # range is pushed into the forecast scan.
    mf = all_forecasts
    if test.count > 0:
        mf = mf.where(F.col("init_time").between(instant(test.first_time), instant(test.last_time)))
    full = (
        mf.groupBy("init_time").agg(F.countDistinct("model").alias("m"))
        .where(F.col("m") == F.lit(len(models))).select("init_time")
    )
    index = sample_index(grid, splits=("test",)).select("sample_id", "init_time")
    scored = index.join(full, "init_time", "left_semi")
    number = (F.row_number().over(Window.orderBy("sample_id")) - 1).cast("long")
    scored = scored.select("sample_id", number.alias("number"))
    states = split_states(obs, grid, "test")
    rows = explode_steps(states.join(F.broadcast(scored), "sample_id")).withColumn(
        "batch_idx", F.floor(F.col("number") / F.lit(BATCH_SIZE)).cast("long")
    )
    means = fc.cell_means(obs, grid, "train", ["u10", "v10"])
    rows = rows.join(bounded(means.select("i", "j", "u10_mean", "v10_mean"), grid.n_cells), ["i", "j"])
    base = rows.select(
        "batch_idx", "step", "i", "j", "init_time",
        F.col("target.u10").alias("tu"), F.col("target.v10").alias("tv"),
        F.col("now.u10").alias("pu"), F.col("now.v10").alias("pv"),
        F.col("u10_mean").alias("cu"), F.col("v10_mean").alias("cv"),
    )
    # Every target row carries the winds of all models, so the dense grid is
    # built and joined once however many models there are.
    winds = [(PERSISTENCE, F.col("pu"), F.col("pv")), (CLIMATOLOGY, F.col("cu"), F.col("cv"))]
    if models:
        keyed = mf.select(
            "model", "init_time", F.col("lead_hours").alias("step"),
            snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
            best_struct(MODEL_VARS).alias("f"),
        )
        located = keyed.join(grid.lats_b(), "latitude").join(grid.lons_b(), "longitude")
        best = located.groupBy("model", "init_time", "step", "i", "j").agg(F.max("f").alias("f"))
        # One row per forecast key with a map of every model's values.
        by_key = best.groupBy("init_time", "step", "i", "j").agg(
            F.map_from_entries(F.collect_list(F.struct("model", "f"))).alias("fm")
        )
        base = base.join(by_key, ["init_time", "step", "i", "j"], "left")
        winds += [(m, *[F.coalesce(F.col("fm")[F.lit(m)][c], F.lit(0.0)) for c in ("u10", "v10")]) for m in models]
    errors = base.select("batch_idx", "step", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), (u - F.col("tu")).alias("du"), (v - F.col("tv")).alias("dv")) for m, u, v in winds
    ])).alias("e")).select("batch_idx", "step", "e.*")
    return vf.batch_metrics(errors).select("model", "batch_idx", "step", "rmse", "mae")


def batch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind RMSE and MAE per model, scored test batch and lead step."""
    return model_batch_metrics(spark, base_dir)


def skill_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill of the tuned model against each baseline by lead step, with a 95 % interval."""
    return vf.skill_intervals(model_batch_metrics(spark, base_dir), "finetuned", [PERSISTENCE, "pretrained", CLIMATOLOGY])


def neighbour_forecaster_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind error of the forecaster that sees neighbouring cells, and its gain over the single-cell one."""
    from gridcast.plans.frames import score_frame_model
    from gridcast.session import work_dir

    obs = observations(spark, base_dir)
    path = work_dir(spark, "neighbour-coefficients")
    nm.fit_neighbour_model(*nm.training_frames(obs, build_grid(obs))).coalesce(1).write.parquet(path)
    predictor = nm.neighbour_predictor(spark.read.parquet(path))
    scores = score_frame_model(obs, lambda: predictor).select("step", "rmse", "mae")
    single = tuned_rollout_scores(spark, base_dir).select("step", F.col("rmse").alias("single_cell_rmse"))
    return scores.join(single, "step").select("*", vf.skill(F.col("rmse"), F.col("single_cell_rmse")).alias("gain"))


def _with_skill(summary: DataFrame) -> DataFrame:
    pers = summary.where(F.col("model") == PERSISTENCE).select("step", F.col("rmse").alias("_p"))
    return summary.join(F.broadcast(pers), "step", "left").select(
        "model", "step", "rmse", "mae", vf.skill(F.col("rmse"), F.col("_p")).alias("skill")
    )


BATCH_METRICS_SCHEMA = "batch_idx bigint, step int, rmse double, mae double"
SUMMARY_SCHEMA = "model string, step int, rmse double, mae double, skill double"


def evaluate_models_to(spark: SparkSession, base_dir: str, results_dir: str) -> DataFrame:
    """Score all models, write the metric sets under ``results_dir`` and
    return the per-step summary read back from what was written.

    ``results_dir/batch_metrics/model=<name>/`` holds one headered CSV set
    per model; ``results_dir/summary/`` holds the per-step summary. The
    summary is computed from the written per-batch sets, so the expensive
    scoring runs once and the lineage is cut at the write.
    """
    from gridcast.sources.results import read_metric_set, write_metric_sets

    batches_dir = f"{results_dir.rstrip('/')}/batch_metrics"
    summary_dir = f"{results_dir.rstrip('/')}/summary"
    write_metric_sets(model_batch_metrics(spark, base_dir), batches_dir, ["model"])
    written = read_metric_set(spark, batches_dir, BATCH_METRICS_SCHEMA, ["model"])
    summary = _with_skill(vf.lead_time_summary(written))
    write_metric_sets(summary.coalesce(1), summary_dir)
    return read_metric_set(spark, summary_dir, SUMMARY_SCHEMA)


def evaluate_forecast_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persistence, climatology and the external models by lead step with
    skill against persistence; metric sets are written to a fresh folder
    under the session's checkpoint folder."""
    from gridcast.session import work_dir

    return evaluate_models_to(spark, base_dir, work_dir(spark, "evaluation"))


def published_metrics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide per-step table: RMSE of every model, the tuned model's MAE and
    its skill against each baseline."""
    summary = vf.lead_time_summary(model_batch_metrics(spark, base_dir))

    def pick(model: str, metric: str) -> F.Column:
        return F.max(F.when(F.col("model") == model, F.col(metric)))

    wide = summary.groupBy("step").agg(
        pick("finetuned", "rmse").alias("rmse_finetuned"),
        pick("pretrained", "rmse").alias("rmse_pretrained"),
        pick(PERSISTENCE, "rmse").alias("rmse_persistence"),
        pick(CLIMATOLOGY, "rmse").alias("rmse_climatology"),
        pick("finetuned", "mae").alias("mae_finetuned"),
    )
    ft = F.col("rmse_finetuned")
    return wide.select(
        "step", "rmse_finetuned", "rmse_pretrained", "rmse_persistence", "rmse_climatology", "mae_finetuned",
        vf.skill(ft, F.col("rmse_persistence")).alias("skill_vs_persistence"),
        vf.skill(ft, F.col("rmse_pretrained")).alias("skill_vs_pretrained"),
        vf.skill(ft, F.col("rmse_climatology")).alias("skill_vs_climatology"),
    )


MODEL_BATCH_METRICS_SQL = "WITH " + TEST_CTES + """,
models AS (SELECT DISTINCT model FROM model_forecasts),
full_inits AS (SELECT init_time FROM model_forecasts GROUP BY init_time
               HAVING count(DISTINCT model) = (SELECT count(*) FROM models)),
scored AS (SELECT k, CAST(row_number() OVER (ORDER BY k) - 1 AS BIGINT) AS number
           FROM tsamples t JOIN times tt ON tt.pos = t.base + t.k + 24
           WHERE tt.valid_time IN (SELECT init_time FROM full_inits)),
tr AS (SELECT valid_time FROM times, sz WHERE pos < sz.n_train),
cm AS (SELECT lat, lon, avg(u10) AS u10, avg(v10) AS v10 FROM obs
       WHERE valid_time IN (SELECT valid_time FROM tr) GROUP BY lat, lon),
cl AS (SELECT la.i, lo.j, coalesce(cm.u10, 0) AS u10, coalesce(cm.v10, 0) AS v10
       FROM lats la CROSS JOIN lons lo LEFT JOIN cm ON cm.lat = la.lat AND cm.lon = lo.lon),
rows_ AS (SELECT p.*, s2.number // 2 AS bb, tt.valid_time AS init_time
          FROM tpairs p JOIN scored s2 ON s2.k = p.k JOIN sz ON TRUE JOIN times tt ON tt.pos = sz.n_rest + p.k + 24),
mf AS (SELECT * FROM (
         SELECT model, init_time, lead_hours, round_even(latitude, 2) AS lat, round_even(longitude, 2) AS lon,
                CASE WHEN isnan(u10) THEN NULL ELSE u10 END AS u10, CASE WHEN isnan(v10) THEN NULL ELSE v10 END AS v10,
                row_number() OVER (PARTITION BY model, init_time, lead_hours, round_even(latitude, 2), round_even(longitude, 2)
                                   ORDER BY CASE WHEN isnan(t2m) THEN NULL ELSE t2m END DESC NULLS LAST,
                                            CASE WHEN isnan(u10) THEN NULL ELSE u10 END DESC NULLS LAST,
                                            CASE WHEN isnan(v10) THEN NULL ELSE v10 END DESC NULLS LAST,
                                            CASE WHEN isnan(msl) THEN NULL ELSE msl END DESC NULLS LAST) AS rn
         FROM model_forecasts) WHERE rn = 1),
mfij AS (SELECT mf.*, la.i, lo.j FROM mf JOIN lats la ON la.lat = mf.lat JOIN lons lo ON lo.lon = mf.lon),
err AS (
  SELECT 'persistence' AS model, bb, s, f_u10 - o_u10 AS du, f_v10 - o_v10 AS dv FROM rows_
  UNION ALL
  SELECT 'climatology', bb, s, cl.u10 - o_u10, cl.v10 - o_v10 FROM rows_ JOIN cl ON cl.i = rows_.i AND cl.j = rows_.j
  UNION ALL
  SELECT m.model, bb, s, coalesce(f.u10, 0) - o_u10, coalesce(f.v10, 0) - o_v10
  FROM rows_ CROSS JOIN models m
  LEFT JOIN mfij f ON f.model = m.model AND f.init_time = rows_.init_time AND f.lead_hours = rows_.s
                   AND f.i = rows_.i AND f.j = rows_.j
)
SELECT model, bb AS batch_idx, s AS step, sqrt(avg(du * du) + avg(dv * dv)) AS rmse,
       avg(abs(du)) + avg(abs(dv)) AS mae
FROM err GROUP BY model, bb, s
"""

BATCH_METRICS_SQL = MODEL_BATCH_METRICS_SQL

EVALUATE_FORECAST_MODELS_SQL = "WITH bm AS (" + MODEL_BATCH_METRICS_SQL + """),
su AS (SELECT model, step, avg(rmse) AS rmse, avg(mae) AS mae FROM bm GROUP BY model, step)
SELECT su.model, su.step, su.rmse, su.mae,
       CASE WHEN p.rmse = 0 THEN NULL ELSE 100 * (p.rmse - su.rmse) / p.rmse END AS skill
FROM su LEFT JOIN su p ON p.model = 'persistence' AND p.step = su.step
"""

PUBLISHED_METRICS_TABLE_SQL = "WITH ev AS (" + EVALUATE_FORECAST_MODELS_SQL + """)
SELECT f.step, f.rmse, pr.rmse, pe.rmse, cl.rmse, f.mae,
       CASE WHEN pe.rmse = 0 THEN NULL ELSE 100 * (pe.rmse - f.rmse) / pe.rmse END,
       CASE WHEN pr.rmse = 0 THEN NULL ELSE 100 * (pr.rmse - f.rmse) / pr.rmse END,
       CASE WHEN cl.rmse = 0 THEN NULL ELSE 100 * (cl.rmse - f.rmse) / cl.rmse END
FROM ev f JOIN ev pr ON pr.step = f.step AND pr.model = 'pretrained'
JOIN ev pe ON pe.step = f.step AND pe.model = 'persistence'
JOIN ev cl ON cl.step = f.step AND cl.model = 'climatology'
WHERE f.model = 'finetuned'
"""


def write_metric_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the per-batch metrics of every model as one headered CSV set per
    model (no index column) and return what was written, read back."""
    from gridcast.session import work_dir
    from gridcast.sources.results import read_metric_set
    from gridcast.sources.results import write_metric_sets as write_sets

    out = f"{work_dir(spark, 'metric-sets')}/batch_metrics"
    write_sets(model_batch_metrics(spark, base_dir), out, ["model"])
    return read_metric_set(spark, out, BATCH_METRICS_SCHEMA, ["model"])


def latest_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate the models into a fresh results folder (per-batch sets, then
    the summary) and return the rows of the newest result set there."""
    from gridcast.session import work_dir
    from gridcast.sources.results import read_latest_results as read_latest

    results = work_dir(spark, "results")
    evaluate_models_to(spark, base_dir, results)
    return read_latest(spark, results)


def epoch_metrics(spark: SparkSession, base_dir: str, epochs: int = 5, seed: int = 7) -> DataFrame:
    """Per epoch, the metric rows a training loop logs for the fitted linear
    forecaster rolled out twelve steps.

    ``val`` rows are batch-size-weighted means over the validation batches
    (batches of two in sample order, a short last batch kept): RMSE and MAE
    per step and the composite loss. ``train`` rows are the values of the
    epoch's last batch in its seeded shuffled order. Rows are long:
    ``(epoch, stage, metric, step, value)``, step null for the loss.
    """
    from gridcast.operators.samples import shuffle_samples

    obs = observations(spark, base_dir)
    grid = build_grid(obs)
    predictor = fc.linear_predictor(fc.coefficients(_fit(obs, grid)))
    train_states = split_states(obs, grid, "train")

    # Validation: batches weigh by their rows, which are as many for every sample.
    val = vf.step_scores(vf.with_batch(fc.rollout(split_states(obs, grid, "val"), predictor)), ["batch_idx", "step"])
    weighted = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("rmse", "mae", "loss")]
    val_long = _logged(val.groupBy("step").agg(*weighted), []).select(
        F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), F.lit("val").alias("stage"), "metric", "step", "value"
    )
    # Training: the last batch of each epoch's shuffled order.
    order = shuffle_samples(sample_index(grid, splits=("train",)).select("sample_id"), seed=seed, epochs=epochs)
    last = order.groupBy("epoch").agg(F.max("batch_idx").alias("batch_idx"))
    members = order.join(F.broadcast(last), ["epoch", "batch_idx"]).select("epoch", "sample_id")
    # A sample may close several epochs: roll it out once, then attach each epoch.
    closing = train_states.join(F.broadcast(members.select("sample_id").distinct()), "sample_id", "left_semi")
    train_rows = fc.rollout(closing, predictor).join(F.broadcast(members), "sample_id")
    train_long = _logged(vf.step_scores(train_rows, ["epoch", "step"]), ["epoch"]).select("epoch", F.lit("train").alias("stage"), "metric", "step", "value")
    return train_long.unionByName(val_long).withColumn("epoch", F.col("epoch").cast("int"))


def _logged(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Scores per step as ``metric, step, value`` rows, and the loss summed over steps without one."""
    steps = F.collect_list(F.struct("step", "rmse", "mae")).alias("steps")

    def entry(metric: str, step: F.Column, value: F.Column) -> F.Column:
        return F.struct(F.lit(metric).alias("metric"), step.cast("int").alias("step"), value.alias("value"))

    rmse = F.transform("steps", lambda s: entry("rmse", s["step"], s["rmse"]))
    mae = F.transform("steps", lambda s: entry("mae", s["step"], s["mae"]))
    loss = F.array(entry("loss", F.lit(None), F.col("loss")))
    return scores.groupBy(*keys).agg(steps, F.sum("loss").alias("loss")).select(*keys, F.explode(F.concat(rmse, mae, loss)).alias("m")).select(*keys, "m.*")


# next = 2*now - prev keeps the last difference, so step s is now + s*(now - prev).
LINEAR_ROLLOUT_SQL = "WITH " + TEST_CTES + """
SELECT p.k AS sample_id, p.s AS step, p.i, p.j,
       p.f_t2m + p.s * (p.f_t2m - d.t2m), p.f_u10 + p.s * (p.f_u10 - d.u10),
       p.f_v10 + p.s * (p.f_v10 - d.v10), p.f_msl + p.s * (p.f_msl - d.msl)
FROM tpairs p JOIN sz ON TRUE JOIN dense d ON d.pos = sz.n_rest + p.k AND d.i = p.i AND d.j = p.j
"""

FIT_FORECASTER_SQL = "WITH " + AXES_CTES + """,
tri AS (SELECT * FROM (
         SELECT pos, lag(t2m, 24) OVER w AS p_t2m, lag(u10, 24) OVER w AS p_u10,
                lag(v10, 24) OVER w AS p_v10, lag(msl, 24) OVER w AS p_msl,
                t2m AS n_t2m, u10 AS n_u10, v10 AS n_v10, msl AS n_msl,
                lead(t2m, 1) OVER w AS x_t2m, lead(u10, 1) OVER w AS x_u10,
                lead(v10, 1) OVER w AS x_v10, lead(msl, 1) OVER w AS x_msl
         FROM dense WINDOW w AS (PARTITION BY i, j ORDER BY pos)) t, sz
       WHERE t.pos - 24 BETWEEN 0 AND sz.n_train - 37),
lg AS (SELECT 't2m' AS variable, p_t2m AS xp, n_t2m AS xn, x_t2m AS y FROM tri
       UNION ALL SELECT 'u10', p_u10, n_u10, x_u10 FROM tri
       UNION ALL SELECT 'v10', p_v10, n_v10, x_v10 FROM tri
       UNION ALL SELECT 'msl', p_msl, n_msl, x_msl FROM tri),
ag AS (SELECT variable, count(*) AS n, avg(y) AS my, avg(xn) AS mn, avg(xp) AS mp,
              var_pop(xn) AS vn, var_pop(xp) AS vp, covar_pop(xn, xp) AS cnp,
              covar_pop(y, xn) AS cyn, covar_pop(y, xp) AS cyp FROM lg GROUP BY variable),
so AS (SELECT *, vn * vp - cnp * cnp AS det FROM ag),
co AS (SELECT variable, n, det > 1e-12 * vn * vp AND det > 0 AS ok,
              (cyn * vp - cyp * cnp) / det AS b, (cyp * vn - cyn * cnp) / det AS c, my, mn, mp FROM so)
SELECT variable, CASE WHEN ok THEN my - b * mn - c * mp ELSE 0 END AS a,
       CASE WHEN ok THEN b ELSE 1 END AS b, CASE WHEN ok THEN c ELSE 0 END AS c, n
FROM co
"""

WRITE_METRIC_SETS_SQL = BATCH_METRICS_SQL

LATEST_EVALUATION_SQL = EVALUATE_FORECAST_MODELS_SQL

# The fit as above, then a recursive rollout of the wind components (the
# scores need only u10 and v10), scored per batch against persistence.
TUNED_ROLLOUT_SCORES_SQL = "WITH RECURSIVE " + TEST_CTES + """,
tri AS (SELECT * FROM (
         SELECT pos, lag(u10, 24) OVER w AS p_u10, lag(v10, 24) OVER w AS p_v10,
                u10 AS n_u10, v10 AS n_v10, lead(u10, 1) OVER w AS x_u10, lead(v10, 1) OVER w AS x_v10
         FROM dense WINDOW w AS (PARTITION BY i, j ORDER BY pos)) t, sz
       WHERE t.pos - 24 BETWEEN 0 AND sz.n_train - 37),
lg AS (SELECT 'u10' AS variable, p_u10 AS xp, n_u10 AS xn, x_u10 AS y FROM tri
       UNION ALL SELECT 'v10', p_v10, n_v10, x_v10 FROM tri),
ag AS (SELECT variable, count(*) AS n, avg(y) AS my, avg(xn) AS mn, avg(xp) AS mp,
              var_pop(xn) AS vn, var_pop(xp) AS vp, covar_pop(xn, xp) AS cnp,
              covar_pop(y, xn) AS cyn, covar_pop(y, xp) AS cyp FROM lg GROUP BY variable),
so AS (SELECT *, vn * vp - cnp * cnp AS det FROM ag),
co AS (SELECT variable, det > 1e-12 * vn * vp AND det > 0 AS ok,
              (cyn * vp - cyp * cnp) / det AS b, (cyp * vn - cyn * cnp) / det AS c, my, mn, mp FROM so),
fit AS (SELECT variable, CASE WHEN ok THEN my - b * mn - c * mp ELSE 0 END AS a,
               CASE WHEN ok THEN b ELSE 1 END AS b, CASE WHEN ok THEN c ELSE 0 END AS c FROM co),
cf AS (SELECT max(a) FILTER (WHERE variable = 'u10') AS au, max(b) FILTER (WHERE variable = 'u10') AS bu,
              max(c) FILTER (WHERE variable = 'u10') AS cu, max(a) FILTER (WHERE variable = 'v10') AS av,
              max(b) FILTER (WHERE variable = 'v10') AS bv, max(c) FILTER (WHERE variable = 'v10') AS cv FROM fit),
start AS (SELECT t.k, p.i, p.j, p.u10 AS pu, n.u10 AS nu, p.v10 AS pv, n.v10 AS nv
          FROM tsamples t JOIN dense p ON p.pos = t.base + t.k
          JOIN dense n ON n.pos = t.base + t.k + 24 AND n.i = p.i AND n.j = p.j),
r(k, i, j, s, pu, nu, pv, nv) AS (
  SELECT k, i, j, 0, pu, nu, pv, nv FROM start
  UNION ALL
  SELECT k, i, j, s + 1, nu, cf.au + cf.bu * nu + cf.cu * pu, nv, cf.av + cf.bv * nv + cf.cv * pv
  FROM r, cf WHERE s < 12),
err AS (SELECT 'tuned' AS model, p.b, p.s, r.nu - p.o_u10 AS du, r.nv - p.o_v10 AS dv
        FROM tpairs p JOIN r ON r.k = p.k AND r.s = p.s AND r.i = p.i AND r.j = p.j
        UNION ALL
        SELECT 'persistence', b, s, f_u10 - o_u10, f_v10 - o_v10 FROM tpairs),
bm AS (SELECT model, b, s, sqrt(avg(du * du) + avg(dv * dv)) AS rmse, avg(abs(du)) + avg(abs(dv)) AS mae
       FROM err GROUP BY model, b, s),
su AS (SELECT model, s, avg(rmse) AS rmse, avg(mae) AS mae FROM bm GROUP BY model, s)
SELECT t.s AS step, t.rmse, t.mae, p.rmse AS persistence_rmse,
       CASE WHEN p.rmse = 0 THEN NULL ELSE 100 * (p.rmse - t.rmse) / p.rmse END AS skill
FROM su t JOIN su p ON p.s = t.s AND p.model = 'persistence' WHERE t.model = 'tuned'
"""
