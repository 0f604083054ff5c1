"""Laws of samples, frames and forecasts on stored tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.operators import forecast as fc
from gridcast.operators import frames as fr
from gridcast.operators.grid import build_grid, densify_grid
from gridcast.operators.samples import sample_index, sample_states, shuffle_samples, split_states
from gridcast.plans import evaluation, external, grid as grid_jobs
from gridcast.sources.tables import observations
from helpers import frames_equal


@pytest.fixture(scope="module")
def setup(spark, sf001):
    obs = observations(spark, sf001)
    g = build_grid(obs)
    return obs, g, densify_grid(obs, g)


def test_splits_partition_the_time_axis(setup):
    _, g, _ = setup
    sizes = [g.splits[s].count for s in ("train", "val", "test")]
    assert sum(sizes) == g.n_times
    assert g.splits["val"].start == g.splits["train"].stop + 1
    assert g.splits["test"].start == g.splits["val"].stop + 1


def test_no_sample_crosses_a_split(setup):
    obs, g, dense = setup
    st = sample_states(dense, g)
    idx = sample_index(g).toPandas()
    for name in ("train", "val", "test"):
        s = g.splits[name]
        part = idx[idx["split"] == name]
        assert len(part) == max(s.count - 36, 0)
    bounds = pd.DataFrame(
        [(n, g.splits[n].first_time, g.splits[n].last_time) for n in ("train", "val", "test")],
        columns=["split", "lo", "hi"],
    )
    rows = st.select("split", F.col("targets")[11]["target_time"].alias("last")).toPandas().merge(bounds, on="split")
    assert (pd.to_datetime(rows["last"]) <= pd.to_datetime(rows["hi"])).all()


def test_pack_then_unpack_is_identity(setup):
    _, g, dense = setup
    packed = fr.pack_frames(dense, g)
    back = fr.unpack_frames(packed).toPandas()
    want = dense.select("pos", "valid_time", "i", "j", "t2m", "u10", "v10", "msl").toPandas()
    frames_equal(back, want, ["pos", "i", "j"])


def test_shuffle_orders_are_permutations_and_stable(spark, setup):
    _, g, _ = setup
    idx = sample_index(g, splits=("train",))
    a = shuffle_samples(idx, seed=7, epochs=3).toPandas()
    b = shuffle_samples(idx.repartition(5), seed=7, epochs=3).toPandas()
    frames_equal(a, b, ["epoch", "sample_id"])
    n = idx.count()
    for e in range(3):
        assert sorted(a[a["epoch"] == e]["order"]) == list(range(n))
    o0 = a[a["epoch"] == 0].sort_values("sample_id")["order"].tolist()
    o1 = a[a["epoch"] == 1].sort_values("sample_id")["order"].tolist()
    assert o0 != o1


def test_forecast_samples_match_dense_values(spark, sf001, setup):
    _, g, dense = setup
    got = grid_jobs.forecast_samples(spark, sf001).where(F.col("split") == "test")
    d = dense.toPandas().set_index(["pos", "i", "j"])
    rows = got.select("sample_id", "step", "i", "j", "now.u10", "target.v10").toPandas()
    start = g.splits["test"].start
    now = d.loc[list(zip(start + rows["sample_id"] + 24, rows["i"], rows["j"])), "u10"].to_numpy()
    tgt = d.loc[list(zip(start + rows["sample_id"] + 24 + rows["step"], rows["i"], rows["j"])), "v10"].to_numpy()
    assert np.allclose(rows["u10"].to_numpy(), now) and np.allclose(rows["v10"].to_numpy(), tgt)
    assert len(rows) == (g.splits["test"].count - 36) * 12 * g.n_cells


def test_linear_rollout_matches_brute_force(spark, sf001, setup):
    obs, g, _ = setup
    st = split_states(obs, g, "test")
    got = fc.rollout(st, fc.linear_trend).select("sample_id", "step", "i", "j", "forecast.msl").toPandas()
    base = st.select("sample_id", "i", "j", "prev.msl", "now.msl").toPandas()
    base.columns = ["sample_id", "i", "j", "p", "n"]
    expect = []
    for r in base.itertuples():
        p, n = r.p, r.n
        for s in range(1, 13):
            p, n = n, 2 * n - p
            expect.append((r.sample_id, s, r.i, r.j, n))
    want = pd.DataFrame(expect, columns=["sample_id", "step", "i", "j", "msl"])
    frames_equal(got, want, ["sample_id", "step", "i", "j"], 1e-9)


def test_fit_matches_numpy_least_squares(spark, setup):
    obs, g, _ = setup
    train = split_states(obs, g, "train")
    fit = {r["variable"]: r for r in fc.fit_linear(train).collect()}
    t = train.select("prev.u10", "now.u10", F.col("targets")[0]["u10"].alias("y")).toPandas()
    t.columns = ["p", "n", "y"]
    design = np.column_stack([np.ones(len(t)), t["n"], t["p"]])
    coef = np.linalg.lstsq(design, t["y"].to_numpy(), rcond=None)[0]
    assert (fit["u10"]["a"], fit["u10"]["b"], fit["u10"]["c"]) == pytest.approx(tuple(coef), rel=1e-6, abs=1e-8)
    assert fit["u10"]["n"] == len(t)


def test_tuned_rollout_scores_are_consistent(spark, sf001):
    out = evaluation.tuned_rollout_scores(spark, sf001).toPandas().sort_values("step")
    pers = evaluation.persistence_lead_time_summary(spark, sf001).toPandas().sort_values("step")
    assert np.allclose(out["persistence_rmse"].to_numpy(), pers["rmse"].to_numpy())
    skill = 100 * (out["persistence_rmse"] - out["rmse"]) / out["persistence_rmse"]
    assert np.allclose(skill.to_numpy(), out["skill"].to_numpy())


def test_model_inputs_shapes(spark, sf001, setup):
    _, g, _ = setup
    r = grid_jobs.model_inputs(spark, sf001).where(F.col("split") == "test").orderBy("sample_id").first()
    assert len(r["surf_u10"]) == 2 and len(r["surf_u10"][0]) == g.n_lats and len(r["surf_u10"][0][0]) == g.n_lons
    assert r["atmos_shape"] == [4, g.n_lats, g.n_lons] and r["atmos_levels"] == [100, 250, 500, 850]
    assert r["lon"] == sorted(r["lon"]) and r["lat"] == sorted(r["lat"], reverse=True)
    assert r["time"] == g.times.where(F.col("pos") == g.splits["test"].start + 24).first()["valid_time"]


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    v = np.sort(values)
    n = len(v)
    exact = int(np.ceil(q * n))
    ranks = np.nonzero(np.isclose(v, got, rtol=0, atol=1e-12))[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - exact)) <= 0.01 * n + 1e-9


def test_approx_error_quantiles_within_rank_error(spark, sf001):
    got = external.approx_error_quantiles(spark, sf001).toPandas()
    pairs = external._pairs(spark, sf001).select("model", "lead_hours", F.sqrt(F.col("du") ** 2 + F.col("dv") ** 2).alias("e")).toPandas()
    for r in got.itertuples():
        e = pairs[(pairs["model"] == r.model) & (pairs["lead_hours"] == r.lead_hours)]["e"].to_numpy()
        assert r.n == len(e)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(e, v, q)


def test_approx_cell_wind_percentiles_within_rank_error(spark, sf001):
    got = external.approx_cell_wind_percentiles(spark, sf001).toPandas()
    o = observations(spark, sf001).select(
        F.bround("latitude", 2).alias("la"), F.bround("longitude", 2).alias("lo"), "u10", "v10"
    ).toPandas().dropna()
    o["s"] = np.sqrt(o["u10"] ** 2 + o["v10"] ** 2)
    for r in got.itertuples():
        s = o[(o["la"] == r.latitude) & (o["lo"] == r.longitude)]["s"].to_numpy()
        assert r.n == len(s) and _rank_ok(s, r.p50, 0.5) and _rank_ok(s, r.p95, 0.95)


def test_frame_and_cell_rollouts_agree(spark, sf001, setup):
    from gridcast.operators import frame_rollout as frr

    obs, g, dense = setup
    idx = sample_index(g, splits=("test",))
    inputs = fr.model_inputs(obs, g, dense, idx, with_atmosphere=False)
    packed = frr.rollout_frames(inputs, lambda: frr.trend_frames)
    frames = frr.unpack_forecasts(packed, fr.wrapped_positions(obs, g))
    a = frames.select("sample_id", "step", "i", "j", "forecast.u10", "forecast.msl").toPandas()
    cell = fc.rollout(split_states(obs, g, "test"), fc.linear_trend)
    b = cell.select("sample_id", "step", "i", "j", "forecast.u10", "forecast.msl").toPandas()
    frames_equal(a, b, ["sample_id", "step", "i", "j"], 1e-9)


def test_align_forecast_pairs_on_keys(spark, setup):
    obs, g, _ = setup
    st = split_states(obs, g, "test")
    preds = fc.persistence_forecast(st).select(
        F.lit("m").alias("model"), "split", "sample_id", "step", "i", "j", "forecast.*"
    )
    aligned = fc.align_forecast(preds, st)
    direct = fc.persistence_forecast(st)
    assert aligned.count() == direct.count()
    a = aligned.select("sample_id", "step", "i", "j", "forecast", "target").toPandas()
    b = direct.select("sample_id", "step", "i", "j", "forecast", "target").toPandas()
    assert a.sort_values(["sample_id", "step", "i", "j"]).reset_index(drop=True).equals(
        b.sort_values(["sample_id", "step", "i", "j"]).reset_index(drop=True)
    )


def test_run_log_sets_round_trip(spark, sf001, scratch):
    from gridcast.operators import runs as rn
    from gridcast.sources.tables import read_table

    long_rows = rn.read_run_logs(read_table(spark, sf001, "run_logs"))
    rn.write_run_log_sets(long_rows, f"{scratch}/runs")
    back = rn.read_run_logs(rn.run_log_files(spark, f"{scratch}/runs")).toPandas()
    want = long_rows.toPandas()
    frames_equal(back, want, ["phase", "lr", "epoch", "stage", "metric", "step"], 0)


@pytest.mark.parametrize("job", [evaluation.persistence_lead_time_summary, evaluation.batch_metrics],
                         ids=["summary", "batch_metrics"])
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = job(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    keys = [c for c in ("model", "batch_idx", "step") if c in a.columns]
    frames_equal(a, b, keys, 1e-12)
