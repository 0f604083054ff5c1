"""Gap requests, skill intervals, the neighbour model and epoch metrics against plain versions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS
from gridcast.operators import forecast as fc
from gridcast.operators import neighbour_model as nm
from gridcast.operators.backfill import gap_requests
from gridcast.operators.grid import build_grid
from gridcast.operators.samples import sample_index, shuffle_samples, split_states
from gridcast.operators.verify import skill_intervals
from gridcast.plans import evaluation
from gridcast.sources.tables import observations


def fewest(days: list[int], reach: int) -> int:
    """The least number of windows of ``reach`` days that hold all ``days``, by trying every cut."""
    best = [0]
    for i in range(len(days)):
        best.append(min(best[k] + 1 for k in range(i + 1) if days[i] - days[k] < reach))
    return best[-1]


def test_no_plan_needs_fewer_requests(spark):
    rng = np.random.default_rng(3)
    start, days, reach = date(2024, 2, 20), 40, 5
    origin = datetime(2024, 2, 20, tzinfo=timezone.utc)
    cells, stored, missing = [(40.0 + i, 1.0) for i in range(12)], [], {}
    for lat, lon in cells[:-1]:
        gaps = set(rng.choice(days * 24, rng.integers(0, 25), replace=False).tolist())
        missing[lat] = gaps
        stored += [(origin + timedelta(hours=h), lat + 0.001, lon) for h in range(days * 24) if h not in gaps]
        stored += [(origin + timedelta(hours=h, minutes=30), lat, lon) for h in gaps] + stored[-3:]
    missing[cells[-1][0]] = set(range(days * 24))
    stored += [(origin - timedelta(hours=1), 40.0, 1.0), (origin + timedelta(days=days), 40.0, 1.0), (origin, 80.0, 1.0), (None, 40.0, 1.0)]
    obs = spark.createDataFrame(stored, "valid_time timestamp, latitude double, longitude double")
    grid = spark.createDataFrame(cells, "latitude double, longitude double")
    end = start + timedelta(days=days - 1)
    requests = gap_requests(obs, grid, start, end, reach).orderBy("latitude", "start_date").collect()
    for lat, gaps in missing.items():
        own = [r for r in requests if r["latitude"] == lat]
        held = [{h for h in gaps if r["start_date"] <= start + timedelta(days=h // 24) <= r["end_date"]} for r in own]
        assert [len(h) for h in held] == [r["missing_hours"] for r in own] and sum(map(len, held)) == len(gaps) == len(set().union(*held))
        assert len(own) == fewest(sorted({h // 24 for h in gaps}), reach)
        assert all((r["end_date"] - r["start_date"]).days < reach and r["date_range"] == f"{r['start_date']}/{r['end_date']}" for r in own)
    filled = [(origin + timedelta(hours=h), lat, 1.0) for lat, gaps in missing.items() for h in gaps]
    assert gap_requests(obs.union(spark.createDataFrame(filled, obs.schema)), grid, start, end, reach).count() == 0


def test_skill_intervals_equal_a_plain_bootstrap(spark):
    rng = np.random.default_rng(4)
    f, b = rng.uniform(1, 2, 25), rng.uniform(1, 3, 25)
    rows = [(m, i, 1, float(x[i])) for m, x in (("own", f), ("other", b), ("same", f), ("none", 0 * f)) for i in range(25)]
    batches = spark.createDataFrame(rows, "model string, batch_idx long, step int, rmse double")
    found = {r["baseline"]: r for r in skill_intervals(batches, "own", ["other", "same", "none"]).collect()}
    blocks = np.array([[x[i : i + 2].sum() for i in range(0, 25, 2)] for x in (f, b)])
    drawn = blocks[:, rng.integers(0, 13, (200_000, 13))].sum(axis=2)
    skills = 100 * (drawn[1] - drawn[0]) / drawn[1]
    r = found["other"]
    assert r["skill"] == pytest.approx(100 * (b.mean() - f.mean()) / b.mean())
    assert 0.015 < (skills < r["low"]).mean() < 0.035 and 0.965 < (skills < r["high"]).mean() < 0.985
    assert [found["same"][c] for c in ("skill", "low", "high")] == [0, 0, 0] and [found["none"][c] for c in ("skill", "low", "high")] == [None] * 3
    assert {tuple(r) for r in skill_intervals(batches.repartition(3), "own", ["other"]).collect()} == {tuple(found["other"])}


def test_neighbour_model_equals_a_direct_solution(spark, monkeypatch):
    rng = np.random.default_rng(8)
    height, width, samples = 4, 5, 30
    frames = {t: {v: rng.normal(3, 2, (samples, height, width)) for v in MODEL_VARS} for t in ("prev", "now", "then")}
    columns = [(t, v) for t in frames for v in MODEL_VARS]
    rows = [tuple(frames[t][v][k].tolist() for t, v in columns) for k in range(samples)]
    table = spark.createDataFrame(rows, ", ".join(f"{t}_{v} array<array<double>>" for t, v in columns)).repartition(3)
    scale = {v: (float(frames["now"][v].mean()), float(frames["now"][v].std())) for v in MODEL_VARS}

    scaled = {t: {v: (x - scale[v][0]) / scale[v][1] for v, x in frames[t].items()} for t in frames}
    terms, values = [], []
    for k in range(samples):
        for i in range(height):
            for j in range(width):
                around = [(min(max(i + a, 0), height - 1), min(max(j + b, 0), width - 1)) for a in (-1, 0, 1) for b in (-1, 0, 1)]
                terms.append([1.0, *(scaled[t][v][k][c] for t in ("prev", "now") for v in MODEL_VARS for c in around)])
                values.append([scaled["then"][v][k, i, j] for v in MODEL_VARS])
    x, y = np.array(terms), np.array(values)
    # The penalty as further equations of an ordinary least-squares problem.
    extra = np.sqrt(nm.PENALTY * len(x)) * np.eye(x.shape[1])[1:]
    expected = np.linalg.lstsq(np.vstack([x, extra]), np.vstack([y, np.zeros((len(extra), 4))]), rcond=None)[0]

    monkeypatch.setattr(nm, "CELLS", 10)
    coefficients = nm.fit_neighbour_model(table, scale)
    found = {(r["variable"], r["term"]): r["value"] for r in coefficients.collect()}
    assert np.allclose([[found[v, t] for v in MODEL_VARS] for t in nm.TERMS], expected, atol=1e-8)
    predicted = nm.neighbour_predictor(coefficients)({v: frames["prev"][v][0] for v in MODEL_VARS}, {v: frames["now"][v][0] for v in MODEL_VARS})
    for n, v in enumerate(MODEL_VARS):
        assert np.allclose(predicted[v].ravel(), (x[: height * width] @ expected)[:, n] * scale[v][1] + scale[v][0])


def test_epoch_metrics_equal_plain_means(spark, sf001):
    """Means over the validation batches, weighted by their samples, and each epoch's last shuffled batch."""
    obs = observations(spark, sf001)
    grid = build_grid(obs)
    predictor = fc.linear_predictor(fc.coefficients(evaluation.fit_forecaster(spark, sf001)))

    def errors(split: str, samples: list[int] | None = None):
        rows = fc.rollout(split_states(obs, grid, split), predictor)
        if samples is not None:
            rows = rows.where(F.col("sample_id").isin(samples))
        return rows.select("sample_id", "step", *[(F.col(f"forecast.{v}") - F.col(f"target.{v}")).alias(v) for v in MODEL_VARS]).toPandas()

    def scores(rows) -> dict:
        mse = (rows[MODEL_VARS] / [1, 1, 1, 500]).pow(2).groupby(rows.step).mean()
        mae = rows[MODEL_VARS].abs().groupby(rows.step).mean()
        out = {("rmse", s): (mse.u10[s] + mse.v10[s]) ** 0.5 for s in mse.index} | {("mae", s): mae.u10[s] + mae.v10[s] for s in mse.index}
        return out | {("loss", None): (mse.u10 + mse.v10 + 0.1 * (mse.t2m + mse.msl)).sum()}

    found = {}
    for r in evaluation.epoch_metrics(spark, sf001, epochs=2).collect():
        found.setdefault((r["stage"], r["epoch"]), {})[r["metric"], r["step"]] = r["value"]
    val = errors("val")
    batches = [(rows.sample_id.nunique(), scores(rows)) for _, rows in val.groupby(val.sample_id // 2)]
    total = sum(n for n, _ in batches)
    expected = {key: sum(n * x[key] for n, x in batches) / total for key in batches[0][1]}
    assert found["val", 0] == pytest.approx(expected) and found["val", 1] == pytest.approx(expected)
    order = shuffle_samples(sample_index(grid, splits=("train",)).select("sample_id"), seed=7, epochs=2).toPandas()
    for epoch, rows in order.groupby("epoch"):
        last = rows[rows.batch_idx == rows.batch_idx.max()].sample_id.tolist()
        assert found["train", epoch] == pytest.approx(scores(errors("train", last)))
