"""Jobs without a SQL restatement, checked against plain-Python versions
computed from the same stored rows."""

from __future__ import annotations

import io
import math
import re
import zipfile

import pandas as pd
import pytest

from conftest import table_dirs
from gridcast.plans import evaluation, ingest, runs
from helpers import duck, frames_equal

DIRS = table_dirs()
IDS = [d.rstrip("/").split("/")[-1] for d in DIRS]


def _parse_archive(path: str, content: bytes) -> list[tuple]:
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = [n for n in zf.namelist() if n.lower().endswith(".csv")]
        if not names:
            return []
        text = zf.read(names[0]).decode("latin-1")
    except Exception:
        return []
    lines = [ln.split("#", 1)[0] for ln in text.splitlines()]
    lines = [ln for ln in lines if ln.strip()]
    if not lines:
        return []
    header = [h.strip() for h in lines[0].split(",")]
    out = []
    for ln in lines[1:]:
        f = ln.split(",")
        if len(f) > len(header):
            continue
        f = f + [None] * (len(header) - len(f))
        rec = {}
        for h, v in zip(header, f):
            v = None if v is None else v.strip()
            rec[h] = None if v in (None, "") or v.lower() == "nan" else v
        row = [path, rec.get("valid_time")]
        for c in ["latitude", "longitude", "u10", "v10", "t2m", "d2m", "msl", "sp"]:
            v = rec.get(c)
            try:
                row.append(None if v is None else float(v))
            except ValueError:
                row.append(None)
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("base", DIRS, ids=IDS)
def test_read_zipped_csv_matches_python(spark, base):
    arch = duck(base).execute("SELECT path, content FROM archives").fetchall()
    want = [r for p, c in arch for r in _parse_archive(p, bytes(c))]
    cols = ["path", "valid_time", "latitude", "longitude", "u10", "v10", "t2m", "d2m", "msl", "sp"]
    got = ingest.read_zipped_csv(spark, base).toPandas()
    frames_equal(got, pd.DataFrame(want, columns=cols), tol=0)


def _long_logs(base: str) -> pd.DataFrame:
    rows = []
    for path, content in duck(base).execute("SELECT path, content FROM run_logs").fetchall():
        if not path.endswith(".csv"):
            continue
        lines = content.replace("\r", "").split("\n")
        if len(lines) < 2 or not lines[1].strip():
            continue
        phase = int(re.search(r"phase(\d+)", path).group(1))
        lr = re.search(r"lr_([^/]*)", path).group(1)
        epoch = int(re.search(r"epoch[_=](\d+)", path).group(1))
        for h, v in zip(lines[0].split(","), lines[1].split(",")):
            h = h.strip()
            stage, name = (h.split("/", 1) if "/" in h else (None, h))
            m = re.match(r"^(.*)_step_(\d+)$", name)
            metric, step = (m.group(1), int(m.group(2))) if m else (name, None)
            try:
                value = float(v.strip())
            except ValueError:
                value = None
            rows.append((phase, lr, epoch, stage, metric, step, value))
    return pd.DataFrame(rows, columns=["phase", "lr", "epoch", "stage", "metric", "step", "value"])


MIN_DELTA = {1: 0.0001, 2: 0.01, 3: 0.1}


@pytest.mark.parametrize("base", DIRS, ids=IDS)
def test_rank_training_runs_matches_python(spark, base):
    long = _long_logs(base)
    out = []
    for (phase, lr), g in long.groupby(["phase", "lr"]):
        v = g[(g["stage"] == "val") & (g["metric"] == "loss") & g["step"].isna()]
        v = v[v["value"].map(lambda x: x is not None and math.isfinite(x))].sort_values("epoch")
        epochs = len(v)
        if epochs:
            best = v.sort_values(["value", "epoch"]).iloc[0]
            b, streak, stop = math.inf, 0, None
            for e, loss in zip(v["epoch"], v["value"]):
                if loss + MIN_DELTA[phase] < b:
                    b, streak = loss, 0
                else:
                    streak += 1
                if stop is None and streak >= 15:
                    stop = e
            out.append((phase, lr, epochs, int(best["epoch"]), float(best["value"]), stop))
        else:
            out.append((phase, lr, 0, None, None, None))
    want = pd.DataFrame(out, columns=["phase", "lr", "epochs", "best_epoch", "best_loss", "stop_epoch"])
    want["phase_winner"] = False
    for phase, g in want.dropna(subset=["best_loss"]).groupby("phase"):
        g = g.assign(r=g["lr"].astype(float)).sort_values(["best_loss", "r"], ascending=[True, False])
        want.loc[g.index[0], "phase_winner"] = True
    got = runs.rank_training_runs(spark, base).toPandas()
    frames_equal(got, want, ["phase", "lr"])


@pytest.mark.parametrize("base", DIRS, ids=IDS)
def test_learning_curves_match_python(spark, base):
    long = _long_logs(base)
    last = {1: 1, 2: 6, 3: 12}
    out = []
    for (phase, lr, epoch), g in long.groupby(["phase", "lr", "epoch"]):
        def pick(stage, metric, step):
            m = g[(g["stage"] == stage) & (g["metric"] == metric)]
            m = m[m["step"].isna()] if step is None else m[m["step"] == step]
            return m["value"].iloc[0] if len(m) else None
        out.append((phase, lr, epoch, pick("train", "loss", None), pick("val", "loss", None),
                    pick("val", "rmse", 1), pick("val", "rmse", last.get(phase))))
    want = pd.DataFrame(out, columns=["phase", "lr", "epoch", "train_loss", "val_loss", "val_rmse_first", "val_rmse_last"])
    frames_equal(runs.learning_curves(spark, base).toPandas(), want, ["phase", "lr", "epoch"])


def test_checkpoint_agreement_matches_its_parts(spark, sf001):
    ranked = runs.rank_training_runs(spark, sf001).toPandas().set_index(["phase", "lr"])
    best = runs.select_best_checkpoint(spark, sf001).toPandas().set_index("folder")
    got = runs.checkpoint_log_agreement(spark, sf001).toPandas()
    assert len(got) == len(ranked)
    for r in got.itertuples():
        folder = f"checkpoints/phase{r.phase}/lr_{r.lr}"
        if folder in best.index:
            assert r.ckpt_path == best.loc[folder, "path"]
            epoch = int(r.ckpt_path.rsplit("/", 1)[1].split("-")[1])
            expect = epoch == ranked.loc[(r.phase, r.lr), "best_epoch"] and abs(
                best.loc[folder, "loss"] - ranked.loc[(r.phase, r.lr), "best_loss"]) <= 0.00005
            assert r.ckpt_epoch == epoch and bool(r.agrees) == bool(expect)
        else:
            assert r.ckpt_path is None and not r.agrees


def test_metric_sets_round_trip_and_latest(spark, sf001):
    written = evaluation.write_metric_sets(spark, sf001).toPandas()
    direct = evaluation.batch_metrics(spark, sf001).toPandas()
    frames_equal(written, direct, ["model", "batch_idx", "step"], tol=0)
    latest = evaluation.latest_evaluation(spark, sf001).toPandas()
    summary = evaluation.evaluate_forecast_models(spark, sf001).toPandas()
    frames_equal(latest, summary, ["model", "step"], tol=1e-12)


def test_epoch_metrics_structure(spark, sf001):
    em = evaluation.epoch_metrics(spark, sf001).toPandas()
    val = em[em["stage"] == "val"]
    per_epoch = val.groupby("epoch")["value"].apply(lambda s: tuple(s.round(12)))
    assert per_epoch.nunique() == 1 and sorted(em["epoch"].unique()) == [0, 1, 2, 3, 4]
    for e, g in em.groupby("epoch"):
        assert len(g[(g["stage"] == "train") & (g["metric"] == "rmse")]) == 12
        assert len(g[g["metric"] == "loss"]) == 2
