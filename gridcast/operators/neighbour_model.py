"""A linear forecaster that sees a cell's neighbours and all variables.

On standardised frames, each variable's next value in a cell is linear in a
constant and in all variables, now and one input step before, over the 3 x 3
cells around it. Beyond an edge the nearest row or column stands in. Tasks
sum up products of the terms over their samples; the sums are added by Spark,
and the small system that they form is solved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS
from gridcast.functions.shipping import ship_by_value
from gridcast.operators.frame_rollout import FramePredictor
from gridcast.operators.frames import pack
from gridcast.operators.grid import Grid, densify_grid
from gridcast.operators.samples import INPUT_HOURS, samples_per_split
from gridcast.session import work_dir

ship_by_value(__name__)

PENALTY = 0.001
TERMS = ["constant", *(f"{time}_{v}_{di}_{dj}" for time in ("prev", "now") for v in MODEL_VARS for di in (-1, 0, 1) for dj in (-1, 0, 1))]
# Cells whose terms are in memory at once.
CELLS = 50_000

Scale = dict[str, tuple[float, float]]


def frame_of(rows) -> np.ndarray:
    return np.array([np.asarray(r, float) for r in rows])


def terms_by_rows(prev: dict[str, np.ndarray], now: dict[str, np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
    """The terms ``[len(TERMS), cells]`` of a few rows of standardised frames at a time."""
    padded = [np.pad(frames[v], 1, mode="edge") for frames in (prev, now) for v in MODEL_VARS]
    height, width = now[MODEL_VARS[0]].shape
    step = max(1, CELLS // max(width, 1))
    for top in range(0, height, step):
        end = min(top + step, height)
        around = [p[top + di : end + di, dj : width + dj].ravel() for p in padded for di in range(3) for dj in range(3)]
        yield slice(top, end), np.stack([np.ones_like(around[0]), *around])


def _products(scale: Scale):
    size = len(TERMS) + len(MODEL_VARS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for row in batch.itertuples(index=False):
                prev, now, then = ({v: (frame_of(getattr(row, f"{time}_{v}")) - scale[v][0]) / scale[v][1] for v in MODEL_VARS} for time in ("prev", "now", "then"))
                for rows, terms in terms_by_rows(prev, now):
                    both = np.concatenate([terms, [then[v][rows].ravel() for v in MODEL_VARS]])
                    total += both @ both.T
        a, b = np.indices(total.shape)
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "product": total.ravel()})

    return run


def training_frames(obs: DataFrame, grid: Grid) -> tuple[DataFrame, Scale]:
    """Frames ``prev, now, then`` of every training sample, and each variable's mean and deviation."""
    train = grid.splits["train"]
    last = train.start + INPUT_HOURS + samples_per_split(train.count) - 1
    path = work_dir(obs.sparkSession, "training-frames")
    dense = densify_grid(obs, grid, train.start, last + 1)
    pack(dense, grid.n_lats, grid.n_lons, key=["pos"]).write.parquet(path)
    frames = obs.sparkSession.read.parquet(path)
    values = frames.where(F.col("pos").between(train.start + INPUT_HOURS, last)).select(F.explode(F.arrays_zip(*[F.flatten(v).alias(v) for v in MODEL_VARS])).alias("c"))
    r = values.agg(*[f(f"c.{v}").alias(f"{name}_{v}") for v in MODEL_VARS for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    scale = {v: (r[f"mean_{v}"] or 0.0, r[f"std_{v}"] or 1.0) for v in MODEL_VARS}

    def at(time: str, ahead: int) -> DataFrame:
        return frames.select((F.col("pos") - ahead).alias("first"), *[F.col(v).alias(f"{time}_{v}") for v in MODEL_VARS])

    return at("prev", 0).join(at("now", INPUT_HOURS), "first").join(at("then", INPUT_HOURS + 1), "first").drop("first"), scale


def fit_neighbour_model(samples: DataFrame, scale: Scale, penalty: float = PENALTY) -> DataFrame:
    """Coefficients ``variable, term, value`` and, as terms ``mean`` and ``deviation``, the scale.

    They minimise the mean squared one-step error of all samples and cells
    plus ``penalty`` times the sum of their squares, the constant's excepted.
    Without samples every value is 0.
    """
    n, size = len(TERMS), len(TERMS) + len(MODEL_VARS)
    sums = samples.mapInPandas(_products(scale), "a int, b int, product double").groupBy("a", "b").agg(F.sum("product").alias("product"))
    total = np.zeros((size, size))
    for r in sums.collect():
        total[r["a"], r["b"]] = r["product"]
    total /= max(total[0, 0], 1.0)
    values = np.linalg.solve(total[:n, :n] + np.diag([0.0 if total[0, 0] else 1.0, *[penalty] * (n - 1)]), total[:n, n:])
    rows = [(v, term, float(x)) for v, column in zip(MODEL_VARS, values.T, strict=True) for term, x in zip(TERMS, column, strict=True)]
    rows += [(v, name, float(x)) for v in MODEL_VARS for name, x in zip(("mean", "deviation"), scale[v], strict=True)]
    return samples.sparkSession.createDataFrame(rows, "variable string, term string, value double")


def neighbour_predictor(coefficients: DataFrame) -> FramePredictor:
    """The fitted model as a whole-frame predictor."""
    value = {(r["variable"], r["term"]): r["value"] for r in coefficients.collect()}
    weights = np.array([[value[v, term] for term in TERMS] for v in MODEL_VARS])
    scale = {v: (value[v, "mean"], value[v, "deviation"]) for v in MODEL_VARS}

    def predict(prev: dict[str, np.ndarray], now: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        prev, now = ({v: (frames[v] - scale[v][0]) / scale[v][1] for v in MODEL_VARS} for frames in (prev, now))
        width = now[MODEL_VARS[0]].shape[1]
        rows = [(weights @ terms).reshape(len(MODEL_VARS), -1, width) for _, terms in terms_by_rows(prev, now)]
        return {v: frame * scale[v][1] + scale[v][0] for v, frame in zip(MODEL_VARS, np.concatenate(rows, axis=1), strict=True)}

    return predict
