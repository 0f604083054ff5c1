"""Whole-frame rollout: a predictor that sees entire 2-D frames.

A neural weather model predicts a whole frame from the two previous ones,
so it cannot run cell by cell. Each sample's packed inputs (see
``gridcast.operators.frames.model_inputs``) go to ``mapInPandas``: the
predictor is built once per task, and all ``K`` steps of a sample run in
that task, feeding each predicted frame back as the newest state. Output
rows are unpacked to ``(split, sample_id, step, i, j, ...)`` in the grid's
own column order, so they score like the cell-wise forecasters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS
from gridcast.functions.shipping import ship_by_value

# A frame predictor maps (prev, now) -- dicts of variable -> [H, W] arrays --
# to the next frames in the same form.
FramePredictor = Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], dict[str, np.ndarray]]

ship_by_value(__name__)

OUT_SCHEMA = (
    "split string, sample_id bigint, step int, "
    + ", ".join(f"{v} array<array<double>>" for v in MODEL_VARS)
)


def persistence_frames(prev: dict[str, np.ndarray], now: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The latest frames are the forecast."""
    return {v: now[v].copy() for v in now}


def trend_frames(prev: dict[str, np.ndarray], now: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``2*now - prev`` per variable and cell."""
    return {v: 2.0 * now[v] - prev[v] for v in now}


def _neighbour_mean(frame: np.ndarray) -> np.ndarray:
    def around(x: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(np.pad(x, 1), (3, 3)).sum(axis=(2, 3))

    return around(frame) / around(np.ones_like(frame))


def smoothed_frames(prev: dict[str, np.ndarray], now: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Each cell becomes the mean of the latest frame over itself and its direct neighbours."""
    return {v: _neighbour_mean(now[v]) for v in now}


def rollout_frames(inputs: DataFrame, make_predictor: Callable[[], FramePredictor], steps: int = 12) -> DataFrame:
    """Packed forecasts ``(split, sample_id, step, <var> [H][W])`` per sample.

    ``make_predictor`` is called once per task (load a model there).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = make_predictor()
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = []
                prev = {v: np.array([np.asarray(r) for r in getattr(row, f"surf_{v}")[0]]) for v in MODEL_VARS}
                now = {v: np.array([np.asarray(r) for r in getattr(row, f"surf_{v}")[1]]) for v in MODEL_VARS}
                for s in range(1, steps + 1):
                    nxt = predict(prev, now)
                    out.append((row.split, int(row.sample_id), s, *[nxt[v].tolist() for v in MODEL_VARS]))
                    prev, now = now, nxt
                yield pd.DataFrame(out, columns=["split", "sample_id", "step", *MODEL_VARS])

    cols = ["split", "sample_id", *[f"surf_{v}" for v in MODEL_VARS]]
    return inputs.select(*cols).mapInPandas(run, OUT_SCHEMA)


def unpack_forecasts(packed: DataFrame, wrapped: DataFrame) -> DataFrame:
    """Packed forecasts in wrapped-longitude order back to ``(i, j)`` rows.

    ``wrapped`` maps each longitude position ``j`` to its wrapped position
    ``jw`` (see ``gridcast.operators.frames.wrapped_positions``).
    """
    rows = packed.select(
        "split", "sample_id", "step",
        F.posexplode(F.arrays_zip(*[F.col(v).alias(v) for v in MODEL_VARS])).alias("i", "r"),
    )
    cells = rows.select(
        "split", "sample_id", "step", F.col("i").cast("int").alias("i"),
        F.posexplode(F.arrays_zip(*[F.col(f"r.{v}").alias(v) for v in MODEL_VARS])).alias("jw", "c"),
    )
    return cells.join(F.broadcast(wrapped.select("j", "jw")), "jw").select(
        "split", "sample_id", "step", "i", "j", F.struct(*[F.col(f"c.{v}").alias(v) for v in MODEL_VARS]).alias("forecast")
    )
