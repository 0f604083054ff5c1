"""Run a whole-frame forecast model on the test split and score it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS
from gridcast.operators import verify as vf
from gridcast.operators.frame_rollout import FramePredictor, rollout_frames, smoothed_frames
from gridcast.operators.frames import pack
from gridcast.operators.grid import build_grid, densify_grid
from gridcast.operators.samples import INPUT_HOURS, sample_index
from gridcast.session import work_dir
from gridcast.sources.tables import observations


def score_frame_model(obs: DataFrame, make_predictor: Callable[[], FramePredictor]) -> DataFrame:
    """Wind error by lead step of a whole-frame model, and its skill against persistence.

    The test split's frames are packed and written once. Samples, targets and
    persistence all read them from there, and stay packed until the errors
    of single cells are taken.
    """
    spark = obs.sparkSession
    grid = build_grid(obs)
    test = grid.splits["test"]
    path = work_dir(spark, "frames")
    pack(densify_grid(obs, grid, test.start, test.stop), grid.n_lats, grid.n_lons, key=["pos"]).write.parquet(path)
    frames = spark.read.parquet(path)

    samples = sample_index(grid, splits=("test",)).select("split", "sample_id", (F.col("sample_id") + test.start).alias("first"))
    prev = frames.select(F.col("pos").alias("first"), *[F.col(v).alias(f"prev_{v}") for v in MODEL_VARS])
    now = frames.select((F.col("pos") - INPUT_HOURS).alias("first"), *[F.col(v).alias(f"now_{v}") for v in MODEL_VARS])
    inputs = samples.join(prev, "first").join(now, "first").select(
        "split", "sample_id", *[F.array(f"prev_{v}", f"now_{v}").alias(f"surf_{v}") for v in MODEL_VARS]
    )

    def wind(name: str, pos: str) -> DataFrame:
        return frames.select(F.col("pos").alias(pos), *[F.flatten(c).alias(f"{name}_{c}") for c in ("u10", "v10")])

    issued = F.col("sample_id") + F.lit(test.start + INPUT_HOURS)
    rolled = rollout_frames(inputs, make_predictor).select(
        "sample_id", "step", issued.alias("issued"), (issued + F.col("step")).alias("target"),
        F.flatten("u10").alias("model_u10"), F.flatten("v10").alias("model_v10"),
    )
    rows = vf.with_batch(rolled.join(wind("target", "target"), "target").join(wind("persistence", "issued"), "issued"))
    cells = rows.select("batch_idx", "step", F.explode(F.arrays_zip(*[f"{x}_{c}" for x in ("model", "persistence", "target") for c in ("u10", "v10")])).alias("c"))
    errors = F.array(*[
        F.struct(F.lit(x).alias("model"), *[(F.col(f"c.{x}_{c}") - F.col(f"c.target_{c}")).alias(d) for c, d in (("u10", "du"), ("v10", "dv"))])
        for x in ("model", "persistence")
    ])
    return vf.against_persistence(cells.select("batch_idx", "step", F.explode(errors).alias("e")).select("batch_idx", "step", "e.*"), "model")


def frame_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of a model that smooths the newest frame a little more at every step."""
    return score_frame_model(observations(spark, base_dir), lambda: smoothed_frames)
