"""Forecast samples over the dense grid.

A sample ``k`` of a split with ``n`` times reads two input frames, at split
positions ``k`` (``prev``) and ``k + L`` (``now``), and is scored against
targets at ``k + L + d*s`` for ``s = 1..K``. Samples exist for
``k = 0 .. n - (L + d*K) - 1``, so no window crosses a split boundary.

The states of all samples come from one window pass over the dense grid
partitioned by cell and ordered by time position: ``lag`` reads the input
``L`` steps back and ``lead`` reads every target ahead. The dense grid has
exactly one row per cell and time, so row offsets equal position offsets and
each window partition holds one cell's time series (bounded by the time
axis, never by a hot cell's repeats).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS
from gridcast.operators.grid import SPLITS, Grid, densify_grid

INPUT_HOURS = 24  # L: positions between the two input frames
TARGET_HOURS = 1  # d: positions between consecutive targets
LEAD_STEPS = 12  # K: number of rollout steps
BATCH_SIZE = 2

STATE_TYPE = "struct<t2m:double,u10:double,v10:double,msl:double>"


def samples_per_split(n: int, input_hours: int = INPUT_HOURS, target_hours: int = TARGET_HOURS, steps: int = LEAD_STEPS) -> int:
    """Number of samples in a split of ``n`` times (0 when it is too short)."""
    return max(n - (input_hours + target_hours * steps), 0)


def sample_index(
    grid: Grid,
    input_hours: int = INPUT_HOURS,
    target_hours: int = TARGET_HOURS,
    steps: int = LEAD_STEPS,
    batch_size: int = BATCH_SIZE,
    splits: tuple[str, ...] = SPLITS,
) -> DataFrame:
    """One row per sample: its split, id, input and target times and batch.

    Built from the time axis alone: one window over the axis reads the times
    ``L``, ``L + d`` and ``L + d*K`` positions ahead of each sample's first
    input, and the sample ranges of the wanted splits are position filters.
    """
    ranges = []
    for name in splits:
        s = grid.splits[name]
        m = samples_per_split(s.count, input_hours, target_hours, steps)
        if m > 0:
            ranges.append(f"WHEN pos BETWEEN {s.start} AND {s.start + m - 1} THEN '{name}'")
    schema = (
        "split string, sample_id bigint, prev_time timestamp, init_time timestamp, "
        "first_target_time timestamp, last_target_time timestamp, batch_idx bigint"
    )
    if not ranges:
        return grid.spark.createDataFrame([], schema)
    over = "OVER (ORDER BY pos)"
    ahead = grid.times.selectExpr(
        "pos", "valid_time AS prev_time",
        f"lead(valid_time, {input_hours}) {over} AS init_time",
        f"lead(valid_time, {input_hours + target_hours}) {over} AS first_target_time",
        f"lead(valid_time, {input_hours + target_hours * steps}) {over} AS last_target_time",
    )
    split = f"CASE {' '.join(ranges)} END"
    starts = " ".join(f"WHEN '{n}' THEN {grid.splits[n].start}" for n in splits)
    return (
        ahead.selectExpr(f"{split} AS split", "*")
        .where("split IS NOT NULL")
        .selectExpr(
            "split", f"CAST(pos - CASE split {starts} END AS BIGINT) AS sample_id",
            "prev_time", "init_time", "first_target_time", "last_target_time",
        )
        .selectExpr("*", f"CAST(floor(sample_id / {batch_size}) AS BIGINT) AS batch_idx")
    )


def _split_case(grid: Grid, pos: str, field: str) -> str:
    """SQL ``CASE`` giving the split name, start or size of a time position."""
    tr, va = grid.splits["train"], grid.splits["val"]

    def value(name: str) -> str:
        return f"'{name}'" if field == "name" else str(getattr(grid.splits[name], field))

    return (
        f"CASE WHEN {pos} <= {tr.stop} THEN {value('train')} "
        f"WHEN {pos} <= {va.stop} THEN {value('val')} ELSE {value('test')} END"
    )


def sample_states(
    dense: DataFrame,
    grid: Grid,
    input_hours: int = INPUT_HOURS,
    target_hours: int = TARGET_HOURS,
    steps: int = LEAD_STEPS,
) -> DataFrame:
    """One row per split, sample and cell with ``prev``, ``now`` and ``targets``.

    ``targets`` is an array of ``steps`` structs ``(target_time, t2m, u10,
    v10, msl)``; element ``s - 1`` is the target at step ``s``. ``dense`` may
    cover all time positions or a contiguous range of whole splits. The
    window expressions are written as SQL text so the whole projection is a
    single call into the JVM.
    """
    over = "OVER (PARTITION BY i, j ORDER BY pos)"
    state = "named_struct(" + ", ".join(f"'{c}', {c}" for c in MODEL_VARS) + ")"
    target = "named_struct('target_time', valid_time, " + ", ".join(f"'{c}', {c}" for c in MODEL_VARS) + ")"
    leads = ", ".join(f"lead({target}, {target_hours * s}) {over}" for s in range(1, steps + 1))
    windowed = dense.selectExpr(
        "pos", "i", "j", "latitude", "longitude", "valid_time AS init_time",
        f"lag({state}, {input_hours}) {over} AS prev",
        f"{state} AS now",
        f"array({leads}) AS targets",
    )
    first = f"pos - {input_hours}"
    k = f"CAST({first} - ({_split_case(grid, first, 'start')}) AS BIGINT)"
    counts = " ".join(
        f"WHEN '{name}' THEN {samples_per_split(grid.splits[name].count, input_hours, target_hours, steps)}"
        for name in SPLITS
    )
    return (
        windowed.where(f"pos >= {input_hours}")
        .selectExpr(
            f"{_split_case(grid, first, 'name')} AS split", f"{k} AS sample_id",
            "i", "j", "latitude", "longitude", "init_time", "prev", "now", "targets",
        )
        .where(f"sample_id >= 0 AND sample_id < CASE split {counts} END")
    )


def split_states(
    obs: DataFrame,
    grid: Grid,
    split: str,
    input_hours: int = INPUT_HOURS,
    target_hours: int = TARGET_HOURS,
    steps: int = LEAD_STEPS,
) -> DataFrame:
    """Sample states of one split, densifying only that split's time range."""
    s = grid.splits[split]
    if samples_per_split(s.count, input_hours, target_hours, steps) == 0:
        dense = densify_grid(obs, grid, 0, -1)
    else:
        dense = densify_grid(obs, grid, s.start, s.stop)
    return sample_states(dense, grid, input_hours, target_hours, steps).where(F.col("split") == split)


def explode_steps(states: DataFrame) -> DataFrame:
    """States with one row per step: ``step``, ``target_time`` and ``target``."""
    return states.select(
        "*", F.posexplode("targets").alias("_s", "_t")
    ).select(
        *[c for c in states.columns if c != "targets"],
        (F.col("_s") + 1).cast("int").alias("step"),
        F.col("_t.target_time").alias("target_time"),
        F.struct(*[F.col(f"_t.{c}").alias(c) for c in MODEL_VARS]).alias("target"),
    )


def forecast_samples(dense: DataFrame, grid: Grid, **params) -> DataFrame:
    """One row per split, sample, step and cell with prev, now and target states."""
    rows = explode_steps(sample_states(dense, grid, **params))
    return rows.select(
        "split", "sample_id", "step", "i", "j", "init_time", "target_time", "prev", "now", "target"
    )


def shuffle_samples(
    index: DataFrame, seed: int = 7, epochs: int = 5, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """A seeded permutation of the samples in ``index`` for each epoch.

    The order sorts samples by a hash of ``(seed, epoch, sample_id)``, ties
    by ``sample_id``, so it is reproducible and independent of partitioning.
    The window is over the sample index only (one row per sample and epoch).
    """
    per_epoch = index.select(
        "sample_id", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch")
    )
    key = F.xxhash64(F.lit(seed), F.col("epoch"), F.col("sample_id"))
    w = Window.partitionBy("epoch").orderBy(key, F.col("sample_id"))
    order = (F.row_number().over(w) - 1).cast("long")
    return per_epoch.select("epoch", "sample_id", order.alias("order")).select(
        "epoch", "sample_id", "order", F.floor(F.col("order") / F.lit(batch_size)).cast("long").alias("batch_idx")
    )
