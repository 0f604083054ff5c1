"""Packing the dense grid into 2-D frames, and the model's input batch.

A frame is one time position's dense grid as ``array<array<double>>`` with
rows north to south (``i`` ascending) and columns west to east (``j``
ascending). Packing is one aggregation keyed by time position: each group is
exactly one frame (``H * W`` values, bounded by the axes), sorted and sliced
into rows inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS, elevation_m, instant, nan_to_null, snap
from gridcast.operators.grid import SPLITS, Grid, wrap_longitude
from gridcast.operators.joins import bounded

# Pressure levels (hPa) and variables of the upper-air input, all zero.
ATMOS_LEVELS = [100, 250, 500, 850]
ATMOS_VARS = ["z", "u", "v", "t", "q"]


def _rows_of(sorted_cells: Column, field: str, n_rows: int, n_cols: int) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_rows - 1)),
        lambda r: F.transform(
            F.slice(sorted_cells, r * F.lit(n_cols) + F.lit(1), F.lit(n_cols)), lambda e: e[field]
        ),
    )


def pack(dense: DataFrame, n_rows: int, n_cols: int, fields: list[str] = MODEL_VARS,
         row: str = "i", col: str = "j", key: list[str] | None = None) -> DataFrame:
    """Pack a complete dense grid into one row per ``key`` with 2-D arrays."""
    key = key or ["pos", "valid_time"]
    cells = F.array_sort(F.collect_list(F.struct(F.col(row).alias("r"), F.col(col).alias("c"), *fields)))
    grouped = dense.groupBy(*key).agg(cells.alias("cells"))
    if n_rows == 0 or n_cols == 0:
        return grouped.select(*key, *[F.array().cast("array<array<double>>").alias(f) for f in fields])
    return grouped.select(*key, *[_rows_of(F.col("cells"), f, n_rows, n_cols).alias(f) for f in fields])


def pack_frames(dense: DataFrame, grid: Grid) -> DataFrame:
    """One row per time position with ``t2m, u10, v10, msl`` as ``[H][W]`` arrays."""
    return pack(dense, grid.n_lats, grid.n_lons).select("pos", "valid_time", *MODEL_VARS)


def unpack_frames(frames: DataFrame, fields: list[str] = MODEL_VARS) -> DataFrame:
    """Inverse of :func:`pack_frames`: one row per ``(pos, i, j)``."""
    rows = frames.select(
        "pos", "valid_time", F.posexplode(F.arrays_zip(*[F.col(f).alias(f) for f in fields])).alias("i", "r")
    )
    cells = rows.select(
        "pos", "valid_time", F.col("i").cast("int").alias("i"),
        F.posexplode(F.arrays_zip(*[F.col(f"r.{f}").alias(f) for f in fields])).alias("j", "v"),
    )
    return cells.select("pos", "valid_time", "i", F.col("j").cast("int").alias("j"), *[F.col(f"v.{f}").alias(f) for f in fields])


def static_grid(obs: DataFrame, grid: Grid) -> DataFrame:
    """Per split and axis cell: elevation (m, float) and land fraction read at
    the split's first time; missing rows or values give 0.

    Only the rows at the three first times are read (an ``IN`` filter pushed
    into the scan), aggregated per cell and joined to the generated cells.
    """
    firsts = {name: grid.splits[name].first_time for name in SPLITS if grid.splits[name].count > 0}
    cells = grid.cells().select("*", F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split"))
    if not firsts:
        vals = None
    else:
        rows = obs.where(F.col("valid_time").isin([instant(t) for t in firsts.values()]))
        # Splits may share a first time only when some are empty; expand per split.
        rows = rows.select(
            F.explode(F.array(*[F.when(F.col("valid_time") == instant(t), F.lit(n)) for n, t in firsts.items()])).alias("split"),
            snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
            nan_to_null("z").alias("z"), nan_to_null("lsm").alias("lsm"),
        ).where(F.col("split").isNotNull())
        vals = rows.groupBy("split", "latitude", "longitude").agg(F.max("z").alias("z"), F.max("lsm").alias("lsm"))
    if vals is None:
        out = cells.select("*", F.lit(None).cast("double").alias("z"), F.lit(None).cast("double").alias("lsm"))
    else:
        out = cells.join(vals, ["split", "latitude", "longitude"], "left")
    return out.select(
        "split", "i", "j", "latitude", "longitude",
        F.coalesce(elevation_m("z"), F.lit(0.0).cast("float")).alias("elevation_m"),
        F.coalesce("lsm", F.lit(0.0)).alias("lsm"),
    )


def wrapped_positions(obs: DataFrame, grid: Grid) -> DataFrame:
    """``(j, jw, lon360)``: each longitude position and its rank in 0..360 order."""
    wrap = wrap_longitude(obs).withColumnRenamed("position", "jw")
    return grid.lons.join(bounded(wrap, grid.n_lons), "longitude").select("j", "jw", "lon360")


def model_inputs(obs: DataFrame, grid: Grid, dense: DataFrame, index: DataFrame,
                 with_atmosphere: bool = False) -> DataFrame:
    """Per sample, the model's input batch.

    ``surf_<var>`` holds the two input frames ``[2][H][W]`` (prev, now) in
    wrapped-longitude column order; ``static_z`` is terrain height in km and
    ``static_lsm`` the land fraction from the split's first time; ``lat`` and
    ``lon`` are the axes (longitudes in 0..360 order); ``time`` is the
    sample's input time. The upper-air input is all zeros; by default it is
    described by ``atmos_levels``, ``atmos_vars`` and ``atmos_shape``
    (levels, H, W) for the model boundary to expand, because materialised
    zero arrays grow with the grid (five variables x four levels x H x W per
    sample). ``with_atmosphere`` adds them as ``atmos_<var>`` arrays.
    """
    H, W = grid.n_lats, grid.n_lons
    wpos = wrapped_positions(obs, grid)
    wdense = dense.join(bounded(wpos, W), "j")
    frames = pack(wdense, H, W, row="i", col="jw")
    statics = static_grid(obs, grid).join(bounded(wpos, W), "j")
    static_packed = pack(
        statics.select("split", "i", "jw", (F.col("elevation_m").cast("double") / F.lit(1000.0)).alias("static_z"), F.col("lsm").alias("static_lsm")),
        H, W, fields=["static_z", "static_lsm"], row="i", col="jw", key=["split"],
    )
    per_split = F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split")
    lat_axis = grid.lats.agg(F.array_sort(F.collect_list(F.struct("i", "latitude"))).alias("a")).select(
        per_split, F.transform("a", lambda e: e["latitude"]).alias("lat")
    )
    lon_axis = wpos.agg(F.array_sort(F.collect_list(F.struct("jw", "lon360"))).alias("a")).select(
        per_split, F.transform("a", lambda e: e["lon360"]).alias("lon")
    )
    meta = lat_axis.join(lon_axis, "split").join(static_packed, "split", "left")
    # Three rows whose arrays grow with the grid: their values are counted, not the rows.
    meta = bounded(meta, len(SPLITS) * H * W)
    prev = frames.select(F.col("valid_time").alias("prev_time"), *[F.col(v).alias(f"p_{v}") for v in MODEL_VARS])
    now = frames.select(F.col("valid_time").alias("init_time"), *[F.col(v).alias(f"n_{v}") for v in MODEL_VARS])
    out = (
        index.select("split", "sample_id", "batch_idx", "prev_time", "init_time")
        .join(prev, "prev_time")
        .join(now, "init_time")
        .join(meta, "split", "left")
    )
    cols = [
        "split", "sample_id", "batch_idx",
        *[F.array(F.col(f"p_{v}"), F.col(f"n_{v}")).alias(f"surf_{v}") for v in MODEL_VARS],
        "static_z", "static_lsm",
        "lat", "lon",
        F.col("init_time").alias("time"),
    ]
    cols += [
        F.array(*[F.lit(x) for x in ATMOS_LEVELS]).alias("atmos_levels"),
        F.array(*[F.lit(v) for v in ATMOS_VARS]).alias("atmos_vars"),
        F.array(F.lit(len(ATMOS_LEVELS)), F.lit(H), F.lit(W)).alias("atmos_shape"),
    ]
    if with_atmosphere:
        zero = F.array_repeat(F.array_repeat(F.array_repeat(F.lit(0.0), W), H), len(ATMOS_LEVELS))
        cols += [zero.alias(f"atmos_{v}") for v in ATMOS_VARS]
    return out.select(*cols)
