"""The stored grid: axes, chronological split and the dense hourly grid.

The grid is defined by the stored observations: the distinct valid times
(ascending), the distinct snapped latitudes (descending, north first) and the
distinct snapped longitudes (ascending, west first). Every later step --
samples, forecasts, metrics -- addresses cells by integer positions
``(pos, i, j)`` on these axes, so joins never compare doubles.

Scale notes. The axes are small: a 2-decimal latitude axis has at most
18,001 values and a longitude axis at most 36,000; the time axis has one row
per distinct hour of the record. Their sizes are measured once and they are
broadcast behind that measurement. The dense grid is built with a single
aggregation over the union of the observation rows and a generated skeleton
(no cross join, no second join), keyed by ``(pos, i, j)``; the partial
aggregate collapses repeated deliveries of a hot cell before the shuffle,
and the shuffle key includes the time position so one busy cell is spread
over all reducers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import MODEL_VARS, instant, snap
from gridcast.operators.joins import bounded

# Default split shares: the last 15 % of times are test, 70 % of the rest train.
TEST_SHARE = 0.15
TRAIN_SHARE = 0.7

SPLITS = ("train", "val", "test")


def grid_axes(obs: DataFrame) -> DataFrame:
    """Axis rows ``(axis, time, value, position)`` of the stored grid.

    One scan of three columns; ``distinct`` runs partially before the
    shuffle. Positions are assigned by a window per axis, over distinct axis
    values only.
    """
    null_ts = F.lit(None).cast("timestamp")
    null_d = F.lit(None).cast("double")
    vals = (
        obs.select(
            F.explode(
                F.array(
                    F.struct(F.lit("time").alias("axis"), F.col("valid_time").alias("time"), null_d.alias("value")),
                    F.struct(F.lit("latitude").alias("axis"), null_ts.alias("time"), snap("latitude").alias("value")),
                    F.struct(F.lit("longitude").alias("axis"), null_ts.alias("time"), snap("longitude").alias("value")),
                )
            ).alias("a")
        )
        .select("a.*")
        .distinct()
    )
    order_value = F.when(F.col("axis") == "latitude", -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("axis").orderBy(F.col("time").asc(), order_value.asc())
    return vals.select(
        "axis", "time", "value", (F.row_number().over(w) - 1).cast("int").alias("position")
    )


def split_sizes(n_times: int, test_share: float = TEST_SHARE, train_share: float = TRAIN_SHARE) -> tuple[int, int, int]:
    """Train, validation and test sizes of a time axis of ``n_times`` values.

    Products are taken in binary floating point and truncated, so 105 times
    give 62 / 28 / 15 (decimal arithmetic would give 63 train).
    """
    n_test = int(float(n_times) * float(test_share))
    rest = n_times - n_test
    n_train = int(float(rest) * float(train_share))
    return n_train, rest - n_train, n_test


@dataclass(frozen=True)
class SplitRange:
    name: str
    start: int  # first position, inclusive
    count: int  # number of times
    first_time: datetime | None
    last_time: datetime | None

    @property
    def stop(self) -> int:
        """Last position, inclusive (``start - 1`` when empty)."""
        return self.start + self.count - 1


@dataclass
class Grid:
    """Axes of the stored grid plus their measured sizes and the split.

    ``times`` is ``(pos, valid_time)``, ``lats`` is ``(i, latitude)`` and
    ``lons`` is ``(j, longitude)``. The axis table is checkpointed: every
    job reuses it several times and it is tiny next to the observations.
    """

    spark: SparkSession
    axes: DataFrame
    n_times: int
    n_lats: int
    n_lons: int
    splits: dict[str, SplitRange]

    @property
    def times(self) -> DataFrame:
        return self.axes.where(F.col("axis") == "time").select(
            F.col("position").alias("pos"), F.col("time").alias("valid_time")
        )

    @property
    def lats(self) -> DataFrame:
        return self.axes.where(F.col("axis") == "latitude").select(
            F.col("position").alias("i"), F.col("value").alias("latitude")
        )

    @property
    def lons(self) -> DataFrame:
        return self.axes.where(F.col("axis") == "longitude").select(
            F.col("position").alias("j"), F.col("value").alias("longitude")
        )

    @property
    def n_cells(self) -> int:
        return self.n_lats * self.n_lons

    def times_b(self) -> DataFrame:
        return bounded(self.times, self.n_times)

    def lats_b(self) -> DataFrame:
        return bounded(self.lats, self.n_lats)

    def lons_b(self) -> DataFrame:
        return bounded(self.lons, self.n_lons)

    def cells(self) -> DataFrame:
        """Every axis cell ``(i, j, latitude, longitude)``, generated, not cross-joined."""
        w = max(self.n_lons, 1)
        cells = self.spark.range(self.n_cells).select(
            (F.col("id") / F.lit(w)).cast("int").alias("i"),
            (F.col("id") % F.lit(w)).cast("int").alias("j"),
        )
        return cells.join(self.lats_b(), "i").join(self.lons_b(), "j").select("i", "j", "latitude", "longitude")


def build_grid(
    obs: DataFrame,
    test_share: float = TEST_SHARE,
    train_share: float = TRAIN_SHARE,
) -> Grid:
    """Compute the axes of ``obs`` and the chronological split.

    The axis table is checkpointed to the session's shared checkpoint folder:
    every job reads it several times, and after a lost executor it is read
    back rather than recomputed from a full scan of the observations. Only
    scalars reach the driver: three axis sizes and the six boundary times of
    the split.
    """
    from gridcast.session import checkpoint_root

    spark = obs.sparkSession
    checkpoint_root(spark)
    axes = grid_axes(obs).checkpoint(eager=True).persist()
    counts = {r["axis"]: r["count"] for r in axes.groupBy("axis").count().collect()}
    n_times = int(counts.get("time", 0))
    n_train, n_val, n_test = split_sizes(n_times, test_share, train_share)
    starts = {"train": 0, "val": n_train, "test": n_train + n_val}
    sizes = {"train": n_train, "val": n_val, "test": n_test}
    wanted = set()
    for name in SPLITS:
        if sizes[name] > 0:
            wanted.update({starts[name], starts[name] + sizes[name] - 1})
    at = {}
    if wanted:
        rows = (
            axes.where((F.col("axis") == "time") & F.col("position").isin(sorted(wanted)))
            .select("position", "time")
            .collect()
        )
        at = {r["position"]: r["time"] for r in rows}
    splits = {}
    for name in SPLITS:
        s, c = starts[name], sizes[name]
        splits[name] = SplitRange(
            name, s, c, at.get(s) if c > 0 else None, at.get(s + c - 1) if c > 0 else None
        )
    return Grid(
        spark=spark,
        axes=axes,
        n_times=n_times,
        n_lats=int(counts.get("latitude", 0)),
        n_lons=int(counts.get("longitude", 0)),
        splits=splits,
    )


def chronological_split(grid: Grid) -> DataFrame:
    """One row per split: first and last positions and times, and its size."""
    rows = []
    for name in SPLITS:
        s = grid.splits[name]
        empty = s.count == 0
        rows.append(
            (
                name,
                None if empty else s.start,
                None if empty else s.stop,
                s.first_time,
                s.last_time,
                s.count,
            )
        )
    schema = (
        "split string, first_pos int, last_pos int, first_time timestamp, "
        "last_time timestamp, times int"
    )
    return grid.spark.createDataFrame(rows, schema)


def locate(obs: DataFrame, grid: Grid, first_pos: int = 0, last_pos: int | None = None) -> DataFrame:
    """Attach axis positions ``(pos, i, j)`` to observation rows.

    Rows are restricted to the time positions ``first_pos..last_pos``; the
    matching time range is pushed into the Parquet scan.
    """
    last_pos = grid.n_times - 1 if last_pos is None else last_pos
    times = grid.times.where(F.col("pos").between(first_pos, last_pos))
    rows = obs
    if last_pos < first_pos:
        rows = rows.where(F.lit(False))
    elif first_pos > 0 or last_pos < grid.n_times - 1:
        lo, hi = _time_bounds(grid, first_pos, last_pos)
        rows = rows.where(F.col("valid_time").between(instant(lo), instant(hi)))
    rows = rows.withColumn("latitude", snap("latitude")).withColumn("longitude", snap("longitude"))
    return (
        rows.join(bounded(times, last_pos - first_pos + 1), "valid_time")
        .join(grid.lats_b(), "latitude")
        .join(grid.lons_b(), "longitude")
    )


def _time_bounds(grid: Grid, first_pos: int, last_pos: int) -> tuple[datetime, datetime]:
    known = {}
    for s in grid.splits.values():
        if s.count > 0:
            known[s.start], known[s.stop] = s.first_time, s.last_time
    if first_pos in known and last_pos in known:
        return known[first_pos], known[last_pos]
    rows = (
        grid.times.where(F.col("pos").isin(first_pos, last_pos)).collect()
    )
    at = {r["pos"]: r["valid_time"] for r in rows}
    return at[first_pos], at[last_pos]


def densify_grid(obs: DataFrame, grid: Grid, first_pos: int = 0, last_pos: int | None = None) -> DataFrame:
    """Every axis time and cell with ``t2m, u10, v10, msl``; gaps filled with 0.

    Repeated deliveries of a cell-hour resolve to the row with the greatest
    ``(t2m, u10, v10, msl)``, nulls lowest and NaN as null. ``is_filled``
    flags rows where any of the four values was missing or null.
    """
    last_pos = grid.n_times - 1 if last_pos is None else last_pos
    n_pos = max(last_pos - first_pos + 1, 0)
    cells = max(grid.n_cells, 1)
    width = max(grid.n_lons, 1)
    best = "named_struct(" + ", ".join(f"'{c}', nanvl({c}, CAST(NULL AS DOUBLE))" for c in MODEL_VARS) + ")"
    observed = locate(obs, grid, first_pos, last_pos).selectExpr("pos", "i", "j", f"{best} AS v")
    v_type = observed.schema["v"].dataType.simpleString()
    skeleton = grid.spark.range(n_pos * grid.n_cells).selectExpr(
        f"CAST({first_pos} + id DIV {cells} AS INT) AS pos",
        f"CAST((id % {cells}) DIV {width} AS INT) AS i",
        f"CAST((id % {cells}) % {width} AS INT) AS j",
        f"CAST(NULL AS {v_type}) AS v",
    )
    merged = observed.unionByName(skeleton).groupBy("pos", "i", "j").agg(F.max("v").alias("v"))
    times = bounded(grid.times.where(F.col("pos").between(first_pos, last_pos)), n_pos)
    filled = [f"coalesce(v.{c}, 0D) AS {c}" for c in MODEL_VARS]
    is_filled = " OR ".join(f"v.{c} IS NULL" for c in MODEL_VARS)
    return (
        merged.join(times, "pos")
        .join(grid.lats_b(), "i")
        .join(grid.lons_b(), "j")
        .selectExpr("valid_time", "pos", "i", "j", "latitude", "longitude", *filled, f"({is_filled}) AS is_filled")
    )


def crop_grid(obs: DataFrame, n_lats: int = 32, n_lons: int = 56) -> DataFrame:
    """Rows whose snapped cell lies in the northernmost ``n_lats`` latitudes
    and the westernmost ``n_lons`` longitudes of the stored grid.

    The kept latitude and longitude sets are computed over distinct values
    only (bounded by the 2-decimal axes) and applied as broadcast semi-joins,
    so the observation rows are scanned once more and never shuffled.
    """
    lat_keep = (
        obs.select(snap("latitude").alias("_lat")).distinct().orderBy(F.col("_lat").desc()).limit(n_lats)
    )
    lon_keep = obs.select(snap("longitude").alias("_lon")).distinct().orderBy(F.col("_lon").asc()).limit(n_lons)
    cols = obs.columns
    return (
        obs.withColumn("_lat", snap("latitude"))
        .withColumn("_lon", snap("longitude"))
        .join(F.broadcast(lat_keep), "_lat", "left_semi")
        .join(F.broadcast(lon_keep), "_lon", "left_semi")
        .select(*cols)
    )


def wrap_longitude(obs: DataFrame) -> DataFrame:
    """Distinct snapped longitudes mapped into [0, 360) with their rank there.

    ``pmod`` is used rather than ``%``, which keeps the dividend's sign.
    """
    lons = obs.select(snap("longitude").alias("longitude")).distinct()
    lon360 = F.pmod(F.col("longitude"), F.lit(360.0))
    w = Window.orderBy(F.col("lon360").asc())
    return lons.select("longitude", lon360.alias("lon360")).select(
        "longitude", "lon360", (F.row_number().over(w) - 1).cast("int").alias("position")
    )
