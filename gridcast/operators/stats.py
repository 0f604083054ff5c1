"""Statistics and data-quality operators over stored observations.

Per-cell results group by the snapped cell. Where a result counts distinct
hours or keys, a first aggregation by ``(cell, valid_time)`` runs with a
partial combine before its shuffle, so repeated deliveries of a busy cell
collapse on the map side and the shuffle key still spreads that cell over
all reducers by time; the second, per-cell aggregation then sees at most one
row per cell-hour. Table-wide marks (earliest and latest time) are single
scalars computed by one aggregate and used as literals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import MEASURES, elevation_m, hours_between, instant, nan_to_null, snap

CELL = ["latitude", "longitude"]
HOUR_MICROS = 3_600_000_000


def snapped(obs: DataFrame, *cols: str | F.Column) -> DataFrame:
    return obs.select(snap("latitude").alias("latitude"), snap("longitude").alias("longitude"), *cols)


def cell_hours(obs: DataFrame) -> DataFrame:
    """One row per snapped cell and hour with the number of stored rows."""
    return snapped(obs, "valid_time").groupBy(*CELL, "valid_time").agg(F.count(F.lit(1)).alias("n"))


def time_span(obs: DataFrame) -> tuple[datetime | None, datetime | None]:
    r = obs.agg(F.min("valid_time").alias("t0"), F.max("valid_time").alias("t1")).first()
    return r["t0"], r["t1"]


def table_high_water(obs: DataFrame) -> DataFrame:
    """Row count and latest valid time (null when empty)."""
    return obs.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.max("valid_time").alias("last_time"))


def cell_high_water(obs: DataFrame) -> DataFrame:
    """Latest stored valid time per snapped cell."""
    return snapped(obs, "valid_time").groupBy(*CELL).agg(F.max("valid_time").alias("last_time"))


def cell_coverage(obs: DataFrame) -> DataFrame:
    """Per cell: rows, distinct hours, repeats, first and last time, and the
    hours of the table's hourly span (earliest to latest time) it lacks."""
    t0, t1 = time_span(obs)
    schema = (
        "latitude double, longitude double, rows bigint, hours bigint, repeated bigint, "
        "first_time timestamp, last_time timestamp, missing bigint"
    )
    if t0 is None:
        return obs.sparkSession.createDataFrame([], schema)
    span_hours = hours_between(instant(t0), instant(t1)) + 1
    on_grid = ((F.unix_micros("valid_time") - F.unix_micros(instant(t0))) % F.lit(HOUR_MICROS)) == 0
    per_cell = cell_hours(obs).groupBy(*CELL).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
        F.count_if(on_grid).cast("long").alias("_present"),
    )
    return per_cell.select(
        *CELL, "rows", "hours", (F.col("rows") - F.col("hours")).alias("repeated"),
        "first_time", "last_time", (span_hours - F.col("_present")).cast("long").alias("missing"),
    )


def lagging_cells(obs: DataFrame) -> DataFrame:
    """Cells whose latest time is before the table's mark, with the lag in hours."""
    _, mark = time_span(obs)
    if mark is None:
        return obs.sparkSession.createDataFrame([], "latitude double, longitude double, last_time timestamp, lag_hours bigint")
    return cell_high_water(obs).where(F.col("last_time") < instant(mark)).select(
        *CELL, "last_time", hours_between(F.col("last_time"), instant(mark)).alias("lag_hours")
    )


def measure_null_report(obs: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Per measured column: rows, nulls, NaNs, and repeated keys of the table."""
    variables = variables or MEASURES + ["z", "lsm"]
    counts = obs.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *[F.count_if(F.col(v).isNull()).cast("long").alias(f"{v}_nulls") for v in variables],
        *[F.count_if(F.isnan(v)).cast("long").alias(f"{v}_nans") for v in variables],
    )
    keys = snapped(obs, "valid_time").groupBy("valid_time", *CELL).count().agg(F.count(F.lit(1)).cast("long").alias("keys"))
    r = counts.first()
    k = keys.first()["keys"]
    rows = [(v, r["rows"], r[f"{v}_nulls"], r[f"{v}_nans"], r["rows"] - k) for v in variables]
    return obs.sparkSession.createDataFrame(
        rows, "variable string, rows bigint, nulls bigint, nans bigint, repeated_keys bigint"
    )


def conflicting_revisions(obs: DataFrame) -> DataFrame:
    """Per cell with a conflicting cell-hour: keys delivered more than once,
    keys delivered with differing measured values, and the largest u10 spread.

    Distinct measure tuples are found by grouping on the tuple itself, where
    nulls equal nulls and NaN equals NaN.
    """
    tuple_ = F.struct(*[F.col(c) for c in MEASURES]).alias("m")
    per_tuple = snapped(obs, "valid_time", tuple_, nan_to_null("u10").alias("u")).groupBy(
        "valid_time", *CELL, "m"
    ).agg(F.count(F.lit(1)).alias("n"), F.max("u").alias("umax"), F.min("u").alias("umin"))
    per_key = per_tuple.groupBy("valid_time", *CELL).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("tuples"),
        F.max("umax").alias("umax"), F.min("umin").alias("umin"),
    ).where(F.col("rows") > 1)
    conflict = F.col("tuples") > 1
    per_cell = per_key.groupBy(*CELL).agg(
        F.count(F.lit(1)).cast("long").alias("repeated_keys"),
        F.count_if(conflict).cast("long").alias("conflicting_keys"),
        F.max(F.when(conflict, F.col("umax") - F.col("umin"))).alias("max_u10_spread"),
    )
    return per_cell.where(F.col("conflicting_keys") > 0)


def normalization_stats(obs: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Global mean and population deviation per variable; a zero deviation
    becomes 1; an empty table gives no rows."""
    variables = variables or ["t2m", "u10", "v10", "msl"]
    agg = obs.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg(nan_to_null(v)).alias(f"{v}_mean") for v in variables],
        *[F.stddev_pop(nan_to_null(v)).alias(f"{v}_std") for v in variables],
    )
    long = agg.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(f"{v}_mean").alias("mean"), F.col(f"{v}_std").alias("std"))
            for v in variables
        ])).alias("s"),
    ).where(F.col("_rows") > 0)
    return long.select(
        F.col("s.variable").alias("variable"), F.col("s.mean").alias("mean"),
        F.when(F.col("s.std") == 0, F.lit(1.0)).otherwise(F.col("s.std")).alias("std"),
    )


def cell_climatology_long(means: DataFrame, variables: list[str]) -> DataFrame:
    """Wide per-cell means and deviations to ``(cell, variable, mean, std)``."""
    return means.select(
        *CELL,
        F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(f"{v}_mean").alias("mean"), F.col(f"{v}_std").alias("std"))
            for v in variables
        ])).alias("s"),
    ).select(*CELL, "s.*")


def static_per_cell(static: DataFrame) -> DataFrame:
    """The terrain dimension reduced to one row per snapped cell: the largest
    non-null ``z`` and ``lsm``."""
    return snapped(static, "z", "lsm").groupBy(*CELL).agg(F.max("z").alias("z"), F.max("lsm").alias("lsm"))


def elevation_map(static: DataFrame) -> DataFrame:
    """Per terrain cell: geopotential, elevation in metres and land fraction."""
    return static_per_cell(static).select(*CELL, "z", elevation_m("z").alias("elevation_m"), "lsm")


def enrich_static(obs: DataFrame, static: DataFrame, static_cells: int | None = None) -> DataFrame:
    """Replace ``z, lsm`` of every observation row by its cell's terrain
    values (left join; rows of cells without terrain keep nulls).

    The reduced dimension is broadcast when its measured size allows it, so
    a hot cell never concentrates in one shuffle partition; otherwise the
    planner shuffles both sides and adaptive execution splits skewed keys.
    """
    from gridcast.operators.joins import bounded

    dim = static_per_cell(static).select(
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
        F.col("z").alias("_z"), F.col("lsm").alias("_lsm"),
    )
    if static_cells is None:
        static_cells = dim.count()
    cols = [c for c in obs.columns]
    keyed = obs.withColumn("_lat", snap("latitude")).withColumn("_lon", snap("longitude"))
    joined = keyed.join(bounded(dim, static_cells), ["_lat", "_lon"], "left")
    return joined.select(*[F.col("_z").alias("z") if c == "z" else F.col("_lsm").alias("lsm") if c == "lsm" else F.col(c) for c in cols])


def configured_grid(spark: SparkSession, lat_start: float, lat_stop: float, lon_start: float,
                    lon_stop: float, step: float) -> DataFrame:
    """Every point of a regular grid, ends included, snapped to 2 decimals.

    Axis ``k`` is ``start + k*step`` for ``k = 0 .. floor((stop - start)/step
    + 0.5)``. The points are generated by ``spark.range`` and integer
    division, not a cross join.
    """
    n_lat = int((lat_stop - lat_start) / step + 0.5) + 1
    n_lon = int((lon_stop - lon_start) / step + 0.5) + 1
    ids = spark.range(n_lat * n_lon)
    return ids.select(
        snap(F.lit(lat_start) + (F.col("id") / F.lit(n_lon)).cast("long") * F.lit(step)).alias("latitude"),
        snap(F.lit(lon_start) + (F.col("id") % F.lit(n_lon)) * F.lit(step)).alias("longitude"),
    )

