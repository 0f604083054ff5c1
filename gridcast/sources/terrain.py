"""Decoded terrain deliveries and the terrain dimension.

A delivery row holds a latitude axis, a longitude axis and two 2-D arrays
``z[r][c]`` and ``lsm[r][c]``. Flattening is a double ``posexplode`` inside
each row -- no join -- after a shape check that names any bad delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import snap
from gridcast.session import work_dir


class DeliveryError(ValueError):
    """A terrain delivery lacks a field or has arrays that do not fit its axes."""


def _shape_ok(field: str) -> F.Column:
    arr = F.col(field)
    rows_ok = F.size(arr) == F.size("latitude")
    cols_ok = F.forall(arr, lambda row: F.size(row) == F.size("longitude"))
    return arr.isNotNull() & rows_ok & F.coalesce(cols_ok, F.lit(False))


def invalid_deliveries(static_arrays: DataFrame) -> DataFrame:
    """Paths of deliveries missing ``z`` or ``lsm`` (or its alias
    ``land_sea_mask``), or whose arrays do not match their axes."""
    df = _with_lsm(static_arrays)
    if "z" not in df.columns or "lsm" not in df.columns:
        return df.select("path")
    bad = ~(_shape_ok("z") & _shape_ok("lsm") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return df.where(bad).select("path")


def _with_lsm(df: DataFrame) -> DataFrame:
    if "lsm" not in df.columns and "land_sea_mask" in df.columns:
        return df.withColumnRenamed("land_sea_mask", "lsm")
    return df


def check_deliveries(static_arrays: DataFrame) -> None:
    """Raise :class:`DeliveryError` if any delivery is rejected.

    The error names the first path, and the table under the session's work
    folder that lists the paths of all.
    """
    df = _with_lsm(static_arrays)
    bad = invalid_deliveries(df)
    first = bad.first()
    if first is None:
        return
    listed = work_dir(df.sparkSession, "rejected-deliveries")
    bad.write.parquet(listed)
    missing = [c for c in ("z", "lsm") if c not in df.columns]
    reason = f"no {' and no '.join(missing)}" if missing else "arrays missing or not fitting the axes"
    raise DeliveryError(f"rejected terrain deliveries ({reason}): {first['path']}; all are listed in {listed}")


def flatten_static_fields(static_arrays: DataFrame, check: bool = True) -> DataFrame:
    """One row per delivery and grid cell: ``path, latitude, longitude, z, lsm``."""
    df = _with_lsm(static_arrays)
    if check:
        check_deliveries(df)
    rows = df.select(
        "path", "longitude", "z", "lsm",
        F.posexplode("latitude").alias("r", "lat"),
    )
    cells = rows.select(
        "path", "r", "lat", F.col("z")[F.col("r")].alias("zr"), F.col("lsm")[F.col("r")].alias("lr"),
        F.posexplode("longitude").alias("c", "lon"),
    )
    return cells.select(
        "path", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.col("zr")[F.col("c")].alias("z"), F.col("lr")[F.col("c")].alias("lsm"),
    )


def static_dimension(static_arrays: DataFrame) -> DataFrame:
    """One row per snapped cell; where deliveries overlap, the smallest path wins."""
    flat = flatten_static_fields(static_arrays)
    keyed = flat.select(
        snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
        F.struct("path", "z", "lsm").alias("v"),
    )
    return keyed.groupBy("latitude", "longitude").agg(F.min("v").alias("v")).select(
        "latitude", "longitude", F.col("v.z").alias("z"), F.col("v.lsm").alias("lsm")
    )


def load_static_dimension(static_arrays: DataFrame, target: str) -> DataFrame:
    """Write the terrain dimension to ``target`` only when it holds no rows,
    then return it read back (four double columns, one row per cell)."""
    spark = static_arrays.sparkSession
    try:
        existing = spark.read.parquet(target)
        has_rows = not existing.isEmpty()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        has_rows = False
    if not has_rows:
        static_dimension(static_arrays).write.mode("append").parquet(target)
    back = spark.read.parquet(target)
    return back.select(*[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude", "z", "lsm")])
