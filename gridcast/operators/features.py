"""Row-level feature operators: time parsing, elevation, hour index and
location ids.

``add_time_index`` and ``add_location_id`` number a single batch; the
incremental features table (``gridcast.sources.features``) keeps the origin
and the ids of earlier runs so that appends continue the same numbering.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import elevation_m, hours_between, instant
from gridcast.operators.joins import bounded



def parse_valid_time(df: DataFrame, column: str = "valid_time", strict: bool = False) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant.

    Rows whose text does not match exactly or names no real time are
    dropped; with ``strict`` the first such row raises instead.
    """
    from gridcast.sources.archives import parse_time

    out = df.withColumn(column, parse_time(F.trim(F.col(column))))
    if strict:
        bad = out.where(F.col(column).isNull()).limit(1).count()
        if bad:
            raise ValueError(f"unparsable {column} values")
    return out.where(F.col(column).isNotNull())


def add_elevation(df: DataFrame, z: str = "z", name: str = "elevation_m") -> DataFrame:
    """Geopotential to elevation in metres, single precision."""
    return df.withColumn(name, elevation_m(z))


def add_time_index(df: DataFrame, origin: datetime | None = None, name: str = "time_idx") -> DataFrame:
    """Whole hours from ``origin`` (default: the batch's earliest time)."""
    if origin is None:
        origin = df.agg(F.min("valid_time")).first()[0]
    if origin is None:
        return df.withColumn(name, F.lit(None).cast("int"))
    return df.withColumn(name, hours_between(instant(origin), F.col("valid_time")).cast("int"))


def location_ids(df: DataFrame, offset: int = 0) -> DataFrame:
    """``(latitude, longitude, first_time, location_id)`` per exact cell,
    numbered from ``offset`` by first time, then latitude, then longitude.

    One aggregation per cell, then a window over the cells only (bounded by
    the grid, never by the rows).
    """
    firsts = df.groupBy("latitude", "longitude").agg(F.min("valid_time").alias("first_time"))
    w = Window.orderBy("first_time", "latitude", "longitude")
    return firsts.select(
        "latitude", "longitude", "first_time",
        (F.row_number().over(w) - 1 + F.lit(offset)).cast("int").alias("location_id"),
    )


def add_location_id(df: DataFrame, name: str = "location_id") -> DataFrame:
    """Dense 0-based id per exact cell in order of first appearance."""
    ids = location_ids(df).persist()
    n = ids.count()
    out = df.join(bounded(ids.select("latitude", "longitude", F.col("location_id").alias(name)), n),
                  ["latitude", "longitude"], "left")
    return out.select(*df.columns, name)
