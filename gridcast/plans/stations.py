"""Check the gridded observations against readings of weather stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import instant, nan_to_null, snap
from gridcast.operators.external import observed_cell_hours
from gridcast.session import work_dir
from gridcast.sources.stations import STATION_COLUMNS, station_rows
from gridcast.sources.tables import observations, read_table

FARTHEST_DEGREES = 0.125
ZERO_CELSIUS = 273.15


def nearest_on_axis(values: DataFrame, axis: DataFrame, name: str) -> DataFrame:
    """For each distinct ``name`` in ``values``, the nearest ``cell_<name>`` of ``axis``.

    The smaller one wins a tie; values farther off than half a cell have no
    row. Both sides meet in bands two half-cells wide, so no value is
    compared with the whole axis.
    """
    band = F.floor(F.col(name) / F.lit(2 * FARTHEST_DEGREES))
    near = values.select(name).distinct().withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    cells = axis.select(name).distinct().select(F.col(name).alias("cell"), band.alias("band"))
    gap = F.abs(F.col("cell") - F.col(name))
    met = near.join(cells, "band").where(gap <= FARTHEST_DEGREES)
    return met.groupBy(name).agg(F.min(F.struct(gap, "cell")).alias("best")).select(name, F.col("best.cell").alias(f"cell_{name}"))


def station_differences(records: DataFrame, obs: DataFrame) -> DataFrame:
    """Temperature and wind differences, grid minus station, per station.

    ``records`` are typed station rows; those without station, time or place
    are left out and repeats count once. Stations outside the grid stay,
    with nothing compared.
    """
    columns = [c for c in STATION_COLUMNS if c != "path"]
    records = records.select(*columns).dropna(subset=["station", "obs_time", "lat", "lon"]).distinct()
    span = records.agg(F.min("obs_time").alias("lo"), F.max("obs_time").alias("hi")).first()
    axes = obs.select(snap("latitude").alias("lat"), snap("longitude").alias("lon"))
    if span["lo"] is not None:
        obs = obs.where(F.col("valid_time").between(instant(span["lo"]), instant(span["hi"])))
    cells = observed_cell_hours(obs).select(
        F.col("valid_time").alias("obs_time"), F.col("latitude").alias("cell_lat"), F.col("longitude").alias("cell_lon"), "o"
    )
    placed = records.join(nearest_on_axis(records, axes, "lat"), "lat", "left").join(nearest_on_axis(records, axes, "lon"), "lon", "left")
    met = placed.join(cells, ["obs_time", "cell_lat", "cell_lon"], "left").select(
        "station", F.col("o").isNotNull().alias("met"),
        (F.col("o.t2m") - ZERO_CELSIUS - nan_to_null("temp")).alias("temp"),
        (F.sqrt(F.col("o.u10") * F.col("o.u10") + F.col("o.v10") * F.col("o.v10")) - nan_to_null("wind")).alias("wind"),
    )
    scores = [x for c in ("temp", "wind") for x in (F.avg(c).alias(f"{c}_bias"), F.sqrt(F.avg(F.col(c) * F.col(c))).alias(f"{c}_rmse"))]
    return met.groupBy("station").agg(F.count("*").alias("records"), F.count_if("met").alias("compared"), *scores)


def station_grid_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the stored grid and all landed station readings."""
    path = work_dir(spark, "stations")
    station_rows(read_table(spark, base_dir, "station_payloads")).write.parquet(path)
    return station_differences(spark.read.parquet(path), observations(spark, base_dir))
