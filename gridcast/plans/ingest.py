"""Ingest jobs: landed archives, the terrain dimension, keyed appends and
the incremental features table.

Jobs that write take a fresh folder under the session's checkpoint folder
(``spark.checkpoint.dir``); the stored input tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import MEASURES, STORED_COLUMNS, snap
from gridcast.operators.joins import bounded
from gridcast.operators.stats import static_per_cell
from gridcast.session import work_dir
from gridcast.sources import archives as ar
from gridcast.sources.features import FeatureTable
from gridcast.sources.store import KEY, ObservationStore, one_per_key
from gridcast.sources.tables import observations, read_table, static_fields, table_path


def read_zipped_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed data rows of every landed archive's first CSV member."""
    return ar.read_zipped_csv(read_table(spark, base_dir, "archives"))


def archive_time_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed archive: readable, rows read, bad times, first and last time."""
    return ar.archive_time_audit(read_table(spark, base_dir, "archives"))


def landed_candidates(archives: DataFrame, static: DataFrame, static_cells: int | None = None) -> DataFrame:
    """Archive rows with a valid time, snapped, one per key, enriched, with
    the ``path`` and ``line_no`` they came from.

    Among archives repeating a key, the smallest path wins, then its earlier
    line: ``min(struct(path, line_no, ...))`` per key, aggregated partially
    before the shuffle. Terrain comes from the static dimension reduced to
    one row per cell, broadcast behind its measured size.
    """
    rows = ar.archive_observations(archives).select(
        "valid_time", snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
        F.struct("path", "line_no", *MEASURES).alias("r"),
    )
    best = rows.groupBy(*KEY).agg(F.min("r").alias("r")).select(
        *KEY, *[F.col(f"r.{m}").alias(m) for m in ["path", "line_no", *MEASURES]]
    )
    dim = static_per_cell(static)
    n = dim.count() if static_cells is None else static_cells
    return best.join(bounded(dim, n), ["latitude", "longitude"], "left").select(*STORED_COLUMNS, "path", "line_no")


def landed_rows(archives: DataFrame, static: DataFrame) -> DataFrame:
    """Archive rows with a valid time, snapped, one per key and enriched."""
    return landed_candidates(archives, static).select(*STORED_COLUMNS)


def ingest_archives_into(store: ObservationStore, archives: DataFrame, static: DataFrame) -> DataFrame:
    """Append the landed cell-hours absent from ``store``; returns the rows added.

    The landed rows (bounded by what landed, not by the store) are kept for
    the two passes an append makes, so the archives are unzipped once.
    """
    landed = landed_rows(archives, static).persist()
    try:
        return store.append_new(landed)
    finally:
        landed.unpersist()


def ingest_landed_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse, enrich and append landed archive rows whose cell-hour is not
    yet stored; the stored observations are the read-only base of the store."""
    store = ObservationStore(spark, work_dir(spark, "observations"), bases=[table_path(base_dir, "observations")])
    return ingest_archives_into(store, read_table(spark, base_dir, "archives"), static_fields(spark, base_dir))


def append_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the whole observations table twice to an empty keyed store and
    return the store: each cell-hour once, the second append adding nothing."""
    store = ObservationStore(spark, work_dir(spark, "store"))
    obs = observations(spark, base_dir)
    # The reduction keeps every valid time, so the span of the raw rows
    # (one column scan) is the batch's span.
    r = obs.agg(F.min("valid_time"), F.max("valid_time")).first()
    batch = one_per_key(obs)
    store.append_new(batch, (r[0], r[1]))
    store.append_new(batch, (r[0], r[1]))
    return store.read()


def build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derive elevation, hour index and location id for observations after
    the features table's mark and append them; on an empty table, every row."""
    table = FeatureTable(spark, work_dir(spark, "features"))
    return table.append_from(observations(spark, base_dir))


def ingest_station_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode station API payloads by charset and flatten their records into
    typed rows, written to a station table; payloads that give no rows are
    written to a report table beside it, by path and reason."""
    from gridcast.sources import stations as stn

    payloads = read_table(spark, base_dir, "station_payloads")
    out = work_dir(spark, "stations")
    stn.station_rows(payloads).write.mode("errorifexists").parquet(f"{out}/rows")
    stn.empty_payloads(payloads).write.mode("errorifexists").parquet(f"{out}/empty_payloads")
    return spark.read.parquet(f"{out}/rows").select(*stn.STATION_COLUMNS)


def flatten_static_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per terrain delivery and grid cell, values copied unchanged."""
    from gridcast.sources import terrain

    return terrain.flatten_static_fields(read_table(spark, base_dir, "static_arrays"))


def load_static_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten terrain deliveries into the terrain dimension, written to a
    fresh (empty) target, and read it back."""
    from gridcast.sources import terrain

    return terrain.load_static_dimension(read_table(spark, base_dir, "static_arrays"), work_dir(spark, "static_fields"))


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


APPEND_OBSERVATIONS_SQL = """
SELECT valid_time, la, lo, u10, v10, t2m, d2m, msl, sp, z, lsm FROM (
  SELECT valid_time, round_even(latitude, 2) AS la, round_even(longitude, 2) AS lo, """ + ", ".join(
    f"{_nan_null(c)} AS {c}" for c in ["u10", "v10", "t2m", "d2m", "msl", "sp", "z", "lsm"]
) + """,
         row_number() OVER (PARTITION BY valid_time, round_even(latitude, 2), round_even(longitude, 2)
                            ORDER BY """ + ", ".join(
    f"{_nan_null(c)} DESC NULLS LAST" for c in ["t2m", "u10", "v10", "msl", "d2m", "sp", "z", "lsm"]
) + """) AS rn
  FROM observations) WHERE rn = 1
"""

BUILD_FEATURES_SQL = """
WITH org AS (SELECT min(valid_time) AS t0 FROM observations),
cells AS (SELECT latitude, longitude, min(valid_time) AS ft FROM observations GROUP BY ALL),
ids AS (SELECT latitude, longitude, CAST(row_number() OVER (ORDER BY ft, latitude, longitude) - 1 AS INTEGER) AS location_id
        FROM cells)
SELECT o.valid_time, o.latitude, o.longitude, o.u10, o.v10, o.t2m, o.d2m, o.msl, o.sp, o.z, o.lsm,
       CASE WHEN o.z IS NULL OR isnan(o.z) THEN NULL ELSE CAST(CAST(o.z AS FLOAT) / CAST(9.80665 AS FLOAT) AS FLOAT) END,
       CAST(floor(date_diff('microsecond', org.t0, o.valid_time) / 3600000000) AS INTEGER),
       ids.location_id
FROM observations o CROSS JOIN org JOIN ids ON ids.latitude = o.latitude AND ids.longitude = o.longitude
"""

_FLAT_SQL = """
WITH a AS (SELECT path, latitude, longitude, z, lsm, unnest(generate_series(1, len(latitude))) AS r FROM static_arrays),
b AS (SELECT path, latitude, longitude, z, lsm, r, unnest(generate_series(1, len(longitude))) AS c FROM a),
f AS (SELECT path, latitude[r] AS la, longitude[c] AS lo, z[r][c] AS z, lsm[r][c] AS lsm FROM b)
"""

FLATTEN_STATIC_FIELDS_SQL = _FLAT_SQL + "SELECT path, la, lo, z, lsm FROM f"

LOAD_STATIC_DIMENSION_SQL = _FLAT_SQL + """,
r AS (SELECT round_even(la, 2) AS la, round_even(lo, 2) AS lo, z, lsm,
             row_number() OVER (PARTITION BY round_even(la, 2), round_even(lo, 2) ORDER BY path) AS rn FROM f)
SELECT la, lo, z, lsm FROM r WHERE rn = 1
"""
