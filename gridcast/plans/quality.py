"""Data-quality, statistics, terrain and download-planning jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import backfill as bf
from gridcast.operators import forecast as fc
from gridcast.operators import stats as st
from gridcast.operators.grid import build_grid
from gridcast.plans.sql_fragments import AXES_CTES
from gridcast.sources.tables import observations, static_fields

# The configured download grid and period: 36..44 N, 10 W..4 E at 0.25
# degrees (33 x 57 = 1,881 cells), 2024-01-01 to 2025-12-31.
GRID_LAT = (36.0, 44.0)
GRID_LON = (-10.0, 4.0)
GRID_STEP = 0.25
PERIOD = (date(2024, 1, 1), date(2025, 12, 31))


def _grid_cells(spark: SparkSession) -> DataFrame:
    return st.configured_grid(spark, GRID_LAT[0], GRID_LAT[1], GRID_LON[0], GRID_LON[1], GRID_STEP)


def cell_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored cell: rows, hours, repeats, first/last time, missing hours."""
    return st.cell_coverage(observations(spark, base_dir))


CELL_COVERAGE_SQL = """
WITH o AS (SELECT valid_time, round_even(latitude, 2) AS latitude, round_even(longitude, 2) AS longitude FROM observations),
span AS (SELECT min(valid_time) AS t0, max(valid_time) AS t1 FROM o)
SELECT latitude, longitude, count(*) AS rows, count(DISTINCT valid_time) AS hours,
       count(*) - count(DISTINCT valid_time) AS repeated, min(valid_time) AS first_time, max(valid_time) AS last_time,
       (SELECT CAST(date_diff('hour', t0, t1) + 1 AS BIGINT) FROM span) - count(DISTINCT valid_time) AS missing
FROM o GROUP BY latitude, longitude
"""


def measure_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measured column: rows, nulls, NaNs and repeated keys."""
    return st.measure_null_report(observations(spark, base_dir))


MEASURE_NULL_REPORT_SQL = """
WITH k AS (SELECT count(*) AS keys FROM (SELECT DISTINCT valid_time, round_even(latitude, 2), round_even(longitude, 2) FROM observations)),
v AS (SELECT unnest(['u10','v10','t2m','d2m','msl','sp','z','lsm']) AS variable)
SELECT variable, (SELECT count(*) FROM observations) AS rows,
  CASE variable WHEN 'u10' THEN (SELECT count(*) FILTER (WHERE u10 IS NULL) FROM observations)
    WHEN 'v10' THEN (SELECT count(*) FILTER (WHERE v10 IS NULL) FROM observations)
    WHEN 't2m' THEN (SELECT count(*) FILTER (WHERE t2m IS NULL) FROM observations)
    WHEN 'd2m' THEN (SELECT count(*) FILTER (WHERE d2m IS NULL) FROM observations)
    WHEN 'msl' THEN (SELECT count(*) FILTER (WHERE msl IS NULL) FROM observations)
    WHEN 'sp' THEN (SELECT count(*) FILTER (WHERE sp IS NULL) FROM observations)
    WHEN 'z' THEN (SELECT count(*) FILTER (WHERE z IS NULL) FROM observations)
    ELSE (SELECT count(*) FILTER (WHERE lsm IS NULL) FROM observations) END AS nulls,
  CASE variable WHEN 'u10' THEN (SELECT count(*) FILTER (WHERE isnan(u10)) FROM observations)
    WHEN 'v10' THEN (SELECT count(*) FILTER (WHERE isnan(v10)) FROM observations)
    WHEN 't2m' THEN (SELECT count(*) FILTER (WHERE isnan(t2m)) FROM observations)
    WHEN 'd2m' THEN (SELECT count(*) FILTER (WHERE isnan(d2m)) FROM observations)
    WHEN 'msl' THEN (SELECT count(*) FILTER (WHERE isnan(msl)) FROM observations)
    WHEN 'sp' THEN (SELECT count(*) FILTER (WHERE isnan(sp)) FROM observations)
    WHEN 'z' THEN (SELECT count(*) FILTER (WHERE isnan(z)) FROM observations)
    ELSE (SELECT count(*) FILTER (WHERE isnan(lsm)) FROM observations) END AS nans,
  (SELECT count(*) FROM observations) - (SELECT keys FROM k) AS repeated_keys
FROM v
"""


def conflicting_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell: repeated and conflicting cell-hours and the largest u10 spread."""
    return st.conflicting_revisions(observations(spark, base_dir))


CONFLICTING_REVISIONS_SQL = """
WITH o AS (SELECT valid_time, round_even(latitude, 2) AS latitude, round_even(longitude, 2) AS longitude,
                  u10, v10, t2m, d2m, msl, sp, CASE WHEN isnan(u10) THEN NULL ELSE u10 END AS u FROM observations),
k AS (SELECT valid_time, latitude, longitude, count(*) AS n,
             count(DISTINCT struct_pack(u10, v10, t2m, d2m, msl, sp)) AS tuples,
             max(u) - min(u) AS spread
      FROM o GROUP BY ALL HAVING count(*) > 1)
SELECT latitude, longitude, count(*) AS repeated_keys, count(*) FILTER (WHERE tuples > 1) AS conflicting_keys,
       max(spread) FILTER (WHERE tuples > 1) AS max_u10_spread
FROM k GROUP BY latitude, longitude HAVING count(*) FILTER (WHERE tuples > 1) > 0
"""


def lagging_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells whose latest stored hour is behind the table's mark."""
    return st.lagging_cells(observations(spark, base_dir))


LAGGING_CELLS_SQL = """
WITH c AS (SELECT round_even(latitude, 2) AS latitude, round_even(longitude, 2) AS longitude, max(valid_time) AS last_time
           FROM observations GROUP BY ALL)
SELECT latitude, longitude, last_time, CAST(date_diff('hour', last_time, (SELECT max(valid_time) FROM observations)) AS BIGINT)
FROM c WHERE last_time < (SELECT max(valid_time) FROM observations)
"""


def cell_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stored time for every cell of the configured grid (null if unseen)."""
    marks = st.cell_high_water(observations(spark, base_dir))
    return _grid_cells(spark).join(marks, st.CELL, "left").select(*st.CELL, "last_time")


_GRID_SQL = """
g AS (SELECT round_even(36.0 + (id // 57) * 0.25, 2) AS latitude, round_even(-10.0 + (id % 57) * 0.25, 2) AS longitude
      FROM (SELECT range AS id FROM range(1881)))"""

CELL_HIGH_WATER_SQL = "WITH " + _GRID_SQL + """,
c AS (SELECT round_even(latitude, 2) AS latitude, round_even(longitude, 2) AS longitude, max(valid_time) AS last_time
      FROM observations GROUP BY ALL)
SELECT g.latitude, g.longitude, c.last_time FROM g LEFT JOIN c USING (latitude, longitude)
"""


def table_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and latest observation time of the stored table."""
    return st.table_high_water(observations(spark, base_dir))


TABLE_HIGH_WATER_SQL = "SELECT count(*) AS rows, max(valid_time) AS last_time FROM observations"


def normalization_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global mean and population deviation of t2m, u10, v10 and msl."""
    return st.normalization_stats(observations(spark, base_dir))


NORMALIZATION_STATS_SQL = """
WITH o AS (SELECT CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m, CASE WHEN isnan(u10) THEN NULL ELSE u10 END AS u10,
                  CASE WHEN isnan(v10) THEN NULL ELSE v10 END AS v10, CASE WHEN isnan(msl) THEN NULL ELSE msl END AS msl
           FROM observations),
s AS (SELECT 't2m' AS variable, avg(t2m) AS mean, stddev_pop(t2m) AS std FROM o
      UNION ALL SELECT 'u10', avg(u10), stddev_pop(u10) FROM o
      UNION ALL SELECT 'v10', avg(v10), stddev_pop(v10) FROM o
      UNION ALL SELECT 'msl', avg(msl), stddev_pop(msl) FROM o)
SELECT variable, mean, CASE WHEN std = 0 THEN 1 ELSE std END AS std FROM s
WHERE (SELECT count(*) FROM observations) > 0
"""


def cell_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per axis cell and variable: training-period mean and deviation."""
    obs = observations(spark, base_dir)
    grid = build_grid(obs)
    variables = ["t2m", "u10", "v10", "msl"]
    return st.cell_climatology_long(fc.cell_means(obs, grid, "train", variables), variables)


CELL_CLIMATOLOGY_SQL = "WITH " + AXES_CTES + """,
tr AS (SELECT valid_time FROM times, sz WHERE pos < sz.n_train),
cm AS (SELECT lat, lon, avg(t2m) AS t2m_m, stddev_pop(t2m) AS t2m_s, avg(u10) AS u10_m, stddev_pop(u10) AS u10_s,
              avg(v10) AS v10_m, stddev_pop(v10) AS v10_s, avg(msl) AS msl_m, stddev_pop(msl) AS msl_s
       FROM obs WHERE valid_time IN (SELECT valid_time FROM tr) GROUP BY lat, lon),
c AS (SELECT la.lat, lo.lon, cm.* EXCLUDE (lat, lon) FROM lats la CROSS JOIN lons lo
      LEFT JOIN cm ON cm.lat = la.lat AND cm.lon = lo.lon),
l AS (SELECT lat, lon, 't2m' AS variable, t2m_m AS m, t2m_s AS s FROM c
      UNION ALL SELECT lat, lon, 'u10', u10_m, u10_s FROM c
      UNION ALL SELECT lat, lon, 'v10', v10_m, v10_s FROM c
      UNION ALL SELECT lat, lon, 'msl', msl_m, msl_s FROM c)
SELECT lat, lon, variable, coalesce(m, 0), CASE WHEN s IS NULL OR s = 0 THEN 1 ELSE s END FROM l
"""


def elevation_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terrain geopotential as elevation in metres for every terrain cell."""
    return st.elevation_map(static_fields(spark, base_dir))


ELEVATION_MAP_SQL = """
SELECT round_even(latitude, 2), round_even(longitude, 2), max(z) AS z,
       CASE WHEN max(z) IS NULL OR isnan(max(z)) THEN NULL ELSE CAST(CAST(max(z) AS FLOAT) / CAST(9.80665 AS FLOAT) AS FLOAT) END,
       max(lsm)
FROM static_fields GROUP BY 1, 2
"""


def enrich_static(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row with terrain fields from the static dimension."""
    return st.enrich_static(observations(spark, base_dir), static_fields(spark, base_dir))


ENRICH_STATIC_SQL = """
WITH s AS (SELECT round_even(latitude, 2) AS la, round_even(longitude, 2) AS lo, max(z) AS z, max(lsm) AS lsm
           FROM static_fields GROUP BY ALL)
SELECT o.valid_time, o.latitude, o.longitude, o.u10, o.v10, o.t2m, o.d2m, o.msl, o.sp, s.z, s.lsm
FROM observations o LEFT JOIN s ON s.la = round_even(o.latitude, 2) AND s.lo = round_even(o.longitude, 2)
"""


def plan_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending cell and date-block downloads for the configured grid and period."""
    return bf.plan_backfill(observations(spark, base_dir), _grid_cells(spark), *PERIOD)


def plan_gap_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest downloads that fill every gap of the configured grid and period."""
    return bf.gap_requests(observations(spark, base_dir), _grid_cells(spark), *PERIOD)


PLAN_BACKFILL_SQL = "WITH " + _GRID_SQL + """,
b AS (SELECT CAST(s AS DATE) AS block_start, CAST(least(s + INTERVAL 31 DAY, DATE '2025-12-31') AS DATE) AS block_end
      FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 32 DAY)) AS s)),
c AS (SELECT round_even(latitude, 2) AS latitude, round_even(longitude, 2) AS longitude, max(valid_time) AS last_time
      FROM observations GROUP BY ALL)
SELECT g.latitude, g.longitude, b.block_start, b.block_end,
       strftime(b.block_start, '%Y-%m-%d') || '/' || strftime(b.block_end, '%Y-%m-%d'),
       strftime(b.block_start, '%Y-%m-%d') || 'T00:00:00UTC', strftime(b.block_end, '%Y-%m-%d') || 'T23:59:59UTC'
FROM g CROSS JOIN b LEFT JOIN c USING (latitude, longitude)
WHERE c.last_time IS NULL OR c.last_time < CAST(b.block_start AS TIMESTAMP) AT TIME ZONE 'UTC'
"""


def incomplete_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored download blocks with missing hours, for refetching."""
    return bf.incomplete_blocks(observations(spark, base_dir), _grid_cells(spark), *PERIOD)


INCOMPLETE_BLOCKS_SQL = "WITH " + _GRID_SQL + """,
b AS (SELECT CAST(s AS DATE) AS block_start, CAST(least(s + INTERVAL 31 DAY, DATE '2025-12-31') AS DATE) AS block_end
      FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 32 DAY)) AS s)),
o AS (SELECT DISTINCT valid_time, round_even(latitude, 2) AS latitude, round_even(longitude, 2) AS longitude
      FROM observations WHERE (round_even(latitude, 2), round_even(longitude, 2)) IN (SELECT (latitude, longitude) FROM g)),
m AS (SELECT max(valid_time) AS m FROM observations),
cells AS (SELECT DISTINCT latitude, longitude FROM o),
cb AS (SELECT c.latitude, c.longitude, b.block_start, b.block_end,
              CAST(b.block_start AS TIMESTAMP) AT TIME ZONE 'UTC' AS t0,
              least(CAST(b.block_end AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 23 HOUR, (SELECT m FROM m)) AS t1
       FROM cells c CROSS JOIN b WHERE CAST(b.block_start AS TIMESTAMP) AT TIME ZONE 'UTC' <= (SELECT m FROM m)),
r AS (SELECT cb.latitude, cb.longitude, cb.block_start, cb.block_end,
             CAST(date_diff('hour', cb.t0, cb.t1) + 1 AS BIGINT) AS expected,
             (SELECT count(*) FROM o WHERE o.latitude = cb.latitude AND o.longitude = cb.longitude
                AND o.valid_time BETWEEN cb.t0 AND cb.t1) AS present
      FROM cb)
SELECT * FROM r WHERE present < expected
"""
