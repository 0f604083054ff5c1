"""Grid jobs: axes, windows of the grid, time selections, the split, the
dense grid, forecast samples and the model's packed inputs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import STORED_COLUMNS
from gridcast.operators import frames as fr
from gridcast.operators import grid as gr
from gridcast.operators import samples as sm
from gridcast.plans.sql_fragments import AXES_CTES, OBS_CTE
from gridcast.sources.tables import observations

UTC = timezone.utc

# Instants picked by the time-selection job.
SELECTED_INSTANTS = [
    datetime(2024, 1, 15, 0, 0, tzinfo=UTC),
    datetime(2024, 2, 29, 12, 0, tzinfo=UTC),
    datetime(2024, 3, 1, 23, 0, tzinfo=UTC),
]

# Lower bound (exclusive) of the incremental scan job.
SCAN_AFTER = datetime(2024, 2, 20, 0, 0, tzinfo=UTC)


def grid_axes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three axes of the stored grid with 0-based positions."""
    return gr.grid_axes(observations(spark, base_dir))


GRID_AXES_SQL = "WITH " + OBS_CTE + """
SELECT 'time' AS axis, valid_time AS time, CAST(NULL AS DOUBLE) AS value,
       CAST(row_number() OVER (ORDER BY valid_time) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT valid_time FROM obs)
UNION ALL
SELECT 'latitude', NULL, lat, CAST(row_number() OVER (ORDER BY lat DESC) - 1 AS INTEGER)
FROM (SELECT DISTINCT lat FROM obs)
UNION ALL
SELECT 'longitude', NULL, lon, CAST(row_number() OVER (ORDER BY lon) - 1 AS INTEGER)
FROM (SELECT DISTINCT lon FROM obs)
"""


def crop_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations inside the model window: 32 northernmost latitudes and
    56 westernmost longitudes of the stored grid."""
    return gr.crop_grid(observations(spark, base_dir), 32, 56)


CROP_GRID_SQL = """
WITH o AS (SELECT *, round_even(latitude, 2) AS la, round_even(longitude, 2) AS lo FROM observations),
ka AS (SELECT DISTINCT la FROM o ORDER BY la DESC LIMIT 32),
ko AS (SELECT DISTINCT lo FROM o ORDER BY lo ASC LIMIT 56)
SELECT valid_time, latitude, longitude, u10, v10, t2m, d2m, msl, sp, z, lsm
FROM o WHERE la IN (SELECT la FROM ka) AND lo IN (SELECT lo FROM ko)
"""


def wrap_longitude(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored longitudes in 0..360 degrees with their ascending rank."""
    return gr.wrap_longitude(observations(spark, base_dir))


WRAP_LONGITUDE_SQL = """
WITH l AS (SELECT DISTINCT round_even(longitude, 2) AS longitude FROM observations),
w AS (SELECT longitude, CASE WHEN longitude < 0 THEN longitude + 360 ELSE longitude END AS lon360 FROM l)
SELECT longitude, lon360, CAST(row_number() OVER (ORDER BY lon360) - 1 AS INTEGER) AS position FROM w
"""


def select_times(spark: SparkSession, base_dir: str, instants: list[datetime] | None = None) -> DataFrame:
    """Stored rows at any of a set of instants (an ``IN`` filter on the scan)."""
    instants = instants or SELECTED_INSTANTS
    obs = observations(spark, base_dir)
    return obs.where(F.col("valid_time").isin(instants)).select(*STORED_COLUMNS)


SELECT_TIMES_SQL = """
SELECT valid_time, latitude, longitude, u10, v10, t2m, d2m, msl, sp, z, lsm FROM observations
WHERE valid_time IN (TIMESTAMPTZ '2024-01-15 00:00:00+00', TIMESTAMPTZ '2024-02-29 12:00:00+00',
                     TIMESTAMPTZ '2024-03-01 23:00:00+00')
"""


def scan_since(spark: SparkSession, base_dir: str, after: datetime | None = SCAN_AFTER) -> DataFrame:
    """Stored rows strictly after ``after`` (all rows when ``None``), by time."""
    obs = observations(spark, base_dir)
    if after is not None:
        obs = obs.where(F.col("valid_time") > F.lit(after))
    return obs.select(*STORED_COLUMNS).orderBy("valid_time")


SCAN_SINCE_SQL = """
SELECT valid_time, latitude, longitude, u10, v10, t2m, d2m, msl, sp, z, lsm FROM observations
WHERE valid_time > TIMESTAMPTZ '2024-02-20 00:00:00+00'
"""


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, validation and test periods of the stored time axis."""
    return gr.chronological_split(gr.build_grid(observations(spark, base_dir)))


CHRONOLOGICAL_SPLIT_SQL = "WITH " + AXES_CTES + """,
b AS (SELECT 'train' AS split, 0 AS s, n_train AS c FROM sz
      UNION ALL SELECT 'val', n_train, n_rest - n_train FROM sz
      UNION ALL SELECT 'test', n_rest, n_test FROM sz)
SELECT split,
       CASE WHEN c > 0 THEN CAST(s AS INTEGER) END AS first_pos,
       CASE WHEN c > 0 THEN CAST(s + c - 1 AS INTEGER) END AS last_pos,
       (SELECT valid_time FROM times WHERE pos = s AND c > 0) AS first_time,
       (SELECT valid_time FROM times WHERE pos = s + c - 1 AND c > 0) AS last_time,
       CAST(c AS INTEGER) AS times
FROM b
"""


def densify_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dense hourly grid: every axis time and cell, gaps zero-filled and flagged."""
    obs = observations(spark, base_dir)
    return gr.densify_grid(obs, gr.build_grid(obs))


DENSIFY_GRID_SQL = "WITH " + AXES_CTES + """
SELECT valid_time, pos, i, j, lat AS latitude, lon AS longitude, t2m, u10, v10, msl, is_filled FROM dense
"""


def sample_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast samples of every split with their input and target times and batch."""
    return sm.sample_index(gr.build_grid(observations(spark, base_dir)))


SAMPLE_INDEX_SQL = "WITH " + AXES_CTES + """,
b AS (SELECT 'train' AS split, 0 AS s, n_train AS c FROM sz
      UNION ALL SELECT 'val', n_train, n_rest - n_train FROM sz
      UNION ALL SELECT 'test', n_rest, n_test FROM sz),
k AS (SELECT split, s, CAST(t.pos - s AS BIGINT) AS k FROM b JOIN times t ON t.pos >= s AND t.pos - s <= c - 37)
SELECT split, k AS sample_id, t0.valid_time, t1.valid_time, t2.valid_time, t3.valid_time, k // 2 AS batch_idx
FROM k JOIN times t0 ON t0.pos = s + k JOIN times t1 ON t1.pos = s + k + 24
JOIN times t2 ON t2.pos = s + k + 25 JOIN times t3 ON t3.pos = s + k + 36
"""


def forecast_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sample of every split per lead step and cell with prev, now and target."""
    obs = observations(spark, base_dir)
    grid = gr.build_grid(obs)
    return sm.forecast_samples(gr.densify_grid(obs, grid), grid)


FORECAST_SAMPLES_SQL = "WITH " + AXES_CTES + """,
b AS (SELECT 'train' AS split, 0 AS s, n_train AS c FROM sz
      UNION ALL SELECT 'val', n_train, n_rest - n_train FROM sz
      UNION ALL SELECT 'test', n_rest, n_test FROM sz),
k AS (SELECT split, s, CAST(t.pos - s AS BIGINT) AS k FROM b JOIN times t ON t.pos >= s AND t.pos - s <= c - 37),
steps AS (SELECT CAST(range AS INTEGER) AS st FROM range(1, 13))
SELECT split, k AS sample_id, st AS step, n.i, n.j, n.valid_time AS init_time, t.valid_time AS target_time,
       struct_pack(t2m := p.t2m, u10 := p.u10, v10 := p.v10, msl := p.msl) AS prev,
       struct_pack(t2m := n.t2m, u10 := n.u10, v10 := n.v10, msl := n.msl) AS now,
       struct_pack(t2m := t.t2m, u10 := t.u10, v10 := t.v10, msl := t.msl) AS target
FROM k CROSS JOIN steps
JOIN dense p ON p.pos = s + k
JOIN dense n ON n.pos = s + k + 24 AND n.i = p.i AND n.j = p.j
JOIN dense t ON t.pos = s + k + 24 + st AND t.i = p.i AND t.j = p.j
"""


def shuffle_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded per-epoch order of the training samples (seed 7, epochs 0..4),
    grouped into batches of two."""
    index = sm.sample_index(gr.build_grid(observations(spark, base_dir)), splits=("train",))
    return sm.shuffle_samples(index, seed=7, epochs=5, batch_size=2)


def pack_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hour's dense grid as ``[H][W]`` arrays per variable."""
    obs = observations(spark, base_dir)
    grid = gr.build_grid(obs)
    return fr.pack_frames(gr.densify_grid(obs, grid), grid)


def static_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split and cell, elevation and land fraction at the split's first time."""
    obs = observations(spark, base_dir)
    return fr.static_grid(obs, gr.build_grid(obs))


STATIC_GRID_SQL = "WITH " + AXES_CTES + """,
b AS (SELECT 'train' AS split, 0 AS s, n_train AS c FROM sz
      UNION ALL SELECT 'val', n_train, n_rest - n_train FROM sz
      UNION ALL SELECT 'test', n_rest, n_test FROM sz),
f AS (SELECT split, valid_time FROM b JOIN times ON pos = s WHERE c > 0),
v AS (SELECT split, lat, lon, max(CASE WHEN isnan(z) THEN NULL ELSE z END) AS z,
             max(CASE WHEN isnan(lsm) THEN NULL ELSE lsm END) AS lsm
      FROM obs JOIN f USING (valid_time) GROUP BY ALL)
SELECT b.split, la.i, lo.j, la.lat, lo.lon,
       coalesce(CAST(CAST(v.z AS FLOAT) / CAST(9.80665 AS FLOAT) AS FLOAT), 0) AS elevation_m,
       coalesce(v.lsm, 0) AS lsm
FROM b CROSS JOIN lats la CROSS JOIN lons lo
LEFT JOIN v ON v.split = b.split AND v.lat = la.lat AND v.lon = lo.lon
"""


def comparison_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target and persistence-predicted u10 per cell for validation sample 0,
    step 1, in wrapped-longitude order."""
    obs = observations(spark, base_dir)
    grid = gr.build_grid(obs)
    val = grid.splits["val"]
    schema = "i int, jw int, latitude double, longitude double, target_u10 double, predicted_u10 double"
    if sm.samples_per_split(val.count) == 0:
        return spark.createDataFrame([], schema)
    now_pos, target_pos = val.start + sm.INPUT_HOURS, val.start + sm.INPUT_HOURS + sm.TARGET_HOURS
    dense = gr.densify_grid(obs, grid, now_pos, target_pos)
    wide = dense.groupBy("i", "j", "latitude", "longitude").agg(
        F.max(F.when(F.col("pos") == target_pos, F.col("u10"))).alias("target_u10"),
        F.max(F.when(F.col("pos") == now_pos, F.col("u10"))).alias("predicted_u10"),
    )
    wpos = fr.wrapped_positions(obs, grid)
    return wide.join(F.broadcast(wpos), "j").select(
        "i", "jw", "latitude", "longitude", "target_u10", "predicted_u10"
    )


COMPARISON_FIELD_SQL = "WITH " + AXES_CTES + """,
w AS (SELECT lon, CAST(row_number() OVER (ORDER BY CASE WHEN lon < 0 THEN lon + 360 ELSE lon END) - 1 AS INTEGER) AS jw
      FROM lons)
SELECT t.i, w.jw, t.lat, t.lon, t.u10 AS target_u10, n.u10 AS predicted_u10
FROM sz JOIN dense n ON n.pos = sz.n_train + 24
JOIN dense t ON t.pos = sz.n_train + 25 AND t.i = n.i AND t.j = n.j
JOIN w ON w.lon = t.lon
WHERE sz.n_rest - sz.n_train >= 37
"""


def model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sample, the packed input batch the forecast model receives."""
    obs = observations(spark, base_dir)
    grid = gr.build_grid(obs)
    return fr.model_inputs(obs, grid, gr.densify_grid(obs, grid), sm.sample_index(grid))
