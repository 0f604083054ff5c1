"""Shared common table expressions for the DuckDB statements that restate
what a job returns. They are plain SQL over the stored tables, registered as
views under their table names, and serve as independent checks of the Spark
jobs.
"""

# Snapped observation rows, NaN as null.
OBS_CTE = """
obs AS (
  SELECT valid_time,
         round_even(latitude, 2) AS lat, round_even(longitude, 2) AS lon,
         CASE WHEN isnan(u10) THEN NULL ELSE u10 END AS u10,
         CASE WHEN isnan(v10) THEN NULL ELSE v10 END AS v10,
         CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m,
         CASE WHEN isnan(msl) THEN NULL ELSE msl END AS msl,
         z, lsm
  FROM observations
)"""

# Axes with positions and split sizes (binary floating point products).
AXES_CTES = OBS_CTE + """,
times AS (SELECT valid_time, CAST(row_number() OVER (ORDER BY valid_time) - 1 AS INTEGER) AS pos
          FROM (SELECT DISTINCT valid_time FROM obs)),
lats AS (SELECT lat, CAST(row_number() OVER (ORDER BY lat DESC) - 1 AS INTEGER) AS i
         FROM (SELECT DISTINCT lat FROM obs)),
lons AS (SELECT lon, CAST(row_number() OVER (ORDER BY lon) - 1 AS INTEGER) AS j
         FROM (SELECT DISTINCT lon FROM obs)),
sz AS (
  SELECT n, n_test, n - n_test AS n_rest,
         CAST(floor(CAST(n - n_test AS DOUBLE) * CAST(0.7 AS DOUBLE)) AS BIGINT) AS n_train
  FROM (SELECT n, CAST(floor(CAST(n AS DOUBLE) * CAST(0.15 AS DOUBLE)) AS BIGINT) AS n_test
        FROM (SELECT count(*) AS n FROM times))
),
best AS (
  SELECT * FROM (
    SELECT valid_time, lat, lon, t2m, u10, v10, msl,
           row_number() OVER (PARTITION BY valid_time, lat, lon
                              ORDER BY t2m DESC NULLS LAST, u10 DESC NULLS LAST,
                                       v10 DESC NULLS LAST, msl DESC NULLS LAST) AS rn
    FROM obs) WHERE rn = 1
),
dense AS (
  SELECT t.pos, la.i, lo.j, t.valid_time, la.lat, lo.lon,
         coalesce(b.t2m, 0) AS t2m, coalesce(b.u10, 0) AS u10,
         coalesce(b.v10, 0) AS v10, coalesce(b.msl, 0) AS msl,
         (b.t2m IS NULL OR b.u10 IS NULL OR b.v10 IS NULL OR b.msl IS NULL) AS is_filled
  FROM times t CROSS JOIN lats la CROSS JOIN lons lo
  LEFT JOIN best b ON b.valid_time = t.valid_time AND b.lat = la.lat AND b.lon = lo.lon
)"""

# Test-split samples: k = 0..n_test-37, now at test start + k + 24.
TEST_CTES = AXES_CTES + """,
steps AS (SELECT CAST(range AS INTEGER) AS s FROM range(1, 13)),
tsamples AS (
  SELECT CAST(t.pos - sz.n_rest AS BIGINT) AS k, sz.n_rest AS base
  FROM times t, sz
  WHERE t.pos >= sz.n_rest AND t.pos - sz.n_rest <= sz.n_test - 37
),
tpairs AS (
  SELECT k, k // 2 AS b, s, a.i, a.j,
         a.t2m AS f_t2m, a.u10 AS f_u10, a.v10 AS f_v10, a.msl AS f_msl,
         t.t2m AS o_t2m, t.u10 AS o_u10, t.v10 AS o_v10, t.msl AS o_msl,
         t.valid_time AS target_time
  FROM tsamples CROSS JOIN steps
  JOIN dense a ON a.pos = base + k + 24
  JOIN dense t ON t.pos = base + k + 24 + s AND t.i = a.i AND t.j = a.j
)"""
