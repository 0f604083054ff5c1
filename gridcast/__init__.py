"""gridcast: Spark jobs for gridded hourly weather data and forecast verification.

The package is organised by role:

* ``gridcast.functions`` -- column expressions shared by every job (cell
  snapping, NaN handling, elevation, best-row selection).
* ``gridcast.sources`` -- readers and writers: table access, ZIP/CSV archives,
  station JSON payloads, terrain arrays, run logs, checkpoint listings and
  metric result sets.
* ``gridcast.operators`` -- ``DataFrame -> DataFrame`` building blocks: grid
  axes, chronological splits, the dense grid, forecast samples, forecasters,
  verification metrics and run analytics.
* ``gridcast.plans`` -- end-to-end jobs with the signature
  ``job(spark, base_dir) -> DataFrame`` that read the stored tables under
  ``base_dir`` and compose operators.
* ``gridcast.streaming`` -- Structured Streaming versions of ingest and
  monitoring jobs.
"""

__version__ = "0.1.0"
