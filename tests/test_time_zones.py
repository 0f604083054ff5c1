"""Results do not depend on the session time zone: instants are parsed with
explicit offsets, hours of day and dates come from epoch arithmetic."""

from __future__ import annotations

import pytest

from gridcast.plans import evaluation, external, grid, ingest, quality
from helpers import check_against_sql

CASES = [
    (quality, "plan_backfill", ["latitude", "longitude", "block_start"]),
    (quality, "incomplete_blocks", ["latitude", "longitude", "block_start"]),
    (quality, "lagging_cells", ["latitude", "longitude"]),
    (grid, "chronological_split", ["split"]),
    (grid, "select_times", None),
    (external, "forecast_bias_by_hour", ["model", "hour_utc"]),
    (ingest, "build_features", None),
    (ingest, "append_observations", ["valid_time", "latitude", "longitude"]),
    (evaluation, "persistence_lead_time_summary", ["step"]),
]


@pytest.mark.parametrize("module,name,keys", CASES, ids=[c[1] for c in CASES])
def test_jobs_match_sql_in_another_time_zone(spark, sf001, module, name, keys):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        check_against_sql(getattr(module, name)(spark, sf001), getattr(module, name.upper() + "_SQL"), sf001, keys)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_archive_times_in_another_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = {r["path"]: (r["first_time"], r["last_time"]) for r in ingest.archive_time_audit(spark, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = {r["path"]: (r["first_time"], r["last_time"]) for r in ingest.archive_time_audit(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == utc
