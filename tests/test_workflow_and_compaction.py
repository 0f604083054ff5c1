"""Streams whose files are merged between runs, the whole workflow on its own
stores, and warnings of strong wind.

Small observation, forecast and archive rows below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridcast.functions.columns import STORED_COLUMNS
from gridcast.operators import external as ex
from gridcast.plans import evaluation, streams
from gridcast.plans.ingest import landed_rows
from gridcast.plans.workflow import forecast_workflow
from gridcast.sources.features import FeatureTable
from gridcast.sources.store import ObservationStore
from gridcast.sources.tables import observations, read_table, static_fields
from gridcast.streaming import ingest as si
from gridcast.streaming import monitor as mo
from gridcast.streaming.landing import Landing
from helpers import frames_equal

KEY = ["valid_time", "latitude", "longitude"]
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("files", [1, 5])
def test_compaction_keeps_what_readers_of_a_stream_see(spark, sf001, scratch, files, monkeypatch):
    archives, late = (read_table(spark, sf001, x) for x in ("archives", "late_archives"))
    static = static_fields(spark, sf001)
    landing = Landing(spark, f"{scratch}/landed")
    compacted, plain = si.ArchiveTarget(spark, f"{scratch}/compacted"), si.ArchiveTarget(spark, f"{scratch}/plain")
    sizes = []
    for landed in (archives, late):
        landing.release(landed, files_written=files)
        for name, target in (("compacted", compacted), ("plain", plain)):
            si.stream_ingest_archives(landing.stream(), static, target, f"{scratch}/{name}-checkpoint")
        want, before = plain.read().toPandas(), compacted.log.files()
        with monkeypatch.context() as broken:
            broken.setattr(spark, "range", None)
            with pytest.raises(TypeError):
                compacted.compact()
        assert compacted.log.files() == before
        frames_equal(compacted.read().toPandas(), want, KEY)
        for _ in range(2):
            compacted.compact()
            frames_equal(compacted.read().toPandas(), want, KEY)
            assert compacted.candidates().count() == len(want)
        sizes.append(compacted.log.files())
        assert sizes[-1] <= before
    months = plain.read().select(F.date_format("valid_time", "yyyy-MM")).distinct().count()
    assert sizes[-1] == months


def test_compaction_job_reports_both_runs(spark, sf001):
    first, second = streams.compact_stream_target(spark, sf001).orderBy("run").collect()
    archives, late = (read_table(spark, sf001, x) for x in ("archives", "late_archives"))
    for report, landed in ((first, archives), (second, archives.unionByName(late))):
        rows = landed_rows(landed, static_fields(spark, sf001)).agg(F.count("*"), F.avg("t2m")).first()
        assert (report["files_taken"], report["rows"]) == (landed.count(), rows[0])
        assert report["t2m_mean"] == pytest.approx(rows[1])
        assert report["files_after"] <= report["files_before"]


def test_an_empty_target_can_be_compacted(spark, scratch):
    target = si.ArchiveTarget(spark, f"{scratch}/none")
    target.compact()
    assert target.read().count() == 0 and target.log.files() == 0


def test_high_water_goes_on_after_its_log_was_compacted(spark, scratch):
    def land(hours: range) -> None:
        rows = [(START + timedelta(hours=h), 40.0 + h % 2, 1.0) for h in hours]
        spark.createDataFrame(rows, "valid_time timestamp, latitude double, longitude double").coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def marks() -> set[tuple]:
        stream = spark.readStream.schema("valid_time timestamp, latitude double, longitude double").parquet(f"{scratch}/in")
        found = mo.stream_cell_high_water(stream, f"{scratch}/log", f"{scratch}/checkpoint")
        return {(r["latitude"], r["rows"], r["hours"]) for r in found.withColumn("hours", F.expr("unix_seconds(last_time) div 3600")).collect()}

    first = int(START.timestamp()) // 3600
    for begin, end in ((0, 4), (4, 7)):
        land(range(begin, end))
        want = {(40.0, (end + 1) // 2, first + (end - 1) // 2 * 2), (41.0, end // 2, first + end // 2 * 2 - 1)}
        assert marks() == want
        mo.compact_cell_high_water(spark, f"{scratch}/log")
        assert marks() == want and mo.CompactableLog(spark, f"{scratch}/log").read().count() == 2


def test_a_second_workflow_run_adds_nothing(spark, sf001, scratch):
    obs, arrays, archives = (read_table(spark, sf001, x) for x in ("observations", "static_arrays", "archives"))
    plain = forecast_workflow(obs, archives.limit(0), arrays, f"{scratch}/plain").toPandas()
    frames_equal(plain, evaluation.tuned_rollout_scores(spark, sf001).toPandas(), ["step"])

    def sizes() -> tuple:
        store, features = ObservationStore(spark, f"{scratch}/plain/observations"), FeatureTable(spark, f"{scratch}/plain/features")
        return store.read().count(), features.read().count(), spark.read.parquet(f"{scratch}/plain/terrain").count()

    # Archives that land later add their hours once.
    before = sizes()
    scores = forecast_workflow(obs, archives, arrays, f"{scratch}/plain").toPandas()
    filled = sizes()
    assert filled[0] == filled[1] > before[0] and filled[2] == before[2]
    again = forecast_workflow(obs, archives, arrays, f"{scratch}/plain").toPandas()
    assert sizes() == filled
    frames_equal(again, scores, ["step"])
    frames_equal(forecast_workflow(obs, archives, arrays, f"{scratch}/fresh").toPandas(), scores, ["step"])


def wind(rows: list[tuple]) -> list[tuple]:
    return [(START + timedelta(hours=h), lat, 1.0, float(u), 0.0, 280.0, 270.0, 1e5, 9e4, 0.0, 1.0) for h, lat, u in rows]


def test_strong_wind_is_measured_by_each_cells_record(spark):
    layout = "valid_time timestamp, " + ", ".join(f"{c} double" for c in STORED_COLUMNS[1:])
    # 21 hours with speeds 1..21 (limit: rank 20), one delivered twice, and a calm cell with two (limit: the larger).
    obs = spark.createDataFrame(wind([(h, 40.0, h + 1) for h in range(21)] + [(3, 40.0, 4), (0, 50.0, 1), (1, 50.0, 2), (2, 50.0, float("nan"))]), layout)
    limits = {r["latitude"]: r["limit"] for r in ex.strong_wind_limits(obs).collect()}
    assert limits == {40.0: 20.0, 50.0: 2.0}
    given = [(20, 40.0, 25), (20, 40.0, 20), (5, 40.0, 30), (5, 40.0, 1), (1, 50.0, 3), (1, 50.0, float("nan")), (2, 50.0, 9), (99, 40.0, 9)]
    forecasts = spark.createDataFrame(
        [("m", START + timedelta(hours=h - 6), 6, lat, 1.0, float(u), 0.0, 280.0, 1e5) for h, lat, u in given],
        "model string, init_time timestamp, lead_hours int, latitude double, longitude double, u10 double, v10 double, t2m double, msl double",
    )
    assert [tuple(r) for r in ex.strong_wind_warnings(forecasts, obs).collect()] == [("m", 6, 5, 1, 1, 2, 1 / 2, 2 / 3, 1 / 4)]
    double = {c: F.col(c) * 2 for c in ("u10", "v10")}
    assert ex.strong_wind_warnings(forecasts.withColumns(double), obs.withColumns(double)).first()["threat_score"] == 1 / 4
    calm = ex.strong_wind_warnings(forecasts.withColumn("u10", F.lit(0.0)).where("latitude = 50"), obs).first()
    assert (calm["pairs"], calm["hit_rate"], calm["false_alarm_ratio"], calm["threat_score"]) == (2, None, None, None)


def test_perfect_forecasts_miss_nothing(spark, sf001):
    obs = observations(spark, sf001)
    exact = ex.observed_cell_hours(obs).select(
        F.lit("exact").alias("model"), F.col("valid_time").alias("init_time"), F.lit(0).alias("lead_hours"), "latitude", "longitude", "o.*"
    )
    found = ex.strong_wind_warnings(exact, obs).first()
    assert found["hits"] > 0 and (found["misses"], found["false_alarms"], found["threat_score"]) == (0, 0, 1.0)
