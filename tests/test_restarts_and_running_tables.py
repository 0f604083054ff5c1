"""Streams that stop partway, tables kept current from new rows alone, and rows that are easily lost.

Small observation and archive rows below are made up for the tests.
"""

from __future__ import annotations

import io
import os
import time
import zipfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridcast.functions.columns import STORED_COLUMNS
from gridcast.operators import external as ex
from gridcast.operators.frames import static_grid
from gridcast.operators.grid import build_grid
from gridcast.operators.stats import normalization_stats
from gridcast.sources.features import FeatureTable
from gridcast.sources.statistics import MonthlyStatistics
from gridcast.sources.store import ObservationStore
from gridcast.sources.tables import observations, read_table
from gridcast.streaming import ingest as si
from gridcast.streaming import monitor as mo
from gridcast.streaming.landing import Landing
from helpers import frames_equal

LAYOUT = "valid_time timestamp, " + ", ".join(f"{c} double" for c in STORED_COLUMNS[1:])
KEY = ["valid_time", "latitude", "longitude"]


def hour(n: int, day: int = 1, month: int = 1) -> datetime:
    return datetime(2024, month, day, tzinfo=timezone.utc) + timedelta(hours=n)


def row(at: datetime | None, lat: float, t2m: float | None, z: float = 0.0) -> tuple:
    return (at, lat, 1.0, 1.0, 2.0, t2m, 270.0, 1e5, 9e4, z, 1.0)


def archive(path: str, value: float, hours: range) -> tuple[str, bytes]:
    lines = ["valid_time,latitude,longitude,u10,v10,t2m,d2m,msl,sp"]
    lines += [f"2024-03-01 {h:02d}:00:00,40,-3.5,{value},0,280,270,100000,90000" for h in hours]
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        z.writestr("data.csv", "\n".join(lines))
    return path, held.getvalue()


def test_a_stream_may_stop_after_any_number_of_files(spark, scratch):
    layout = "path string, content binary"
    first = spark.createDataFrame([archive("b", 2, range(0, 4)), archive("d", 4, range(2, 8)), archive("f", 6, range(6, 9))], layout)
    late = spark.createDataFrame([archive("a", 1, range(3, 5)), archive("e", 5, range(0, 12))], layout)
    static = spark.createDataFrame([(40.0, -3.5, 10.0, 1.0)], "latitude double, longitude double, z double, lsm double")
    winner = {0: "b", 1: "b", 2: "b", 3: "a", 4: "a", 5: "d", 6: "d", 7: "d", 8: "e", 9: "e", 10: "e", 11: "e"}
    for stop in (0, 2):
        out = f"{scratch}/{stop}"
        landing, target = Landing(spark, f"{out}/landed"), si.ArchiveTarget(spark, f"{out}/target")
        landing.release(first, stop)
        before = {r["u10"] for r in si.stream_ingest_archives(landing.stream(), static, target, f"{out}/checkpoint").collect()}
        assert before == {2.0, 4.0, 6.0} - {2.0 * (k + 1) for k in range(stop, 3)}
        landing.release(first.union(late))
        si.stream_ingest_archives(landing.stream(2), static, target, f"{out}/checkpoint", run=2)
        taken = "bdf"[:stop]
        expected = {(h, float(" abcdef".index(p)), 1 if p in taken else 2) for h, p in winner.items()}

        def held(table: si.ArchiveTarget) -> set[tuple]:
            return {(r["h"], r["u10"], r["run"]) for r in table.read(with_run=True).select(F.hour("valid_time").alias("h"), "u10", "run").collect()}

        assert held(target) == expected
        landing.release(first.union(late))
        si.stream_ingest_archives(landing.stream(), static, target, f"{out}/checkpoint", run=3)
        assert held(target) == expected and spark.read.parquet(landing.path).count() == 5
    merged = target.compacted_to(f"{scratch}/merged")
    assert held(merged) == expected and merged.candidates().count() == 12


def test_readers_see_right_scores_after_every_batch(spark, sf001, scratch):
    forecasts = read_table(spark, sf001, "model_forecasts")
    observed = ex.observed_cell_hours(observations(spark, sf001))
    shown = ["pairs", "rmse", "mae", "bias_u10", "bias_v10"]
    landed = None
    for part in range(3):
        rows = forecasts.where(F.pmod(F.xxhash64("init_time", "latitude"), F.lit(3)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        landed = rows if landed is None else landed.union(rows)
        stream = spark.readStream.schema(forecasts.schema).parquet(f"{scratch}/landed")
        mo.stream_forecast_verification(stream, observed, f"{scratch}/summary", f"{scratch}/checkpoint")
        summary = mo.verification_summary(spark, f"{scratch}/summary").toPandas()
        pairs = ex.wind_pairs(ex.align_model_forecasts(landed, observations(spark, sf001)))
        expected = mo.finish_wind_sums(mo.partial_wind_sums(pairs, ["model", "lead_hours"]), ["model", "lead_hours"])
        frames_equal(summary, expected.select("model", "lead_hours", *shown).toPandas(), ["model", "lead_hours"], 1e-9)
    # Batches that come again, as after a lost checkpoint, are known by their number.
    stream = spark.readStream.schema(forecasts.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landed")
    again = mo.stream_forecast_verification(stream, observed, f"{scratch}/summary", f"{scratch}/new-checkpoint")
    frames_equal(again.toPandas(), summary, ["model", "lead_hours"], 1e-12)


def test_only_months_with_unseen_rows_are_compared(spark, scratch):
    rows = [row(hour(h, month=m), 40.0, 280.0) for m in (1, 2, 3, 12) for h in range(5)]
    table = FeatureTable(spark, f"{scratch}/features")
    table.append_from(spark.createDataFrame(rows, LAYOUT))
    assert table.changed_months(table.digests(spark.createDataFrame(rows, LAYOUT))) == []
    late = [row(hour(7, month=2), 40.0, 281.0), row(hour(7, month=2), 40.0, 282.0), row(None, 40.0, 283.0)]
    more = spark.createDataFrame(rows + late + rows[:1], LAYOUT)
    assert set(table.changed_months(table.digests(more))) == {"2024-01", "2024-02", None}
    assert sorted(r["t2m"] for r in table.append_from(more, late_rows=True).collect()) == [281.0, 282.0, 283.0]
    assert table.changed_months(table.digests(more)) == [] and table.append_from(more, late_rows=True).count() == 0
    assert table.read().count() == len(rows) + 3


def test_rows_without_a_time_are_stored_once_and_stay(spark, scratch):
    store = ObservationStore(spark, f"{scratch}/store")
    timeless = [row(None, 40.0, 280.0), row(None, 41.0, None)]
    assert [store.append_new(spark.createDataFrame(timeless, LAYOUT)).count() for _ in range(2)] == [2, 0]
    batch = spark.createDataFrame([*timeless, row(hour(1), 40.0, 281.0), row(None, 42.0, 1.0)], LAYOUT)
    assert [store.append_new(batch).count() for _ in range(3)] == [2, 0, 0]
    merged = store.compacted_to(f"{scratch}/merged")
    assert merged.read().count() == 4 and merged.read().exceptAll(store.read()).count() == 0
    assert merged.append_new(batch).count() == 0


@pytest.fixture
def madrid(monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Madrid")
    time.tzset()
    yield
    monkeypatch.undo()
    os.environ.setdefault("TZ", "UTC")
    time.tzset()


def test_terrain_of_a_split_that_starts_in_the_repeated_hour(spark, madrid):
    """Clocks show 02:00 to 03:00 twice on 27 October: at 00:00 and at 01:00 UTC."""
    end = datetime(2024, 10, 27, 1, tzinfo=timezone.utc)
    rows = [row(end + timedelta(hours=h), 40.0, 280.0, z=98.0665 * (h + 100)) for h in range(-85, 15)]
    obs = spark.createDataFrame(rows, LAYOUT)
    grid = build_grid(obs)
    first = grid.splits["test"].start
    found = {r["split"]: round(r["elevation_m"]) for r in static_grid(obs, grid).collect()}
    assert found["test"] == 10 * (first + 15) and first == 85


def test_monthly_statistics_do_not_depend_on_the_appends(spark, sf001, scratch):
    table = MonthlyStatistics(spark, f"{scratch}/small")
    assert table.read().count() == 0
    table.update(spark.createDataFrame([row(hour(0), 40.0, 1.0), row(hour(1), 40.001, 3.0), row(hour(0, month=2), 40.0, 0.1)], LAYOUT))
    table.update(spark.createDataFrame([row(hour(2), 40.0, 5.0), row(hour(3), 40.0, float("nan")), row(None, 40.0, 9.0)] + [row(hour(0, month=2), 40.0, 0.1)] * 6, LAYOUT))
    found = {(r["month"].month, r["variable"]): (r["n"], r["mean"], round(r["std"], 6)) for r in table.read().collect()}
    assert found[1, "t2m"] == (3, 3.0, 1.632993) and found[2, "t2m"] == (7, 0.1, 0.0) and found[1, "u10"] == (4, 1.0, 0.0)

    obs = observations(spark, sf001)
    table = MonthlyStatistics(spark, f"{scratch}/parts")
    for part in (2, 0, 1):
        table.update(obs.where(F.pmod(F.xxhash64("valid_time"), F.lit(3)) == part))
    once = MonthlyStatistics(spark, f"{scratch}/once")
    once.update(obs)
    frames_equal(table.read().toPandas(), once.read().toPandas(), ["latitude", "longitude", "month", "variable"])
    pooled = {}
    for r in table.read().collect():
        n, total, squares = pooled.get(r["variable"], (0, 0.0, 0.0))
        pooled[r["variable"]] = n + r["n"], total + r["n"] * r["mean"], squares + r["n"] * (r["std"] ** 2 + r["mean"] ** 2)
    for r in normalization_stats(obs).collect():
        n, total, squares = pooled[r["variable"]]
        assert r["mean"] == pytest.approx(total / n) and r["std"] == pytest.approx((squares / n - (total / n) ** 2) ** 0.5, rel=1e-4)
