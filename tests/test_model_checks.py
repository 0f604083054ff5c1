"""Whole-frame models, station checks and gap repair on small hand-made rows."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest

from gridcast.operators.frame_rollout import persistence_frames, smoothed_frames
from gridcast.plans.evaluation import persistence_lead_time_summary
from gridcast.plans.frames import score_frame_model
from gridcast.plans.repair import interpolated
from gridcast.plans.stations import station_differences
from gridcast.sources.tables import observations

OBSERVED = "valid_time timestamp, latitude double, longitude double, t2m double, u10 double, v10 double, msl double"


def at(hour: int) -> datetime:
    return datetime(2024, 1, 1, hour, tzinfo=timezone.utc)


def test_smoothing_takes_direct_neighbours_only():
    assert smoothed_frames({}, {"u10": np.array([[0.0, 3.0, 6.0]])})["u10"].tolist() == [[1.5, 3.0, 4.5]]
    corner = smoothed_frames({}, {"u10": np.array([[9.0, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 9.0]])})["u10"]
    assert corner[0, 0] == 9 / 4 and corner[1, 1] == 2.0 and corner[0, 2] == 0.0


def test_a_model_that_returns_its_input_scores_as_persistence(spark, sf001):
    got = score_frame_model(observations(spark, sf001), lambda: persistence_frames).orderBy("step").collect()
    want = persistence_lead_time_summary(spark, sf001).orderBy("step").collect()
    assert [r["step"] for r in got] == list(range(1, 13))
    for a, b in zip(got, want, strict=True):
        assert (a["rmse"], a["mae"], a["persistence_rmse"], a["skill"]) == pytest.approx((b["rmse"], b["mae"], b["rmse"], 0.0))


def test_gaps_are_filled_between_present_values_only(spark):
    # Cell 40 lacks 11:00 and 12:00 as rows or values; the other cell keeps the hours on the axis.
    rows = [(at(h), 41.0, 1.0, 0.0, 0.0, 0.0, 0.0) for h in range(9, 15)]
    rows += [(at(10), 40.0, 1.0, 2.0, 1.0, None, 1.0), (at(12), 40.0, 1.0, float("nan"), 1.0, None, 1.0), (at(13), 40.0, 1.0, 5.0, 1.0, 7.0, 1.0)]
    out = interpolated(spark.createDataFrame(rows, OBSERVED)).selectExpr("hour(valid_time) AS h", "*").collect()
    got = {(r["h"], r["variable"]): (r["value"], r["gap_hours"]) for r in out}
    assert got == {(11, "t2m"): (3.0, 3.0), (12, "t2m"): (4.0, 3.0), (11, "u10"): (1.0, 2.0), (11, "msl"): (1.0, 2.0)}


def test_station_readings_meet_the_nearest_cell(spark):
    obs = spark.createDataFrame([(at(6), 40.0, 1.0, 283.15, 3.0, 4.0, 0.0), (at(6), 40.25, 1.0, 273.15, 0.0, 0.0, 0.0)], OBSERVED)
    layout = (
        "path string, station string, name string, obs_time timestamp, lat double, lon double, alt double, temp double, hum double, "
        "wind double, dir double, pres double, rain double"
    )

    def reading(path, station, lat, temp, hour=6):
        return (path, station, None, at(hour), lat, 1.1, None, temp, None, 4.0, None, None, None)

    # Made-up readings: a repeat under another path, a tie between two cells, one off the grid, one without a place.
    rows = [reading("a", "S1", 40.125, 8.0), reading("b", "S1", 40.125, 8.0), reading("a", "S1", 40.0, None), reading("a", "S1", 40.0, 1.0, 7)]
    rows += [reading("a", "S2", 50.0, 1.0), reading("a", "S3", None, 1.0)]
    got = {r["station"]: tuple(r)[1:] for r in station_differences(spark.createDataFrame(rows, layout), obs).collect()}
    assert got == {"S1": (3, 2, pytest.approx(2.0), pytest.approx(2.0), 1.0, 1.0), "S2": (1, 0, None, None, None, None)}
