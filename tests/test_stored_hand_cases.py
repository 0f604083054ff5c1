"""Jobs on small stored tables, with results worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest

from gridcast.plans import calibration, external, grid, quality, results

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
NAN = float("nan")
OBSERVED = "valid_time timestamp, latitude double, longitude double, t2m double, u10 double, v10 double, msl double, d2m double, sp double, z double, lsm double"
FORECAST = "model string, init_time timestamp, lead_hours int, latitude double, longitude double, u10 double, v10 double, t2m double, msl double"


def hour(n: int) -> datetime:
    return START + timedelta(hours=n)


@pytest.fixture
def store(spark, scratch):
    """Write tables into a fresh folder, which is returned."""

    def write(**tables):
        for name, (rows, layout) in tables.items():
            spark.createDataFrame(rows, layout).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def observed(n: int, latitude: float, t2m, u10, v10, msl) -> tuple:
    return (hour(n), latitude, -3.0, t2m, u10, v10, msl, None, None, None, None)


def test_dense_grid_fills_and_flags_missing_values(spark, store):
    rows = [observed(0, 40.25, 280.0, 1.0, 2.0, 9.0), observed(0, 40.25, 279.0, 7.0, 7.0, 7.0), observed(2, 40.0, NAN, 3.0, 4.0, 5.0)]
    found = grid.densify_grid(spark, store(observations=(rows, OBSERVED))).orderBy("pos", "i").collect()
    assert [(r.pos, r.i, r.j, r.latitude, r.t2m, r.u10, r.v10, r.msl, r.is_filled) for r in found] == [
        (0, 0, 0, 40.25, 280.0, 1.0, 2.0, 9.0, False),
        (0, 1, 0, 40.0, 0.0, 0.0, 0.0, 0.0, True),
        (1, 0, 0, 40.25, 0.0, 0.0, 0.0, 0.0, True),
        (1, 1, 0, 40.0, 0.0, 3.0, 4.0, 5.0, True),
    ]


def test_cell_climatology_reads_training_times_only(spark, store):
    # Ten times leave six for training.
    measures = [(1.0, 5.0, None, NAN), (3.0, 5.0, None, 4.0), (None, None, NAN, 8.0)] + [(None,) * 4] * 3 + [(900.0,) * 4] * 4
    rows = [observed(n, 40.0, *own) for n, own in enumerate(measures)]
    found = quality.cell_climatology(spark, store(observations=(rows, OBSERVED))).collect()
    assert {r.variable: (r.mean, r.std) for r in found} == {"t2m": (2.0, 1.0), "u10": (5.0, 1.0), "v10": (0.0, 1.0), "msl": (6.0, 2.0)}


def test_forecasts_meet_the_greatest_repeated_observation(spark, store):
    rows = [observed(2, 40.0, 281.0, None, 2.0, 3.0), observed(2, 40.0, 280.0, 9.0, 9.0, 9.0), observed(2, 40.0, NAN, 8.0, 8.0, 8.0)]
    paired, alone = ("m", hour(0), 2, 40.001, -3.0, 1.0, 1.0, 1.0, 1.0), ("m", hour(0), 3, 40.0, -3.0, 1.0, 1.0, 1.0, 1.0)
    base = store(observations=(rows, OBSERVED), model_forecasts=([paired, paired, alone], FORECAST))
    found = external.align_model_forecasts(spark, base).collect()
    assert [(r.lead_hours, r.latitude, r.obs_t2m, r.obs_u10, r.obs_v10, r.obs_msl) for r in found] == [(2, 40.0, 281.0, None, 2.0, 3.0)] * 2


def test_calibration_learns_from_the_past_alone(spark, store):
    # The eighth of ten issues is the cutoff: seven pairs to learn from, three to test.
    truth = [observed(k + 1, 40.0, 280.0, 1.0 + 2 * k, 3.0 - k, 1000.0) for k in range(10)]
    issues = [("line", hour(k), 1, 40.0, -3.0, float(k), float(-k), 280.0, 1000.0) for k in range(10)]
    issues += [("flat", hour(k), 1, 40.0, -3.0, 5.0, 5.0, 280.0, 1000.0) for k in range(10)]
    found = {r.model: r for r in calibration.calibrate_forecasts(spark, store(observations=(truth, OBSERVED), model_forecasts=(issues, FORECAST))).collect()}
    line, flat = found["line"], found["flat"]
    assert (line.train_pairs, line.test_pairs) == (flat.train_pairs, flat.test_pairs) == (7, 3)
    assert (line.a_u10, line.b_u10, line.a_v10, line.b_v10) == pytest.approx((1, 2, 3, 1))
    assert line.rmse == pytest.approx(math.sqrt((64 + 81 + 100) / 3 + 9))
    assert line.corrected_rmse == pytest.approx(0, abs=1e-6) and line.gain == pytest.approx(100)
    assert (flat.a_u10, flat.b_u10, flat.a_v10, flat.b_v10, flat.gain) == (0, 1, 0, 1, 0) and flat.corrected_rmse == flat.rmse


def test_evaluation_history_follows_sets_in_time(spark, store):
    head = "batch_idx,step,rmse_finetuned,rmse_persistence,rmse_pretrained,mae_finetuned\n"
    files = [
        ("results/z.csv", hour(0), "batch_idx,step,rmse_finetuned,rmse_persistence,mae_finetuned\n0,1,2.0,4.0,1.0\n1,1,4.0,4.0,nan\n2,,9,9,9\n"),
        ("results/b/part-00000.csv", hour(1), head + "0,1,,4.0,2.0,1.5\n"),
        ("results/b/part-00001.csv", hour(2), "step,batch_idx,mae_finetuned\r\n1,1,2.5\r\n"),
        ("results/c.csv", hour(3), head + "0,1,3.5,0,5,1\n"),
        ("results/a.csv", hour(4), head + "0,1,2.5,5,5,1\n"),
        ("results/note.txt", hour(5), "no result"),
    ]
    base = store(result_files=(files, "path string, modification_time timestamp, content string"))
    found = results.evaluation_history(spark, base).orderBy("time").collect()
    assert [tuple(r)[0:1] + tuple(r)[2:] for r in found] == [
        ("results/z.csv", 1, 2, 3.0, 1.0, 25.0, None, None, True),
        ("results/b", 1, 2, None, 2.0, None, None, 3.0, False),
        ("results/c.csv", 1, 1, 3.5, 1.0, None, 30.0, 3.0, False),
        ("results/a.csv", 1, 1, 2.5, 1.0, 50.0, 50.0, 3.5, True),
    ]
