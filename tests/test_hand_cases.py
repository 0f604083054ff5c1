"""Hand-computed cases for the operators' rules."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridcast.functions.columns import elevation_m
from gridcast.operators import forecast as fc
from gridcast.operators import runs as rn
from gridcast.operators import verify as vf
from gridcast.operators.backfill import date_blocks
from gridcast.operators.grid import split_sizes, wrap_longitude
from gridcast.operators.samples import samples_per_split
from gridcast.operators.stats import configured_grid, normalization_stats

UTC = timezone.utc
STATE = "struct<t2m:double,u10:double,v10:double,msl:double>"


def test_split_sizes_use_binary_floating_point():
    assert split_sizes(105) == (62, 28, 15)
    assert split_sizes(17544) == (10439, 4474, 2631)
    assert split_sizes(0) == (0, 0, 0)


def test_sample_counts():
    assert samples_per_split(40) == 4
    assert samples_per_split(36) == 0
    assert samples_per_split(30) == 0


def test_elevation_in_single_precision(spark):
    df = spark.createDataFrame([(5000.5,), (None,), (float("nan"),)], "z double")
    got = [r[0] for r in df.select(elevation_m("z")).collect()]
    assert got[0] == pytest.approx(509.9090881347656, abs=0)
    assert got[1] is None and got[2] is None


def test_wrap_longitude_order(spark):
    obs = spark.createDataFrame([(-0.25,), (0.0,), (0.25,), (0.25,)], "longitude double")
    rows = sorted(wrap_longitude(obs).collect(), key=lambda r: r["position"])
    assert [(r["longitude"], r["lon360"]) for r in rows] == [(0.0, 0.0), (0.25, 0.25), (-0.25, 359.75)]


def test_configured_grid_and_blocks(spark):
    g = configured_grid(spark, 36.0, 44.0, -10.0, 4.0, 0.25)
    assert g.count() == 1881
    assert g.agg(F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")).first() == (36.0, 44.0, -10.0, 4.0)
    blocks = date_blocks(date(2024, 1, 1), date(2025, 12, 31))
    assert len(blocks) == 23
    assert blocks[0] == (date(2024, 1, 1), date(2024, 2, 1))
    assert blocks[-1][0] == date(2025, 12, 5) and blocks[-1][1] == date(2025, 12, 31)


def _states(spark, prev, now, targets):
    row = (
        "test", 0, 0, 0, 0.0, 0.0, datetime(2024, 1, 2, tzinfo=UTC),
        (prev, prev, prev, prev), (now, now, now, now),
        [(datetime(2024, 1, 2, s, tzinfo=UTC), t, t, t, t) for s, t in enumerate(targets, 1)],
    )
    schema = (
        f"split string, sample_id bigint, i int, j int, latitude double, longitude double, init_time timestamp, "
        f"prev {STATE}, now {STATE}, targets array<struct<target_time:timestamp,t2m:double,u10:double,v10:double,msl:double>>"
    )
    return spark.createDataFrame([row], schema)


def test_rollout_feeds_predictions_back(spark):
    st = _states(spark, 1.0, 2.0, [0.0, 0.0, 0.0])
    got = fc.rollout(st, fc.linear_trend).orderBy("step").select("forecast.u10").collect()
    assert [r[0] for r in got] == [3.0, 4.0, 5.0]


def test_rollout_with_persistence_equals_persistence_forecast(spark):
    st = _states(spark, 1.5, 2.5, [1.0, 2.0, 3.0, 4.0])
    a = fc.rollout(st, fc.persistence).orderBy("step").select("step", "forecast", "target").collect()
    b = fc.persistence_forecast(st).orderBy("step").select("step", "forecast", "target").collect()
    assert a == b


def test_wind_scores_sum_components(spark):
    rows = spark.createDataFrame(
        [(0, 1, (0.0, 3.0, 4.0, 0.0), (0.0, 0.0, 0.0, 0.0))] * 3,
        f"sample_id bigint, step int, forecast {STATE}, target {STATE}",
    )
    out = vf.batch_metrics(vf.wind_errors(vf.with_batch(rows))).first()
    assert out["rmse"] == pytest.approx(5.0) and out["mae"] == pytest.approx(7.0)


def test_composite_loss_sums_steps(spark):
    rows = spark.createDataFrame(
        [(0, s, (3.0, 1.0, 2.0, 500.0), (0.0, 0.0, 0.0, 0.0)) for s in (1, 2)],
        f"batch_idx bigint, step int, forecast {STATE}, target {STATE}",
    )
    assert vf.composite_loss(rows).first()["loss"] == pytest.approx(12.0)


def test_lead_time_summary_is_mean_of_batches(spark):
    b = spark.createDataFrame([(0, 1, 1.0, 1.0), (1, 1, 3.0, 3.0)], "batch_idx bigint, step int, rmse double, mae double")
    assert vf.lead_time_summary(b).first()["rmse"] == pytest.approx(2.0)


def test_error_distribution_whiskers(spark):
    b = spark.createDataFrame([(k, 1, float(v)) for k, v in enumerate([1, 2, 3, 4, 5, 100])], "batch_idx bigint, step int, mae double")
    r = vf.error_distribution(b).first()
    assert (r["q1"], r["median"], r["q3"], r["low"], r["high"]) == pytest.approx((2.25, 3.5, 4.75, 1.0, 5.0))


def test_skill_score(spark):
    df = spark.createDataFrame([(0.703461, 0.767749), (1.0, 0.0)], "m double, b double")
    got = [r[0] for r in df.select(vf.skill(F.col("m"), F.col("b"))).collect()]
    assert got[0] == pytest.approx(8.3736, abs=1e-3) and got[1] is None


def test_wind_mape_skips_zero_targets(spark):
    rows = spark.createDataFrame(
        [(1, (0.0, 2.0, 1.0, 0.0), (0.0, 1.0, 0.0, 0.0))], f"step int, forecast {STATE}, target {STATE}"
    )
    r = vf.wind_mape(rows).first()
    assert r["mape"] == pytest.approx(100.0) and r["zero_targets"] == 1


def test_normalization_stats_rules(spark):
    obs = spark.createDataFrame(
        [(1.0, 5.0, None, 0.0), (3.0, 5.0, None, 0.0), (None, 5.0, None, 0.0)],
        "t2m double, u10 double, v10 double, msl double",
    )
    got = {r["variable"]: (r["mean"], r["std"]) for r in normalization_stats(obs).collect()}
    assert got["t2m"] == pytest.approx((2.0, 1.0))
    assert got["u10"] == pytest.approx((5.0, 1.0))
    assert got["v10"] == (None, None)
    empty = spark.createDataFrame([], "t2m double, u10 double, v10 double, msl double")
    assert normalization_stats(empty).count() == 0


def test_fit_linear_recovers_exact_coefficients(spark):
    # Made-up states following next = 1 + 0.5*now + 0.25*prev exactly.
    rows = []
    for k, (p, n) in enumerate([(1.0, 2.0), (2.0, 5.0), (3.0, 1.0), (0.5, 4.0), (7.0, 3.0)]):
        y = 1 + 0.5 * n + 0.25 * p
        rows.append(("train", k, 0, 0, 0.0, 0.0, datetime(2024, 1, 1, tzinfo=UTC), (p, p, p, p), (n, n, n, n),
                     [(datetime(2024, 1, 1, tzinfo=UTC), y, y, y, y)]))
    schema = (
        f"split string, sample_id bigint, i int, j int, latitude double, longitude double, init_time timestamp, "
        f"prev {STATE}, now {STATE}, targets array<struct<target_time:timestamp,t2m:double,u10:double,v10:double,msl:double>>"
    )
    fit = {r["variable"]: r for r in fc.fit_linear(spark.createDataFrame(rows, schema)).collect()}
    assert (fit["u10"]["a"], fit["u10"]["b"], fit["u10"]["c"]) == pytest.approx((1.0, 0.5, 0.25))
    assert fit["u10"]["n"] == 5


def test_fit_linear_singular_falls_back_to_persistence(spark):
    rows = [("train", k, 0, 0, 0.0, 0.0, datetime(2024, 1, 1, tzinfo=UTC), (1.0,) * 4, (2.0,) * 4,
             [(datetime(2024, 1, 1, tzinfo=UTC), 3.0, 3.0, 3.0, 3.0)]) for k in range(3)]
    schema = (
        f"split string, sample_id bigint, i int, j int, latitude double, longitude double, init_time timestamp, "
        f"prev {STATE}, now {STATE}, targets array<struct<target_time:timestamp,t2m:double,u10:double,v10:double,msl:double>>"
    )
    r = {x["variable"]: x for x in fc.fit_linear(spark.createDataFrame(rows, schema)).collect()}["t2m"]
    assert (r["a"], r["b"], r["c"]) == (0.0, 1.0, 0.0)


def test_best_checkpoint_rules(spark):
    # Made-up checkpoint names.
    listing = spark.createDataFrame(
        [("r/m-50-30.0462.ckpt",), ("r/m-03-loss=29.5.ckpt",), ("r/m-bad.ckpt",), ("r/last.ckpt",)], "path string"
    ).withColumn("modification_time", F.current_timestamp())
    got = {r["folder"]: (r["path"], r["loss"]) for r in rn.select_best_checkpoint(listing).collect()}
    assert got["r"] == ("r/m-03-loss=29.5.ckpt", 29.5)
    assert got["*"] == ("r/m-03-loss=29.5.ckpt", 29.5)


def test_best_epoch_and_early_stop(spark):
    rows = [("val", "loss", None, v) for v in (10.0, 9.95, 9.92, 9.91)]
    long_rows = spark.createDataFrame(
        [(3, "1e-3", e, s, m, st, v) for e, (s, m, st, v) in enumerate(rows)],
        "phase int, lr string, epoch int, stage string, metric string, step int, value double",
    )
    r = rn.rank_training_runs(long_rows, patience=3).first()
    assert r["best_epoch"] == 3 and r["stop_epoch"] == 3 and r["epochs"] == 4


def test_run_log_parsing(spark):
    # Made-up metric files and a note, in the training log layout.
    logs = spark.createDataFrame(
        [
            ("runs/phase2/lr_5e-5/epoch_07/metrics.csv", "train/rmse_step_3,val/loss,val/mape_step_1\n1.5,inf,\n"),
            ("runs/phase2/lr_5e-5/epoch=8/metrics.csv", "val/loss\n"),
            ("runs/phase2/lr_5e-5/notes.txt", "a note\n1\n"),
        ],
        "path string, content string",
    )
    rows = {(r["stage"], r["metric"], r["step"]): r for r in rn.read_run_logs(logs).collect()}
    assert set(rows) == {("train", "rmse", 3), ("val", "loss", None), ("val", "mape", 1)}
    r = rows[("train", "rmse", 3)]
    assert (r["phase"], r["lr"], r["epoch"], r["value"]) == (2, "5e-5", 7, 1.5)
    assert math.isinf(rows[("val", "loss", None)]["value"]) and rows[("val", "mape", 1)]["value"] is None


def test_time_index_and_location_ids(spark):
    from gridcast.operators.features import add_location_id, add_time_index, parse_valid_time

    rows = spark.createDataFrame(
        [("2024-01-01 00:00:00", 40.0, -3.5), ("2024-01-01 01:59:00", 39.5, -4.0),
         ("2024-01-01 05:00:00", 40.0, -3.5), ("2024-01-01 00:00:00", 39.5, -3.5),
         ("2024-01-01 24:00:00", 39.0, -3.0), ("2024-02-30 00:00:00", 39.0, -3.0)],
        "valid_time string, latitude double, longitude double",
    )
    parsed = parse_valid_time(rows)
    assert parsed.count() == 4
    with pytest.raises(ValueError):
        parse_valid_time(rows, strict=True)
    out = add_location_id(add_time_index(parsed)).orderBy("valid_time", "latitude").collect()
    assert [r["time_idx"] for r in out] == [0, 0, 1, 5]
    ids = {(r["latitude"], r["longitude"]): r["location_id"] for r in out}
    assert ids == {(39.5, -3.5): 0, (40.0, -3.5): 1, (39.5, -4.0): 2}


def test_short_splits_give_no_samples(spark, scratch):
    from datetime import timedelta

    from gridcast.plans import evaluation, grid as grid_jobs

    # Made-up observations: 100 hours for two cells, so the test split holds
    # 15 times, too few for a sample (24 + 12 positions are needed).
    t0 = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(t0 + timedelta(hours=h), 40.0, lon, 1.0, 2.0, 280.0, 270.0, 101000.0, 95000.0, 100.0, 1.0)
            for h in range(100) for lon in (-4.0, -3.75)]
    schema = ("valid_time timestamp, latitude double, longitude double, u10 double, v10 double, t2m double, "
              "d2m double, msl double, sp double, z double, lsm double")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/observations.parquet")
    assert evaluation.persistence_lead_time_summary(spark, scratch).count() == 0
    assert evaluation.composite_loss(spark, scratch).count() == 0
    split = {r["split"]: r["times"] for r in grid_jobs.chronological_split(spark, scratch).collect()}
    assert split == {"train": 59, "val": 26, "test": 15}
    samples = grid_jobs.sample_index(spark, scratch).toPandas()
    assert set(samples["split"]) == {"train"} and len(samples) == 59 - 36


def test_conflicting_revisions_treat_null_and_nan_as_equal(spark):
    from gridcast.operators.stats import conflicting_revisions

    nan = float("nan")
    t = datetime(2024, 1, 1, tzinfo=UTC)
    t2 = datetime(2024, 1, 1, 1, tzinfo=UTC)
    # Made-up deliveries: one key repeated with identical values (null and
    # NaN included), one key revised (u10 differs), one key delivered once.
    rows = [
        (t, 40.0, -4.0, 1.0, None, 280.0, 270.0, nan, 9e4),
        (t, 40.0, -4.0, 1.0, None, 280.0, 270.0, nan, 9e4),
        (t2, 40.0, -4.0, 1.0, 2.0, 280.0, 270.0, 1e5, 9e4),
        (t2, 40.0, -4.0, 1.5, 2.0, 280.0, 270.0, 1e5, 9e4),
        (t2, 40.0, -4.0, None, 2.0, 280.0, 270.0, 1e5, 9e4),
        (t, 40.0, -3.75, 1.0, 2.0, 280.0, 270.0, 1e5, 9e4),
    ]
    obs = spark.createDataFrame(
        rows, "valid_time timestamp, latitude double, longitude double, u10 double, v10 double, t2m double, "
              "d2m double, msl double, sp double"
    )
    got = conflicting_revisions(obs).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["latitude"], r["longitude"], r["repeated_keys"], r["conflicting_keys"]) == (40.0, -4.0, 2, 1)
    assert r["max_u10_spread"] == pytest.approx(0.5)
