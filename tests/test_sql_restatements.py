"""Every job with a DuckDB restatement returns the same rows as it, on the
smallest scale factor and on the copy with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from conftest import table_dirs
from gridcast.plans import calibration, evaluation, external, grid, ingest, quality, repair, results, runs, streams
from helpers import check_against_sql

CASES = [
    (evaluation, "persistence_lead_time_summary", ["step"]),
    (evaluation, "persistence_forecast", ["sample_id", "step", "i", "j"]),
    (evaluation, "climatology_forecast", ["sample_id", "step", "i", "j"]),
    (evaluation, "composite_loss", ["batch_idx"]),
    (evaluation, "error_distribution", ["step"]),
    (evaluation, "wind_mape", ["step"]),
    (evaluation, "batch_metrics", ["model", "batch_idx", "step"]),
    (evaluation, "evaluate_forecast_models", ["model", "step"]),
    (evaluation, "published_metrics_table", ["step"]),
    (grid, "grid_axes", ["axis", "position"]),
    (grid, "crop_grid", None),
    (grid, "wrap_longitude", ["longitude"]),
    (grid, "select_times", None),
    (grid, "scan_since", None),
    (grid, "chronological_split", ["split"]),
    (grid, "densify_grid", ["pos", "i", "j"]),
    (grid, "sample_index", ["split", "sample_id"]),
    (grid, "static_grid", ["split", "i", "j"]),
    (grid, "comparison_field", ["i", "jw"]),
    (external, "align_model_forecasts", None),
    (external, "model_skill_by_lead", ["model", "lead_hours"]),
    (external, "forecast_error_map", ["model", "latitude", "longitude"]),
    (external, "forecast_issue_coverage", ["model", "init_time"]),
    (external, "strong_wind_verification", ["model", "lead_hours"]),
    (external, "forecast_bias_by_hour", ["model", "hour_utc"]),
    (quality, "cell_coverage", ["latitude", "longitude"]),
    (quality, "measure_null_report", ["variable"]),
    (quality, "conflicting_revisions", ["latitude", "longitude"]),
    (quality, "lagging_cells", ["latitude", "longitude"]),
    (quality, "cell_high_water", ["latitude", "longitude"]),
    (quality, "table_high_water", None),
    (quality, "normalization_stats", ["variable"]),
    (quality, "cell_climatology", ["latitude", "longitude", "variable"]),
    (quality, "elevation_map", ["latitude", "longitude"]),
    (quality, "enrich_static", None),
    (quality, "plan_backfill", ["latitude", "longitude", "block_start"]),
    (quality, "incomplete_blocks", ["latitude", "longitude", "block_start"]),
    (runs, "read_run_logs", ["phase", "lr", "epoch", "stage", "metric", "step"]),
    (runs, "select_best_checkpoint", ["folder"]),
    (runs, "learning_curves", ["phase", "lr", "epoch"]),
    (runs, "rank_training_runs", ["phase", "lr"]),
    (runs, "checkpoint_log_agreement", ["phase", "lr"]),
    (evaluation, "linear_rollout", ["sample_id", "step", "i", "j"]),
    (evaluation, "fit_forecaster", ["variable"]),
    (evaluation, "tuned_rollout_scores", ["step"]),
    (evaluation, "write_metric_sets", ["model", "batch_idx", "step"]),
    (results, "read_latest_results", None),
    (results, "evaluation_history", ["path", "step"]),
    (repair, "interpolate_missing_hours", ["valid_time", "latitude", "longitude", "variable"]),
    (calibration, "calibrate_forecasts", ["model", "lead_hours"]),
    (evaluation, "latest_evaluation", ["model", "step"]),
    (ingest, "append_observations", ["valid_time", "latitude", "longitude"]),
    (ingest, "build_features", None),
    (ingest, "flatten_static_fields", ["path", "latitude", "longitude"]),
    (ingest, "load_static_dimension", ["latitude", "longitude"]),
    (streams, "stream_cell_high_water", ["latitude", "longitude"]),
    (streams, "stream_forecast_verification", ["model", "lead_hours"]),
]


@pytest.mark.parametrize("base", table_dirs(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("module,name,keys", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, base, module, name, keys):
    df = getattr(module, name)(spark, base)
    check_against_sql(df, getattr(module, name.upper() + "_SQL"), base, keys)
