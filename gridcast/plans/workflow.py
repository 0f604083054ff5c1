"""From raw deliveries to a scored forecaster, over stores that later runs keep filling."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import verify as vf
from gridcast.plans.evaluation import BATCH_METRICS_SCHEMA, tuned_errors
from gridcast.plans.ingest import ingest_archives_into
from gridcast.session import work_dir
from gridcast.sources.features import FeatureTable
from gridcast.sources.results import read_metric_set, write_metric_sets
from gridcast.sources.store import ObservationStore, one_per_key
from gridcast.sources.tables import observations, read_table
from gridcast.sources.terrain import load_static_dimension


def forecast_workflow(obs: DataFrame, archives: DataFrame, static_arrays: DataFrame, path: str) -> DataFrame:
    """Bring the stores under ``path`` up to date, then fit and score the forecaster on them.

    The terrain dimension (``terrain``), the observation store
    (``observations``) and the features table (``features``) take what they
    lack, so a run stopped midway can be started again and a repeated run adds
    no row. Every run writes its scores per batch as a headered CSV set of its
    own below ``metrics``; returned are the scores by lead step next to
    persistence.
    """
    spark, path = obs.sparkSession, path.rstrip("/")
    terrain = load_static_dimension(static_arrays, f"{path}/terrain")
    store = ObservationStore(spark, f"{path}/observations")
    span = obs.agg(F.min("valid_time"), F.max("valid_time")).first()
    store.append_new(one_per_key(obs), tuple(span))
    ingest_archives_into(store, archives, terrain)
    features = FeatureTable(spark, f"{path}/features")
    # Archives may hold hours behind the table's mark.
    features.append_from(store.read(), late_rows=True)
    metrics = f"{path}/metrics/{uuid.uuid4().hex}"
    write_metric_sets(vf.batch_metrics(tuned_errors(features.read())), metrics, ["model"])
    return vf.batches_against_persistence(read_metric_set(spark, metrics, BATCH_METRICS_SCHEMA, ["model"]), "tuned")


def run_forecast_workflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole workflow on fresh stores: terrain, observations, archives, features, forecaster and its scores."""
    archives, arrays = (read_table(spark, base_dir, name) for name in ("archives", "static_arrays"))
    return forecast_workflow(observations(spark, base_dir), archives, arrays, work_dir(spark, "workflow"))
