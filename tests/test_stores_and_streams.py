"""Keyed appends, incremental features and streaming jobs: reruns add
nothing, restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridcast.functions.columns import STORED_COLUMNS
from gridcast.operators import external as ex
from gridcast.plans import external, ingest
from gridcast.plans import streams
from gridcast.plans.streams import table_stream
from gridcast.sources.features import FeatureTable
from gridcast.sources.store import ObservationStore, one_per_key
from gridcast.sources.tables import read_table, static_fields, table_path
from gridcast.streaming import ingest as si
from gridcast.streaming import monitor as mo
from gridcast.streaming.common import run_available, stream_source_path
from helpers import frames_equal


def test_keyed_append_twice_equals_once(spark, sf001, scratch):
    obs = read_table(spark, sf001, "observations")
    store = ObservationStore(spark, f"{scratch}/store")
    batch = one_per_key(obs)
    first = store.append_new(batch).count()
    second = store.append_new(batch).count()
    keys = obs.select("valid_time", F.bround("latitude", 2), F.bround("longitude", 2)).distinct().count()
    assert first == keys and second == 0 and store.read().count() == keys


def test_ingest_rerun_appends_nothing(spark, sf001, scratch):
    store = ObservationStore(spark, f"{scratch}/obs", bases=[table_path(sf001, "observations")])
    archives, static = read_table(spark, sf001, "archives"), static_fields(spark, sf001)
    added = ingest.ingest_archives_into(store, archives, static).count()
    assert added > 0
    assert ingest.ingest_archives_into(store, archives, static).count() == 0


def test_features_two_runs_equal_one(spark, sf001, scratch):
    obs = read_table(spark, sf001, "observations")
    one = FeatureTable(spark, f"{scratch}/one").append_from(obs).toPandas()
    table = FeatureTable(spark, f"{scratch}/two")
    mark = datetime(2024, 2, 1, tzinfo=timezone.utc)
    table.append_from(obs.where(F.col("valid_time") <= mark))
    table.append_from(obs)
    assert table.append_from(obs).count() == 0
    two = table.read().toPandas()
    frames_equal(two, one)
    assert one["time_idx"].min() == 0 and sorted(one["location_id"].unique()) == list(range(one["location_id"].nunique()))


def _split_files(spark, src: str, dest: str, parts: int) -> None:
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), f"{dest}/part-{k:03d}.parquet")


def test_stream_ingest_restart_matches_single_run(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    _split_files(spark, table_path(sf001, "archives"), landing, 3)
    schema = read_table(spark, sf001, "archives").schema
    static = static_fields(spark, sf001)

    def stream(limit):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", limit).parquet(landing)

    once = si.stream_ingest_archives(stream(10), static, si.ArchiveTarget(spark, f"{scratch}/t1"), f"{scratch}/c1")
    target = si.ArchiveTarget(spark, f"{scratch}/t2")
    os.makedirs(f"{scratch}/late", exist_ok=True)
    first_two = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    si.stream_ingest_archives(first_two, static, target, f"{scratch}/c2")
    restarted = si.stream_ingest_archives(stream(1), static, target, f"{scratch}/c2")
    frames_equal(restarted.toPandas(), once.toPandas(), ["valid_time", "latitude", "longitude"])
    batch = ingest.landed_rows(read_table(spark, sf001, "archives"), static).toPandas()
    frames_equal(once.toPandas(), batch[STORED_COLUMNS], ["valid_time", "latitude", "longitude"])


def test_stream_verification_equals_batch(spark, sf001, scratch):
    landing = f"{scratch}/forecasts"
    _split_files(spark, table_path(sf001, "model_forecasts"), landing, 4)
    schema = read_table(spark, sf001, "model_forecasts").schema
    observed = ex.observed_cell_hours(read_table(spark, sf001, "observations"))
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    got = mo.stream_forecast_verification(s, observed, f"{scratch}/log", f"{scratch}/ck")
    again = mo.stream_forecast_verification(s, observed, f"{scratch}/log", f"{scratch}/ck")
    want = external.model_skill_by_lead(spark, sf001).toPandas()
    frames_equal(got.toPandas(), want, ["model", "lead_hours"], 1e-9)
    frames_equal(again.toPandas(), want, ["model", "lead_hours"], 1e-9)


def test_stream_cell_high_water(spark, sf001, scratch):
    path = table_path(sf001, "observations")
    schema = spark.read.parquet(path).schema
    s = spark.readStream.schema(schema).parquet(stream_source_path(path))
    got = mo.stream_cell_high_water(s, f"{scratch}/log", f"{scratch}/ck").toPandas()
    obs = spark.read.parquet(path)
    want = obs.groupBy(F.bround("latitude", 2).alias("latitude"), F.bround("longitude", 2).alias("longitude")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("valid_time").alias("last_time")
    ).toPandas()
    frames_equal(got, want, ["latitude", "longitude"])


def test_many_small_files_share_a_micro_batch(spark, sf001, scratch):
    read_table(spark, sf001, "observations").repartition(6).write.parquet(f"{scratch}/observations.parquet")
    batches = []
    stream = table_stream(spark, scratch, "observations").writeStream.foreachBatch(lambda rows, _: batches.append(rows.count()))
    run_available(stream, f"{scratch}/checkpoint")
    assert batches == [read_table(spark, sf001, "observations").count()]


def test_verification_reduces_only_hours_that_forecasts_meet(spark, scratch, monkeypatch):
    hours = [datetime(2024, 2, day, 6, tzinfo=timezone.utc) for day in (1, 20, 28)]
    obs = [(t, 40.0, -3.5, 1.0, 2.0, 280.0, 1e5) for t in hours]
    spark.createDataFrame(obs, "valid_time timestamp, latitude double, longitude double, u10 double, v10 double, t2m double, msl double").write.parquet(f"{scratch}/observations.parquet")
    forecast = [("m", datetime(2024, 2, 20, tzinfo=timezone.utc), 6, 40.0, -3.5, 2.0, 2.0, 280.0, 1e5)]
    layout = "model string, init_time timestamp, lead_hours int, latitude double, longitude double, u10 double, v10 double, t2m double, msl double"
    spark.createDataFrame(forecast, layout).write.parquet(f"{scratch}/model_forecasts.parquet")
    reduced, verify = [], mo.stream_forecast_verification
    monkeypatch.setattr(mo, "stream_forecast_verification", lambda stream, observed, *where: reduced.append(observed.count()) or verify(stream, observed, *where))
    found = streams.stream_forecast_verification(spark, scratch).collect()
    assert [tuple(r) for r in found] == [("m", 6, 1, 1.0, 1.0, 1.0, 0.0)] and reduced == [1]
