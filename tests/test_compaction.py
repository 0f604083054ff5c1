"""Merging a store's files changes nothing that its readers or later appends see."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.session import work_dir
from gridcast.sources import store as stores
from gridcast.sources.store import ObservationStore, one_per_key
from gridcast.sources.tables import observations


def test_compacted_store_keeps_rows_and_keys(spark, sf001):
    rows = one_per_key(observations(spark, sf001))
    store = ObservationStore(spark, work_dir(spark, "store"))
    south = F.col("latitude") < 39.75
    store.append_new(rows.where(south))
    store.append_new(rows.where(~south))
    merged = store.compacted_to(work_dir(spark, "merged"))

    assert merged.read().exceptAll(store.read()).count() == 0 and store.read().exceptAll(merged.read()).count() == 0
    before = {r["month"]: r["files"] for r in store.months().collect()}
    after = {r["month"]: r["files"] for r in merged.months().collect()}
    assert before.keys() == after.keys() and all(after[m] < n or n == 1 for m, n in before.items())
    assert merged.append_new(rows).count() == 0
    again = merged.compacted_to(work_dir(spark, "merged-again"))
    assert again.read().exceptAll(merged.read()).count() == 0 and again.read().count() == merged.read().count()


def test_large_months_are_spread_over_files(spark, monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_FILE", 100)
    hours = spark.range(6000).select(
        F.timestamp_seconds(F.lit(1704067200) + F.col("id") % 40 * 3600).alias("valid_time"), (F.col("id") / 100).alias("latitude"), F.lit(1.0).alias("longitude"),
        *[F.lit(1.0).alias(c) for c in stores.STORED_COLUMNS[3:]],
    )
    store = ObservationStore(spark, work_dir(spark, "store"))
    store.append_new(hours)
    merged = store.compacted_to(work_dir(spark, "merged"))
    for held in (store, merged):
        sizes = [r["count"] for r in spark.read.parquet(held.path).groupBy("_metadata.file_path").count().collect()]
        assert sum(sizes) == 6000 and max(sizes) <= 800
