"""Inputs that are damaged, oddly encoded or empty. All contents are made up for the tests."""

from __future__ import annotations

import io
import json
import os
import time
import zipfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridcast.functions.columns import STORED_COLUMNS, instant
from gridcast.operators.backfill import incomplete_blocks
from gridcast.sources import archives, stations, terrain
from gridcast.sources.features import FeatureTable
from gridcast.sources.results import read_metric_set, write_metric_sets
from gridcast.sources.store import ObservationStore

HEADER = "valid_time,latitude,longitude,u10,v10,t2m,d2m,msl,sp"
ROW = "2024-03-01 00:00:00,40,-3.5,1,2,280,270,101000,95000"


def zipped(text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("cell.csv", text.encode("latin-1"))
    return out.getvalue()


def test_odd_archives_lose_no_good_rows(spark):
    good = zipped(f"{HEADER}\n{ROW}\n" * 20)
    damaged = bytearray(good)
    start = damaged.index(b"cell.csv") + len("cell.csv")
    damaged[start : start + 20] = bytes(20)
    locked = bytearray(good)
    for mark, at in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        locked[locked.index(mark) + at] |= 1
    rows = [
        ("damaged", damaged), ("locked", locked),
        ("comment", bytearray(zipped(f"# note \x85 more\n{HEADER}\n{ROW}\n"))),
        ("repeated", bytearray(zipped(f"{HEADER},,\n{ROW},,\n"))),
    ]
    df = spark.createDataFrame(rows, "path string, content binary")
    found = {r["path"]: r for r in archives.read_zipped_csv(df).collect()}
    assert set(found) == {"comment", "repeated"}
    assert found["comment"]["sp"] == found["repeated"]["sp"] == 95000.0
    audit = {r["path"]: r["readable"] for r in archives.archive_time_audit(df).collect()}
    assert audit == {"damaged": False, "locked": False, "comment": True, "repeated": True}


def test_station_bodies_decode_by_declared_charset(spark):
    body = json.dumps([{"station": "A1", "name": "Peñíscola €", "time": "2024-03-01T00:00:00", "temp": "7,5"}], ensure_ascii=False)
    rows = [
        ("newline", "text/plain; charset=utf-8", bytearray(b"\n" + body.encode())),
        ("windows", "text/plain; charset=windows-1252", bytearray(body.encode("cp1252"))),
        ("wide", "application/json; charset=UTF-16", bytearray(body.encode("utf-16"))),
        ("default", "text/plain", bytearray(body.encode("iso-8859-15"))),
        ("tail", "text/plain", bytearray(b'[{"station":"A"}] oops')),
        ("quotes", "text/plain", bytearray(b"[{'station':'A'}]")),
        ("unknown", "text/plain; charset=nonesuch", bytearray(body.encode())),
        ("invalid", "text/plain; charset=utf-8", bytearray(b'[{"station":"\xff"}]')),
    ]
    df = spark.createDataFrame(rows, "path string, content_type string, content binary")
    found = {r["path"]: (r["name"], r["temp"]) for r in stations.station_rows(df).collect()}
    assert found == dict.fromkeys(("newline", "windows", "wide", "default"), ("Peñíscola €", 7.5))
    assert {r["path"] for r in stations.empty_payloads(df).collect()} == {"tail", "quotes", "unknown", "invalid"}


def test_every_rejected_delivery_is_listed(spark):
    schema = "path string, latitude array<double>, longitude array<double>, z array<array<double>>, lsm array<array<double>>"
    df = spark.createDataFrame([(f"bad-{i}", [40.0], [1.0, 2.0], [[1.0]], [[1.0, 1.0]]) for i in range(12)], schema)
    with pytest.raises(terrain.DeliveryError, match="bad-") as error:
        terrain.check_deliveries(df)
    listed = spark.read.parquet(str(error.value).rpartition(" ")[2])
    assert listed.count() == 12


def observed(spark, rows):
    filled = [(t, *cell, *([1.0] * 8)) for t, *cell in rows]
    return spark.createDataFrame(filled, "t long, " + ", ".join(f"{c} double" for c in STORED_COLUMNS[1:])).select(
        F.timestamp_micros("t").alias("valid_time"), *STORED_COLUMNS[1:]
    )


def micros(*parts: int) -> int:
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp()) * 1_000_000


def test_append_without_news_and_with_null_coordinates(spark, scratch):
    batch = observed(spark, [(micros(2024, 3, 1, 5), 40.0, None), (micros(2024, 3, 1, 6), 40.0, 1.0)])
    batch.write.parquet(f"{scratch}/base")
    store = ObservationStore(spark, f"{scratch}/new", bases=[f"{scratch}/base"])
    assert store.append_new(batch).count() == 0
    fresh = ObservationStore(spark, f"{scratch}/fresh")
    assert fresh.append_new(batch).count() == 2
    assert fresh.append_new(batch).count() == 0


def test_gap_in_the_last_block_shows_despite_later_hours(spark):
    start, end = date(2024, 1, 1), date(2024, 1, 3)
    hours = [h for h in range(24 * 6) if not 10 <= h < 15]
    obs = observed(spark, [(micros(2024, 1, 1) + h * 3_600_000_000, 40.0, 1.0) for h in hours])
    cells = spark.createDataFrame([(40.0, 1.0)], "latitude double, longitude double")
    found = incomplete_blocks(obs, cells, start, end).collect()
    assert [(r["expected"], r["present"]) for r in found] == [(72, 67)]


def test_empty_metric_sets_keep_their_columns(spark, scratch):
    empty = spark.createDataFrame([], "model string, batch_idx long, rmse double")
    write_metric_sets(empty, f"{scratch}/sets", ["model"])
    back = read_metric_set(spark, f"{scratch}/sets", "batch_idx long, rmse double", ["model"])
    assert back.columns == ["model", "batch_idx", "rmse"] and back.count() == 0


@pytest.fixture
def madrid():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Europe/Madrid"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_repeated_autumn_hour_stays_two_hours(spark, scratch, madrid):
    first, second = micros(2024, 10, 27, 0), micros(2024, 10, 27, 1)
    for t in (first, second):
        collected = spark.range(1).select(F.timestamp_micros(F.lit(t)).alias("t")).first()["t"]
        assert spark.range(1).select(F.unix_micros(instant(collected)).alias("t")).first()["t"] == t
    hour = timedelta(hours=1) // timedelta(microseconds=1)
    features = FeatureTable(spark, f"{scratch}/features")
    store = ObservationStore(spark, f"{scratch}/store")
    for last in range(4):
        rows = observed(spark, [(first + h * hour, 40.0, 1.0) for h in range(last + 1)])
        features.append_from(rows)
        store.append_new(rows)
    assert sorted(r["time_idx"] for r in features.read().collect()) == [0, 1, 2, 3]
    assert store.read().count() == 4
