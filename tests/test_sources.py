"""Readers built from rows the tests make: archives, payloads, terrain."""

from __future__ import annotations

import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from gridcast.sources import archives as ar
from gridcast.sources import stations as stn
from gridcast.sources import terrain as tr


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


HEADER = "valid_time,latitude,longitude,u10,v10,t2m,d2m,msl,sp"


def _archives(spark):
    # Made-up landed archives covering each malformed case.
    good = (
        "# comment line with °\n" + HEADER + "\n"
        "2024-03-01 00:00:00,40,-3.5,1,2,3,4,5,6\n"
        "2024-03-01 01:00:00,40,-3.5,1,2\n"
        "2024-03-01 02:00:00,40,-3.5,1,2,3,4,5,6,7\n"
        "\n"
        "2024-03-01 03:00:00,40,-3.5,1,2,3,4,5,6 # revised\n"
        "2024-03-01 24:00:00,40,-3.5, ,nan,3,4,5,6\n"
        ",40,-3.5,1,2,3,4,5,6\n"
    ).encode("latin-1")
    return spark.createDataFrame(
        [
            ("a.zip", _zip({"data.csv": good, "zz_second.csv": (HEADER + "\n2024-03-01 05:00:00,0,0,9,9,9,9,9,9\n").encode()})),
            ("b.zip", b"PK\x03\x04 truncated"),
            ("c.zip", _zip({"README.txt": b"no data"})),
            ("d.zip", _zip({"extract/DATA.CSV": (HEADER + "\n2024-03-02 00:00:00,39.5,-4,1,1,1,1,1,1\n").encode()})),
        ],
        "path string, content binary",
    )


def test_read_zipped_csv_rules(spark):
    rows = ar.read_zipped_csv(_archives(spark)).collect()
    a = sorted([r for r in rows if r["path"] == "a.zip"], key=lambda r: r["valid_time"] or "")
    assert [r["valid_time"] for r in a] == [
        None, "2024-03-01 00:00:00", "2024-03-01 01:00:00", "2024-03-01 03:00:00", "2024-03-01 24:00:00"
    ]
    short = [r for r in a if r["valid_time"] == "2024-03-01 01:00:00"][0]
    assert (short["u10"], short["v10"], short["t2m"], short["sp"]) == (1.0, 2.0, None, None)
    blank = [r for r in a if r["valid_time"] == "2024-03-01 24:00:00"][0]
    assert blank["u10"] is None and blank["v10"] is None and blank["t2m"] == 3.0
    commented = [r for r in a if r["valid_time"] == "2024-03-01 03:00:00"][0]
    assert commented["sp"] == 6.0
    assert {r["path"] for r in rows} == {"a.zip", "d.zip"}


def test_archive_time_audit(spark):
    got = {r["path"]: r for r in ar.archive_time_audit(_archives(spark)).collect()}
    assert not got["b.zip"]["readable"] and got["b.zip"]["rows"] == 0
    assert not got["c.zip"]["readable"]
    a = got["a.zip"]
    assert a["readable"] and a["rows"] == 5 and a["bad_time"] == 2
    assert a["last_time"].hour == 3


def test_station_payload_decoding(spark):
    # Made-up station responses in several charsets and shapes.
    latin9 = '[{"station": "S1", "name": "Caf\xa4", "time": "2024-01-01T05:00:00", "temp": "16,5", "lat": 40.1}]'.encode("latin-1")
    utf8 = '[{"station": "S2", "name": "Ñ€", "time": "bad", "temp": 3}]'.encode("utf-8")
    bad_utf8 = b'[{"station": "S3", "name": "\xff\xfe"}]'
    payloads = spark.createDataFrame(
        [
            ("p1", "text/plain", latin9),
            ("p2", "Application/JSON; Charset=UTF-8", utf8),
            ("p3", "application/json; charset=utf-8", bad_utf8),
            ("p4", "text/html", b"<html></html>"),
            ("p5", "text/plain", b"[]"),
            ("p6", "text/plain", b'[{"station": "S6"'),
        ],
        "path string, content_type string, content binary",
    )
    rows = {r["path"]: r for r in stn.station_rows(payloads).collect()}
    assert set(rows) == {"p1", "p2"}
    assert rows["p1"]["name"] == "Caf€" and rows["p1"]["temp"] == 16.5 and rows["p1"]["obs_time"].hour == 5
    assert rows["p2"]["obs_time"] is None and rows["p2"]["temp"] == 3.0 and rows["p2"]["hum"] is None
    empty = {r["path"] for r in stn.empty_payloads(payloads).collect()}
    assert empty == {"p3", "p4", "p5", "p6"}


def test_flatten_and_dimension(spark, scratch):
    # Made-up terrain deliveries overlapping on one cell.
    arrays = spark.createDataFrame(
        [
            ("b.grib", [40.0, 39.75], [-4.0, -3.75], [[1.0, 2.0], [3.0, 4.0]], [[0.1, 0.2], [0.3, float("nan")]]),
            ("a.grib", [40.0], [-4.0], [[9.0]], [[0.9]]),
        ],
        "path string, latitude array<double>, longitude array<double>, z array<array<double>>, lsm array<array<double>>",
    )
    flat = tr.flatten_static_fields(arrays).collect()
    assert len(flat) == 5
    dim = {(r["latitude"], r["longitude"]): r for r in tr.load_static_dimension(arrays, f"{scratch}/dim").collect()}
    assert len(dim) == 4 and dim[(40.0, -4.0)]["z"] == 9.0
    assert dim[(39.75, -3.75)]["lsm"] != dim[(39.75, -3.75)]["lsm"]
    again = tr.load_static_dimension(arrays.where(F.col("path") == "a.grib"), f"{scratch}/dim")
    assert again.count() == 4


def test_bad_delivery_is_rejected(spark):
    # A made-up delivery whose arrays do not fit its axes.
    arrays = spark.createDataFrame(
        [("bad.grib", [40.0, 39.75], [-4.0], [[1.0]], [[0.1]])],
        "path string, latitude array<double>, longitude array<double>, z array<array<double>>, lsm array<array<double>>",
    )
    with pytest.raises(tr.DeliveryError, match="bad.grib"):
        tr.flatten_static_fields(arrays)
    no_lsm = arrays.drop("lsm")
    with pytest.raises(tr.DeliveryError):
        tr.flatten_static_fields(no_lsm)


def test_archives_of_one_file_are_unzipped_by_several_tasks(spark):
    # Made-up bytes that are no ZIP: only where they are read matters here.
    rng = random.Random(4)
    rows = [(f"a{i}.zip", rng.randbytes(200_000)) for i in range(40)]
    archives = spark.createDataFrame(rows, "path string, content binary").coalesce(1)
    lines = ar.archive_lines(archives).select("path", F.spark_partition_id().alias("task")).collect()
    assert {r["path"] for r in lines} == {path for path, _ in rows}
    assert len({r["task"] for r in lines}) > 1
