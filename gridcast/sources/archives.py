"""Landed ZIP archives of hourly cell CSVs.

Each archive row ``(path, content)`` should hold one Latin-1 CSV. Spark has
no ZIP codec, so a small per-archive helper running in ``mapInPandas``
opens the ZIP, picks the first member whose name ends in ``.csv`` (any
case), decodes it as Latin-1 and emits its lines, with text from ``#`` to
line end removed and blank lines skipped. Everything else -- pairing a
line with its archive's header, splitting fields, dropping over-long rows,
padding short ones, trimming, null handling and typing -- is done with Spark
expressions on those lines. Archives are small and thousands of them may lie
in one file, so they are dealt over all tasks before they are unzipped.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import MEASURES
from gridcast.functions.shipping import ship_by_value

# Columns of a landed archive CSV, in file order.
ARCHIVE_COLUMNS = ["valid_time", "latitude", "longitude", "u10", "v10", "t2m", "d2m", "msl", "sp"]

ship_by_value(__name__)

LINES_SCHEMA = "path string, readable boolean, line_no int, header string, line string"

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _csv_member(zf: zipfile.ZipFile) -> str | None:
    for name in zf.namelist():
        if name.lower().endswith(".csv"):
            return name
    return None


def _archive_lines(path: str, content: bytes) -> list[tuple]:
    """Lines of the first CSV member, comments removed, blanks skipped."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            member = _csv_member(zf)
            if member is None:
                return [(path, False, None, None, None)]
            text = zf.read(member).decode("latin-1")
    except Exception:  # damaged, encrypted and oddly packed archives fail in many ways
        return [(path, False, None, None, None)]
    header = None
    out = []
    for no, raw in enumerate(re.split("\r\n|\n|\r", text)):
        line = raw.split("#", 1)[0]
        if not line.strip():
            continue
        if header is None:
            header = line
            continue
        out.append((path, True, no, header, line))
    if not out:
        out.append((path, True, None, header, None))
    return out


def _unzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = _archive_lines(path, bytes(content) if content is not None else b"")
            yield pd.DataFrame(rows, columns=["path", "readable", "line_no", "header", "line"]).astype(
                {"line_no": "Int32"}
            )


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per kept CSV line ``(path, readable, line_no, header, line)``.

    Archives that cannot be read or hold no CSV member give one row with
    ``readable = false`` and null line; a CSV with no data line gives one
    row with ``readable = true`` and null line.
    """
    return archives.select("path", "content").repartition("path").mapInPandas(_unzip_batches, LINES_SCHEMA)


def _value(field: F.Column) -> F.Column:
    v = F.trim(field)
    return F.when((v == "") | (F.lower(v) == "nan"), F.lit(None)).otherwise(v)


def _split_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with header names ``_h``, fields ``_f``, and whether the line is a data row (``_row``)."""
    names = F.transform(F.split("header", ","), lambda h: F.trim(h))
    split = lines.withColumns({"_h": names, "_f": F.split("line", ",")})
    return split.withColumn("_row", F.col("line").isNotNull() & (F.size("_f") <= F.size("_h")))


def _field(name: str) -> F.Column:
    return _value(F.try_element_at("_f", F.nullif(F.array_position("_h", name), F.lit(0)).cast("int")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from archive lines, fields matched to header names.

    A line with more fields than its header is dropped; missing trailing
    fields are null; values are trimmed, and empty or ``nan`` become null.
    Of columns with the same name the first counts. Numbers are read as
    doubles; ``valid_time`` stays text.
    """
    cols = [F.col("path"), F.col("line_no")]
    for c in ARCHIVE_COLUMNS:
        cols.append(_field(c).alias(c) if c == "valid_time" else _field(c).try_cast("double").alias(c))
    return _split_lines(lines).where("_row").select(*cols)


def read_zipped_csv(archives: DataFrame) -> DataFrame:
    """Data rows of every archive's first CSV member, with the archive path."""
    return parse_lines(archive_lines(archives)).select("path", *ARCHIVE_COLUMNS)


def parse_time(text: F.Column) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null unless it matches
    exactly and names a real time."""
    ok = text.rlike(TIME_PATTERN)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(ok, parsed)


def archive_time_audit(archives: DataFrame) -> DataFrame:
    """Per archive: readable flag, data rows, rows with a bad time, and the
    first and last valid times. Archives are unzipped once."""
    lines = _split_lines(archive_lines(archives))
    lines = lines.select("path", "readable", "_row", F.when(F.col("_row"), parse_time(_field("valid_time"))).alias("t"))
    return lines.groupBy("path").agg(
        F.bool_or("readable").alias("readable"),
        F.count_if("_row").alias("rows"),
        F.count_if(F.col("_row") & F.col("t").isNull()).alias("bad_time"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


def archive_observations(archives: DataFrame) -> DataFrame:
    """Archive rows with a valid time, as observation-shaped rows carrying
    their ``path`` and ``line_no`` (coordinates not yet snapped)."""
    rows = parse_lines(archive_lines(archives))
    return rows.select(
        "path", "line_no", parse_time(F.col("valid_time")).alias("valid_time"),
        "latitude", "longitude", *MEASURES,
    ).where(F.col("valid_time").isNotNull())
