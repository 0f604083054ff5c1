"""Landed station API responses: decode by declared charset, flatten JSON.

The content type is compared in lower case; only ``text/plain`` and
``application/json`` bodies are read. The charset is the text after
``charset=`` (default ISO-8859-15) and may be any that Python knows. A small
Arrow-batched helper decodes each body and checks that it is a JSON array,
since Spark decodes few charsets and reads malformed JSON leniently. The
rest runs as Spark expressions. Bodies that do not decode in their charset
or are not a JSON array give no rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value

ship_by_value(__name__)

NUMERIC_FIELDS = ["lat", "lon", "alt", "temp", "hum", "wind", "dir", "pres", "rain"]

RECORD_SCHEMA = (
    "array<struct<station:string,name:string,time:string,lat:string,lon:string,alt:string,"
    "temp:string,hum:string,wind:string,dir:string,pres:string,rain:string>>"
)

STATION_COLUMNS = ["path", "station", "name", "obs_time", *NUMERIC_FIELDS]


def charset_of(content_type: F.Column) -> F.Column:
    ct = F.lower(F.coalesce(content_type, F.lit("")))
    declared = F.trim(F.regexp_extract(ct, r"charset=[\"' ]*([^;\"']*)", 1))
    return F.when(declared != "", declared).otherwise(F.lit("iso-8859-15"))


def _decoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for contents, charsets in batches:
        rows = []
        for content, charset in zip(contents, charsets, strict=True):
            try:
                text = bytes(content).decode(charset)
            except (LookupError, TypeError, UnicodeError):
                rows.append((False, None))
                continue
            try:
                rows.append((True, text if isinstance(json.loads(text), list) else None))
            except (ValueError, RecursionError):
                rows.append((True, None))
        yield pd.DataFrame(rows, columns=["decodes", "body"])


def number(text: F.Column) -> F.Column:
    """A JSON number or numeric string as double; a decimal comma reads as a point."""
    return F.regexp_replace(F.trim(text), ",", ".").try_cast("double")


def payload_records(payloads: DataFrame) -> DataFrame:
    """Per payload: ``path``, whether its type is read and whether it decodes,
    and its record array (null if unusable)."""
    ct = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    readable = ct.contains("text/plain") | ct.contains("application/json")
    decoded_body = F.pandas_udf(_decoded, "decodes boolean, body string")
    read = payloads.select("path", readable.alias("readable_type"), decoded_body("content", charset_of(F.col("content_type"))).alias("text"))
    records = F.when(F.col("readable_type"), F.from_json("text.body", RECORD_SCHEMA))
    return read.select("path", "readable_type", "text.decodes", records.alias("records"))


def station_rows(payloads: DataFrame) -> DataFrame:
    """One typed row per station record of every readable payload."""
    rec = payload_records(payloads).select("path", F.explode("records").alias("r"))
    obs_time = F.try_to_timestamp(F.concat(F.col("r.time"), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return rec.select(
        "path",
        F.col("r.station").alias("station"),
        F.col("r.name").alias("name"),
        F.when(F.col("r.time").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), obs_time).alias("obs_time"),
        *[number(F.col(f"r.{f}")).alias(f) for f in NUMERIC_FIELDS],
    )


def empty_payloads(payloads: DataFrame) -> DataFrame:
    """Paths of payloads that give no station rows, with the reason."""
    out = payload_records(payloads).where(F.coalesce(F.size("records"), F.lit(0)) <= 0)
    reason = (
        F.when(~F.col("readable_type"), F.lit("unsupported content type"))
        .when(~F.col("decodes"), F.lit("does not decode in its charset"))
        .when(F.col("records").isNull(), F.lit("not a JSON array"))
        .otherwise(F.lit("empty array"))
    )
    return out.select("path", reason.alias("reason"))
