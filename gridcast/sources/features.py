"""The features table: stored observations plus elevation, hour index and
location id, appended incrementally from a high-water mark.

The table's mark is its latest ``valid_time``; a run derives features for
observations after the mark only. The hour origin and the cell ids are
fixed by the first run and kept in two small side tables next to the
feature rows, so later runs continue the same numbering: new cells get the
next ids, in order of their first time, then latitude, then longitude.

A third side table remembers, per month, how many observations a full look
has seen and a digest of their keys. A later look for late rows compares
only the months where either differs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import STORED_COLUMNS, elevation_m, hours_between, instant
from gridcast.operators.joins import bounded
from gridcast.sources.store import KEY, utc_month
from gridcast.sources.versions import VersionedTable

FEATURE_COLUMNS = STORED_COLUMNS + ["elevation_m", "time_idx", "location_id"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


@dataclass
class FeatureTable:
    spark: SparkSession
    path: str

    @property
    def rows_path(self) -> str:
        return f"{self.path.rstrip('/')}/rows"

    @property
    def origin_path(self) -> str:
        return f"{self.path.rstrip('/')}/origin"

    @property
    def locations_path(self) -> str:
        return f"{self.path.rstrip('/')}/locations"

    def read(self) -> DataFrame | None:
        df = _read_or_none(self.spark, self.rows_path)
        return None if df is None else df.select(*FEATURE_COLUMNS)

    def mark(self):
        df = self.read()
        return None if df is None else df.agg(F.max("valid_time")).first()[0]

    @property
    def seen(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path.rstrip('/')}/seen")

    def digests(self, obs: DataFrame) -> dict[str | None, tuple[int, str]]:
        """Per UTC month, the number of observations and the sum of their keys' hashes: one small row a month."""
        rows = obs.groupBy(utc_month(self.spark, F.col("valid_time")).alias("month")).agg(
            F.count("*").alias("rows"), F.sum(F.xxhash64(*KEY).cast("decimal(38,0)")).cast("string").alias("digest")
        )
        return {r["month"]: (r["rows"], r["digest"]) for r in rows.collect()}

    def changed_months(self, digests: dict[str | None, tuple[int, str]]) -> list[str | None]:
        """Months that may hold rows which no full look has seen."""
        known = self.seen.read()
        before = {} if known is None else {r["month"]: (r["rows"], r["digest"]) for r in known.collect()}
        return [m for m, digest in digests.items() if before.get(m) != digest]

    def _remember(self, digests: dict[str | None, tuple[int, str]]) -> None:
        rows = self.spark.createDataFrame([(m, *d) for m, d in digests.items()], "month string, rows long, digest string")
        self.seen.write(rows.coalesce(1), self.seen.version() + 1)

    def _absent(self, obs: DataFrame, months: list[str | None]) -> DataFrame:
        """Rows of ``obs`` in ``months`` whose key is not in the table, however old they are."""
        inside = reduce(or_, map(_in_month, months), F.lit(False))
        obs, stored = obs.where(inside), self.read()
        if stored is None:
            return obs
        stored = stored.where(inside)
        keys = stored.select(*[F.col(c).alias(f"stored_{c}") for c in KEY]).distinct()
        return obs.join(keys, reduce(and_, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in KEY]), "left_anti")

    def append_from(self, obs: DataFrame, late_rows: bool = False) -> DataFrame:
        """Derive and append features for observations after the mark.

        With ``late_rows``, observations behind the mark are added too if
        their time and cell are not in the table yet. Hours before the
        table's origin then count below zero.

        Returns the appended rows read back from this run's files; a run
        with no new rows writes nothing and returns no rows.
        """
        spark = self.spark
        new = obs.select(*STORED_COLUMNS)
        mark = self.mark()
        digests = self.digests(obs) if late_rows or mark is None else {}
        if late_rows:
            new = self._absent(new, self.changed_months(digests))
        elif mark is not None:
            new = new.where(F.col("valid_time") > instant(mark))
        # One row per cell with its first new time: small (bounded by the
        # grid), so it is kept, and the hour origin is its minimum. The new
        # rows themselves are scanned again for the write, never cached.
        firsts = new.groupBy("latitude", "longitude").agg(F.min("valid_time").alias("first_time")).persist()
        first = firsts.agg(F.min("first_time").alias("t")).first()["t"]
        if first is None:
            firsts.unpersist()
            if digests:
                self._remember(digests)
            return spark.createDataFrame([], self._schema())
        origin_df = _read_or_none(spark, self.origin_path)
        if origin_df is None:
            origin = first
            spark.range(1).select(instant(origin).alias("origin")).write.mode("errorifexists").parquet(self.origin_path)
        else:
            origin = origin_df.first()["origin"]
        known = _read_or_none(spark, self.locations_path)
        unseen = firsts
        offset = 0
        if known is not None:
            unseen = firsts.join(known.select("latitude", "longitude"), ["latitude", "longitude"], "left_anti")
            offset = int(known.agg(F.max("location_id")).first()[0]) + 1
        # Numbering runs over the new cells only (bounded by the grid).
        w = Window.orderBy("first_time", "latitude", "longitude")
        added = unseen.select(
            "latitude", "longitude", "first_time",
            (F.row_number().over(w) - 1 + F.lit(offset)).cast("int").alias("location_id"),
        )
        added.write.mode("append").parquet(self.locations_path)
        firsts.unpersist()
        locations = spark.read.parquet(self.locations_path).select("latitude", "longitude", "location_id")
        n_locations = locations.count()
        tag = _tag()
        out = new.join(bounded(locations, n_locations), ["latitude", "longitude"], "left").select(
            *STORED_COLUMNS,
            elevation_m("z").alias("elevation_m"),
            hours_between(instant(origin), F.col("valid_time")).cast("int").alias("time_idx"),
            "location_id",
            F.lit(tag).alias("run_id"),
        )
        out.write.mode("append").partitionBy("run_id").parquet(self.rows_path)
        if digests:
            self._remember(digests)
        return spark.read.parquet(self.rows_path).where(F.col("run_id") == tag).select(*FEATURE_COLUMNS)

    def _schema(self) -> str:
        return (
            "valid_time timestamp, latitude double, longitude double, u10 double, v10 double, "
            "t2m double, d2m double, msl double, sp double, z double, lsm double, "
            "elevation_m float, time_idx int, location_id int"
        )


def _in_month(month: str | None) -> Column:
    """Times of a UTC month ``yyyy-MM`` as a range, which file statistics can prune; None: rows without a time."""
    if month is None:
        return F.col("valid_time").isNull()
    start = datetime.strptime(month, "%Y-%m").replace(tzinfo=timezone.utc)
    end = start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
    return (F.col("valid_time") >= instant(start)) & (F.col("valid_time") < instant(end))


def _tag() -> str:
    import uuid

    return uuid.uuid4().hex
