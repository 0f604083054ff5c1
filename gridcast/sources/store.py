"""A keyed observation store: Parquet partitioned by month, append-only.

Rows are keyed by ``(valid_time, latitude, longitude)`` with coordinates
snapped to 2 decimals. An append writes only keys that are absent from the
store, so replaying a batch (a retried task, a rerun job, a restarted
stream) adds nothing. The absence check reads only the store's rows in the
batch's time range, which the month partitioning and Parquet statistics
prune. A store may list read-only base tables next to its writable folder.
Appends are safe for a single writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import STORED_COLUMNS, best_struct, instant, snap

KEY = ["valid_time", "latitude", "longitude"]

# Order in which repeated deliveries of one key are ranked (greatest wins).
RANK_COLUMNS = ["t2m", "u10", "v10", "msl", "d2m", "sp", "z", "lsm"]

MONTH = "month"

# Files that one append adds to a month at most, unless it has many rows.
FILES_PER_MONTH = 8

# Rows that a file should hold. The task that writes them sorts them, so this
# also bounds its memory; now and then a task gets the rows of several files.
ROWS_PER_FILE = 1_000_000


def utc_month(spark: SparkSession, ts: F.Column) -> F.Column:
    """``yyyy-MM`` of an instant in UTC, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, tz), "yyyy-MM")


def month_of(instant: datetime) -> str:
    """``yyyy-MM`` in UTC of an instant collected from Spark (naive values
    are in the local zone of this Python process)."""
    aware = instant if instant.tzinfo else instant.astimezone()
    return aware.astimezone(timezone.utc).strftime("%Y-%m")


def in_months(lo: datetime, hi: datetime) -> F.Column:
    """Partition predicate on ``month`` covering ``lo..hi``, for pruning."""
    return F.col(MONTH).between(F.lit(month_of(lo)), F.lit(month_of(hi)))


@dataclass
class ObservationStore:
    """Stored observations: a writable folder plus optional read-only bases."""

    spark: SparkSession
    path: str
    bases: list[str] = field(default_factory=list)

    def _written(self, months: F.Column | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        if months is not None:
            df = df.where(months)
        return df.select(*STORED_COLUMNS)

    def read(self, months: F.Column | None = None) -> DataFrame:
        """All stored rows; ``months`` prunes the written month partitions."""
        parts = [self.spark.read.parquet(b).select(*STORED_COLUMNS) for b in self.bases]
        written = self._written(months)
        if written is not None:
            parts.append(written)
        if not parts:
            schema = (
                "valid_time timestamp, latitude double, longitude double, u10 double, v10 double, "
                "t2m double, d2m double, msl double, sp double, z double, lsm double"
            )
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def keys_between(self, lo, hi) -> DataFrame:
        """Distinct stored keys in a time range, and those without a time; the
        partial aggregate behind ``distinct`` collapses heavily repeated keys
        before the shuffle. Without a range, those without a time only."""
        months, times = F.col(MONTH).isNull(), F.col("valid_time").isNull()
        if lo is not None:
            months, times = months | in_months(lo, hi), times | F.col("valid_time").between(instant(lo), instant(hi))
        rows = self.read(months).where(times)
        return rows.select(
            "valid_time", snap("latitude").alias("latitude"), snap("longitude").alias("longitude")
        ).distinct()

    def append_new(self, batch: DataFrame, span: tuple | None = None) -> DataFrame:
        """Append rows of ``batch`` (one per key, snapped) whose key is absent.

        ``span`` is the batch's ``(earliest, latest)`` valid time when the
        caller already knows it (for example from the rows the batch was
        reduced from), which saves evaluating the batch twice. Returns the
        rows written, read back from this append's files.
        """
        files = FILES_PER_MONTH
        if span is None:
            *span, rows = batch.agg(F.min("valid_time"), F.max("valid_time"), F.count("*")).first()
            files *= max(1, -(-rows // (FILES_PER_MONTH * ROWS_PER_FILE)))
        if span[0] is None and batch.isEmpty():
            return self.spark.createDataFrame([], self.read().schema)
        # Null times and coordinates are keys like any other, or reruns would add them again.
        stored = self.keys_between(*span).toDF(*[f"stored_{c}" for c in KEY])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in KEY])
        fresh = batch.join(stored, same, "left_anti")
        tag = F.lit(_run_tag())
        out = fresh.select(*STORED_COLUMNS, utc_month(self.spark, F.col("valid_time")).alias(MONTH), tag.alias("append_id"))
        parts = (MONTH, F.pmod(F.hash("latitude", "longitude"), F.lit(files)))
        out = out.repartition(2 * files, *parts) if files > FILES_PER_MONTH else out.repartition(*parts)
        out.write.mode("append").partitionBy(MONTH, "append_id").parquet(self.path)
        written = self.spark.read.schema(out.schema).parquet(self.path)
        return written.where(F.col("append_id") == tag).select(*STORED_COLUMNS)


    def months(self) -> DataFrame:
        """Per month of the written rows: ``rows`` and the data ``files`` that hold them."""
        files = self.spark.read.parquet(self.path).groupBy(MONTH, "_metadata.file_path").agg(F.count("*").alias("rows"))
        return files.groupBy(F.col(MONTH).cast("string").alias(MONTH)).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))

    def compacted_to(self, path: str) -> ObservationStore:
        """The same store with its written rows merged into fewer files at ``path``.

        This store is left as it is, so a compaction that fails midway costs
        nothing: readers move to the new store once it is returned. ``path``
        must not exist yet. Every month with several files gets fewer, as
        large as ``ROWS_PER_FILE`` asks for where that is possible.
        """
        wanted = F.least(F.ceil(F.col("rows") / ROWS_PER_FILE), F.greatest(F.col("files") - 1, F.lit(1)))
        # One row per month of the record.
        months = self.months().select(F.col(MONTH).alias("of_month"), wanted.alias("wanted")).collect()
        files = sum(m["wanted"] for m in months)
        months = F.broadcast(self.spark.createDataFrame(months, "of_month string, wanted long"))
        rows = self.spark.read.parquet(self.path).select(*STORED_COLUMNS, F.col(MONTH).cast("string").alias(MONTH))
        merged = rows.join(months, F.col(MONTH).eqNullSafe(F.col("of_month"))).withColumn("part", F.pmod(F.xxhash64(*KEY), F.col("wanted")))
        # Twice as many tasks as files, so that few tasks write several.
        merged = merged.repartition(max(1, 2 * files), MONTH, "part").select(*STORED_COLUMNS, MONTH, F.lit(_run_tag()).alias("append_id"))
        merged.write.partitionBy(MONTH, "append_id").parquet(path)
        return ObservationStore(self.spark, path, list(self.bases))


def _run_tag() -> str:
    import uuid

    return uuid.uuid4().hex


def one_per_key(rows: DataFrame, rank: list[str] = RANK_COLUMNS) -> DataFrame:
    """One row per snapped key: the greatest ``rank`` tuple, nulls lowest,
    NaN stored as null. A partial aggregate before the shuffle collapses
    exact repeats of busy keys."""
    keyed = rows.select(
        "valid_time", snap("latitude").alias("latitude"), snap("longitude").alias("longitude"),
        best_struct(rank).alias("r"),
    )
    best = keyed.groupBy(*KEY).agg(F.max("r").alias("r"))
    return best.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in rank]).select(*STORED_COLUMNS)

