"""Download planning: the configured grid, date blocks and their coverage.

Downloads are requested per grid cell and date block. A block starts on the
period start; it ends 31 days later or at the period end, whichever is
earlier; the next block starts the day after, so blocks span 32 days. The
block list is a handful of rows derived from two dates and is attached to
each cell with ``explode`` (no cross join).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import instant
from gridcast.operators.stats import CELL, cell_high_water, configured_grid, snapped

BLOCK_DAYS = 32


def date_blocks(start: date, end: date, block_days: int = BLOCK_DAYS) -> list[tuple[date, date]]:
    """``(block_start, block_end)`` pairs covering ``start..end``."""
    blocks = []
    s = start
    while s <= end:
        e = min(s + timedelta(days=block_days - 1), end)
        blocks.append((s, e))
        s = e + timedelta(days=1)
    return blocks


def _blocks_column(blocks: list[tuple[date, date]]) -> F.Column:
    return F.array(*[
        F.struct(F.lit(s).alias("block_start"), F.lit(e).alias("block_end")) for s, e in blocks
    ])


def midnight_utc(d: F.Column) -> F.Column:
    """The instant of 00:00 UTC on date ``d``, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def backfill_manifest(grid_cells: DataFrame, start: date, end: date) -> DataFrame:
    """Every grid cell with every date block and its request labels:
    ``date_range`` (``start/end``), ``start_label`` and ``end_label``."""
    rows = grid_cells.select(*CELL, F.explode(_blocks_column(date_blocks(start, end))).alias("b"))
    rows = rows.select(*CELL, "b.block_start", "b.block_end")
    ds, de = F.date_format("block_start", "yyyy-MM-dd"), F.date_format("block_end", "yyyy-MM-dd")
    return rows.select(
        *CELL, "block_start", "block_end",
        F.concat(ds, F.lit("/"), de).alias("date_range"),
        F.concat(ds, F.lit("T00:00:00UTC")).alias("start_label"),
        F.concat(de, F.lit("T23:59:59UTC")).alias("end_label"),
    )


def pending_blocks(manifest: DataFrame, marks: DataFrame) -> DataFrame:
    """Manifest rows still to fetch: a block is done once its cell's latest
    stored time (``marks``: cell, ``last_time``) is at or after the block's
    start; cells never stored keep every block."""
    joined = manifest.join(marks, CELL, "left")
    keep = F.col("last_time").isNull() | (F.col("last_time") < midnight_utc(F.col("block_start")))
    return joined.where(keep).select(*manifest.columns)


def plan_backfill(obs: DataFrame, grid_cells: DataFrame, start: date, end: date) -> DataFrame:
    """Pending ``(cell, block)`` downloads given the stored observations."""
    return pending_blocks(backfill_manifest(grid_cells, start, end), cell_high_water(obs))


def incomplete_blocks(obs: DataFrame, grid_cells: DataFrame, start: date, end: date) -> DataFrame:
    """Blocks of stored grid cells, starting at or before the table's mark,
    that hold fewer distinct hours than the block (cut at the mark) spans."""
    mark = obs.agg(F.max("valid_time").alias("m")).first()["m"]
    schema = "latitude double, longitude double, block_start date, block_end date, expected bigint, present bigint"
    if mark is None:
        return obs.sparkSession.createDataFrame([], schema)
    blocks = date_blocks(start, end)
    hours = snapped(obs, "valid_time").join(F.broadcast(grid_cells), CELL, "left_semi").distinct()
    # Block of each stored hour, by whole days since the period start.
    day = F.floor((F.unix_micros("valid_time") - F.unix_micros(F.lit(midnight_start(start)))) / F.lit(86_400_000_000))
    # Each block ends at 23:00 of its last day; the last block may be short.
    last_day = F.least((F.floor(day / F.lit(BLOCK_DAYS)) + 1) * BLOCK_DAYS, F.lit((end - start).days + 1))
    since = F.unix_micros("valid_time") - F.unix_micros(F.lit(midnight_start(start)))
    inside = (day >= 0) & (since <= last_day * F.lit(86_400_000_000) - F.lit(3_600_000_000))
    present = hours.where(inside & (F.col("valid_time") <= instant(mark))).select(
        *CELL, (day / F.lit(BLOCK_DAYS)).cast("int").alias("k"), "valid_time"
    ).groupBy(*CELL, "k").agg(F.count(F.lit(1)).cast("long").alias("present"))
    stored_cells = hours.select(*CELL).distinct()
    listed = F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(s).alias("block_start"), F.lit(e).alias("block_end"))
        for k, (s, e) in enumerate(blocks)
    ])
    skel = stored_cells.select(*CELL, F.explode(listed).alias("b")).select(*CELL, "b.*")
    skel = skel.where(midnight_utc(F.col("block_start")) <= instant(mark))
    stop = F.least(F.timestamp_add("HOUR", F.lit(23), midnight_utc(F.col("block_end"))), instant(mark))
    expected = F.floor(
        (F.unix_micros(stop) - F.unix_micros(midnight_utc(F.col("block_start")))) / F.lit(3_600_000_000)
    ).cast("long") + 1
    out = skel.join(present, [*CELL, "k"], "left").select(
        *CELL, "block_start", "block_end", expected.alias("expected"),
        F.coalesce("present", F.lit(0).cast("long")).alias("present"),
    )
    return out.where(F.col("present") < F.col("expected"))


def gap_requests(obs: DataFrame, grid_cells: DataFrame, start: date, end: date, max_days: int = BLOCK_DAYS) -> DataFrame:
    """The fewest requests that fetch every missing hour of ``start..end``.

    An hour is missing for a grid cell without a stored row at exactly that
    time. A request fetches one cell for whole days, ``max_days`` at most. Per
    cell it starts on the first day with a missing hour that no earlier
    request covers, and ends on the last such day within reach; no plan needs
    fewer. A cell's days travel as one array, as long as the period at most.
    """
    since = F.unix_micros("valid_time") - F.lit(int(midnight_start(start).timestamp()) * 1_000_000)
    days = (end - start).days + 1
    on_time = (since >= 0) & (since < days * 86_400_000_000) & (since % 3_600_000_000 == 0)
    stored = snapped(obs, "valid_time").join(F.broadcast(grid_cells), CELL, "left_semi").where(on_time).distinct()
    stored = stored.select(*CELL, F.floor(since / F.lit(86_400_000_000)).cast("int").alias("day"), F.lit(-1).alias("hours"))
    wanted = grid_cells.select(*CELL, F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day"), F.lit(24).alias("hours"))
    missing = wanted.union(stored).groupBy(*CELL, "day").agg(F.sum("hours").alias("hours")).where("hours > 0")
    listed = missing.groupBy(*CELL).agg(F.array_sort(F.collect_list(F.struct("day", "hours"))).alias("days"))

    def request(first: F.Column, last: F.Column, hours: F.Column) -> F.Column:
        return F.array(F.struct(first.alias("first"), last.alias("last"), hours.alias("hours")))

    def cover(requests: F.Column, d: F.Column) -> F.Column:
        last = F.try_element_at(requests, F.lit(-1))
        longer = F.concat(F.slice(requests, F.lit(1), F.size(requests) - 1), request(last["first"], d["day"], last["hours"] + d["hours"]))
        return F.when(d["day"] < last["first"] + max_days, longer).otherwise(F.concat(requests, request(d["day"], d["day"], d["hours"])))

    none = F.array().cast("array<struct<first:int,last:int,hours:bigint>>")
    planned = listed.select(*CELL, F.explode(F.aggregate("days", none, cover)).alias("r"))
    dates = planned.select(*CELL, F.date_add(F.lit(start), F.col("r.first")).alias("start_date"), F.date_add(F.lit(start), F.col("r.last")).alias("end_date"), "r.hours")
    both = F.concat_ws("/", *[F.date_format(c, "yyyy-MM-dd") for c in ("start_date", "end_date")])
    return dates.select(*CELL, "start_date", "end_date", both.alias("date_range"), F.col("hours").alias("missing_hours"))


def midnight_start(d: date):
    from datetime import datetime, timezone

    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


__all__ = ["backfill_manifest", "configured_grid", "date_blocks", "incomplete_blocks", "pending_blocks", "plan_backfill"]
