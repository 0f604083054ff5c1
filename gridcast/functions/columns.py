"""Column expressions used by every job.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven stored observation columns, in storage order.
STORED_COLUMNS = [
    "valid_time",
    "latitude",
    "longitude",
    "u10",
    "v10",
    "t2m",
    "d2m",
    "msl",
    "sp",
    "z",
    "lsm",
]

# Measured variables of an observation row (terrain fields excluded).
MEASURES = ["u10", "v10", "t2m", "d2m", "msl", "sp"]

# The four surface variables the forecast model reads and predicts, in the
# order used to pick one row among repeated deliveries of a cell-hour.
MODEL_VARS = ["t2m", "u10", "v10", "msl"]

# Standard gravity in m/s^2, used to turn geopotential into height.
STANDARD_GRAVITY = 9.80665


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snap(c: str | Column) -> Column:
    """Round a coordinate half-even to 2 decimals: the cell key.

    ``bround`` is used rather than ``round``: Spark's ``round`` is half-up
    (``36.125 -> 36.13``) while the cell key is defined half-even.
    """
    return F.bround(_col(c), 2)


def nan_to_null(c: str | Column) -> Column:
    """Map NaN to null so that aggregates and orderings skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def elevation_m(z: str | Column) -> Column:
    """Geopotential (m^2/s^2) to height in metres in single precision.

    Both operands are cast to float before dividing and the quotient is cast
    back to float; a null or NaN geopotential gives null.
    """
    zf = nan_to_null(z).cast("float")
    return (zf / F.lit(STANDARD_GRAVITY).cast("float")).cast("float")


def best_struct(cols: list[str], prefix: str | None = None) -> Column:
    """A struct of ``cols`` with NaN turned into null, for ``max`` selection.

    Spark orders structs field by field with nulls lowest, so
    ``max(best_struct(["t2m", "u10", "v10", "msl"]))`` picks the row with the
    greatest ``(t2m, u10, v10, msl)``, nulls lowest and NaN treated as null.
    """
    src = (lambda c: F.col(f"{prefix}.{c}")) if prefix else F.col
    return F.struct(*[nan_to_null(src(c)).alias(c) for c in cols])


def instant(time: datetime) -> Column:
    """A collected time as the same instant in a new plan.

    Spark hands out times as naive values in this process's zone, where the
    hour repeated in autumn is told apart only by ``fold``; a plain literal
    would lose it.
    """
    since = time.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(since // timedelta(microseconds=1)))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    secs = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(secs / F.lit(3_600_000_000)).cast("long")
