"""Column expressions shared across jobs."""

from gridcast.functions.columns import (
    MEASURES,
    MODEL_VARS,
    STORED_COLUMNS,
    best_struct,
    elevation_m,
    hours_between,
    instant,
    nan_to_null,
    snap,
)

__all__ = [
    "MEASURES",
    "MODEL_VARS",
    "STORED_COLUMNS",
    "best_struct",
    "elevation_m",
    "hours_between",
    "instant",
    "nan_to_null",
    "snap",
]
