"""Helpers for tables of vectors ``(vec_id, embedding)``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value

ship_by_value(__name__)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, empty or zero and holds only finite numbers, as ``row, vec_id, embedding``."""
    bad = "exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    some = "exists(embedding, x -> x <> 0)"
    own = vectors.select("vec_id", "embedding").where(f"embedding is not null and not coalesce({bad}, true) and {some}")
    return own.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
