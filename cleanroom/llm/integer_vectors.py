"""Vectors as exact integers: distances and means then don't depend on the order of additions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Integers beyond this size are out of range: squared distances of vectors might not fit a long.
LIMIT = 1 << 27


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def integers(vector: Column, scale: int, dimensions: int) -> Column:
    """``floor(scale * x)`` of each component; null if there aren't ``dimensions`` of them or one is out of range."""
    scaled = lambda x: x.cast("double") * scale
    in_range = F.forall(vector, lambda x: F.abs(scaled(x)) < LIMIT)
    return F.when((F.size(vector) == dimensions) & in_range, F.transform(vector, lambda x: F.floor(scaled(x)).cast("int")))


def as_matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A row of 64-bit integers per vector of a column without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)
