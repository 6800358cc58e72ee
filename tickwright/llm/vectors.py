"""Columns that hold vectors as lists of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str, dims: int) -> Column:
    """Whether a vector has exactly ``dims`` components, all of them finite."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(column) == dims) & ~odd, F.lit(False))


def matrix_of(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equally long lists without nulls as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
