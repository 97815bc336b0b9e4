"""Embedding columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_id(vectors: DataFrame, vec_id: str, column: str) -> DataFrame:
    """One vector for each id that is not null: the smallest, if an id is repeated with several."""
    return vectors.where(F.col(vec_id).isNotNull()).groupBy(vec_id).agg(F.min(column).alias(column))


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors (double) of all rows whose components are all finite, by vector length."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        matrix = flat.astype(np.float64).reshape(len(rows), length)
        whole = np.isfinite(matrix).all(axis=1)
        if whole.any():
            yield rows[whole], matrix[whole]
