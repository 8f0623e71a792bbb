"""What the vector operators share: which vectors count, and comparing tables block by block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that has components, none of them null, infinite or not a number."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def blocks_of(rows: int, block_rows: int) -> int:
    return max(1, -(-rows // block_rows))


def block_number(key: Column, blocks: int) -> Column:
    """A block from 0 to ``blocks`` - 1, the same for equal keys."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def matrix(column: pd.Series, kind: type = np.float64) -> np.ndarray:
    """The rows' vectors, which have equal lengths, as a matrix."""
    return np.array(column.to_list(), kind)


def with_dimension(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Add ``dim``, the length of the vector: only vectors of equal length are compared."""
    return vectors.withColumn("dim", F.size(vector_col))
