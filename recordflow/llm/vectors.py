"""What the vector operators share: which vectors can be compared, and how rows become arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD = 4096  # vectors in one search graph


def comparable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, and every component finite."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a column, in double precision."""
    return np.stack(column.to_list()).astype(np.float64)


def padded(lists: pd.Series, fill: int, kind: type) -> np.ndarray:
    """Lists of different lengths as rows of one array."""
    out = np.full((len(lists), max(map(len, lists), default=0)), fill, kind)
    for i, x in enumerate(lists):
        out[i, :len(x)] = x
    return out
