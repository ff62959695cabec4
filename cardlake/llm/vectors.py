"""What the embedding operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not zero, all components finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def unit(rows: np.ndarray) -> np.ndarray:
    """Each row divided by its length."""
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]
