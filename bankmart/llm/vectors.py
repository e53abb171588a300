"""Embedding columns as packed doubles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(vectors: DataFrame, column: str = "embedding") -> Column:
    """A vector's components as packed doubles, filled up with zeros to the length of the longest.

    Null for a vector that is null, empty, or holds null or non-finite components.
    """
    longest = vectors.agg(F.max(F.size(column))).first()[0] or 0

    @F.pandas_udf("binary")
    def doubles(rows: pd.Series) -> pd.Series:
        out = []
        for row in rows:
            x = None if row is None else np.asarray(row, float)
            usable = x is not None and len(x) and np.isfinite(x).all()
            out.append(np.pad(x, (0, longest - len(x))).tobytes() if usable else None)
        return pd.Series(out, dtype=object)

    return doubles(column)


def matrix(rows: pd.Series) -> np.ndarray:
    """One row per packed vector."""
    return np.frombuffer(b"".join(rows), float).reshape(len(rows), -1)
