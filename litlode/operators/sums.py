"""Distributed summation of small per-task arrays, such as inner products, without collecting each to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def sum_arrays(df: DataFrame, column: str, size: int) -> np.ndarray:
    """Return the element-wise sum of a column of numeric arrays of length `size`, or zeros if there are no rows."""
    # Summarizer fails on empty input. Grouping avoids this, as an empty DataFrame has no groups to aggregate.
    total = (
        df.groupBy(F.size(column))
        .agg(Summarizer.sum(array_to_vector(col(column))))
        .collect()
    )
    return total[0][1].toArray() if total else np.zeros(size)
