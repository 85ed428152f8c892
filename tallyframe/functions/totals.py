"""Cumulative totals of one source row, day by day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf


@arrow_udf(T.ArrayType(T.LongType()))
def corrected_totals(values: pa.Array) -> pa.Array:
    """A row's running totals without gaps and falls.

    ``values`` holds the totals in the order of days, as many in every row. A missing one
    takes the latest before it, or 0. A later, lower total then also lowers the days
    before it, so no day's total falls below the previous one's.
    """
    if not len(values):
        return values
    told = values.flatten()
    shape = (len(values), len(told) // len(values))
    day = np.where(told.is_valid().to_numpy(zero_copy_only=False).reshape(shape), np.arange(shape[1]), -1)
    latest = np.maximum.accumulate(day, axis=1)
    totals = np.take_along_axis(told.fill_null(0).to_numpy().reshape(shape), np.maximum(latest, 0), axis=1)
    totals = np.where(latest < 0, 0, totals)
    corrected = np.minimum.accumulate(totals[:, ::-1], axis=1)[:, ::-1]
    ends = np.arange(shape[0] + 1, dtype=np.int32) * shape[1]
    return pa.ListArray.from_arrays(ends, corrected.ravel())
