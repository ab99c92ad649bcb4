"""Cutting a series of values into periods of steady level.

The cut is the one with the least sum of squared distances from the periods' means
plus a fixed price for each period. It is found exactly: for every day in turn, the
best cut of all days so far follows from the best cuts of the days before. Starts
that can never be best again are dropped on the way. Equally good cuts are told apart
in fractions, as rounding would choose between them by chance.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDING = 1e-13


def period_numbers(counts: np.ndarray, totals: np.ndarray, price: int) -> np.ndarray:
    """The number (from 1) of the period each day belongs to, from the days' numbers
    and sums of values, both whole. Of equally good cuts, the one whose last period
    starts earliest is taken, then likewise for the period before."""
    # The squares within periods are least where the squared sums over the counts are greatest.
    count, total = (np.append(0, np.cumsum(x, dtype=np.int64)) for x in (counts, totals))
    worth, exact = np.zeros(len(count)), [Fraction(0)]
    begins, starts = np.zeros(len(count), int), np.zeros(1, int)
    for end in range(1, len(count)):
        worths = worth[starts] + (total[end] - total[starts]).astype(float) ** 2 / (count[end] - count[starts])
        slack = _ROUNDING * (1 + worths.max())
        exactly = [
            (exact[s] + Fraction(int(total[end] - total[s]) ** 2, int(count[end] - count[s])) - price, -s)
            for s in starts[worths >= worths.max() - slack].tolist()
        ]
        best, start = max(exactly)
        exact.append(best)
        worth[end], begins[end] = float(best), -start
        starts = np.append(starts[worths >= worth[end] - slack], end)
    first, end = np.zeros(len(counts), int), len(counts)
    while end:
        end = begins[end]
        first[end] = 1
    return np.cumsum(first)


def in_periods(counts: Column, totals: Column, price: int) -> Column:
    """``period_numbers`` of each row's arrays of counts and sums in order of time."""

    @F.pandas_udf("array<int>")
    def numbers(counts: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series([period_numbers(n, t, price).astype(np.int32) for n, t in zip(counts, totals)], dtype=object)

    return numbers(counts, totals)
