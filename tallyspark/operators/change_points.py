"""Divide a series of daily figures into periods of steady level."""

from __future__ import annotations

import math

import numpy as np


def steady_periods(values: np.ndarray) -> list[int]:
    """Where each period of ``values`` starts, in the division with the least cost: squared distances from each period's mean,
    plus 4 * ln(n) times the variance of all values for each period.

    Every day as the end of a period is tried with every start, so the division is the best of all, not
    only a good one. Of equal costs the fewest periods count, then the earliest starts. Costs that differ by less
    than the rounding of their sums are equal."""
    n = len(values)
    centred = values - np.floor(values.mean())
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred ** 2))
    each = 4 * math.log(n) * float(values.var())
    rounding = 1e-10 * (squares[-1] + each)
    costs, counts, before = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)

    def starts(end: int) -> list[int]:
        out = []
        while end:
            end = int(before[end])
            out.append(end)
        return out[::-1]

    for end in range(1, n + 1):
        start = np.arange(end)
        apart = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = costs[:end] + np.maximum(apart, 0) + each
        best = np.flatnonzero(total <= total.min() + rounding)
        best = best[counts[best] == counts[best].min()]
        before[end] = best[0] if len(best) == 1 else min(best, key=lambda s: [*starts(int(s)), int(s)])
        costs[end], counts[end] = total[before[end]], counts[before[end]] + 1
    return starts(n)
