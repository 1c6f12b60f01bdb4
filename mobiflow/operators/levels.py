"""Lasting changes of level in a series: its cheapest division into periods."""

from __future__ import annotations

import numpy as np

LEAST_DATES = 7
#: Costs this close to each other, relative to their size, count as equal.
_EQUAL = 1e-9


def level_periods(values: np.ndarray, least: int = LEAST_DATES) -> list[int]:
    """Where the periods of a series begin, the first at 0.

    A division costs the squared deviations from each period's mean, and twice the series' variance
    times the logarithm of its length per period, so a change must explain more than chance
    would. Of equally cheap divisions, the one with fewer periods wins, then the one whose first
    differing change is earlier. Periods hold at least ``least`` values; a series shorter than two of
    them is one period.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()
    price = 2 * values.var(ddof=1) * np.log(n)
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values**2))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    size = end - start
    spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / np.maximum(size, 1)
    cost = np.where(size >= least, np.maximum(spread, 0) + price, np.inf)
    # rest[k][i]: the cheapest way to divide the values from i on into k + 1 periods.
    rest = [cost[:, n]]
    while len(rest) < n // least:
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    limit = min(left[0] for left in rest) * (1 + _EQUAL)
    periods = next(k for k, left in enumerate(rest) if left[0] <= limit)
    begins, spent = [0], 0.0
    for k in range(periods - 1, -1, -1):
        ways = spent + cost[begins[-1]] + rest[k]
        following = int(np.flatnonzero(ways <= limit)[0])
        spent += cost[begins[-1], following]
        begins.append(following)
    return begins
