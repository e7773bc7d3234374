"""Exact order statistics without sorting a table or gathering its values.

A wanted rank is closed in from both sides: approximate quantiles name two values near it, exact counts say
between which of them it lies, and the next pass looks at that range alone. Only ranges of few rows are read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a range that are read as they are.
FEW_ROWS = 10_000
_MARGIN = 0.002


def select_ranks(df: DataFrame, wanted: dict[str, list[int]], sizes: dict[str, int]) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank among a column's values in ascending order, nulls left out.

    ``sizes`` holds the number of values per column. Each pass over ``df`` serves all columns and ranks.
    """
    # per rank: the open range that holds it, the rows below that range, and the rows in it
    open_ranges = {(c, r): (None, None, 0, sizes[c]) for c, ranks in wanted.items() for r in ranks}
    found: dict[tuple[str, int], float] = {}

    def inside(column: str, low, high):
        x = F.col(column).cast("double")
        within = F.lit(True)
        if low is not None:
            within = within & (x > F.lit(low))
        if high is not None:
            within = within & (x < F.lit(high))
        return F.when(within, x)

    while open_ranges:
        small = {t: v for t, v in open_ranges.items() if v[3] <= FEW_ROWS}
        if small:
            ranges = list(dict.fromkeys((t[0], low, high) for t, (low, high, _, _) in small.items()))
            values = df.agg(*[F.sort_array(F.collect_list(inside(*r))).alias(f"v{i}") for i, r in enumerate(ranges)]).first()
            for (c, rank), (low, high, below, _) in small.items():
                found[c, rank] = values[ranges.index((c, low, high))][rank - below]
        targets = [t for t in open_ranges if t not in small]
        if not targets:
            break
        shares = [[min(1.0, max(0.0, (t[1] - open_ranges[t][2] + side * 0.5) / open_ranges[t][3] + side * _MARGIN)) for side in (-1, 1)]
                  for t in targets]
        near = df.agg(*[F.percentile_approx(inside(t[0], *open_ranges[t][:2]), [float(s) for s in p], 2000).alias(f"p{i}")
                        for i, (t, p) in enumerate(zip(targets, shares))]).first()
        counts = df.agg(*[F.count_if(test).alias(f"n{i}_{k}") for i, t in enumerate(targets) for k, test in enumerate(
            [F.col(t[0]).cast("double") < F.lit(near[i][0]), F.col(t[0]).cast("double") <= F.lit(near[i][0]),
             F.col(t[0]).cast("double") < F.lit(near[i][1]), F.col(t[0]).cast("double") <= F.lit(near[i][1])])]).first()
        left = {}
        for i, t in enumerate(targets):
            low, high, below, n = open_ranges[t]
            a, b = near[i]
            under_a, to_a, under_b, to_b = counts[4 * i:4 * i + 4]
            if t[1] < under_a:
                left[t] = (low, a, below, under_a - below)
            elif t[1] < to_a:
                found[t] = a
            elif t[1] < under_b:
                left[t] = (a, b, to_a, under_b - to_a)
            elif t[1] < to_b:
                found[t] = b
            else:
                left[t] = (b, high, to_b, below + n - to_b)
        open_ranges = left
    return found


def quantiles(df: DataFrame, sizes: dict[str, int], shares: list[float]) -> dict[tuple[str, float], float | None]:
    """Exact quantiles per column, linear between the two values next to ``share * (n - 1)``."""
    places = {(c, p): p * (n - 1) for c, n in sizes.items() if n for p in shares}
    wanted: dict[str, list[int]] = {}
    for (c, _), at in places.items():
        wanted[c] = sorted({*wanted.get(c, []), math.floor(at), math.ceil(at)})
    value = select_ranks(df, wanted, sizes)
    out: dict[tuple[str, float], float | None] = {(c, p): None for c in sizes for p in shares}
    for (c, p), at in places.items():
        low, high = value[c, math.floor(at)], value[c, math.ceil(at)]
        out[c, p] = low if low == high else low + (high - low) * (at - math.floor(at))
    return out
