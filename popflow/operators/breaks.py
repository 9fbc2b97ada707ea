"""Stretches in which a practice reported only part of its list."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.functions.columns import NOT_REPORTING

#: Share of the median list that a break must save in squared size, and the smallest median looked at.
BREAK, SMALLEST = Fraction(1, 10), 20
#: A run below this share of both neighbours is a partial report.
PARTIAL = Fraction(9, 10)

# The splitting runs on the executors; its code is shipped with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_runs(sizes: Sequence[int]) -> list[int]:
    """Starts of the runs with the least squared distance from their means, each run costing a tenth of the median squared.

    Exact: at ties fewer runs win, then the earliest first differing start.
    """
    order = sorted(sizes)
    median = Fraction(order[(len(order) - 1) // 2] + order[len(order) // 2], 2)
    price = (BREAK * median) ** 2
    sums, squares = [0], [0]
    for size in sizes:
        sums.append(sums[-1] + size)
        squares.append(squares[-1] + size * size)
    best: list[tuple[Fraction, int, list[int]]] = [(Fraction(0), 0, [])]
    for end in range(1, len(sizes) + 1):
        options = []
        for start in range(end):
            cost = squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)
            before, runs, starts = best[start]
            options.append((before + cost + price, runs + 1, [*starts, start]))
        best.append(min(options))
    return best[-1][2]


def partial_runs(practice: pd.DataFrame) -> pd.DataFrame:
    """Runs of one practice's months that lie well below those before and after."""
    code, found = practice["practice_code"].iloc[0], dict(zip(practice["attribute_period"], practice["n_persons"], strict=True))
    months = [m.date() for m in pd.date_range(min(found), max(found), freq="MS")]
    sizes, rows = [int(found.get(m, 0)) for m in months], []
    if 2 * SMALLEST <= sum(sorted(sizes)[(len(sizes) - 1) // 2 : len(sizes) // 2 + 1]) * (1 + len(sizes) % 2):
        starts = best_runs(sizes)
        ends = [*starts[1:], len(sizes)]
        means = [Fraction(sum(sizes[a:b]), b - a) for a, b in zip(starts, ends, strict=True)]
        for i in range(1, len(means) - 1):
            around = min(means[i - 1], means[i + 1])
            if means[i] < PARTIAL * around:
                levels = map(float, (means[i], means[i - 1], means[i + 1], 1 - means[i] / around))
                rows.append((code, months[starts[i]], months[ends[i] - 1], *levels))
    return pd.DataFrame(rows, columns=["practice_code", "first_period", "last_period", "level", "level_before", "level_after", "missing_share"])


def series_breaks(list_sizes: DataFrame, status: DataFrame) -> DataFrame:
    """Months in which a practice's list is well below both neighbouring runs, and whether the practice declared it.

    Months without rows between a practice's first and last count as empty lists. Practices with a median list below 20
    are left out. A task holds one practice's months at a time.
    """
    runs = list_sizes.where("practice_code is not null").groupBy("practice_code").applyInPandas(
        partial_runs,
        "practice_code string, first_period date, last_period date, level double, level_before double, level_after double, missing_share double",
    )
    silent = status.where(F.col("status_desc").isin(*NOT_REPORTING)).groupBy("practice_code").agg(F.collect_set("period").alias("silent"))
    declared = F.exists("silent", lambda m: m.between(F.col("first_period"), F.col("last_period")))
    return runs.join(silent, "practice_code", "left").select(*runs.columns, F.coalesce(declared, F.lit(False)).alias("is_declared"))
