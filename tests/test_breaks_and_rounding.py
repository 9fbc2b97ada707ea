"""Splitting of list sizes and rounding of tables against all possibilities; totals that no table has."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from popflow.operators.breaks import best_runs, series_breaks
from popflow.operators.rounding import round_table, whole_people


def plain_best_runs(sizes):
    order = sorted(sizes)
    median = Fraction(order[(len(order) - 1) // 2] + order[len(order) // 2], 2)

    def cost(starts):
        runs = [sizes[a:b] for a, b in zip(starts, [*starts[1:], len(sizes)], strict=True)]
        return sum(sum((x - Fraction(sum(r), len(r))) ** 2 for x in r) + (median / 10) ** 2 for r in runs)

    options = [[0, *more] for n in range(len(sizes)) for more in itertools.combinations(range(1, len(sizes)), n)]
    return min(options, key=lambda s: (cost(s), len(s), s))


def test_runs_equal_a_search_of_all_splits():
    choose = random.Random(4)
    for _ in range(60):
        sizes = [choose.choice((20, 22, 40, 3)) for _ in range(choose.randint(1, 8))]
        assert best_runs(sizes) == plain_best_runs(sizes)


def test_partial_reports(spark):
    month = lambda m: dt.date(2023, m, 1)
    lists = {"P": [100, 102, 40, 44, 99, 101], "Grows": [50, 60, 90, 120, 150, 160], "Small": [10, 1, 10, 10, 10, 10], "Gap": [80, 80, 0, 80, 80, 80]}
    rows = [(month(i + 1), p, n) for p, sizes in lists.items() for i, n in enumerate(sizes) if n] + [(month(1), None, 500)]
    status = spark.createDataFrame([("P", month(4), "Missing"), ("Gap", month(4), "Missing"), ("Gap", month(3), "Late")], "practice_code string, period date, status_desc string")
    found = series_breaks(spark.createDataFrame(rows, "attribute_period date, practice_code string, n_persons long"), status)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Gap", month(3), month(3), 0.0, 80.0, 80.0, 1.0, False),
        ("P", month(3), month(4), 42.0, 101.0, 100.0, 0.58, True),
    ]


def totals(cells):
    out = {}
    for (row, column), x in cells.items():
        for total in (("row", row), ("column", column), "all"):
            out[total] = out.get(total, 0) + x
    return out


def test_rounding_changes_as_little_as_possible():
    choose = random.Random(9)
    for _ in range(80):
        cells = {(r, c): choose.choice((choose.randrange(40) / 8, 2.0, choose.random())) for r in range(3) for c in range(3) if choose.random() < 0.8}
        wanted, best = totals(cells), math.inf
        near = lambda new, old: all(math.floor(x + 1e-9) <= new[t] <= math.ceil(x - 1e-9) for t, x in old.items())
        for change in itertools.product((math.floor, math.ceil), repeat=len(cells)):
            option = {k: f(x) for (k, x), f in zip(cells.items(), change, strict=True)}
            if near(totals(option), wanted):
                best = min(best, sum(abs(option[k] - x) for k, x in cells.items()))
        found = round_table(cells)
        assert near(found, cells)
        assert near(totals(found), wanted)
        assert sum(abs(found[k] - x) for k, x in cells.items()) == pytest.approx(best if cells else 0)


def test_whole_people_keep_unknown_cells(spark):
    rows = [("A", "e", b, s, 0.5) for b in ("x", "y") for s in ("S", None)] + [("A", "e", "z", "S", None), ("B", "e", "x", "S", 3.0000001)]
    found = whole_people(spark.createDataFrame(rows, "area string, event string, age_band string, state_name string, num_people double"))
    people = {tuple(r)[:4]: r["n_people"] for r in found.collect()}
    assert people["B", "e", "x", "S"] == 3
    assert people["A", "e", "z", "S"] is None
    assert {people["A", "e", "x", s] + people["A", "e", "y", s] for s in ("S", None)} == {1}
    assert {people["A", "e", b, "S"] + people["A", "e", b, None] for b in ("x", "y")} == {1}
