"""Rounding a table of people to whole ones while its totals hold."""

from __future__ import annotations

import math
import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Distance below which a number counts as whole.
WHOLE = 1e-6
#: Cost of one unit in the flow network, so that costs are whole numbers, and the gain of meeting a lower bound.
UNIT, MUST = 10**9, 10**15

# The rounding runs on the executors; its code is shipped with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bounds(number: float) -> tuple[int, int]:
    """The whole numbers around a number, both the same if it is whole."""
    near = round(number)
    return (near, near) if abs(number - near) <= WHOLE else (math.floor(number), math.ceil(number))


def cheapest_circulation(edges: list[tuple[object, object, int, int]]) -> list[int]:
    """Units on each edge (from, to, capacity, cost) of the circulation with the least cost, by cancelling negative cycles."""
    used = [0] * len(edges)
    nodes = {n for e in edges for n in e[:2]}
    while True:
        cost, by = dict.fromkeys(nodes, 0), {}
        for _ in nodes:
            last = None
            for i, (a, b, capacity, price) in enumerate(edges):
                for x, y, room, step, sign in ((a, b, capacity - used[i], price, 1), (b, a, used[i], -price, -1)):
                    if room and cost[x] + step < cost[y]:
                        cost[y], by[y], last = cost[x] + step, (x, i, sign), y
            if last is None:
                return used
        for _ in nodes:  # from there on back, the way is on a cycle
            last = by[last][0]
        cycle, node = [], last
        while not cycle or node != last:
            node, i, sign = by[node]
            cycle.append((i, sign))
        units = min(edges[i][2] - used[i] if sign > 0 else used[i] for i, sign in cycle)
        for i, sign in cycle:
            used[i] += sign * units


def round_table(cells: dict[tuple[object, object], float]) -> dict[tuple[object, object], int]:
    """Every cell (row, column) rounded down or up, so that all row, column and grand totals are rounded ones as well.

    The total change is the least possible. Such a rounding always exists. What is rounded up flows through the row, the
    cell and the column of a network whose capacities are what the totals leave open.
    """
    low = {key: bounds(x)[0] for key, x in cells.items()}
    totals, kept = defaultdict(float), defaultdict(int)
    for (row, column), x in cells.items():
        for total in (("row", row), ("column", column), "all"):
            totals[total] += x
            kept[total] += low[row, column]
    edges = []
    for key, x in cells.items():
        up = bounds(x)[1] - low[key]
        edges.append((("row", key[0]), ("column", key[1]), up, round(UNIT * (1 - 2 * (x - low[key])))))
    for total, x in totals.items():
        least, most = (max(0, b - kept[total]) for b in bounds(x))
        ends = ("end", "start") if total == "all" else ("start", total) if total[0] == "row" else (total, "end")
        edges += [(*ends, least, -MUST), (*ends, most - least, 0)]
    used = cheapest_circulation(edges)
    return {key: low[key] + n for key, n in zip(cells, used, strict=False)}


def whole_people(profile: DataFrame) -> DataFrame:
    """``profile`` (``area``, ``event``, ``age_band``, ``state_name``, ``num_people``) with whole ``n_people``.

    Each (area, event) is one small table of bands by segments; totals per band, per segment and overall are rounded
    down or up too. Rows without a number keep none and enter no total.
    """

    def each(group: pd.DataFrame) -> pd.DataFrame:
        states = group["state_name"].where(group["state_name"].notna(), None)
        keys = [*zip(group["age_band"], states, strict=True)]
        found = round_table({k: x for k, x in zip(keys, group["num_people"], strict=True) if not pd.isna(x)})
        return group.assign(n_people=pd.array([found.get(k) for k in keys], dtype="Int64"))

    columns = ["area", "event", "age_band", "state_name", "num_people"]
    kind = "area string, event string, age_band string, state_name string, num_people double, n_people long"
    return profile.select(*columns).groupBy("area", "event").applyInPandas(each, kind)
