"""Expected internal moves between areas: a table of moves that falls with distance and meets every area's totals.

The flow from origin i to destination j is a_i * b_j * exp(-decay * distance). The pairs stay where they are, dealt by
origin; each pass over them gives every origin its exact factor and adds up what arrives at each destination and how
far people move. Only these sums, a few numbers for each area, go to the driver, which corrects b and the decay.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.sources.tables import materialise

#: Relative error of the totals that the fit reaches, and passes after which it counts as not converging.
TOLERANCE, PASSES = 1e-11, 500
#: Share of the distances below which their variation counts as nothing.
NOTHING = 1e-7

# The passes run on the executors; their code is shipped with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NotConverged(ValueError):
    """No table of this form has the wanted totals, or it wasn't reached."""


class Fit:
    """Factors of the destinations and the decay; ``offset`` is what a destination adds to the distance of its moves."""

    def __init__(self, size: int):
        self.b, self.offset, self.decay = np.ones(size), np.zeros(size), 0.0

    def flows(self, origin: np.ndarray, to: np.ndarray, km: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fitted moves of whole origins, and their distances less what both areas account for."""
        _, row = np.unique(origin, return_inverse=True)
        sums = lambda values: np.bincount(row, values)[row]
        # An origin's factor follows from its total, so its exponents can be shifted to a safe range.
        nearest = np.full(row.max(initial=-1) + 1, -np.inf)
        np.maximum.at(nearest, row, -self.decay * km)
        weight = self.b[to] * np.exp(-self.decay * km - nearest[row])
        fitted = weight * sums(moves) / sums(weight)
        rest = km - self.offset[to]
        return fitted, rest - sums(fitted * rest) / sums(fitted)

    def correct(self, arrived: np.ndarray, wanted: np.ndarray, rest: np.ndarray, too_far: float, spread: float) -> None:
        """Scale the destinations to their totals, and move the decay by a Newton step that leaves these alone."""
        if spread > 0:
            self.decay += (too_far - ((arrived - wanted) * self.offset).sum()) / spread
        self.offset = self.offset + rest / arrived
        self.b = self.b * wanted / arrived
        self.b /= self.b.max()


def gravity_flows(flows: DataFrame) -> DataFrame:
    """``flows`` (``outla``, ``inla``, ``distance_km``, ``moves``) with ``fitted_moves`` and the common ``decay``.

    Rows without moves or distance are left out. The fitted moves have the same sum per origin and per destination and
    the same person-kilometres as the moves. Areas that send or receive nobody get 0. ``decay`` is NULL if distance tells
    nothing that the areas don't. Raises ``NotConverged`` if there is no such table.
    """
    names = ["outla", "inla", "distance_km", "moves"]
    rows = flows.select(*names).where("moves is not null and distance_km is not null")
    sends = rows.groupBy("outla").agg((F.sum("moves") > 0).alias("sends"))
    arrivals = materialise(rows.groupBy("inla").agg(F.sum("moves").alias("arrivals")))
    wanted = {r["inla"]: r["arrivals"] for r in arrivals.where("arrivals > 0").collect()}  # one for each area
    numbers = flows.sparkSession.createDataFrame([*zip(wanted, range(len(wanted)), strict=True)], "inla string, number int")
    rows = rows.join(sends, "outla").join(numbers, "inla", "left")
    rows = materialise(rows.repartition("outla").select(*names, "number", (F.col("sends") & F.col("number").isNotNull()).alias("live")))
    live, totals, fit = rows.where("live"), np.array([*wanted.values()]), Fit(len(wanted))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [*batches]:
            origin, to, km, moves = (pa.Table.from_batches(held)[c].to_numpy() for c in used)
            fitted, rest = fit.flows(origin, to, km, moves)
            areas = [np.bincount(to, fitted, len(fit.b)), np.bincount(to, fitted * rest, len(fit.b))]
            sums = [(km * (fitted - moves)).sum(), (km * moves).sum(), (fitted * rest**2).sum()]
            columns = [*areas, sums, [np.abs(rest).max(), km.max()]]
            yield pa.RecordBatch.from_arrays([pa.array([a]) for a in columns], ["arrived", "rest", "sums", "most"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [*batches]:
            table = pa.Table.from_batches(held)
            fitted, _ = fit.flows(*(table[c].to_numpy() for c in used))
            yield from table.select(names).append_column("fitted_moves", pa.array(fitted)).to_batches()

    used = ("outla", "number", "distance_km", "moves")
    decay = None
    for _ in range(PASSES if wanted else 0):
        parts = live.mapInArrow(add_up, "arrived array<double>, rest array<double>, sums array<double>, most array<double>").collect()
        arrived, rest, (too_far, person_km, spread) = (np.sum([p[c] for p in parts], axis=0) for c in ("arrived", "rest", "sums"))
        most_rest, most_km = np.max([p["most"] for p in parts], axis=0)
        tells = most_rest > NOTHING * most_km
        if tells and spread < (NOTHING * most_km) ** 2 * totals.sum():
            raise NotConverged("only an endless decay would lead everybody as near as these moves go")
        step = too_far / spread if tells else 0.0
        if max(np.abs(arrived / totals - 1).max(), abs(too_far) / max(person_km, 1e-300)) <= TOLERANCE and abs(step) * most_km < NOTHING:
            decay = fit.decay if tells else None
            break
        fit.correct(arrived, totals, rest, too_far, spread if tells else 0.0)
        if not np.isfinite([fit.decay, *fit.b]).all() or not fit.b.all():
            raise NotConverged("no table of moves that falls evenly with distance has these totals")
    else:
        if wanted:
            raise NotConverged(f"the totals aren't met within {TOLERANCE} after {PASSES} passes")
    fitted = live.mapInArrow(finish, "outla string, inla string, distance_km double, moves double, fitted_moves double")
    rest = rows.where("not live").select(*names, F.lit(0.0).alias("fitted_moves"))
    return fitted.unionByName(rest).withColumn("decay", F.lit(decay).cast("double"))
