"""The fitted moves against their totals and against made-up flows with a known decay."""

import math
import random

import pytest

from popflow.operators.gravity import NotConverged, gravity_flows

COLUMNS = "outla string, inla string, distance_km double, moves double"


def totals(rows, value):
    out = {}
    for r in rows:
        for key in (("out", r["outla"]), ("in", r["inla"]), "km"):
            out[key] = out.get(key, 0.0) + value(r) * (r["distance_km"] if key == "km" else 1)
    return out


def check_totals(rows):
    wanted, found = totals(rows, lambda r: r["moves"]), totals(rows, lambda r: r["fitted_moves"])
    assert found == pytest.approx(wanted, rel=1e-9)


def test_known_decay_is_recovered(spark):
    choose = random.Random(1)
    place = {f"A{i}": (choose.uniform(0, 300), choose.uniform(0, 300), choose.uniform(1, 50)) for i in range(12)}
    rows = []
    for a, (x, y, sent) in place.items():
        for b, (u, v, drawn) in place.items():
            if a != b:
                km = math.dist((x, y), (u, v))
                rows.append((a, b, km, sent * drawn * math.exp(-0.013 * km)))
    found = gravity_flows(spark.createDataFrame(rows, COLUMNS)).collect()
    assert found[0]["decay"] == pytest.approx(0.013, rel=1e-6)
    assert [r["fitted_moves"] for r in found] == pytest.approx([r["moves"] for r in found], rel=1e-6)


def test_totals_hold_for_uneven_moves_and_empty_areas(spark):
    choose = random.Random(2)
    names = [f"A{i}" for i in range(15)]
    rows = [(a, b, choose.uniform(5, 500), float(choose.randrange(9) if a != "A3" and b != "A7" else 0)) for a in names for b in names if a != b]
    odd = [("A1", "Z", 10.0, None), ("Z", "A1", None, 4.0)]
    found = gravity_flows(spark.createDataFrame(rows + odd, COLUMNS)).collect()
    assert len(found) == len(rows)
    check_totals(found)
    assert all(r["fitted_moves"] == 0 for r in found if r["outla"] == "A3" or r["inla"] == "A7")
    assert len({r["decay"] for r in found}) == 1


def test_distance_that_the_areas_explain_gives_no_decay(spark):
    found = gravity_flows(spark.createDataFrame([("A", "B", 5.0, 3.0), ("A", "C", 9.0, 1.0)], COLUMNS)).collect()
    assert {(r["inla"], round(r["fitted_moves"], 9), r["decay"]) for r in found} == {("B", 3.0, None), ("C", 1.0, None)}
    assert gravity_flows(spark.createDataFrame([], COLUMNS)).collect() == []


def test_impossible_totals_are_refused(spark):
    # Everybody takes the shorter way, which no finite decay explains.
    rows = [("A", "X", 1.0, 5.0), ("A", "Y", 100.0, 0.0), ("B", "X", 100.0, 0.0), ("B", "Y", 1.0, 5.0)]
    with pytest.raises(NotConverged):
        gravity_flows(spark.createDataFrame(rows, COLUMNS)).collect()
