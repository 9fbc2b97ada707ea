"""Checks between sources on hand-worked rows."""

import datetime as dt

from popflow.operators import compare, flows, models, movements, quality
from popflow.sources.tables import SNAPSHOT_SCHEMA

JUNE, BEFORE, SEEN = dt.date(2023, 6, 1), dt.date(2022, 6, 1), dt.datetime(2023, 7, 1)


def extract(spark, *rows):
    """Registry rows of (month, person, area, practice)."""
    return spark.createDataFrame([(m, p, a, q, dt.date(1990, 1, 1), 33, "CS1", SEEN) for m, p, a, q in rows], SNAPSHOT_SCHEMA)


def no_deaths(spark):
    return spark.createDataFrame([], "person_id long, death_date date")


def test_birthday_on_the_snapshot_day_counts(spark):
    born = [dt.date(1990, 6, 1), dt.date(1990, 6, 2), None]
    rows = [(JUNE, i, "A", "Q", b, 33, "CS1", SEEN) for i, b in enumerate(born)]
    found = quality.age_consistency(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), "feed").orderBy("person_id").collect()
    assert [(r["implied_age"], r["age_check"]) for r in found] == [(33, "agrees"), (32, "disagrees"), (None, "unknown")]


def test_migrants_are_traced_to_either_registry(spark):
    own = extract(spark, (BEFORE, 1, "A", "Q"), (JUNE, 1, "B", "Q"), (BEFORE, 2, "A", "Q"), (BEFORE, 3, "A", "Q"), (JUNE, 4, "A", "Q"))
    other = extract(spark, (JUNE, 2, "N", "X"), (JUNE, 4, "N", "X"))
    found = movements.traced_migrations(own, no_deaths(spark), other).collect()
    assert {(r["area"], r["status"], r["place"], r["other_area"]): (r["n_people"], round(r["share"], 3)) for r in found} == {
        ("A", "emigrant", "region", "B"): (1, 0.333),
        ("A", "emigrant", "neighbour", "N"): (1, 0.333),
        ("A", "emigrant", "untraced", None): (1, 0.333),
        ("B", "immigrant", "region", "A"): (1, 1.0),
        ("A", "immigrant", "untraced", None): (1, 1.0),
    }


def test_moves_by_distance_count_ties_together(spark):
    od = spark.createDataFrame([("a", "b", "F", 6.0), ("a", "c", "F", 1.0), ("a", "c", "M", 2.0), ("a", "d", "F", 1.0), ("a", "x", "F", None)], "outla string, inla string, sex string, age_0 double")
    pairs = spark.createDataFrame([("a", "b", 10.0, True), ("a", "c", 20.0, False), ("a", "d", 20.0, False), ("a", "e", 5.0, True)], "outla string, inla string, distance_km double, adjacent boolean")
    found = {r["inla"]: (r["moves"], r["prop_out"], r["prop_within"]) for r in flows.flow_distance_decay(od, pairs).collect()}
    assert found == {"b": (6.0, 0.6, 0.6), "c": (3.0, 0.3, 1.0), "d": (1.0, 0.1, 1.0), "e": (0.0, 0.0, 0.0), "x": (None, None, None)}


def test_adjustment_that_closes_half_the_gap(spark):
    rows = [(2023, "emigrations", "20", "A", n, s, 20) for n, s in ((100.0, "ONS"), (140.0, "SWD"), (120.0, compare.ADJUSTED))]
    combined = spark.createDataFrame(rows, "year int, event string, age string, area string, num_people double, source string, age_num int")
    found = compare.source_gap_report(combined).orderBy("position").collect()
    assert [(r["position"], r["source"], r["gap"], r["gap_left"]) for r in found] == [
        (1, "SWD", 40.0, 1.0), (2, compare.ADJUSTED, 20.0, 0.5), (3, "ONS", 0.0, 0.0)
    ]


def test_population_ratio_changes_from_year_to_year(spark):
    events = spark.createDataFrame([(2022, "population", "1", "A", 4.0), (2023, "population", "1", "A", 2.0), (2023, "births", "0", "A", 9.0)], "year int, event string, age string, area string, num_people double")
    rows = extract(spark, (BEFORE, 1, "A", "Q"), (JUNE, 1, "A", "Q"), (JUNE, 1, "A", "Q"), (JUNE, 2, "B", "Q"))
    found = compare.population_trend(events, rows).orderBy("year").collect()
    assert [(r["year"], r["registry"], r["ratio"], r["ratio_change"]) for r in found] == [(2022, 1, 0.25, None), (2023, 1, 0.5, 0.25)]


def test_practice_that_did_not_report_says_nothing_about_emigration(spark):
    rows = [(BEFORE, p, "A", q) for p, q in ((1, "Q1"), (2, "Q1"), (3, "Q2"), (4, "Q2"))]
    own = extract(spark, *rows, (JUNE, 1, "A", "Q1"), (JUNE, 5, "A", "Q2"))
    status = spark.createDataFrame([(JUNE, "Q2", "Missing", "M")], "period date, practice_code string, status_desc string, status_code string")
    known = models.people_at_risk(own, no_deaths(spark), status, None)
    assert {r["person_id"]: r["emigrated"] for r in known.collect()} == {1: 0, 2: 1}
    scored = {r["person_id"]: r["p_emigrate"] for r in models.migration_rate_model(own, no_deaths(spark), status).collect()}
    assert scored == {1: 0.5, 5: 0.5}
