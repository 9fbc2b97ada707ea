"""Hand-worked cases for the library's operators, built from small rows in the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from popflow.functions import columns as C
from popflow.operators import compare, density, flows, movements, registry
from popflow.sources import registry as curation

D = dt.date
TS = dt.datetime

SNAP_SCHEMA = (
    "attribute_period date, person_id bigint, area string, practice_code string, birth_date date, "
    "age int, state_name string, extracted_at timestamp"
)
COMBINED_SCHEMA = "year int, event string, age string, area string, num_people double, source string, age_num double"


def snaps(spark, rows):
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def row(period, pid, area, practice="P1", birth=D(1980, 1, 1), age=40, state="CS1", at=None):
    return (period, pid, area, practice, birth, age, state, at or TS(period.year, period.month, 5))


T0, T1 = D(2022, 6, 1), D(2023, 6, 1)


def test_curation_keeps_latest_extraction_and_breaks_ties(spark):
    rows = [
        row(T1, 1, "X", "P2", at=TS(2023, 6, 5)),
        row(T1, 1, "X", "P9", at=TS(2023, 7, 5)),  # later re-extraction wins
        row(T1, 2, "X", None, at=TS(2023, 6, 5)),
        row(T1, 2, "X", "P5", at=TS(2023, 6, 5)),  # same time: smallest practice, NULL last
        row(T1, 2, "X", "P7", at=TS(2023, 6, 5)),
        row(T1, 3, "X", "P1"),
        row(T1, 3, "X", "P1"),  # exact repeat counts once
        row(D(2023, 6, 2), 4, "X"),  # not a month start: quarantined
    ]
    out = {r["person_id"]: r["practice_code"] for r in curation.curate_snapshots(snaps(spark, rows)).collect()}
    assert out == {1: "P9", 2: "P5", 3: "P1"}


def test_quarantine_reasons_in_order(spark):
    from popflow.operators.quality import quarantine_snapshot_rows

    rows = [
        row(D(2023, 6, 2), 1, "X", birth=D(2024, 1, 1)),
        row(T1, 2, "X", birth=D(2024, 1, 1), age=130),
        row(T1, 3, "X", age=130),
        row(T1, 4, "X", birth=None, age=None),
    ]
    got = sorted((r["person_id"], r["reason"]) for r in quarantine_snapshot_rows(snaps(spark, rows)).collect())
    assert got == [(1, "period_not_month_start"), (2, "birth_after_period"), (3, "age_out_of_range")]


def _movements(spark, min_age=0):
    rows = [
        row(T0, 1, "X"), row(T1, 1, "X", age=41),  # stayer
        row(T0, 2, "X"), row(T1, 2, "Y", age=41),  # moved X -> Y
        row(T0, 3, "X", age=90),  # died in the period
        row(T1, 4, "Y", birth=D(2023, 1, 1), age=0),  # born in the period
        row(T0, 5, "X", age=16), row(T1, 5, "X", age=17),  # turns 17 while staying
        row(T0, 6, "Y"),  # left, no death
        row(T1, 7, "X", birth=D(2000, 1, 1), age=23),  # arrived
    ]
    deaths = spark.createDataFrame(
        [(3, D(2023, 2, 1), TS(2023, 2, 10)), (6, D(2021, 1, 1), TS(2021, 1, 5))],
        "person_id bigint, death_date date, registered_at timestamp",
    )
    deaths = curation.curate_deaths(deaths)
    return movements.person_movements(snaps(spark, rows), deaths, T1, 12, min_age)


def test_person_movements_classifies_every_status(spark):
    got = {(r["person_id"], r["area"]): (r["status"], r["age"]) for r in _movements(spark).collect()}
    assert got == {
        (1, "X"): ("stayer", 41),
        (2, "X"): ("emigrant", 40),
        (2, "Y"): ("immigrant", 41),
        (3, "X"): ("death", 90),
        (4, "Y"): ("birth", 0),
        (5, "X"): ("stayer", 17),
        (6, "Y"): ("emigrant", 40),
        (7, "X"): ("immigrant", 23),
    }


def test_min_age_applies_after_classifying(spark):
    got = {(r["person_id"], r["status"]) for r in _movements(spark, min_age=17).collect()}
    assert (5, "stayer") in got
    assert all(s != "immigrant" or p != 5 for p, s in got)
    assert (4, "birth") not in got


def test_coverage_flag_uses_the_opposite_month(spark):
    rows = [
        row(T0, 1, "X", "PA"), row(T1, 1, "Y", "PB"),
        row(T0, 2, "X", "PC"),
        row(T1, 3, "X", "PD"),
    ]
    status = spark.createDataFrame(
        [
            (T1, "PA", "A", "Missing", "M"),  # emigrant practice at t1: flags person 1 leaving X
            (T0, "PB", "B", "Submitted", "S"),  # immigrant practice at t0: keeps person 1 arriving in Y
            (T0, "PC", "C", "Closed", "C"),  # wrong month for an emigrant: ignored
            (T0, "PD", "D", "Closed", "C"),  # immigrant practice at t0: flags person 3
        ],
        "period date, practice_code string, practice_name string, status_desc string, status_code string",
    )
    deaths = spark.createDataFrame([], "person_id bigint, death_date date, registered_at timestamp")
    rec = movements.migrant_records(snaps(spark, rows), curation.curate_deaths(deaths), status, T1, 12, 17)
    got = {(r["person_id"], r["area"]): r["migrant_data_status"] for r in rec.collect()}
    assert got == {(1, "X"): "missing", (1, "Y"): "complete", (2, "X"): "complete", (3, "X"): "missing"}


def test_balance_holds_on_built_rows(spark):
    deaths = spark.createDataFrame(
        [(3, D(2023, 2, 1), TS(2023, 2, 10))], "person_id bigint, death_date date, registered_at timestamp"
    )
    rows = [row(T0, 1, "X"), row(T1, 1, "X"), row(T0, 2, "X"), row(T1, 2, "Y"), row(T0, 3, "X"),
            row(T1, 4, "Y", birth=D(2023, 1, 1), age=0)]
    bal = registry.registry_balance_check(snaps(spark, rows), curation.curate_deaths(deaths), T1, 12)
    assert all(r["residual"] == 0 for r in bal.collect())


def combined_rows(spark, ages, counts, area="A", event="emigrations", source="S"):
    rows = [(2023, event, a, area, float(c), source, C_age(a)) for a, c in zip(ages, counts)]
    return spark.createDataFrame(rows, COMBINED_SCHEMA)


def C_age(label):
    return 90.0 if label == "90+" else float(label)


def test_age_profile_example(spark):
    df = combined_rows(spark, ["05", "16", "17", "89", "90+"], [7, 3, 10, 20, 10])
    got = {r["age"]: r["prop"] for r in compare.age_profile(df).collect()}
    assert got == pytest.approx({"17": 0.25, "89": 0.5, "90+": 0.25})


def test_share_is_null_for_a_group_with_a_null(spark):
    rows = [(2023, "emigrations", "20", "A", None, "S", 20.0), (2023, "emigrations", "21", "A", 3.0, "S", 21.0)]
    df = spark.createDataFrame(rows, COMBINED_SCHEMA)
    assert [r["prop"] for r in compare.age_profile(df).collect()] == [None, None]


def test_bandwidth_and_density_example(spark):
    df = combined_rows(spark, ["20", "30", "40", "50", "60"], [2.5, 3.5, 1.2, 0.4, 2.0])
    bw = density.density_bandwidth(df).collect()[0]
    assert bw["n"] == 9
    assert bw["sd"] == pytest.approx(15.092309, abs=1e-6)
    assert (bw["q1"], bw["q3"]) == (30.0, 40.0)
    assert bw["bandwidth"] == pytest.approx(4.328020, abs=1e-6)
    dens = density.age_density(df, area="A", event="emigrations", points=5).orderBy("grid_no").collect()
    assert [r["x"] for r in dens] == [20.0, 30.0, 40.0, 50.0, 60.0]
    assert [r["density"] for r in dens] == pytest.approx([0.023323, 0.043097, 0.013082, 0.002130, 0.020484], abs=1e-6)


def test_density_on_weights_equals_density_on_expanded_rows(spark):
    weighted = combined_rows(spark, ["20", "25", "33"], [3, 1, 2])
    expanded = combined_rows(spark, ["20", "20", "20", "25", "33", "33"], [1] * 6)
    a = [r["density"] for r in density.age_density(weighted, "A", points=16).orderBy("grid_no").collect()]
    b = [r["density"] for r in density.age_density(expanded, "A", points=16).orderBy("grid_no").collect()]
    assert a == pytest.approx(b, rel=1e-12)


def test_suppressed_and_percent_labels(spark):
    df = spark.createDataFrame([(0.05,), (0.0625,), (0.25,), (0.049,), (None,)], "p double")
    got = [r[0] for r in df.select(C.suppressed_label("p")).collect()]
    assert got == ["5%", "6.2%", "25%", None, None]
    got = [r[0] for r in spark.createDataFrame([(0.176,), (0.25,)], "p double").select(C.percent_label("p")).collect()]
    assert got == ["17.6%", "25.0%"]
    got = [r[0] for r in spark.createDataFrame([(3450.0,), (3550.0,)], "c double").select(C.count_label("c")).collect()]
    assert got == ["3,400", "3,600"]


def test_band_profile_stack_midpoints(spark):
    df = combined_rows(spark, ["17", "35", "90+"], [1, 2, 1])
    rows = compare.band_profile(df).collect()
    top = max(rows, key=lambda r: C_band_lo(r["age_num_group"]))
    assert top["stack_mid"] + top["prop"] / 2 == pytest.approx(1.0)
    assert sum(r["prop"] for r in rows) == pytest.approx(1.0)


def C_band_lo(band):
    return int(band.split("-")[0].rstrip("+"))


OD_SCHEMA = "outla string, inla string, sex string, age_0 double, age_1 double"


def test_od_long_flows_and_shares_example(spark):
    od = spark.createDataFrame(
        [("A", "B", "F", 10.0, 20.0), ("A", "X", "F", 30.0, 0.0), ("A", "Y", "F", 15.0, 25.0),
         ("X", "A", "F", 5.0, 5.0), ("Y", "B", "F", 20.0, 10.0), ("X", "Y", "F", 99.0, 99.0)],
        OD_SCHEMA,
    )
    lookup = spark.createDataFrame([("Area A", "A"), ("Area B", "B")], "lad_name string, lad_code string")
    long_rows = flows.od_long_flows(od, lookup).collect()
    assert len(long_rows) == 8
    got = {(r["outla_group"], r["inla_group"], r["age_group"]): r["count"] for r in long_rows}
    assert got[("A", "Other Internal", "age_0")] == 45 and got[("A", "Other Internal", "age_1")] == 25
    shares = {(r["outla_group"], r["inla_group"]): (r["count"], r["prop_out"]) for r in flows.flow_shares(od, lookup).collect()}
    assert shares == {
        ("A", "B"): (30.0, pytest.approx(0.3)),
        ("A", "Other Internal"): (70.0, pytest.approx(0.7)),
        ("Other Internal", "A"): (10.0, pytest.approx(0.25)),
        ("Other Internal", "B"): (30.0, pytest.approx(0.75)),
    }


def test_matrix_problems_block_flow_jobs(spark):
    od = spark.createDataFrame([("A", "A", "F", 1.0, 2.0), ("A", "B", "F", -1.0, None)], OD_SCHEMA)
    problems = {(r["outla"], r["inla"], r["problem"]): r["n_cells"] for r in flows.validate_od_moves(od).collect()}
    assert problems == {("A", "A", "self_flow"): 0, ("A", "B", "negative"): 1, ("A", "B", "null_cell"): 1}
    with pytest.raises(flows.MatrixProblem):
        flows.checked_od_moves(od)


def test_complete_grid_fills_observed_combinations(spark):
    counts = spark.createDataFrame(
        [("CS1", 20, "X", 2.0), (None, 21, "Y", 1.0)], "state_name string, age int, area string, num_people double"
    )
    grid = registry.complete_grid(counts, ("state_name", "age", "area"), "num_people").collect()
    assert len(grid) == 8
    assert sum(r["num_people"] for r in grid) == 3.0


def test_top_coding_and_padding(spark):
    df = spark.createDataFrame([(3,), (17,), (90,), (104,), (None,)], "age int")
    assert [r[0] for r in df.select(C.top_code_age("age")).collect()] == ["03", "17", "90+", "90+", None]
    labels = spark.createDataFrame([("7",), ("90+",), ("x",)], "a string")
    assert [r[0] for r in labels.select(C.age_number("a")).collect()] == [7.0, 90.0, None]


def test_recovered_absences_edge_cases(spark):
    from popflow.operators.quality import recovered_absences

    jan, feb, mar, apr = D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1), D(2023, 4, 1)
    rows = [
        row(jan, 1, "X", "P1"), row(mar, 1, "Y", "P1"),  # one-month gap at a missing practice: recovered
        row(jan, 2, "X", "P1"), row(feb, 2, "X", "P1"), row(mar, 2, "X", "P1"),  # present in February
        row(jan, 3, "X", "P1"), row(mar, 3, "X", "P2"),  # practice changed across the gap
        row(jan, 4, "X", "P1"), row(apr, 4, "X", "P1"),  # two-month gap
        row(jan, 5, "X", None), row(mar, 5, "X", None),  # no practice
        row(jan, 6, "X", "P3"), row(mar, 6, "X", "P3"),  # practice reported in February
        row(feb, 7, "X", "P1"), row(apr, 7, "X", "P1"),  # March status is Closed
    ]
    curated = curation.curate_snapshots(snaps(spark, rows))
    status = spark.createDataFrame(
        [
            ("Attributes", feb, "P1", "One", "Missing", "M"),
            ("Attributes", feb, "P3", "Three", "Complete", "C"),
            ("Attributes", mar, "P1", "One", "Closed", "X"),
        ],
        "dataset string, period date, practice_code string, practice_name string, status_desc string, status_code string",
    )
    got = sorted(tuple(r) for r in recovered_absences(curated, curation.curate_practice_status(status)).collect())
    assert got == [(1, feb, "P1", "X", "Missing"), (7, mar, "P1", "X", "Closed")]


def test_broadcast_hint_only_within_the_row_bound(spark, capsys):
    from popflow.sources.tables import broadcast_if_bounded

    facts = spark.createDataFrame([(i % 4, i) for i in range(40)], "k int, v int")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, name string")
    expected = sorted(facts.join(dim, "k", "left").collect())
    for bound, hinted in ((4, True), (3, False)):
        joined = facts.join(broadcast_if_bounded(dim, bound), "k", "left")
        assert sorted(joined.collect()) == expected
        joined.explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) is hinted


def test_row_numbers_are_dense_and_ordered_over_shuffled_input(spark):
    from popflow.operators.compare import number_rows

    base = spark.range(0, 4000).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 613).alias("k"),
        F.col("id"),
    )
    shuffled = base.repartition(7, "id")
    order = [F.col("k").asc_nulls_last(), F.col("id").asc()]
    rows = number_rows(shuffled, order, partitions=5).collect()
    assert sorted(r.position for r in rows) == list(range(1, 4001))
    by_position = [(r.k is None, r.k or 0, r.id) for r in sorted(rows, key=lambda r: r.position)]
    assert by_position == sorted(by_position)
