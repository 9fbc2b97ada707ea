"""Hand-worked cases of the repaired panel, arrivals that stay, revised counts, sheet headers and refreshes."""

from __future__ import annotations

import datetime as dt

import pytest

from popflow.operators.panel import arrival_retention, repaired_panel, stay_lengths
from popflow.operators.registry import revision_history
from popflow.plans import refresh
from popflow.sources.tables import DEATHS_SCHEMA, SNAPSHOT_SCHEMA, SchemaMismatch
from popflow.sources.workbooks import header_check, require_headers


def day(month, year=2023, at=1):
    return dt.date(year, month, at)


def snapshots(spark, rows):
    """Snapshot rows from (month, person, area, practice, birth date, extraction time or None)."""
    full = [
        {"attribute_period": m, "person_id": p, "area": a, "practice_code": c, "birth_date": b, "age": 30, "state_name": "S",
         "extracted_at": e or dt.datetime(m.year, m.month, 5)}
        for m, p, a, c, b, e in rows
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in SNAPSHOT_SCHEMA) for r in full], SNAPSHOT_SCHEMA)


@pytest.fixture(scope="module")
def status(spark):
    rows = [("P", day(m), s) for m, s in ((2, "Missing"), (3, "Closed"), (5, "Received"))]
    return spark.createDataFrame(rows, "practice_code string, period date, status_desc string")


def test_gaps_are_carried_only_if_the_practice_was_silent_throughout(spark, status):
    born = day(3, 1990)
    rows = [(day(m), 1, "A", "P", born, None) for m in (1, 4, 6)]  # February and March are explained, May isn't
    rows += [(day(1), 2, "A", "P", None, None), (day(4), 2, "A", "Q", None, None)]  # another practice afterwards
    rows += [(day(1), 3, "A", None, None, None), (day(4), 3, "A", None, None, None)]
    rows += [(day(1), 4, "A", "P", None, None), (day(5), 4, "A", "P", None, None)]  # April was reported
    panel = repaired_panel(snapshots(spark, rows), status).collect()
    assert sum(not r["is_carried"] for r in panel) == len(rows)
    carried = {(r["person_id"], r["attribute_period"].month, r["age"]) for r in panel if r["is_carried"]}
    assert carried == {(1, 2, 32), (1, 3, 33)}


def test_arrivals_and_how_long_they_stay(spark, status):
    rows = [(day(m), 1, "A", "P", None, None) for m in (1, 2, 5)]  # there from the start
    rows += [(day(m), 2, "A", "P", None, None) for m in (2, 4)]  # arrives, leaves and returns
    rows += [(day(2), 3, "A", "P", day(1, at=20), None)]  # a newborn
    rows += [(day(2), 4, "A", "P", day(1), None)]  # born a whole month before
    rows += [(day(4), 5, "A", "P", None, None)]  # the practice was closed in March
    panel = snapshots(spark, rows)
    found = [tuple(r) for r in arrival_retention(panel, status).sort("months_since").collect()]
    assert found == [("A", day(2), n, 2, k, k / 2) for n, k in enumerate((2, 0, 1, 0))]


def test_stays_end_by_leaving_or_dying_or_are_cut_off(spark, status):
    rows = [(day(1), 9, "A", "P", None, None), (day(7), 9, "A", "P", None, None)]  # the panel runs from January to July
    rows += [(day(m), 1, "A", "Q", None, None) for m in (5, 6)]  # leaves in July
    rows += [(day(5), 2, "A", "Q", None, None)]  # dies in June
    rows += [(day(m), 3, "A", "Q", None, None) for m in (5, 6, 7)]  # still there
    rows += [(day(m), 4, "A", "Q", None, None) for m in (5, 7)]  # leaves in June and returns
    silent = status.union(spark.createDataFrame([("R", day(6), "Missing")], status.schema))
    rows += [(day(5), 5, "A", "R", None, None), (day(5), 6, "A", "R", None, None)]  # nobody knows about 5 in June; 6 is dead
    deaths = spark.createDataFrame([(2, day(6)), (6, day(5, at=20)), (1, day(8))], "person_id long, death_date date")
    found = [tuple(r) for r in stay_lengths(snapshots(spark, rows), deaths, silent).sort("months_since").collect()]
    assert [r[:6] for r in found] == [("A", "30-39", 1, 5, 1, 2), ("A", "30-39", 2, 2, 1, 0)]
    assert [r[6:] for r in found] == [pytest.approx((0.4, 0.2, 0.4)), pytest.approx((0.2, 0.4, 0.4))]


def test_counts_as_they_were_known(spark):
    rows = [(day(6, 2022), 1, "A", "P", None, None), (day(6), 2, "A", "P", None, dt.datetime(2023, 8, 1))]
    deaths = [{"person_id": 1, "death_date": day(1), "registered_at": dt.datetime(2023, 7, 31, 23)}]
    deaths = spark.createDataFrame([tuple(r[f.name] for f in DEATHS_SCHEMA) for r in deaths], DEATHS_SCHEMA)
    found = {tuple(r) for r in revision_history(snapshots(spark, rows), deaths, day(6), vintages=3).collect()}
    assert found == {
        (day(7), "A", "emigrations", 1), (day(8), "A", "deaths", 1), (day(9), "A", "deaths", 1), (day(9), "A", "immigrations", 1),
    }


def test_changed_headers_are_named_and_refused(spark):
    headers = ["LAD code", "LAD name", "Sex", "Age [note 6]", "Mid-year", "Population average (mean) [note 3] [note 4]"]
    cells = [("f", "1", 3, i, h) for i, h in enumerate(headers, 1)]
    cells = spark.createDataFrame(cells, "file string, sheet string, row_no int, col_no int, value string")
    found = {(r["sheet"], r["name"]): (r["status"], r["col_no"]) for r in header_check(cells).collect()}
    assert found["1", "age_note_5"] == ("missing", None) and found["1", "age_note_6"] == ("unexpected", 4)
    assert found["1", "mid_year"] == ("found", 5) and found["2", "live_births"] == ("missing", None) and len(found) == 31
    with pytest.raises(SchemaMismatch, match="f 1 age_note_5"):
        require_headers(cells)


def test_a_failed_refresh_leaves_the_earlier_set(spark, data_dir, tmp_path, monkeypatch):
    tables, output = f"{data_dir}/sf0.001", str(tmp_path)
    summary = {tuple(r) for r in refresh.refresh_comparison(spark, tables, output).collect()}
    profile = refresh.read_refreshed(spark, output, "band_profile")
    people = {r["event"]: r["n"] for r in profile.groupBy("event").count().withColumnRenamed("count", "n").collect()}
    assert people == {event: n for name, event, n, _ in summary if name == "band_profile"}

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh.compare, "band_profile", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_comparison(spark, tables, output)
    assert refresh.read_refreshed(spark, output, "band_profile").inputFiles() == profile.inputFiles()
