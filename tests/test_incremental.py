"""Incremental writes and page links on small rows made for the tests."""

import datetime as dt
import shutil

import numpy as np
import pytest
from popflow.sources.pages import dataset_links
from popflow.sources.tables import SNAPSHOT_SCHEMA, SchemaMismatch
from popflow.streaming import upsert

SEEN = dt.datetime(2023, 2, 1)


def extract(spark, *rows):
    """Registry rows of (month, person)."""
    return spark.createDataFrame([(m, p, "A", "QP1", dt.date(1990, 1, 1), 33, "CS1", SEEN) for m, p in rows], SNAPSHOT_SCHEMA)


def test_late_row_that_empties_a_month_clears_its_series(spark, tmp_path):
    curated, series = str(tmp_path / "curated"), str(tmp_path / "series")
    deaths = spark.createDataFrame([], "person_id long, death_date date")
    before, after = dt.date(2022, 1, 1), dt.date(2023, 1, 1)
    upsert.merge_snapshots(spark, extract(spark, (before, 1), (before, 2), (after, 2)), curated)
    upsert.refresh_series(spark, curated, deaths, series, [after])
    assert [(r["event"], r["num_people"]) for r in upsert.read_series(spark, series).where("num_people > 0").collect()] == [("emigrations", 1)]
    upsert.merge_snapshots(spark, extract(spark, (after, 1)), curated)
    upsert.refresh_series(spark, curated, deaths, series, [after])
    assert upsert.read_series(spark, series).where("num_people > 0").count() == 0


def test_merge_that_stops_while_it_replaces_a_month_loses_no_rows(spark, tmp_path, monkeypatch):
    curated, month, write = str(tmp_path / "curated"), dt.date(2023, 1, 1), upsert.write_table
    upsert.merge_snapshots(spark, extract(spark, (month, 1)), curated)

    def stop(rows, path, *args, **kwargs):
        if path != curated:
            return write(rows, path, *args, **kwargs)
        shutil.rmtree(tmp_path / "curated" / "attribute_period=2023-01-01")
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "write_table", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert.merge_snapshots(spark, extract(spark, (month, 2)), curated)
    monkeypatch.setattr(upsert, "write_table", write)
    upsert.merge_snapshots(spark, extract(spark, (month, 2)), curated)
    assert sorted(r["person_id"] for r in upsert.read_curated(spark, curated).collect()) == [1, 2]
    assert [p.name for p in tmp_path.iterdir()] == ["curated"]


def test_each_ingest_keeps_its_quarantine(spark, tmp_path):
    for month in (1, 2):
        extract(spark, (dt.date(2023, month, 2), month)).write.parquet(str(tmp_path / f"raw{month}"))
        upsert.ingest_snapshots(spark, str(tmp_path / f"raw{month}"), str(tmp_path / "curated"), str(tmp_path / "bad"))
    assert sorted(r["person_id"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == [1, 2]


def test_one_incomplete_file_is_refused(spark, tmp_path):
    rows = extract(spark, (dt.date(2023, 1, 1), 1))
    rows.write.parquet(str(tmp_path / "raw"))
    rows.drop("practice_code").write.mode("append").parquet(str(tmp_path / "raw"))
    with pytest.raises(SchemaMismatch, match="practice_code"):
        upsert.ingest_snapshots(spark, str(tmp_path / "raw"), str(tmp_path / "curated"))
    assert not (tmp_path / "curated").exists()


@pytest.mark.parametrize(
    ("html", "links"),
    [
        ('<a data-href="x.xlsx" href="y.pdf">', 0),
        ("<a href=/x.xlsx>", 1),
        ("""<a href="/it's x.xlsx">""", 1),
        ('<a title="a > b" href="/x.xlsx">', 1),
        ('<!-- <a href="/x.xlsx"> --> <A HREF = "/x.xlsx">', 1),
    ],
)
def test_links_of_valid_html(spark, html, links):
    pages = spark.createDataFrame([(1, "http://host", html)], "page_id long, url string, html string")
    assert dataset_links(pages, name="x").first()["n_links"] == links
