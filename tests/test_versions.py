"""The version table: any past state equals curating what was known, and late batches touch their months only."""

from __future__ import annotations

import datetime as dt
import os
import random

from popflow.sources.registry import curate_snapshots
from popflow.sources.tables import SNAPSHOT_SCHEMA
from popflow.sources.versions import add_versions, read_versions, registry_at, snapshot_versions


def extracts(spark, seed=1, how_many=400):
    """Invented extracts with repeated rows, rows that tie in time and one that isn't valid."""
    choose, rows = random.Random(seed), []
    for _ in range(how_many):
        month, at = dt.date(2023, choose.randint(1, 3), 1), dt.datetime(2023, 5, choose.randint(1, 6), 12)
        rows.append((month, choose.randrange(25), choose.choice("AB"), choose.choice(("P", "Q", None)), None, choose.choice((None, 30)), "S", at))
    rows += rows[:50] + [(dt.date(2023, 1, 2), 1, "A", "P", None, 30, "S", dt.datetime(2023, 5, 1))]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def contents(rows, columns):
    return sorted((tuple(r) for r in rows.select(*columns).collect()), key=str)


def test_any_past_state_equals_curating_what_was_known(spark):
    raw = extracts(spark)
    versions = snapshot_versions(raw).cache()
    for day in range(1, 8):
        known_at = dt.datetime(2023, 5, day, 12)
        known = curate_snapshots(raw.where(raw["extracted_at"] <= known_at))
        assert contents(registry_at(versions, known_at), known.columns) == contents(known, known.columns)


def test_batches_in_any_order_give_one_table(spark, tmp_path):
    raw, target = extracts(spark), str(tmp_path / "versions")
    early = raw["attribute_period"] < dt.date(2023, 3, 1)
    add_versions(spark, raw.where(~early | (raw["person_id"] > 12)), target)
    march = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(target) if "2023-03" in d for f in files}
    for _ in range(2):  # the same late batch twice
        assert len(add_versions(spark, raw.where(early), target)) == 2
    whole = snapshot_versions(raw)
    assert contents(read_versions(spark, target), whole.columns) == contents(whole, whole.columns)
    assert march == {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(target) if "2023-03" in d for f in files}
    assert add_versions(spark, raw.limit(0), target) == []
