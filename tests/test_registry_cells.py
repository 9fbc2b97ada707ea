"""The single-pass registry tables equal the tables built by their separate passes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from popflow.operators import movements, registry
from popflow.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


EVENT_COLS = ("event", "state_name", "age", "num_people", "area", "year")
ADJUSTED_COLS = ("event", "state_name", "age", "area", "num_people", "year", "method")


def _inputs(spark, tables_dir):
    return (
        jobs.raw_snapshots(spark, tables_dir),
        jobs.curated_deaths(spark, tables_dir),
        jobs.curated_status(spark, tables_dir),
    )


def _separate_events(snaps, deaths, uplift):
    pop = registry.registry_population(snaps, jobs.T1, uplift)
    flows = registry.registry_event_counts(snaps, deaths, jobs.T1, jobs.MONTHS, uplift)
    return pop.unionByName(flows).withColumn("year", F.lit(2023))


@pytest.mark.parametrize("uplift", [1.0, 1.1])
def test_registry_events_equal_population_and_flows(spark, tables_dir, uplift):
    snaps, deaths, _ = _inputs(spark, tables_dir)
    got = registry.registry_events(snaps, deaths, jobs.T1, jobs.MONTHS, uplift)
    assert _rows(got, EVENT_COLS) == _rows(_separate_events(snaps, deaths, uplift), EVENT_COLS)


def test_registry_sources_equal_separate_jobs(spark, tables_dir):
    snaps, deaths, status = _inputs(spark, tables_dir)
    events, adjusted = registry.registry_sources(snaps, deaths, status, jobs.T1, jobs.MONTHS)
    assert _rows(events, EVENT_COLS) == _rows(_separate_events(snaps, deaths, 1.0), EVENT_COLS)
    records = movements.migrant_records(snaps, deaths, status, jobs.T1, jobs.MONTHS)
    expected = registry.adjusted_migrations(records, jobs.T1)
    assert _rows(adjusted, ADJUSTED_COLS) == _rows(expected, ADJUSTED_COLS)
    assert dict(adjusted.dtypes)["num_people"] == "bigint"
