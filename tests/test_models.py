"""Held-out and brute-force checks for the estimating jobs, on the scale tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from popflow.operators import models, quality
from popflow.plans import jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rates_beat_the_overall_rate_on_held_out_people(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.1")
    people = models.people_at_risk(
        jobs.raw_snapshots(spark, sf), jobs.curated_deaths(spark, sf), jobs.curated_status(spark, sf)
    ).cache()
    held_out = F.xxhash64("person_id") % 5 == 0
    train, test = people.where(~held_out), people.where(held_out)
    scored = models.score_people(test, models.fit_emigration_rates(train))
    assert scored.count() == test.count()
    overall = train.agg(F.avg("emigrated")).first()[0]
    baseline = test.select("person_id", "area", F.lit(overall).alias("p_emigrate"))
    assert models.log_loss(scored, test) < models.log_loss(baseline, test)
    people.unpersist()


def test_every_person_at_risk_gets_a_chance(spark, sf):
    out = jobs.migration_rate_model(spark, sf)
    ps = [r["p_emigrate"] for r in out.collect()]
    assert ps and all(0.0 <= p <= 1.0 for p in ps)
    assert out.count() == out.select("person_id", "area").distinct().count()


def test_bootstrap_interval_matches_binomial_spread(spark):
    # Made-up band counts: one large group where the normal approximation is good.
    records = spark.createDataFrame(
        [(i, "A", "emigrant", 20 + (i % 3) * 10, "complete") for i in range(3000)],
        "person_id bigint, area string, status string, age int, migrant_data_status string",
    )
    out = [r for r in models.bootstrap_profile_intervals(records, replicates=2000).collect() if r["source"] == "SWD"]
    assert len(out) == 3
    for r in out:
        p, n = r["prop"], 3000
        se = math.sqrt(p * (1 - p) / n)
        assert r["prop_lo"] < p < r["prop_hi"]
        assert (r["prop_hi"] - r["prop_lo"]) == pytest.approx(2 * 1.96 * se, rel=0.15)


def test_approximate_distinct_persons_within_five_percent(spark, sf):
    raw = jobs.raw_snapshots(spark, sf)
    approx = quality.approx_distinct_persons(raw)
    exact = raw.groupBy("area", "attribute_period").agg(F.countDistinct("person_id").alias("exact"))
    rows = approx.join(exact, ["area", "attribute_period"]).collect()
    assert rows and all(abs(r["approx_persons"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_approximate_quantiles_within_rank_error(spark, sf):
    moves = jobs.person_movements(spark, sf)
    got = {(r["area"], r["status"]): r for r in quality.approx_migrant_age_quantiles(moves).collect()}
    mig = moves.where(F.col("status").isin("immigrant", "emigrant") & F.col("age").isNotNull())
    ages = {}
    for r in mig.select("area", "status", "age").collect():
        ages.setdefault((r["area"], r["status"]), []).append(r["age"])
    for key, values in ages.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for p, name in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            target = math.ceil(p * n)
            q = got[key][name]
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_scoring_the_fitted_people_needs_only_the_finest_cells(spark, sf):
    people = models.people_at_risk(jobs.raw_snapshots(spark, sf), jobs.curated_deaths(spark, sf), jobs.curated_status(spark, sf))
    rates = models.fit_emigration_rates(people)
    full = sorted(tuple(r) for r in models.score_people(people, rates).collect())
    fast = sorted(tuple(r) for r in models.score_people(people, rates, fitted=True).collect())
    assert fast == full
    assert all(r[-1] is not None for r in fast)
