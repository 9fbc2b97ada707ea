"""Inputs for the population model learned from the registry: yearly emigration chances per person,
and resampling intervals for the registry's age-band migration shares.

Emigration chances are smoothed rates in a hierarchy of cells: area, then five-year age band, then
segment, then practice. Each cell's rate is shrunk toward its parent's rate by a
prior worth ``prior_weight`` people, so thin cells (a small practice, a rare age) borrow strength
from their parents and large cells keep their own rate. Every level is a grouped aggregate of the
level below, and the finest cells are joined back to the people at risk; no group ever holds
person rows.

The intervals use the Poisson bootstrap: resampling people with replacement is replaced by giving
each person a Poisson(1) weight per replicate, so a band's replicate count is a Poisson draw with
mean equal to its count. Replicates are drawn per (area, event, source) from the band counts alone,
so the work is bounded by bands times replicates and never by the number of people.
"""

from __future__ import annotations

import datetime as dt
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popflow.functions.columns import NOT_REPORTING, decade_band, five_year_band, safe_share
from popflow.operators.compare import ADJUSTED, REGISTRY
from popflow.operators.movements import attach_site_status, movements_from_pairs, paired_months, paired_months_all
from popflow.sources.registry import as_date, curate_snapshots
from popflow.sources.tables import broadcast_if_bounded, materialise

# The replicate draws run on the executors with this module's code shipped alongside.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell's own rate counts fully only once it holds many more people than this.
PRIOR_WEIGHT = 100.0
MISSING_KEY = "(missing)"

# Levels of the rate hierarchy, coarsest first; each adds keys to the one before.
LEVELS = (
    ("area",),
    ("area", "age_band"),
    ("area", "age_band", "state_key"),
    ("area", "age_band", "state_key", "practice_key"),
)


def people_at_risk(
    snapshots: DataFrame, deaths: DataFrame, status: DataFrame, t1: dt.date | str | None = "2023-06-01", months: int = 12
) -> DataFrame:
    """People registered at t0 who did not die by t1, with ``emigrated`` 1 if they left their area.

    People whose practice did not report at t1 are left out: whether they stayed is unknown. Age, segment
    and practice are those at t0. Without a ``t1``, every month that has one ``months`` earlier is used, and a
    person counts once for each.
    """
    pairs = paired_months_all(snapshots, months) if t1 is None else paired_months(snapshots, t1, months)
    pairs = pairs.where(F.col("r0").isNotNull())
    moves = movements_from_pairs(pairs, deaths, 0, keep_t0=True)
    from_t0 = moves.where(F.col("status").isin("stayer", "emigrant", "death"))
    flagged = attach_site_status(from_t0, status)
    reported = ~F.coalesce(F.col("emigrant_status_desc").isin(*NOT_REPORTING), F.lit(False))
    out = flagged.where((F.col("status") != "death") & reported).select(
        "person_id",
        "area",
        F.col("age_t0").alias("age"),
        F.col("state_t0").alias("state_name"),
        F.col("emigrant_practice_code").alias("practice_code"),
        (F.col("status") == "emigrant").cast("int").alias("emigrated"),
    )
    return out


def _keyed(people: DataFrame) -> DataFrame:
    return people.select(
        "*",
        F.coalesce(five_year_band("age"), F.lit(MISSING_KEY)).alias("age_band"),
        F.coalesce(F.col("state_name"), F.lit(MISSING_KEY)).alias("state_key"),
        F.coalesce(F.col("practice_code"), F.lit(MISSING_KEY)).alias("practice_key"),
    )


def fit_emigration_rates(people: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> list[DataFrame]:
    """Smoothed yearly emigration rates at every level of the hierarchy, coarsest first.

    Each level's table holds its keys with ``n_at_risk``, ``n_emigrated`` and ``rate``; a cell's
    rate is ``(emigrated + prior_weight * parent rate) / (at risk + prior_weight)``. The finest
    cells (bounded by areas, bands, segments and practices) are counted once and saved, since every
    level is summed from them.
    """
    finest = LEVELS[-1]
    cells = materialise(
        _keyed(people).groupBy(*finest).agg(F.count(F.lit(1)).alias("n"), F.sum("emigrated").alias("e"))
    )
    total = cells.agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
    parent = total.select(safe_share(F.col("e").cast("double"), F.col("n")).alias("rate"), F.lit(1).alias("_one"))
    parent_keys: tuple[str, ...] = ()
    tables = []
    for level in LEVELS:
        agg = cells.groupBy(*level).agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
        if parent_keys:
            joined = agg.join(parent.select(*parent_keys, F.col("rate").alias("parent_rate")), list(parent_keys))
        else:
            # The overall rate is a one-row table.
            joined = agg.withColumn("_one", F.lit(1)).join(
                F.broadcast(parent.withColumnRenamed("rate", "parent_rate")), "_one"
            )
        shrunk = (F.col("e") + F.lit(prior_weight) * F.col("parent_rate")) / (F.col("n") + F.lit(prior_weight))
        parent = joined.select(
            *level,
            F.col("n").cast("long").alias("n_at_risk"),
            F.col("e").cast("long").alias("n_emigrated"),
            shrunk.alias("rate"),
        )
        tables.append(parent)
        parent_keys = level
    return tables


def score_people(people: DataFrame, rates: list[DataFrame], fitted: bool = False) -> DataFrame:
    """Each person's yearly emigration chance: the rate of the deepest cell seen when fitting.

    A person in a cell the fit never saw (a new practice, say) takes the rate of its parent cell,
    and so on up to the area. ``fitted`` says the people are those the rates were fitted on, so
    every finest cell was seen and one join on the finest keys scores them (one shuffle of the
    people instead of one per level).
    """
    scored = _keyed(people)
    if fitted:
        level, table = LEVELS[-1], rates[-1]
        scored = scored.join(table.select(*level, F.col("rate").alias("p_emigrate")), list(level), "left")
        return scored.select("person_id", "area", "age", "state_name", "practice_code", "p_emigrate")
    names = []
    for i, (level, table) in enumerate(zip(LEVELS, rates)):
        name = f"_rate_{i}"
        scored = scored.join(table.select(*level, F.col("rate").alias(name)), list(level), "left")
        names.append(name)
    p = F.coalesce(*[F.col(n) for n in reversed(names)])
    return scored.select("person_id", "area", "age", "state_name", "practice_code", p.alias("p_emigrate"))


def migration_rate_model(
    snapshots: DataFrame, deaths: DataFrame, status: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12
) -> DataFrame:
    """Yearly chance of emigrating for every person registered at t1, from the rates of all comparable months.

    It is NULL only in an area that no earlier month has.
    """
    rates = fit_emigration_rates(people_at_risk(snapshots, deaths, status, None, months))
    registered = curate_snapshots(snapshots.where(F.col("attribute_period") == F.lit(as_date(t1))))
    return score_people(registered, [broadcast_if_bounded(r) for r in rates])


def log_loss(scored: DataFrame, people: DataFrame) -> float:
    """Mean log loss of predicted chances against what happened (a one-row aggregate)."""
    j = scored.join(people.select("person_id", "area", "emigrated"), ["person_id", "area"])
    p = F.least(F.greatest(F.col("p_emigrate"), F.lit(1e-12)), F.lit(1 - 1e-12))
    ll = -(F.col("emigrated") * F.log(p) + (1 - F.col("emigrated")) * F.log(1 - p))
    return float(j.agg(F.avg(ll)).first()[0])


BOOT_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("num_people", T.LongType()),
        T.StructField("prop", T.DoubleType()),
        T.StructField("prop_lo", T.DoubleType()),
        T.StructField("prop_hi", T.DoubleType()),
        T.StructField("n_replicates", T.IntegerType()),
    ]
)


def _boot_group(replicates: int, level: float, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("age_band").reset_index(drop=True)
        key = f"{pdf['area'].iloc[0]}|{pdf['event'].iloc[0]}|{pdf['source'].iloc[0]}|{seed}"
        rng = np.random.default_rng(zlib.crc32(key.encode("utf-8")))
        counts = pdf["num_people"].to_numpy(dtype=float)
        draws = rng.poisson(counts, size=(replicates, len(counts))).astype(float)
        totals = draws.sum(axis=1, keepdims=True)
        shares = np.divide(draws, totals, out=np.full_like(draws, np.nan), where=totals > 0)
        alpha = (1 - level) / 2
        lo = np.nanquantile(shares, alpha, axis=0)
        hi = np.nanquantile(shares, 1 - alpha, axis=0)
        total = counts.sum()
        return pd.DataFrame(
            {
                "area": pdf["area"],
                "event": pdf["event"],
                "source": pdf["source"],
                "age_band": pdf["age_band"],
                "num_people": pdf["num_people"].astype("int64"),
                "prop": counts / total if total > 0 else np.nan,
                "prop_lo": lo,
                "prop_hi": hi,
                "n_replicates": np.int32(replicates),
            }
        )

    return run


def band_counts(records: DataFrame, min_age: int = 17) -> DataFrame:
    """Registry migrants aged ``min_age`` and over per area, event, source and decade band.

    ``records`` are migrant records with the coverage flag; the adjusted source leaves out the
    flagged ones.
    """
    mig = records.where(F.col("age") >= min_age).select(
        "area",
        F.when(F.col("status") == "emigrant", F.lit("emigrations")).otherwise(F.lit("immigrations")).alias("event"),
        decade_band("age").alias("age_band"),
        (F.col("migrant_data_status") == "complete").alias("kept"),
    )
    g = mig.groupBy("area", "event", "age_band").agg(
        F.count(F.lit(1)).alias("n_all"), F.count(F.when(F.col("kept"), 1)).alias("n_kept")
    )
    both = g.select(
        "area",
        "event",
        "age_band",
        F.explode(
            F.array(
                F.struct(F.lit(REGISTRY).alias("source"), F.col("n_all").alias("num_people")),
                F.struct(F.lit(ADJUSTED).alias("source"), F.col("n_kept").alias("num_people")),
            )
        ).alias("s"),
    )
    return both.select("area", "event", F.col("s.source").alias("source"), "age_band", F.col("s.num_people").alias("num_people"))


def bootstrap_profile_intervals(
    records: DataFrame, replicates: int = 1000, level: float = 0.95, seed: int = 0, min_age: int = 17
) -> DataFrame:
    """Age-band shares of registry migrants with Poisson-bootstrap intervals at ``level``.

    One row per (area, event, source, age band), for the registry and the coverage-adjusted
    registry. Draws are seeded per group, so a rerun gives the same intervals.
    """
    counts = band_counts(records, min_age)
    return counts.groupBy("area", "event", "source").applyInPandas(_boot_group(replicates, level, seed), BOOT_SCHEMA)
