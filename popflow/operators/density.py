"""Kernel bandwidth and Gaussian kernel density of count-weighted ages.

Counts are used as integer weights directly; the sample is never expanded to one row per person.
The bandwidth is the normal reference rule ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)``.

The density is evaluated exactly on an even grid. Each (source, age) row contributes only to grid
points within ``KERNEL_REACH`` bandwidths: beyond that the Gaussian kernel is below the smallest
double and adds exactly nothing, so the restriction changes no result while keeping the work
proportional to ages times reachable grid points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.operators.compare import MIGRATIONS, MIN_AGE

KERNEL_REACH = 40.0
SQRT_2PI = math.sqrt(2 * math.pi)


def weighted_ages(combined: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """Migrant ages with integer weights (counts rounded half to even); a NULL count fails the job."""
    mig = combined.where((F.col("age_num") >= min_age) & F.col("event").isin(*MIGRATIONS))
    w = F.when(
        F.col("num_people").isNull(), F.raise_error(F.lit("a NULL count cannot be used as a density weight"))
    ).otherwise(F.bround("num_people", 0))
    w = F.when(w < 0, F.raise_error(F.lit("a negative count cannot be used as a density weight"))).otherwise(w)
    return mig.select("area", "event", "source", F.col("age_num").alias("x"), w.cast("long").alias("w"))


def density_bandwidth(combined: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """Per (area, event, source): n, sample sd, quartiles and bandwidth of the weighted ages.

    Quartiles interpolate linearly between order statistics of the expanded sample (Spark's exact
    ``percentile`` with a frequency). A zero spread falls back to sd, then the absolute smallest age,
    then 1. Groups with n below 2 are dropped.
    """
    ages = weighted_ages(combined, min_age).where(F.col("w") > 0)
    g = ages.groupBy("area", "event", "source").agg(
        F.sum("w").cast("double").alias("n"),
        F.sum(F.col("w") * F.col("x")).alias("sx"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"),
        F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.75)), F.col("w")).alias("q"),
        F.min("x").alias("xmin"),
    )
    g = g.where(F.col("n") >= 2)
    mean = F.col("sx") / F.col("n")
    var = (F.col("sxx") - F.col("n") * mean * mean) / (F.col("n") - 1)
    g = g.select(
        "area",
        "event",
        "source",
        "n",
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"),
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
        "xmin",
    )
    lo = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    lo = F.when(lo != 0, lo).when(F.col("sd") != 0, F.col("sd")).when(F.col("xmin") != 0, F.abs("xmin")).otherwise(F.lit(1.0))
    return g.select(
        "area", "event", "source", "n", "sd", "q1", "q3", (F.lit(0.9) * lo * F.pow(F.col("n"), -0.2)).alias("bandwidth")
    )


def age_density(
    combined: DataFrame, area: str = "North Fenmoor", event: str = "emigrations", points: int = 512, min_age: int = MIN_AGE
) -> DataFrame:
    """Gaussian kernel density of one area's migrant ages per source on a shared even grid.

    The grid spans the smallest to largest age with positive weight over all kept sources.
    """
    if points < 2:
        raise ValueError("points must be at least 2")
    rows = combined.where((F.col("area") == area) & (F.col("event") == event))
    bw = density_bandwidth(rows, min_age)
    ages = weighted_ages(rows, min_age).where(F.col("w") > 0).join(bw.select("area", "event", "source", "n", "bandwidth"), ["area", "event", "source"])
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    span = ages.groupBy("area", "event").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(
        "area", "event", "lo", "hi", step.alias("step")
    )
    ages = ages.join(span, ["area", "event"])
    reach = F.col("bandwidth") * KERNEL_REACH
    first = F.when(F.col("step") > 0, F.greatest(F.lit(0), F.ceil((F.col("x") - reach - F.col("lo")) / F.col("step")))).otherwise(0)
    last = F.when(
        F.col("step") > 0, F.least(F.lit(points - 1), F.floor((F.col("x") + reach - F.col("lo")) / F.col("step")))
    ).otherwise(points - 1)
    spread = ages.select(
        "area", "event", "source", "x", "w", "n", "bandwidth", "lo", "step",
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("grid_no"),
    )
    gx = F.col("lo") + F.col("grid_no") * F.col("step")
    z = (gx - F.col("x")) / F.col("bandwidth")
    kern = F.col("w") * F.exp(-0.5 * z * z) / F.lit(SQRT_2PI)
    dens = spread.groupBy("area", "event", "source", "grid_no").agg(
        F.sum(kern).alias("k"), F.first("n").alias("n"), F.first("bandwidth").alias("h"), F.first("lo").alias("lo"), F.first("step").alias("step")
    )
    # Grid points out of every age's reach still belong to the grid, with density 0.
    grid = bw.select("area", "event", "source").join(span, ["area", "event"]).select(
        "area", "event", "source", "lo", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_no")
    )
    j = grid.join(dens.select("area", "event", "source", "grid_no", "k", "n", "h"), ["area", "event", "source", "grid_no"], "left")
    j = j.join(bw.select("area", "event", "source", F.col("n").alias("n_all"), F.col("bandwidth").alias("h_all")), ["area", "event", "source"])
    return j.select(
        "event",
        "area",
        "source",
        F.col("grid_no").cast("int").alias("grid_no"),
        (F.col("lo") + F.col("grid_no") * F.col("step")).alias("x"),
        (F.coalesce(F.col("k"), F.lit(0.0)) / (F.col("n_all") * F.col("h_all"))).alias("density"),
    )
