"""Data-quality views of the registry feed: quarantined rows, a monthly profile of the raw extracts,
approximate counts, practice-months that collapse, absences a non-reporting practice explains, and
registration spells.

Every job here is a grouped aggregate or a join keyed by person or practice; none gathers a
practice, a month or a person's history in one task beyond that key's own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popflow.functions.columns import NOT_REPORTING, age_on
from popflow.sources.registry import SNAPSHOT_COLUMNS, curate_snapshots, quarantined_snapshots

LATE_AFTER_DAYS = 31


def quarantine_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that fails validation, repeats included, with the first failed check."""
    return quarantined_snapshots(raw).select(*SNAPSHOT_COLUMNS, "reason")


def registry_quality_report(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per month of raw extracts: rows, persons, exact repeats, superseded re-extractions, late rows, NULLs.

    Three grouped aggregates, each combined map-side: identical rows first (their multiplicity),
    then per (month, person) the number of distinct rows, then per month.
    """
    late = F.col("extracted_at") > (
        F.col("attribute_period").cast("timestamp") + F.make_dt_interval(F.lit(late_after_days))
    )
    flags = {
        "late": late,
        "null_practice": F.col("practice_code").isNull(),
        "null_birth_date": F.col("birth_date").isNull(),
        "null_age": F.col("age").isNull(),
        "null_state": F.col("state_name").isNull(),
    }
    distinct_rows = raw.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    weighted = {k: F.coalesce(v, F.lit(False)).cast("long") * F.col("copies") for k, v in flags.items()}
    per_person = distinct_rows.groupBy("attribute_period", "person_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(v).alias(k) for k, v in weighted.items()],
    )
    g = per_person.groupBy("attribute_period").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_persons"),
        F.sum("distinct_rows").alias("n_distinct"),
        *[F.sum(k).alias(f"n_{k}") for k in flags],
    )
    return g.select(
        "attribute_period",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_persons").cast("long").alias("n_persons"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_exact_repeats"),
        (F.col("n_distinct") - F.col("n_persons")).cast("long").alias("n_superseded"),
        *[F.col(f"n_{k}").cast("long").alias(f"n_{k}") for k in flags],
    )


def approx_distinct_persons(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct persons per area and month estimated with HyperLogLog++ (relative sd ``rsd``).

    Sketches are merged map-side, so the shuffle carries one sketch per group and partition,
    never the person keys.
    """
    return raw.groupBy("area", "attribute_period").agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("approx_persons")
    )


def approx_migrant_age_quantiles(moves: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th age percentiles of migrants per area and direction, from mergeable sketches.

    The rank error is at most ``n / accuracy``.
    """
    mig = moves.where(F.col("status").isin("immigrant", "emigrant") & F.col("age").isNotNull())
    g = mig.groupBy("area", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return g.select(
        "area",
        "status",
        F.col("n").cast("long").alias("n"),
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("q10", "q50", "q90"))],
    )


def age_consistency(snapshots: DataFrame, feed: str) -> DataFrame:
    """Whether the stated age of every curated row is the one that its birth date implies.

    A birthday on the snapshot day counts as reached. ``age_check`` is ``unknown`` without an age or birth date.
    """
    rows = curate_snapshots(snapshots).withColumn("implied_age", age_on("birth_date", "attribute_period"))
    same = F.col("age") == F.col("implied_age")
    return rows.select(
        F.lit(feed).alias("feed"), "attribute_period", "person_id", "area", "birth_date", "age", "implied_age",
        F.when(same.isNull(), "unknown").when(same, "agrees").otherwise("disagrees").alias("age_check"),
    )


def unreported_practice_months(
    curated: DataFrame, status: DataFrame, min_prev_rows: int = 20, drop_below: float = 0.5
) -> DataFrame:
    """Practice-months whose curated list falls below ``drop_below`` of the previous month's.

    ``status`` is the curated submission report. Each practice-month count is sent forward one month
    to meet the next month's count (an equi-join on practice and month), so no window spans a
    practice's history.
    """
    counts = (
        curated.where(F.col("practice_code").isNotNull())
        .groupBy("practice_code", "attribute_period")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The months of the whole table give the range of M: from the second month to the last. This
    # is a one-row aggregate over a month-sized dimension, joined on a constant key.
    periods = curated.select("attribute_period").distinct()
    ends = periods.agg(F.min("attribute_period").alias("p_min"), F.max("attribute_period").alias("last_m"))
    bounds = (
        periods.join(F.broadcast(ends), F.col("attribute_period") > F.col("p_min"))
        .groupBy("last_m")
        .agg(F.min("attribute_period").alias("first_m"))
        .withColumn("_one", F.lit(1))
    )
    last_seen = counts.groupBy("practice_code").agg(F.max("attribute_period").alias("last_seen"))
    prev = counts.select(
        "practice_code", F.add_months("attribute_period", 1).alias("attribute_period"), F.col("n").alias("n_prev_rows")
    ).where(F.col("n_prev_rows") >= min_prev_rows)
    j = prev.join(counts, ["practice_code", "attribute_period"], "left").withColumn("_one", F.lit(1))
    j = j.join(F.broadcast(bounds), "_one")
    j = j.where((F.col("attribute_period") >= F.col("first_m")) & (F.col("attribute_period") <= F.col("last_m")))
    j = j.withColumn("n_rows", F.coalesce(F.col("n"), F.lit(0)))
    j = j.where(F.col("n_rows") < F.col("n_prev_rows") * drop_below)
    j = j.join(last_seen, "practice_code").where(F.col("last_seen") > F.col("attribute_period"))
    s = status.select("practice_code", F.col("period").alias("attribute_period"), "status_desc")
    j = j.join(s, ["practice_code", "attribute_period"], "left")
    return j.select(
        "practice_code",
        "attribute_period",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_prev_rows").cast("long").alias("n_prev_rows"),
        "status_desc",
    )


def recovered_absences(curated: DataFrame, status: DataFrame) -> DataFrame:
    """People absent for one month between two rows at the same practice, that practice not reporting then.

    Each curated row meets the person's previous row through a window partitioned by person (a
    person has at most one row per month, so a partition is bounded by the number of months): when
    the previous row is exactly two months earlier, the month between is absent. One shuffle of the
    curated rows, by person, does all the matching.
    """
    w = Window.partitionBy("person_id").orderBy("attribute_period")
    prev = F.lag(F.struct("attribute_period", "practice_code", "area")).over(w)
    rows = curated.select("person_id", "attribute_period", "practice_code", prev.alias("prev"))
    month = F.add_months(F.col("attribute_period"), -1)
    gap = rows.where(
        F.col("practice_code").isNotNull()
        & (F.col("prev.practice_code") == F.col("practice_code"))
        & (F.add_months(F.col("prev.attribute_period"), 1) == month)
    ).select("person_id", month.alias("attribute_period"), "practice_code", F.col("prev.area").alias("area"))
    s = status.where(F.col("status_desc").isin(*NOT_REPORTING)).select(
        "practice_code", F.col("period").alias("attribute_period"), "status_desc"
    )
    return gap.join(s, ["practice_code", "attribute_period"]).select(
        "person_id", "attribute_period", "practice_code", "area", "status_desc"
    )


def registration_spells(curated: DataFrame) -> DataFrame:
    """Maximal runs of consecutive months per person, numbered in time order.

    A run is the set of months whose month index minus their rank in the person's history is the
    same (gaps and islands); the window is partitioned by person.
    """
    months = curated.select("person_id", "attribute_period").distinct()
    idx = F.year("attribute_period") * 12 + F.month("attribute_period")
    w = Window.partitionBy("person_id").orderBy("attribute_period")
    runs = months.select("person_id", "attribute_period", (idx - F.row_number().over(w)).alias("run"))
    spells = runs.groupBy("person_id", "run").agg(
        F.min("attribute_period").alias("first_period"),
        F.max("attribute_period").alias("last_period"),
        F.count(F.lit(1)).alias("n_months"),
    )
    ws = Window.partitionBy("person_id").orderBy("first_period")
    return spells.select(
        "person_id",
        F.row_number().over(ws).cast("int").alias("spell_no"),
        "first_period",
        "last_period",
        F.col("n_months").cast("int").alias("n_months"),
    )
