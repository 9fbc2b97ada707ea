"""Putting the official, registry and coverage-adjusted registry sources on one age scale, and the
comparisons built on that combined table: counts, age profiles, age bands, ratios and distances.

The combined table is small (sources x events x areas x ages), but nothing here assumes it:
shares use grouped totals joined back on their keys, band stacking uses windows partitioned by the
group (at most ten bands each), and published orders use a distributed row numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popflow.functions.columns import (
    age_number,
    band_lower_bound,
    decade_band,
    five_year_band,
    pad_age,
    safe_share,
    strict_sum,
    suppressed_label,
    top_code_age,
)
from popflow.sources.registry import curate_snapshots
from popflow.sources.tables import materialise

OFFICIAL = "ONS"
REGISTRY = "SWD"
ADJUSTED = "SWD - known missing data excluded"
MIGRATIONS = ("immigrations", "emigrations")
MIN_AGE = 17
AXIS_BREAK_AGES = (10, 17, 20, 30, 40, 50, 60, 70, 80, 90)

COMBINED_COLUMNS = ("year", "event", "age", "area", "num_people", "source", "age_num")


def harmonise_official(events: DataFrame) -> DataFrame:
    """Official ages: births at ``0``, one-character labels padded, ``90+`` kept."""
    age = F.when(F.col("event") == "births", F.lit("0")).otherwise(F.col("age"))
    return events.withColumn("age", pad_age(age))


def harmonise_registry(events: DataFrame) -> DataFrame:
    """Registry ages: 90 and over become ``90+``, others padded text; NULL stays NULL."""
    return events.withColumn("age", top_code_age("age"))


def _sum_source(df: DataFrame, source: str) -> DataFrame:
    return (
        df.groupBy("event", "age", "area", "year")
        .agg(strict_sum("num_people").alias("num_people"))
        .withColumn("source", F.lit(source))
    )


def combine_sources(
    official: DataFrame, registry: DataFrame, adjusted: DataFrame, lookup: DataFrame, year: int = 2023
) -> DataFrame:
    """One table of the three sources for one year and the focus areas, with a numeric age.

    Each source is summed to one row per (event, age, area, year) after harmonising, NULL if any
    summand is NULL, so totals per source, event and area are unchanged.
    """
    areas = lookup.select(F.col("lad_name").alias("area")).distinct()

    def pick(df: DataFrame) -> DataFrame:
        return df.where(F.col("year") == year).join(areas, "area", "left_semi")

    parts = [
        _sum_source(harmonise_official(pick(official)), OFFICIAL),
        _sum_source(harmonise_registry(pick(registry.select("event", "age", "area", "year", F.col("num_people").cast("double")))), REGISTRY),
        _sum_source(harmonise_registry(pick(adjusted.select("event", "age", "area", "year", F.col("num_people").cast("double")))), ADJUSTED),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        F.col("year").cast("int").alias("year"),
        "event",
        "age",
        "area",
        F.col("num_people").cast("double").alias("num_people"),
        "source",
        age_number("age").alias("age_num"),
    )


def compare_counts(combined: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """Counts of people aged ``min_age`` and over (numeric test), births excluded."""
    return combined.where((F.col("age_num") >= min_age) & (F.col("event") != "births")).select(*COMBINED_COLUMNS)


def share_within(df: DataFrame, by: Sequence[str], value: str = "num_people", name: str = "prop") -> DataFrame:
    """Each row's share of its group total; NULL for the whole group if a value is NULL or the total is 0.

    The totals are a grouped aggregate joined back on the group keys, compared NULL-safely.
    """
    keys = [f"_by_{k}" for k in by]
    totals = df.groupBy(*[F.col(k).alias(t) for k, t in zip(by, keys)]).agg(strict_sum(value).alias("_total"))
    cond = [F.col(k).eqNullSafe(F.col(t)) for k, t in zip(by, keys)]
    j = df.join(totals, cond)
    return j.select(*df.columns, safe_share(F.col(value), F.col("_total")).alias(name))


def age_profile(combined: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """Each age's share of migrants aged ``min_age`` and over per area, event, source and year."""
    mig = combined.where((F.col("age_num") >= min_age) & F.col("event").isin(*MIGRATIONS))
    return share_within(mig, ("area", "event", "source", "year"))


def band_totals(combined: DataFrame) -> DataFrame:
    """Single-age counts summed into five-year bands per year, event, area and source."""
    banded = combined.withColumn("age_band", five_year_band("age_num"))
    return banded.groupBy("year", "event", "area", "source", "age_band").agg(strict_sum("num_people").alias("num_people"))


def stack_midpoints(df: DataFrame, by: Sequence[str], order: Column, value: str) -> Column:
    """Midpoint of each segment in a stacked total: values of earlier segments plus half its own."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(w), F.lit(0.0)) + F.col(value) / 2


def band_profile(combined: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """Labelled age-band shares of migrants aged ``min_age`` and over: the population model's input."""
    mig = combined.where((F.col("age_num") >= min_age) & F.col("event").isin(*MIGRATIONS))
    banded = mig.withColumn("age_num_group", decade_band("age_num"))
    bands = banded.groupBy("year", "event", "area", "age_num_group", "source").agg(
        strict_sum("num_people").alias("num_people")
    )
    shares = share_within(bands, ("year", "event", "area", "source"))
    group = ("year", "event", "area", "source")
    mid = stack_midpoints(shares, group, band_lower_bound("age_num_group"), "prop")
    return shares.select(
        "year",
        "event",
        "area",
        "age_num_group",
        "source",
        "num_people",
        "prop",
        suppressed_label("prop").alias("prop_label"),
        mid.alias("stack_mid"),
    )


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows from 1 in a total order, without moving all rows to one task.

    Rows are range-partitioned on the order and sorted within each partition; each row's rank inside
    its partition comes from ``monotonically_increasing_id`` (its low 33 bits), and each partition's
    offset is the running count of earlier partitions, a table with one row per partition. The
    order should be total (end with a unique key) so that positions are reproducible.

    The range bounds are sampled from the input, so two evaluations can split it differently; the
    tagged rows are therefore saved once and both the partition counts and the numbering read
    that one copy.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialise(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        )
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int")).drop("_pid", "_local", "_offset")


def ordered_band_profile(profile: DataFrame) -> DataFrame:
    """Band profile in its published order: emigrations first, then area and source, largest share first."""
    order = [
        F.when(F.col("event") == "emigrations", 0).when(F.col("event") == "immigrations", 1).otherwise(2).asc(),
        F.col("event").asc_nulls_last(),
        F.col("area").asc_nulls_last(),
        F.col("source").asc_nulls_last(),
        F.col("prop").desc_nulls_last(),
        F.col("age_num_group").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
    ]
    numbered = number_rows(profile, order)
    return numbered.select(
        "position", "year", "event", "area", "age_num_group", "source", "num_people", "prop", "prop_label", "stack_mid"
    )


def age_break_labels(combined: DataFrame, breaks: Sequence[int] = AXIS_BREAK_AGES) -> DataFrame:
    """Distinct (age_num, age) label pairs found at the axis break ages."""
    return combined.where(F.col("age_num").isin([float(b) for b in breaks])).select("age_num", "age").distinct()


def population_coverage_ratio(combined: DataFrame) -> DataFrame:
    """Registry population over official population per area and harmonised age."""
    pop = combined.where((F.col("event") == "population") & F.col("source").isin(REGISTRY, OFFICIAL))
    g = pop.groupBy("area", "age").agg(
        F.max(F.when(F.col("source") == REGISTRY, F.col("num_people"))).alias("swd"),
        F.max(F.when(F.col("source") == OFFICIAL, F.col("num_people"))).alias("ons"),
    )
    return g.withColumn("ratio", safe_share("swd", "ons"))


def churn_rate(combined: DataFrame) -> DataFrame:
    """Gross migration (immigrations plus emigrations) as a share of population per area and source."""
    rows = combined.where(F.col("source").isin(OFFICIAL, REGISTRY))

    def strict_where(cond: Column):
        n_rows = F.count(F.when(cond, 1))
        n_known = F.count(F.when(cond, F.col("num_people")))
        return F.when(n_rows == n_known, F.sum(F.when(cond, F.col("num_people"))))

    g = rows.groupBy("area", "source", "year").agg(
        strict_where(F.col("event") == "population").alias("population"),
        strict_where(F.col("event").isin(*MIGRATIONS)).alias("gross_migration"),
    )
    return g.withColumn("churn", safe_share("gross_migration", "population"))


def profile_divergence(profile: DataFrame) -> DataFrame:
    """Total variation distance between each pair of sources' age profiles per area, event and year.

    Every profile row is sent once to each source pair it belongs to; the pairs of a group come from
    a join of the group's sources on the group key, so their number is the square of the (small)
    number of sources, never of the number of rows.
    """
    group = ("area", "event", "year")
    srcs = profile.groupBy(*group, "source").agg(F.count(F.when(F.col("prop").isNull(), 1)).alias("n_null"))
    a = srcs.select(*group, F.col("source").alias("source_a"), F.col("n_null").alias("null_a"))
    b = srcs.select(*group, F.col("source").alias("source_b"), F.col("n_null").alias("null_b"))
    pairs = a.join(b, list(group)).where(F.col("source_a") < F.col("source_b"))
    pair_keys = pairs.select(*group, "source_a", "source_b")
    rows = profile.join(pair_keys, list(group)).where(
        (F.col("source") == F.col("source_a")) | (F.col("source") == F.col("source_b"))
    )
    per_age = rows.groupBy(*group, "source_a", "source_b", "age").agg(
        F.sum(F.when(F.col("source") == F.col("source_a"), F.col("prop"))).alias("pa"),
        F.sum(F.when(F.col("source") == F.col("source_b"), F.col("prop"))).alias("pb"),
    )
    dist = per_age.groupBy(*group, "source_a", "source_b").agg(
        (F.sum(F.abs(F.coalesce("pa", F.lit(0.0)) - F.coalesce("pb", F.lit(0.0)))) / 2).alias("tvd")
    )
    j = pairs.join(dist, [*group, "source_a", "source_b"], "left")
    return j.select(
        *group, "source_a", "source_b", F.when((F.col("null_a") == 0) & (F.col("null_b") == 0), F.coalesce("tvd", F.lit(0.0))).alias("tvd")
    )


def source_gap_report(combined: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """How far each registry series lies from the official migrant count, in a fixed order.

    ``gap_left`` is the part of the registry's gap that a source still has, so the adjusted registry has 0.5
    when leaving out practices that didn't report closes half of it.
    """
    migrants = combined.where((F.col("age_num") >= min_age) & F.col("event").isin("immigrations", "emigrations"))
    totals = migrants.groupBy("area", "event", "source").agg(strict_sum("num_people").alias("num_people"))
    group = Window.partitionBy("area", "event")
    of = lambda source, value: F.max(F.when(F.col("source") == source, F.col(value))).over(group)
    gaps = totals.withColumn("gap", F.col("num_people") - of(OFFICIAL, "num_people"))
    gaps = gaps.withColumn("gap_left", safe_share("gap", of(REGISTRY, "gap")))
    place = F.when(F.col("source") == REGISTRY, 0).when(F.col("source") == ADJUSTED, 1).otherwise(2)
    numbered = number_rows(gaps, [F.col("event").asc(), F.col("area").asc(), place.asc()])
    return numbered.select("position", "event", "area", "source", "num_people", "gap", "gap_left")


def population_trend(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Registry population at 1 June against the official one, for each area and year that both cover.

    ``events`` are the official events of all areas. ``ratio_change`` compares with the calendar year before.
    """
    official = events.where("event = 'population'").groupBy("area", "year").agg(strict_sum("num_people").alias("official"))
    june = snapshots.where((F.month("attribute_period") == 6) & (F.dayofmonth("attribute_period") == 1))
    registry = curate_snapshots(june).groupBy("area", F.year("attribute_period").alias("year")).agg(F.count("*").alias("registry"))
    both = official.join(registry, ["area", "year"]).withColumn("ratio", safe_share("registry", "official"))
    # One year back by value, so a missing year gives NULL.
    last_year = F.max("ratio").over(Window.partitionBy("area").orderBy("year").rangeBetween(-1, -1))
    return both.select("area", "year", "official", "registry", "ratio", (F.col("ratio") - last_year).alias("ratio_change"))
