"""The monthly registry panel without gaps that non-reporting practices explain, and how long arrivals stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popflow.functions.columns import NOT_REPORTING, age_on, decade_band
from popflow.sources.registry import SNAPSHOT_COLUMNS


def _silent_months(status: DataFrame) -> DataFrame:
    """Months in which each practice did not report, as one array per practice (at most one entry per month)."""
    silent = status.where(F.col("status_desc").isin(*NOT_REPORTING))
    return silent.groupBy("practice_code").agg(F.collect_set("period").alias("silent"))


def _month_number(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def repaired_panel(curated: DataFrame, status: DataFrame) -> DataFrame:
    """Curated rows plus a carried row for every person and month of a gap that the practice's silence explains.

    A gap is repaired if the rows on both sides name the same practice and it reported in none of the
    gap's months. Carried rows repeat the row before the gap, with the age reached by then. People are
    shuffled once; each row then makes its own carried rows.
    """
    following = F.lead(F.struct("attribute_period", "practice_code")).over(Window.partitionBy("person_id").orderBy("attribute_period"))
    month_after = F.add_months("attribute_period", 1)
    rows = curated.select(*SNAPSHOT_COLUMNS, following.alias("following"))
    gap = F.when(
        (F.col("following.attribute_period") > month_after) & (F.col("following.practice_code") == F.col("practice_code")),
        F.sequence(month_after, F.add_months("following.attribute_period", -1), F.expr("interval 1 month")),
    )
    rows = rows.withColumn("gap", gap).join(_silent_months(status), "practice_code", "left")
    explained = F.size(F.array_except("gap", "silent")) == 0
    months = F.concat(F.array("attribute_period"), F.when(explained, F.col("gap")).otherwise(F.array().cast("array<date>")))
    panel = rows.withColumn("month", F.explode(months)).withColumn("is_carried", F.col("month") != F.col("attribute_period"))
    age = F.when(F.col("is_carried"), F.coalesce(age_on("birth_date", "month"), "age")).otherwise(F.col("age"))
    return panel.withColumns({"age": age.cast("int"), "attribute_period": F.col("month")}).select(*SNAPSHOT_COLUMNS, "is_carried")


def arrivals(panel: DataFrame, status: DataFrame) -> DataFrame:
    """People who arrived in an area: ``arrival_month``, ``age`` then, and the months that they have ``rows`` for there.

    Someone arrives in the first month that they have a row in the area. The panel's first month has no
    arrivals; newborns, and people whose practice did not report the month before, did not arrive then.
    """
    first = panel.agg(F.min("attribute_period")).first()[0]
    entry = F.min(F.struct("attribute_period", "birth_date", "practice_code", "age"))
    rows = F.sort_array(F.collect_list(F.struct("attribute_period", F.col("practice_code").alias("practice"))))
    people = panel.groupBy("area", "person_id").agg(entry.alias("entry"), rows.alias("rows"))
    people = people.select("area", "person_id", "rows", F.col("entry.*")).withColumnRenamed("attribute_period", "arrival_month")
    before = F.add_months("arrival_month", -1)
    people = people.where((F.col("arrival_month") > F.lit(first)) & ~F.coalesce(F.col("birth_date") > before, F.lit(False)))
    people = people.join(_silent_months(status), "practice_code", "left").where(~F.coalesce(F.array_contains("silent", before), F.lit(False)))
    return people.select("area", "person_id", "arrival_month", "age", "rows")


def arrival_retention(panel: DataFrame, status: DataFrame) -> DataFrame:
    """Of each month's arrivals in an area, how many are registered there in every later month."""
    last = panel.agg(F.max("attribute_period")).first()[0]
    people = arrivals(panel, status).withColumn("months", F.col("rows.attribute_period"))
    stays = people.select("area", "arrival_month", F.explode("months").alias("month"))
    stays = stays.withColumn("months_since", _month_number("month") - _month_number("arrival_month"))
    counts = stays.groupBy("area", "arrival_month", "months_since").agg(F.count("*").alias("n"))
    cohorts = counts.groupBy("area", "arrival_month").agg(F.map_from_entries(F.collect_list(F.struct("months_since", "n"))).alias("present"))
    later = F.floor(F.months_between(F.lit(last), "arrival_month")).cast("int")
    grid = cohorts.select("area", "arrival_month", F.explode(F.sequence(F.lit(0), later)).alias("months_since"), "present")
    n_arrived, n_present = F.col("present")[0], F.coalesce(F.try_element_at("present", F.col("months_since")), F.lit(0))
    return grid.select(
        "area", "arrival_month", "months_since", n_arrived.alias("n_arrived"), n_present.cast("long").alias("n_present"),
        (n_present / n_arrived).alias("share_present"),
    )


def stay_lengths(panel: DataFrame, deaths: DataFrame, status: DataFrame) -> DataFrame:
    """How long arrivals stay in an area, with leaving and dying as rival exits, by area and age band at arrival.

    A stay ends in the first month without a row. It is cut off, with no exit, where the panel ends or where the
    last practice did not report that month; such stays count among those at risk for as long as they were seen.
    The three shares of a row sum to 1.
    """
    last = panel.agg(F.max("attribute_period")).first()[0]
    # Months are in order, so those up to the first gap are the ones as far from the first as their place says.
    unbroken = F.filter("rows", lambda r, i: _month_number(r["attribute_period"]) - _month_number("arrival_month") == i)
    stays = arrivals(panel, status).withColumn("seen", F.size(unbroken)).withColumn("end", F.add_months("arrival_month", F.col("seen")))
    stays = stays.withColumn("practice_code", F.col("rows")[F.col("seen") - 1]["practice"])
    stays = stays.join(deaths.select("person_id", "death_date"), "person_id", "left").join(_silent_months(status), "practice_code", "left")
    silent = F.coalesce(F.array_contains("silent", F.col("end")), F.lit(False))
    outcome = (
        F.when(F.col("end") > F.lit(last), "seen")
        .when(F.col("death_date") <= F.col("end"), "died")
        .when(silent, "seen")
        .otherwise("left")
    )
    stays = stays.select("area", decade_band("age").alias("age_band"), outcome.alias("outcome"), "seen")
    # A stay cut off after its last row reaches the months before that one only.
    length = F.col("seen") - (F.col("outcome") == "seen").cast("int")
    ended = lambda how: F.count(F.when(F.col("outcome") == how, 1))
    counts = stays.groupBy("area", "age_band", length.alias("months_since")).agg(
        F.count("*").alias("n"), ended("left").alias("n_left"), ended("died").alias("n_died")
    )
    by_length = F.map_from_entries(F.collect_list(F.struct("months_since", F.struct("n", "n_left", "n_died"))))
    groups = counts.groupBy("area", "age_band").agg(by_length.alias("by_length"), F.max("months_since").alias("longest")).where("longest > 0")
    months = groups.select("area", "age_band", F.explode(F.sequence(F.lit(1), "longest")).alias("months_since"), "by_length")
    found = F.try_element_at("by_length", F.col("months_since"))
    months = months.select("area", "age_band", "months_since", *(F.coalesce(found[c], F.lit(0)).alias(c) for c in ("n", "n_left", "n_died")))
    group = Window.partitionBy("area", "age_band").orderBy("months_since")
    later, earlier = (group.rowsBetween(*r) for r in ((0, Window.unboundedFollowing), (Window.unboundedPreceding, 0)))
    months = months.withColumn("n_at_risk", F.sum("n").over(later))
    months = months.withColumn("share_staying", F.product(1 - (F.col("n_left") + F.col("n_died")) / F.col("n_at_risk")).over(earlier))
    months = months.withColumn("stayed", F.lag("share_staying", 1, 1.0).over(group))
    share = lambda n: F.sum(F.col("stayed") * F.col(n) / F.col("n_at_risk")).over(earlier)
    return months.select(
        "area", "age_band", "months_since", "n_at_risk", "n_left", "n_died",
        "share_staying", share("n_left").alias("share_left"), share("n_died").alias("share_died"),
    )
