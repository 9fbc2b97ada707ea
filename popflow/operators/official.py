"""The official estimates as a long event table, and the checks and views built on it.

``event`` mixes one stock (population) with four flows, so totals are always kept per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.functions.columns import classify_event, signed_by_sex, strict_sum
from popflow.sources.workbooks import MEASURE_COLUMNS

POPULATION_MEASURE = "population_average_mean_note_3_note_4"

# Coalesce order of the five measures when a stacked row is read as one count.
MEASURE_ORDER = (
    "live_births",
    "deaths",
    "population_average_mean_note_3_note_4",
    "combined_emigration_average_mean_note_3_note_4_note9",
    "combined_immigration_average_mean_note_3_note_4_note_9",
)
assert set(MEASURE_ORDER) == set(MEASURE_COLUMNS)


def official_events(raw: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Event table ``(year, event, age, area, num_people)`` from the stacked raw sheets.

    ``lookup`` (``lad_name``) restricts to the focus areas by exact name; ``None`` keeps all areas.
    Sex is summed out, and a NULL among the summed values makes the total NULL.
    """
    rows = raw
    if lookup is not None:
        rows = rows.join(lookup.select(F.col("lad_name")).distinct(), "lad_name", "left_semi")
    tidy = rows.select(
        F.coalesce("mid_year", "year_ending_30_june").alias("year"),
        classify_event("table_title").alias("event"),
        F.col("age_note_5").alias("age"),
        F.col("lad_name").alias("area"),
        F.coalesce(*MEASURE_ORDER).alias("num_people"),
    )
    return tidy.groupBy("year", "event", "age", "area").agg(strict_sum("num_people").alias("num_people"))


def official_event_totals(events: DataFrame) -> DataFrame:
    """Each event summed over ages per year and area; events are never added together."""
    return events.groupBy("year", "event", "area").agg(strict_sum("num_people").alias("num_people"))


FLOWS = ("births", "deaths", "immigrations", "emigrations")


def official_components_of_change(events: DataFrame) -> DataFrame:
    """Population change against births, deaths and migration per area and year, with the residual.

    An absent flow counts 0; a NULL inside a sum makes that sum and the residual NULL.
    """

    def total(event: str):
        is_e = F.col("event") == event
        n_rows = F.count(F.when(is_e, 1))
        n_known = F.count(F.when(is_e, F.col("num_people")))
        return F.when(n_rows == 0, F.lit(0.0)).when(n_rows == n_known, F.sum(F.when(is_e, F.col("num_people"))))

    per_year = events.groupBy("area", "year").agg(
        F.count(F.when(F.col("event") == "population", 1)).alias("n_pop"),
        total("population").alias("pop_end"),
        *[total(e).alias(e) for e in FLOWS],
    )
    end = per_year.where(F.col("n_pop") > 0)
    start = end.select("area", (F.col("year") + 1).alias("year"), F.col("pop_end").alias("pop_start"))
    j = end.join(start, ["area", "year"])
    residual = (
        F.col("pop_end") - F.col("pop_start") - F.col("births") + F.col("deaths") - F.col("immigrations") + F.col("emigrations")
    )
    return j.select("area", "year", "pop_start", "pop_end", *FLOWS, residual.alias("residual"))


def population_pyramid(raw: DataFrame) -> DataFrame:
    """Latest official population by area, age and sex, negated for every sex but ``Male``.

    The latest year is the largest non-NULL ``mid_year`` in the whole table; it is a one-row
    aggregate joined back by equality.
    """
    pop = raw.where(F.col("mid_year").isNotNull())
    latest = pop.agg(F.max("mid_year").alias("mid_year"))
    kept = pop.join(latest, "mid_year", "left_semi")
    return kept.select(
        "lad_name",
        F.col("age_note_5").alias("age"),
        "sex",
        signed_by_sex(POPULATION_MEASURE, "sex").alias("pop"),
    )
