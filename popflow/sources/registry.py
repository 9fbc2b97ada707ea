"""Curating the raw registry extracts, death registrations and practice submission report.

The raw snapshot feed holds exact repeats, re-extractions of the same month and person, rows that
arrive late and invalid rows. The curated table keeps, per (attribute_period, person_id), the row
with the latest ``extracted_at``; ties between differing rows go to the smallest practice_code,
then state_name, birth_date, age and area, NULLs last.

The survivor is found with one grouped ``min`` over a struct sort key. ``min`` is associative, so
Spark combines repeats map-side before the shuffle, the result does not depend on row order or file
split, and merging a later batch into an existing curated table gives the same rows as curating
everything at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popflow.sources.tables import SNAPSHOT_SCHEMA

# The curated table has the columns and types of the raw feed.
CURATED_SCHEMA = SNAPSHOT_SCHEMA

SNAPSHOT_COLUMNS = (
    "attribute_period",
    "person_id",
    "area",
    "practice_code",
    "birth_date",
    "age",
    "state_name",
    "extracted_at",
)

# Validation checks in the order they are applied; a row's reason is the first that fails.
QUARANTINE_REASONS = ("period_not_month_start", "birth_after_period", "age_out_of_range")

MAX_AGE = 125


def rejection_reason(period: str = "attribute_period") -> Column:
    """First failed validation check of a snapshot row, NULL for a valid row.

    NULL birth dates and ages fail no check.
    """
    p = F.col(period)
    return (
        F.when(F.dayofmonth(p) != 1, F.lit("period_not_month_start"))
        .when(F.col("birth_date") > p, F.lit("birth_after_period"))
        .when((F.col("age") < 0) | (F.col("age") > MAX_AGE), F.lit("age_out_of_range"))
    )


def valid_snapshots(raw: DataFrame) -> DataFrame:
    """Rows of the raw feed that pass validation; quarantined rows take no further part."""
    return raw.where(rejection_reason().isNull())


def quarantined_snapshots(raw: DataFrame) -> DataFrame:
    """Every raw row that fails validation, as read, with the first failed check as ``reason``."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def survivor_key() -> Column:
    """Struct whose minimum over a (period, person) group is the surviving extraction.

    Field order encodes the rule: latest ``extracted_at`` first (negated microseconds), then the
    tie-break columns ascending with NULLs last (a NULL flag ahead of each value). The payload of
    the curated row is read back from the same struct.
    """
    def nulls_last(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]

    return F.struct(
        (-F.unix_micros(F.col("extracted_at"))).alias("neg_extracted"),
        *nulls_last("practice_code"),
        *nulls_last("state_name"),
        *nulls_last("birth_date"),
        *nulls_last("age"),
        F.col("area").alias("area"),
        F.col("extracted_at").alias("extracted_at"),
    )


PAYLOAD = ("area", "practice_code", "birth_date", "age", "state_name", "extracted_at")


def unpack_survivor(key: str) -> list[Column]:
    """Curated columns read back out of a ``survivor_key`` struct column."""
    return [F.col(f"{key}.{c}").alias(c) for c in PAYLOAD]


def curate_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (attribute_period, person_id): the latest extraction of valid rows.

    ``snapshots`` may be raw (it is validated here) or already curated (curating is idempotent).
    """
    picked = (
        valid_snapshots(snapshots)
        .groupBy("attribute_period", "person_id")
        .agg(F.min(survivor_key()).alias("k"))
    )
    return picked.select("attribute_period", "person_id", *unpack_survivor("k")).select(*SNAPSHOT_COLUMNS)


def curate_deaths(deaths: DataFrame) -> DataFrame:
    """One row per person: the latest registration that carries a date.

    Among a person's dated rows the latest ``registered_at`` wins, ties to the earliest
    ``death_date``. A person with no dated row keeps a NULL date and the latest ``registered_at``.
    ``n_registrations`` counts all the person's rows, repeats included.
    """
    dated = F.when(
        F.col("death_date").isNotNull(),
        F.struct(
            (-F.unix_micros(F.col("registered_at"))).alias("neg_registered"),
            F.col("death_date").alias("death_date"),
            F.col("registered_at").alias("registered_at"),
        ),
    )
    g = deaths.groupBy("person_id").agg(
        F.min(dated).alias("d"),
        F.max("registered_at").alias("latest_registered_at"),
        F.count(F.lit(1)).alias("n_registrations"),
    )
    return g.select(
        "person_id",
        F.col("d.death_date").alias("death_date"),
        F.coalesce(F.col("d.registered_at"), F.col("latest_registered_at")).alias("registered_at"),
        "n_registrations",
    )


def curate_practice_status(status: DataFrame, dataset: str = "Attributes") -> DataFrame:
    """The snapshot feed's submission report: one row per (period, practice_code), repeats once.

    Values are kept as read. Practices without rows stay absent; joins treat an absent status like
    any status other than ``Closed`` or ``Missing``.
    """
    return (
        status.where(F.col("dataset") == dataset)
        .select("period", "practice_code", "practice_name", "status_desc", "status_code")
        .distinct()
    )


def status_in_month(status: DataFrame, period: dt.date | str, dataset: str = "Attributes") -> DataFrame:
    """Each practice's status row for one month of one dataset."""
    return (
        curate_practice_status(status, dataset)
        .where(F.col("period") == F.lit(_as_date(period)))
        .select("practice_code", "status_desc", "status_code")
    )


def status_frequencies(status: DataFrame, dataset: str = "Attributes") -> DataFrame:
    """Rows of one dataset's submission report per status, repeats counted as they occur."""
    return status.where(F.col("dataset") == dataset).groupBy("status_desc").agg(F.count(F.lit(1)).alias("n"))


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text)


def as_date(value: dt.date | str) -> dt.date:
    """Parse a month given as a date, ``YYYY-MM-DD`` or ``YYYY-MM``."""
    return _as_date(value)


def shift_months(day: dt.date, months: int) -> dt.date:
    """Calendar shift by whole months, clamping the day to the month's end (as ``add_months``)."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    import calendar

    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))
