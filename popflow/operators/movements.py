"""Classifying people between two snapshot months: stayers, emigrants, immigrants, births, deaths.

Design: the work is keyed by person. One grouped aggregation over the (valid) extracts of the two
months picks each person's surviving extraction at t0 and at t1 (``min`` of the survivor key,
combined map-side), so curation and pairing share a single shuffle of snapshot rows. Curated deaths
are grouped by the same key, so the death lookup joins co-partitioned data (or is broadcast by AQE
when its runtime size is small). Each person then yields one row per area they were seen in; a move
between areas yields an emigrant row for the old area and an immigrant row for the new one.

For the rolling series every extract plays two roles, as the t1 side of its own month and as the
t0 side of the month ``months`` later, so all twelve-month comparisons come out of one plan rather
than a loop of plans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popflow.functions.columns import NOT_REPORTING
from popflow.sources.registry import as_date, shift_months, survivor_key, valid_snapshots

MOVEMENT_COLUMNS = ("person_id", "area", "status", "state_name", "age")


def _check_months(months: int) -> None:
    if months <= 0:
        raise ValueError("months must be positive")


def paired_months(snapshots: DataFrame, t1: dt.date | str, months: int = 12) -> DataFrame:
    """One row per person seen at t0 or t1, with the surviving extraction at each (``r0``, ``r1``).

    ``snapshots`` may be raw or curated. The month filter reaches the Parquet scan.
    """
    _check_months(months)
    t1 = as_date(t1)
    t0 = shift_months(t1, -months)
    p = F.col("attribute_period")
    rows = valid_snapshots(snapshots).where(p.isin(t0, t1))
    return (
        rows.groupBy("person_id")
        .agg(
            F.min(F.when(p == F.lit(t0), survivor_key())).alias("r0"),
            F.min(F.when(p == F.lit(t1), survivor_key())).alias("r1"),
        )
        .withColumn("t1", F.lit(t1))
        .withColumn("t0", F.lit(t0))
    )


def comparable_months(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Months t1 of the curated snapshots whose month ``months`` earlier also has rows.

    The result has one row per month, so it is a small dimension whatever the data size.
    """
    periods = valid_snapshots(snapshots).select(F.col("attribute_period").alias("t1")).distinct()
    earlier = periods.select(F.add_months("t1", months).alias("t1"))
    return periods.join(earlier, "t1", "left_semi")


def paired_months_all(snapshots: DataFrame, months: int = 12, t1_months: DataFrame | None = None) -> DataFrame:
    """``paired_months`` for every comparable t1 at once (or for the t1 values in ``t1_months``)."""
    _check_months(months)
    targets = comparable_months(snapshots, months)
    if t1_months is not None:
        targets = targets.join(t1_months.select("t1"), "t1", "left_semi")
    # As a list of months, they prune the scan and rows aren't shuffled to meet them.
    t1s = [r["t1"] for r in targets.collect()]
    wanted = sorted({*t1s, *(shift_months(t, -months) for t in t1s)})
    valid = valid_snapshots(snapshots).where(F.col("attribute_period").isin(wanted))
    roles = valid.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("role"), F.col("attribute_period").alias("t1")),
                F.struct(F.lit(0).alias("role"), F.add_months("attribute_period", months).alias("t1")),
            )
        ).alias("r"),
    ).select("*", F.col("r.role").alias("role"), F.col("r.t1").alias("t1"))
    roles = roles.where(F.col("t1").isin(t1s))
    return (
        roles.groupBy("t1", "person_id")
        .agg(
            F.min(F.when(F.col("role") == 0, survivor_key())).alias("r0"),
            F.min(F.when(F.col("role") == 1, survivor_key())).alias("r1"),
        )
        .withColumn("t0", F.add_months("t1", -months))
    )


def paired_curated_months(curated: DataFrame, t1s: Iterable[dt.date], months: int = 12) -> DataFrame:
    """``paired_months_all`` for those of ``t1s`` that are comparable, over curated snapshots.

    A curated month holds each person once, so its rows are joined with those of the earlier month as they are.
    """
    _check_months(months)
    period = F.col("attribute_period")
    held = {r[0] for r in curated.select(period).distinct().collect()}
    t0s = {t1: shift_months(t1, -months) for t1 in t1s if t1 in held and shift_months(t1, -months) in held}

    def side(periods: Iterable[dt.date], t1: Column, name: str) -> DataFrame:
        rows = curated.where(period.isin(sorted(periods)))
        return rows.select("person_id", t1.alias("t1"), F.struct("area", "practice_code", "birth_date", "age", "state_name").alias(name))

    x, y = side(t0s.values(), F.add_months(period, months), "r0").alias("x"), side(t0s, period, "r1").alias("y")
    same = F.col("x.person_id").eqNullSafe(F.col("y.person_id")) & (F.col("x.t1") == F.col("y.t1"))
    pairs = x.join(y, same, "full").select(*(F.coalesce(f"x.{c}", f"y.{c}").alias(c) for c in ("t1", "person_id")), "r0", "r1")
    return pairs.withColumn("t0", F.add_months("t1", -months))


def movements_from_pairs(pairs: DataFrame, deaths: DataFrame, min_age: int = 0, keep_t0: bool = False) -> DataFrame:
    """Movement rows from paired extractions and curated deaths.

    Columns: t1, t0, person_id, area, status, state_name, age, emigrant_practice_code (the
    person's practice at t0, in any area) and immigrant_practice_code (at t1); with ``keep_t0``
    also age_t0, state_t0 and area_t0, the person's age, segment and area at t0, and area_t1 (NULL if
    absent then).
    """
    d = deaths.select("person_id", "death_date")
    j = pairs.join(d, "person_id", "left")
    r0, r1 = F.col("r0"), F.col("r1")
    both_here = r0.isNotNull() & r1.isNotNull() & (r0["area"] == r1["area"])
    died = (F.col("death_date") > F.col("t0")) & (F.col("death_date") <= F.col("t1"))
    born = (r1["birth_date"] > F.col("t0")) & (r1["birth_date"] <= F.col("t1"))

    def row(area: Column, status: Column, state: Column, age: Column) -> Column:
        return F.struct(area.alias("area"), status.alias("status"), state.alias("state_name"), age.alias("age"))

    from_t0 = F.when(
        r0.isNotNull(),
        row(
            r0["area"],
            F.when(both_here, F.lit("stayer")).when(F.coalesce(died, F.lit(False)), F.lit("death")).otherwise(F.lit("emigrant")),
            F.when(both_here, r1["state_name"]).otherwise(r0["state_name"]),
            F.when(both_here, r1["age"]).otherwise(r0["age"]),
        ),
    )
    from_t1 = F.when(
        r1.isNotNull() & ~F.coalesce(both_here, F.lit(False)),
        row(
            r1["area"],
            F.when(F.coalesce(born, F.lit(False)), F.lit("birth")).otherwise(F.lit("immigrant")),
            r1["state_name"],
            r1["age"],
        ),
    )
    out = j.select(
        "t1",
        "t0",
        "person_id",
        r0["practice_code"].alias("emigrant_practice_code"),
        r1["practice_code"].alias("immigrant_practice_code"),
        r0["age"].alias("age_t0"),
        r0["state_name"].alias("state_t0"),
        r0["area"].alias("area_t0"),
        r1["area"].alias("area_t1"),
        F.explode(F.filter(F.array(from_t0, from_t1), lambda x: x.isNotNull())).alias("m"),
    ).select(
        "t1",
        "t0",
        "person_id",
        "m.area",
        "m.status",
        "m.state_name",
        "m.age",
        "emigrant_practice_code",
        "immigrant_practice_code",
        *(("age_t0", "state_t0", "area_t0", "area_t1") if keep_t0 else ()),
    )
    if min_age > 0:
        out = out.where(F.col("age") >= min_age)
    return out


def person_movements(
    snapshots: DataFrame, deaths: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12, min_age: int = 0
) -> DataFrame:
    """Every person in every area between t0 = t1 - months and t1, classified by status.

    ``deaths`` must be curated (one row per person). ``min_age`` is applied after classifying, so
    people who turn 17 in the period do not look like immigrants.
    """
    return movements_from_pairs(paired_months(snapshots, t1, months), deaths, min_age).select(*MOVEMENT_COLUMNS)


def traced_migrations(
    snapshots: DataFrame, deaths: DataFrame, neighbour: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12
) -> DataFrame:
    """Where immigrants were at t0 and emigrants are at t1, counted per area and direction.

    ``place`` is ``region`` for another area of the same registry, else ``neighbour`` for a row in the
    neighbouring registry, else ``untraced``. The pairing already holds both areas of a person, so only the
    neighbouring registry is joined, once by person.
    """
    moves = movements_from_pairs(paired_months(snapshots, t1, months), deaths, keep_t0=True)
    moves = moves.where(F.col("status").isin("immigrant", "emigrant"))
    beyond = paired_months(neighbour, t1, months).select(
        "person_id", F.col("r0.area").alias("beyond_t0"), F.col("r1.area").alias("beyond_t1")
    )
    came = F.col("status") == "immigrant"
    inside = F.when(came, F.col("area_t0")).otherwise(F.col("area_t1"))
    outside = F.when(came, F.col("beyond_t0")).otherwise(F.col("beyond_t1"))
    place = F.when(inside.isNotNull(), "region").when(outside.isNotNull(), "neighbour").otherwise("untraced")
    counts = (
        moves.join(beyond, "person_id", "left")
        .groupBy("area", "status", place.alias("place"), F.coalesce(inside, outside).alias("other_area"))
        .agg(F.count("*").alias("n_people"))
    )
    return counts.withColumn("share", F.col("n_people") / F.sum("n_people").over(Window.partitionBy("area", "status")))


def attach_site_status(records: DataFrame, status: DataFrame) -> DataFrame:
    """Add each migrant's practice statuses in the opposite month and the coverage flag.

    The emigrant practice (held at t0) is looked up at t1, the immigrant practice (held at t1) at
    t0: a practice that failed to submit in the other month is what makes a stayer look like a
    migrant. ``status`` is the curated submission report (one row per period and practice).
    ``migrant_data_status`` is ``missing`` when the relevant status is Closed or Missing, otherwise
    ``complete`` (an unknown status included).
    """
    s = status.select("period", "practice_code", "status_desc", "status_code")
    emi = s.select(
        F.col("period").alias("emi_period"),
        F.col("practice_code").alias("emigrant_practice_code"),
        F.col("status_desc").alias("emigrant_status_desc"),
        F.col("status_code").alias("emigrant_status_code"),
    )
    imm = s.select(
        F.col("period").alias("imm_period"),
        F.col("practice_code").alias("immigrant_practice_code"),
        F.col("status_desc").alias("immigrant_status_desc"),
        F.col("status_code").alias("immigrant_status_code"),
    )
    out = records.join(
        emi,
        (records["emigrant_practice_code"] == emi["emigrant_practice_code"]) & (records["t1"] == emi["emi_period"]),
        "left",
    ).drop(emi["emigrant_practice_code"]).drop("emi_period")
    out = out.join(
        imm,
        (out["immigrant_practice_code"] == imm["immigrant_practice_code"]) & (out["t0"] == imm["imm_period"]),
        "left",
    ).drop(imm["immigrant_practice_code"]).drop("imm_period")
    missing = ((F.col("status") == "immigrant") & F.col("immigrant_status_desc").isin(*NOT_REPORTING)) | (
        (F.col("status") == "emigrant") & F.col("emigrant_status_desc").isin(*NOT_REPORTING)
    )
    return out.withColumn(
        "migrant_data_status", F.when(F.coalesce(missing, F.lit(False)), F.lit("missing")).otherwise(F.lit("complete"))
    )


MIGRANT_COLUMNS = (
    "person_id",
    "area",
    "status",
    "state_name",
    "age",
    "emigrant_practice_code",
    "emigrant_status_desc",
    "emigrant_status_code",
    "immigrant_practice_code",
    "immigrant_status_desc",
    "immigrant_status_code",
    "migrant_data_status",
)


def migrant_records(
    snapshots: DataFrame,
    deaths: DataFrame,
    status: DataFrame,
    t1: dt.date | str = "2023-06-01",
    months: int = 12,
    min_age: int = 17,
    keep_months: bool = False,
) -> DataFrame:
    """Registry migrants aged ``min_age`` and over with their practices, statuses and coverage flag."""
    moves = movements_from_pairs(paired_months(snapshots, t1, months), deaths, min_age)
    moves = moves.where(F.col("status").isin("immigrant", "emigrant"))
    out = attach_site_status(moves, status)
    cols = (("t1", "t0") if keep_months else ()) + MIGRANT_COLUMNS
    return out.select(*cols)
