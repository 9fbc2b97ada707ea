"""Registry counts: population, births, deaths and migration by segment, age and area.

All counts are grouped aggregates with map-side partial counting. The population is completed to
the grid of observed segment, age and area values; the grid's size is the product of those three
small dimensions (not of the number of people), and it is built from one aggregated row.

The population at t1 and the flows since t0 come out of one classification of people: stayers,
immigrants and births are exactly the people registered at t1, so one grouped count over the
movement rows yields every cell, and the snapshots are scanned and shuffled by person once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popflow.functions.columns import status_to_event
from popflow.operators.movements import (
    attach_site_status,
    movements_from_pairs,
    paired_months,
    paired_curated_months,
    paired_months_all,
    person_movements,
)
from popflow.sources.registry import as_date, curate_deaths, curate_snapshots, shift_months
from popflow.sources.tables import materialise

ADJUSTED_METHOD = "removing known missing GP practices"


def complete_grid(
    counts: DataFrame, dims: tuple[str, ...], value: str, fill: float = 0.0, materialised: bool = False
) -> DataFrame:
    """Add every missing combination of the observed values of ``dims`` with ``value`` = ``fill``.

    A NULL is a dimension value like any other. Existing NULL values are filled too. ``counts`` is
    read twice (for the observed values and for the join), so unless the caller says it is already
    ``materialised`` it is saved once first; its size is at most that of the grid.
    """
    if not materialised:
        counts = materialise(counts)
    sets = counts.agg(*[F.collect_set(F.struct(F.col(d).alias("v"))).alias(f"{d}_set") for d in dims])
    grid = sets
    for d in dims:
        grid = grid.select("*", F.explode(f"{d}_set").alias(f"{d}_x")).drop(f"{d}_set")
        grid = grid.withColumn(d, F.col(f"{d}_x.v")).drop(f"{d}_x")
    grid = grid.select(*dims)
    c = counts.select(*[F.col(d).alias(f"{d}_c") for d in dims], F.col(value).alias("value_c"))
    cond = [grid[d].eqNullSafe(c[f"{d}_c"]) for d in dims]
    joined = grid.join(c, cond, "left")
    return joined.select(*dims, F.coalesce(F.col("value_c"), F.lit(fill)).alias(value))


def registry_population(snapshots: DataFrame, period: dt.date | str = "2023-06-01", uplift: float = 1.0) -> DataFrame:
    """Registered population at one month by segment, age and area, zero-filled over the grid."""
    period = as_date(period)
    curated = curate_snapshots(snapshots).where(F.col("attribute_period") == F.lit(period))
    counts = curated.groupBy("state_name", "age", "area").agg(
        (F.count(F.lit(1)) * F.lit(float(uplift))).alias("num_people")
    )
    filled = complete_grid(counts, ("state_name", "age", "area"), "num_people")
    return filled.select(F.lit("population").alias("event"), "state_name", "age", "area", "num_people")


def sorted_population(population: DataFrame) -> DataFrame:
    """Population rows numbered in published order: area, age, then segment, NULLs last."""
    from popflow.operators.compare import number_rows

    order = [
        F.col("area").asc_nulls_last(),
        F.col("age").asc_nulls_last(),
        F.col("state_name").asc_nulls_last(),
    ]
    numbered = number_rows(population, order)
    return numbered.select("position", "event", "state_name", "age", "area", "num_people")


def count_events(moves: DataFrame, keys: tuple[str, ...] = (), uplift: float = 1.0) -> DataFrame:
    """Movement rows other than stayers counted per event, segment, age and area (plus ``keys``)."""
    flows = moves.where(F.col("status") != "stayer").withColumn("event", status_to_event("status"))
    return flows.groupBy(*keys, "event", "state_name", "age", "area").agg(
        (F.count(F.lit(1)) * F.lit(float(uplift))).alias("num_people")
    )


def registry_event_counts(
    snapshots: DataFrame, deaths: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12, uplift: float = 1.0
) -> DataFrame:
    """Births, deaths, immigrations and emigrations between t0 and t1 by segment, age and area."""
    moves = person_movements(snapshots, deaths, t1, months, min_age=0)
    return count_events(moves, uplift=uplift).select("event", "state_name", "age", "area", "num_people")


def revision_history(snapshots: DataFrame, deaths: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12, vintages: int = 12) -> DataFrame:
    """Event totals per area at t1 as they were known one to ``vintages`` months later.

    ``deaths`` are the raw registrations. Each row counts once for every date by which it had arrived. The
    date becomes part of the person's key, so all dates are curated and compared in one pass.
    """
    dates = [shift_months(as_date(t1), n) for n in range(1, vintages + 1)]

    def as_known(rows: DataFrame, arrived: str) -> DataFrame:
        midnight = lambda day: F.timestamp_seconds(F.unix_date(day) * 86400)
        known = F.filter(F.array(*map(F.lit, dates)), lambda day: F.col(arrived) < midnight(day))
        return rows.withColumn("known_at", F.explode(known)).withColumn("person_id", F.struct("known_at", "person_id")).drop("known_at")

    moves = person_movements(as_known(snapshots, "extracted_at"), curate_deaths(as_known(deaths, "registered_at")), t1, months, min_age=0)
    flows = moves.where(F.col("status") != "stayer")
    return flows.groupBy(F.col("person_id.known_at").alias("known_at"), "area", status_to_event("status").alias("event")).agg(
        F.count("*").alias("num_people")
    )


def net_migration(event_counts: DataFrame) -> DataFrame:
    """Immigrations minus emigrations per segment, age and area (an absent side counts 0)."""
    signed = F.when(F.col("event") == "immigrations", F.col("num_people")).otherwise(-F.col("num_people"))
    return (
        event_counts.where(F.col("event").isin("immigrations", "emigrations"))
        .groupBy("state_name", "age", "area")
        .agg(F.sum(signed).alias("num_people"))
        .select(F.lit("net_migrations").alias("event"), "state_name", "age", "area", "num_people")
    )


def event_proportions(event_counts: DataFrame) -> DataFrame:
    """Each segment-and-age cell's share of its area's event total.

    The totals are a grouped aggregate joined back (one row per area and event), so no window has to
    hold a whole area in one task.
    """
    totals = event_counts.groupBy("area", "event").agg(F.sum("num_people").alias("total"))
    return event_counts.join(totals, ["area", "event"]).select(
        "event", "state_name", "age", "area", "num_people", F.try_divide(F.col("num_people"), F.nullif("total", F.lit(0))).alias("prop")
    )


def events_by_age(event_counts: DataFrame) -> DataFrame:
    """Registry events by area, event and age, summed over segments."""
    return event_counts.groupBy("area", "event", "age").agg(F.sum("num_people").alias("num_people"))


POPULATION_STATUSES = ("stayer", "immigrant", "birth")
MIGRANT_STATUSES = ("immigrant", "emigrant")


def registry_cells(moves: DataFrame, adjusted_min_age: int | None = None) -> DataFrame:
    """Population at t1, the flows since t0 and, optionally, the coverage-adjusted migrations, in one count.

    ``moves`` are movement rows for all ages. Each row feeds up to three cells, told apart by
    ``source``: ``registry`` ``population`` (people present at t1), ``registry`` flow events (every
    status but stayer) and, when ``adjusted_min_age`` is given, ``adjusted`` migrations (migrants of
    that age and over whose move is not explained by a non-reporting practice; ``moves`` must then
    carry ``migrant_data_status``). Columns: source, event, state_name, age, area, n (people).
    """
    s = F.col("status")

    def cell(source: str, event: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), event.alias("event"))

    labels = [
        F.when(s.isin(*POPULATION_STATUSES), cell("registry", F.lit("population"))),
        F.when(s != "stayer", cell("registry", status_to_event(s))),
    ]
    if adjusted_min_age is not None:
        kept = s.isin(*MIGRANT_STATUSES) & (F.col("age") >= adjusted_min_age) & (F.col("migrant_data_status") != "missing")
        labels.append(F.when(kept, cell("adjusted", status_to_event(s))))
    exploded = moves.select(
        F.explode(F.filter(F.array(*labels), lambda x: x.isNotNull())).alias("c"), "state_name", "age", "area"
    )
    return exploded.groupBy(F.col("c.source").alias("source"), F.col("c.event").alias("event"), "state_name", "age", "area").agg(
        F.count(F.lit(1)).alias("n")
    )


def _events_from_cells(cells: DataFrame, year: int, uplift: float) -> DataFrame:
    reg = cells.where(F.col("source") == "registry").withColumn("num_people", F.col("n") * F.lit(float(uplift)))
    pop = complete_grid(
        reg.where(F.col("event") == "population").select("state_name", "age", "area", "num_people"),
        ("state_name", "age", "area"),
        "num_people",
        materialised=True,
    ).withColumn("event", F.lit("population"))
    flows = reg.where(F.col("event") != "population").select("event", "state_name", "age", "area", "num_people")
    return (
        pop.unionByName(flows)
        .withColumn("year", F.lit(year))
        .select("event", "state_name", "age", "num_people", "area", "year")
    )


def registry_events(
    snapshots: DataFrame, deaths: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12, uplift: float = 1.0
) -> DataFrame:
    """Zero-filled population at t1 stacked with the (not zero-filled) flows since t0, with ``year``."""
    t1 = as_date(t1)
    moves = movements_from_pairs(paired_months(snapshots, t1, months), deaths, 0)
    cells = materialise(registry_cells(moves))
    return _events_from_cells(cells, t1.year, uplift)


def registry_sources(
    snapshots: DataFrame,
    deaths: DataFrame,
    status: DataFrame,
    t1: dt.date | str = "2023-06-01",
    months: int = 12,
    min_age: int = 17,
    uplift: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """``registry_events`` and ``adjusted_migrations`` from one classification of people.

    Both tables come from the same movement rows (practice statuses attached by broadcast joins to
    the month-and-practice status table), counted once and saved, so the person-level snapshots
    are scanned and shuffled once for both.
    """
    t1 = as_date(t1)
    moves = attach_site_status(movements_from_pairs(paired_months(snapshots, t1, months), deaths, 0), status)
    cells = materialise(registry_cells(moves, adjusted_min_age=min_age))
    adjusted = cells.where(F.col("source") == "adjusted").select(
        "event",
        "state_name",
        "age",
        "area",
        F.col("n").alias("num_people"),
        F.lit(t1.year).alias("year"),
        F.lit(ADJUSTED_METHOD).alias("method"),
    )
    return _events_from_cells(cells, t1.year, uplift), adjusted


def registry_balance_check(
    snapshots: DataFrame, deaths: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12
) -> DataFrame:
    """Population at t1 against population at t0 plus births and immigrations, minus deaths and emigrations.

    Populations are counted straight from the curated snapshots and the flows from the movement
    classification, so a residual other than 0 exposes a classification error.
    """
    t1 = as_date(t1)
    t0 = shift_months(t1, -months)
    curated = curate_snapshots(snapshots).where(F.col("attribute_period").isin(t0, t1))
    pops = curated.groupBy("area").agg(
        F.count(F.when(F.col("attribute_period") == F.lit(t0), 1)).alias("pop_t0"),
        F.count(F.when(F.col("attribute_period") == F.lit(t1), 1)).alias("pop_t1"),
    )
    moves = person_movements(snapshots, deaths, t1, months, 0)
    flows = moves.groupBy("area").agg(
        *[
            F.count(F.when(F.col("status") == s, 1)).alias(n)
            for s, n in (("birth", "births"), ("death", "deaths"), ("immigrant", "immigrations"), ("emigrant", "emigrations"))
        ]
    )
    j = pops.join(flows, "area", "full_outer")
    cols = ["pop_t0", "pop_t1", "births", "deaths", "immigrations", "emigrations"]
    j = j.select("area", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return j.withColumn(
        "residual",
        F.col("pop_t1") - F.col("pop_t0") - F.col("births") - F.col("immigrations") + F.col("deaths") + F.col("emigrations"),
    )


def monthly_migration_series(snapshots: DataFrame, deaths: DataFrame, months: int = 12, t1_months: DataFrame | None = None) -> DataFrame:
    """Registry events per area for every month t1 that has a snapshot ``months`` earlier."""
    return _monthly_events(movements_from_pairs(paired_months_all(snapshots, months, t1_months), deaths, 0))


def curated_migration_series(curated: DataFrame, deaths: DataFrame, t1s: Iterable[dt.date], months: int = 12) -> DataFrame:
    """``monthly_migration_series`` of the months ``t1s``, over curated snapshots."""
    unused = {c: F.lit(None).cast(curated.schema[c].dataType) for c in ("practice_code", "age", "state_name")}
    pairs = paired_curated_months(curated.withColumns(unused), t1s, months)
    stayed = F.coalesce(F.col("r0.area") == F.col("r1.area"), F.lit(False))  # most people, and no event
    return _monthly_events(movements_from_pairs(pairs.where(~stayed), deaths, 0))


def _monthly_events(moves: DataFrame) -> DataFrame:
    flows = moves.where(F.col("status") != "stayer").withColumn("event", status_to_event("status"))
    return flows.groupBy("t1", "area", "event").agg(F.count(F.lit(1)).alias("num_people"))


def monthly_adjusted_series(
    snapshots: DataFrame, deaths: DataFrame, status: DataFrame, months: int = 12, min_age: int = 17
) -> DataFrame:
    """Raw and coverage-adjusted migrant counts per area for every comparable month."""
    moves = movements_from_pairs(paired_months_all(snapshots, months), deaths, min_age)
    moves = moves.where(F.col("status").isin("immigrant", "emigrant"))
    flagged = attach_site_status(moves, status).withColumn("event", status_to_event("status"))
    return flagged.groupBy("t1", "area", "event").agg(
        F.count(F.lit(1)).alias("num_raw"),
        F.count(F.when(F.col("migrant_data_status") == "complete", 1)).alias("num_adjusted"),
    )


def adjusted_migrations(records: DataFrame, t1: dt.date | str = "2023-06-01") -> DataFrame:
    """Migrant rows not flagged ``missing``, counted per segment, status, age and area."""
    t1 = as_date(t1)
    kept = records.where(F.col("migrant_data_status") != "missing")
    return (
        kept.groupBy("state_name", "status", "age", "area")
        .agg(F.count(F.lit(1)).alias("num_people"))
        .select(
            status_to_event("status").alias("event"),
            "state_name",
            "age",
            "area",
            "num_people",
            F.lit(t1.year).alias("year"),
            F.lit(ADJUSTED_METHOD).alias("method"),
        )
    )


def coverage_summary(records: DataFrame) -> DataFrame:
    """Per area and direction: migrants kept, migrants removed as non-reporting artefacts, and the share removed."""
    g = records.groupBy("area", "status").agg(
        F.count(F.when(F.col("migrant_data_status") == "complete", 1)).alias("n_complete"),
        F.count(F.when(F.col("migrant_data_status") == "missing", 1)).alias("n_missing"),
    )
    return g.withColumn(
        "share_missing", F.try_divide(F.col("n_missing").cast("double"), F.nullif(F.col("n_complete") + F.col("n_missing"), F.lit(0)))
    )


def false_migrants_by_practice(records: DataFrame) -> DataFrame:
    """Flagged migrants per practice and status: the practice that failed to submit explains them."""
    flagged = records.where(F.col("migrant_data_status") == "missing")
    emi = F.col("status") == "emigrant"
    return (
        flagged.select(
            "area",
            "status",
            F.when(emi, F.col("emigrant_practice_code")).otherwise(F.col("immigrant_practice_code")).alias("practice_code"),
            F.when(emi, F.col("emigrant_status_desc")).otherwise(F.col("immigrant_status_desc")).alias("status_desc"),
        )
        .groupBy("area", "status", "practice_code", "status_desc")
        .agg(F.count(F.lit(1)).alias("n_people"))
    )


def state_transitions(snapshots: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12) -> DataFrame:
    """Segment transition matrix of people registered at both months, per t1 area, with row shares."""
    pairs = paired_months(snapshots, t1, months).where(F.col("r0").isNotNull() & F.col("r1").isNotNull())
    g = pairs.groupBy(
        F.col("r1.area").alias("area"), F.col("r0.state_name").alias("state_t0"), F.col("r1.state_name").alias("state_t1")
    ).agg(F.count(F.lit(1)).alias("n_people"))
    totals = g.groupBy(F.col("area").alias("t_area"), F.col("state_t0").alias("t_state")).agg(
        F.sum("n_people").alias("total")
    )
    cond = (F.col("area") == F.col("t_area")) & F.col("state_t0").eqNullSafe(F.col("t_state"))
    return g.join(totals, cond).select(
        "area", "state_t0", "state_t1", "n_people", (F.col("n_people") / F.col("total")).alias("share")
    )


def registry_internal_moves(snapshots: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12) -> DataFrame:
    """People registered at both months in different areas, per origin and destination area."""
    pairs = paired_months(snapshots, t1, months).where(
        F.col("r0").isNotNull() & F.col("r1").isNotNull() & (F.col("r0.area") != F.col("r1.area"))
    )
    return pairs.groupBy(F.col("r0.area").alias("from_area"), F.col("r1.area").alias("to_area")).agg(
        F.count(F.lit(1)).alias("n_people")
    )


def practice_transfers(snapshots: DataFrame, t1: dt.date | str = "2023-06-01", months: int = 12) -> DataFrame:
    """People who changed practice between the two months, per origin and destination practice and area."""
    pairs = paired_months(snapshots, t1, months)
    a, b = F.col("r0.practice_code"), F.col("r1.practice_code")
    moved = pairs.where(F.col("r0").isNotNull() & F.col("r1").isNotNull() & a.isNotNull() & b.isNotNull() & (a != b))
    return moved.groupBy(
        F.col("r0.area").alias("from_area"), a.alias("from_practice"), F.col("r1.area").alias("to_area"), b.alias("to_practice")
    ).agg(F.count(F.lit(1)).alias("n_people"))


def practice_list_sizes(snapshots: DataFrame) -> DataFrame:
    """Registered list size of each practice (NULL being a group) in every snapshot month."""
    return (
        curate_snapshots(snapshots)
        .groupBy("attribute_period", "practice_code")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )
