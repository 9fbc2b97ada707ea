"""Internal moves between areas: the origin-destination matrix around a focus set of areas.

The matrix has one row per (origin, destination, sex) and one column per single year of age. Rows
are filtered to the focus set and labelled while still wide; the age columns are then unpivoted
and summed by one grouped aggregate whose map-side partial step reduces every task's rows to one
per group and age before anything is shuffled. Focus sets and the code-to-name lookup are tiny
dimensions, broadcast after a row-count check (a shuffle join beyond it); every other step is a
grouped aggregate on the matrix itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popflow.functions.columns import count_label, percent_label, safe_share, strict_sum
from popflow.sources.tables import broadcast_if_bounded

OTHER_INTERNAL = "Other Internal"
# Name given to an endpoint outside the lookup; the leading "z" makes it sort last.
OTHER_AREA_NAME = "z Other England&Wales LA"
AGE_PREFIX = "age_"


class MatrixProblem(ValueError):
    """The move matrix has structural problems that make flows meaningless."""


def age_columns(od: DataFrame, prefix: str = AGE_PREFIX) -> list[str]:
    """Age columns of the matrix in age order (``age_0`` ... ``age_90``)."""
    cols = [c for c in od.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return sorted(cols, key=lambda c: int(c[len(prefix):]))


def row_moves(od: DataFrame, prefix: str = AGE_PREFIX) -> Column:
    """Sum of one row's age cells, NULL if any cell is NULL."""
    cols = age_columns(od, prefix)
    expr = F.col(cols[0])
    for c in cols[1:]:
        expr = expr + F.col(c)
    return expr


def focus_codes(lookup: DataFrame) -> DataFrame:
    return lookup.select(F.col("lad_code").alias("code")).distinct()


def _mark_focus(od: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``out_focus`` and ``in_focus`` flags by two joins to the focus codes, broadcast when bounded."""
    codes = broadcast_if_bounded(focus_codes(lookup))
    out = od.join(codes.select(F.col("code").alias("outla"), F.lit(True).alias("out_focus")), "outla", "left")
    out = out.join(codes.select(F.col("code").alias("inla"), F.lit(True).alias("in_focus")), "inla", "left")
    return out.withColumn("out_focus", F.coalesce("out_focus", F.lit(False))).withColumn(
        "in_focus", F.coalesce("in_focus", F.lit(False))
    )


def long_cells(od: DataFrame, keys: tuple[str, ...] = ("outla", "inla", "sex")) -> DataFrame:
    """One row per matrix cell: ``keys``, ``age_group`` (the column name) and ``count``, NULLs kept."""
    return od.unpivot(list(keys), age_columns(od), "age_group", "count")


def od_long_flows(od: DataFrame, lookup: DataFrame, other: str = OTHER_INTERNAL) -> DataFrame:
    """Flows touching the focus set as long rows ``(outla_group, inla_group, age_group, count)``.

    Non-focus endpoints are collapsed to one label and each age is summed over sex and collapsed
    endpoints, NULL if any summand is NULL. Rows are filtered and labelled while still wide, then
    unpivoted; the partial aggregate before the shuffle collapses them to one row per group and
    age in every task.
    """
    marked = _mark_focus(od, lookup).where(F.col("out_focus") | F.col("in_focus"))
    grouped = marked.select(
        F.when(F.col("out_focus"), F.col("outla")).otherwise(F.lit(other)).alias("outla_group"),
        F.when(F.col("in_focus"), F.col("inla")).otherwise(F.lit(other)).alias("inla_group"),
        *age_columns(od),
    )
    cells = long_cells(grouped, ("outla_group", "inla_group"))
    return cells.groupBy("outla_group", "inla_group", "age_group").agg(
        strict_sum(F.col("count").cast("double")).alias("count")
    )


def flow_totals(long_flows: DataFrame) -> DataFrame:
    """Long flows summed over age per (outla_group, inla_group), NULL if any age is NULL."""
    return long_flows.groupBy("outla_group", "inla_group").agg(strict_sum("count").alias("count"))


def label_endpoints(flows: DataFrame, lookup: DataFrame, default: str = OTHER_AREA_NAME) -> DataFrame:
    """Add ``outla_name`` and ``inla_name`` from the lookup (broadcast when bounded), ``default`` when absent."""
    names = broadcast_if_bounded(lookup.select("lad_code", "lad_name").dropDuplicates(["lad_code"]))
    out = flows.join(
        names.select(F.col("lad_code").alias("outla_group"), F.col("lad_name").alias("outla_name")),
        "outla_group",
        "left",
    )
    out = out.join(
        names.select(F.col("lad_code").alias("inla_group"), F.col("lad_name").alias("inla_name")),
        "inla_group",
        "left",
    )
    return out.withColumn("outla_name", F.coalesce("outla_name", F.lit(default))).withColumn(
        "inla_name", F.coalesce("inla_name", F.lit(default))
    )


def _stack_mid(value: str) -> Column:
    """Segment midpoint in a stack per origin, where segments with a greater ``inla_name`` lie below.

    The running sum is taken in descending name order; each origin has at most a few destinations.
    """
    w = (
        Window.partitionBy("outla_group")
        .orderBy(F.col("inla_name").desc(), F.col("inla_group").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(w), F.lit(0.0)) + F.col(value) / 2


def flow_shares(od: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each focus flow as a share of its origin's total, labelled, with stack midpoints."""
    totals = flow_totals(od_long_flows(od, lookup))
    origin = totals.groupBy("outla_group").agg(strict_sum("count").alias("origin_total"))
    shares = totals.join(origin, "outla_group").withColumn("prop_out", safe_share("count", "origin_total"))
    labelled = label_endpoints(shares, lookup)
    return labelled.select(
        "outla_group",
        "inla_group",
        "count",
        "outla_name",
        "inla_name",
        "prop_out",
        percent_label("prop_out", 1).alias("label"),
        _stack_mid("prop_out").alias("stack_mid"),
    )


def flow_counts(od: DataFrame, lookup: DataFrame) -> DataFrame:
    """Focus flows as counts labelled to the nearest hundred, with stack midpoints."""
    labelled = label_endpoints(flow_totals(od_long_flows(od, lookup)), lookup)
    return labelled.select(
        "outla_group",
        "inla_group",
        "count",
        "outla_name",
        "inla_name",
        count_label("count").alias("label"),
        _stack_mid("count").alias("stack_mid"),
    )


def pair_moves(od: DataFrame) -> DataFrame:
    """Moves per (outla, inla) over both sexes and all ages; NULL if any cell is NULL."""
    return od.groupBy("outla", "inla").agg(strict_sum(row_moves(od)).alias("moves"))


def focus_net_flows(od: DataFrame, lookup: DataFrame, other: str = OTHER_INTERNAL) -> DataFrame:
    """Gross and net moves between each pair of focus areas, and between each focus area and the rest."""
    codes = focus_codes(lookup)
    marked = _mark_focus(od, lookup).where(F.col("out_focus") | F.col("in_focus"))
    collapsed = marked.select(
        F.when(F.col("out_focus"), F.col("outla")).otherwise(F.lit(other)).alias("from_code"),
        F.when(F.col("in_focus"), F.col("inla")).otherwise(F.lit(other)).alias("to_code"),
        row_moves(od).alias("moves"),
    )
    flows = collapsed.groupBy("from_code", "to_code").agg(strict_sum("moves").alias("moves"))
    a = codes.select(F.col("code").alias("area_a"))
    b = codes.select(F.col("code").alias("area_b"))
    # Pairs of focus codes: a join of the lookup-sized focus set with itself, broadcast when bounded.
    pairs = a.join(broadcast_if_bounded(b), F.col("area_a") < F.col("area_b")).unionByName(
        a.select("area_a", F.lit(other).alias("area_b"))
    )
    ab = flows.select(F.col("from_code").alias("area_a"), F.col("to_code").alias("area_b"), F.col("moves").alias("a_to_b"))
    ba = flows.select(F.col("to_code").alias("area_a"), F.col("from_code").alias("area_b"), F.col("moves").alias("b_to_a"))
    j = pairs.join(ab, ["area_a", "area_b"], "left").join(ba, ["area_a", "area_b"], "left")
    # A pair with no rows has zero moves; a pair whose rows hold a NULL cell stays NULL.
    has_ab = flows.select(F.col("from_code").alias("area_a"), F.col("to_code").alias("area_b"), F.lit(True).alias("seen_ab"))
    has_ba = flows.select(F.col("to_code").alias("area_a"), F.col("from_code").alias("area_b"), F.lit(True).alias("seen_ba"))
    j = j.join(has_ab, ["area_a", "area_b"], "left").join(has_ba, ["area_a", "area_b"], "left")
    a_to_b = F.when(F.col("seen_ab").isNull(), F.lit(0.0)).otherwise(F.col("a_to_b"))
    b_to_a = F.when(F.col("seen_ba").isNull(), F.lit(0.0)).otherwise(F.col("b_to_a"))
    return j.select(
        "area_a", "area_b", a_to_b.alias("a_to_b"), b_to_a.alias("b_to_a"), (a_to_b - b_to_a).alias("net_a_to_b")
    )


def internal_migration_totals(od: DataFrame) -> DataFrame:
    """Every area's total inflow, outflow and net flow over the whole national matrix.

    Each matrix row is sent twice, once as its origin's outflow and once as its destination's
    inflow, and both are summed by one grouped aggregate keyed by area.
    """
    moves = row_moves(od)
    sides = od.select(
        F.explode(
            F.array(
                F.struct(F.col("outla").alias("area_code"), F.lit(False).alias("inbound"), moves.alias("moves")),
                F.struct(F.col("inla").alias("area_code"), F.lit(True).alias("inbound"), moves.alias("moves")),
            )
        ).alias("s")
    ).select("s.*")

    def side_total(inbound: bool) -> Column:
        on_side = F.col("inbound") == F.lit(inbound)
        n_rows = F.count(F.when(on_side, 1))
        n_known = F.count(F.when(on_side, F.col("moves")))
        return F.when(n_rows == 0, F.lit(0.0)).when(n_rows == n_known, F.sum(F.when(on_side, F.col("moves"))))

    g = sides.groupBy("area_code").agg(side_total(True).alias("inflow"), side_total(False).alias("outflow"))
    return g.select("area_code", "inflow", "outflow", (F.col("inflow") - F.col("outflow")).alias("net"))


def top_destinations(od: DataFrame, k: int = 5) -> DataFrame:
    """Each origin's ``k`` largest destinations by movers, ties to the smaller destination code.

    The window is partitioned by origin; an origin has at most as many rows as there are areas.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pairs = pair_moves(od).where(F.col("moves").isNotNull())
    w = Window.partitionBy("outla").orderBy(F.col("moves").desc(), F.col("inla").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("outla", F.col("rank").cast("int").alias("rank"), "inla", "moves")


def age_group_band(age_group: str | Column) -> Column:
    """Decade band of an ``age_k`` column name: ``0-16``, ``17-29``, ``30-39`` ... ``80-89``, ``90+``."""
    c = F.col(age_group) if isinstance(age_group, str) else age_group
    k = F.regexp_extract(c, r"(\d+)$", 1).cast("int")
    lo = F.floor(k / 10) * 10
    return (
        F.when(k.isNull(), F.lit(None).cast("string"))
        .when(k < 17, F.lit("0-16"))
        .when(k < 30, F.lit("17-29"))
        .when(k >= 90, F.lit("90+"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    )


def flow_band_profile(od: DataFrame, lookup: DataFrame) -> DataFrame:
    """Age-band counts and shares of each collapsed focus flow."""
    long_flows = od_long_flows(od, lookup)
    bands = long_flows.groupBy("outla_group", "inla_group", age_group_band("age_group").alias("age_band")).agg(
        strict_sum("count").alias("count")
    )
    totals = bands.groupBy("outla_group", "inla_group").agg(strict_sum("count").alias("total"))
    return bands.join(totals, ["outla_group", "inla_group"]).select(
        "outla_group", "inla_group", "age_band", "count", safe_share("count", "total").alias("share")
    )


def registry_vs_official_flows(internal_moves: DataFrame, od: DataFrame, lookup: DataFrame) -> DataFrame:
    """Registry movers against official moves for each ordered pair of distinct focus areas.

    ``internal_moves`` is the registry's (from_area, to_area, n_people) by area name.
    """
    areas = lookup.select("lad_code", "lad_name").dropDuplicates(["lad_code"])
    a = areas.select(F.col("lad_code").alias("outla"), F.col("lad_name").alias("from_area"))
    b = areas.select(F.col("lad_code").alias("inla"), F.col("lad_name").alias("to_area"))
    pairs = a.join(broadcast_if_bounded(b), F.col("outla") != F.col("inla"))
    official = pair_moves(od).withColumn("seen", F.lit(True))
    j = pairs.join(internal_moves, ["from_area", "to_area"], "left").join(official, ["outla", "inla"], "left")
    official_moves = F.when(F.col("seen").isNull(), F.lit(0.0)).otherwise(F.col("moves"))
    registry_moves = F.coalesce(F.col("n_people"), F.lit(0)).cast("long")
    return j.select(
        "outla",
        "inla",
        registry_moves.alias("registry_moves"),
        official_moves.alias("official_moves"),
        safe_share(registry_moves.cast("double"), official_moves).alias("ratio"),
    )


BLOCKING_PROBLEMS = ("self_flow", "negative", "duplicate_key")


def flow_distance_decay(od: DataFrame, pairs: DataFrame) -> DataFrame:
    """Moves of every origin and destination with their distance, and how far each origin's leavers go.

    ``prop_out`` is the pair's share of the origin's moves, ``prop_within`` the share of all destinations that
    are no farther away. Pairs with NULL moves add nothing. A window holds one origin's destinations.
    """
    moves = od.select("outla", "inla", row_moves(od).cast("double").alias("moves"), F.lit(True).alias("moved"))
    moves = moves.groupBy("outla", "inla", "moved").agg(strict_sum("moves").alias("moves"))
    both = moves.join(pairs.select("outla", "inla", "distance_km", "adjacent"), ["outla", "inla"], "full")
    both = both.withColumn("moves", F.when(F.col("moved"), F.col("moves")).otherwise(0.0))
    origin, placed = Window.partitionBy("outla"), F.col("distance_km").isNotNull()
    nearer = origin.orderBy("distance_km").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = F.coalesce(F.sum(F.when(placed, F.col("moves"))).over(nearer), F.lit(0.0))
    summed = both.select("*", F.sum("moves").over(origin).alias("total"), F.when(placed, within).alias("within"))
    return summed.select(
        "outla", "inla", "distance_km", "adjacent", "moves",
        safe_share("moves", "total").alias("prop_out"), safe_share("within", "total").alias("prop_within"),
    )


def validate_od_moves(od: DataFrame) -> DataFrame:
    """Structural problems per (outla, inla, sex): self flows, negative cells, NULL cells, repeated keys.

    Counted over the matrix's cells in long form, one grouped aggregate keyed by (outla, inla, sex).
    """
    n_ages = len(age_columns(od))
    g = long_cells(od).groupBy("outla", "inla", "sex").agg(
        (F.count(F.lit(1)) / F.lit(n_ages)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("count") < 0, 1)).alias("n_negative"),
        F.count(F.when(F.col("count").isNull(), 1)).alias("n_null"),
    )
    problems = F.filter(
        F.array(
            F.when(F.col("outla") == F.col("inla"), F.struct(F.lit("self_flow").alias("problem"), F.lit(0).cast("long").alias("n_cells"))),
            F.when(F.col("n_negative") > 0, F.struct(F.lit("negative").alias("problem"), F.col("n_negative").alias("n_cells"))),
            F.when(F.col("n_null") > 0, F.struct(F.lit("null_cell").alias("problem"), F.col("n_null").alias("n_cells"))),
            F.when(F.col("n_rows") > 1, F.struct(F.lit("duplicate_key").alias("problem"), F.col("n_rows").alias("n_cells"))),
        ),
        lambda x: x.isNotNull(),
    )
    return g.select("outla", "inla", "sex", F.explode(problems).alias("p")).select(
        "outla", "inla", "sex", F.col("p.problem").alias("problem"), F.col("p.n_cells").cast("long").alias("n_cells")
    )


def checked_od_moves(od: DataFrame) -> DataFrame:
    """The matrix, after failing the job if it has self flows, negative cells or repeated keys.

    The check is one aggregate over the matrix; it runs when this is called, before any flow job.
    """
    found = (
        validate_od_moves(od)
        .where(F.col("problem").isin(*BLOCKING_PROBLEMS))
        .groupBy("problem")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    if found:
        detail = ", ".join(f"{r['problem']}: {r['n']}" for r in found)
        raise MatrixProblem(f"move matrix has structural problems ({detail})")
    return od
