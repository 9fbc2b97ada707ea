"""Column expressions shared by the population jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays inside
whole-stage code generation and never runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names of the long event table, in the order a sheet title is tested against them.
EVENT_KEYWORDS = (
    ("population", "population"),
    ("births", "births"),
    ("deaths", "deaths"),
    ("immigration", "immigrations"),
    ("emigration", "emigrations"),
)

# Registry movement statuses and the event each one is counted as.
STATUS_EVENTS = (
    ("birth", "births"),
    ("death", "deaths"),
    ("immigrant", "immigrations"),
    ("emigrant", "emigrations"),
)

# Submission statuses that mean a practice did not report for the month.
NOT_REPORTING = ("Closed", "Missing")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL as soon as one summand is NULL (the default ``sum`` skips NULLs).

    Works as a grouped aggregate and over a window.
    """
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def safe_share(part: str | Column, total: str | Column) -> Column:
    """``part / total``, NULL when the total is NULL or zero."""
    return F.try_divide(col(part), F.nullif(col(total), F.lit(0)))


def classify_event(title: str | Column) -> Column:
    """Event name from a sheet title; the first keyword found in the lower-cased title wins."""
    lowered = F.lower(col(title))
    expr = None
    for keyword, event in EVENT_KEYWORDS:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(event)) if expr is None else expr.when(cond, F.lit(event))
    return expr.otherwise(col(title))


def status_to_event(status: str | Column) -> Column:
    """Map a movement status to its event name; other values pass through."""
    s = col(status)
    expr = None
    for st, event in STATUS_EVENTS:
        expr = F.when(s == st, F.lit(event)) if expr is None else expr.when(s == st, F.lit(event))
    return expr.otherwise(s)


def pad_age(label: str | Column) -> Column:
    """Put a leading ``0`` in front of a one-character age label; ``90+`` and NULL are kept."""
    c = col(label)
    return F.when(F.length(c) == 1, F.concat(F.lit("0"), c)).otherwise(c)


def top_code_age(age: str | Column, cap: int = 90) -> Column:
    """Harmonised label of an integer age: ``90+`` from the cap up, padded text below it."""
    a = col(age)
    return F.when(a >= cap, F.lit(f"{cap}+")).otherwise(pad_age(a.cast("string")))


def age_number(label: str | Column, cap: int = 90) -> Column:
    """Numeric age of a harmonised label: the cap for ``90+``, NULL for text that is not a number."""
    c = col(label)
    return F.when(c == F.lit(f"{cap}+"), F.lit(float(cap))).otherwise(c.try_cast("double"))


def age_on(birth_date: str | Column, day: str | Column) -> Column:
    """Whole years from birth to ``day``; a birthday on that day counts."""
    born, day = col(birth_date), col(day)
    day_of_year = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    return F.year(day) - F.year(born) - F.when(day_of_year(born) <= day_of_year(day), 0).otherwise(1)


def five_year_band(age_num: str | Column) -> Column:
    """``0-16``, ``17-19``, then five-year bands ``20-24`` ... ``85-89``, then ``90+``."""
    a = F.floor(col(age_num))
    lo = F.floor(a / 5) * 5
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 17, F.lit("0-16"))
        .when(a < 20, F.lit("17-19"))
        .when(a >= 90, F.lit("90+"))
        .otherwise(F.concat(lo.cast("int").cast("string"), F.lit("-"), (lo + 4).cast("int").cast("string")))
    )


def decade_band(age_num: str | Column) -> Column:
    """``0-16``, ``17-29``, then decades ``30-39`` ... ``80-89``, then ``90+``."""
    a = F.floor(col(age_num))
    lo = F.floor(a / 10) * 10
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 17, F.lit("0-16"))
        .when(a < 30, F.lit("17-29"))
        .when(a >= 90, F.lit("90+"))
        .otherwise(F.concat(lo.cast("int").cast("string"), F.lit("-"), (lo + 9).cast("int").cast("string")))
    )


def band_lower_bound(band: str | Column) -> Column:
    """Lower age of a band label such as ``30-39`` or ``90+``, for ordering bands."""
    return F.regexp_extract(col(band), r"^(\d+)", 1).cast("int")


def percent_label(share: str | Column, digits: int = 1) -> Column:
    """``100 * share`` with exactly ``digits`` decimals, rounded half to even, then ``%``."""
    p = col(share)
    return F.when(
        p.isNotNull(), F.concat(F.format_number(F.bround(p * 100, digits), digits), F.lit("%"))
    )


def count_label(count: str | Column) -> Column:
    """Count rounded half to even to the nearest hundred, with thousands separators."""
    c = col(count)
    return F.when(c.isNotNull(), F.format_number(F.bround(c, -2), 0))


def suppressed_label(share: str | Column, threshold: float = 0.05) -> Column:
    """Percentage with one decimal and no trailing ``.0``; NULL below the threshold or when NULL."""
    p = col(share)
    text = F.regexp_replace(F.format_number(F.bround(p * 100, 1), 1), r"\.0$", "")
    return F.when(p >= threshold, F.concat(text, F.lit("%")))


def signed_by_sex(value: str | Column, sex: str | Column, positive: str = "Male") -> Column:
    """Keep the value for the positive sex, negate it for any other non-NULL sex, NULL otherwise."""
    v, s = col(value), col(sex)
    return F.when(s == positive, v).when(s.isNotNull(), -v)


def clean_name(text: str | Column) -> Column:
    """Snake-case a header: lower-case, runs of non-alphanumerics to ``_``, trimmed, ``x`` if empty."""
    s = F.regexp_replace(F.lower(col(text)), r"[^a-z0-9]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s == "", F.lit("x")).otherwise(s)
