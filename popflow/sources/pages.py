"""Workbook links on stored release web pages.

A release page links to the estimates workbook among other files. Links are pulled out of the
stored HTML with a regular expression evaluated by Spark on each page row, so pages are processed
where they are stored and only the per-page result moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DATASET = "popest_release_2023"

# The value of an attribute: quoted with " or ', or bare.
VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'>]++)"""
# href value of an anchor element, after any other attributes; tag and attribute names in any case.
ANCHOR_HREF = rf"""(?i)<a(?:\s++(?!href\s*=)[^\s=>]++(?:\s*=\s*{VALUE})?)*+\s++href\s*=\s*({VALUE})"""


def anchor_hrefs(html: str = "html"):
    """Every anchor href of a page, in page order; links in comments don't count."""
    shown = F.regexp_replace(F.col(html), r"(?s)<!--.*?-->", "")
    quoted = F.regexp_extract_all(shown, F.lit(ANCHOR_HREF), 1)
    return F.transform(quoted, lambda h: F.regexp_replace(h, "^[\"']|[\"']$", ""))


def dataset_links(pages: DataFrame, name: str = DEFAULT_DATASET, suffix: str = ".xlsx") -> DataFrame:
    """Per page: how many workbook links name the dataset, and the full URL when there is exactly one.

    A link counts when its href ends with ``suffix`` (case-sensitive) and contains ``name``; repeats
    count. The URL is the page URL followed directly by the href.
    """
    links = F.filter(anchor_hrefs(), lambda h: h.endswith(suffix) & h.contains(name))
    with_links = pages.select("page_id", "url", links.alias("links"))
    n = F.size("links").cast("int")
    return with_links.select(
        "page_id",
        n.alias("n_links"),
        F.when(n == 1, F.concat(F.col("url"), F.col("links")[0])).alias("xlsx_url"),
    )
