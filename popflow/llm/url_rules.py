"""Allow and block rules for page URLs, found through each rule's rarest literal token.

A rule is indexed under one word that any URL it fits must contain: the one that fewest URLs have. Each
URL looks up its own words in that index and runs regular expressions only for the rules it finds. The
index is a constant of the plan, as large as the list of rules, so URLs are neither joined nor shuffled.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path`` (``/`` first)."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """Regular expression over host and path written together."""
        return r"^(?:[^/]*\.)?" + re.sub(r"([^\w/])", r"\\\1", self.name)

    def literals(self) -> list[str]:
        """Whole words in every URL that the rule fits; the path's last word may go on, unless ``/`` ends it."""
        return sorted({*self.host.split("."), *self.path.split("/")[:-1]} - {""})


#: The site policy: English pages under .net are wanted, other .net pages and German .com pages are not.
SITE_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    empty = F.lit("")
    return (
        F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), empty),
        F.coalesce(path, empty),
    )


def url_words() -> Column:
    """Distinct words of a row's ``host`` and ``path``."""
    return F.array_distinct(F.concat(F.split("host", r"\."), F.split("path", "/")))


def rarest_literals(urls: DataFrame, rules: tuple[Rule, ...]) -> dict[str, list[Rule]]:
    """Rules by the literal that fewest of all ``urls`` contain (ties: the first by name)."""
    literals = sorted({w for rule in rules for w in rule.literals()})
    counts = (
        urls.select(F.explode(F.array_intersect(url_words(), F.array(*map(F.lit, literals)))).alias("word"))
        .groupBy("word")
        .count()
    )
    seen = {row["word"]: row["count"] for row in counts.collect()}  # one row for each literal at most
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.literals(), key=lambda w: (seen.get(w, 0), w))].append(rule)
    return index


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides, at equal length the first by name; without one, ``rule`` is null and
    ``verdict`` is ``default``. A null URL or one without ``://`` has an empty host and path. Repeated
    rows are judged alike. Each rule needs a host and a path that begins with ``/``.
    """
    for rule in rules:
        if not rule.host or not rule.path.startswith("/"):
            raise ValueError(f"rule {rule.name!r} needs a host and a path that begins with /")
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias(id_col), host.alias("host"), path.alias("path"))
    if not rules:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    index = rarest_literals(urls, rules)
    size = 2 * len(index)
    buckets = defaultdict(list)
    words = sorted(index)
    places = pages.sparkSession.range(1).select(*(F.pmod(F.xxhash64(F.lit(w)), F.lit(size)) for w in words)).first()
    for word, place in zip(words, places, strict=True):
        buckets[place] += [(word, rule) for rule in index[word]]
    entry = lambda word, rule: F.struct(
        F.lit(word).alias("word"), F.lit(rule.pattern).alias("pattern"), F.lit(len(rule.name)).alias("long"),
        F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"),
    )
    kind = "array<struct<word:string,pattern:string,long:int,name:string,verdict:string>>"
    table = F.array(*(F.array(*(entry(*e) for e in buckets[i])).cast(kind) for i in range(size)))
    found = F.flatten(
        F.transform(
            url_words(),
            lambda w: F.filter(F.get(table, F.pmod(F.xxhash64(w), F.lit(size)).cast("int")), lambda r: r["word"] == w),
        )
    )
    whole = F.concat("host", "path")
    fitting = F.filter(found, lambda r: F.regexp_like(whole, r["pattern"]))
    first = F.array_min(F.transform(fitting, lambda r: F.struct((-r["long"]).alias("long"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    return urls.withColumn("best", first).select(
        id_col, "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site policy's verdict on every stored page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


#: What ``page_verdicts`` returns, in DuckDB SQL over the table ``pages``.
PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, coalesce(CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) END, '') AS rest FROM pages
), split AS (
    SELECT page_id,
        translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
), judged AS (
    SELECT *, CASE
        WHEN ends_with('.' || host, '.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
        WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
        WHEN ends_with('.' || host, '.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
        WHEN ends_with('.' || host, '.net') AND starts_with(path, '/') THEN 'net/'
    END AS rule FROM split
)
SELECT page_id, host, path, rule, CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict FROM judged
"""
