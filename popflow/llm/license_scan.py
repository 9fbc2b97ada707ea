"""Licence notices in documents, by the Dice coefficient of word bigrams.

A text is read as its lower-case words, so line ends, comment marks and punctuation don't matter. Two sets of a and b
bigrams reach at most 2 * min(a, b) / (a + b), so a template is only looked for in texts that hold enough of its bigrams.
There, one scan over the shared bigrams finds the passages that can reach the wanted coefficient, each as long as it has to
be. Only built-in functions run, and nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm.license_texts import NOTICES
from popflow.sources.tables import read_table


def notice_pairs(text: str) -> list[str]:
    """Bigrams of lower-case words of ASCII letters and digits in their order, as the scan reads them."""
    words = re.findall("[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def fewest_shared(size: int, percent: int) -> int:
    """Fewest bigrams that a passage shares with a template of ``size`` bigrams if they agree to ``percent``."""
    return -(-size * percent // (200 - percent))


def _kept(value: Column, name: str) -> Column:
    """A column that is computed once: Spark would compute it anew wherever a later expression names it."""
    return F.explode(F.array(value)).alias(name)


def _pair(at: Column) -> Column:
    return F.concat(F.get("words", at), F.lit(" "), F.get("words", at + 1))


def _spans(template: Column, percent: int) -> Column:
    """First and last bigram of the passages of a text that may agree with a template.

    A passage of b bigrams that shares s of the template's a agrees to p percent if 200 s - p b >= p a. So each shared
    bigram adds 200 - p, every other one takes p, and passages are where the sum rises to p a. No such passage holds a
    fall of more than (200 - 2 p) a, so a passage ends there.
    """
    size = F.size(template["pairs"])
    found = lambda s: F.when(s["peak"] >= size * percent, F.concat(s["found"], F.array(F.struct(s["first"], s["end"])))).otherwise(s["found"])

    def step(s: Column, hit: Column) -> Column:
        at, cooled = hit["at"], s["total"] - (hit["at"] - s["last"] - 1) * percent
        anew = (cooled <= 0) | (s["peak"] - cooled > size * (200 - 2 * percent))
        total = F.when(anew, 200 - percent).otherwise(cooled + 200 - percent)
        higher = anew | (total > s["peak"])
        following = F.struct(
            total.alias("total"),
            F.when(anew, at).otherwise(s["first"]).alias("first"),
            F.when(higher, total).otherwise(s["peak"]).alias("peak"),
            F.when(higher, at).otherwise(s["end"]).alias("end"),
            at.alias("last"),
            F.when(anew, found(s)).otherwise(s["found"]).alias("found"),
        )
        return F.when(F.array_contains(template["pairs"], hit["pair"]), following).otherwise(s)

    kind = "struct<total: bigint, first: int, peak: bigint, end: int, last: int, found: array<struct<first: int, end: int>>>"
    start = F.struct(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(-1), F.array()).cast(kind)
    return F.aggregate("hits", start, lambda s, hit: step(s, hit).cast(kind), found)


def license_passages(
    docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """Passages that agree with a notice to ``percent`` or more: id, ``license``, ``dice``, ``first_word``, ``n_words``, ``passage``.

    ``passage`` holds the lower-case words, counted from 0. Copies of a notice right after one another are one passage.
    Where passages overlap, the one that shares most bigrams with its notice stays, then the one with the highest
    coefficient, then the first licence by name. Null and empty texts and empty tables have none; repeated rows give
    repeated passages; other columns are ignored.
    """
    listed = [(name, sorted(set(notice_pairs(text))), len(notice_pairs(text))) for name, text in notices]
    template = lambda name, pairs, length: F.struct(
        F.lit(name).alias("license"),
        F.split(F.lit("|".join(pairs)), r"\|").alias("pairs"),
        F.lit(length).alias("length"),
        F.lit(fewest_shared(len(pairs), percent)).alias("fewest"),
    )
    templates = F.array(*(template(*t) for t in listed))
    fewest = min(fewest_shared(len(pairs), percent) for _, pairs, _ in listed)
    known = sorted({pair for _, pairs, _ in listed for pair in pairs})

    words = F.array_remove(F.split(F.lower(F.col(text_col)), "[^a-z0-9]+"), "")
    texts = docs.select(F.col(id_col).alias("id"), _kept(words, "words")).where(F.size("words") > fewest)
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 2), lambda i: _pair(i).isin(known))
    texts = texts.select("id", "words", _kept(places, "places")).where(F.size("places") >= fewest)
    texts = texts.select("id", "words", _kept(F.transform("places", lambda i: F.struct(i.alias("at"), _pair(i).alias("pair"))), "hits"))
    near = F.filter(templates, lambda t: F.size(F.array_intersect(F.col("hits.pair"), t["pairs"])) >= t["fewest"])
    spans = texts.select("id", "words", "hits", F.explode(F.array(near)).alias("near")).where(F.size("near") > 0)

    def passages(t: Column) -> Column:
        """Passages of one template with their exact coefficient; ends are also tried at the template's own length."""
        size = F.size(t["pairs"])

        def measured(first: Column, end: Column) -> Column:
            held = F.array_distinct(F.transform(F.sequence(first, end), _pair))
            shared = F.size(F.array_intersect(held, t["pairs"]))
            return F.struct((2.0 * shared / (size + F.size(held))).alias("dice"), shared.alias("shared"), first.alias("first"), end.alias("end"))

        tried = lambda s: F.array_max(
            F.array(
                measured(s["first"], s["end"]),
                measured(F.greatest(s["first"], s["end"] - t["length"] + 1), s["end"]),
                measured(s["first"], F.least(s["end"], s["first"] + t["length"] - 1)),
            )
        )
        return F.transform(_spans(t, percent), lambda s: F.struct(tried(s).alias("span"), t["license"].alias("license")))

    found = spans.select("id", "words", _kept(F.flatten(F.transform("near", passages)), "found"))
    found = found.select("id", "words", _kept(F.filter("found", lambda p: p["span"]["dice"] >= percent / 100), "found"))
    worth = lambda p: F.struct(-p["span"]["shared"], -p["span"]["dice"], p["license"], p["span"]["first"])
    beaten = lambda p: F.exists(
        "found", lambda o: (o["span"]["first"] <= p["span"]["end"]) & (o["span"]["end"] >= p["span"]["first"]) & (worth(o) < worth(p))
    )
    best = found.select("id", "words", F.explode(F.filter("found", lambda p: ~beaten(p))).alias("p"))
    n_words = F.col("p.span.end") - F.col("p.span.first") + 2
    return best.select(
        F.col("id").alias(id_col),
        F.col("p.license").alias("license"),
        F.col("p.span.dice").alias("dice"),
        F.col("p.span.first").alias("first_word"),
        n_words.alias("n_words"),
        F.array_join(F.slice("words", F.col("p.span.first") + 1, n_words), " ").alias("passage"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_passages(read_table(spark, tables_dir, "documents"))
