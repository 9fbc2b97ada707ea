"""Benchmark questions in training documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders, and windows of template words
are hash-joined with those of the benchmark. One name or unit of the question must then stay one in the document;
windows that contradict what most others say of it don't count. Numbers are free, because equal ones can stand for
different things. A fixed-size bit table of the
benchmark's windows keeps all others from leaving the task that reads them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm.words import WordCodes, mixed, window_codes
from popflow.llm.work import save
from popflow.sources.tables import read_table

#: Template words in a window, and how many of them must be words of their own.
WINDOW, LITERALS = 8, 5
#: Words of the shortest item that is looked for; fewer stand in too many texts by chance.
SHORTEST = 3
#: Bits that say which window codes the benchmark has; more windows only let more others through to the join.
FILTER_BITS = 1 << 22
#: Units that may follow a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi miles mg g kg lb oz t ml l gal s sec seconds min minutes h hours days weeks months years "
    "c f k pa bar v w kw mw j kj cal kcal hz khz mhz ghz b kb mb gb tb usd eur gbp dollars euros pounds cents percent".split()
)
NUMERIC = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*(%|[^\W\d_]*)")
CAPITALISED, NUMBER, UNIT, ENDS = 1, 2, 4, 8
#: Stands between texts that are worked on together; no word holds white space. Then the words of such a group.
BREAK, GROUP = "\n.", 50_000


class TemplateCodes(WordCodes):
    """Codes of lower-cased words without outer punctuation; the last four bits say what the word may be."""

    def code(self, word: str) -> int:
        if word.isalpha() and word.islower():  # most words
            return super().code(word) & ~15 | UNIT * (word in UNITS)
        bare = word.strip(".,;:!?\"'()[]{}<>“”‘’…")
        number = NUMERIC.fullmatch(bare)
        kind = CAPITALISED * (bare[:1].isupper() and not bare[1:2].isupper())
        kind |= NUMBER * bool(number) | UNIT * (bare.lower() in UNITS) | ENDS * word.rstrip("\"')]”’").endswith((".", "!", "?", ":"))
        return super().code(bare.lower()) & ~15 | kind


def template(words: list[str], codes: TemplateCodes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's template, and which of its words are placeholders.

    A capitalised word inside a sentence is a name, a unit follows a number.
    """
    found = codes.of(words)
    kind = found & np.uint64(15)
    before = np.concatenate([np.array([ENDS], np.uint64), kind])[:-1]
    has = lambda kinds, bit: (kinds & np.uint64(bit)) != 0
    number = has(kind, NUMBER)
    unit = has(kind, UNIT) & has(before, NUMBER)
    name = has(kind, CAPITALISED) & ~has(before, ENDS) & ~number & ~unit
    out = found & ~np.uint64(15)
    for place, bit in ((name, CAPITALISED), (number, NUMBER), (unit, UNIT)):
        out[place] = bit
    return out, name | number | unit


def text_groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """Number of the first text, where each text starts, and the words of about ``GROUP`` words of texts.

    A ``BREAK`` follows every text. Short texts cost little this way, and a very long one is a group of its own.
    """
    first, starts, words = 0, [], []
    for i, text in enumerate(texts, 1):
        starts.append(len(words))
        words += (text.as_py() or "").split()
        words.append(BREAK)
        if len(words) >= GROUP or i == len(texts):
            yield first, np.array(starts), words
            first, starts, words = i, [], []


def template_windows(texts: DataFrame, wanted: np.ndarray | None = None, sizes: tuple[int, ...] = ()) -> DataFrame:
    """Windows of ``id`` and ``text``: id, ``at`` (first word), ``window`` (code), ``whole``, ``slots`` (what placeholders held).

    Windows with fewer than ``LITERALS`` words of their own say too little and are left out. A text that has no other
    is one window as a whole: of its very words, and of its template if that has enough words of its own. ``whole``
    is its number of words, and 0 for usual windows. ``wanted`` is a packed bit table of window codes; others are
    left out too, and whole windows are then taken everywhere, in the given ``sizes``.
    """
    table = texts.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bits = TemplateCodes(), None if table.value is None else np.unpackbits(table.value).view(bool)
        for batch in batches:
            rows = []
            for first, starts, words in text_groups(batch["text"]):
                shape, held = template(words, codes)
                ends = np.append(starts[1:], len(words)) - 1
                filled = np.concatenate([[0], np.cumsum(held)])

                def take(coded: np.ndarray, size: int, places: np.ndarray | None = None, whole: int = 0, plain: bool = False) -> set[int]:
                    windows = window_codes(mixed(coded), size)
                    places = np.arange(len(windows)) if places is None else places
                    if bits is not None:
                        places = places[bits[windows[places] % np.uint64(FILTER_BITS)]]
                    if not plain:
                        own = size - filled[places + size] + filled[places]
                        places = places[own * WINDOW >= LITERALS * max(size, WINDOW)]
                    texts_of = np.searchsorted(starts, places, "right") - 1
                    inside = places + size <= ends[texts_of]  # no window reaches over a break
                    for at, i in zip(places[inside].tolist(), texts_of[inside].tolist(), strict=True):
                        slots = [] if plain else [words[at + j].strip(".,;:!?").lower() for j in np.flatnonzero(held[at : at + size])]
                        rows.append((first + i, at - int(starts[i]), windows[at].astype(np.int64), whole, slots))
                    return set(texts_of[inside].tolist())

                covered = take(shape, WINDOW)
                if bits is None:
                    lengths = {i: int(ends[i] - starts[i]) for i in range(len(starts)) if i not in covered}
                    wholes = [(n, starts[[i]]) for i, n in lengths.items() if n >= SHORTEST]
                else:
                    wholes = [(n, None) for n in sizes]
                literal = codes.of(words) & ~np.uint64(15) if wholes else shape
                for n, places in wholes:
                    take(literal, n, places, n, plain=True)
                    take(shape, n, places, n)
            i, at, window, whole, slots = zip(*rows, strict=True) if rows else [[]] * 5
            columns = [batch["id"].take(pa.array(i, pa.int64())), *(pa.array(c, pa.int64()) for c in (at, window, whole)), pa.array(slots, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "at", "window", "whole", "slots"])

    return texts.mapInArrow(find, f"id {texts.schema['id'].dataType.simpleString()}, at long, window long, whole long, slots array<string>")


def agreeing_places(windows: list[dict]) -> list[int]:
    """Places of an item's windows whose names and units became what most windows of the run make of them."""
    pairs = [[(a, b) for a, b in zip(w["item_slots"], w["slots"], strict=True) if not NUMERIC.fullmatch(a)] for w in windows]
    votes = Counter(p for held in pairs for p in held)
    most = {a: b for (a, b), _ in sorted(votes.items(), key=lambda v: (v[1], v[0]))}
    return sorted({w["item_at"] for w, held in zip(windows, pairs, strict=True) if all(most[a] == b for a, b in held)})


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = batch["windows"].to_pylist()
        places = pa.array([agreeing_places(run) for run in runs], pa.list_(pa.int64()))
        same = pa.array([all(w["item_slots"] == w["slots"] for w in run) for run in runs], pa.bool_())
        out = pa.RecordBatch.from_arrays([batch["id"], batch["item"], batch["shift"], batch["whole"], places, same], ["id", "item", "shift", "whole", "places", "same"])
        yield out.filter(pc.greater(pc.list_value_length(places), 0))


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    percent: int = 50,
) -> DataFrame:
    """Documents that hold a benchmark item: id, item, ``coverage`` (percent), ``first_word``, ``n_words``, ``same_values``.

    At least ``percent`` of the item's windows occur in the document with placeholders that agree.
    ``same_values`` tells a plain copy from a question with new values. Repeated rows count once. Short items and
    those made mostly of numbers and names are found as a whole, with the same values if they have fewer words of
    their own than windows need. Null texts hold nothing, and items under ``SHORTEST`` words aren't looked for.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    item_windows = save(template_windows(items).withColumnsRenamed({"id": "item", "at": "item_at", "slots": "item_slots"}).distinct(), "items")
    place = F.pmod(F.expr("cast(window as decimal(20, 0)) + 18446744073709551616"), F.lit(FILTER_BITS)).cast("int")
    taken = item_windows.rows.select(place.alias("place")).distinct().toPandas()["place"].to_numpy()  # FILTER_BITS rows at most
    bits = np.zeros(FILTER_BITS, bool)
    bits[taken] = True
    sizes_of_whole = tuple(r["whole"] for r in item_windows.rows.where("whole > 0").select("whole").distinct().collect())
    found = template_windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), np.packbits(bits), sizes_of_whole)
    sizes = item_windows.rows.groupBy("item").agg(F.countDistinct("item_at").alias("windows"))
    hits = found.join(item_windows.rows, ["window", "whole"]).withColumn("shift", F.col("at") - F.col("item_at"))
    # One occurrence of an item keeps one shift up to an inserted or dropped word; its size is bounded by the item.
    runs = hits.groupBy("id", "item", "shift", "whole").agg(F.collect_set(F.struct("item_at", "item_slots", "slots")).alias("windows"))
    kind = f"id {runs.schema['id'].dataType.simpleString()}, item {runs.schema['item'].dataType.simpleString()}, shift long, whole long, places array<long>, same boolean"
    whole = runs.mapInArrow(_agreeing, kind).groupBy("id", "item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("held"),
        F.min(F.col("shift") + F.array_min("places")).alias("first_word"),
        F.max_by(F.array_max("places") - F.array_min("places") + F.when(F.col("whole") > 0, F.col("whole")).otherwise(WINDOW), F.size("places")).alias("n_words"),
        F.bool_and("same").alias("same_values"),
    )
    coverage = F.floor(100 * F.col("held") / F.col("windows"))
    return whole.join(sizes, "item").withColumn("coverage", coverage).where(F.col("coverage") >= percent).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "first_word", "n_words", "same_values"
    )


def document_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
