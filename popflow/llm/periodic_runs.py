"""Periodic runs: stretches of a text where the same words come round again and again, as loops in generated text do.

Where a run of period q begins, the text agrees with itself q words further on for the rest of the run. So runs show
among suffixes with long common beginnings. The suffixes of a text are sorted, and neighbours in that order are united
into classes from the longest common beginning down, as Kruskal's algorithm unites along the best edges. Each class
keeps its places in the text in order. When two classes meet at length l, the places that become next to each other
agree for exactly l words, and a distance far below l is the period of a run.

Texts are handled where they are read; nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.llm.words import window_codes

#: Words that a Python worker remembers before it starts anew; about 100 bytes each.
REMEMBERED = 1_000_000
RUN = "struct<start:long,length:long,period:long>"


class WordNumbers(dict):
    """A number for each word, given when it is first seen."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys and each one's rank, equal keys sharing one."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return order, ranks


def may_repeat(words: np.ndarray, shortest: int) -> bool:
    """Whether some ``shortest`` words in a row may occur twice, without which no suffixes agree for so long."""
    codes = np.sort(window_codes(words.astype(np.uint64), shortest))
    return bool((codes[1:] == codes[:-1]).any())


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Places of the suffixes in sorted order, by ranks of ever longer beginnings; a text's end comes first."""
    order, ranks = dense(words)
    width = 1
    while len(words) > 1 + int(ranks[order[-1]]):
        following = np.zeros(len(words), np.int64)
        following[:-width] = 1 + ranks[width:]
        order, ranks = dense(ranks * (len(words) + 1) + following)
        width *= 2
    return order


def common_beginnings(words: list[int], order: list[int]) -> list[int]:
    """For each suffix in sorted order, how many words it shares with the one before it."""
    size, equal, out = len(words), 0, [0] * len(words)
    before = [-1] * size
    for a, b in zip(order, order[1:], strict=False):
        before[b] = a
    shared = [0] * size
    for place, other in enumerate(before):
        if other < 0:
            equal = 0
            continue
        furthest = size - max(place, other)
        while equal < furthest and words[place + equal] == words[other + equal]:
            equal += 1
        shared[place] = equal
        equal = max(0, equal - 1)
    for rank, place in enumerate(order):
        out[rank] = shared[place]
    return out


def meeting_places(one: list[int], other: list[int]) -> Iterator[tuple[int, int]]:
    """Neighbours (lower, higher) of the united places of which each list has one; ``one`` is the shorter."""
    for i, place in enumerate(one):
        at = bisect_left(other, place)
        if at and (i == 0 or one[i - 1] < other[at - 1]):
            yield other[at - 1], place
        if at < len(other) and (i + 1 == len(one) or other[at] < one[i + 1]):
            yield place, other[at]


def find_runs(words: np.ndarray, times: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, period) of at least ``times`` periods and ``min_words`` words, in order."""
    # A run of period q agrees with itself, q words on, for its length less q.
    least = max(times, min_words)
    shortest = least - least // times
    if len(words) < least or not may_repeat(words, shortest):
        return []
    order = suffix_order(words)
    text, order = words.tolist(), order.tolist()
    lengths = common_beginnings(text, order)
    parent, places, runs = list(range(len(order))), [[p] for p in order], []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    edges = [i for i, length in enumerate(lengths) if length >= shortest]
    for i in sorted(edges, key=lengths.__getitem__, reverse=True):
        few, many, length = root(i - 1), root(i), lengths[i]
        if len(places[few]) > len(places[many]):
            few, many = many, few
        for low, high in meeting_places(places[few], places[many]):
            period = high - low
            # One word further to the left would agree too unless the run begins here.
            if length >= (times - 1) * period and length + period >= min_words and (low == 0 or text[low - 1] != text[high - 1]):
                runs.append((low, length + period, period))
        for place in places[few]:
            insort(places[many], place)
        parent[few], places[few] = many, []
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats: of each run, what follows its first period goes."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", times: int = 4, min_words: int = 6
) -> DataFrame:
    """One row per row of ``docs``: id, ``runs`` (start, length and smallest period, in words) and ``collapsed``.

    A run is a stretch of at least ``times`` periods and ``min_words`` words that repeats itself and can't be
    extended. Words end at ASCII white space and are compared exactly. Runs are in order of start, then period, and
    may overlap. ``collapsed`` is the text with one period left of each run, words joined by one space. Null and
    empty texts have no runs and collapse to an empty text; repeated rows are handled alike.
    """
    if times < 2:
        raise ValueError("a run has two periods at least")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            runs, left = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
                found = find_runs(numbers.of(words), times, min_words)
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                left.append(collapse(words, found).decode())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(runs, kind), pa.array(left, pa.string())], ["id", "runs", "collapsed"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_col)


def run_digests(found: DataFrame) -> DataFrame:
    """For each row of ``periodic_runs``: number of runs, the longest one, and digests of all runs and the collapsed text.

    Of equally long runs the first counts, then the one with the shortest period.
    """
    # Runs are in that order already, so the first of the greatest length is wanted.
    longest = F.element_at(F.filter("runs", lambda r: r["length"] == F.array_max(F.col("runs.length"))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", F.when(F.size("runs") > 0, longest))
    return top.select(
        *(c for c in found.columns if c not in ("runs", "collapsed")),
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
