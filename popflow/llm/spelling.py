"""Spelling variants: rare words that differ in one letter from a much more frequent word.

Two words with one differing letter have an equal first or an equal last half. So every word is sent to where the words
with its halves are, and searched there in a suffix index of these words: one half is matched exactly, and the search
goes on across the other half with one letter changed, added or left out. The index holds the ranks of all suffixes of
the delimited words, and a search keeps nothing but an interval of ranks, however many words lie in it. Words are
searched from their ends towards their starts; the reversed words serve the searches the other way round.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popflow.llm.periodic_runs import dense
from popflow.llm.work import save

#: Words in one index, about 150 bytes each while it is searched; also how many of one half are kept together.
BLOCK = 50_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 1_000_000
#: Letters of ASCII and of the Latin-1 supplement.
LETTERS = "A-Za-zÀ-ÿ"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(texts: DataFrame, min_length: int) -> DataFrame:
    """``word`` and ``n`` of all words of ``text`` with at least ``min_length`` letters, A-Z read as a-z."""
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def emit(counts: Counter) -> pa.RecordBatch:
        folded: Counter = Counter()
        for word, n in counts.items():
            folded[word.translate(FOLD)] += n
        return pa.RecordBatch.from_arrays([pa.array(folded.keys(), pa.string()), pa.array(folded.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(pattern.findall(text.as_py() or ""))
            if len(counts) > COUNTED:
                yield emit(counts)
                counts = Counter()
        yield emit(counts)

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixIndex:
    """Ranks of the suffixes of distinct words, each word closed by a delimiter of its own."""

    def __init__(self, words: list[str]):
        self.words = words
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        delimiters = self.starts + lengths
        self.alphabet, letters = np.unique(np.delete(points, delimiters), return_inverse=True)
        # Delimiters sort before all letters and in the order of their words, so no comparison goes past them.
        ranks = np.empty(len(points), np.int64)
        ranks[delimiters] = np.arange(len(words))
        inside = np.ones(len(points), bool)
        inside[delimiters] = False
        ranks[inside] = len(words) + letters
        self.letter = np.where(inside, ranks - len(words), -1)
        order, ranks = dense(ranks)
        width = 1
        while len(points) > 1 + int(ranks[order[-1]]):
            following = np.zeros(len(points), np.int64)
            following[:-width] = 1 + ranks[width:]
            order, ranks = dense(ranks * (len(points) + 1) + following)
            width *= 2
        self.size = len(points)
        before = self.letter[order - 1]
        first = np.isin(order, self.starts, assume_unique=True)
        before[first] = -1
        #: The letter before each suffix in order of rank, and where that letter was seen last.
        self.before = before
        by_letter = np.argsort(before, kind="stable")
        self.seen = np.full(self.size, -1)
        same = np.flatnonzero(before[by_letter][1:] == before[by_letter][:-1]) + 1
        self.seen[by_letter[same]] = by_letter[same - 1]
        #: (letter, rank) of the suffixes that have a letter before them; the place in it gives the longer suffix's rank.
        self.steps = before[by_letter[len(words) :]] * self.size + by_letter[len(words) :]
        self.whole = np.flatnonzero(first)
        self.word_of = np.searchsorted(self.starts, order[self.whole])

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that have ``letter`` before those of ``low`` to ``high``."""
        shift = len(self.words)
        return tuple(shift + np.searchsorted(self.steps, letter * self.size + end) for end in (low, high))

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with each distinct letter that stands before one of its suffixes."""
        width = high - low
        wide = np.flatnonzero(width > len(self.alphabet))
        narrow = np.flatnonzero(width <= len(self.alphabet))
        number = np.repeat(narrow, width[narrow])
        ends = np.cumsum(width[narrow])
        rank = np.arange(len(number)) - np.repeat(ends - width[narrow], width[narrow]) + low[number]
        new = (self.seen[rank] < low[number]) & (self.before[rank] >= 0)
        every = np.arange(len(self.alphabet))
        return np.concatenate([number[new], np.repeat(wide, len(every))]), np.concatenate([self.before[rank[new]], np.tile(every, len(wide))])

    def one_letter_off(self, asked: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked word, word of the index) that end in the same ``exact`` letters and differ in one letter before them."""
        lengths = np.fromiter(map(len, asked), np.int64, len(asked))
        starts = np.cumsum(lengths) - lengths
        points = np.frombuffer("".join(asked).encode("utf-32-le"), np.uint32)
        letters = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        letters[self.alphabet[letters] != points] = -1  # never before any suffix of the index
        query, left, stop = np.arange(len(asked)), lengths, lengths - exact
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(self.words))
        while (more := (left > stop) & (high > low)).any():
            left = left - more
            at = np.flatnonzero(more)
            low[at], high[at] = self.extend(letters[starts[at] + left[at]], low[at], high[at])
        alive = high > low
        query, left, low, high = query[alive], left[alive], low[alive], high[alive]
        nothing = np.empty(0, np.int64)
        found, changed = [nothing], (nothing,) * 4  # query, letters left to match, interval
        while len(query) or len(changed[0]):
            # Words with their one change go on exactly.
            one, rest, a, b = changed
            found.append(self._whole_words(one[rest == 0], a[rest == 0], b[rest == 0]))
            one, rest, a, b = (x[rest > 0] for x in changed)
            states = [(one, rest - 1, *self.extend(letters[starts[one] + rest - 1], a, b))]
            # The others change here: by a letter more, another letter or a letter less.
            inner = left > 0
            own = np.where(inner, letters[np.where(inner, starts[query] + left - 1, 0)], -1)
            number, letter = self.letters_before(low, high)
            a, b = self.extend(letter, low[number], high[number])
            states.append((query[number], left[number], a, b))
            other = inner[number] & (letter != own[number])
            states.append((query[number[other]], left[number[other]] - 1, a[other], b[other]))
            states.append((query[inner], left[inner] - 1, low[inner], high[inner]))
            changed = tuple(map(np.concatenate, zip(*states, strict=True)))
            changed = tuple(x[changed[3] > changed[2]] for x in changed)
            low, high = self.extend(own[inner], low[inner], high[inner])
            query, left = query[inner][high > low], left[inner][high > low] - 1
            low, high = low[high > low], high[high > low]
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.words), pairs % len(self.words)

    def _whole_words(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Queries with the word that makes up a whole suffix of their interval, as one number each."""
        a, b = np.searchsorted(self.whole, low), np.searchsorted(self.whole, high)
        hit = b > a
        return query[hit] * len(self.words) + self.word_of[a[hit]]


class HalfSearch:
    """Words with an equal half, by an index of the words and one of the words reversed."""

    def __init__(self, words: dict[bool, dict[str, int]]):
        self.count = {back: list(held.values()) for back, held in words.items()}
        self.index = {back: SuffixIndex([w[::-1] for w in held] if back else list(held)) for back, held in words.items() if held}

    def near(self, asked: list[str], back: bool) -> Iterator[tuple[str, str, int]]:
        """(asked, near word, its count) for words with an equal last half, or an equal first half if ``back``.

        Pairs with an equal first half are left to that search, should their last halves be equal as well.
        """
        if back not in self.index or not asked:
            return
        index, halves = self.index[back], np.array([len(w) // 2 if back else len(w) - len(w) // 2 for w in asked])
        one, other = index.one_letter_off([w[::-1] for w in asked] if back else asked, halves)
        for a, b in zip(one.tolist(), other.tolist(), strict=True):
            word, near = asked[a], index.words[b]
            if back:
                yield word, near[::-1], self.count[back][b]
            elif not near.startswith(word[: len(word) // 2]):
                yield word, near, self.count[back][b]


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of the ``words`` (``word``, ``n``) that differ in one letter.

    Words are distinct. Those of one letter have no half to match and aren't compared.
    """
    size = F.char_length("word")
    # A word one letter shorter or longer looks under its own halves, so each word waits under those as well.
    def lengths(half: Callable[[Column], Column]) -> Column:
        return F.array_distinct(F.array(*(half((size + step) / 2) for step in (-1, 0, 1))))

    waits = words.where(size > 1).select(
        "word", "n", F.explode(F.map_from_arrays(F.array(F.lit(True), F.lit(False)), F.array(lengths(F.floor), lengths(F.ceil)))).alias("back", "halves")
    ).select("word", "n", "back", F.explode("halves").alias("half"))
    own = F.when(F.col("back"), F.floor(size / 2)).otherwise(F.ceil(size / 2))
    text = F.when(F.col("back"), F.expr("left(word, half)")).otherwise(F.expr("right(word, half)"))
    placed = waits.select("word", "n", "back", F.xxhash64("back", text).alias("key"), (F.col("half") == own).alias("asks"))
    counts = placed.groupBy("key").agg(F.count("*").alias("held"))
    crowded = counts.where(F.col("held") > block).select("key", F.ceil(F.col("held") / block).cast("int").alias("parts"))
    # Where too many words share a half, each waits in one of several parts and asks in all of them.
    spread = placed.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    home = F.pmod(F.xxhash64("word"), "parts").cast("int")
    everywhere = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(home))
    spread = spread.withColumn("part", F.explode(everywhere)).withColumn("waits", F.col("part") == home)
    blocks = max(1, math.ceil(4 * words.count() / block))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, dict[str, int]] = {True: {}, False: {}}
        asking: dict[bool, list[str]] = {True: [], False: []}
        index = None

        def answers() -> Iterator[pa.RecordBatch]:
            for back in (True, False):
                rows = [*zip(*index.near(asking[back], back), strict=True)] or [[]] * 3
                asking[back].clear()
                kinds = [pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], ["word", "near", "near_n"])

        for batch in batches:
            for word, n, back, asks, waits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if waits:
                    waiting[back][word] = n
                elif index is None:
                    index = HalfSearch(waiting)
                if asks:
                    asking[back].append(word)
            if index and len(asking[True]) + len(asking[False]) >= block:
                yield from answers()
        index = index or HalfSearch(waiting)
        yield from answers()

    dealt = spread.repartition(blocks, "key", "part").select("word", "n", "back", "asks", "waits").sortWithinPartitions(F.desc("waits"))
    found = dealt.mapInArrow(search, "word string, near string, near_n long")
    # Parts of a crowded half may find the same pair.
    return found.repartition("word").dropDuplicates(["word", "near"])


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, times: int = 10
) -> DataFrame:
    """The vocabulary of all texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of ASCII and Latin-1 letters of at least ``min_length`` letters, A-Z read as a-z, that occur
    ``min_count`` times or more. Two are near if one letter changed, added or left out turns one into the other.
    ``form`` is the most frequent near word (at ties the first in code-point order), provided that it occurs ``times``
    as often as the word or more; ``root`` is where forms lead in the end, the word itself without one. ``n_near``
    counts near words. Null and empty texts have no words; repeated rows count as often as they occur.
    """
    if min_length < 2 or times < 2:
        raise ValueError("words have two letters at least, and a form is at least twice as frequent")
    counted = count_words(docs.select(F.col(text_col).alias("text")), min_length)
    words = save(counted.where(F.col("n") >= min_count), "words").rows
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    known = F.col("form_n") >= times * F.col("n")
    rows = save(
        joined.select(
            "word",
            F.when(known, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(known, F.col("form_n")).alias("form_n"),
        ),
        "variants",
    ).rows
    # Each step along the forms multiplies the count, so few lead to the last; every pass doubles the steps taken.
    links = save(rows.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        following = links.rows.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.rows.join(following, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        after = save(moved, "roots")
        links.drop()
        links = after
        if not links.rows.where("moved").limit(1).count():
            break
    return rows.join(links.rows.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
