"""Packing documents into training sequences of a fixed length with few gaps.

Only the lengths decide how pieces combine, and there are at most as many lengths as a sequence has tokens.
So the plan is made on counts of pieces by length, which is small for a corpus of any size. Groups of equal
pieces that provably belong together in some best packing are fixed first; best fit places what is left. The
plan's rows then say where the n-th piece of a length goes, and every piece looks up its own number.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popflow.llm.tokens import PieceIds, default_tokenizer
from popflow.llm.work import save
from popflow.sources.tables import read_table

#: A run of equal sequences: how many, and for each the lengths with how often they occur.
Run = tuple[int, tuple[tuple[int, int], ...]]


class Stock:
    """Counts of unpacked pieces by length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.n = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.n[length] = count

    def take(self, lengths: list[int]) -> int:
        """Take these lengths together as often as they are there; returns how often."""
        need = Counter(lengths)
        times = min(int(self.n[length]) // k for length, k in need.items())
        for length, k in need.items():
            self.n[length] -= times * k
        return times

    def smallest(self, how_many: int, above: int = 0) -> list[int]:
        """The smallest pieces longer than ``above``, repeated as often as they are there."""
        out: list[int] = []
        for length in np.flatnonzero(self.n[above + 1 :])[:how_many] + above + 1:
            out += [int(length)] * min(int(self.n[length]), how_many - len(out))
        return out[:how_many]

    def largest(self, room: int) -> int:
        """The longest piece that fits into ``room``; 0 without one."""
        fitting = np.flatnonzero(self.n[1 : room + 1])
        return int(fitting[-1]) + 1 if len(fitting) else 0

    def best_pair(self, room: int) -> tuple[int, int]:
        """The two pieces with the largest sum in ``room``, longer one first; the longest first at ties."""
        lengths = np.flatnonzero(self.n[: max(room, 0)])
        best = (0, 0)
        for a in lengths[::-1]:
            a = int(a)
            if 2 * a <= sum(best):
                break
            self.n[a] -= 1
            b = self.largest(min(a, room - a))
            self.n[a] += 1
            if b and a + b > sum(best):
                best = (a, b)
        return best


def dominant_set(stock: Stock, longest: int, capacity: int) -> list[int] | None:
    """Pieces that fill a sequence with ``longest`` at least as well as any other choice would.

    The stock no longer holds the piece itself. A set dominates when each piece of any other fitting set can
    be swapped for a part of this one, so that some best packing contains it. None if that can't be shown.
    """
    room = capacity - longest
    single = stock.largest(room)
    if not single or single == room:
        return [single] if single else []
    few = stock.smallest(3)
    if sum(few[:2]) > room or len(few) < 2:
        return [single]
    if len(few) == 3 and sum(few) <= room:
        return None
    a, b = stock.best_pair(room)
    if single >= a + b:
        return [single]
    between = stock.smallest(2, above=b)
    if a == single and (len(between) < 2 or sum(between) > room):
        return [a, b]
    return None


def fix_dominant(stock: Stock, capacity: int) -> list[Run]:
    """Take every set from the stock that a best packing may contain, longest piece first."""
    runs: list[Run] = []
    for longest in range(capacity, 0, -1):
        while stock.n[longest]:
            stock.n[longest] -= 1
            rest = dominant_set(stock, longest, capacity)
            stock.n[longest] += 1
            if rest is None:
                break
            pieces = [longest, *rest]
            runs.append((stock.take(pieces), tuple(Counter(pieces).items())))
    return runs


def best_fit(stock: Stock, capacity: int) -> list[Run]:
    """Place the rest longest first, each piece where it leaves the least room.

    Sequences with equal contents stay one entry, and a length splits at most two of them, so their number
    is bounded by the capacity.
    """
    by_room: dict[int, list[list]] = defaultdict(list)  # room left: [how many, contents]
    for length in range(capacity, 0, -1):
        left = int(stock.n[length])
        while left:
            room = next((r for r in range(length, capacity + 1) if by_room.get(r)), None)
            if room is None:
                room, each = capacity, capacity // length
                by_room[room].append([max(1, left // each), ()])
            times, held = by_room[room].pop()
            each = min(room // length, left)
            filled = min(times, left // each)
            if filled < times:
                by_room[room].append([times - filled, held])
            by_room[room - each * length].append([filled, (*held, (length, each))])
            left -= filled * each
    return [(times, held) for entries in by_room.values() for times, held in entries]


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs of equal sequences that hold every piece of ``counts`` (pieces by length)."""
    stock = Stock(counts, capacity)
    return fix_dominant(stock, capacity) + best_fit(stock, capacity)


def places(runs: list[Run]) -> dict[int, np.ndarray]:
    """By length, rows of (first piece number, pieces for each sequence, first sequence, offset), by number."""
    rows, next_piece, sequence = defaultdict(list), Counter(), 0
    for times, held in runs:
        offset = 0
        for length, each in held:
            rows[length].append((next_piece[length], each, sequence, offset))
            next_piece[length] += times * each
            offset += length * each
        sequence += times
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def cut_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int, end_id: int | None) -> DataFrame:
    """Pieces of every document, numbered within each task and length (``part``, ``number``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, ids_of, end = Counter(), PieceIds(tokenizer), b"" if end_id is None else end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for i, (part, text) in enumerate(zip(batch["part"].to_pylist(), batch["text"], strict=True)):
                ids = ids_of.of(text.as_py() or "") + end
                total = len(ids) // 4
                first = total % capacity or capacity
                for piece, start in enumerate([0, *range(first, total, capacity)] if ids else []):
                    length = capacity if start else min(first, total)
                    rows.append((i, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), part, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 7)]
            names = ["piece", "start", "length", "ids_crc32", "part", "number"]
            yield pa.RecordBatch.from_arrays([batch["id"].take(columns[0]), *columns[1:]], ["id", *names])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().cast("long").alias("part"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, piece long, start long, length long, ids_crc32 long, part long, number long")


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int | None = 0,
) -> DataFrame:
    """Place of every piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its token ids and ``end_id``. Only one longer than ``capacity`` is cut, into full pieces
    after a first one that takes the remainder. ``ids_crc32`` lets a reader check the ids (little-endian
    unsigned 32-bit). Pieces of a sequence follow each other from offset 0 without gaps. Null and empty texts
    are just ``end_id``, or have no piece if that is None. Repeated rows are packed as often as they occur.
    """
    pieces = save(cut_documents(docs, id_col, text_col, tokenizer or default_tokenizer(), capacity, end_id), "pieces").rows
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    firsts = counts.select("length", "part", before.alias("first"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}  # capacity rows at most
    table = docs.sparkSession.sparkContext.broadcast(places(plan(totals, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch[c].to_numpy() for c in ("length", "nth"))
            sequence, offset = np.empty_like(numbers), np.empty_like(numbers)
            for length in np.unique(lengths):
                own = lengths == length
                first, each, start, at = table.value[int(length)].T
                run = np.searchsorted(first, numbers[own], "right") - 1
                nth = numbers[own] - first[run]
                sequence[own] = start[run] + nth // each[run]
                offset[own] = at[run] + nth % each[run] * length
            names = ["id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    numbered = pieces.join(firsts, ["length", "part"]).withColumn("nth", F.col("first") + F.col("number"))
    kind = pieces.schema["id"].dataType.simpleString()
    placed = numbered.mapInArrow(
        place, f"id {kind}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    return placed.select(F.col("id").alias(id_col), F.col("piece").cast("int").alias("piece"), *placed.columns[2:])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
