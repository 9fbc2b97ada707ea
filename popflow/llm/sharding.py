"""Cutting a corpus into shards of nearly equal bytes by histogram sort.

Documents are ordered by the hash of their text, so copies lie side by side, and within copies by the hash of
their id, so that even a text that fills a third of the corpus can be cut. To place the cuts, every task adds
up the exact bytes between candidate keys; each round puts new candidates into the gaps where a cut must lie,
until it falls between two documents or close enough. Only then do rows move, once, each to its block.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popflow.llm.work import save
from popflow.sources.tables import read_table

KEY_BITS = 128
#: Candidate keys counted in a round, and so the most rows that reach the driver.
PROBES = 1 << 16
#: Bytes that one task sorts; larger shards are sorted in several blocks.
BLOCK_BYTES = 256 << 20


def _as_keys(numbers: list[int]) -> np.ndarray:
    return np.array([n.to_bytes(KEY_BITS // 8, "big") for n in numbers], f"S{KEY_BITS // 8}")


def count_between(rows: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each of the sorted ``probes``."""
    keys = rows.sparkSession.sparkContext.broadcast(_as_keys(probes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, n = np.zeros(len(keys.value) + 1, np.int64), np.zeros(len(keys.value) + 1, np.int64)
        for batch in batches:
            gap = np.searchsorted(keys.value, np.array(batch["key"].to_pylist(), keys.value.dtype), "right")
            np.add.at(size, gap, batch["size"].to_numpy())
            np.add.at(n, gap, 1)
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(size[held]), pa.array(n[held])], ["gap", "size", "n"])

    sums = rows.select("key", "size").mapInArrow(count, "gap long, size long, n long").groupBy("gap").agg(F.sum("size"), F.sum("n"))
    out = np.zeros((2, len(probes) + 1), np.int64)
    for gap, size, n in sums.collect():  # one row for each probe at most
        out[:, gap] = size, n
    size, n = out.cumsum(axis=1)
    return size[:-1], n[:-1]


def find_cuts(rows: DataFrame, total: tuple[int, int], parts: int, tolerance: int) -> list[tuple[int, int]]:
    """``parts - 1`` keys that cut the bytes evenly, each with the number of rows below it.

    ``total`` holds the bytes and rows of all rows. A cut is off by ``tolerance`` bytes at most, or by half of
    the document that it falls into.
    """
    known = [(0, 0, 0), (1 << KEY_BITS, *total)]  # key, bytes and rows below it
    goals = [total[0] * i // parts for i in range(1, parts)]
    while True:
        below = [k[1] for k in known]
        ends = [(known[max(0, i - 1)], known[i]) for i in (bisect.bisect_left(below, g) for g in goals)]
        gaps = sorted(
            {
                (low[0], high[0])
                for goal, (low, high) in zip(goals, ends, strict=True)
                if high[2] - low[2] > 1 and high[0] - low[0] > 1 and min(goal - low[1], high[1] - goal) > tolerance
            }
        )
        if not gaps:
            return [min(pair, key=lambda k: abs(k[1] - goal))[::2] for goal, pair in zip(goals, ends, strict=True)]
        each = max(1, PROBES // len(gaps))
        probes = sorted({low + (high - low) * i // (each + 1) for low, high in gaps for i in range(1, each + 1)} - {k[0] for k in known})
        found = zip(probes, *map(np.ndarray.tolist, count_between(rows, probes)), strict=True)
        known = sorted({*known, *found})


def even_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (), tolerance: float = 0.0005
) -> DataFrame:
    """Shard of every row: id, ``size``, ``text_crc32``, ``shard`` from 0, ``slot`` from 0 without gaps; and ``carry``.

    A row's size is its text in UTF-8 bytes and 8 for the id; a null text has none. Shards differ by
    ``tolerance`` of their size or by a document. Copies share a shard unless a cut falls among them. Repeated
    rows of one id and text stay together. With fewer rows than shards, some shards are empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    part_of_key: list[Column] = [F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (text, F.col(id_col))]
    keyed = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.concat(*part_of_key)).alias("key"), F.struct(*(F.col(c) for c in carry), F.lit(0)).alias("carried"),
    )
    rows = save(keyed, "keyed").rows
    size, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    blocks = shards * max(1, -(-size // (shards * BLOCK_BYTES)))
    cuts = find_cuts(rows, (size, n), blocks, int(tolerance * size / shards))
    starts = [0, *(below for _, below in cuts)]
    each = blocks // shards
    table = docs.sparkSession.sparkContext.broadcast((_as_keys([key for key, _ in cuts if key < 1 << KEY_BITS]), starts))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows_below = table.value
        for batch in batches:
            block = np.searchsorted(keys, np.array(batch["key"].to_pylist(), keys.dtype), "right")
            before = np.array(rows_below)[block] - np.array(rows_below)[block // each * each]
            yield batch.append_column("block", pa.array(block)).append_column("before", pa.array(before))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(assign, f"{schema}, block long, before long")
    nth = F.row_number().over(Window.partitionBy("block").orderBy("key")) - 1
    return placed.select(
        F.col("id").alias(id_col), "size", "text_crc32", F.expr(f"cast(block div {each} as int)").alias("shard"),
        (F.col("before") + nth).alias("slot"), *(F.col("carried")[c].alias(c) for c in carry),
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the texts in one folder for each shard."""
    even_shards(docs, shards, id_col, text_col, carry=(text_col,)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = even_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
