"""Near copies: documents whose sets of word n-grams reach a Jaccard similarity, as connected groups.

The join is exact and treats sets by their size. For a small set it enumerates subsets of a fixed size, of
which any similar set must share one. For a large set there would be too many; it is split into blocks by hash,
a few more than the elements by which two similar sets can differ, so that some block is the same in both. Each
subset or block is a key with an inverted list of documents, and lists are scanned for candidates. The border
lies where a list for each subset would cost more than lists for blocks, whose candidates are less certain.

Groups of copies may be huge, so their pairs are never all formed. Equal sets count as one. Lists are first
scanned for one central document each; documents that are already in one group aren't compared any more. What
is left open, mostly documents that share a list without being similar, is then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popflow.llm.components import components
from popflow.llm.words import WordCodes, list_column, mixed, window_codes
from popflow.llm.work import WorkTable, free_shuffles, save
from popflow.sources.tables import read_table

#: Lists that cost as much as one list of blocks with its false candidates.
BLOCK_COST = 8
#: Sizes of large sets are put into bands whose largest is this many times the smallest.
BAND = 1.5
#: 64-bit words of the parity sketch that tells very different sets apart.
SKETCH = 8
#: Open pairs for each entry of the lists up to which they are compared in full.
FULL_SCAN = 4


def subset_sizes(size: int, percent: int) -> list[int]:
    """Sizes of the subsets that a set shares with a similar set of the same size or larger."""
    return sorted({-(-percent * other // 100) for other in range(size, 100 * size // percent + 1)})


@lru_cache(maxsize=8)
def small_limit(percent: int) -> int:
    """Largest size whose subsets are enumerated."""
    for size in range(1000):
        subsets = sum(math.comb(size + 1, k) for k in subset_sizes(size + 1, percent))
        if subsets > BLOCK_COST * (1 + 2 * (size + 1) * (100 - percent) // (100 + percent)):
            return size
    return 1000


@lru_cache(maxsize=8)
def bands(percent: int) -> tuple[tuple[int, int, int], ...]:
    """(smallest size, most differing elements, blocks) of each band of large sets.

    One block more than the elements that may differ leaves one equal block, which must not be empty in both;
    spare blocks make up for the empty ones that are to be expected.
    """
    out, low = [], small_limit(percent) + 1
    while low < 1 << 31:
        high = max(low, int(low * BAND))
        differing = 2 * high * (100 - percent) // (100 + percent)
        blocks = differing + 1
        smallest = low * percent / 100  # sets of the band below may have similar ones here
        while (empty := blocks * math.exp(-smallest / blocks)) + math.sqrt(empty) > blocks - differing:
            blocks += 1 + blocks // 100
        out.append((low, differing, blocks))
        low = high + 1
    return tuple(out)


def list_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the lists that a set belongs to; similar sets share one at least. ``elements`` are distinct codes."""
    size, keys = len(elements), []
    if size <= small_limit(percent):
        total, values = int(elements.sum(dtype=np.uint64)), elements.tolist()
        for k in subset_sizes(size, percent):
            keys += [hash((k, (total - sum(left_out)) % (1 << 64))) for left_out in combinations(values, size - k)] if k <= size else []
    for number, (low, differing, blocks) in enumerate(bands(percent)):
        following = bands(percent)[number + 1][0]
        if 100 * size < percent * low:
            break
        if size >= following:
            continue
        empty, seed = blocks, 0
        while empty >= blocks - differing:  # two sets with that many empty blocks meet under the next seed
            seed += 1
            codes = mixed(elements + np.uint64(number << 32 | seed))
            block = codes % np.uint64(blocks)
            order = np.argsort(block)
            starts = np.flatnonzero(np.diff(block[order], prepend=np.uint64(blocks)))
            sums = np.add.reduceat(codes[order], starts)
            keys += mixed(sums + mixed(block[order][starts] + np.uint64(number << 32 | seed << 24))).view(np.int64).tolist()
            empty = blocks - len(starts)
    return np.unique(np.array(keys, np.int64))


def shingle_set(text: str, words: int, codes: WordCodes) -> np.ndarray:
    """Distinct codes of ``words`` words in a row; a shorter text is one shingle, one without words has none."""
    found = codes.of(text.encode("utf-8", "surrogatepass").lower().split())  # on bytes: A-Z and ASCII white space only
    return np.unique(window_codes(found, min(words, len(found)))) if len(found) else found


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of elements falls on them; each differing element changes one at most."""
    odd = np.bincount((mixed(elements) >> np.uint64(8)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def describe_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``id``, ``n`` (set size), ``same`` (a 128-bit hash of the set), ``keys`` and ``sketch`` of each ``text``.

    Of equal sets in a batch only the first has keys; they would be the same for the others.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            sets = [shingle_set(t.as_py() or "", words, codes) for t in batch["text"]]
            hashes = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
            first = {h: i for i, h in reversed([*enumerate(hashes)])}
            keys = list_column(list_keys(s, percent) if len(s) and first[h] == i else s[:0] for i, (s, h) in enumerate(zip(sets, hashes, strict=True)))
            columns = [batch["id"], pa.array(map(len, sets), pa.int64()), pa.array(hashes, pa.binary()), keys, list_column(map(parity_sketch, sets))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "same", "keys", "sketch"])

    return texts.mapInArrow(describe, "id long, n long, same binary, keys array<long>, sketch array<long>")


def wide_sketch(elements: np.ndarray) -> bytes:
    """A parity sketch that grows with the set, so that it tells large sets apart as well; a sixteenth of the set's size."""
    bits = 1 << max(9, (4 * len(elements) - 1).bit_length())
    odd = np.bincount((mixed(elements) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """Bits that differ between two wide sketches; the longer one is folded to the size of the other."""
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    while len(a) != len(b):
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def wide_sketches(texts: DataFrame, words: int) -> DataFrame:
    """``id``, ``n`` (set size) and ``wide`` sketch of each ``text``."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            sets = [shingle_set(t.as_py() or "", words, codes) for t in batch["text"]]
            columns = [batch["id"], pa.array(map(len, sets), pa.int64()), pa.array(map(wide_sketch, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "wide"])

    return texts.mapInArrow(sketches, "id long, n long, wide binary")


def whole_sets(texts: DataFrame, words: int) -> DataFrame:
    """``id`` and ``elements`` of each ``text``."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], list_column(shingle_set(t.as_py() or "", words, codes) for t in batch["text"])], ["id", "elements"])

    return texts.mapInArrow(elements, "id long, elements array<long>")


def sizes_allow(percent: int) -> Column:
    """Whether sets ``x`` and ``y`` are in different groups and can be similar by their sizes."""
    return (F.col("x.component") != F.col("y.component")) & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))


def sketches_allow(percent: int) -> Column:
    """Whether sets ``x`` and ``y`` can be similar by their parity sketches."""
    bits = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    return bits * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def close_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``-``b`` whose wide sketches allow the similarity."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, total = batch["a_wide"].to_pylist(), batch["b_wide"].to_pylist(), batch["total"].to_pylist()
            held = [differing_bits(x, y) * (100 + percent) <= n * (100 - percent) for x, y, n in zip(a, b, total, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    both = with_sides(pairs, sketches, "wide", "n").select("a", "b", "a_wide", "b_wide", (F.col("a_n") + F.col("b_n")).alias("total"))
    return both.mapInArrow(close, "a long, b long")


def with_sides(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """The pairs with ``columns`` of ``table`` for either side, as ``a_<column>`` and ``b_<column>``."""
    for name in ("b", "a"):
        pairs = pairs.join(table.select(F.col("id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns)), name)
    return pairs


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> WorkTable:
    """Those of the pairs ``a``-``b`` whose sets reach the similarity; only their own sets are made and moved."""
    ids = save(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
    sets = save(whole_sets(texts.join(ids.rows, "id", "left_semi").dropDuplicates(["id"]), words), "elements")
    shared = F.size(F.array_intersect("a_elements", "b_elements"))
    enough = 100 * shared >= percent * (F.size("a_elements") + F.size("b_elements") - shared)
    found = save(with_sides(pairs, sets.rows, "elements").where(enough).select("a", "b"), "links")
    for table in (ids, sets):
        table.drop()
    return found


def link_groups(members: DataFrame, nodes: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of the sets that are linked to others.

    ``members`` are the lists (``key``, ``id``), ``nodes`` the sets (``id``, ``n``, ``sketch``).
    """
    weight = members.groupBy("id").agg(F.count("*").alias("weight"))
    nodes = nodes.join(weight, "id")
    groups, links, entries, open_before = None, None, members.count(), math.inf
    tables: list[WorkTable] = []
    while True:
        label = nodes.withColumn("component", F.col("id")) if groups is None else nodes.join(
            groups.rows.withColumnRenamed("node", "id"), "id", "left"
        ).withColumn("component", F.coalesce("component", "id"))
        lists = save(members.join(label.drop("sketch"), "id"), "lists")
        per_group = lists.rows.groupBy("key", "component").agg(F.count("*").alias("n"))
        count = F.sum("n").cast("double")
        per_list = per_group.groupBy("key").agg(((count * count - F.sum(F.col("n").cast("double") * F.col("n"))) / 2).alias("open")).where("open > 0")
        open_pairs = per_list.agg(F.coalesce(F.sum("open"), F.lit(0.0))).first()[0]
        # Pairs within groups of copies are as many as the square of their sizes, so the groups are found first.
        full = not open_pairs or (groups is not None and (open_pairs <= FULL_SCAN * entries or open_pairs > 0.8 * open_before))
        open_before = open_pairs
        if open_pairs:
            rows = lists.rows.join(per_list.select("key"), "key")
            met = (F.col("x.key") == F.col("y.key")) & sizes_allow(percent)
            if full:
                rows = rows.join(nodes.select("id", "sketch"), "id")
                pairs = rows.alias("x").join(rows.alias("y"), met & (F.col("x.id") < F.col("y.id")) & sketches_allow(percent))
            else:
                # The document with the most shared keys has the fewest changes of its own.
                central = rows.groupBy("key").agg(F.max(F.struct("weight", (-F.col("id")).alias("order"), "id", "n", "component")).alias("best"))
                central = central.select("key", "best.*")
                pairs = central.alias("x").join(rows.alias("y"), met)  # few for each document, so sketches follow later
            close = close_pairs(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), sketches, percent)
            if not full:  # one link takes a document into a group; lists that this leaves open are scanned again
                close = close.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
            near = save(close, "close")
            found = similar_pairs(near.rows, texts, words, percent)
            near.drop()
            tables.append(found)
            links = found.rows if links is None else links.unionByName(found.rows)
            if groups:
                groups.drop()
            groups = components(links)
            if not full:  # a list within one group stays so
                still = save(rows.select("key", "id"), "members")
                tables.append(still)
                members = still.rows
        lists.drop()
        free_shuffles(nodes.sparkSession)
        if full:
            break
    for table in tables:
        table.drop()
    return (groups.rows if groups else nodes.select(F.col("id").alias("node"), F.col("id").alias("component"))).withColumnRenamed("node", "id")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Two documents are linked if ``100 * shared >= percent * all`` holds for their sets of ``words``-word
    shingles, A-Z read as a-z. ``component_id`` is the smallest id that links lead to, the row's own included.
    A text with fewer words is one shingle; one without words or null has none and links with nothing. Ids are
    integers and never null; rows that repeat an id and its text are the same document. ``percent`` is 80 to 100.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent is 80 to 100")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = save(describe_sets(texts, words, percent), "sets")
    rows = save(described.rows.select("id", "n", "same", (F.size("keys") > 0).alias("keyed")), "rows")
    classes = rows.rows.where("keyed").groupBy("same").agg(F.min("id").alias("first"))
    # Keys are many and most stand alone, so they are shuffled once and counted where they meet.
    entries = described.rows.select("id", F.explode("keys").alias("key"))
    met = entries.withColumn("held", F.count("*").over(Window.partitionBy("key"))).where("held > 1").select("key", "id")
    members = save(met.join(classes.select(F.col("first").alias("id")), "id", "left_semi").distinct(), "members")
    listed = save(members.rows.select("id").distinct(), "listed")
    nodes = save(described.rows.where(F.size("keys") > 0).select("id", "n", "sketch").join(listed.rows, "id", "left_semi").dropDuplicates(["id"]), "nodes")
    described.drop()
    del met, entries
    free_shuffles(docs.sparkSession)
    sketches = save(wide_sketches(texts.join(listed.rows, "id", "left_semi"), words).dropDuplicates(["id"]), "sketches")
    groups = link_groups(members.rows, nodes.rows, sketches.rows, texts, words, percent)
    labels = classes.join(groups.withColumnRenamed("id", "first"), "first", "left")
    labels = save(labels.select("same", F.coalesce("component", "first").alias("component")), "labels")
    for table in (members, listed, nodes, sketches):
        table.drop()
    return rows.rows.join(labels.rows, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), words=3, percent=90)
