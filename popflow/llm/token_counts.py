"""Token counts of whole texts by a two-tier look-up of pre-token lengths.

The number of tokens of a text is the sum over its pre-tokens, and most text consists of few distinct ones.
Every task names the most frequent ones of its texts; of these, the most frequent overall go to all workers as
one small table of lengths in tokens. A worker encodes the pre-tokens that it misses there once and remembers
them. Texts are counted where they are read: pre-tokens aren't shuffled, only each task's short list is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm.tokens import PRE_TOKEN, REMEMBERED, default_tokenizer, fast_encoding, is_plain, load_tokenizer
from popflow.sources.tables import read_table

#: Pre-tokens in the table that every worker gets.
FREQUENT = 20_000


class TokenLengths(dict):
    """Tokens of each pre-token: the frequent ones given, all others encoded when first seen."""

    def __init__(self, frequent: dict[str, int], path: str):
        super().__init__(frequent)
        self.frequent, self.encoding = frequent, fast_encoding(path)

    def __missing__(self, word: str) -> int:
        if len(self) >= len(self.frequent) + REMEMBERED:
            self.clear()
            self.update(self.frequent)
        length = self[word] = len(self.encoding.encode_ordinary(word))
        return length


def frequent_pre_tokens(texts: DataFrame, size: int = FREQUENT) -> list[str]:
    """The ``size`` most frequent pre-tokens of all ``text``, by the counts of tasks where they are frequent."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(PRE_TOKEN.findall(text.as_py()))
            if len(counts) > REMEMBERED:
                counts = Counter(dict(counts.most_common(REMEMBERED // 2)))
        words, n = zip(*counts.most_common(size), strict=True) if counts else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    counts = texts.select("text").mapInArrow(summarise, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def count_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts are those of the tokenizer file (a byte-level BPE) without added special tokens, truncation or
    padding. Null and empty texts have 0 bytes and tokens; repeated rows are counted alike.
    """
    path = tokenizer or default_tokenizer()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequent = {w: len(fast_encoding(path).encode_ordinary(w)) for w in frequent_pre_tokens(texts)}
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths(table.value, path)

        def tokens(text: str) -> int:
            if is_plain(text, path):
                return sum(map(lengths.__getitem__, PRE_TOKEN.findall(text)))
            return len(load_tokenizer(path).encode(text, add_special_tokens=False).ids)

        for batch in batches:
            counts = pa.array([tokens(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], counts], ["id", "n_bytes", "n_tokens"])

    kind = texts.schema["id"].dataType.simpleString()
    sized = texts.select("id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
