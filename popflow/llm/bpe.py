"""Byte-level BPE: whole texts to token ids and back, as the tokenizers library gives them for a file.

A pre-token is held as a row of parts with the merge rank of each part and the next one beside it. The least rank
is merged, which deletes one boundary, and only the two ranks next to it are looked up again. On a few dozen bytes
that is faster than any ordered structure; the rare long pre-tokens (rows of spaces or signs) use a heap instead.
Each Python worker remembers the ids of the pre-tokens it has seen.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popflow.llm.tokens import PRE_TOKEN, REMEMBERED, UNUSUAL, byte_of_symbol, default_tokenizer, load_tokenizer
from popflow.sources.tables import read_table

#: Above every merge; the rank of two parts that never merge.
NEVER = 1 << 62
#: Bytes up to which the least rank is found by looking at all of them.
SHORT = 256


class Merges:
    """Vocabulary and merge ranks of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        to_byte, vocab = byte_of_symbol(), content["model"]["vocab"]
        self.byte_ids = [0] * 256
        for symbol, byte in to_byte.items():
            self.byte_ids[byte] = vocab[symbol]
        # Rank and new id of each pair of ids in one number, so that the least number is the merge to make.
        self.merge_of = {}
        for rank, (left, right) in enumerate(content["model"]["merges"]):
            self.merge_of.setdefault((vocab[left], vocab[right]), rank << 32 | vocab[left + right])
        added = content["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError(f"{path}: only special tokens that match their exact string are supported")
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_or_rest = re.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in (vocab | self.special).items():
            whole = all(symbol in to_byte for symbol in token)
            self.token_bytes[i] = bytes(map(to_byte.__getitem__, token)) if whole else token.encode()

    def parts(self, word: bytes) -> list[int]:
        """Ids of one pre-token."""
        parts = [self.byte_ids[b] for b in word]
        return self._scan(parts) if len(parts) <= SHORT else self._queue(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        merge = self.merge_of.get
        ranks = [merge(pair, NEVER) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            parts[i : i + 2] = [least & 0xFFFFFFFF]
            del ranks[i]
            if i:
                ranks[i - 1] = merge((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = merge((parts[i], parts[i + 1]), NEVER)
        return parts

    def _queue(self, parts: list[int]) -> list[int]:
        """The same merges in the same order; a merged part keeps the place of its first byte."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(m, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if (m := self.merge_of.get((a, b))) is not None]
        heapq.heapify(queue)
        while queue:
            merge, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue
            parts[i], parts[j] = merge & 0xFFFFFFFF, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (m := self.merge_of.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(queue, (m, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=2)
def load_merges(path: str) -> Merges:
    """The merges of a file, read once for each Python process."""
    return Merges(path)


class WordIds(dict):
    """Ids of each pre-token as 32-bit numbers, merged when it is first seen."""

    def __init__(self, path: str):
        super().__init__()
        self.path, self.merges = path, load_merges(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = array("i", self.merges.parts(word.encode())).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a text. Strings of special tokens become their ids, as is the library's default."""
        out, split = [], self.merges.special_or_rest
        for i, piece in enumerate(split.split(text) if split else [text]):
            if i % 2:
                out.append(array("i", [self.merges.special[piece]]).tobytes())
            elif UNUSUAL.search(piece):
                # Which class such a character has depends on the library's Unicode version, so the library splits.
                places = load_tokenizer(self.path).pre_tokenizer.pre_tokenize_str(piece)
                out += [self[piece[start:end]] for _, (start, end) in places]
            else:
                out += map(self.__getitem__, PRE_TOKEN.findall(piece))
        return b"".join(out)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id and ``ids``, the token ids of the whole text.

    Nothing is added, cut or padded. Null and empty texts have no ids; repeated rows are encoded alike.
    """
    path = tokenizer or default_tokenizer()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(path)
        for batch in batches:
            found = [words.of(text.as_py() or "") for text in batch["text"]]
            starts = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch["id"], ids], ["id", "ids"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(rows: DataFrame, ids_col: str = "ids", text_col: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """``rows`` with the text of their token ids in ``text_col``, special tokens included.

    Bytes that aren't UTF-8, as ids cut inside a character give them, become replacement characters. Null and
    empty lists give an empty text. An id that the file doesn't have is an error.
    """
    path = tokenizer or default_tokenizer()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load_merges(path).token_bytes.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch[ids_col]]
            column = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, text_col])

    if text_col in rows.columns:
        raise ValueError(f"rows have a column {text_col} already")
    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField(text_col, T.StringType())]))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    coded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
