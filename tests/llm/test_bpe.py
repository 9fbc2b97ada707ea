import random

import pytest
from pyspark.sql import functions as F

from popflow.llm.bpe import NEVER, decode_ids, encode_texts, load_merges
from popflow.llm.tokens import default_tokenizer, load_tokenizer

SIGNS = [*"ab  \n\t'stA0éÀ²ª½…– \u0085　中😀_-.,\r\x0b\x1c‍́", "<|endoftext|>", "the", "    ", " don't"]


def strange_texts() -> list[str]:
    """Invented texts of letters, signs, odd spaces and special strings, short and long."""
    choose = random.Random(7)
    texts = ["".join(choose.choices(SIGNS, k=choose.randint(0, 30))) for _ in range(2000)]
    return [*texts, "a" * 5000, " " * 3001 + "x", "ab" * 2000 + "é" * 999, "-" * 700 + "=" * 900]


def test_ids_and_texts_equal_the_library(spark):
    texts = strange_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    library = load_tokenizer(default_tokenizer())
    for row in decode_ids(encode_texts(rows)).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_any_ids_decode_as_in_the_library(spark):
    choose, library = random.Random(3), load_tokenizer(default_tokenizer())
    lists = [[choose.randrange(choose.choice((300, 50257))) for _ in range(choose.randint(0, 12))] for _ in range(1000)]
    rows = spark.createDataFrame([(i, ids, "kept") for i, ids in enumerate(lists)], "n int, ids array<int>, text string")
    for row in decode_ids(rows).collect():
        assert row["decoded"] == library.decode(lists[row["n"]], skip_special_tokens=False)
        assert row["text"] == "kept"


def test_long_words_merge_like_short_ones():
    merges, choose = load_merges(default_tokenizer()), random.Random(5)
    for size in (1, 2, 40, 600):
        parts = [merges.byte_ids[b] for b in "".join(choose.choices("abcdeht", k=size)).encode()]
        assert merges._scan(parts[:]) == merges._queue(parts[:])
    assert max(merges.merge_of.values()) < NEVER


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "the same", 5), (3, "the same", 5), (None, "the same", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = sorted(encode_texts(docs).collect(), key=str)
    assert sorted(len(r["ids"]) for r in found) == [0, 0, 2, 2, 2]
    assert encode_texts(docs.limit(0)).count() == 0
    nulls = decode_ids(docs.select("doc_id", F.lit(None).cast("array<int>").alias("ids")))
    assert {r["decoded"] for r in nulls.collect()} == {""}
    with pytest.raises(ValueError, match="already"):
        decode_ids(encode_texts(docs), text_col="doc_id")
