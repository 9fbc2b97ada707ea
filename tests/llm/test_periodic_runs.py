import hashlib
import random

import numpy as np

from popflow.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words: list, times: int, min_words: int) -> list[tuple[int, int, int]]:
    """The same runs by comparing the words with themselves at every distance."""
    out = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(min_words, times * period) and end > start and not shorter:
                out.append((start, length, period))
            start = max(end, start + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    choose = random.Random(3)
    for _ in range(4000):
        kinds = choose.randint(1, 3)
        words = [choose.randrange(kinds) for _ in range(choose.randint(0, 40))]
        if words and choose.random() < 0.5:
            start, period = choose.randrange(len(words)), choose.randint(1, 6)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        times, min_words = choose.choice([2, 3, 4]), choose.choice([2, 6, 7, 9])
        assert find_runs(np.array(words, np.int64), times, min_words) == plain_runs(words, times, min_words)


def test_a_very_long_text_of_one_word():
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_spans_and_collapsed_texts(spark):
    rows = [
        (1, "so a b  a b\ta b a b a end", 0),
        (2, "no loops here", 0),
        (3, None, 0),
        (4, " \n", 0),
        (2, "no loops here", 0),
        (5, "x x x x x x y y y y y y", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(1, 9, 2)]
    assert found[1]["collapsed"] == "so a b end"
    assert found[5]["collapsed"] == "x y"
    assert [found[i]["collapsed"] for i in (2, 3, 4)] == ["no loops here", "", ""]
    assert periodic_runs(docs).count() == 6
    assert periodic_runs(docs.limit(0)).count() == 0
    digests = {r["doc_id"]: r for r in run_digests(periodic_runs(docs)).collect()}
    assert tuple(digests[1])[:6] == (1, 1, 1, 9, 2, 4500)
    assert tuple(digests[5])[:6] == (5, 2, 0, 6, 1, 6000)  # the first of two equally long ones
    assert digests[5]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert tuple(digests[3])[1:6] == (0, None, None, None, None)
    assert digests[3]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
