"""The corpus operators against brute force and exact round trips, on small texts made for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from popflow.llm import similarity_join, tokens
from popflow.llm.decontamination import find_benchmark
from popflow.llm.exact_dedup import exact_copies
from popflow.llm.packing import pack_documents, plan
from popflow.llm.sharding import even_shards
from popflow.llm.similarity_join import near_copies
from popflow.llm.token_counts import count_tokens
from popflow.llm.toxicity import ToxicityModel, fit_toxicity, learnable, score_documents, segments
from popflow.llm.url_rules import judge_urls

ODD = [None, "", " \t\n", "a", "Été 12 km² x​", "it's <|endoftext|> 's", "long " * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int, hash string")


def prose(rng, size, words=400):
    return [f"w{rng.randrange(words)}" for _ in range(size)]


def test_counts_and_packing_follow_the_tokenizer(odd):
    library = tokens.load_tokenizer(tokens.default_tokenizer())
    true = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    assert {r["doc_id"]: r["n_tokens"] for r in count_tokens(odd).collect()} == true
    pieces, filled = Counter(), defaultdict(list)
    for r in pack_documents(odd, capacity=64).collect():
        pieces[r["doc_id"]] += r["length"]
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces == {i: n + 1 for i, n in true.items()}
    for held in filled.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 64


def test_fast_characters_split_as_in_the_library():
    path = tokens.default_tokenizer()
    library, ids = tokens.load_tokenizer(path), tokens.PieceIds(path)
    for char in filter(lambda c: not tokens.UNUSUAL.search(c), map(chr, range(0x2100))):
        text = f"a{char}b {char} 1{char}2  {char}{char}. '{char}"
        assert ids.of(text) == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids), repr(char)


def test_packing_plan_reaches_the_best_count():
    def fewest(items, room=()):
        if not items:
            return len(room)
        first, rest = items[0], items[1:]
        options = [fewest(rest, (*room[:i], r - first, *room[i + 1 :])) for i, r in enumerate(room) if r >= first]
        return min([*options, fewest(rest, (*room, 12 - first))])

    rng = random.Random(1)
    extra = 0
    for _ in range(60):
        items = sorted((rng.randint(1, 12) for _ in range(7)), reverse=True)
        runs = plan(Counter(items), 12)
        held = Counter()
        for times, lengths in runs:
            assert sum(n * k for n, k in lengths) <= 12
            held.update({n: times * k for n, k in lengths})
        assert +held == Counter(items)
        extra += sum(times for times, _ in runs) - fewest(items)
    assert extra <= 1


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, odd, words, percent):
    rng, texts = random.Random(2), list(ODD)
    for size in [*range(1, 30), 60, 200]:
        base = prose(rng, size)
        for changes in range(4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = "new"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        k = min(words, len(w))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs, words=words, percent=percent).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_pairs_of_near_copies_do_not_grow_with_the_square_of_their_group(spark, monkeypatch):
    rng, compared, similar_pairs = random.Random(4), [], similarity_join.similar_pairs
    base = prose(rng, 200)
    texts = [(i, " ".join([*base[: 4 * i], "new", *base[4 * i + 1 :]])) for i in range(40)]

    def counted(pairs, *more):
        compared.append(pairs.count())
        return similar_pairs(pairs, *more)

    monkeypatch.setattr(similarity_join, "similar_pairs", counted)
    found = near_copies(spark.createDataFrame(texts, "doc_id long, text string"), words=3, percent=90).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(compared) < 2 * len(texts)


def test_exact_copies_and_shards(odd):
    copies = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(odd).collect()}
    assert copies[0] == (0, 2, True) and copies[1] == (0, 2, False) and copies[8] == (7, 2, False)
    placed = even_shards(odd, 3).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == len(ODD) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_benchmark_items_whose_equal_values_change(spark):
    item = "At home I have {} dogs and {} cats that all want to eat so how many bowls do I have to fill"
    docs = [(1, item.format(3, 5)), (2, item.format(4, 4)), (3, item.format(2, 7))]
    for own in ((2, 2), (5, 3)):
        items = spark.createDataFrame([(1, item.format(*own))], "item_id long, text string")
        found = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
        assert {r["doc_id"]: (r["coverage"], r["same_values"]) for r in found} == dict.fromkeys((1, 2, 3), (100, False))


def test_short_benchmark_items_and_those_of_numbers(spark):
    items = [(1, "What is the capital of France?"), (2, "12 + 30 - 7 + 5 = 40 or 41 or 42")]
    docs = [(1, f"Asked: so What is the capital of France? {items[1][1]} Yes"), (2, "12 + 30 - 7 + 5 = 40 or 41 or 43"), (3, "Capital of France")]
    items, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["first_word"], r["n_words"]) for r in find_benchmark(docs, items).collect()}
    assert found == {(1, 1): (2, 6), (1, 2): (8, 13)}


def test_toxic_segments_and_scores(spark):
    assert [(s.start, s.end, s.score) for s in segments([(0, 3.0), (2, 3.0), (20, 2.0)])] == [(0, 3, 5.0), (20, 21, 2.0)]
    rng = random.Random(4)
    rows = [(" ".join(prose(rng, 60) + ["badword"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(1, "w1 badword w2"), (2, "w1 w2"), (3, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["score"] >= 0.5 for r in score_documents(docs, model).collect()} == {1: True, 2: False, 3: False}


def test_repeated_toxic_words_make_passages_again():
    model = ToxicityModel({"badword": 3.0, "worse": 3.0}, 1.0)
    found, _ = model.passages("badword " + "w " * 30 + "badword worse " + "w " * 30 + "worse badword")
    assert [(s.start, s.end, s.score) for s in found] == [(0, 1, 3.0), (31, 33, 6.0), (63, 65, 6.0)]


def test_urls_without_host(spark):
    urls = [(1, None), (2, "no host"), (3, "http://A.Example.NET/en/x?q"), (4, "http://x.net"), (5, "http://x.net/a")]
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()
    assert {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in found} == {
        1: ("", None, "allow"), 2: ("", None, "allow"), 3: ("a.example.net", "example.net/en/", "allow"), 4: ("x.net", None, "allow"), 5: ("x.net", "net/", "block"),
    }


def test_short_texts_keep_their_own_labels(spark):
    """Made-up texts of one or two words: equal ones are one witness, different ones never share a label."""
    texts = [f"bad{i}" if i % 2 else f"fine {i}" for i in range(60)] + ["bad1", "", "!"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    labels = spark.createDataFrame([(i, int(t.startswith("bad"))) for i, t in enumerate(texts)], "doc_id long, toxic int")
    learned = [(r["text"], r["label"]) for r in learnable(docs, labels).collect()]
    assert len(learned) == len(set(learned)) > 40
    assert all(label == text.startswith("bad") for text, label in learned)
