import random
from collections import Counter

import pytest

from popflow.llm.spelling import near_words, spelling_variants


def one_letter_off(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, x in enumerate(short) if x != long[i]), len(short))
    return short[i + 1 :] == long[i + 1 :] if len(a) == len(b) else short[i:] == long[i + 1 :]


def invented_words(seed: int, letters: str, how_many: int) -> list[str]:
    choose = random.Random(seed)
    return sorted({"".join(choose.choices(letters, k=choose.randint(2, 9))) for _ in range(how_many)})


@pytest.mark.parametrize("block", [50_000, 40])  # the small one splits every common half
def test_near_words_equal_a_comparison_of_all_pairs(spark, block):
    words = invented_words(1, "abé", 400) + ["a" * 3000, "a" * 3001, "a" * 1500 + "b" + "a" * 1499]
    rows = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    found = sorted(tuple(r) for r in near_words(rows, block).collect())
    assert found == sorted((a, b, words.index(b) + 1) for a in words for b in words if one_letter_off(a, b))


def test_forms_and_roots(spark):
    counts = {"registry": 500, "registrry": 40, "registrrx": 4, "registerx": 4, "Übermut": 30, "Übermu": 9, "bermuts": 3, "regiistry": 50}
    texts = [(i, f"{word.upper() if i % 2 and word.isascii() else word}, 1") for i, word in enumerate(w for w, n in counts.items() for _ in range(n))]
    texts += [(-1, None), (-2, ""), (-3, "single-occurrence")]
    docs = spark.createDataFrame(texts, "n int, text string").repartition(3)
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "registry": (None, "registry", 500, 2, None),
        "registrry": ("registry", "registry", 40, 2, 500),
        "registrrx": ("registrry", "registry", 4, 2, 40),
        "registerx": (None, "registerx", 4, 1, None),
        "regiistry": ("registry", "registry", 50, 1, 500),
        "Übermut": (None, "Übermut", 30, 0, None),
        "bermuts": (None, "bermuts", 3, 0, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0


def test_ties_go_to_the_first_word_and_repeated_rows_count(spark):
    texts = Counter({"wortbild": 20, "wortbili": 20, "wortbilx": 2})
    docs = spark.createDataFrame([(w,) for w in texts.elements()], "text string")
    found = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert found["wortbilx"]["form"] == "wortbild"
    assert found["wortbilx"]["n_near"] == 2
