"""Licence notices as they stand in source files and documents; the prose around them is made up for the tests."""

import random

from popflow.llm.license_scan import license_passages, notice_pairs
from popflow.llm.license_texts import NOTICES, TEXTS

BSD_NOTICE = "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\n"


def wrapped(text, width, mark):
    """The text as a comment block of short lines."""
    words = text.split()
    return "\n".join(f"{mark} {' '.join(words[i : i + width])}" for i in range(0, len(words), width))


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS words", "1 AS id", "2 AS found")
    return sorted((r["doc_id"], r["license"]) for r in license_passages(docs).collect())


def test_every_notice_is_found_over_many_lines(spark):
    texts = [f"Some prose goes before.\n{wrapped(text, 7, '#')}\nimport os of the file\n" for _, text in NOTICES]
    assert found(spark, texts) == [(i, name) for i, (name, _) in enumerate(NOTICES)]


def test_changed_notices_odd_texts_and_prose(spark):
    mit = dict(TEXTS)["MIT"]
    prose = " ".join(random.Random(3).choices("the of software is to copy use without any license a in file terms".split(), k=3000))
    texts = [
        BSD_NOTICE,
        mit.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "Example Ltd or its staff"),
        mit + " word" * 250 + mit,
        " ".join(mit.split()[:40]) + " word" * 20 + mit,
        mit + mit,
        "We read the licence of the software and the terms of use.",
        prose,
        "word " * 200_000 + "Released under the MIT License.",
        None,
        "",
        "a",
        "Released under the MIT License.",
        "Released under the MIT License.",
        dict(TEXTS)["GPL-3.0-or-later"] + "You should have received a copy of the GNU General Public License along with this program.",
    ]
    expected = [(0, "BSD-3-Clause"), *((i, "MIT") for i in (1, 2, 2, 3, 4, 7, 11, 12)), (13, "GPL-3.0-or-later")]
    assert found(spark, texts) == expected
    assert found(spark, []) == []


def test_coefficients_are_exact(spark):
    mit = dict(TEXTS)["MIT"]
    docs = spark.createDataFrame([(1, "x y z " + mit.replace("merge, publish,", "join,"))], "doc_id long, text string")
    (row,) = license_passages(docs).collect()
    held, wanted = set(notice_pairs(row["passage"])), set(notice_pairs(mit))
    assert row["dice"] == 2 * len(held & wanted) / (len(held) + len(wanted))
    assert (row["first_word"], row["n_words"]) == (3, len(row["passage"].split()))
