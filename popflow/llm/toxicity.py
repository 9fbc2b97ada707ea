"""Toxic passages by maximum-scoring segments, and a calibrated score for each document.

A word's score is its log-odds of occurring in toxic rather than other documents, with a Dirichlet prior that
pulls rare words to the corpus, less one and a half standard errors. Other words cost a little, so
runs of telling words stand out as segments; one linear scan finds them all. How high segments rise by chance
in a text of some length follows an extreme-value law, which turns their scores into evidence that is
comparable between short and long texts. A logistic curve over labelled documents makes it a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm.words import WordCodes, window_codes
from popflow.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Labelled documents that the model is fitted on at most, chosen by the hash of their id.
SAMPLE = 20_000
#: Weight of the Dirichlet prior in documents.
PRIOR = 100
#: Standard errors taken off a word's log-odds, so that chance and a few copies of one text don't make it telling.
ERRORS = 1.5
#: What a word that isn't telling takes from a segment; telling ones score more than that.
COST = 1.0


@dataclass(frozen=True)
class Segment:
    """Words ``start`` to before ``end`` of a text, and their score."""

    start: int
    end: int
    score: float


def segments(hits: list[tuple[int, float]], cost: float = COST) -> list[Segment]:
    """All maximal segments of a text from its telling words (place, score above 0), in one linear scan.

    Each segment's score can't be raised by making it longer or shorter; the words between hits cost ``cost``.
    """
    # Start, end, sum before, sum up to the end, and the last earlier segment with a lower sum before it.
    kept: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in hits:
        total -= cost * (place - last - 1)
        start, before = place, total
        total, last = total + score, place
        while True:
            i = len(kept) - 1
            while i >= 0 and kept[i][2] >= before:
                i = kept[i][4]
            if i < 0 or kept[i][3] >= total:
                break
            start, before = kept[i][0], kept[i][2]
            del kept[i:]
        kept.append((start, place + 1, before, total, i))
    return [Segment(start, end, up_to - before) for start, end, before, up_to, _ in kept]


def word_scores(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """Log-odds of words from the documents of each kind that have them, less ``ERRORS`` standard errors."""
    prior = PRIOR * (toxic + clean) / (n_toxic + n_clean) + 1e-9
    odds = [np.log(n + prior) - np.log(of + PRIOR - n - prior) for n, of in ((toxic, n_toxic), (clean, n_clean))]
    return odds[0] - odds[1] - ERRORS * np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))


@dataclass
class ToxicityModel:
    """Scores of telling words, the decay of chance scores, and the logistic curve over the evidence."""

    scores: dict[str, float]
    decay: float
    slope: float = 1.0
    level: float = 0.0

    def passages(self, text: str) -> tuple[list[Segment], int]:
        """Segments of a text, and its number of words. A telling word counts wherever it stands."""
        words = WORD.findall(text.lower())
        return segments([(i, self.scores[w]) for i, w in enumerate(words) if w in self.scores]), len(words)

    def evidence(self, found: list[Segment], n_words: int) -> float:
        """How unlikely a harmless text of this length has segments as high together.

        It is the negative logarithm of that chance, on a logarithmic scale of its own, so that a few extreme
        documents don't decide where the curve lies.
        """
        above = sorted((self.decay * s.score - math.log(n_words) for s in found), reverse=True)
        best = total = 0.0
        for r, score in enumerate(above, 1):
            total += score
            if score <= 0:
                break
            best = max(best, total - (r - 1) * math.log(max(total, 1)) + math.lgamma(r + 1) + math.lgamma(r))
        return math.log1p(best)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.level))))


def chance_decay(scores: np.ndarray, rates: np.ndarray) -> float:
    """How fast segment scores fall off by chance: where the mean of exp(decay * score) over harmless words is 1."""
    low, high = 0.0, 10.0
    for _ in range(60):
        mid = (low + high) / 2
        mean = float(np.sum(rates * np.exp(mid * scores)) + (1 - rates.sum()) * math.exp(-mid * COST))
        low, high = (mid, high) if mean < 1 else (low, mid)
    return low


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of a one-variable logistic regression with a slight pull to 0, by Newton's method."""
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        pull = np.diag([1e-3, 1e-3])
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + pull, design.T @ (y - p) - pull @ weights)
        weights = weights + np.clip(step, -5, 5)
    return float(weights[0]), float(weights[1])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Model from ``text`` and ``label`` (0 or 1) of at most ``SAMPLE`` documents.

    For the curve, each document is scored with the counts of the others, as a new one would be.
    """
    words = labelled.mapInArrow(_distinct_words, "words array<string>, times array<long>, label int, n long").persist()
    totals = {r["label"]: (r["docs"], r["n"]) for r in words.groupBy("label").agg(F.count("*").alias("docs"), F.sum("n").alias("n")).collect()}
    (n_toxic, _), (n_clean, clean_words) = totals.get(1, (0, 0)), totals.get(0, (0, 0))
    if not n_toxic or not n_clean:  # nothing to tell apart
        words.unpersist()
        return ToxicityModel({}, 1.0, 1.0, 30.0 if n_toxic else -30.0)
    counts = words.select("label", F.explode(F.arrays_zip("words", "times")).alias("held")).groupBy(F.col("held.words").alias("word")).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n"), F.sum(F.col("held.times") * (1 - F.col("label"))).alias("clean_times")
    )
    # A word is telling only if toxic documents have it more often than others do.
    counts = counts.where((F.col("n") > 1) & (F.col("toxic") * n_clean > (F.col("n") - F.col("toxic")) * n_toxic)).toPandas()
    toxic, clean = counts["toxic"].to_numpy(float), (counts["n"] - counts["toxic"]).to_numpy(float)
    scores = word_scores(toxic, clean, n_toxic, n_clean)
    telling = scores > COST
    names, toxic, clean, scores = counts["word"].to_numpy()[telling], toxic[telling], clean[telling], scores[telling]
    clean_times = counts["clean_times"].to_numpy(float)[telling]
    decay = chance_decay(scores, (clean_times + 0.5 * n_clean / (n_clean + n_toxic)) / max(1, clean_words))
    model = ToxicityModel(dict(zip(names.tolist(), scores.tolist(), strict=True)), decay)
    without_one = zip(names.tolist(), word_scores(toxic - 1, clean, n_toxic - 1, n_clean).tolist(), strict=True)
    others = ToxicityModel({word: score for word, score in without_one if score > 0}, decay)
    table = labelled.sparkSession.sparkContext.broadcast((model, others))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                own = table.value[label]
                found = own.passages(text)
                out.append(own.evidence(*found))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.float64()), batch["label"]], ["evidence", "label"])

    weighed = labelled.select("text", "label").mapInArrow(weigh, "evidence double, label int").toPandas()
    words.unpersist()
    model.slope, model.level = logistic_curve(weighed["evidence"].to_numpy(), weighed["label"].to_numpy(float))
    return model


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [Counter(WORD.findall(t.lower())) for t in batch["text"].to_pylist()]
        held = [pa.array([list(c) for c in found], pa.list_(pa.string())), pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))]
        columns = [*held, batch["label"], pa.array([sum(c.values()) for c in found], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["words", "times", "label", "n"])


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learnable(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``label`` of at most ``sample`` labelled documents that aren't held out.

    Near copies count as one document with their most frequent label, so that a text that was copied often
    doesn't pass for many witnesses.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
    signed = texts.mapInArrow(_signed, "text string, label int, sign long")
    return signed.groupBy("sign").agg(F.min("text").alias("text"), F.round(F.avg("label")).cast("int").alias("label")).drop("sign")


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest code of three words in a row, which near copies mostly share; shorter texts get their own hash."""
    codes = WordCodes()
    for batch in batches:
        signs = []
        for text in batch["text"].to_pylist():
            windows = window_codes(codes.of(WORD.findall(text.lower())), 3)
            own = int.from_bytes(blake2b(text.lower().encode(), digest_size=8).digest(), "little", signed=True)
            signs.append(int(windows.min().astype(np.int64)) if len(windows) else own)
        yield batch.append_column("sign", pa.array(signs, pa.int64()))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` from 0 to 1, and ``passages`` (first word, words, score).

    ``passages`` holds the segments that a harmless text of this length hardly has, in order. Null and empty
    texts have none and get the score of a text without any telling word. Repeated rows are scored alike.
    """
    table = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = table.value
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scores, passages = [], []
            for text in batch["text"]:
                found, n = own.passages(text.as_py() or "")
                scores.append(own.probability(own.evidence(found, n)))
                clear = [s for s in found if own.decay * s.score > math.log(n)]
                passages.append([{"first_word": s.start, "n_words": s.end - s.start, "score": s.score} for s in clear])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64()), pa.array(passages, kind)], ["id", "score", "passages"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(score, f"id {kind}, score double, passages array<struct<first_word: int, n_words: int, score: double>>")
    return out.withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, from a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_documents(docs, fit_toxicity(learnable(docs, read_table(spark, tables_dir, "labels"))))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
