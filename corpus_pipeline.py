"""From raw documents to packed training sequences.

Each stage works on everything that the one before kept: toxic documents go, then exact copies, near copies and
documents that hold benchmark items; what stays is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.llm.decontamination import find_benchmark
from popflow.llm.exact_dedup import exact_copies
from popflow.llm.packing import pack_documents
from popflow.llm.similarity_join import near_copies
from popflow.llm.toxicity import fit_toxicity, learnable, score_documents
from popflow.llm.work import save
from popflow.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` isn't in ``dropped``."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = fit_toxicity(learnable(docs, read_table(spark, sf_dir, "labels")))
    return without(docs, score_documents(docs, model).where("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the smallest id."""
    return without(docs, exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return without(docs, near_copies(docs).where(F.col("component_id") != F.col("doc_id")))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, find_benchmark(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        table = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            before.drop()
        docs, before = table.rows, table
    return docs
