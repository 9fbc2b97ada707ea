"""Exact deduplication by content hash, with the bytes compared inside every hash group.

Only built-in functions run. Rows are grouped by the 128-bit hash together with the text itself, so the
grouping compares bytes and two texts that share a hash stay apart. Copies collapse before the shuffle,
and only ids and digests travel on the way back to the rows, where adaptive execution splits a text that
a large part of the corpus shares.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.sources.tables import read_table


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; ASCII texts take the fast way."""
    other = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(other)


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fold_case: bool = False
) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep`` says whether the ``smallest`` or the ``largest`` id of a group stays. A null text counts as
    empty, and all empty texts are copies of each other. A null id never stays while its group has
    another. Rows that repeat an id and its text are all kept or all dropped. No row gives no row.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (ascii_lower(text) if fold_case else text).alias("text"))
    # Exploding one value keeps Spark from normalising the text anew for each hash.
    rows = rows.select("id", F.explode(F.array("text")).alias("text"))
    best = F.min("id") if keep == "smallest" else F.max("id")
    groups = (
        rows.groupBy(F.md5(F.col("text").cast("binary")).alias("hash"), "text")
        .agg(best.alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("id", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, "text_sha256").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all documents, upper and lower case A-Z alike; the newest document of each group stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"), keep="largest", fold_case=True)


#: What ``document_copies`` returns, in DuckDB SQL over the table ``documents``.
DOCUMENT_COPIES_SQL = """
WITH rows AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), groups AS (
    SELECT body, max(doc_id) AS keep_id, count(*) AS group_size FROM rows GROUP BY body
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM rows JOIN groups USING (body)
"""
