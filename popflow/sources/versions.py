"""Every version of each registry row with the time it was valid, so that any past state can be read again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popflow.sources.registry import survivor_key, unpack_survivor, valid_snapshots
from popflow.sources.tables import path_exists, remove_folder, write_table
from popflow.streaming.upsert import PERIOD, pending_folder, replace_pending, touched_periods

COLUMNS = (PERIOD, "person_id", "area", "practice_code", "birth_date", "age", "state_name", "valid_from", "valid_to")


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """One row per extraction of each person and month, valid from ``extracted_at`` until the next extraction.

    Exact repeats count once; where rows of one extraction differ, the curation rule picks one. People are shuffled
    once for both steps.
    """
    rows = valid_snapshots(snapshots).repartition(PERIOD, "person_id")
    picked = rows.groupBy(PERIOD, "person_id", F.col("extracted_at").alias("valid_from")).agg(F.min(survivor_key()).alias("k"))
    following = F.lead("valid_from").over(Window.partitionBy(PERIOD, "person_id").orderBy("valid_from"))
    return picked.select(PERIOD, "person_id", "valid_from", *unpack_survivor("k"), following.alias("valid_to")).select(*COLUMNS)


def read_versions(spark: SparkSession, target: str) -> DataFrame:
    """The version table at ``target``."""
    return spark.read.parquet(target).select(*COLUMNS)


def add_versions(spark: SparkSession, batch: DataFrame, target: str) -> list[dt.date]:
    """Add a batch of raw extracts to the version table at ``target``; returns the months touched.

    Only these months are read and rewritten. Batches may come late, twice or in any order: the table is the same. A
    merge that stopped while it replaced months is finished first.
    """
    periods = touched_periods(batch)
    if not periods:
        return []
    rows = valid_snapshots(batch)
    if path_exists(spark, target):
        schema = read_versions(spark, target).schema
        replace_pending(spark, target, schema)
        known = read_versions(spark, target).where(F.col(PERIOD).isin(periods))
        rows = known.drop("valid_to").withColumnRenamed("valid_from", "extracted_at").unionByName(rows)
    versions = snapshot_versions(rows)
    write_table(versions, pending_folder(target))
    replace_pending(spark, target, versions.schema)
    remove_folder(spark, pending_folder(target))
    return periods


def registry_at(versions: DataFrame, known_at: dt.datetime) -> DataFrame:
    """The curated registry as it was known at a time: a filter of the version table, without curating again."""
    at = F.lit(known_at)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid).drop("valid_to").withColumnRenamed("valid_from", "extracted_at")
