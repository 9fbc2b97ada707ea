"""Keeping the curated snapshot table current: a batch ingest, a merge of late batches, and two
Structured Streaming jobs that apply the same merge to every micro-batch.

The curated table is Parquet partitioned by ``attribute_period``. A merge reads only the periods a
batch touches (partition pruning), combines their rows with the batch's valid rows by the survival
rule (a grouped ``min``, so order and repetition do not matter), writes the result to a folder beside
the table and then replaces just those periods from it. A merge that stops while it replaces them is
finished from that folder before the next one reads the table, so no row is lost. Because the merge is idempotent, replaying a micro-batch after a lost executor or a
restart from the streaming checkpoint gives the same table: at-least-once delivery yields an
exactly-once table. No watermark is used, so a row is accepted however late it arrives.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from popflow.sources.registry import (
    CURATED_SCHEMA,
    SNAPSHOT_COLUMNS,
    curate_deaths,
    curate_snapshots,
    quarantined_snapshots,
    valid_snapshots,
)
from popflow.sources.tables import (
    DEATHS_SCHEMA,
    SNAPSHOT_SCHEMA,
    path_exists,
    read_declared,
    remove_folder,
    write_table,
)

PERIOD = "attribute_period"
#: Size of the extract files that one micro-batch takes. Every merge rewrites the months it touches, so many small
#: batches would write the whole table again and again.
BATCH_BYTES = 1 << 30


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    """The curated snapshot table with its declared schema and column order."""
    return spark.read.schema(CURATED_SCHEMA).parquet(target).select(*SNAPSHOT_COLUMNS)


def write_quarantine(raw: DataFrame, quarantine: str, label: str) -> None:
    """Write a batch's invalid rows, with their reason, under the batch label (replacing an earlier try)."""
    rows = quarantined_snapshots(raw).withColumn("batch", F.lit(label))
    write_table(rows, quarantine, ("batch",), replace="partitions")


def ingest_snapshots(spark: SparkSession, input_path: str, target: str, quarantine: str | None = None) -> None:
    """Curate raw extracts at ``input_path`` into ``target``, replacing only the periods present.

    Files that do not carry the declared columns and types are rejected before anything is
    written. Invalid rows go to ``quarantine``, next to those of other inputs. Re-running after a stop rewrites the same periods
    with the same rows.
    """
    raw = read_declared(spark, input_path, SNAPSHOT_SCHEMA, validate=True)
    if quarantine is not None:
        write_quarantine(raw, quarantine, label=hashlib.sha256(input_path.encode()).hexdigest()[:16])
    write_table(curate_snapshots(raw), target, (PERIOD,), replace="partitions")


def pending_folder(target: str) -> str:
    """Where a merge keeps the months that it is about to replace in ``target``."""
    return target.rstrip("/") + "-pending"


def replace_pending(spark: SparkSession, target: str, schema: StructType = CURATED_SCHEMA) -> None:
    """Replace months of ``target`` by those of a completely written pending folder, if there is one."""
    pending = pending_folder(target)
    if path_exists(spark, os.path.join(pending, "_SUCCESS")):
        write_table(spark.read.schema(schema).parquet(pending), target, (PERIOD,), replace="partitions")


def touched_periods(batch: DataFrame) -> list[dt.date]:
    """Distinct months of a batch's valid rows: a month-sized list, used to prune the merge."""
    return [r[0] for r in valid_snapshots(batch).select(PERIOD).distinct().collect()]


def merge_snapshots(
    spark: SparkSession, batch: DataFrame, target: str, quarantine: str | None = None, label: str | None = None
) -> list[dt.date]:
    """Upsert a batch of raw extracts into the curated table at ``target``; returns the months touched.

    For each (period, person) the latest extraction wins, ties by the curation rule, so merging the
    same batch twice, or batches in any order, gives the same table. Only touched periods are read
    and rewritten. One merge at a time may write to ``target``.
    """
    if quarantine is not None:
        write_quarantine(batch, quarantine, label or "batch")
    periods = touched_periods(batch)
    if not periods:
        return []
    replace_pending(spark, target)  # left by a merge that stopped
    rows = valid_snapshots(batch).select(*SNAPSHOT_COLUMNS)
    if path_exists(spark, target):
        existing = read_curated(spark, target).where(F.col(PERIOD).isin(periods))
        rows = existing.unionByName(rows)
    # Few rows repeat, so they are brought together first and sorted once, not before the shuffle as well.
    write_table(curate_snapshots(rows.repartition("person_id", PERIOD)), pending_folder(target))
    replace_pending(spark, target)
    remove_folder(spark, pending_folder(target))
    return periods


def _stream_source(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    source = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_batch is None:
        source = source.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    return source.parquet(landing)


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_snapshots(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    quarantine: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Merge extract files arriving under ``landing`` (a folder or glob) into the curated table.

    With ``available_now`` the job processes what has arrived and stops; otherwise it keeps running.
    Restarting with the same ``checkpoint`` resumes after the last committed micro-batch. A micro-batch takes
    ``BATCH_BYTES`` of files, or ``files_per_batch`` files if given.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_snapshots(batch.sparkSession, batch, target, quarantine, label=f"b{batch_id}")

    builder = _stream_source(spark, landing, files_per_batch).writeStream.foreachBatch(each)
    return _run(builder, checkpoint, available_now)


def affected_t1(periods: Iterable[dt.date], months: int = 12) -> list[dt.date]:
    """Months whose comparison changes when ``periods`` change: as t1 itself, or as its t0."""
    from popflow.sources.registry import shift_months

    out = set()
    for p in periods:
        out.add(p)
        out.add(shift_months(p, months))
    return sorted(out)


def refresh_series(
    spark: SparkSession, curated_target: str, deaths: DataFrame, series_target: str, t1s: list[dt.date], months: int = 12
) -> None:
    """Recompute the monthly event series for the months ``t1s`` and replace those months.

    Each month also gets a row without an area. It replaces the month's old rows even when none are left,
    and ``read_series`` leaves it out.
    """
    from popflow.operators.registry import curated_migration_series

    if not t1s:
        return
    curated = read_curated(spark, curated_target)
    wanted = spark.createDataFrame([(t,) for t in t1s], "t1 date")
    series = curated_migration_series(curated, deaths, t1s, months)
    series = series.select("t1", "area", "event", F.col("num_people").cast("long").alias("num_people"))
    marks = wanted.selectExpr("t1", "cast(null as string) as area", "cast(null as string) as event", "cast(null as bigint) as num_people")
    write_table(series.unionByName(marks), series_target, ("t1",), replace="partitions")


def read_series(spark: SparkSession, series_target: str) -> DataFrame:
    """The monthly event series that ``refresh_series`` keeps: ``t1``, ``area``, ``event``, ``num_people``."""
    series = spark.read.schema("area string, event string, num_people bigint, t1 date").parquet(series_target)
    return series.where("area is not null").select("t1", "area", "event", "num_people")


def stream_monthly_series(
    spark: SparkSession,
    landing: str,
    deaths_path: str,
    curated_target: str,
    series_target: str,
    checkpoint: str,
    months: int = 12,
    files_per_batch: int | None = None,
    available_now: bool = True,
    quarantine: str | None = None,
):
    """Keep the curated snapshots and the rolling monthly event series current as extracts arrive.

    Each micro-batch is merged into the curated table; then every month whose t1 or t0 side it
    touched is recomputed from the curated table and replaced in the series table. Micro-batches are as large as
    those of ``stream_snapshots``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        touched = merge_snapshots(s, batch, curated_target, quarantine, label=f"b{batch_id}")
        deaths = curate_deaths(read_declared(s, deaths_path, DEATHS_SCHEMA))
        refresh_series(s, curated_target, deaths, series_target, affected_t1(touched, months), months)

    builder = _stream_source(spark, landing, files_per_batch).writeStream.foreachBatch(each)
    return _run(builder, checkpoint, available_now)
