"""One consistent set of comparison tables, written from the raw inputs.

Every refresh writes its tables to a version folder of its own, and its summary last. Readers take the newest
version that has a summary, so they never see a mix of old and new tables, also after a refresh that failed.
Older versions stay until whoever runs the refreshes removes them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.operators import compare, official, registry
from popflow.plans import jobs
from popflow.sources import workbooks
from popflow.sources.tables import path_exists, write_table

SUMMARY = "summary"


def refresh_comparison(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Write all tables of the source comparison below ``output``; returns rows and people per table and event.

    Estimate sheets that lack an expected column are refused before anything is written.
    """
    cells, areas = jobs.cells(spark, tables_dir), jobs.lookup(spark, tables_dir)
    workbooks.require_headers(cells)
    version = os.path.join(output, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    summaries = []

    def written(name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, os.path.join(version, name))
        saved = spark.read.schema(rows.schema).parquet(os.path.join(version, name))
        summaries.append(_summary(name, saved))
        return saved

    sheets = written("parse_estimate_sheets", workbooks.parse_estimate_sheets(cells))
    estimates = written("official_events", official.official_events(sheets, areas))
    events, adjusted = registry.registry_sources(
        jobs.raw_snapshots(spark, tables_dir), jobs.curated_deaths(spark, tables_dir), jobs.curated_status(spark, tables_dir), jobs.T1, jobs.MONTHS
    )
    events, adjusted = written("registry_events", events), written("adjusted_migrations", adjusted)
    combined = written("combine_sources", compare.combine_sources(estimates, events, adjusted, areas, jobs.YEAR))
    written("band_profile", compare.band_profile(combined))
    summary = summaries[0]
    for other in summaries[1:]:
        summary = summary.unionByName(other)
    write_table(summary.coalesce(1), os.path.join(version, SUMMARY))
    return read_refreshed(spark, output, SUMMARY)


def _summary(name: str, rows: DataFrame) -> DataFrame:
    """Rows and people of a table for each event; one row without an event if it is empty or has no events."""
    event = F.col("event") if "event" in rows.columns else F.lit(None).cast("string")
    people = F.col("num_people") if "num_people" in rows.columns else F.lit(None)
    counts = rows.select(event.alias("event"), people.cast("double").alias("people")).groupBy("event")
    counts = counts.agg(F.count("*").alias("n_rows"), F.sum("people").alias("num_people")).withColumn("table_name", F.lit(name))
    table = rows.sparkSession.range(1).select(F.lit(name).alias("table_name"))
    return table.join(counts, "table_name", "left").select("table_name", "event", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "num_people")


def read_refreshed(spark: SparkSession, output: str, name: str) -> DataFrame:
    """A table of the newest complete refresh below ``output``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    for version in sorted((f.getPath().getName() for f in found), reverse=True):
        if path_exists(spark, os.path.join(output, version, SUMMARY, "_SUCCESS")):
            return spark.read.parquet(os.path.join(output, version, name))
    raise FileNotFoundError(f"{output} holds no complete refresh")
