"""Declared schemas of the input tables, and Parquet reads and writes.

Inputs are read with their declared schema so a file whose columns drift fails loudly instead of
silently producing NULLs. Writes replace whole partitions only, so a re-run after a stop neither
loses nor doubles rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("attribute_period", T.DateType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("practice_code", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

DEATHS_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("death_date", T.DateType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

PRACTICE_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("practice_code", T.StringType()),
        T.StructField("practice_name", T.StringType()),
        T.StructField("status_desc", T.StringType()),
        T.StructField("status_code", T.StringType()),
    ]
)

AREA_LOOKUP_SCHEMA = T.StructType(
    [T.StructField("lad_name", T.StringType()), T.StructField("lad_code", T.StringType())]
)

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

DECLARED = {
    "registry_snapshots": SNAPSHOT_SCHEMA,
    "neighbour_snapshots": SNAPSHOT_SCHEMA,
    "registry_deaths": DEATHS_SCHEMA,
    "practice_status": PRACTICE_STATUS_SCHEMA,
    "area_lookup": AREA_LOOKUP_SCHEMA,
    "estimate_cells": CELLS_SCHEMA,
    "release_pages": PAGES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """An input file does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in a folder of Parquet tables (``<name>.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every file under ``path`` has the declared columns and types.

    Each file's own footer is read, so a complete file can't hide an incomplete one.
    """
    for file in spark.read.parquet(path).inputFiles():
        _check_file(spark.read.parquet(file).schema, file, schema)


def _check_file(found: T.StructType, path: str, schema: T.StructType) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in schema.fields:
        got = by_name.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType and not (
            isinstance(got, T.TimestampNTZType) and isinstance(field.dataType, T.TimestampType)
        ):
            problems.append(f"{field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, validate: bool = False) -> DataFrame:
    """Read Parquet with a declared schema; optionally verify every file's footer first."""
    if validate:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Read one named input table from a folder of tables, with its declared schema if it has one."""
    path = table_path(tables_dir, name)
    schema = DECLARED.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema, validate=validate)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), replace: str = "all") -> None:
    """Write a table as Parquet.

    ``replace="all"`` overwrites the whole table; ``replace="partitions"`` overwrites only the
    partitions present in ``df`` (dynamic partition overwrite), leaving every other partition as it
    was. Either way a re-run of the same write gives the same table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace == "partitions":
        if not partition_by:
            raise ValueError("replace='partitions' needs partition_by")
        writer = writer.option("partitionOverwriteMode", "dynamic")
    elif replace != "all":
        raise ValueError(f"unknown replace mode {replace!r}")
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only in local mode, where no shared folder is
    needed, a fresh temporary folder is taken when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        import tempfile

        root = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="popflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work root."""
    import uuid

    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared work folder, with its lineage cut.

    For small aggregated tables that a plan reads more than once: without it, every read would
    recompute the aggregate from the person-level inputs, scan and shuffle included.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)



# Largest dimension (rows) that is shipped whole to every executor; area and practice lookups are a
# few hundred to a few tens of thousands of rows, far below it.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most ``max_rows`` rows, otherwise unchanged.

    The check counts at most ``max_rows + 1`` rows of the (small, already filtered) dimension. Beyond
    the bound no hint is given, so Spark plans a shuffle join and nothing oversized is copied to
    every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
