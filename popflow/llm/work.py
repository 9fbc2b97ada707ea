"""Intermediate tables in the shared work folder, removed as soon as nothing reads them."""

from __future__ import annotations

import gc
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from popflow.sources.tables import fresh_folder


@dataclass
class WorkTable:
    """A table written once to ``spark.checkpoint.dir``, so that later steps survive lost executors."""

    rows: DataFrame
    path: str

    def drop(self) -> None:
        """Remove the folder that ``save`` made."""
        spark = self.rows.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def save(rows: DataFrame, label: str) -> WorkTable:
    """Write ``rows`` to a new folder and read them back, which cuts their lineage."""
    spark = rows.sparkSession
    path = fresh_folder(spark, label)
    rows.write.option("compression", "zstd").parquet(path)
    return WorkTable(spark.read.schema(rows.schema).parquet(path), path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files that no table refers to any more.

    It learns of them when the driver's JVM collects its garbage, which a driver with little to do may put off for long.
    """
    for _ in range(2):  # what the first pass finds still refers to more
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.2)
