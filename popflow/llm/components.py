"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.llm.work import WorkTable, save


def components(links: DataFrame) -> WorkTable:
    """``node`` and ``component`` (the smallest node reachable) for every node of the links ``a``-``b``.

    Each pass hangs every node and its larger neighbours below the smallest node it sees, until each component
    is a star. That takes a few passes even for long chains, and a node's neighbours are only ever aggregated.
    """
    edges = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    mark = None
    while True:
        both = edges.rows.unionByName(edges.rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.where("low < a"))
        wide = wide.distinct()
        down = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(down, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(down).distinct()
        following = save(narrow, "edges")
        edges.drop()
        edges = following
        state = edges.rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    stars = edges.rows.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = save(stars.union(stars.select("component", "component")).distinct(), "components")
    edges.drop()
    return out
