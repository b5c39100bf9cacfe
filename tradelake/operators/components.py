"""Which nodes of a graph links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import run_folder
from tradelake.sinks.files import parquet_overwrite
from tradelake.sources.files import parquet_scan


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Links from each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select("other", "node"))
    low = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("low", "node").alias("low"))
    return both.join(low, "node").filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Links from each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low, "node").select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))


def smallest_connected(links: DataFrame) -> DataFrame:
    """Per linked ``node``, the ``smallest`` node that a chain of links leads to.  ``links`` holds two columns of one comparable type.

    Links are bent towards smaller nodes in two alternating steps until every one points at the smallest node of its component: each node first
    passes its larger neighbours on to its smallest one, then its smaller neighbours and itself.  The number of rounds grows with the logarithm of the longest
    chain, and a node's neighbours are never gathered in one place.  Each round is written to the shared run folder.  Links of a node with itself and null ends are ignored.
    """
    spark = links.sparkSession
    root = run_folder(spark, "connected")

    def stored(df: DataFrame, name: str) -> DataFrame:
        parquet_overwrite(df.filter("node > other").distinct(), f"{root}/{name}")
        return parquet_scan(spark, f"{root}/{name}")

    a, b = (F.col(c) for c in links.columns)
    complete = links.filter(a.isNotNull() & b.isNotNull())
    found, turn = stored(complete.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")), "0"), 0
    while True:
        turn += 1
        larger = stored(_larger_to_smallest(found), f"{turn}-larger")
        bent = stored(_smaller_to_smallest(larger), str(turn))
        if bent.count() == found.count() and bent.join(found, ["node", "other"], "left_anti").isEmpty():
            own = bent.select(F.col("other").alias("node")).distinct()
            return bent.select("node", F.col("other").alias("smallest")).union(own.select("node", F.col("node").alias("smallest")))
        found = bent
