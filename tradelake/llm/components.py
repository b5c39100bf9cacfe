"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.text import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, both whole numbers).

    Every round points each node at one neighbour or itself and contracts the links accordingly, by id in even rounds and by a random
    order in odd ones, so stars close at once and long chains shrink by a constant share.  The rounds are
    staged in the shared folder.  ``root`` is one node of the component.  No links give no rows.
    """
    links = staged(links.filter("a <> b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        order = F.xxhash64("to", F.lit(len(steps))) if len(steps) % 2 else F.col("to")
        both = links.select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("to")).union(
            links.select(F.col("b").alias("node"), F.explode(F.array("a", "b")).alias("to"))
        )
        step = staged(both.groupBy("node").agg(F.min_by("to", order).alias("root")), "link-round")
        steps.append(step)
        ends = [step.select(F.col("node").alias(e), F.col("root").alias(f"{e}_root")) for e in "ab"]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = staged(moved.filter("a <> b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return staged(found, "components")
