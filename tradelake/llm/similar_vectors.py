"""Groups of vectors whose cosine similarity reaches a threshold, found by an epsilon grid order join.

Vectors of length one lie within a distance epsilon of each other exactly when their cosine reaches the threshold.  They are sorted by the cells of a grid of width epsilon over
their leading principal dimensions.  The sequence is an interval with known bounds, and so is every part of it.  Pairs of intervals are split again and again; a pair that the
bounds prove too far apart is dropped with everything in it.  Spark splits them down to blocks of vectors, and the tasks that join two blocks go on splitting.

Equal vectors are one vector throughout.  The principal dimensions come from a sample; whatever they are, distances stay the same, so the sample affects the speed alone.
Vectors spread evenly over many dimensions are never provably far apart, and then all blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.components import connected_components
from tradelake.llm.interval_join import IntervalJoin, unit
from tradelake.llm.ordering import numbered
from tradelake.llm.text import read_table, staged

MIN_COSINE = 0.9
SAMPLE_VECTORS = 10_000
GRID_DIMENSIONS = 8
BLOCK_VECTORS = 4096
# So many blocks, or intervals of the level below, make up an interval.
FANOUT = 8


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(v, float) for v in column.to_pylist()])


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows as ``vec_id`` and a digest (``a``, ``b``; null for vectors that can't link), and the distinct vectors: digest, ``vector``, ``copies``, ``vec_id``."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.exists("vector", lambda x: x != 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).withColumn("vector", F.when(usable, F.col("vector")))
    rows = rows.withColumns({c: F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(c), "vector")) for c in ("a", "b")})
    classes = rows.filter("vector is not null").groupBy("a", "b").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")
    )
    return rows.drop("vector"), classes


def principal_axes(classes: DataFrame, length: int, sample: int = SAMPLE_VECTORS) -> np.ndarray:
    """The principal dimensions of at most ``sample`` distinct vectors, the widest first, as columns."""
    picked = classes.orderBy("a", "b").limit(sample).select("vector").collect()
    given = unit(np.array([r.vector + [0.0] * (length - len(r.vector)) for r in picked], float))
    return np.linalg.eigh(np.cov(given, rowvar=False, bias=True).reshape(length, length))[1][:, ::-1]


def _gridded(axes, epsilon: float, names: list[str]):
    """Vectors padded to one length, as bytes, with the leading parts of their turned unit vectors and the grid cells of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = len(axes.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            given = np.array([v + [0.0] * (length - len(v)) for v in batch.column("vector").to_pylist()], float)
            lead = unit(given) @ axes.value[:, :GRID_DIMENSIONS]
            columns = [pa.array([v.tobytes() for v in given]) if n == "vector" else batch.column(n) for n in names]
            cells = np.floor(lead / epsilon).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lead.tolist()), pa.array(cells.tolist())], names=[*names, "lead", "cells"])

    return run


def in_grid_order(classes: DataFrame, axes, min_cosine: float) -> DataFrame:
    """The distinct vectors with ``position``, their place in the epsilon grid order, and their ``lead``ing principal parts."""
    schema = "a bigint, b bigint, vector binary, copies bigint, vec_id bigint, lead array<double>, cells array<bigint>"
    epsilon = float(np.sqrt(2 - 2 * min_cosine))
    gridded = classes.mapInArrow(_gridded(axes, epsilon, classes.columns), schema).withColumn("everything", F.lit(0))
    # Within a cell the leading dimension decides, so that a cell with very many vectors can be cut too.
    order = [F.col("cells"), F.col("lead")[0], F.col("a"), F.col("b")]
    return numbered(gridded, "everything", order, order, "vectors-in-grid-order").drop("everything", "cells")


def _least_distance(low: str, high: str, other_low: str, other_high: str) -> Column:
    """The least squared distance between two intervals' bounds."""
    gaps = [F.zip_with(a, b, lambda x, y: F.greatest(x - y, F.lit(0.0))) for a, b in ((low, other_high), (other_low, high))]
    return F.aggregate(F.concat(*gaps), F.lit(0.0), lambda total, gap: total + F.coalesce(gap * gap, F.lit(0.0)))


def near_blocks(placed: DataFrame, min_cosine: float, block_vectors: int) -> DataFrame:
    """Pairs of blocks ``left`` <= ``right`` that their bounds in the leading dimensions don't prove too far apart."""

    def bounds(rows: DataFrame, interval: Column, low: str, high: str) -> DataFrame:
        sides = [F.array(*[f(F.get(c, F.lit(i))) for i in range(GRID_DIMENSIONS)]).alias(n) for n, f, c in (("low", F.min, low), ("high", F.max, high))]
        return staged(rows.groupBy(F.floor(interval).alias("interval")).agg(*sides), "interval-bounds")

    levels = [bounds(placed, F.col("position") / block_vectors, "lead", "lead")]
    while levels[-1].count() > 1:
        levels.append(bounds(levels[-1], F.col("interval") / FANOUT, "low", "high"))
    pairs = levels.pop().select(F.col("interval").alias("left"), F.col("interval").alias("right"))
    for level in reversed(levels):
        sides = []
        for side in ("left", "right"):
            columns = [F.col("interval").alias(f"new_{side}"), F.col("low").alias(f"{side}_low"), F.col("high").alias(f"{side}_high")]
            sides.append(level.select(F.floor(F.col("interval") / FANOUT).alias(side), *columns))
        split = pairs.join(sides[0], "left").join(sides[1], "right").filter("new_left <= new_right")
        near = _least_distance("left_low", "left_high", "right_low", "right_high") <= 2 - 2 * min_cosine + 1e-9
        pairs = staged(split.filter(near).select(F.col("new_left").alias("left"), F.col("new_right").alias("right")), "near-intervals")
    return pairs


def _joined(min_cosine: float, axes):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        left, right = (table.filter(pa.array(np.array(table.column("first")) == side)) for side in (True, False))
        sides = [(_matrix(t.column("vector")), np.array(t.column("copies"))) if t.num_rows else None for t in (left, right)]
        found = IntervalJoin(*sides, min_cosine, axes.value)
        position = np.append(np.array(left.column("position")), np.array(right.column("position")))
        rows = np.flatnonzero(found.counts)
        return pa.table({"position": position[rows], "n_links": found.counts[rows], "joined": position[found.part[rows]]})

    return run


def vector_links(placed: DataFrame, pairs: DataFrame, axes, min_cosine: float, block_vectors: int) -> DataFrame:
    """What each pair of blocks adds to its vectors: ``position``, ``n_links`` and ``joined``, a vector that it is connected with.

    There is one row for a vector and pair of blocks, however many links it has there.
    """
    given = placed.select(F.floor(F.col("position") / block_vectors).alias("block"), "position", "vector", "copies")
    first = pairs.join(given.withColumnRenamed("block", "left"), "left").withColumn("first", F.lit(True))
    second = pairs.filter("left < right").join(given.withColumnRenamed("block", "right"), "right").withColumn("first", F.lit(False))
    columns = ["left", "right", "position", "vector", "copies", "first"]
    both = first.select(columns).union(second.select(columns))
    return both.groupBy("left", "right").applyInArrow(_joined(min_cosine, axes), "position bigint, n_links bigint, joined bigint")


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block_vectors: int = BLOCK_VECTORS, sample: int = SAMPLE_VECTORS) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links`` and ``component_id``, the smallest ``vec_id`` that links lead to.

    Two vectors (``embedding``) link when their cosine, in double precision, is at least ``min_cosine``, which must be above 0.  Those that are null, empty, zero or hold null or
    non-finite parts link with nothing.  A shorter vector counts as filled up with zeros.  Repeated rows are vectors of their own; rows without ``vec_id`` take part, but name no
    group.  Other columns are ignored.  No rows give none.
    """
    rows, classes = distinct_vectors(vectors)
    rows, classes = staged(rows, "vector-ids"), staged(classes, "distinct-vectors")
    length = classes.agg(F.max(F.size("vector"))).first()[0]
    alone = rows.filter("a is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if length is None:
        return alone
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(classes, length, sample))
    placed = in_grid_order(classes, axes, min_cosine)
    found = staged(vector_links(placed, near_blocks(placed, min_cosine, block_vectors), axes, min_cosine, block_vectors), "vector-links")
    roots = connected_components(found.select(F.col("position").alias("a"), F.col("joined").alias("b")))
    roots = roots.select(F.col("node").alias("position"), "root")
    linked = found.groupBy("position").agg(F.sum("n_links").alias("n_links"))
    known = placed.select("position", "a", "b", "copies", "vec_id").join(linked, "position", "left").join(roots, "position", "left")
    known = staged(known.select("a", "b", "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "position").alias("root")), "linked-vectors")
    smallest = staged(known.groupBy("root").agg(F.min("vec_id").alias("component_id")), "vector-groups")
    known = staged(known.join(smallest, "root").select("a", "b", "n_links", "component_id"), "grouped-vectors")
    return alone.union(rows.join(known, ["a", "b"]).select("vec_id", "n_links", "component_id"))


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that each embedding belongs to, and whether it is the one to keep."""
    found = similar_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
