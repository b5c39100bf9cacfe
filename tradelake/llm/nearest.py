"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard transforms with random signs rotate every vector; it is hashed to the
signed axis it lies nearest to.  Each table has a rotation of its own.  A query
looks into the buckets whose axes it lies nearest to over all tables, so most
probes go to the tables where the query is closest to an axis.  The candidates
found there are ranked by their exact inner product.

How many buckets a query looks into is measured: for a sample of the queries all vectors are searched, and
the fewest buckets that hold the wanted share of their true neighbours are taken for all.

Vectors are hashed in bands of similar length, so that a few long ones do not press all
others into the same buckets.  Queries that find too few neighbours are compared with every vector.

Vectors meet in tasks by table and bucket.  A bucket that many vectors share is split into blocks
of bounded size, each of which sees the bucket's queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.text import read_table, staged

NEIGHBOURS = 20
TABLES = 16
# The share of true neighbours to find, and the queries for which it is measured.
RECALL = 0.95
SAMPLE_QUERIES = 200
BLOCK_VECTORS = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row; the row length must be a power of two."""
    rows, n = x.shape
    h = 1
    while h < n:
        pairs = x.reshape(rows, -1, 2, h)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, n)
        h *= 2
    return x / math.sqrt(n)


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows padded to a power of two and turned by the pseudo-rotation of ``table``."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        x = hadamard(x * signs)
    return x


def _flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.array(c.flatten(), float).reshape(len(c), -1) for c in chunks if len(c)])


@dataclass(frozen=True)
class Band:
    """Vectors of similar length: the shortest is at least about half as long as the ``longest``."""

    number: int
    longest: float
    lift: bool


def _nearness(given: np.ndarray, query: np.ndarray, band: Band, tables: int) -> np.ndarray:
    """How near each row lies to every signed axis of every table."""
    lifted = given / np.where(query, np.linalg.norm(given, axis=1), band.longest)[:, None]
    if band.lift:  # an added component makes all lengths equal, so that a larger inner product is a smaller angle
        lifted = np.column_stack([lifted, np.where(query, 0, np.sqrt(np.maximum(0, 1 - (lifted**2).sum(1))))])
    turned = [rotated(lifted, t) for t in range(tables)]
    return np.stack([np.concatenate([r, -r], axis=1) for r in turned], axis=1)


def _own_buckets(sides: np.ndarray) -> np.ndarray:
    """The bucket of each vector in every table."""
    return np.argmax(sides, axis=2) + sides.shape[2] * np.arange(sides.shape[1])


def _places(given: np.ndarray, query: np.ndarray, band: Band, tables: int, probe_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the buckets of ``band`` they belong to: one a table for each vector, all probed ones for each query."""
    sides = _nearness(given, query, band, tables)
    own = _own_buckets(sides[~query])
    near = sides[query].reshape(query.sum(), tables * sides.shape[2])
    probes = max(1, round(probe_share * near.shape[1]))
    picked = np.argpartition(-near, probes - 1, axis=1)[:, :probes]
    rows = np.append(np.repeat(np.flatnonzero(~query), tables), np.repeat(np.flatnonzero(query), probes))
    return rows, np.append(own.ravel(), picked.ravel())


def _hashed(tables: int, probe_share: float, bands: list[Band]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            query, number = np.array(batch.column("query"), bool), np.array(batch.column("band"))
            given = _flat(batch.column("vector"))
            for i, band in enumerate(bands):
                members = np.flatnonzero(query | (number == band.number))
                if not len(members):
                    continue
                row, bucket = _places(given[members], query[members], band, tables, probe_share)
                for at in range(0, len(row), 20_000):
                    part = pa.array(members[row[at : at + 20_000]])
                    columns = [batch.column(c).take(part) for c in ("vec_id", "vector", "query")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((i << 32) + bucket[at : at + 20_000]), *columns], names=["bucket", "vec_id", "vector", "query"]
                    )

    return run


def _ranked(k: int):
    def run(table: pa.Table) -> pa.Table:
        query = np.array(table.column("query"), bool)
        ids, vectors = np.array(table.column("vec_id")), _flat(table.column("vector"))
        queries, found, scores = [], [], []
        order = np.argsort(ids[~query], kind="stable")
        known, at = vectors[~query][order], ids[~query][order]
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
        for i in np.flatnonzero(query) if len(known) else ():
            rough = np.where(at == ids[i], -np.inf, known @ vectors[i])
            by_id = np.maximum.reduceat(rough, starts) if len(starts) < len(at) else rough
            cut = np.partition(by_id, -k)[-k] if len(by_id) > k else -np.inf
            near = np.flatnonzero((rough >= cut - 1e-9 * max(1, abs(cut)) if np.isfinite(cut) else True) & (at != ids[i]))
            # Summed row by row, equal vectors get equal scores, and ties go to the smaller id.
            score = (known[near] * vectors[i]).sum(1)
            best = np.lexsort((at[near], -score))
            # Of repeated ids only the best row takes a place.
            best = best[np.sort(np.unique(at[near][best], return_index=True)[1])][:k]
            queries.append(ids[i])
            found.append(at[near][best])
            scores.append(score[best])
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.table([pa.array(c, t) for c, t in zip((queries, found, scores), types)], names=["query_id", "found", "scores"])

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (as doubles) of the rows that can take part: not null, not zero, all components finite."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter(
        F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    )


def _best_pairs(hashed: DataFrame, k: int, block_vectors: int) -> DataFrame:
    """The ``k`` best vectors that each query meets in its buckets: ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    # Queries and vectors of a bucket are both cut into blocks, and every two blocks meet in a group of their own.
    count = {side: F.ceil(F.count_if(F.col("query") == side) / block_vectors).cast("int") for side in (True, False)}
    blocks = hashed.groupBy("bucket").agg(count[True].alias("query_blocks"), count[False].alias("vector_blocks"))
    every = {c: F.sequence(F.lit(0), F.col(c) - 1) for c in ("query_blocks", "vector_blocks")}
    own = {c: F.array(F.pmod(F.xxhash64("vec_id"), F.col(c)).cast("int")) for c in every}
    placed = (
        hashed.join(blocks.filter("query_blocks > 0 and vector_blocks > 0"), "bucket")
        .withColumn("a", F.explode(F.when(F.col("query"), own["query_blocks"]).otherwise(every["query_blocks"])))
        .withColumn("b", F.explode(F.when(F.col("query"), every["vector_blocks"]).otherwise(own["vector_blocks"])))
        .select("bucket", "a", "b", "vec_id", "vector", "query")
    )
    best = placed.groupBy("bucket", "a", "b").applyInArrow(_ranked(k), "query_id bigint, found array<bigint>, scores array<double>")
    pairs = best.select("query_id", F.explode(F.arrays_zip("found", "scores")).alias("x"))
    pairs = pairs.groupBy("query_id", F.col("x.found").alias("vec_id")).agg(F.max("x.scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _in_one_bucket(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Queries and vectors placed so that every query meets every vector."""
    sides = [side.select(F.lit(0).cast("long").alias("bucket"), "vec_id", "vector", F.lit(q).alias("query")) for side, q in ((queries, True), (vectors, False))]
    return sides[0].union(sides[1])


def measured_probe_share(asked: DataFrame, known: DataFrame, bands: list[Band], k: int, tables: int, recall: float, block_vectors: int) -> float:
    """The smallest share of all buckets that holds the share ``recall`` of the true neighbours of up to ``SAMPLE_QUERIES`` queries."""
    sample = staged(asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES), "sample-queries")
    true = _best_pairs(_in_one_bucket(sample, known.select("vec_id", "vector")), k, block_vectors)
    ends = sample.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")).dropDuplicates(["query_id"])
    pairs = true.join(ends, "query_id").join(known.dropDuplicates(["vec_id"]), "vec_id").select("asked", "vector", "band").collect()
    ranks = []
    for band in bands:
        found = [r for r in pairs if r.band == band.number]
        if found:
            both = np.array([r.asked for r in found] + [r.vector for r in found], float)
            sides = _nearness(both, np.arange(len(both)) < len(found), band, tables)
            near, own = sides[: len(found)].reshape(len(found), -1), _own_buckets(sides[len(found) :])
            best = np.take_along_axis(near, own, axis=1).max(axis=1)
            ranks += ((near > best[:, None]).sum(axis=1) / near.shape[1] + 1 / near.shape[1]).tolist()
    return float(np.quantile(ranks, recall, method="higher")) if ranks else 1.0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    tables: int = TABLES,
    probe_share: float | None = None,
    recall: float = RECALL,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``vectors`` by inner product, itself (the same ``vec_id``) left out.

    Both need ``vec_id`` and ``embedding``, of one length throughout; other columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; a query has fewer than ``k`` rows only if there are no more vectors.  Vectors that are null, zero or hold null or non-finite components
    take no part.  A query looks into ``probe_share`` of all buckets, or into as many as the wanted ``recall`` takes.  Ties go to the smaller ``vec_id``; repeated rows count once.  No rows, or no queries, give none.
    """
    asked, known = usable_vectors(queries), usable_vectors(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = known.agg(F.max(norm)).first()[0] or 1.0
    # The margin keeps vectors of equal length, but for rounding, in one band.
    known = known.withColumn("band", F.floor(F.log2(F.lit(1.001 * longest) / norm)).cast("int"))
    lengths = known.groupBy("band").agg(F.min(norm).alias("shortest"), F.max(norm).alias("longest")).collect()
    bands = [Band(r.band, r.longest, r.shortest < 0.999 * r.longest) for r in sorted(lengths)]
    if probe_share is None:
        probe_share = measured_probe_share(asked, known, bands, k, tables, recall, block_vectors)
    both = asked.select("*", F.lit(-1).alias("band"), F.lit(True).alias("query")).union(known.withColumn("query", F.lit(False)))
    hashed_type = "bucket bigint, vec_id bigint, vector array<double>, query boolean"
    hashed = staged(both.mapInArrow(_hashed(tables, probe_share, bands), hashed_type), "hashed-vectors")
    best = staged(_best_pairs(hashed, k, block_vectors), "near-vectors")
    served = best.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = staged(asked.join(served, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return best
    again = _best_pairs(_in_one_bucket(short, known), k, block_vectors)
    return best.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(again)


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
