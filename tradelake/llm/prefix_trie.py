"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every opening of a conversation (its first turns) is a node.  An opening is known by a digest of 128 bits, the exclusive or of the hashes of its
turns, each hashed with its place.  Most openings belong to one conversation alone, so a count-min sketch is filled first: it never counts too
few, so a count of one proves that nothing else starts that way, and the node is written where its turn lies.  Only the other openings are
shuffled, grouped exactly, and joined to what lies below them.

The sketch has a bounded size.  In a corpus that overfills it, more openings count as possibly shared; they are grouped like the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.ordering import joined_sha256, numbered_turns
from tradelake.llm.text import staged

# Rows of the sketch, and the most cells in each.  A cell is one byte and stops at 2, since only a count of one proves anything.
SKETCH_ROWS = 4
SKETCH_WIDTH = 2**24
_BLOCK_CELLS = 2**16
# Turns whose running digest is computed together; longer conversations are joined up from blocks.
_BLOCK_TURNS = 4096

_WORDS = r"[^\x20\x09-\x0D]+"
_LANES = ("a", "b")


# ---------------------------------------------------------------- openings


def _running_xor(turns: DataFrame) -> DataFrame:
    """``turns`` with the digest of the opening that ends in each turn (``a``, ``b``) and of the one before it (``up_a``, ``up_b``)."""
    block = turns.withColumn("block", F.floor(F.col("position") / _BLOCK_TURNS))
    within = Window.partitionBy("conv_id", "block").orderBy("position")
    local = block.withColumns({c: F.bit_xor(f"hash_{c}").over(within) for c in _LANES})
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    long = block.filter(F.col("position") >= _BLOCK_TURNS).select("conv_id").distinct()
    blocks = block.join(long, "conv_id", "left_semi").groupBy("conv_id", "block").agg(*[F.bit_xor(f"hash_{c}").alias(c) for c in _LANES])
    before = blocks.select("conv_id", "block", *[F.bit_xor(c).over(earlier).alias(f"before_{c}") for c in _LANES])
    joined = local.join(before, ["conv_id", "block"], "left")
    whole = {c: F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in _LANES}
    up = {f"up_{c}": whole[c].bitwiseXOR(F.col(f"hash_{c}")) for c in _LANES}
    return joined.select("conv_id", "depth", "last", "words", *[v.alias(k) for k, v in {**whole, **up}.items()])


def openings(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 1: the digests of its opening and of the one above, and the words of its last turn."""
    placed = numbered_turns(turns)
    depth = F.col("position") + 1
    # The two halves of a digest hash the fields in different orders and so start from different seeds.
    hashes = [F.xxhash64(depth, "role", "text").alias("hash_a"), F.xxhash64("text", "role", -depth).alias("hash_b")]
    words = F.regexp_count("text", F.lit(_WORDS)).cast("long").alias("words")
    light = placed.select("conv_id", "position", depth.alias("depth"), words, *hashes)
    lengths = light.groupBy("conv_id").agg(F.max("depth").alias("length"))
    return _running_xor(light.join(lengths, "conv_id").withColumn("last", F.col("depth") == F.col("length")))


# ------------------------------------------------------------------ sketch


def _cells(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """The cell of each digest in every row of the sketch; ``width`` is a power of two."""
    a, b = a.view(np.uint64), b.view(np.uint64) | np.uint64(1)
    return np.stack([((a + np.uint64(i) * b) >> np.uint64(20)) & np.uint64(width - 1) for i in range(SKETCH_ROWS)]).astype(np.int64)


def _bump(table: np.ndarray, cells: np.ndarray) -> None:
    """Count cells of one row of the sketch, stopping at 2."""
    place, times = np.unique(cells, return_counts=True)
    table[place] = np.minimum(table[place] + times, 2)


def _sketched(width: int):
    """The sketch of one task's openings, in blocks of cells that hold anything."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            for row, cells in zip(sketch, _cells(np.array(batch.column("a")), np.array(batch.column("b")), width)):
                _bump(row, cells)
        blocks = sketch.reshape(-1, min(width, _BLOCK_CELLS))
        for i in np.flatnonzero(blocks.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([blocks[i].tobytes()])], names=["block", "cells"])

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal blocks of several tasks added up; they arrive sorted by block, so one sum is held at a time."""
    now, total = None, None
    for batch in batches:
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
            counts = np.frombuffer(cells, np.uint8)
            if block == now:
                total = np.minimum(total + counts, 2)
                continue
            if now is not None:
                yield pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([total.tobytes()])], names=["block", "cells"])
            now, total = block, counts
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([total.tobytes()])], names=["block", "cells"])


def count_min_sketch(digests: DataFrame, width: int) -> np.ndarray:
    """How often digests (columns ``a`` and ``b``) fall into each cell, at most 2: ``SKETCH_ROWS`` rows of ``width`` bytes."""
    schema = "block int, cells binary"
    parts = digests.select("a", "b").mapInArrow(_sketched(width), schema)
    sketch = np.zeros((SKETCH_ROWS, width), np.uint8)
    blocks = sketch.reshape(-1, min(width, _BLOCK_CELLS))
    for r in parts.repartition("block").sortWithinPartitions("block").mapInArrow(_added, schema).collect():
        blocks[r.block] = np.frombuffer(r.cells, np.uint8)
    return sketch


def _screened(sketch, width: int, names: list[str]):
    """Adds ``alone`` and ``up_alone``: whether the opening, and the one above it, provably belong to one conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = []
            for up in ("", "up_"):
                cells = _cells(np.array(batch.column(f"{up}a")), np.array(batch.column(f"{up}b")), width)
                alone.append(pa.array(np.min([row[at] for row, at in zip(sketch.value, cells)], axis=0) == 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, *alone], names=[*names, "alone", "up_alone"])

    return run


# -------------------------------------------------------------------- trie


def _below(members: DataFrame, gains: DataFrame) -> DataFrame:
    """For each opening in ``members``, the sums of ``saved`` and ``forks`` over the nodes from it downwards.

    A node's gains stand with its smallest conversation, which runs through all nodes above it: summed from the end of each conversation
    and then over the conversations of a node, they reach every node above once.
    """
    block = F.floor(F.col("depth") / _BLOCK_TURNS).alias("block")
    placed = gains.select(F.col("conv_id"), "depth", "saved", "forks").filter("saved > 0 or forks > 0")
    here = members.select("conv_id", "depth", "a", "b", block).join(placed.select("conv_id").distinct(), "conv_id", "left_semi")
    here = here.join(placed, ["conv_id", "depth"], "left").fillna(0, ["saved", "forks"])
    onwards = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    sums = here.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"), F.sum("forks").alias("forks"))
    after = sums.select("conv_id", "block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_after") for c in ("saved", "forks")])
    total = here.select("conv_id", "block", "a", "b", *[F.sum(c).over(onwards).alias(c) for c in ("saved", "forks")]).join(after, ["conv_id", "block"])
    return total.groupBy("a", "b").agg(*[F.sum(F.col(c) + F.col(f"{c}_after")).alias(c) for c in ("saved", "forks")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, sketch_width: int = SKETCH_WIDTH) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored), and where conversations end in it.

    The first table has a row for each distinct opening, the empty one included: ``conv_id``, its smallest conversation, and ``depth``, which
    together name the node; ``parent_conv_id`` (null at the top), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from it downwards) and
    ``saved_tokens``, the words of turns that need not be stored again from it downwards.  The second has ``ended``, the id of every
    conversation, beside the ``conv_id`` and ``depth`` of the node where it ends.

    ``conversations`` lists ids that may have no turns.  Turns go by ``turn``, null first, equal ones by role and text; repeated rows are turns of their
    own.  A null role or text is empty.  Rows without a ``conv_id`` are left out.  No conversations give no rows.
    """
    spark = turns.sparkSession
    rows = staged(openings(turns), "openings")
    ids = rows.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long"))).filter("conv_id is not null").distinct()
    ids = staged(ids, "conversation-ids")
    width = min(sketch_width, 1 << max(8, (2 * rows.count()).bit_length()))
    sketch = spark.sparkContext.broadcast(count_min_sketch(rows, width))
    schema = rows.select("*", F.lit(True).alias("alone"), F.lit(True).alias("up_alone")).schema
    screened = staged(rows.mapInArrow(_screened(sketch, width, rows.columns), schema), "screened-openings")

    alone = screened.filter("alone")
    members = screened.filter("not alone")
    shared = members.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "words", "up_a", "up_b")], F.bool_or("up_alone").alias("up_alone"),
    )
    shared = staged(shared, "shared-openings")
    # Children that hang on possibly shared openings, and on the top.
    nodes = shared.select("up_a", "up_b", "up_alone", "depth").union(alone.select("up_a", "up_b", "up_alone", "depth"))
    children = nodes.filter("depth > 1 and not up_alone").groupBy("up_a", "up_b").agg(F.count("*").alias("n_children"))
    children = children.withColumnsRenamed({"up_a": "a", "up_b": "b"})
    gains = shared.join(children, ["a", "b"], "left").fillna(0, ["n_children"])
    # A subtree has one leaf, and one more for each child beyond the first of any node.
    gains = staged(
        gains.withColumns({"saved": (F.col("n_convs") - 1) * F.col("words"), "forks": F.greatest(F.col("n_children") - 1, F.lit(0))}), "trie-gains"
    )
    counted = gains.drop("saved", "forks").join(_below(members, gains), ["a", "b"], "left").fillna(0, ["saved", "forks"])
    counted = staged(counted, "counted-openings")

    # The top: one row made from totals.
    whole = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    first = whole.select("conv_id").scalar()
    below_top = nodes.filter("depth = 1").agg(F.count("*")).scalar()
    saved, forks = (gains.agg(F.coalesce(F.sum(c), F.lit(0))).scalar() for c in ("saved", "forks"))
    top = whole.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", below_top.alias("n_children"),
        (forks + F.greatest(below_top, F.lit(1))).alias("n_leaves"), saved.alias("saved_tokens"),
    )

    def with_parent(found: DataFrame) -> DataFrame:
        """Nodes with their parent's ``conv_id``: the smallest of all under the top, their own below a node of one conversation."""
        above = counted.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("above"))
        columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        near = found.filter("depth = 1 or up_alone").select(*columns, F.when(F.col("depth") == 1, first).otherwise(F.col("conv_id")).alias("above"))
        far = found.filter("depth > 1 and not up_alone").join(above, ["up_a", "up_b"]).select(*columns, "above")
        return near.union(far).withColumnRenamed("above", "parent_conv_id").select(top.columns)

    one = F.lit(1).cast("long")
    tails = alone.select("*", one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"), one.alias("n_leaves"), (one - 1).alias("saved_tokens"))
    grouped = counted.withColumns({"n_leaves": F.col("forks") + 1, "saved_tokens": F.col("saved")})
    trie = top.union(with_parent(tails)).union(with_parent(grouped))

    ends = members.filter("last").select("a", "b", F.col("conv_id").alias("ended")).join(counted.select("a", "b", "conv_id", "depth"), ["a", "b"])
    turnless = ids.join(rows.filter("depth = 1").select("conv_id"), "conv_id", "left_anti").select(F.col("conv_id").alias("ended"))
    ends = ends.select("ended", "conv_id", "depth").union(alone.filter("last").select(F.col("conv_id").alias("ended"), "conv_id", "depth"))
    return trie, ends.union(turnless.select("ended", first.alias("conv_id"), F.lit(0).cast("long").alias("depth")))


def with_end_hashes(trie: DataFrame, ends: DataFrame) -> DataFrame:
    """``trie`` with ``ends_sha256``: the hash of the ids that end at each node, ascending and joined by commas."""
    hashes = joined_sha256(ends.withColumn("piece", F.col("ended").cast("string")), ["conv_id", "depth"], "ended", ",")
    nothing = F.sha2(F.lit(b""), 256)
    return trie.join(hashes, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("sha256", nothing)).drop("sha256")
