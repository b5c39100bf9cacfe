"""Sorted rows of long groups: their places, and hashes over their joined texts.

A group of rows may be far larger than one task should sort, such as a conversation that holds much of the table.  So rows are
sorted by range over all tasks, and places are counted per task and then joined up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.text import staged


def _counted(key: str):
    """Adds ``part``, the task, and ``nth``, the place among this task's rows of one key; both from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            keys = np.array(batch.column(key))
            if not len(keys):
                continue
            starts = np.flatnonzero(np.append(keys[0] != last, keys[1:] != keys[:-1]))
            at = np.arange(len(keys))
            if len(starts):
                run_of = np.searchsorted(starts, at, "right") - 1
                nth = np.where(run_of < 0, seen + at, at - starts[np.maximum(run_of, 0)])
            else:
                nth = seen + at
            last, seen = keys[-1], int(nth[-1]) + 1
            columns = [*batch.columns, pa.array(np.full(len(keys), part, np.int32)), pa.array(nth.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "nth"])

    return run


def numbered(rows: DataFrame, key: str, ranges: list[Column], order: list[Column], name: str) -> DataFrame:
    """``rows``, stored, with ``position``: the place of each row, from 0, among those of its ``key``.

    ``key`` is a column of whole numbers without nulls.  Rows go by ``order`` within a key; ``ranges`` are short expressions that sort alike, by which the
    rows are dealt to tasks.
    """
    dealt = rows.repartitionByRange(F.col(key), *ranges).sortWithinPartitions(F.col(key), *order)
    schema = T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType()), T.StructField("nth", T.LongType())])
    stored = staged(dealt.mapInArrow(_counted(key), schema), name)
    # A key continues from one task to the next at most once for each task, so this side has no more rows than there are tasks.
    counts = stored.groupBy(key, "part").agg((F.max("nth") + 1).alias("n"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.sum("n").over(earlier)).filter("start > 0").select(key, "part", "start")
    placed = stored.join(F.broadcast(starts), [key, "part"], "left")
    return placed.select(*rows.columns, (F.col("nth") + F.coalesce("start", F.lit(0))).alias("position"))


def _first_chars(column: str) -> Column:
    """The part of a text by which rows are dealt to tasks."""
    return F.substring(column, 1, 32)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``position`` of every row that has a ``conv_id``.

    The turns of a conversation go by ``turn``, null first; equal ones by role and text.  A null role or text becomes empty.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    given = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)
    ranges = [F.col("turn").asc_nulls_first(), _first_chars("role"), _first_chars("text")]
    return numbered(given, "conv_id", ranges, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "turns")


def _hashed(keys: list[str], separator: bytes):
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        *ids, hashes = zip(*rows)
        return pa.RecordBatch.from_arrays([*(pa.array(i, pa.int64()) for i in ids), pa.array(hashes)], names=[*keys, "sha256"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            of_row = zip(*(batch.column(k).to_pylist() for k in keys))
            for key, piece in zip(of_row, batch.column("piece").cast(pa.binary()).to_pylist()):
                if key == now:
                    digest.update(separator)
                else:
                    if now is not None:
                        done.append((*now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                digest.update(piece)
            if done:
                yield batch_of(done)
        if now is not None:
            yield batch_of([(*now, digest.hexdigest())])

    return run


def joined_sha256(pieces: DataFrame, keys: list[str], order: str, separator: str) -> DataFrame:
    """``keys`` (whole numbers) and ``sha256``, the hash of each key's texts ``piece`` joined in ``order``.

    The joined text is never held: a hash takes its pieces one after the other.
    """
    schema = ", ".join([*(f"{k} bigint" for k in keys), "sha256 string"])
    dealt = pieces.select(*keys, order, "piece").repartition(*keys).sortWithinPartitions(*keys, order)
    return dealt.mapInArrow(_hashed(keys, separator.encode()), schema)
