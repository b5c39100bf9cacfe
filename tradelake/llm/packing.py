"""Packing tokenised documents into training sequences of bounded length.

Documents longer than a sequence are cut into full pieces with a shorter piece
first.  Pieces are dealt evenly over tasks of bounded size.  Each task places
its pieces longest first: into the open sequence whose choice leaves the sum of
squared counts of open sequences per residual gap smallest, or into a new
sequence when none has room.  Only one count and one list per gap are kept, so memory follows
the number of open sequences, never the tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.text import read_table, staged
from tradelake.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# More pieces in a task waste fewer tokens; beyond this the gain is under 0.1 %.
TASK_PIECES = 30_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def _cut(tokenizer: str, size: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                first = (len(ids) - 1) % size + 1
                starts = [0, *range(first, len(ids), size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    raw = ids[a:b].tobytes()
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(raw), raw if with_ids else None))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = False,
) -> DataFrame:
    """Each document's ids, closed by ``end_id``, in pieces of at most ``sequence_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty and gives
    one piece holding ``end_id``.  Repeated rows each give their own pieces.  ``ids`` holds the piece as little-endian unsigned 32-bit
    numbers if ``with_ids``, else null.
    """
    cut = _cut(tokenizer, sequence_tokens, end_id, with_ids)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


class GapCounts:
    """Open sequences by residual gap."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset there."""
        left = np.flatnonzero(self.counts[length:])
        if len(left):
            # Moving a sequence from gap g to gap g - length changes the sum by this difference, plus 2.
            after = np.where(left == 0, -1, 2 * self.counts[left])  # a full sequence is no longer counted
            left_over = int(left[np.argmin(after - 2 * self.counts[left + length])])
            gap = left_over + length
            self.counts[gap] -= 1
            sequence = self.open[gap].pop()
        else:
            gap, left_over, sequence = self.size, self.size - length, self.sequences
            self.sequences += 1
        if left_over:
            self.counts[left_over] += 1
            self.open[left_over].append(sequence)
        return sequence, self.size - gap


def _pack(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = GapCounts(size)
        for batch in batches:
            placed = [gaps.place(n) for n in batch.column("length").to_pylist()]
            task = np.array(batch.column("task"), np.int64) << 40
            sequence = task + np.array([s for s, _ in placed], np.int64)
            offset = pa.array([o for _, o in placed], pa.int64())
            kept = batch.drop_columns(["task"])
            names = [*kept.schema.names, "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), offset], names=names)

    return run


def pack_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, task_pieces: int = TASK_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each is placed in and its ``offset`` there.

    Pieces follow one another in a sequence without gaps.  No pieces give no rows.
    """
    pieces = staged(pieces, "pieces")
    tasks = max(1, round(pieces.count() / task_pieces))
    dealt = (
        pieces.repartition(tasks)
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .withColumn("task", F.spark_partition_id())
    )
    schema = f"{_PIECES}, sequence_id bigint, offset bigint"
    return dealt.mapInArrow(_pack(sequence_tokens), schema)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, as one binary value each (the pieces must hold ``ids``)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.concat_ws("", F.transform(parts, lambda p: F.hex(p.ids))).alias("ids")).select(
        "sequence_id", F.unhex("ids").alias("ids")
    )


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pack_sequences(pieces).drop("ids")
