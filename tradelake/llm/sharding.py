"""Dealing documents into shards of bounded size by extendible hashing.

Every document has a string of hash bits.  A directory maps prefixes of these
bits to shards; it starts with the empty prefix, and only a shard over its byte
limit splits on one more bit.  Shards in crowded parts of the hash space get
longer prefixes, the others stay as they are, so sizes even out without moving
documents between shards that fit.

The directory is computed from byte sums per prefix, a dozen bits at a time.
Only the hashes and sizes of documents are shuffled, never their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.text import read_table, staged

SHARD_BYTES = 32 * 2**20
# Bits looked at in one pass, so that a prefix has at most 4,096 cells below it.
_STEP = 12


def _bits(*columns: str) -> Column:
    return F.lpad(F.bin(F.xxhash64(*columns)), 64, "0")


def _split(cells: DataFrame, depth: int, limit: int) -> DataFrame:
    """For each cell the shortest prefix of at least ``depth`` bits that fits the limit (null: none does)."""
    nodes = cells.withColumn("n", F.explode(F.sequence(F.lit(depth), F.length("cell"))))
    inside = Window.partitionBy(F.substring("cell", F.lit(1), F.col("n")), "n")
    nodes = nodes.withColumn("shard_bytes", F.sum("bytes").over(inside)).withColumn("shard_documents", F.sum("documents").over(inside))
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_documents") == 1)
    shard = F.struct("n", F.substring("cell", F.lit(1), F.col("n")).alias("shard"), "shard_bytes", "shard_documents")
    return nodes.groupBy("cell").agg(F.min(F.when(fits, shard)).alias("to")).select("cell", "to.shard", "to.shard_bytes", "to.shard_documents")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` of its text, its ``shard`` (a string of bits), ``shard_bytes`` and ``shard_documents``.

    A shard holds at most ``limit`` bytes of text, or a single longer document.  Rows with equal keys hash alike and
    are told apart by further bits of a row number, so a key repeated without end still splits.  Null texts have 0 bytes; null
    keys are keys like others.  Other columns are ignored.  No rows give none.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", size.alias("n_bytes"), F.xxhash64(key).alias("hash"), F.monotonically_increasing_id().alias("row"))
    rows = staged(rows, "hashed-documents")
    waiting = rows.select("doc_id", "n_bytes", F.concat(F.lpad(F.bin("hash"), 64, "0"), _bits("row")).alias("bits"))
    dealt, depth = [], 0
    while True:
        end = min(depth + _STEP, 128)
        waiting = waiting.withColumn("cell", F.substring("bits", 1, end))
        cells = waiting.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("documents"))
        shards = staged(_split(cells, depth, limit), "shard-directory")
        placed = waiting.join(shards, "cell")
        dealt.append(placed.filter("shard is not null").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_documents"))
        if shards.filter("shard is null").isEmpty():
            break
        waiting, depth = staged(placed.filter("shard is null").select("doc_id", "n_bytes", "bits"), "oversized-shards"), end
    result = dealt[0]
    for more in dealt[1:]:
        result = result.union(more)
    return result


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Write every row of ``docs`` once to a new ``folder`` with a subfolder ``shard=<bits>`` per shard.

    Rows are dealt by number, so ids may be null or repeated.  A column ``shard`` of ``docs`` gives way to the new one.
    """
    others = [c for c in docs.columns if c.lower() != "shard"]
    numbered = docs.select(F.struct(*others).alias("doc"), "text", F.monotonically_increasing_id().alias("doc_id"))
    numbered = staged(numbered, "numbered-documents")
    shards = assign_shards(numbered, limit).select("doc_id", F.concat(F.lit("b"), "shard").alias("shard"))
    dealt = numbered.join(shards, "doc_id").select("doc.*", "shard")
    dealt.repartition("shard").write.partitionBy("shard").parquet(folder)


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
