"""Exact token counts of a corpus for every context limit.

One pass counts documents by encoded length.  Everything else follows from
suffix sums over that histogram, whose size depends on the longest document and
not on the number of documents: totals, quantiles, and how much of the corpus a
model reads when texts are cut at a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.text import read_table, staged
from tradelake.llm.tokens import default_tokenizer, encoder

# Lengths summed together before the suffix sums within each block.
_BLOCK = 1024


def _lengths(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            lengths = [len(encode(t.as_py() or "")) for t in batch.column("text")]
            n, count = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(count.astype(np.int64))], names=["n_tokens", "documents"])

    return run


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` for each number of tokens that occurs (``n_tokens``).

    Only ``text`` is read.  Null and empty texts have 0 tokens; repeated rows count each time; no rows give none.
    """
    counted = docs.select("text").mapInArrow(_lengths(tokenizer), "n_tokens bigint, documents bigint")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps of the corpus.

    One row per length that occurs, taken as the limit: ``documents`` of that length, ``documents_over`` (longer ones), ``share_within``
    (the quantile this length stands for), ``tokens_kept`` when longer texts are cut at the limit, and ``tokens_cut``.
    :func:`at_limits` answers limits between two rows.
    """
    sums = {"documents": F.sum("documents"), "tokens": F.sum(F.col("n_tokens") * F.col("documents"))}
    block = F.floor(F.col("n_tokens") / _BLOCK)
    blocks = histogram.groupBy(block.alias("block")).agg(*[s.alias(f"block_{k}") for k, s in sums.items()])
    # One row per 1,024 lengths, so a single ordered window is small whatever the corpus.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        *[F.coalesce(F.sum(f"block_{k}").over(above), F.lit(0)).alias(f"above_{k}") for k in sums],
        *[F.sum(f"block_{k}").over(every).alias(f"all_{k}") for k in sums],
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = {k: F.coalesce(s.over(inside), F.lit(0)) + F.col(f"above_{k}") for k, s in sums.items()}
    limits = histogram.withColumn("block", block).join(blocks, "block").select(
        "n_tokens", "documents", "all_documents", "all_tokens", *[c.alias(f"over_{k}") for k, c in over.items()]
    )
    cut = F.col("over_tokens") - F.col("over_documents") * F.col("n_tokens")
    return limits.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        F.col("over_documents").alias("documents_over"),
        (1 - F.col("over_documents") / F.col("all_documents")).alias("share_within"),
        (F.col("all_tokens") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
    )


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """The answers of :func:`context_limits` (``table``) for any given ``limits``, whether or not a document has that length.

    Returns ``context_limit``, ``documents_over`` and ``tokens_kept``, once for each distinct limit of 0 or more.  Between two lengths, documents over the lower one keep
    the difference too.  An empty table gives no rows.
    """
    every = F.col("documents") + F.col("documents_over")
    asked = F.explode(F.array(*map(F.lit, sorted(set(limits)))).cast("array<bigint>")).alias("asked")
    rows = table.select(asked, "context_limit", "documents_over", "tokens_kept", every.alias("documents_from"))
    below = F.col("context_limit") <= F.col("asked")
    last = F.max(F.when(below, F.struct("context_limit", "documents_over", "tokens_kept"))).alias("last")
    found = rows.groupBy("asked").agg(last, F.max("documents_from").alias("all"))
    over = F.coalesce("last.documents_over", "all")  # below the shortest length all are over
    more = F.col("asked") - F.coalesce("last.context_limit", F.lit(0))
    kept = F.coalesce("last.tokens_kept", F.lit(0)) + over * more
    return found.select(F.col("asked").alias("context_limit"), over.alias("documents_over"), kept.alias("tokens_kept"))


def at_quantiles(table: DataFrame, shares: list[float]) -> DataFrame:
    """For each distinct ``share`` from 0 to 1 the smallest ``context_limit`` that leaves at least that share of documents whole."""
    asked = F.explode(F.array(*map(F.lit, sorted(set(shares)))).cast("array<double>")).alias("share")
    rows = table.select(asked, "context_limit", "share_within").filter("share_within >= share")
    return rows.groupBy("share").agg(F.min("context_limit").alias("context_limit"))


def run_context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document length as context limit: documents over it, and tokens kept and cut."""
    histogram = length_histogram(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return context_limits(staged(histogram, "length-histogram"))  # read twice, so texts are encoded once
