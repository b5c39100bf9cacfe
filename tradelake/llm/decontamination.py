"""Finding benchmark questions and answers inside training documents.

All runs of ten consecutive words of the benchmark items go into one
Aho-Corasick automaton, and every document is scanned once over its
normalised words.  The matches are mapped back to offsets in the original text.

The automaton travels to the tasks, so it is built from a block of items of
bounded size.  A benchmark larger than one block is matched block by block, each
pass adding to the matches of the one before.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tradelake.llm.text import code_points, plain_words, read_table, staged, text_bytes, word_bounds

WINDOW_WORDS = 10
# Benchmark text in one automaton, which takes about a hundred times as much memory.
BLOCK_BYTES = 4 * 2**20

_automata: dict[str, "BenchmarkWindows"] = {}


class BenchmarkWindows:
    """An Aho-Corasick automaton over words, each written as two letters from alphabets of their own.

    A benchmark has few distinct words, so two letters tell them apart.  That takes a fraction of the memory of spelling them out, and no node has so
    many children that finding the next one is slow.
    """

    def __init__(self, items: Iterable[tuple[int | None, bytes]], width: int):
        texts = [(item_id, plain_words(text)) for item_id, text in items]
        distinct = dict.fromkeys(w for _, words in texts for w in words)
        letters = math.isqrt(len(distinct)) + 1
        # The second letters are other ones than the first, so no match starts inside a word.
        self.spelling = {w: chr(1 + i // letters) + chr(1 + letters + i % letters) for i, w in enumerate(distinct)}
        # Width and items of each kind of window.  Windows of one item share an entry; those of several have their own.
        self.entries: list[tuple[int, set]] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_id, words in texts:
            if not words:
                continue
            own, line = len(self.entries), self._spelled(words)
            self.entries.append((min(width, len(words)), {item_id}))
            for i in range(max(1, len(words) - width + 1)):
                self._add(line[2 * i : 2 * (i + width)], own)
        if len(self.automaton):
            self.automaton.make_automaton()

    def _spelled(self, words: list[bytes]) -> str:
        """Two letters for each word; those of words that the benchmark lacks match nothing."""
        return "".join(map(self.spelling.get, words, repeat("\0\0")))

    def _add(self, window: str, own: int) -> None:
        held, (width, item) = self.automaton.get(window, own), self.entries[own]
        if held == own:
            self.automaton.add_word(window, own)
        elif len(self.entries[held][1]) > 1:
            self.entries[held][1].update(item)
        elif self.entries[held][1] != item:
            self.automaton.add_word(window, len(self.entries))
            self.entries.append((width, self.entries[held][1] | item))

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Numbers of the words inside a match, and the items that match."""
        if not words or not len(self.automaton):
            return np.empty(0, np.int64), set()
        found = list(self.automaton.iter(self._spelled(words)))
        if not found:
            return np.empty(0, np.int64), set()
        last, kinds = np.array(found, np.int64).T
        last //= 2
        widths = np.array([self.entries[k][0] for k in kinds])
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, last + 1 - widths, 1)
        np.add.at(depth, last + 1, -1)
        return np.flatnonzero(np.cumsum(depth[:-1])), set().union(*(self.entries[k][1] for k in set(kinds.tolist())))


def _windows(block) -> BenchmarkWindows:
    """The automaton of a broadcast block, built once in each Python worker."""
    token, items, width = block.value
    if token not in _automata:
        _automata.clear()
        _automata[token] = BenchmarkWindows(items, width)
    return _automata[token]


def _scan(block, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(block)
        for batch in batches:
            counts, hits, items = [], [], []
            for text, hit, item in zip(
                text_bytes(batch), batch.column("hit_words").to_pylist(), batch.column("item_ids").to_pylist()
            ):
                words = plain_words(text)
                more, found = windows.matches(words)
                counts.append(len(words))
                hits.append(np.union1d(hit, more).astype(np.int64) if hit else more)
                items.append(sorted(found.union(item) - {None}))
            columns = {"n_words": counts, "hit_words": hits, "item_ids": items}
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name)
                    for f in schema
                ],
                schema=schema,
            )

    return run


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    keep: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """The words of each text that lie inside a benchmark passage.

    ``docs`` needs ``text`` and the columns in ``keep``; ``benchmark`` needs ``item_id`` (a number)
    and ``text``.  Other columns are ignored.  Returns one row per input row with the
    ``keep`` columns, ``n_words``, ``hit_words`` (numbers of the words inside a match, from 0) and
    ``item_ids`` (sorted and distinct).

    An item of fewer than ``window_words`` words matches as a whole; one without words matches nothing.  Null
    and empty texts have no words.  An empty benchmark gives rows without matches.  An item
    without an id still marks words but is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    empty = F.array().cast("array<bigint>")
    found = docs.select(*dict.fromkeys([*keep, "text"]), F.lit(0).cast("long").alias("n_words"), empty.alias("hit_words"), empty.alias("item_ids"))
    for i in range(blocks):
        rows = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()]
        token = hashlib.sha256(repr((window_words, rows)).encode()).hexdigest()
        block = spark.sparkContext.broadcast((token, [(k, bytes(t)) for k, t in rows], window_words))
        last = i + 1 == blocks
        schema = found.select(*keep, "n_words", "hit_words", "item_ids").schema if last else found.schema
        found = found.mapInArrow(_scan(block, to_arrow_schema(schema)), schema)
        if not last:
            found = staged(found, "benchmark-matches")
    return found


def _spans_of(texts: pd.Series, hit_words: pd.Series) -> pd.Series:
    out = []
    for text, hit in zip(texts, hit_words):
        spans = []
        if len(hit):
            raw = text.encode()
            starts, ends = word_bounds(raw)
            cut = np.flatnonzero(np.diff(hit) > 1)
            first, last = hit[np.r_[0, cut + 1]], hit[np.r_[cut, len(hit) - 1]]
            bounds = zip(code_points(raw, starts[first]).tolist(), code_points(raw, ends[last]).tolist())
            spans = [{"start": a, "end": b} for a, b in bounds]
        out.append(spans)
    return pd.Series(out)


def benchmark_spans(found: DataFrame) -> DataFrame:
    """:func:`find_benchmark_words` rows with ``spans``: the matched passages as code-point ranges of the original ``text``."""
    spans_of = F.pandas_udf(_spans_of, "array<struct<start:bigint,end:bigint>>")
    return found.withColumn("spans", spans_of("text", "hit_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    others = tuple(c for c in docs.columns if c != "text")
    inner = docs.select(F.struct(*others).alias("doc"), "text")
    clean = find_benchmark_words(inner, benchmark, keep=("doc", "text")).filter(F.size("hit_words") == 0)
    return clean.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def run_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie inside benchmark passages, and of which items."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = find_benchmark_words(docs, benchmark, keep=("doc_id",))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
