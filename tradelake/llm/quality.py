"""A text-quality classifier: a factorisation machine over words and structure.

A document's features are its hashed words, weighted by how often they occur,
and the steps on which its structure statistics lie (symbols, capitals, word and
line lengths, repetition, length).  Besides a weight, each feature has a short
vector, and every pair of features interacts by their product.  The sum over all
pairs is half the difference between the square of the summed vectors and the sum of
their squares, so scoring takes time linear in the text.

The model is trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.text import read_table, spaced_words, text_bytes

SAMPLE_DOCUMENTS = 12_000
WORD_FEATURES = 2**16
FACTORS = 8

_STATISTICS = 10
_STEPS = 24
_FEATURES = WORD_FEATURES + _STATISTICS * _STEPS


def _statistics(text: bytes, words: list[bytes]) -> list[float]:
    """Shares and mean lengths that describe the structure of a text."""
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n, lines = max(1, len(text)), max(1, len(words)), text.split(b"\n")
    letters, capitals, digits = seen[97:123].sum() + seen[128:].sum(), seen[65:91].sum(), seen[48:58].sum()
    space = seen[9:14].sum() + seen[32]
    stops = seen[[33, 44, 46, 63]].sum()
    symbols = size - letters - capitals - digits - space - stops
    return [
        symbols / size,
        capitals / size,
        digits / size,
        stops / n,
        seen[33] / n,
        (size - space) / n / 64,
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        n / len(lines) / 1024,
        n / 2**20,
    ]


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; a null text counts as empty."""
    text = text or b""
    words = spaced_words(text)
    hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % WORD_FEATURES
    numbers, counts = np.unique(hashed, return_counts=True)
    # Steps halve: the top one is everything from 1, the last everything under 2 ** -22.
    shares = np.array(_statistics(text, words))
    steps = np.clip(np.ceil(-np.log2(np.maximum(shares, 2.0**-30))), 0, _STEPS - 1).astype(np.int64)
    structure = WORD_FEATURES + np.arange(_STATISTICS) * _STEPS + steps
    weights = np.sqrt(counts / max(1, len(words)))
    return np.append(numbers, structure).astype(np.int32), np.append(weights, np.full(_STATISTICS, 0.5)).astype(np.float32)


@dataclass
class FactorisationMachine:
    """``bias``, a weight for each feature, and a vector of ``FACTORS`` numbers for each."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The log-odds of label 1 for each row of features."""
        return self._forward(*_joined(rows))[0]

    def _forward(self, numbers, values, starts):
        scaled = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return self.bias + linear + 0.5 * ((sums**2).sum(1) - squares), scaled, sums

    @classmethod
    def trained(cls, rows: list, labels: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.02, decay: float = 1e-4):
        """Fitted by Adam on the logistic loss.  Without both labels it answers with their share (one half if there are none)."""
        rng = np.random.default_rng(7)
        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(float(np.log(share / (1 - share))), np.zeros(_FEATURES, np.float32), np.zeros((_FEATURES, FACTORS), np.float32))
        if len(np.unique(labels)) < 2:
            return model
        model.vectors = rng.normal(0, 0.05, model.vectors.shape).astype(np.float32)
        both = np.zeros((2, _FEATURES, FACTORS + 1), np.float32)
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                picked = order[at : at + batch]
                numbers, values, starts = _joined([rows[i] for i in picked])
                margin, scaled, sums = model._forward(numbers, values, starts)
                error = (1 / (1 + np.exp(-margin)) - labels[picked]) / len(picked)
                sizes = np.diff(np.append(starts, len(numbers)))
                pull = (np.repeat(error, sizes) * values).astype(np.float32)
                slope = np.column_stack([pull, pull[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)])
                touched, place = np.unique(numbers, return_inverse=True)
                gradient = np.column_stack([np.bincount(place, column) for column in slope.T])
                now = np.column_stack([model.weights[touched], model.vectors[touched]])
                gradient += decay * now
                step += 1
                both[0, touched] = 0.9 * both[0, touched] + 0.1 * gradient
                both[1, touched] = 0.99 * both[1, touched] + 0.01 * gradient**2
                mean, square = both[0, touched] / (1 - 0.9**step), both[1, touched] / (1 - 0.99**step)
                now -= rate * mean / (np.sqrt(square) + 1e-8)
                model.weights[touched], model.vectors[touched] = now[:, 0], now[:, 1:]
                model.bias -= rate * float(error.sum())
        return model


def _joined(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers, values = (np.concatenate(c) for c in zip(*rows))
    return numbers, values, np.cumsum([0, *(len(r[0]) for r in rows[:-1])])


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t) for t in text_bytes(batch)]
        columns = [pa.array([r[i].tobytes() for r in rows], pa.binary()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), *columns], names=["doc_id", "quality", "numbers", "values"])


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> FactorisationMachine:
    """A model of ``labels.quality`` (0 or 1; other values are ignored), from at most ``sample`` labelled documents.

    The sample is drawn by a hash of the id and leaves out the held-out third.  Of repeated labels the larger counts, and
    of repeated documents the one whose features come first.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` rows of two numbers, so small enough for every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    rows = rows.mapInArrow(_featured, "doc_id bigint, quality int, numbers binary, values binary")
    # One row for each chosen id, so at most ``sample``.
    rows = rows.groupBy("doc_id").agg(F.min(F.struct("quality", "numbers", "values")).alias("row")).select("row.*").collect()
    rows.sort(key=lambda r: bytes(r.numbers[:64]) + bytes(r["values"][:64]))
    found = [(np.frombuffer(r.numbers, np.int32), np.frombuffer(r["values"], np.float32)) for r in rows]
    return FactorisationMachine.trained(found, np.array([r.quality for r in rows], np.float64))


def _score(model, schema_names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = model.value
        for batch in batches:
            texts, scores = text_bytes(batch), []
            for at in range(0, len(texts), 256):
                scores.append(1 / (1 + np.exp(-np.clip(machine.margins([features(t) for t in texts[at : at + 256]]), -50, 50))))
            score = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            arrays = [score if n == "score" else batch.column(n) for n in schema_names]
            yield pa.RecordBatch.from_arrays(arrays, names=schema_names)

    return run


def score_quality(docs: DataFrame, model: FactorisationMachine, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``score``, the probability that the text is good.

    Every whole text is scored, null and empty ones by their structure alone.  No rows give none.
    """
    source = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = source.select(*keep, F.lit(0.0).alias("score")).schema
    return source.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model), schema.names), schema)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents a model trained on ``labels`` does not reject, with all their columns."""
    others = [c for c in docs.columns if c != "text"]
    inner = docs.select(F.struct(*others).alias("doc"), "text")
    good = score_quality(inner, train_quality_model(docs, labels), keep=("doc", "text")).filter("score >= 0.5")
    return good.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
