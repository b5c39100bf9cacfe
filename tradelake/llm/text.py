"""Word splitting and scratch tables shared by the corpus operators.

Texts are handled as UTF-8 bytes: lower-casing touches A-Z only, so byte
offsets in the normalised text are byte offsets in the original.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradelake.session import run_folder

# A-Z become a-z; ASCII characters that are neither letters nor digits become spaces.
_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for a null text."""
    return text.translate(_ALNUM).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs between white space; none for a null text."""
    return text.lower().split() if text else []


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the start and end of every word :func:`plain_words` finds."""
    inside = np.frombuffer(text.translate(_ALNUM), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def code_points(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Byte offsets of a UTF-8 text as offsets in code points."""
    continuation = (np.frombuffer(text, np.uint8) & 0xC0) == 0x80
    return byte_offsets - np.concatenate(([0], np.cumsum(continuation)))[byte_offsets]


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, so later stages never recompute it."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
