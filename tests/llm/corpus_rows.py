"""Small document tables for the corpus tests.  All texts, names and numbers are made up."""

import os

from pyspark.sql import functions as F

WORDS = [f"w{i}" for i in range(40)]
COPY = " ".join(WORDS)
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one two",
    COPY,
    COPY,
    COPY.upper(),
    COPY.replace("w39", "changed"),
    "x" * 30_000,
    "lorem ipsum " * 5_000,
    "Größe 東京 ünïcode words \U0001f600 here",
    "Mail a.b+c@ex-ample.co.uk or +49 (30) 1234-5678, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111.",
    "Released under the MIT License. GNU General Public License, version 3",
    "<|endoftext|> is ordinary text",
]


def odd_documents(spark, texts=ODD_TEXTS):
    """Documents with odd texts, a repeated row, a null id and columns named like the operators' own."""
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "one two"), (None, "no id here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    clashing = ["score", "shard", "node", "n_words", "places", "known", "signature", "row", "query", "task"]
    return docs.select("*", *[F.lit(None).cast("string").alias(c) for c in clashing])


def no_documents(spark):
    return odd_documents(spark).filter("false")


def stored_documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def stored_table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))
