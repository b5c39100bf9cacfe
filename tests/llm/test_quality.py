import numpy as np
from pyspark.sql import functions as F

from corpus_rows import no_documents, odd_documents
from tradelake.llm.quality import FactorisationMachine, features, held_out, keep_good, score_quality, train_quality_model


def test_linear_time_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    rows = [features(t) for t in (b"a b c a", None, b"Some longer text, with 5 words!\nAnd lines.")]
    size = max(r[0].max() for r in rows) + 1
    model = FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 8)))
    for (numbers, values), margin in zip(rows, model.margins(rows)):
        pairs = sum(
            model.vectors[numbers[i]] @ model.vectors[numbers[j]] * values[i] * values[j] for i in range(len(numbers)) for j in range(i)
        )
        assert abs(margin - (0.3 + model.weights[numbers] @ values + pairs)) < 1e-3


def made_up_corpus(spark):
    """Good texts are sentences, bad ones shout the same few made-up words."""
    rng = np.random.default_rng(6)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "to", "vi", "ne", "du", "pa")]
    rows = []
    for i in range(900):
        good = i % 3 > 0
        text = " ".join(rng.choice(words, 40)) + "." if good else "BUY!!! ### " * int(rng.integers(3, 30)) + " ".join(rng.choice(words, 9))
        rows.append((i, text, int(good)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int")


def test_accuracy_on_documents_held_out_of_training(spark):
    corpus = made_up_corpus(spark)
    docs, labels = corpus.drop("quality"), corpus.drop("text")
    scored = score_quality(docs, train_quality_model(docs, labels)).join(labels, "doc_id").filter(held_out())
    right = scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_labels_of_held_out_documents_change_nothing(spark):
    corpus = made_up_corpus(spark)
    docs = corpus.drop("quality")
    flipped = corpus.withColumn("quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    one, two = (train_quality_model(docs, c.drop("text")) for c in (corpus, flipped))
    assert one.bias == two.bias and (one.weights == two.weights).all()


def test_odd_and_missing_rows(spark):
    docs, labels = odd_documents(spark), made_up_corpus(spark).drop("text")
    model = train_quality_model(docs, labels)
    scores = [r.score for r in score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert keep_good(docs, labels).columns == docs.columns
    assert keep_good(no_documents(spark), labels).count() == 0
    assert keep_good(docs, labels.filter("false")).count() == docs.count()  # nothing learned, nothing rejected


def test_repeated_documents_and_labels_change_nothing(spark):
    corpus = made_up_corpus(spark)
    docs, labels = corpus.drop("quality"), corpus.drop("text")
    one, two = train_quality_model(docs, labels, 300), train_quality_model(docs.union(docs).union(docs), labels.union(labels), 300)
    assert one.bias == two.bias and (one.vectors == two.vectors).all()
