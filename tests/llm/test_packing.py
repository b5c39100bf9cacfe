import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from corpus_rows import no_documents, odd_documents, stored_documents
from tradelake.llm.length_histogram import at_limits, at_quantiles, context_limits, length_histogram
from tradelake.llm.packing import GapCounts, pack_sequences, sequence_ids, token_pieces
from tradelake.llm.sharding import assign_shards, write_shards
from tradelake.llm.tokens import default_tokenizer, encoder


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_fast_ids_equal_the_tokenizer_files(spark):
    texts = [r.text for r in odd_documents(spark).collect() + stored_documents(spark).collect()]
    texts += ["a   b\n\n\n c\t\td  ", "it's we'LL don’t", " " * 3000 + "x", "<|endoftext|>", "a\x00b\r\n\x85 e"]
    encode = encoder(default_tokenizer())
    for text, ids in zip(texts, plain_ids(texts)):
        assert encode(text or "").tolist() == ids


def test_sequences_give_every_document_back(spark):
    docs = odd_documents(spark).filter("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    docs = docs.union(stored_documents(spark).selectExpr("doc_id + 1000", "text"))
    packed = pack_sequences(token_pieces(docs, default_tokenizer(), with_ids=True))
    rows = packed.collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequence_ids(packed).collect()}
    texts = dict(map(tuple, docs.collect()))
    expected = dict(zip(texts, plain_ids(texts.values())))
    for doc_id, ids in expected.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        parts = [sequences[r.sequence_id][r.offset : r.offset + r.length] for r in pieces]
        assert np.concatenate(parts).tolist() == [*ids, 2]
        assert len(pieces) == -(-(len(ids) + 1) // 1024) and all(r.length == 1024 for r in pieces[1:])
        assert [zlib.crc32(p.tobytes()) for p in parts] == [r.ids_crc32 for r in pieces]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
    assert sum(len(s) for s in sequences.values()) == sum(r.length for r in rows) and max(map(len, sequences.values())) <= 1024
    fewest = -(-sum(r.length for r in rows) // 1024)
    assert len(sequences) <= 1.02 * fewest + 1


def test_each_piece_goes_where_the_squares_become_smallest():
    lengths = np.random.default_rng(5).integers(1, 21, 400).tolist()
    packer, gaps = GapCounts(20), {}

    def squares(sequence, length):
        after = [g - length * (s == sequence) for s, g in gaps.items()]
        return sum(after.count(g) ** 2 for g in set(after) - {0})

    for length in lengths:
        fits = [s for s, g in gaps.items() if g >= length]
        fewest = min((squares(s, length) for s in fits), default=None)
        sequence, offset = packer.place(length)
        if fits:
            assert squares(sequence, length) == fewest
        else:
            assert sequence not in gaps
        assert offset == 20 - gaps.get(sequence, 20)
        gaps[sequence] = 20 - offset - length


def test_no_documents_give_no_sequences(spark):
    assert pack_sequences(token_pieces(no_documents(spark), default_tokenizer())).count() == 0


def test_context_limits_equal_counting_each_limit(spark):
    docs = odd_documents(spark)
    lengths = np.array([len(i) for i in plain_ids([r.text for r in docs.collect()])])
    rows = context_limits(length_histogram(docs, default_tokenizer())).collect()
    assert sorted(r.context_limit for r in rows) == np.unique(lengths).tolist()
    for r in rows:
        limit = r.context_limit
        assert r.documents == (lengths == limit).sum() and r.documents_over == (lengths > limit).sum()
        assert r.tokens_kept == np.minimum(lengths, limit).sum() and r.tokens_cut == np.maximum(0, lengths - limit).sum()
        assert abs(r.share_within - (lengths <= limit).mean()) < 1e-12
    assert context_limits(length_histogram(no_documents(spark), default_tokenizer())).count() == 0


def test_any_limit_and_quantile(spark):
    # Made-up lengths.
    lengths = np.array([3] * 5 + [10] * 2 + [2_500] * 3 + [9_000])
    histogram = spark.createDataFrame(list(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)))), "n_tokens bigint, documents bigint")
    table, limits = context_limits(histogram), [0, 1, 3, 4, 2_048, 4_096, 9_000, 10**6]
    got = {tuple(r) for r in at_limits(table, limits + [4]).collect()}
    assert got == {(n, int((lengths > n).sum()), int(np.minimum(lengths, n).sum())) for n in limits}
    assert dict(map(tuple, at_quantiles(table, [0.0, 0.4, 0.5, 0.7, 1.0]).collect())) == {0.0: 3, 0.4: 3, 0.5: 10, 0.7: 2_500, 1.0: 9_000}
    assert at_limits(table.filter("false"), limits).count() == 0


def test_shards_fit_and_only_full_ones_split(spark):
    rows = [(i, "x" * (i % 97)) for i in range(3_000)] + [(7, "y" * 50)] * 400 + [(None, None), (9_999, "z" * 5_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    dealt = assign_shards(docs, limit=1_000).collect()
    assert len(dealt) == len(rows)
    shards = {}
    for r in dealt:
        shards.setdefault(r.shard, []).append(r)
    for name, inside in shards.items():
        size = sum(r.n_bytes for r in inside)
        assert size <= 1_000 or len(inside) == 1
        assert {(r.shard_bytes, r.shard_documents) for r in inside} == {(size, len(inside))}
        assert not any(name != other and other.startswith(name) for other in shards)
        if name:  # the shard it was split from was too large
            assert sum(r.n_bytes for r in dealt if r.shard.startswith(name[:-1])) > 1_000
    assert {r.shard for r in assign_shards(docs).collect()} == {""}
    assert assign_shards(odd_documents(spark)).count() == odd_documents(spark).count()
    assert assign_shards(no_documents(spark)).count() == 0


def test_written_shards_hold_all_documents(spark, scratch):
    docs = stored_documents(spark)
    write_shards(docs, scratch, limit=50_000)
    back = spark.read.parquet(scratch)
    assert back.drop("shard").exceptAll(docs).count() == 0 and back.count() == docs.count()
    assert back.select("shard").distinct().count() > 5


def test_written_shards_hold_repeated_rows_and_rows_without_id(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "x")] * 3 + [(None, "b", "y"), (2, None, None)], "doc_id bigint, text string, shard string")
    write_shards(docs, scratch, limit=1)
    back = spark.read.parquet(scratch)
    key = lambda r: (r.doc_id or 0, r.text or "")
    assert sorted(map(key, back.collect())) == sorted(map(key, docs.collect()))
