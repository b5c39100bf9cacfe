import re

from corpus_rows import no_documents, odd_documents, stored_documents, stored_table
from tradelake.llm.decontamination import BenchmarkWindows, benchmark_spans, drop_contaminated, find_benchmark_words


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_windows(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    lengths = {len(k) for k in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= items_here
        out[doc] = (len(w), sorted(hit), sorted(found))
    return out


def test_matches_equal_a_lookup_of_every_window(spark):
    docs = stored_documents(spark).select("doc_id", "text")
    items = stored_table(spark, "benchmark").select("item_id", "text")
    # Made-up short items beside the stored ones.
    more = spark.createDataFrame([(-1, "The, the"), (-2, "  "), (-3, None), (-4, "und")], "item_id bigint, text string")
    items = items.union(more)
    expected = by_windows([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert any(x[1] for x in expected.values())
    for block_bytes in (2**20, 2_000):
        found = find_benchmark_words(docs, items, block_bytes=block_bytes)
        assert {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in found.collect()} == expected


def test_spans_point_into_the_original_text(spark):
    item = "Which of these ünïcode words, in this one question, are long?"
    docs = spark.createDataFrame([(1, f"Äh! {item.upper().replace('ÜNÏCODE', 'ünïcode')} Yes."), (2, "clean")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    rows = {r.doc_id: r for r in benchmark_spans(find_benchmark_words(docs, items)).collect()}
    (span,) = rows[1].spans
    assert rows[1].text[span.start : span.end].lower() == item.lower()[:-1] and rows[2].spans == []
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [2]


def test_odd_and_missing_rows(spark):
    docs, items = odd_documents(spark), stored_table(spark, "benchmark")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert drop_contaminated(docs, items.filter("false")).count() == docs.count()
    assert drop_contaminated(no_documents(spark), items).count() == 0


def test_shared_windows_and_memory(spark):
    items = [(r.item_id, r.text.encode()) for r in stored_table(spark, "benchmark").filter("text is not null").collect()]
    windows = BenchmarkWindows(items, 10)
    assert windows.automaton.get_stats()["total_size"] < 150 * sum(len(t) for _, t in items)
    # Made-up items that share their opening.
    opening = "one two three four five six seven eight nine ten"
    few = BenchmarkWindows([(i, f"{opening} {end}".encode()) for i, end in enumerate("abca")] + [(0, opening.encode())], 10)
    assert few.matches(f"zero {opening} b".encode().split())[1] == {0, 1, 2, 3}
    assert few.matches("two three four five six seven eight nine ten a".encode().split())[1] == {0, 3}
    assert few.matches(["ten".encode()])[1] == set() and BenchmarkWindows([(1, b" ")], 10).matches([b"ten"])[1] == set()
