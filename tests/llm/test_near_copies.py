import itertools
import random
import re
import sys

from corpus_rows import no_documents, odd_documents, stored_documents
from tradelake.llm.near_copies import candidate_links, keep_one_copy, near_copy_classes, set_links
from tradelake.llm.components import connected_components
from tradelake.llm.overlap_search import LONG_LIST, InvertedLists


def shingles(text, width=5):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def by_comparing_all(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return sorted((i, len(s), find(i)) for i, s in sets)


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, near_copy_classes(docs).collect())) == by_comparing_all(rows)


def test_classes_equal_a_comparison_of_all_pairs(spark):
    check(spark, [(r.doc_id, r.text) for r in stored_documents(spark).collect()])


def test_links_at_the_limit_and_chains(spark):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(rng.choice([5, 8, 30, 60, 200]))]
        for _ in range(12):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = f"new{rng.random()}"
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", " ", "one two", "One  TWO", "two one"])]
    check(spark, rows)


def test_large_groups_searched_in_blocks_keep_all_links(spark):
    rng = random.Random(5)
    sets = []
    for _ in range(6):
        base = rng.sample(range(10_000), 40)
        for _ in range(40):
            base[rng.randrange(40)] = rng.randrange(10_000)
            sets.append(sorted({*base, -1, -2, -3}))
    table = spark.createDataFrame(list(enumerate(sets)), "node bigint, shingles array<bigint>")
    groups = connected_components(candidate_links(table))
    roots = connected_components(set_links(table, groups, task_shingles=800))
    found = {}
    for node, root in roots.collect():
        found.setdefault(root, set()).add(node)
    close = lambda x, y: 100 * len(x & y) >= 75 * len(x | y)
    parts = [{i} for i in range(len(sets))]
    for a, b in itertools.combinations(range(len(sets)), 2):
        if close(set(sets[a]), set(sets[b])) and (p := next(x for x in parts if a in x)) is not (q := next(x for x in parts if b in x)):
            p |= q
            parts.remove(q)
    assert sorted(map(sorted, found.values())) == sorted(sorted(p) for p in parts if len(p) > 1)


def test_overlap_search_finds_every_similar_set():
    import numpy as np

    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64) for _ in range(300)]
    lists = InvertedLists(sets)
    for query in sets[:80]:
        expected = [i for i, s in enumerate(sets) if 2 * len(np.intersect1d(s, query)) >= len(np.union1d(s, query))]
        assert lists.similar(query, 50).tolist() == expected


def test_overlap_search_looks_sets_up_in_very_long_lists():
    import numpy as np

    rng = np.random.default_rng(2)
    common = np.arange(12)
    sets = [np.append(np.delete(common, rng.integers(0, 12, 2)), rng.choice(np.arange(20, 60), 4, False)).astype(np.uint64) for _ in range(4_000)]
    sets = [np.unique(s) for s in sets]
    lists = InvertedLists(sets)
    assert np.diff(lists.bounds).max() > LONG_LIST
    for query in sets[:10]:
        expected = [i for i, s in enumerate(sets) if 4 * len(set(s.tolist()) & set(query.tolist())) >= 3 * len(set(s.tolist()) | set(query.tolist()))]
        assert lists.similar(query, 75).tolist() == expected


def test_overlap_search_takes_no_python_step_for_each_similar_set():
    import numpy as np

    def steps(copies):
        sets = [np.append(np.arange(200), 1_000 + i).astype(np.uint64) for i in range(copies)]
        lists, events = InvertedLists(sets), []
        sys.setprofile(lambda frame, event, arg: events.append(event))
        found = lists.similar(sets[0], 75)
        sys.setprofile(None)
        assert len(found) == copies
        return len(events)

    assert steps(800) < 2 * steps(20)


def test_one_copy_stays(spark):
    docs = odd_documents(spark)
    kept = keep_one_copy(docs)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sum((t or "").lower().startswith("w0 w1") for t in texts) == 1 and texts.count("one two") == 1
    assert {None, "", " \n\t ", "no id here"} <= set(texts)
    unique = docs.filter("doc_id between 4 and 8")
    assert sorted(r.doc_id for r in keep_one_copy(unique).collect()) == [4, 8]
    assert keep_one_copy(no_documents(spark)).count() == near_copy_classes(no_documents(spark)).count() == 0
