import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from corpus_rows import stored_table
from tradelake.llm import prefix_trie as trie_module
from tradelake.llm.prefix_trie import count_min_sketch, prefix_trie, with_end_hashes

SCHEMA = "conv_id bigint, turn int, role string, text string"


def by_following_every_opening(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((-1 if turn is None else turn, turn is not None, role or "", text or ""))
    members = defaultdict(list)
    for conv, own in turns.items():
        path = tuple(t[2:] for t in sorted(own, key=lambda t: (t[1], t[0], t[2].encode(), t[3].encode())))
        for d in range(len(path) + 1):
            members[path[:d]].append((conv, len(path) == d))
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in members if len(n) == len(node) + 1 and n[: len(node)] == node]
        convs = [c for c, _ in members[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(c) for c, last in sorted(members[node]) if last)
        out[node] = (
            min(convs), len(node), min(c for c, _ in members[node[:-1]]) if node else None, len(convs), len(below),
            sum(out[n][5] for n in below) or 1, (len(convs) - 1) * words + sum(out[n][6] for n in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values())


def found(spark, rows, ids=(), **kwargs):
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    # Columns named like the operator's own are ignored.
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", a string, depth int")
    return sorted(tuple(r) for r in with_end_hashes(*prefix_trie(turns, listed, **kwargs)).collect())


def made_up(seed, convs, longest=6):
    """Made-up conversations of few different turns, so that many openings are shared."""
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no and no", None])) for c in range(convs) for t in range(rng.randint(1, longest))]


def test_equals_a_trie_built_in_plain_python(spark):
    rows = made_up(1, 60)
    rows += [(200 + i, t, "user", f"alone {i} {t}") for i in range(20) for t in range(i % 4)]
    assert found(spark, rows, ids=[3, 500, 501]) == by_following_every_opening(rows, ids=[3, 500, 501])


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (1, 2, "user", "Größe 東京"), (2, 0, "", ""), (2, 1, "", ""), (2, 9, "user", "Größe 東京")]
    rows += [(None, 0, "user", "no id"), (3, 5, "user", "b"), (3, 5, "user", "a"), (4, 5, "user", "a"), (4, 6, "user", "b"), (5, 0, "user", "w " * 50_000)]
    assert found(spark, rows) == by_following_every_opening(rows)
    assert found(spark, []) == []
    assert found(spark, [], ids=[7]) == by_following_every_opening([], ids=[7])


def test_a_full_sketch_changes_nothing(spark):
    rows = made_up(2, 40) + [(100 + i, 0, "user", f"text {i}") for i in range(300)]
    assert found(spark, rows, sketch_width=4) == by_following_every_opening(rows)


def test_long_conversations_are_joined_from_blocks(spark, monkeypatch):
    monkeypatch.setattr(trie_module, "_BLOCK_TURNS", 3)
    rows = made_up(3, 30, longest=11) + [(50 + i, t, "user", f"turn {t}") for i in range(3) for t in range(20 + i)]
    assert found(spark, rows) == by_following_every_opening(rows)


def test_the_sketch_never_counts_too_few(spark):
    rng = np.random.default_rng(5)
    digests = rng.integers(-(2**63), 2**63, (400, 2))
    digests[200:300] = digests[:100]
    df = spark.createDataFrame([tuple(map(int, d)) for d in digests], "a bigint, b bigint").repartition(5)
    sketch = count_min_sketch(df, 4096)
    cells = trie_module._cells(digests[:, 0].copy(), digests[:, 1].copy(), 4096)
    least = np.min([row[at] for row, at in zip(sketch, cells)], axis=0)
    assert (least[:100] == 2).all() and (least[200:300] == 2).all()
    assert (least[300:] == 1).mean() > 0.9


def test_stored_conversations(spark):
    rows = [tuple(r) for r in stored_table(spark, "conversations").select("conv_id", "turn", "role", "text").collect()]
    assert found(spark, rows) == by_following_every_opening(rows)
