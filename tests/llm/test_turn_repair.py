import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from corpus_rows import stored_table
from tradelake.llm.turn_repair import repair_conversations, with_repaired_hashes

SCHEMA = "conv_id bigint, turn int, role string, text string"


def cheapest(turns):
    """The cheapest edits by a plain search over (turn, speakers so far): cost, audit, repaired turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        if (at, last) in done:
            continue
        done.add((at, last))
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[after]
        heapq.heappush(heap, (cost + 2, audit + "I", at, after, (*out, (name, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, after, (*out, (name, text))))
                if role[:1] == after or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[:1], (*out, (role, text))))


def by_plain_search(rows, ids=()):
    convs = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    out = []
    for conv, own in convs.items():
        turns, seen, numbers = [], set(), [t[1] for t in own if t[0]]
        for *_, role, text in sorted(own):
            end = text.decode().rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if re.search("[.!?]$", end) else "truncated"
            seen.add((role, text))
            turns.append((role.decode(), text.decode(), fault))
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        cost, audit, repaired = cheapest(turns)
        out.append((
            conv, max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
        ))
    return sorted(out)


def found(spark, rows, ids=(), **kwargs):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", fault string, position int")
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    return sorted(tuple(r) for r in with_repaired_hashes(*repair_conversations(turns, listed, **kwargs)).collect())


def made_up(seed, convs, longest):
    """Made-up conversations with every kind of damage."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", None]
    texts = ["", " \n", None, "breaks off", "again."]
    return [
        (c, rng.choice([t, t, t + 1]), rng.choice(roles), rng.choice([*texts, *[f"turn {t}{e}" for e in (".", "! ", "?\n", "", ".", ".", "!")]]))
        for c in range(convs) for t in range(rng.randint(1, longest))
    ]


def test_equals_a_plain_search(spark):
    rows = made_up(1, 200, 9)
    assert found(spark, rows, ids=[5, 900]) == by_plain_search(rows, ids=[5, 900])


@pytest.mark.parametrize("chunk_turns", [1, 3, 8])
def test_chunks_change_nothing(spark, chunk_turns):
    rows = made_up(2, 25, 30) + [(100, t, "", f"no role {t}.") for t in range(21)]
    assert found(spark, rows, chunk_turns=chunk_turns) == by_plain_search(rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, 7, "system", "Only this."), (3, 0, "user", "x " * 50_000), (None, 0, "user", "No id."), (4, 2, "assistant", "Größe 東京。")]
    assert found(spark, rows) == by_plain_search(rows)
    assert found(spark, []) == []
    assert found(spark, [], ids=[7]) == [(7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]


def test_stored_conversations_and_their_edits(spark):
    table = stored_table(spark, "conversations")
    rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    assert found(spark, rows) == by_plain_search(rows)
    report, edits = repair_conversations(table)
    audits = {r.conv_id: r.audit for r in report.collect()}
    steps = defaultdict(str)
    for r in edits.orderBy("conv_id", "step").collect():
        steps[r.conv_id] += r.edit
        assert (r.role is None) == (r.edit == "D") and (r.text == "") == (r.edit == "I")
    assert steps == {c: a for c, a in audits.items() if a}
