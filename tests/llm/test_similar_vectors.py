import math

import numpy as np
import pytest

from corpus_rows import stored_table
from tradelake.llm.interval_join import IntervalJoin
from tradelake.llm.similar_vectors import near_blocks, similar_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def by_comparing_all(rows, min_cosine=0.9):
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    size = max((len(v) for _, v in rows if usable(v)), default=0)
    given = [np.array(list(v) + [0.0] * (size - len(v))) if usable(v) else None for _, v in rows]
    near = [[j for j, y in enumerate(given) if j != i and x is not None and y is not None and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= min_cosine] for i, x in enumerate(given)]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        seen, open_ = {i}, [i]
        while open_:
            for j in near[open_.pop()]:
                if j not in seen:
                    seen.add(j)
                    open_.append(j)
        group[i] = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
    return sorted(((rows[i][0], len(near[i]), group[i]) for i in range(len(rows))), key=repr)


def found(spark, rows, **kwargs):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", position int, vector string")
    return sorted((tuple(r) for r in similar_vectors(table, **kwargs).collect()), key=repr)


def clustered(seed, n, size, spread):
    """Vectors around a few centres, so that there are links of every strength, and some exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    x = centres[rng.integers(0, 12, n)] * rng.choice([0.01, 1, 50], (n, 1)) * (1 + spread * rng.normal(size=(n, size)))
    x[n // 2 : n // 2 + 20] = x[0]
    return [(int(i), v.tolist()) for i, v in zip(rng.permutation(n), x)]


@pytest.mark.parametrize("size, spread", [(3, 0.3), (24, 0.35)])
def test_equals_a_comparison_of_all_pairs(spark, size, spread):
    rows = clustered(size, 400, size, spread)
    assert found(spark, rows, block_vectors=30, sample=50) == by_comparing_all(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 0.0], [1.0], [2.0, -0.0], [1e300, 1e299], [1e-300, 1e-301], [0.9, math.sqrt(0.19)]]
    rows = [*enumerate(odd), (6, [1.0, 0.0]), (None, [1.0, 0.1]), (None, [0.0, -1.0]), (None, None)]
    expected = by_comparing_all([(i, None if v is None else [x and x * 1e-299 if x and 1e200 < abs(x) < inf else x and x * 1e300 if x and abs(x) < 1e-200 else x for x in v]) for i, v in rows])
    assert found(spark, rows) == expected
    assert found(spark, []) == [] and found(spark, [(1, None)]) == [(1, 0, 1)]


def test_distant_blocks_are_dropped_before_any_comparison(spark):
    # Sixteen directions of sixteen vectors each: a block holds one direction and is near itself alone.
    x = np.repeat(np.eye(8), 2, axis=0) * np.tile([1, -1], 8)[:, None]
    lead = spark.createDataFrame([(16 * i + j, v.tolist()) for i, v in enumerate(x) for j in range(16)], "position bigint, lead array<double>")
    assert sorted(map(tuple, near_blocks(lead, 0.9, 16).collect())) == [(i, i) for i in range(16)]


def test_whole_intervals_are_linked_without_comparing_them(monkeypatch):
    x = np.array([1.0, 2, 3]) + 1e-4 * np.random.default_rng(1).normal(size=(1000, 3))
    monkeypatch.setattr(IntervalJoin, "compare", None)
    join = IntervalJoin((x, np.full(1000, 2)), None, 0.9, np.eye(3))
    assert (join.counts == 1998).all() and (join.part == 0).all()


def test_stored_vectors(spark):
    rows = [(r.vec_id, r.embedding) for r in stored_table(spark, "embeddings").collect()]
    rows += [(1000 + i, (np.array(v) * (1 + 0.1 * np.sin(np.arange(len(v)) + i))).tolist()) for i, v in rows[:100]]
    assert found(spark, rows) == by_comparing_all(rows)
