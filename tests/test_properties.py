"""Property tests: column rules against plain-Python statements of the same rules."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelake.functions import as_date, ratio_half_up

pairs = st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6))


@settings(max_examples=5, deadline=None)
@given(st.lists(pairs, min_size=1, max_size=200))
def test_ratio_half_up_matches_decimal(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    expected = [
        None if d == 0 else float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        for n, d in rows
    ]
    assert got == expected


def _python_rule(text):
    if text is None or len(text) < 10:
        return None
    head, tail = text[:10], text[10:]
    if tail and tail[0] not in " T":
        return None
    if not (head[:4].isdigit() and head[4] == "-" and head[5:7].isdigit() and head[7] == "-" and head[8:].isdigit()):
        return None
    if not all(c in "0123456789-" for c in head):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:]))
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    st.text(max_size=14),
    st.builds(
        lambda y, m, d, sep, rest: f"{y:04d}-{m:02d}-{d:02d}{sep}{rest}",
        st.integers(1000, 2999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " ", "T", "x", "/"]),
        st.text(max_size=6),
    ),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=200))
def test_silver_date_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(as_date("s")).collect()]
    assert got == [_python_rule(t) for t in texts]
