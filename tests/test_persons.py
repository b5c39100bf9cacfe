import random

import pytest

from stored_tables import duck, same_rows, tables
from tradelake.operators.components import smallest_connected
from tradelake.plans.persons import PERSONS_SQL, run_unify_customers, unify_customers


def by_spreading(links):
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


def test_long_chains_stars_and_random_links(spark):
    order = list(range(100))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(1000, n) for n in range(1001, 1050)]
    links += [(random.Random(n).randrange(2000, 2100), random.Random(-n).randrange(2000, 2100)) for n in range(1, 60)]
    links = [(a, b) for a, b in links if a != b]
    rows = smallest_connected(spark.createDataFrame(links + [(5, None), (7777, 7777)], "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows}) and {r.node: r.smallest for r in rows} == by_spreading(links)
    assert smallest_connected(spark.createDataFrame([], "a string, b string")).count() == 0


def test_chains_of_shared_mails_make_one_person(spark):
    # Made-up records.
    customers = spark.createDataFrame(
        [("C1", " A@x "), ("C1", "b@x"), ("C1", "b@x"), ("C2", "c@x"), ("C3", "none"), ("C4", "none"), (None, "a@x"), ("", None)], "customer_id string, email string"
    )
    users = spark.createDataFrame([("U1", "B@X"), ("U1x", "c@x"), ("C2", None)], "user_id string, email string")
    feed = spark.createDataFrame([("C2", "a@x")], "customer_id string, email string")
    got = {(r.source, r.id): (r.person_id, r.members) for r in unify_customers([customers, feed], users).collect()}
    one = ("customer:C1", 4)
    assert got == {
        ("customer", "C1"): one, ("customer", "C2"): one, ("user", "U1"): one, ("user", "U1x"): one, ("customer", "C3"): ("customer:C3", 1),
        ("customer", "C4"): ("customer:C4", 1), ("customer", ""): ("customer:", 1), ("user", "C2"): ("user:C2", 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, folder):
    ok, n = same_rows(run_unify_customers(spark, tables(folder)), duck(tables(folder)), PERSONS_SQL)
    assert ok and n > 0
