import itertools

import pytest

from stored_tables import duck, same_rows, tables
from tradelake.plans.baskets import PRODUCTS_BOUGHT_TOGETHER_SQL, products_bought_together, run_products_bought_together


def by_listing_pairs(rows):
    held = {(o, p) for o, p in rows if o is not None and p is not None}
    orders = {}
    for o, p in held:
        orders.setdefault(o, set()).add(p)
    count = {}
    for products in orders.values():
        for n in (1, 2):
            for key in itertools.combinations(sorted(products), n):
                count[key] = count.get(key, 0) + 1
    return {
        (a, b, n, count[a,], count[b,], n * len(orders) / (count[a,] * count[b,])) for (a, b), n in ((k, n) for k, n in count.items() if len(k) == 2)
    }


@pytest.mark.parametrize("basket_products", [1, 3, 512])
def test_pairs_of_small_and_very_large_orders(spark, basket_products):
    rows = [(o, f"P{p}") for o in range(12) for p in range(o % 5)] + [(50, f"P{p:02}") for p in range(40)]
    rows += [(1, "P0"), (1, None), (None, "P1"), (None, "P2"), (60, "é"), (60, "z"), (60, "")]
    items = spark.createDataFrame(rows, "order_id long, product_id string")
    got = products_bought_together(items, basket_products).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == by_listing_pairs(rows)
    assert {tuple(r) for r in products_bought_together(items.union(items), basket_products).collect()} == by_listing_pairs(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, folder):
    ok, n = same_rows(run_products_bought_together(spark, tables(folder)), duck(tables(folder)), PRODUCTS_BOUGHT_TOGETHER_SQL)
    assert ok and n > 0
